"""Changes between releases, backtests, names over time and rate cycles, worked out by hand or by refitting."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from quartet.plans.analytics import growth_forecast_backtest
from quartet.plans.cycles import rate_cycle_price_response, rate_cycles
from quartet.plans.metadata import code_label_history


def _quarters(n: int) -> list[tuple[str, str]]:
    return [(f"{2000 + i // 4}Q{i % 4 + 1}", f"{2000 + i // 4}-{i % 4 * 3 + 1:02d}-01") for i in range(n)]


def test_backtest_equals_refitting_every_prefix(spark):
    draw = random.Random(1)
    growth = {("0", 0): [draw.gauss(1, 2) for _ in range(40)], ("301", 1): [1.5] * 30, ("302", 1): [None, 1.0]}
    for i in (0, 7, 8, 25):
        growth["0", 0][i] = None
    rows = [(*e, q, d, g) for e, values in growth.items() for (q, d), g in zip(_quarters(40), values)]
    mart = spark.createDataFrame(rows, "region_code string, boligtype_code int, quarter string, quarter_start string, hpi_qoq_pct double")
    found = {(r[0], r[1]): r[2:] for r in growth_forecast_backtest(mart.repartition(5), min_pairs=6).collect()}

    values = growth["0", 0]
    pair = lambda t: t and values[t] is not None and values[t - 1] is not None
    errors = []
    for t in filter(pair, range(40)):
        past = [s for s in range(t) if pair(s)]
        if len(past) >= 6:
            b, a = np.polyfit([values[s - 1] for s in past], [values[s] for s in past], 1)
            errors.append((abs(values[t] - a - b * values[t - 1]), abs(values[t] - values[t - 1])))
    assert found["0", 0] == pytest.approx((len(errors), *np.mean(errors, 0)))
    assert found["301", 1] == found["302", 1] == (0, None, None)


def _document(tag: str, region: dict, dwelling: dict | None = None) -> tuple:
    # Made-up metadata with one or two dimensions.
    dims = {"Region": region, **({"Boligtype": dwelling} if dwelling else {})}
    body = {d: {"category": {"index": list(m), "label": {c: x for c, x in m.items() if x is not None}}} for d, m in dims.items()}
    return f"hpi_40117_{tag}.json", "hpi_40117", json.dumps({"id": list(dims), "dimension": body})


def test_names_over_time(spark):
    docs = [
        _document("20200101_0600", {"0": "Country", "301": "Oslo"}),
        _document("20200201_0600", {"0": " Country ", "301": "OSLO"}, {"00": "All"}),
        _document("20200301_0600", {"0": None}),
        _document("20200401_0600", {"0": "Country", "301": "Oslo"}, {"00": " "}),
    ]
    for order in (docs, [*docs[::-1], docs[1]]):
        table = spark.createDataFrame(order, "source_file string, dataset string, doc string")
        assert {tuple(r)[1:] for r in code_label_history(table).collect()} == {
            ("Region", "0", "Country", "20200101_0600", None, True),
            ("Region", "301", "Oslo", "20200101_0600", "20200201_0600", False),
            ("Region", "301", "OSLO", "20200201_0600", "20200401_0600", False),
            ("Region", "301", "Oslo", "20200401_0600", None, True),
            ("Boligtype", "00", "All", "20200201_0600", None, True),
        }


def test_rate_cycles_and_prices(spark):
    quarters = _quarters(10)
    rates = spark.createDataFrame(list(zip([q for q, _ in quarters], [1.0, 2.0, 2.0, 3.0, 2.0, None])), "quarter string, policy_rate_end double")
    assert {tuple(r)[1:] for r in rate_cycles(rates).collect()} == {
        ("2000Q1", "2000Q4", "tightening", 2.0), ("2000Q4", "2001Q1", "easing", -1.0),
    }
    prices = {"0": [100, 1, 1, 110, 121, 1, 1, 132, None, 1], "301": [0, 1, 1, 5, 4, 1, 1, 1, 8, 1], "302": [None, 1, 1, 5]}
    rows = [(e, 0, q, None if p is None else float(p)) for e, values in prices.items() for (q, _), p in zip(quarters, values)]
    mart = spark.createDataFrame(rows, "region_code string, boligtype_code int, quarter string, hpi_index double")
    found = {(r[0], r[2]): r[6:] for r in rate_cycle_price_response(mart, rates).collect()}
    assert found == {
        ("0", "2000Q1"): pytest.approx((10.0, 20.0)), ("0", "2000Q4"): (pytest.approx(10.0), None),
        ("301", "2000Q1"): (None, pytest.approx(-80.0)), ("301", "2000Q4"): pytest.approx((-20.0, 100.0)),
    }
    assert rate_cycle_price_response(mart, rates.limit(0)).isEmpty()
