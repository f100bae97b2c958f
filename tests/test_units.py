"""Hand-made cases for the column functions and operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quartet.functions import normalize_quarter, parse_number, period_kind, series_key
from quartet.operators.align import DuplicateKeyError, join_many_to_one, quarterly_rate_stats
from quartet.operators.reshape import pivot_series, repeat_to_quarters
from quartet.operators.timeseries import mark_changes, ordered, pct_change_padded, pct_change_strict
from quartet.plans import dashboards, rates, reports
from quartet.plans.profiling import value_sanity


def col(df, name):
    return [r[name] for r in df.collect()]


def test_normalize_quarter(spark):
    df = spark.createDataFrame([("2001K4",), ("2001K5",), ("2001Q4",), (None,)], "c string")
    assert col(df.select(normalize_quarter("c").alias("q")), "q") == ["2001Q4", None, None, None]


def test_parse_number_rejects_text_and_nan(spark):
    df = spark.createDataFrame([("1.5",), (".",), ("..",), (":",), ("",), ("NaN",), ("6,25",), (None,)], "c string")
    assert col(df.select(parse_number("c").alias("v")), "v") == [1.5, None, None, None, None, None, None, None]


def test_parse_number_reads_decimal_numbers_only(spark):
    texts = ["1d", "2.5f", "0x1p3", "Infinity", "1D", " 2.5 ", "-3", "+.5", "1e2", "1 2", "--1"]
    df = spark.createDataFrame([(t,) for t in texts], "c string").coalesce(1)
    assert col(df.select(parse_number("c").alias("v")), "v") == [None, None, None, None, None, 2.5, -3.0, 0.5, 100.0, None, None]


def test_series_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b", "c", "d"), ("a", None, "c", "d")], "a string, b string, c string, d string")
    assert col(df.select(series_key("a", "b", "c", "d").alias("k")), "k") == ["a.b.c.d", None]


def test_period_kind_per_row(spark):
    df = spark.createDataFrame([("90",), ("01",), ("x",)], "c string")
    assert col(df.select(period_kind("c").alias("k")), "k") == ["annual_assumed_from_code", "unknown", "unknown"]


def test_repeat_to_quarters(spark):
    df = spark.createDataFrame([(2001, 50.0), (2002, None), (None, 9.0)], "year int, value double")
    out = repeat_to_quarters(df).orderBy("quarter").collect()
    assert len(out) == 8
    assert [r.value for r in out] == [50.0] * 4 + [None] * 4
    assert out[1].quarter == "2001Q2" and str(out[1].quarter_start) == "2001-04-01"


def test_pivot_drops_all_null_rows(spark):
    df = spark.createDataFrame(
        [("q1", "A", 1.0), ("q1", "B", None), ("q2", "A", None), ("q2", "B", None)], "k string, s string, v double"
    )
    out = pivot_series(df, ["k"], "s", "v", {"A": "a", "B": "b"}).collect()
    assert [(r.k, r.a, r.b) for r in out] == [("q1", 1.0, None)]


def _series(spark, values):
    rows = [("e", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "e string, t int, x double")


def test_padded_growth_fills_before_comparing(spark):
    df = _series(spark, [None, 100.0, 125.0, None, 250.0])
    w = ordered(["e"], "t")
    out = df.select("t", pct_change_padded("x", 1, w).alias("g")).orderBy("t")
    assert col(out, "g") == [None, None, 25.0, 0.0, 100.0]


def test_strict_growth_has_no_fill_and_no_zero_base(spark):
    w = ordered(["e"], "t")
    out = _series(spark, [None, 100.0, 125.0, None, 250.0]).select("t", pct_change_strict("x", 1, w).alias("g"))
    assert col(out.orderBy("t"), "g") == [None, None, 25.0, None, None]
    out = _series(spark, [0.0, 5.0]).select("t", pct_change_strict("x", 1, w).alias("g"))
    assert col(out.orderBy("t"), "g") == [None, None]


def test_growth_counts_rows_not_quarters(spark):
    df = spark.createDataFrame([("e", 1, 100.0), ("e", 3, 150.0)], "e string, t int, x double")
    out = df.select("t", pct_change_strict("x", 1, ordered(["e"], "t")).alias("g")).orderBy("t")
    assert col(out, "g") == [None, 50.0]


def test_change_events_do_not_bridge_nulls(spark):
    df = _series(spark, [1.0, 1.0, 1.5, None, 2.0, 1.0])
    out = mark_changes(df, ["e"], "t", "x").filter("is_change").orderBy("t")
    assert col(out, "delta") == [0.5, -1.0]


def _daily(spark, rows):
    return spark.createDataFrame(rows, "series_id string, date date, rate double")


def test_quarterly_stats_end_may_be_null(spark):
    import datetime as dt

    d = [dt.date(2001, 1, 2), dt.date(2001, 1, 3), dt.date(2001, 1, 4)]
    out = quarterly_rate_stats(_daily(spark, [("s", d[0], 1.0), ("s", d[1], 3.0), ("s", d[2], None)])).first()
    assert (out.policy_rate_avg, out.policy_rate_end, out.policy_rate_min, out.policy_rate_max) == (2.0, None, 1.0, 3.0)
    assert out.policy_obs_count == 2


def test_change_totals_are_null_without_changes(spark):
    import datetime as dt

    rows = [("s", dt.date(2001, 1, 2), 1.0), ("s", dt.date(2001, 1, 3), 1.5), ("s", dt.date(2001, 1, 4), 1.0),
            ("s", dt.date(2001, 4, 2), 1.0)]
    out = {r.quarter: r for r in quarterly_rate_stats(_daily(spark, rows)).collect()}
    q1, q2 = out["2001Q1"], out["2001Q2"]
    assert (q1.policy_change_events, q1.policy_delta_sum, q1.policy_delta_abs_sum) == (2.0, 0.0, 1.0)
    assert (q2.policy_change_events, q2.policy_delta_sum, q2.policy_delta_abs_sum) == (None, None, None)


def test_dominant_series_ties_go_to_smallest_id(spark):
    import datetime as dt

    rows = [(s, dt.date(2001, 1, i + 1), 1.0) for s, n in (("b", 2), ("a", 2), ("c", 1)) for i in range(n)]
    out = rates.dominant_series_summary(_daily(spark, rows)).first()
    assert out.series_id == "a" and out.rows == 2


def test_many_to_one_join_rejects_repeated_right_keys(spark):
    left = spark.createDataFrame([("q",)], "quarter string")
    right = spark.createDataFrame([("q", 1.0), ("q", 2.0)], "quarter string, v double")
    with pytest.raises(DuplicateKeyError):
        join_many_to_one(left, right, ["quarter"], broadcast=True)


def _mart(spark, rows):
    """Rows of (quarter index, qoq, yoy, rate end) for one entity."""
    import datetime as dt

    out = []
    for i, qoq, yoy, rate in rows:
        y, q = 2000 + i // 4, i % 4 + 1
        out.append(("r", 0, f"{y}Q{q}", dt.date(y, 3 * q - 2, 1), 100.0, qoq, yoy, rate))
    return spark.createDataFrame(
        out,
        "region_code string, boligtype_code int, quarter string, quarter_start date, hpi_index double, "
        "hpi_qoq_pct double, hpi_yoy_pct double, policy_rate_end double",
    )


def test_rolling_volatility_drops_nulls_first(spark):
    m = _mart(spark, [(0, None, None, None), (1, 1.0, None, None), (2, 3.0, None, None), (3, None, None, None),
                      (4, 5.0, None, None)])
    out = col(reports.rolling_volatility(m).orderBy("quarter_start"), "qoq_std_8q")
    assert out[0] is None and math.isclose(out[1], math.sqrt(2)) and math.isclose(out[2], 2.0)


def test_tightening_coincidence(spark):
    m = _mart(spark, [(0, None, None, 1.0), (1, -1.0, None, 2.0), (2, 2.0, None, 3.0), (3, -1.0, None, 3.0),
                      (4, 1.0, None, 4.0)])
    r = reports.tightening_coincidence(m).first()
    assert tuple(r) == (4, 3, 1, 33.33)


def test_correlation_of_constant_side_is_null(spark):
    m = _mart(spark, [(0, None, 2.0, 1.0), (1, None, 3.0, 1.0)])
    assert reports.rate_growth_correlation(m).first()[0] is None


def test_value_sanity_fences(spark):
    df = spark.createDataFrame([("-1",), ("2",), ("3",), ("4",), ("100",), ("x",)], "s string")
    r = value_sanity({"t": (df.select(parse_number("s").alias("v")), "v")}).first()
    assert (r.missing, r.negative_count, r.q1, r.q3, r.fence_lo, r.fence_hi, r.outliers) == (1, 1, 2.0, 4.0, -4.0,
                                                                                             10.0, 1)


def test_yearly_trend_sums_levels(spark):
    m = _mart(spark, [(i, None, None, None) for i in range(4)]).withColumn("hpi_index", F.lit(10.0)) \
        .withColumn("hpi_sa_index", F.lit(None).cast("double"))
    r = dashboards.yearly_trend(m).first()
    assert r.hpi_index_sum == 40.0 and r.hpi_sa_index_sum is None


def test_seasonal_adjustment_removes_a_known_pattern(spark):
    import datetime as dt

    from quartet.plans.analytics import seasonal_adjustment

    pattern = [1.04, 0.98, 1.01, 0.97]
    rows = []
    for i in range(40):
        y, q = 2000 + i // 4, i % 4 + 1
        rows.append(("r", 0, f"{y}Q{q}", dt.date(y, 3 * q - 2, 1), (100.0 + i) * pattern[i % 4]))
    base = spark.createDataFrame(rows, "region_code string, boligtype_code int, quarter string, quarter_start date, "
                                       "hpi_index double")
    out = seasonal_adjustment(base).orderBy("quarter_start").collect()
    mean = sum(pattern) / 4
    for r, i in zip(out, range(40)):
        assert math.isclose(r.seasonal_factor, pattern[i % 4] / mean, rel_tol=2e-3)
    trend = [r.hpi_sa_derived for r in out]
    steps = [b - a for a, b in zip(trend, trend[1:])]
    assert max(steps) - min(steps) < 0.5


def test_growth_clusters_separate_distinct_regimes(spark):
    import datetime as dt

    from quartet.plans.analytics import entity_growth_clusters

    rows = []
    for e in range(6):
        for i in range(40):
            y, q = 2000 + i // 4, i % 4 + 1
            yoy = (10.0 if e < 3 else -5.0) + (0.1 * e) + (2.0 if (y % 2 and e < 3) else 0.0)
            rows.append((f"r{e}", 0, f"{y}Q{q}", dt.date(y, 3 * q - 2, 1), yoy))
    mart = spark.createDataFrame(rows, "region_code string, boligtype_code int, quarter string, "
                                       "quarter_start date, hpi_yoy_pct double")
    got = {r.region_code: r.cluster for r in entity_growth_clusters(mart, k=2).collect()}
    assert len({got["r0"], got["r1"], got["r2"]}) == 1 and len({got["r3"], got["r4"], got["r5"]}) == 1
    assert got["r0"] != got["r3"]
