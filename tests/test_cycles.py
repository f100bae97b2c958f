"""Drawdowns, rate regimes, rank stability, dispersion and exact percentiles on hand-worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quartet.operators.dimensions import dimension_members
from quartet.operators.quantiles import exact_percentiles
from quartet.plans import analytics, cycles, facts, profiling


def _mart(spark, rows, columns):
    """Quarters from 2019Q1 on, in the order of ``rows``, for region 1 and type 0."""
    quarters = [f"{2019 + i // 4}Q{i % 4 + 1}" for i in range(len(rows))]
    df = spark.createDataFrame([("1", 0, q, *r) for q, r in zip(quarters, rows)], f"region_code string, boligtype_code int, quarter string, {columns}")
    return df.withColumn("quarter_start", F.expr("make_date(int(left(quarter, 4)), 3 * int(right(quarter, 1)) - 2, 1)"))


def test_drawdowns(spark):
    mart = _mart(spark, [(100.0,), (90.0,), (95.0,), (100.0,), (99.0,)], "hpi_index double")
    found = cycles.price_drawdowns(mart).orderBy("peak_quarter").collect()
    assert [tuple(r)[2:5] + (round(r.depth_pct, 9), r.quarters_below) for r in found] == [
        ("2019Q1", "2019Q2", "2019Q4", -10.0, 2), ("2019Q4", "2020Q1", None, -1.0, 1)
    ]


def test_rate_regimes(spark):
    mart = _mart(spark, [(1.0, None), (2.0, 4.0), (2.0, 1.0), (3.0, 6.0)], "policy_rate_end double, hpi_qoq_pct double")
    found = {r.regime: tuple(r)[3:] for r in cycles.rate_regime_growth(mart).collect()}
    assert found == {"rose": (2, 5.0, pytest.approx(2**0.5)), "held": (1, 1.0, None)}


def test_rank_stability_does_not_bridge_gaps(spark):
    rows = [("1", 0, q, r) for q, r in [("2019Q3", 1), ("2019Q4", 8), ("2020Q1", 3), ("2020Q3", 20)]] + [("2", 0, "2019Q4", 2)]
    ranks = spark.createDataFrame(rows, "region_code string, boligtype_code int, quarter string, yoy_rank int")
    found = cycles.entity_rank_stability(ranks).orderBy("region_code").collect()
    assert [tuple(r)[2:] for r in found] == [(2, 1, 0.5, 7), (0, 0, None, None)]


def test_dispersion_leaves_out_the_country(spark):
    rows = [("0", 0, "2020Q1", 99.0), *((str(i), 0, "2020Q1", float(i)) for i in (1, 2, 3, 6)), ("1", 1, "2020Q1", 5.0)]
    mart = spark.createDataFrame(rows, "region_code string, boligtype_code int, quarter string, real_hpi_proxy_yoy_pct double")
    whole, single = cycles.deflated_regional_dispersion(mart).orderBy("boligtype_code").collect()
    assert (whole.n_regions, whole.iqr) == (4, 2.0) and whole.stddev == pytest.approx((14 / 3) ** 0.5)
    assert tuple(single)[2:] == (1, 0.0, None)


@pytest.mark.parametrize("n", [1, 2, 7, 5000])
def test_exact_percentiles(spark, n):
    df = spark.range(n).select(F.lit("t").alias("k"), (F.hash("id") % 900 / 7).alias("v"))
    want = df.agg(F.percentile("v", [0.25, 0.5, 0.75])).first()[0]
    got = exact_percentiles(df, ["k"], "v", [0.25, 0.5, 0.75], accuracy=100).collect()
    assert got[0].n == n and got[0].q == pytest.approx(want)


def test_value_profiles_have_a_row_for_every_table(spark):
    values = lambda *v: (spark.createDataFrame([(x,) for x in v], "m double"), "m")
    tables = {"none": values(), "null": values(None), "some": values(*[1.0, 2.0, 3.0, 4.0] * 5, 100.0)}
    found = {r.table_name: r for r in profiling.value_sanity(tables).collect()}
    assert [(found[t].missing, found[t].outliers, found[t].q1) for t in tables] == [(0, 0, None), (1, 0, None), (0, 1, 2.0)]
    rough = {r.table_name: tuple(r)[1:] for r in profiling.approx_value_quartiles(tables).collect()}
    assert rough["none"] == rough["null"] == (0, None, None, None) and rough["some"] == (21, 2.0, 3.0, 4.0)


def test_key_profile_of_an_absent_column(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5)], "a int, b int")
    found = profiling.profile_keys({"whole": (df, ["a", "b"]), "part": (df, ["a", "c"])}).collect()
    assert {(r.table_name, r.key_column): (r.null_count, r.duplicate_key_rows) for r in found} == {
        ("whole", "a"): (0, 1), ("whole", "b"): (2, 1), ("part", "a"): (0, None), ("part", "c"): (None, None)
    }


def test_repeated_rate_lines(spark):
    columns = "source_file string, instrument_type string, tenor string, unit_measure string, collection string, time_period string, obs_value string"
    line = ("f", "A", None, "R", "E", "2020-01-02", "1")
    df = spark.createDataFrame([line, line, line, (*line[:-1], "2"), ("g", *line[1:])], columns)
    assert [tuple(r) for r in profiling.duplicate_rate_lines(df).collect()] == [("f", 2, 1)]


def test_absent_rate_columns_are_null(spark):
    columns = "source_file string, instrument_type string, tenor string, unit_measure string, collection string, time_period string, obs_value string"
    df = spark.createDataFrame([("policy_rate_daily_20200103_0101.csv", "A", "B", "R", "E", "2020-01-02", "1.5")], columns)
    row = facts.fact_policy_rate(df).first()
    assert (row.series_id, row.rate, row.tenor_label, row.decimals) == ("A.B.R.E", 1.5, None, None)


def test_documents_with_text_behind_them_give_no_members(spark):
    # Made-up documents, most of them broken on purpose.
    doc = '{"id": ["T"], "dimension": {"T": {"category": {"index": ["a", "b"]}}}}'
    docs = spark.createDataFrame([(i, d) for i, d in enumerate([doc, doc + " x", doc + doc, doc + "]", doc + "," + doc, "{", None, " " + doc + "\n"])], "i int, doc string")
    assert {r.i for r in dimension_members(docs, keep=["i"]).collect()} == {0, 7}


def test_quarterly_prices_from_months(spark):
    rows = [("01", 2020, 100.0), ("2", 2020, 103.0), ("03", 2020, None), ("04", 2020, None), ("90", 2020, 500.0)]
    found = facts.quarterly_cpi_from_months(spark.createDataFrame(rows, "maaned_code string, year int, value double")).orderBy("quarter")
    assert [(r.quarter, str(r.quarter_start), r.cpi_index, r.n_months) for r in found.collect()] == [
        ("2020Q1", "2020-01-01", 101.5, 2), ("2020Q2", "2020-04-01", None, 0)
    ]


def test_seasonal_ratios_need_adjacent_quarters(spark):
    panel = _mart(spark, [(float(100 + i % 4),) for i in range(8)], "hpi_index double")
    factors = lambda df: analytics.seasonal_adjustment(df).where("seasonal_factor is not null").count()
    assert factors(panel) == 8 and factors(panel.where("quarter not in ('2019Q4', '2020Q1')")) == 0
