"""Analyst queries over the quarterly mart.

Top-k reports sort on the measure and then on ``quarter_start``,
``region_code`` and ``boligtype_code`` so ties are settled the same way on
every run; Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k
followed by a merge of k rows per partition, with no full sort.
Windows run per entity, never over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartet.operators.timeseries import ordered, period_delta, rolling_std
from quartet.plans.facts import ENTITY

KEY = ["region_code", "boligtype_code", "quarter", "quarter_start"]


def tie_break() -> list[Column]:
    """Earlier quarter first, then region and dwelling type, ascending."""
    return [F.col("quarter_start").asc(), F.col("region_code").asc(), F.col("boligtype_code").asc()]


def _top(mart: DataFrame, measure: str, n: int, descending: bool, extra: list[str]) -> DataFrame:
    m = F.col(measure).desc() if descending else F.col(measure).asc()
    return (
        mart.filter(F.col(measure).isNotNull())
        .select(*KEY, "hpi_index", measure, *extra)
        .orderBy(m, *tie_break())
        .limit(n)
    )


def top_qoq(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest quarter-on-quarter price increases across entities."""
    return _top(mart, "hpi_qoq_pct", n, True, ["policy_rate_end", "policy_delta_sum"])


def bottom_qoq(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest quarter-on-quarter price falls across entities."""
    return _top(mart, "hpi_qoq_pct", n, False, ["policy_rate_end", "policy_delta_sum"])


def top_yoy(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` strongest year-on-year growth quarters across entities."""
    return _top(mart, "hpi_yoy_pct", n, True, ["policy_rate_end", "cpi_index"])


def bottom_yoy(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` weakest year-on-year growth quarters across entities."""
    return _top(mart, "hpi_yoy_pct", n, False, ["policy_rate_end", "cpi_index"])


def latest_headline(mart: DataFrame) -> DataFrame:
    """Headline measures of each entity's latest quarter.

    A rank-one filter over a per-entity window; Spark trims each partition
    to its top row before sorting.
    """
    w = F.row_number().over(
        ordered(ENTITY, "quarter_start").orderBy(F.col("quarter_start").desc(), F.col("quarter").asc())
    )
    cols = ["hpi_index", "hpi_qoq_pct", "hpi_yoy_pct", "policy_rate_end", "policy_rate_avg", "cpi_index",
            "real_hpi_proxy"]
    return (
        mart.filter(F.col("quarter_start").isNotNull())
        .select(*KEY, *cols, w.alias("__rn"))
        .filter(F.col("__rn") == 1)
        .drop("__rn")
    )


def rolling_volatility(mart: DataFrame, quarters: int = 8) -> DataFrame:
    """Sample standard deviation of the last ``quarters`` non-NULL QoQ values per entity.

    NULL QoQ rows are dropped before the window, so the frame counts
    observed quarters; a frame of one value gives NULL.
    """
    kept = mart.filter(F.col("hpi_qoq_pct").isNotNull())
    w = ordered(ENTITY, "quarter_start")
    return kept.select(*KEY, "hpi_qoq_pct", rolling_std("hpi_qoq_pct", quarters, w).alias("qoq_std_8q"))


def significant(x: Column, digits: int = 9) -> Column:
    """``x`` rounded to ``digits`` significant digits, for order-stable ranking."""
    scale = F.pow(F.lit(10.0), F.lit(digits - 1) - F.floor(F.log10(F.abs(x))))
    return F.when(x == 0, F.lit(0.0)).otherwise(F.rint(x * scale) / scale)


def top_volatility(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` entity-quarters with the highest rolling volatility."""
    vol = rolling_volatility(mart).filter(F.col("qoq_std_8q").isNotNull())
    return vol.orderBy(significant(F.col("qoq_std_8q")).desc(), *tie_break()).limit(n)


def tightening_coincidence(mart: DataFrame) -> DataFrame:
    """How often quarters with a rising quarter-end rate coincide with falling prices.

    The rate delta is taken over all of an entity's rows before rows
    without a delta or QoQ are dropped.
    """
    w = ordered(ENTITY, "quarter_start")
    d = mart.select(period_delta("policy_rate_end", w).alias("d"), "hpi_qoq_pct").filter(
        F.col("d").isNotNull() & F.col("hpi_qoq_pct").isNotNull()
    )
    n_rise = F.count_if(F.col("d") > 0)
    n_both = F.count_if((F.col("d") > 0) & (F.col("hpi_qoq_pct") < 0))
    out = d.agg(
        F.count(F.lit(1)).alias("n_quarters_with_policy_delta"),
        n_rise.alias("n_tightening_quarters"),
        n_both.alias("n_tightening_and_negative_qoq"),
    )
    pct = F.round(F.try_divide(F.col("n_tightening_and_negative_qoq") * F.lit(100.0),
                               F.col("n_tightening_quarters").cast("double")), 2)
    return out.select(
        F.col("n_quarters_with_policy_delta").cast("bigint"),
        F.col("n_tightening_quarters").cast("bigint"),
        F.col("n_tightening_and_negative_qoq").cast("bigint"),
        pct.alias("pct_tightening_quarters_with_negative_qoq"),
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; NULL for fewer than two pairs or a constant side."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def rate_growth_correlation(mart: DataFrame) -> DataFrame:
    """Correlation of the quarter-end rate with YoY price growth over complete pairs."""
    pairs = mart.filter(F.col("policy_rate_end").isNotNull() & F.col("hpi_yoy_pct").isNotNull())
    return pairs.agg(pearson("policy_rate_end", "hpi_yoy_pct").alias("corr_policy_end_vs_hpi_yoy"))


def deflator_gaps(mart: DataFrame) -> DataFrame:
    """Quarters without a consumer-price value and the deflated measures they blank."""
    return (
        mart.filter(F.col("cpi_index").isNull())
        .select(*KEY, "cpi_index", "real_hpi_proxy", "real_hpi_proxy_yoy_pct")
        .orderBy(*tie_break())
    )
