"""The quarterly panel and the mart built on it.

The panel is keyed by entity and quarter.  Consumer prices and rate
context are keyed by quarter alone, a calendar key: such a table holds at
most four rows per year whatever the data volume, so it is broadcast and
the panel keeps its partitioning by entity for the growth windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.functions import parse_int, parse_number, quarter_start_of, safe_ratio
from quartet.operators.align import RATE_STATS_COLUMNS, collapse_to_quarter, join_many_to_one
from quartet.operators.reshape import pair_by_period, pivot_series
from quartet.operators.timeseries import ordered, pct_change_padded, pct_change_strict
from quartet.plans import facts
from quartet.plans.facts import ENTITY

HPI_SERIES_COLUMNS = {"Boligindeks": "hpi_index", "SesJustBoligindeks": "hpi_sa_index"}

FIRST_PASS_KPIS = [
    "hpi_index_qoq_pct", "hpi_index_yoy_pct", "hpi_sa_index_qoq_pct", "hpi_sa_index_yoy_pct",
    "cpi_yoy_pct", "real_hpi_proxy", "real_hpi_sa_proxy",
]

PANEL_COLUMNS = [
    "region_code", "boligtype_code", "quarter", "hpi_index", "hpi_sa_index", "quarter_start",
    "cpi_index", "cpi_method", *RATE_STATS_COLUMNS, *FIRST_PASS_KPIS,
]

MART_KPIS = [
    "hpi_qoq_pct", "hpi_yoy_pct", "hpi_sa_qoq_pct", "hpi_sa_yoy_pct",
    "real_hpi_proxy", "real_hpi_sa_proxy", "real_hpi_proxy_yoy_pct",
]

MART_COLUMNS = [
    "region_code", "boligtype_code", "quarter", "quarter_start", "hpi_index", "hpi_sa_index",
    "cpi_index", "cpi_method", *RATE_STATS_COLUMNS, *[f"{k}_part2" for k in FIRST_PASS_KPIS], *MART_KPIS,
]

# Types of the mart's columns, applied by an explicit cast.
_MART_TYPES = {
    "region_code": "string", "boligtype_code": "int", "quarter": "string", "quarter_start": "date",
    "cpi_method": "string", "policy_obs_count": "bigint",
}


def quarterly_cpi(cpi_quarterly: DataFrame, min_code: int = 90) -> DataFrame:
    """One consumer-price value per quarter from the annual-average codes."""
    annual = cpi_quarterly.filter(parse_int("maaned_code") >= min_code)
    return collapse_to_quarter(annual, "value", "method").select(
        "quarter", "quarter_start", "cpi_index", "cpi_method"
    )


def hpi_panel_base(hpi_extract: DataFrame, as_of: str | None = None, in_order: bool = False) -> DataFrame:
    """Per entity and quarter: plain and adjusted index from the newest snapshot.

    Equal to pivoting ``fact_hpi_long`` by series, but melted straight from
    the packed extract into one row per quarter holding both series.
    Quarters where both are NULL are dropped.  ``in_order`` deals ranges of entities to tasks.
    """
    newest, cols = facts.hpi_newest_packed(hpi_extract, as_of, in_order)
    series = list(HPI_SERIES_COLUMNS)
    pairs = pair_by_period(newest, ENTITY, cols, "cells", series)
    agg = pairs.groupBy(*ENTITY, "year", "q").agg(
        *[F.max(parse_number(F.col(s))).alias(c) for s, c in HPI_SERIES_COLUMNS.items()]
    )
    either = F.col("hpi_index").isNotNull() | F.col("hpi_sa_index").isNotNull()
    return agg.filter(either).select(
        *ENTITY,
        F.concat(F.col("year").cast("string"), F.lit("Q"), F.col("q").cast("string")).alias("quarter"),
        quarter_start_of(F.col("year"), F.col("q")).alias("quarter_start"),
        "hpi_index",
        "hpi_sa_index",
    )


def analysis_ready_quarterly(
    hpi_long: DataFrame, cpi_by_quarter: DataFrame, rates_by_quarter: DataFrame | None
) -> DataFrame:
    """Panel per entity and quarter with CPI, rate context and first-pass KPIs, from tidy facts."""
    base = pivot_series(
        hpi_long, ENTITY + ["quarter", "quarter_start"], "series", "value", HPI_SERIES_COLUMNS
    )
    return with_context(base, cpi_by_quarter, rates_by_quarter)


def with_context(base: DataFrame, cpi_by_quarter: DataFrame, rates_by_quarter: DataFrame | None) -> DataFrame:
    """Attaches CPI and rate context by quarter and computes first-pass KPIs.

    First-pass growth forward-fills gaps before comparing with the row
    ``k`` rows earlier; lags count rows, not calendar quarters.
    """
    panel = join_many_to_one(
        base, cpi_by_quarter.select("quarter", "cpi_index", "cpi_method"), ["quarter"], broadcast=True
    )
    if rates_by_quarter is None:
        for c in RATE_STATS_COLUMNS:
            panel = panel.withColumn(c, F.lit(None).cast("bigint" if c == "policy_obs_count" else "double"))
    else:
        # Grouped by quarter where it is made, so no pass over the rates has to prove that.
        panel = panel.join(F.broadcast(rates_by_quarter.select("quarter", *RATE_STATS_COLUMNS)), "quarter", "left")
    w = ordered(ENTITY, "quarter_start")
    panel = panel.select(
        "*",
        pct_change_padded("hpi_index", 1, w).alias("hpi_index_qoq_pct"),
        pct_change_padded("hpi_index", 4, w).alias("hpi_index_yoy_pct"),
        pct_change_padded("hpi_sa_index", 1, w).alias("hpi_sa_index_qoq_pct"),
        pct_change_padded("hpi_sa_index", 4, w).alias("hpi_sa_index_yoy_pct"),
        pct_change_padded("cpi_index", 4, w).alias("cpi_yoy_pct"),
        safe_ratio("hpi_index", "cpi_index").alias("real_hpi_proxy"),
        safe_ratio("hpi_sa_index", "cpi_index").alias("real_hpi_sa_proxy"),
    )
    return panel.select(*PANEL_COLUMNS)


def quarterly_mart(panel: DataFrame) -> DataFrame:
    """Typed panel columns, first-pass KPIs as ``_part2`` and strict recomputed KPIs."""
    w = ordered(ENTITY, "quarter_start")
    base = panel.select(
        *[
            F.col(c).cast(_MART_TYPES.get(c, "double")).alias(c)
            for c in ["region_code", "boligtype_code", "quarter", "quarter_start", "hpi_index",
                      "hpi_sa_index", "cpi_index", "cpi_method", *RATE_STATS_COLUMNS]
        ],
        *[F.col(k).cast("double").alias(f"{k}_part2") for k in FIRST_PASS_KPIS],
    )
    real = safe_ratio("hpi_index", "cpi_index")
    mart = base.select(
        "*",
        pct_change_strict("hpi_index", 1, w).alias("hpi_qoq_pct"),
        pct_change_strict("hpi_index", 4, w).alias("hpi_yoy_pct"),
        pct_change_strict("hpi_sa_index", 1, w).alias("hpi_sa_qoq_pct"),
        pct_change_strict("hpi_sa_index", 4, w).alias("hpi_sa_yoy_pct"),
        real.alias("real_hpi_proxy"),
        safe_ratio("hpi_sa_index", "cpi_index").alias("real_hpi_sa_proxy"),
        pct_change_strict(real, 4, w).alias("real_hpi_proxy_yoy_pct"),
    )
    return mart.select(*MART_COLUMNS)
