"""Datasets behind the dashboards, computed from the mart.

The charts sum quarterly levels within a year (a full year shows four
times its mean); the functions follow that and let the caller pass
``how="avg"`` instead.  "Latest quarter" is the largest ``quarter_start``
of the whole mart, computed as a scalar subquery: one small job whose
result is inlined, rather than a join or an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartet.functions import decade_of, percent_to_fraction
from quartet.plans.facts import ENTITY
from quartet.plans.reports import KEY


def _fold(how: str):
    return {"sum": F.sum, "avg": F.avg}[how]


def latest_quarter_start(mart: DataFrame):
    """Scalar column: the largest ``quarter_start`` of the whole mart."""
    return mart.select(F.max("quarter_start")).scalar()


def flag_latest(mart: DataFrame) -> DataFrame:
    """Marks rows of the mart's latest quarter and rows without CPI."""
    latest = latest_quarter_start(mart)
    return mart.select(
        *KEY,
        (F.col("quarter_start") == latest).alias("is_latest"),
        F.col("cpi_index").isNull().alias("cpi_missing"),
    )


def yearly_trend(mart: DataFrame, how: str = "sum") -> DataFrame:
    """Per entity and year: folded plain and adjusted index."""
    f = _fold(how)
    return (
        mart.filter(F.col("quarter_start").isNotNull())
        .groupBy(*ENTITY, F.year("quarter_start").alias("year"))
        .agg(f("hpi_index").alias("hpi_index_sum"), f("hpi_sa_index").alias("hpi_sa_index_sum"))
    )


def latest_kpis(mart: DataFrame) -> DataFrame:
    """Tiles for the latest quarter: index, growth and rate as fractions, per entity."""
    latest = latest_quarter_start(mart)
    rows = mart.filter(F.col("quarter_start") == latest)
    return rows.groupBy(*ENTITY).agg(
        F.min("quarter").alias("quarter"),
        F.sum("hpi_index").alias("hpi_index_sum"),
        F.sum(percent_to_fraction("hpi_yoy_pct")).alias("hpi_yoy_frac_sum"),
        F.sum(percent_to_fraction("hpi_qoq_pct")).alias("hpi_qoq_frac_sum"),
        F.avg(percent_to_fraction("policy_rate_end")).alias("policy_rate_end_frac_avg"),
    )


def yearly_growth(
    mart: DataFrame, decade_from: int | None = None, decade_to: int | None = None, how: str = "sum"
) -> DataFrame:
    """Per entity and year: folded QoQ and YoY growth as fractions, within a decade range."""
    f = _fold(how)
    df = mart.withColumn("decade", decade_of("quarter_start"))
    if decade_from is not None:
        df = df.filter(F.col("decade") >= decade_from)
    if decade_to is not None:
        df = df.filter(F.col("decade") <= decade_to)
    return df.groupBy(*ENTITY, F.year("quarter_start").alias("year"), "decade").agg(
        f(percent_to_fraction("hpi_qoq_pct")).alias("qoq_frac_sum"),
        f(percent_to_fraction("hpi_yoy_pct")).alias("yoy_frac_sum"),
    ).select(*ENTITY, "year", "decade", "qoq_frac_sum", "yoy_frac_sum")


def decade_volatility(mart: DataFrame) -> DataFrame:
    """Per entity and decade: sample standard deviation of QoQ, in percentage points."""
    return mart.groupBy(*ENTITY, decade_of("quarter_start").alias("decade")).agg(
        F.stddev_samp("hpi_qoq_pct").alias("qoq_std"),
        F.count("hpi_qoq_pct").alias("n_values"),
    )


def yearly_policy_context(mart: DataFrame, how: str = "sum") -> DataFrame:
    """Per entity and year: folded index and quarter-end rate."""
    f = _fold(how)
    return (
        mart.filter(F.col("quarter_start").isNotNull())
        .groupBy(*ENTITY, F.year("quarter_start").alias("year"))
        .agg(f("hpi_index").alias("hpi_index_sum"), f("policy_rate_end").alias("policy_rate_end_sum"))
    )


def qoq_with_decade_std(mart: DataFrame) -> DataFrame:
    """Every mart row with its entity's decade volatility repeated on it.

    A window over (entity, decade) holds at most forty quarters, so the
    group statistic is attached without aggregating and joining back.
    """
    df = mart.withColumn("decade", decade_of("quarter_start"))
    std = F.stddev_samp("hpi_qoq_pct").over(Window.partitionBy(*ENTITY, "decade"))
    return df.select(
        *KEY, "decade", "hpi_qoq_pct",
        F.when(F.col("quarter_start").isNotNull(), std).alias("decade_qoq_std"),
    )
