"""Daily rate tables: change log, dominant series and quarterly context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.operators.align import RATE_STATS_COLUMNS, dominant_key, quarterly_rate_stats
from quartet.operators.timeseries import mark_changes, runs_of_equal_values
from quartet.plans.facts import RATE_DATASET

CHANGE_COLUMNS = ["dataset", "series_id", "change_date", "previous_rate", "new_rate", "delta_rate"]


def fact_policy_rate_changes(fact_rate: DataFrame) -> DataFrame:
    """Every day on which a series' rate differs from the previous day's."""
    marked = mark_changes(fact_rate, ["series_id"], "date", "rate")
    return marked.filter("is_change").select(
        F.lit(RATE_DATASET).alias("dataset"),
        "series_id",
        F.col("date").alias("change_date"),
        F.col("previous_value").alias("previous_rate"),
        F.col("rate").alias("new_rate"),
        F.col("delta").alias("delta_rate"),
    )


def dominant_series(fact_rate: DataFrame) -> DataFrame:
    """One row: the series with the most daily rows (ties: smallest id).

    The pick is a single row, so it is broadcast to cut the daily rows to
    that series before any further shuffle.
    """
    top = dominant_key(fact_rate, "series_id")
    return fact_rate.join(F.broadcast(top.select("series_id")), "series_id", "left_semi")


def dominant_series_summary(fact_rate: DataFrame) -> DataFrame:
    """The dominant series with its row count, change count and date range."""
    rows = dominant_series(fact_rate)
    changes = fact_policy_rate_changes(rows)
    stats = rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    n_changes = changes.groupBy("series_id").agg(F.count(F.lit(1)).alias("changes"))
    return stats.join(n_changes, "series_id", "left").select(
        "series_id",
        "rows",
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        "first_date",
        "last_date",
    )


def quarterly_rate_stats_all_series(fact_rate: DataFrame) -> DataFrame:
    """Quarterly statistics and change totals for every series."""
    return quarterly_rate_stats(fact_rate, ["series_id"])


def policy_rate_quarterly(fact_rate: DataFrame, series_id: str | None = None) -> DataFrame:
    """Quarterly context of one series: the dominant one unless ``series_id`` is given."""
    rows = dominant_series(fact_rate) if series_id is None else fact_rate.filter(
        F.col("series_id") == F.lit(series_id)
    )
    return quarterly_rate_stats(rows, ["series_id"]).select("quarter", "series_id", *RATE_STATS_COLUMNS)


def rate_plateaus(fact_rate: DataFrame) -> DataFrame:
    """Maximal runs of one unchanged rate per series; NULL-rate days are skipped."""
    runs = runs_of_equal_values(fact_rate.filter(F.col("rate").isNotNull()), ["series_id"], "date", "rate")
    return runs.select(
        "series_id",
        F.col("start").alias("start_date"),
        F.col("end").alias("end_date"),
        "rate",
        F.col("rows").alias("days"),
    )
