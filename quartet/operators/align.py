"""Aligning daily and annual series to quarters, and joining them to a panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.functions import quarter_label
from quartet.operators.timeseries import mark_changes


class DuplicateKeyError(ValueError):
    """The right side of a many-to-one join repeats a key."""


def require_unique(df: DataFrame, keys: list[str]) -> None:
    """Fails when ``keys`` repeat in ``df``.

    Runs one aggregate job now: an assertion inside the lazy plan would be
    pruned away by the optimizer when its column is not used.
    """
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    if not dup.isEmpty():
        sample = dup.limit(5).collect()
        raise DuplicateKeyError(f"keys {keys} repeat on the right side: {sample}")


def join_many_to_one(left: DataFrame, right: DataFrame, keys: list[str], broadcast: bool) -> DataFrame:
    """Left join after checking that ``right`` has one row per key.

    ``broadcast`` is for right sides whose size has a bound independent of
    the data volume, such as one row per calendar quarter.
    """
    require_unique(right, keys)
    r = F.broadcast(right) if broadcast else right
    return left.join(r, keys, "left")


def collapse_to_quarter(quarterly: DataFrame, value: str, method: str) -> DataFrame:
    """One row per quarter: mean of non-NULL values and the method text."""
    return quarterly.groupBy("quarter").agg(
        F.min("quarter_start").alias("quarter_start"),
        F.avg(value).alias("cpi_index"),
        F.max(method).alias("cpi_method"),
    )


RATE_STATS_COLUMNS = [
    "policy_rate_avg", "policy_rate_end", "policy_rate_min", "policy_rate_max", "policy_obs_count",
    "policy_change_events", "policy_delta_sum", "policy_delta_abs_sum",
]


def quarterly_rate_stats(rates: DataFrame, keys: list[str] = ["series_id"]) -> DataFrame:
    """Quarterly statistics and change totals of daily series.

    Per key and quarter of ``date``: mean, minimum and maximum of non-NULL
    rates, the rate on the latest date (even if NULL), the number of
    non-NULL rates, and the number, net sum and absolute sum of changes
    (NULL, not zero, without changes).  Changes are found by the same
    window pass, and the grouped aggregate reuses the window's partitioning
    by key, so daily rows are shuffled once.
    """
    marked = mark_changes(rates, keys, "date", "rate")
    n_changes = F.count_if(F.col("is_change"))
    out = marked.groupBy(*keys, quarter_label("date").alias("quarter")).agg(
        F.avg("rate").alias("policy_rate_avg"),
        F.max_by("rate", "date").alias("policy_rate_end"),
        F.min("rate").alias("policy_rate_min"),
        F.max("rate").alias("policy_rate_max"),
        F.count("rate").alias("policy_obs_count"),
        F.when(n_changes > 0, n_changes.cast("double")).alias("policy_change_events"),
        F.sum("delta").alias("policy_delta_sum"),
        F.sum(F.abs("delta")).alias("policy_delta_abs_sum"),
    )
    return out.select(*keys, "quarter", *RATE_STATS_COLUMNS)


def dominant_key(df: DataFrame, key: str) -> DataFrame:
    """One row: the ``key`` value with the most rows, ties to the smallest."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(key).asc())
        .limit(1)
    )
