"""Window operators over ordered series.

Every window is partitioned by a series or entity key and ordered by a
date, never global.  After consolidation a series holds at most one row
per calendar day (an entity one row per quarter), so a window partition
is bounded by the calendar, not by the number of landed files, however
skewed the raw input is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartet.functions import growth_pct


def ordered(keys: list[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())


def mark_changes(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Adds ``previous_value``, ``delta`` and ``is_change``.

    A row is a change when the row just before it exists, both values are
    non-NULL and they differ exactly.  NULLs are not bridged.
    """
    w = ordered(keys, order)
    prev = F.lag(value).over(w)
    return (
        df.withColumn("previous_value", prev)
        .withColumn(
            "is_change",
            F.coalesce(
                F.col("previous_value").isNotNull()
                & F.col(value).isNotNull()
                & (F.col(value) != F.col("previous_value")),
                F.lit(False),
            ),
        )
        .withColumn("delta", F.when(F.col("is_change"), F.col(value) - F.col("previous_value")))
    )


def forward_filled(value: str, w: WindowSpec) -> Column:
    """Latest non-NULL value up to and including the current row."""
    return F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def pct_change_padded(value: str, k: int, w: WindowSpec) -> Column:
    """Growth over ``k`` rows after forward-filling NULLs (first-pass rule)."""
    filled = forward_filled(value, w)
    base = F.lag(filled, k).over(w)
    return growth_pct(filled, base)


def pct_change_strict(value: Column | str, k: int, w: WindowSpec) -> Column:
    """Growth over ``k`` rows with no filling; NULL on a NULL or zero base."""
    v = F.col(value) if isinstance(value, str) else value
    return growth_pct(v, F.lag(v, k).over(w))


def rolling_std(value: str, rows: int, w: WindowSpec) -> Column:
    """Sample standard deviation over the current row and ``rows - 1`` before it."""
    return F.stddev_samp(value).over(w.rowsBetween(-(rows - 1), 0))


def period_delta(value: str, w: WindowSpec) -> Column:
    """Value minus the previous row's value."""
    return F.col(value) - F.lag(value).over(w)


def runs_of_equal_values(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Maximal runs of consecutive equal values, one row per run.

    A run starts where the value differs from the previous row's; a
    running count of starts numbers the runs, and a grouped aggregate
    gives each run's first and last ``order`` value and its length.
    """
    w = ordered(keys, order)
    starts = df.withColumn(
        "__start",
        F.coalesce((F.lag(value).over(w) != F.col(value)).cast("int"), F.lit(1)),
    ).withColumn("__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy(*keys, "__run").agg(
        F.min(order).alias("start"),
        F.max(order).alias("end"),
        F.first(value).alias(value),
        F.count(F.lit(1)).alias("rows"),
    ).drop("__run")
