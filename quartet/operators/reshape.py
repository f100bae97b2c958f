"""Reshaping operators: newest-snapshot consolidation, unpivot and pivot.

Landed extracts repeat the same facts in many snapshots; ``newest_rows``
keeps, per key, only the rows of its greatest tag without ever gathering
all snapshots of one key on one task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartet.functions import quarter_start_of


@dataclass(frozen=True)
class PeriodColumn:
    """A wide value column and what it holds."""

    column: str
    series: str
    year: int
    quarter: int | None  # None for an annual column

    @property
    def time_period(self) -> str:
        return f"{self.year}" if self.quarter is None else f"{self.year}K{self.quarter}"


def period_columns(columns: list[str], series_names: dict[str, str]) -> list[PeriodColumn]:
    """Wide columns named ``<series>_<YYYY>k<n>`` or ``<series>_<YYYY>``.

    ``series_names`` maps the lower-case column prefix to the series name.
    Raises when no column matches, as an extract without periods is not
    an extract of this kind.
    """
    prefixes = "|".join(re.escape(p) for p in sorted(series_names, key=len, reverse=True))
    pattern = re.compile(rf"^({prefixes})_(\d{{4}})(?:k([1-4]))?$", re.IGNORECASE)
    found = []
    for c in columns:
        m = pattern.match(c)
        if m:
            q = int(m.group(3)) if m.group(3) else None
            found.append(PeriodColumn(c, series_names[m.group(1).lower()], int(m.group(2)), q))
    if not found:
        raise ValueError(f"no period columns for series {sorted(series_names)}")
    return found


def newest_rows(df: DataFrame, keys: list[str], tag: str = "tag") -> DataFrame:
    """Rows of each key's greatest tag.

    The greatest tag per key comes from a hash aggregate that combines on
    the map side, and the rows are kept by a semi-join on (keys, tag).  A
    key repeated in every snapshot is therefore never gathered on one task:
    its older snapshots differ in the join key and spread over partitions.
    """
    latest = df.groupBy(*keys).agg(F.max(tag).alias(tag))
    return df.join(latest, [*keys, tag], "left_semi")


def largest_per_key(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per key with the largest non-NULL ``value`` (NULL if none)."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def pack_periods(df: DataFrame, ids: list[str], columns: list[PeriodColumn], name: str = "cells") -> DataFrame:
    """Keeps ``ids`` and packs the period columns into one array column.

    A row of a few fields instead of hundreds keeps the operators that
    follow inside whole-stage code generation, which Spark turns off for
    very wide rows.
    """
    return df.select(*ids, F.array(*[F.col(f"`{p.column}`").cast("string") for p in columns]).alias(name))


def unpack_periods(df: DataFrame, ids: list[str], columns: list[PeriodColumn], name: str = "cells") -> DataFrame:
    """Melts a packed array into rows of (ids, series, time_period, year, q, cell).

    ``posexplode`` yields each cell with its position, and the series and
    period of a position are looked up in constant arrays.  NULL cells are
    kept as rows.  Rows are generated per input row, so the input's
    partitioning carries over.
    """
    pos = F.col("__pos") + 1
    lookups = {
        "series": F.array(*[F.lit(p.series) for p in columns]),
        "time_period": F.array(*[F.lit(p.time_period) for p in columns]),
        "year": F.array(*[F.lit(p.year) for p in columns]),
        "q": F.array(*[F.lit(p.quarter).cast("int") for p in columns]),
    }
    out = df.select(*ids, F.posexplode(name).alias("__pos", "cell"))
    return out.select(*ids, *[F.element_at(arr, pos).alias(k) for k, arr in lookups.items()], "cell")


def pair_by_period(
    df: DataFrame, ids: list[str], columns: list[PeriodColumn], name: str, series: list[str]
) -> DataFrame:
    """Melts a packed array into one row per period with one cell column per series.

    For a wide extract holding several series over the same periods, this
    yields (ids, time_period, year, q, <series>...) directly, without a
    melt to one row per cell and a pivot back.
    """
    periods = sorted({(p.year, p.quarter or 0) for p in columns})
    index = {(p.series, p.year, p.quarter or 0): i + 1 for i, p in enumerate(columns)}
    cells = F.col(name)
    per_series = []
    for s in series:
        picks = [F.element_at(cells, index[(s, y, q)]) if (s, y, q) in index else F.lit(None).cast("string")
                 for y, q in periods]
        per_series.append(F.array(*picks).alias(s))
    zipped = df.select(*ids, *per_series)
    out = zipped.select(*ids, F.posexplode(F.arrays_zip(*[F.col(s) for s in series])).alias("__pos", "__c"))
    pos = F.col("__pos") + 1
    years = F.array(*[F.lit(y) for y, _ in periods])
    quarters = F.array(*[F.lit(q if q else None).cast("int") for _, q in periods])
    return out.select(
        *ids,
        F.element_at(years, pos).alias("year"),
        F.element_at(quarters, pos).alias("q"),
        *[F.col(f"__c.{s}").alias(s) for s in series],
    )


def repeat_to_quarters(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Each row with a year becomes four rows, one per quarter.

    Adds ``quarter`` (``YYYYQn``) and ``quarter_start``; NULL years are
    dropped, NULL values kept.
    """
    y = F.col(year_col)
    out = df.filter(y.isNotNull()).withColumn("__q", F.explode(F.sequence(F.lit(1), F.lit(4))))
    return (
        out.withColumn("quarter", F.concat(y.cast("string"), F.lit("Q"), F.col("__q").cast("string")))
        .withColumn("quarter_start", quarter_start_of(y, F.col("__q")))
        .drop("__q")
    )


def pivot_series(
    df: DataFrame,
    keys: list[str],
    series_col: str,
    value_col: str,
    series_to_column: dict[str, str],
) -> DataFrame:
    """One row per key, one column per requested series.

    Conditional aggregation over a fixed list of series, which is what
    ``pivot`` with given values compiles to, without its extra job.  A
    series absent from the data still gives a NULL column, so the schema
    is stable.  Rows whose series are all NULL are dropped.  Within a key
    a series holds one value; should it hold several, the largest is
    taken.
    """
    aggs = [
        F.max(F.when(F.col(series_col) == s, F.col(value_col))).cast("double").alias(c)
        for s, c in series_to_column.items()
    ]
    out = df.filter(F.col(value_col).isNotNull()).groupBy(*keys).agg(*aggs)
    any_value = None
    for c in series_to_column.values():
        any_value = F.col(c).isNotNull() if any_value is None else (any_value | F.col(c).isNotNull())
    return out.filter(any_value)
