"""Fact tables built from the landed extracts and rate files.

Each builder is a pure ``DataFrame -> DataFrame`` plan.  The wide extracts
are cut to each entity's newest snapshot *before* they are melted, so only
newest rows are shuffled, once, by entity; the melted rows keep that
partitioning for the panel's pivot and growth windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.functions import (
    normalize_quarter,
    parse_date,
    parse_int,
    parse_number,
    period_kind,
    quarter_start_of,
    quarter_start_from_label,
    series_key,
    snapshot_tag,
)
from quartet.operators.reshape import (
    largest_per_key,
    newest_rows,
    pack_periods,
    period_columns,
    repeat_to_quarters,
    unpack_periods,
)

HPI_DATASET = "hpi_40117"
CPI_DATASET = "cpi_40233"
RATE_DATASET = "policy_rate_daily"

# Lower-case column prefixes of the wide extracts and the series they hold.
HPI_SERIES = {"boligindeks": "Boligindeks", "sesjustboligindeks": "SesJustBoligindeks"}
CPI_SERIES = {"kpiindmnd": "KpiIndMnd"}

ENTITY = ["region_code", "boligtype_code"]

def hpi_entities(hpi_extract: DataFrame) -> DataFrame:
    """Adds the entity key: trimmed region and boligtype read as an integer."""
    return hpi_extract.withColumn("region_code", F.trim("region")).withColumn(
        "boligtype_code", parse_int("boligtype")
    )


def hpi_rejects(hpi_extract: DataFrame) -> DataFrame:
    """Extract rows left out of the facts, with the reason."""
    df = hpi_entities(hpi_extract)
    reason = F.concat_ws(
        ",",
        F.when(F.col("region_code").isNull() | (F.col("region_code") == ""), F.lit("bad_region")),
        F.when(F.col("boligtype_code").isNull(), F.lit("bad_boligtype")),
    )
    return (
        df.select("source_file", "region", "boligtype", reason.alias("reason"))
        .filter(F.col("reason") != "")
    )


def _valid_hpi(hpi_extract: DataFrame) -> DataFrame:
    df = hpi_entities(hpi_extract)
    return df.filter(
        F.col("region_code").isNotNull() & (F.col("region_code") != "") & F.col("boligtype_code").isNotNull()
    )


#: Price-index rows that one task melts: a row becomes some hundred panel rows, whatever its size on disk.
ROWS_PER_TASK = 1000


#: Entities whose names are sent to every task at most; more are joined by a shuffle.
BROADCAST_ENTITIES = 500_000


def newest_hpi_rows(hpi_extract: DataFrame, cols: list, as_of: str | None = None) -> tuple[DataFrame, int]:
    """Packed rows of each entity's newest snapshot up to tag ``as_of``, and how many there are.

    A first pass reads the key columns alone and counts newest rows per
    snapshot, at most one line per download.  Every row of the greatest tag
    is its entity's newest, so that part needs no join.  Older snapshots
    only give entities that no later one holds, usually few: their names are
    sent to the tasks, so wide rows are not shuffled to be left out.

    Both parts name their snapshots in a filter of the scan: a store
    partitioned by ``tag`` skips the folders of all other snapshots, plain
    Parquet files their row groups.
    """
    stored = "tag" if "tag" in hpi_extract.columns else "source_file"
    keys = _valid_hpi(hpi_extract.select("region", "boligtype", "source_file", *{stored} - {"source_file"}))
    keys = keys.select(*ENTITY, snapshot_tag("source_file").alias("__tag"), F.col(stored).alias("__snapshot"))
    if as_of is not None:
        keys = keys.where(F.col("__tag") <= as_of)
    found = newest_rows(keys, ENTITY, "__tag").groupBy("__tag", "__snapshot").agg(F.count("*").alias("rows")).collect()
    greatest = max((r["__tag"] for r in found), default=None)

    def packed(held: list) -> DataFrame:
        snapshots = hpi_extract.where(F.col(stored).isin([r["__snapshot"] for r in held]))
        rows = _valid_hpi(pack_periods(snapshots, ["source_file", "region", "boligtype"], cols))
        return rows.select(*ENTITY, snapshot_tag("source_file").alias("tag"), "cells")

    newest = packed([r for r in found if r["__tag"] == greatest]).where(F.col("tag") == greatest)
    if older := [r for r in found if r["__tag"] < greatest]:
        left = keys.groupBy(*ENTITY).agg(F.max("__tag").alias("tag")).where(F.col("tag") < greatest)
        few = sum(r.rows for r in older) <= BROADCAST_ENTITIES
        newest = newest.unionAll(packed(older).join(F.broadcast(left) if few else left, [*ENTITY, "tag"], "left_semi"))
    return newest, sum(r.rows for r in found)


def hpi_newest_packed(
    hpi_extract: DataFrame, as_of: str | None = None, in_order: bool = False
) -> tuple[DataFrame, list]:
    """Rows of each entity's newest snapshot, cells packed, shuffled once by entity.

    ``as_of`` keeps only snapshots whose tag is at most that text.  The
    cells of a row are packed into one array at the scan, and only newest
    rows are shuffled, by entity; dropping exact copies, melting,
    de-duplication and the panel's pivot and growth windows then all run
    within that partitioning.

    Packed rows compress well but melt into many, so the number of
    partitions follows from the number of rows, not from their bytes: a
    task's memory stays the same however large the extract is.  With
    ``in_order``, partitions hold ranges of entities, so that sorting what
    is built on them by entity needs no further shuffle.
    """
    cols = period_columns(hpi_extract.columns, HPI_SERIES)
    newest, n_rows = newest_hpi_rows(hpi_extract, cols, as_of)
    deal = newest.repartitionByRange if in_order else newest.repartition
    return deal(n_rows // ROWS_PER_TASK + 1, *ENTITY).dropDuplicates(), cols


def hpi_cells(hpi_extract: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per entity, series and period: the newest snapshot's largest non-NULL value."""
    newest, cols = hpi_newest_packed(hpi_extract, as_of)
    long = unpack_periods(newest, ENTITY + ["tag"], cols).withColumn("value", parse_number("cell"))
    return largest_per_key(long, ENTITY + ["tag", "series", "time_period"], "value")


def fact_hpi_long(hpi_extract: DataFrame, as_of: str | None = None) -> DataFrame:
    """Tidy price-index facts: one row per entity, series and quarter."""
    long = hpi_cells(hpi_extract, as_of)
    return long.select(
        F.lit(HPI_DATASET).alias("dataset"),
        "region_code",
        "boligtype_code",
        "series",
        "time_period",
        normalize_quarter("time_period").alias("quarter"),
        quarter_start_from_label("time_period").alias("quarter_start"),
        "value",
        "tag",
    )


def with_untyped_files(
    hpi_extract: DataFrame, untyped: list[str], build: Callable[[DataFrame], DataFrame], type_col: str
) -> DataFrame:
    """``build`` over price-index files of which some, named in ``untyped``, have no dwelling types.

    Those files are built on their own, so their regions are entities beside the typed ones, with a NULL ``type_col``.
    """
    lacking = F.col("source_file").isin(untyped)
    alone = build(hpi_extract.where(lacking).withColumn("boligtype", F.lit("0")))
    alone = alone.withColumn(type_col, F.lit(None).cast(alone.schema[type_col].dataType))
    if "boligtype" not in hpi_extract.columns:
        return alone
    return build(hpi_extract.where(~lacking)).unionByName(alone) if untyped else build(hpi_extract)


def fact_cpi_long(cpi_extract: DataFrame) -> DataFrame:
    """Annual consumer-price facts per period code and year, newest snapshot per code."""
    cols = period_columns(cpi_extract.columns, CPI_SERIES)
    df = cpi_extract.withColumn("maaned_code", F.trim("maaned")).withColumn("tag", snapshot_tag("source_file"))
    packed = pack_periods(df, ["maaned_code", "tag"], cols)
    newest = newest_rows(packed, ["maaned_code"]).dropDuplicates().drop("tag")
    long = unpack_periods(newest, ["maaned_code"], cols).withColumn("value", parse_number("cell"))
    long = largest_per_key(long, ["maaned_code", "series", "time_period", "year"])
    return long.select(
        F.lit(CPI_DATASET).alias("dataset"),
        "maaned_code",
        F.lit(None).cast("string").alias("maaned_label"),
        period_kind("maaned_code").alias("period_kind"),
        "series",
        F.col("year").cast("int").alias("year"),
        "time_period",
        "value",
    )


CPI_QUARTERLY_COLUMNS = [
    "dataset", "maaned_code", "maaned_label", "series", "year", "quarter", "quarter_start", "value", "method",
]


def fact_cpi_quarterly(cpi_long: DataFrame) -> DataFrame:
    """Each annual fact spread over the four quarters of its year."""
    out = repeat_to_quarters(cpi_long, "year").withColumn(
        "method", F.lit("annual_value_repeated_each_quarter")
    )
    return out.select(*CPI_QUARTERLY_COLUMNS)


def quarterly_cpi_from_months(cpi_long: DataFrame) -> DataFrame:
    """Consumer prices per quarter as the mean of its months; fewer than three ``n_months`` mark an incomplete one."""
    month = parse_int("maaned_code")
    rows = cpi_long.withColumn("month", month).where(F.col("month").between(1, 12))
    quarter = F.ceil(F.col("month") / 3).cast("int")
    by_quarter = rows.groupBy("year", quarter.alias("q")).agg(
        F.avg("value").alias("cpi_index"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("month"))).cast("int").alias("n_months"),
    )
    return by_quarter.select(
        F.format_string("%dQ%d", "year", "q").alias("quarter"),
        quarter_start_of(F.col("year"), F.col("q")).alias("quarter_start"),
        "cpi_index",
        "n_months",
    )


RATE_COLUMNS = [
    "dataset", "series_id", "freq_code", "freq_label", "instrument_type_code", "instrument_type_label",
    "tenor_code", "tenor_label", "unit_code", "unit_label", "collection_code", "collection_label",
    "decimals", "date", "rate", "tag",
]

# Raw rate columns and their names in the fact table.
RATE_ATTRIBUTES = [
    ("freq", "freq_code"),
    ("freq_label", "freq_label"),
    ("instrument_type", "instrument_type_code"),
    ("instrument_type_label", "instrument_type_label"),
    ("tenor", "tenor_code"),
    ("tenor_label", "tenor_label"),
    ("unit_measure", "unit_code"),
    ("unit_measure_label", "unit_label"),
    ("collection", "collection_code"),
    ("collection_label", "collection_label"),
]


def typed_rates(rate_obs: DataFrame) -> DataFrame:
    """Raw rate lines with series id, date, rate and tag; no line dropped.

    Code, label and ``decimals`` columns that the lines lack are added as NULL.
    """
    absent = [c for c in [*(src for src, _ in RATE_ATTRIBUTES), "decimals"] if c not in rate_obs.columns]
    return rate_obs.withColumns({c: F.lit(None).cast("string") for c in absent}).select(
        "*",
        series_key("instrument_type", "tenor", "unit_measure", "collection").alias("series_id"),
        parse_date("time_period").alias("date"),
        parse_number("obs_value").alias("rate"),
        parse_int("decimals").alias("decimals_int"),
        snapshot_tag("source_file").alias("tag"),
    )


def rate_rejects(rate_obs: DataFrame) -> DataFrame:
    """Rate lines that cannot become facts: no series id or no readable date."""
    t = typed_rates(rate_obs)
    reason = F.concat_ws(
        ",",
        F.when(F.col("series_id").isNull(), F.lit("no_series")),
        F.when(F.col("date").isNull(), F.lit("no_date")),
    )
    return t.filter(F.col("series_id").isNull() | F.col("date").isNull()).select(
        *rate_obs.columns, reason.alias("reason")
    )


def fact_policy_rate(rate_obs: DataFrame) -> DataFrame:
    """One typed row per (series_id, date); the greatest tag wins.

    Within that tag the largest non-NULL rate wins, and the row carrying it
    supplies the codes and labels.  A single grouped ``max(struct(...))``
    does this, partially aggregated before the shuffle, so a date repeated
    in every landed file is collapsed on the map side.
    """
    t = typed_rates(rate_obs).filter(F.col("series_id").isNotNull() & F.col("date").isNotNull())
    best = F.max(
        F.struct(
            F.col("tag"),
            F.col("rate"),
            *[F.col(src).alias(dst) for src, dst in RATE_ATTRIBUTES],
            F.col("decimals_int").alias("decimals"),
        )
    ).alias("w")
    out = t.groupBy("series_id", "date").agg(best)
    return out.select(
        F.lit(RATE_DATASET).alias("dataset"),
        "series_id",
        *[F.col(f"w.{dst}").alias(dst) for _, dst in RATE_ATTRIBUTES],
        F.col("w.decimals").alias("decimals"),
        "date",
        F.col("w.rate").alias("rate"),
        F.col("w.tag").alias("tag"),
    )


class LayoutError(ValueError):
    """Landed files lack a column that their facts can't do without."""


def require_columns(layouts: dict[str, list[str]], needed: tuple[str, ...] = ("time_period", "obs_value")) -> None:
    """Fails when a file lacks one of the ``needed`` columns; ``layouts`` has each file's columns."""
    lacking = {name: missing for name, columns in layouts.items() if (missing := set(needed) - set(columns))}
    if lacking:
        raise LayoutError(f"{len(lacking)} files lack columns: {dict(sorted(lacking.items())[:5])}")


def require_quarters(layouts: dict[str, list[str]]) -> None:
    """Fails when a price-index file has no quarter column; ``layouts`` has each file's columns."""
    for name, columns in sorted(layouts.items()):
        try:
            period_columns(columns, HPI_SERIES)
        except ValueError as error:
            raise LayoutError(f"{name}: {error}") from error


def rate_facts_by_column(rate_obs: DataFrame) -> DataFrame:
    """``fact_policy_rate`` for files of different layouts: codes, labels and ``decimals`` are taken column by column.

    Within the greatest tag of a (series_id, date), each column has its
    largest non-NULL value, whichever line holds it.
    """
    t = typed_rates(rate_obs).filter(F.col("series_id").isNotNull() & F.col("date").isNotNull())
    newest = lambda src, dst: F.max(F.struct("tag", src))[src].alias(dst)
    out = t.groupBy("series_id", "date").agg(
        *[newest(src, dst) for src, dst in RATE_ATTRIBUTES],
        newest("decimals_int", "decimals"), newest("rate", "rate"), F.max("tag").alias("tag"),
    )
    return out.withColumn("dataset", F.lit(RATE_DATASET)).select(*RATE_COLUMNS)


def daily_rates(rate_obs: DataFrame) -> DataFrame:
    """(series_id, date, rate) by the rule of ``fact_policy_rate``, without codes and labels.

    A narrower aggregate buffer than the full fact row, for plans that
    only need the rates, such as the quarterly rate context.
    """
    t = typed_rates(rate_obs).filter(F.col("series_id").isNotNull() & F.col("date").isNotNull())
    out = t.groupBy("series_id", "date").agg(F.max(F.struct("tag", "rate")).alias("w"))
    return out.select("series_id", "date", F.col("w.rate").alias("rate"))
