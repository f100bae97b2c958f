"""Profiles of landed files and derived tables.

Profiles of several tables are computed as one small aggregate per table
and stacked with ``unionByName``; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.functions import dataset_of, parse_date, parse_number, series_key
from quartet.operators.quantiles import exact_percentiles

RATE_SERIES_PARTS = ["instrument_type", "tenor", "unit_measure", "collection"]


def rate_quarantine(rate_obs: DataFrame) -> DataFrame:
    """Rate lines that cannot become facts, counted per file and reason.

    Reasons are tested independently, so a line may count under several.
    """
    no_series = None
    for c in RATE_SERIES_PARTS:
        m = F.col(c).isNull()
        no_series = m if no_series is None else (no_series | m)
    reasons = F.filter(
        F.array(
            F.when(parse_date("time_period").isNull(), F.lit("no_date")),
            F.when(no_series, F.lit("no_series")),
            F.when(parse_number("obs_value").isNull(), F.lit("no_value")),
        ),
        lambda r: r.isNotNull(),
    )
    exploded = rate_obs.select("source_file", F.explode(reasons).alias("reason"))
    return exploded.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_rate_lines(rate_obs: DataFrame) -> DataFrame:
    """Files holding exactly repeated lines, and how many extra copies each has.

    Grouping compares NULL equal to NULL.  It shuffles each different line
    once, by its content and not by file, so one large file is spread over
    many tasks.  Keys are counted over the lines that are left.
    """
    lines = rate_obs.groupBy(*rate_obs.columns).agg(F.count(F.lit(1)).alias("__copies"))
    key = F.struct(*[F.col(c) for c in RATE_SERIES_PARTS + ["time_period"]])
    out = lines.groupBy("source_file").agg(
        F.sum(F.col("__copies") - 1).alias("repeated_lines"),
        F.count_distinct(key).alias("distinct_keys"),
    )
    return out.filter(F.col("repeated_lines") > 0)


def raw_extract_profile(rate_obs: DataFrame, hpi_extract: DataFrame, cpi_extract: DataFrame) -> DataFrame:
    """Shape, time-code range and distinct regions of every landed file."""
    tp = F.when(F.trim("time_period") != "", F.col("time_period"))
    rates = rate_obs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(tp).alias("time_min_code"),
        F.max(tp).alias("time_max_code"),
    ).select(
        "source_file", "row_count", F.lit(len(rate_obs.columns)).alias("column_count"),
        "time_min_code", "time_max_code", F.lit(None).cast("bigint").alias("distinct_regions"),
    )
    hpi = hpi_extract.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("region").alias("distinct_regions"),
    ).select(
        "source_file", "row_count", F.lit(len(hpi_extract.columns)).alias("column_count"),
        F.lit(None).cast("string").alias("time_min_code"), F.lit(None).cast("string").alias("time_max_code"),
        "distinct_regions",
    )
    cpi = cpi_extract.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count")).select(
        "source_file", "row_count", F.lit(len(cpi_extract.columns)).alias("column_count"),
        F.lit(None).cast("string").alias("time_min_code"), F.lit(None).cast("string").alias("time_max_code"),
        F.lit(None).cast("bigint").alias("distinct_regions"),
    )
    out = rates.unionByName(hpi).unionByName(cpi)
    return out.select(
        "source_file", dataset_of("source_file").alias("dataset"), "row_count",
        F.col("column_count").cast("int"), "time_min_code", "time_max_code", "distinct_regions",
    )


def time_coverage(tables: dict[str, tuple[DataFrame, str, str | None]]) -> DataFrame:
    """Per table: rows, share with a parsed period, first and last period, distinct series.

    ``tables`` maps a name to (table, period column, series column or None).
    """
    parts = []
    for name, (df, period, series) in tables.items():
        out = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.avg(F.col(period).isNotNull().cast("double")), F.lit(0.0)).alias("parsed_share"),
            F.min(F.col(period)).cast("string").alias("first_period"),
            F.max(F.col(period)).cast("string").alias("last_period"),
            (F.count_distinct(series) if series else F.lit(None).cast("bigint")).alias("distinct_series"),
        )
        parts.append(out.select(F.lit(name).alias("table_name"), "*"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def profile_keys(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table and key column: shape, NULLs in the column and rows beyond the first per key.

    A key column that the table lacks has a NULL count, and repeated keys are then not counted for that table.
    Rows are grouped by key first, which keeps a table's own partitioning where that follows from the key.
    """
    parts = []
    unknown = F.lit(None).cast("bigint")
    for name, (df, keys) in tables.items():
        held = [k for k in keys if k in df.columns]
        by_key = df.groupBy(*[F.col(k).alias(f"key_{keys.index(k)}") for k in held]).agg(F.count(F.lit(1)).alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0))
        agg = by_key.agg(
            total("n").alias("rows"),
            (F.count(F.lit(1)) if held == keys else unknown).alias("distinct_keys"),
            *[
                (total(F.when(F.col(f"key_{i}").isNull(), F.col("n"))) if k in held else unknown).alias(f"null_{i}")
                for i, k in enumerate(keys)
            ],
        )
        per_key = F.array(*[
            F.struct(F.lit(k).alias("key_column"), F.col(f"null_{i}").alias("null_count"))
            for i, k in enumerate(keys)
        ])
        rows = agg.select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("cols"),
            (F.col("rows") - F.col("distinct_keys")).alias("duplicate_key_rows"), F.inline(per_key),
        )
        parts.append(rows.select("table_name", "key_column", "rows", "cols", "null_count", "duplicate_key_rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def file_key_columns(rows: DataFrame, keys: list[str], layouts: dict[str, list[str]]) -> DataFrame:
    """Per file and key column: lines, NULLs and distinct values; the last two are NULL where the file lacks the column.

    ``layouts`` has the columns of every file, also of those without lines.
    """
    held = F.col("n_null").isNotNull()
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[
            F.struct(F.lit(k).alias("key_column"), F.count_if(F.col(k).isNull()).alias("n_null"),
                     F.approx_count_distinct(k).alias("n_values"))
            for k in keys
        ]).alias("k"),
    )
    counted = per_file.select("source_file", "rows", F.inline("k"))
    cells = [(name, k, k in columns) for name, columns in layouts.items() for k in keys]
    files = rows.sparkSession.createDataFrame(cells, "source_file string, key_column string, present boolean")
    present = F.col("present")
    return files.join(counted, ["source_file", "key_column"], "left").select(
        "source_file", "key_column", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(present, F.when(held, F.col("n_null")).otherwise(0)).alias("null_count"),
        F.when(present, F.when(held, F.col("n_values")).otherwise(0)).alias("values_estimate"),
    )


def _stack_measures(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name"), F.col(m).cast("double").alias("m"))
             for name, (df, m) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _for_every_table(tables: dict[str, tuple[DataFrame, str]], profile: DataFrame) -> DataFrame:
    """One row per table, also for one without rows; its counts are left NULL."""
    spark = profile.sparkSession
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, tables))).alias("table_name"))
    return names.join(profile, "table_name", "left")


def value_sanity(tables: dict[str, tuple[DataFrame, str]], k: float = 3.0) -> DataFrame:
    """Range and outlier profile of each table's measure, fences at ``k`` interquartile ranges.

    Quartiles are exact (linear interpolation between order statistics) and
    computed without gathering a table's values in one task.
    The per-table fences, one row per table, are broadcast back to count
    the measures outside them.
    """
    m = _stack_measures(tables).checkpoint()  # read four times below
    stats = m.groupBy("table_name").agg(
        F.count_if(F.col("m").isNull()).alias("missing"),
        F.count_if(F.col("m") < 0).alias("negative_count"),
        F.min("m").alias("min"),
        F.max("m").alias("max"),
    ).join(exact_percentiles(m, ["table_name"], "m", [0.25, 0.75]), "table_name", "left").select(
        "table_name", "missing", "negative_count", "min", "max",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1")) \
     .withColumn("fence_lo", F.col("q1") - F.lit(k) * F.col("iqr")) \
     .withColumn("fence_hi", F.col("q3") + F.lit(k) * F.col("iqr"))
    flagged = m.join(F.broadcast(stats.select("table_name", "fence_lo", "fence_hi")), "table_name") \
        .groupBy("table_name").agg(
            F.count_if((F.col("m") < F.col("fence_lo")) | (F.col("m") > F.col("fence_hi"))).alias("n_out")
        )
    out = _for_every_table(tables, stats.join(flagged, "table_name", "left"))
    count = lambda name: F.coalesce(name, F.lit(0))
    return out.select(
        "table_name", count("missing").alias("missing"), count("negative_count").alias("negative_count"), "min", "max", "q1", "q3", "iqr", "fence_lo", "fence_hi",
        count("n_out").alias("outliers"),
    )


def approx_value_quartiles(tables: dict[str, tuple[DataFrame, str]], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of each table's measure.

    ``percentile_approx`` keeps a fixed-size sketch per group; its rank
    error is at most n / ``accuracy``.
    """
    m = _stack_measures(tables)
    sketches = m.groupBy("table_name").agg(
        F.count("m").alias("n"),
        F.percentile_approx("m", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return _for_every_table(tables, sketches).select("table_name", F.coalesce("n", F.lit(0)).alias("n"), F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
             F.col("q")[2].alias("q3"))


def approx_distinct_per_file(rate_obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series and dates per landed rate file (HyperLogLog++)."""
    sid = series_key(*RATE_SERIES_PARTS)
    return rate_obs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(sid, rsd).alias("series_estimate"),
        F.approx_count_distinct("time_period", rsd).alias("date_estimate"),
    )
