"""Streaming maintenance of the daily rate table, its change log and quarterly statistics.

Rate files arrive in a folder in any order.  A Structured Streaming file
source picks them up and ``foreachBatch`` merges each micro-batch into
three Parquet tables:

* the consolidated daily table, partitioned by year.  Rows are merged with
  ``max(struct(tag, rate, ...))`` per (series_id, date), the same rule as
  the batch build.  That merge is associative, commutative and idempotent,
  so files may arrive in any order, a replayed batch changes nothing, and
  the result equals the batch table;
* the change log, partitioned by a hash bucket of series_id.  The series
  a batch touched are recomputed from the consolidated table (a series
  holds one row per day, so this is bounded by the calendar) and only
  their buckets are rewritten;
* quarterly statistics, bucketed the same way, where only the quarters a
  batch touched (and the quarters of the days that follow touched days,
  whose change events may move) are recomputed.

Progress lives in the stream's checkpoint folder; after a stop the job
resumes from it.  Rows to be written are stored beside their table first,
so an overwrite never reads the files it replaces, and one that a stop
interrupts is finished when the job runs again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartet.functions import quarter_label
from quartet.operators.align import RATE_STATS_COLUMNS, quarterly_rate_stats
from quartet.plans.facts import RATE_ATTRIBUTES, RATE_COLUMNS, RATE_DATASET, fact_policy_rate, rate_rejects
from quartet.plans.rates import CHANGE_COLUMNS, fact_policy_rate_changes
from quartet.sources.tables import exists, finish_replacement, replace_partitions

RAW_RATE_COLUMNS = [
    "source_file", "freq", "freq_label", "instrument_type", "instrument_type_label", "tenor", "tenor_label",
    "unit_measure", "unit_measure_label", "decimals", "collection", "collection_label", "time_period",
    "obs_value", "calc_method", "calc_method_label",
]
RAW_RATE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_RATE_COLUMNS])


def _bucket(n: int):
    return F.pmod(F.xxhash64(F.col("series_id")), F.lit(n)).cast("int")


@dataclass
class RateTables:
    """Folders of the maintained tables and of the stream's progress."""

    root: str
    n_buckets: int = 16

    @property
    def daily(self) -> str:
        return f"{self.root}/fact_policy_rate"

    @property
    def changes(self) -> str:
        return f"{self.root}/fact_policy_rate_changes"

    @property
    def stats(self) -> str:
        return f"{self.root}/quarterly_rate_stats"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/fact_policy_rate_quarantine"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"


def merge_daily(existing: DataFrame | None, batch_facts: DataFrame) -> DataFrame:
    """Per (series_id, date), the row of the greatest tag, largest rate within it."""
    attrs = [dst for _, dst in RATE_ATTRIBUTES]
    both = batch_facts if existing is None else existing.select(*RATE_COLUMNS).unionByName(batch_facts)
    best = F.max(F.struct("tag", "rate", *attrs, "decimals")).alias("w")
    out = both.groupBy("series_id", "date").agg(best)
    return out.select(
        F.lit(RATE_DATASET).alias("dataset"), "series_id",
        *[F.col(f"w.{a}").alias(a) for a in attrs], F.col("w.decimals").alias("decimals"),
        "date", F.col("w.rate").alias("rate"), F.col("w.tag").alias("tag"),
    )


def at_once(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Runs writes of different tables at the same time, so that one uses the cores that another leaves idle.

    Returns when all have ended, and fails if one has failed.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        for running in [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]:
            running.result()


def upsert_batch(batch: DataFrame, batch_id: int, tables: RateTables) -> None:
    """Merges one micro-batch of raw rate lines into the maintained tables."""
    spark = batch.sparkSession
    finish_replacement(spark, tables.daily, "year")
    for path in (tables.changes, tables.stats):
        finish_replacement(spark, path, "bucket")
    raw = batch.select(*RAW_RATE_COLUMNS)
    at_once(spark, lambda: _set_rejects_aside(raw, batch_id, tables), lambda: _merge(spark, raw, tables))


def _set_rejects_aside(raw: DataFrame, batch_id: int, tables: RateTables) -> None:
    (
        rate_rejects(raw).withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(tables.quarantine)
    )


def _merge(spark: SparkSession, raw: DataFrame, tables: RateTables) -> None:
    new = fact_policy_rate(raw).checkpoint(eager=True)
    if new.isEmpty():
        return
    existing = None
    if exists(spark, tables.daily):
        years = new.select(F.year("date").alias("year")).distinct()
        existing = spark.read.parquet(tables.daily).join(years, "year", "left_semi").drop("year")
    replace_partitions(merge_daily(existing, new).withColumn("year", F.year("date")), tables.daily, "year")
    touched = new.select("series_id", "date")
    at_once(spark, lambda: _refresh_changes(spark, tables, touched), lambda: _refresh_stats(spark, tables, touched))


def _series_history(spark: SparkSession, tables: RateTables, touched: DataFrame) -> DataFrame:
    daily = spark.read.parquet(tables.daily).drop("year")
    return daily.join(touched.select("series_id").distinct(), "series_id", "left_semi")


def _replace_series_rows(
    spark: SparkSession, path: str, new_rows: DataFrame, replaced: DataFrame, keys: list[str], n: int
) -> None:
    """Replaces rows of ``replaced`` keys with ``new_rows`` in a bucketed table.

    Dynamic overwrite only replaces buckets that receive rows, so every
    rewritten bucket also gets one placeholder row (NULL ``series_id``)
    that readers drop; a bucket whose last rows vanish is emptied too.
    """
    new_rows = new_rows.withColumn("bucket", _bucket(n))
    buckets = replaced.select(_bucket(n).alias("bucket")).distinct()
    if exists(spark, path):
        old = spark.read.parquet(path).join(buckets, "bucket", "left_semi").filter(F.col("series_id").isNotNull())
        kept = old.join(replaced.select(*keys).distinct(), keys, "left_anti")
        rows = kept.unionByName(new_rows.select(*kept.columns))
    else:
        rows = new_rows
    placeholders = buckets.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != "bucket"], "bucket"
    )
    replace_partitions(rows.unionByName(placeholders), path, "bucket")


def _refresh_changes(spark: SparkSession, tables: RateTables, touched: DataFrame) -> None:
    history = _series_history(spark, tables, touched)
    changes = fact_policy_rate_changes(history)
    _replace_series_rows(spark, tables.changes, changes, touched.select("series_id").distinct(),
                         ["series_id"], tables.n_buckets)


def _refresh_stats(spark: SparkSession, tables: RateTables, touched: DataFrame) -> None:
    history = _series_history(spark, tables, touched)
    w = Window.partitionBy("series_id").orderBy("date")
    following = history.select("series_id", "date", F.lead("date").over(w).alias("next_date"))
    hit = following.join(touched, ["series_id", "date"], "left_semi")
    quarters = hit.select("series_id", quarter_label("date").alias("quarter")).unionByName(
        hit.filter(F.col("next_date").isNotNull()).select("series_id", quarter_label("next_date").alias("quarter"))
    ).distinct()
    stats = quarterly_rate_stats(history, ["series_id"]).join(quarters, ["series_id", "quarter"], "left_semi")
    _replace_series_rows(spark, tables.stats, stats, quarters, ["series_id", "quarter"], tables.n_buckets)


def run_rate_stream(
    spark: SparkSession,
    arrivals: str,
    tables: RateTables,
    files_per_batch: int | None = None,
    bytes_per_batch: int = 256 << 20,
) -> None:
    """Processes every file present in ``arrivals`` and stops; resumes from saved progress.

    ``arrivals`` may be a glob of landed Parquet files holding raw rate
    lines.  Every micro-batch rewrites the years and series it touches, and
    most files touch them all, so a backlog is taken in batches of about
    ``bytes_per_batch``, however many files that is, or of
    ``files_per_batch`` files if given.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    stream = spark.readStream.schema(RAW_RATE_SCHEMA).option(*limit).parquet(arrivals)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, tables))
        .option("checkpointLocation", tables.progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def daily_table(spark: SparkSession, tables: RateTables) -> DataFrame:
    return spark.read.parquet(tables.daily).select(*RATE_COLUMNS)


def change_table(spark: SparkSession, tables: RateTables) -> DataFrame:
    rows = spark.read.parquet(tables.changes).filter(F.col("series_id").isNotNull())
    return rows.select(*CHANGE_COLUMNS)


def stats_table(spark: SparkSession, tables: RateTables) -> DataFrame:
    rows = spark.read.parquet(tables.stats).filter(F.col("series_id").isNotNull())
    return rows.select("series_id", "quarter", *RATE_STATS_COLUMNS)
