"""A quality profile of all landed rate files that each new file extends.

Every file is read once and leaves one small row: exact counts and extremes, a HyperLogLog sketch of its
(series, date) keys and a KLL sketch of its rates.  Such rows merge in any order, so the profile of all files up to a
tag comes from the stored rows alone, whichever file arrived first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quartet.plans.facts import typed_rates
from quartet.sources.tables import exists

#: Sizes of the sketches: keys are estimated within about 0.8 % (one standard error), ranks of rates within 0.3 %.
KEY_BITS, RATE_ITEMS = 14, 1000
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_SCHEMA = (
    "source_file string, tag string, files long, lines long, n_rates long, min_rate double, max_rate double, "
    "keys binary, rates binary, stored_at timestamp"
)


def file_profiles(rate_obs: DataFrame) -> DataFrame:
    """One row per landed file, its sketches empty if it has no keys or rates.  Repeated lines all count."""
    key = F.when(F.col("series_id").isNotNull() & F.col("date").isNotNull(), F.xxhash64("series_id", "date"))
    rows = typed_rates(rate_obs).select("source_file", "tag", key.alias("key"), "rate")
    return rows.groupBy("source_file", "tag").agg(
        F.lit(1).cast("long").alias("files"),
        F.count("*").alias("lines"),
        F.count("rate").alias("n_rates"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.hll_sketch_agg("key", KEY_BITS).alias("keys"),
        F.kll_sketch_agg_double("rate", RATE_ITEMS).alias("rates"),
    )


def stored_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The newest profile of each file in the folder ``store``; none if there is no such folder."""
    if not exists(spark, store):
        return spark.createDataFrame([], _SCHEMA)
    rows = spark.read.schema(_SCHEMA).parquet(store)
    newest = F.max_by(F.struct(*rows.columns), "stored_at")
    return rows.groupBy("source_file").agg(newest.alias("p")).select("p.*")


def add_files(rate_obs: DataFrame, store: str) -> list[str]:
    """Profiles the files of ``rate_obs`` that ``store`` lacks, and returns their names.

    Of all other files only the names are read.  A file whose number of lines differs from its profile's was
    landed again and is profiled anew.  A stop in mid-write leaves some files without a profile; the next call
    adds them.
    """
    known = stored_profiles(rate_obs.sparkSession, store).select("source_file", "lines")
    landed = rate_obs.groupBy("source_file").agg(F.count("*").alias("lines"))
    new = [r.source_file for r in landed.join(known, ["source_file", "lines"], "left_anti").collect()]
    if new:
        profiles = file_profiles(rate_obs.where(F.col("source_file").isin(new)))
        profiles.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(store)
    return sorted(new)


def _merged(over: WindowSpec | None = None) -> list[Column]:
    """Aggregates that merge profiles, of a group or along a window."""
    merges = {
        "files": F.sum("files"), "lines": F.sum("lines"), "n_rates": F.sum("n_rates"),
        "min_rate": F.min("min_rate"), "max_rate": F.max("max_rate"),
        "keys": F.hll_union_agg("keys"), "rates": F.kll_merge_agg_double("rates", RATE_ITEMS),
    }
    return [(merge if over is None else merge.over(over)).alias(name) for name, merge in merges.items()]


def running_profile(profiles: DataFrame) -> DataFrame:
    """Per tag, the profile of all files whose tag is at most this one; files without a tag are left out.

    Profiles are merged along each calendar month first, and what the months before add up to is joined to them.
    The only window over everything therefore has one row per month, however many files there are.
    """
    month = F.substring("tag", 1, 6).alias("month")
    tags = profiles.where("tag is not null").groupBy("tag").agg(*_merged()).select(month, "*")
    within = Window.partitionBy("month").orderBy("tag").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    so_far = tags.select("month", "tag", *_merged(within))
    before = tags.groupBy("month").agg(*_merged()).select("month", *_merged(earlier))
    parts = so_far.unionByName(so_far.select("month", "tag").join(before, "month").where("files is not null").select(*so_far.columns))
    whole = parts.groupBy("tag").agg(*_merged())
    quartile = lambda p: F.when(F.col("n_rates") > 0, F.kll_sketch_get_quantile_double("rates", F.lit(p)))
    return whole.select(
        "tag", "files", "lines", "n_rates", "min_rate", "max_rate",
        F.hll_sketch_estimate("keys").alias("keys_estimate"),
        *(quartile(p).alias(name) for name, p in QUARTILES.items()),
    )
