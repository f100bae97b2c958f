"""Snapshot history: what each landed file changed, added or was late with.

Every landed file repeats facts of earlier files.  These jobs compare
consecutive snapshots of the same key.  Repeated lines within a file are
folded first by a map-side-combining aggregate on (key, tag), so a key's
window then holds at most one row per landed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartet.functions import parse_number, quarter_label, snapshot_tag
from quartet.operators.reshape import pack_periods, period_columns
from quartet.plans.facts import ENTITY, HPI_SERIES, _valid_hpi, typed_rates


def _rate_keys(rate_obs: DataFrame) -> DataFrame:
    t = typed_rates(rate_obs)
    return t.filter(F.col("series_id").isNotNull() & F.col("date").isNotNull()).select(
        "source_file", "tag", "series_id", "date", "rate"
    )


def rate_vintage_revisions(rate_obs: DataFrame) -> DataFrame:
    """Every daily rate value a later file changed, against the previous file holding it."""
    per_file = _rate_keys(rate_obs).groupBy("series_id", "date", "tag").agg(F.max("rate").alias("v"))
    w = Window.partitionBy("series_id", "date").orderBy("tag")
    pairs = per_file.select(
        "series_id", "date",
        F.lag("tag").over(w).alias("old_tag"), F.col("tag").alias("new_tag"),
        F.lag("v").over(w).alias("old_rate"), F.col("v").alias("new_rate"),
    )
    return pairs.filter(
        F.col("old_rate").isNotNull() & F.col("new_rate").isNotNull() & (F.col("old_rate") != F.col("new_rate"))
    ).select("series_id", "date", "old_tag", "new_tag", "old_rate", "new_rate",
             (F.col("new_rate") - F.col("old_rate")).alias("revision"))


def hpi_vintage_revisions(hpi_extract: DataFrame) -> DataFrame:
    """Per entity, series and snapshot: quarters revised, newly published or withdrawn.

    All cells of an entity and snapshot stay in one array, the largest value
    where lines repeat.  Each array is compared, position by position, with
    that of the previous snapshot holding the entity.
    """
    cols = period_columns(hpi_extract.columns, HPI_SERIES)
    df = _valid_hpi(hpi_extract).withColumn("tag", snapshot_tag("source_file"))
    parsed = pack_periods(df, ENTITY + ["tag"], cols).select(*ENTITY, "tag", F.transform("cells", parse_number).alias("values"))
    lines = parsed.groupBy(*ENTITY, "tag").agg(F.collect_set("values").alias("lines"))
    largest = F.reduce(
        "lines", F.element_at("lines", 1), lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y))
    )
    w = Window.partitionBy(*ENTITY).orderBy("tag")
    folded = lines.select(*ENTITY, "tag", largest.alias("new"))
    paired = folded.select(
        *ENTITY, "tag", F.lag("tag").over(w).alias("previous_tag"), F.lag("new").over(w).alias("old"), "new"
    ).filter(F.col("previous_tag").isNotNull())

    names = list(dict.fromkeys(p.series for p in cols))
    places = F.array(*[F.array(*[F.lit(i + 1) for i, p in enumerate(cols) if p.series == name]) for name in names])
    per_series = paired.withColumn("cells", F.zip_with("old", "new", lambda a, b: F.struct(a.alias("old"), b.alias("new")))).select(
        *ENTITY, "tag", "previous_tag", "cells", F.posexplode(places).alias("n", "places")
    ).select(
        *ENTITY, F.element_at(F.array(*map(F.lit, names)), F.col("n") + 1).alias("series"), "tag", "previous_tag",
        F.transform("places", lambda i: F.element_at("cells", i)).alias("cells"),
    )
    differs = F.filter("cells", lambda c: c["old"] != c["new"])
    count = lambda test: F.size(F.filter("cells", test)).cast("long")
    return per_series.select(
        *ENTITY, "series", "tag", "previous_tag",
        F.size(differs).cast("long").alias("revised"),
        F.array_max(F.transform(differs, lambda c: F.abs(c["new"] - c["old"]))).alias("max_abs_revision"),
        count(lambda c: c["old"].isNull() & c["new"].isNotNull()).alias("newly_published"),
        count(lambda c: c["old"].isNotNull() & c["new"].isNull()).alias("withdrawn"),
    )


def late_rate_rows(rate_obs: DataFrame) -> DataFrame:
    """Daily keys that first arrived in a later file although an earlier file covered their date.

    A file covers a series over its smallest to largest date for that
    series.  Coverage is expanded to one row per covered day, which is
    about as many rows as the file holds for the series, and stacked with
    the held keys; one aggregate per (series, date) then gives the first
    holding tag and the earliest covering tag.  No pairs of files or keys
    are formed.
    """
    keys = _rate_keys(rate_obs)
    spans = keys.groupBy("source_file", "tag", "series_id").agg(
        F.min("date").alias("d0"), F.max("date").alias("d1")
    )
    covered = spans.select(
        "series_id", F.explode(F.sequence("d0", "d1")).alias("date"), "tag", F.lit(False).alias("held")
    )
    held = keys.select("series_id", "date", "tag", F.lit(True).alias("held"))
    stacked = held.unionByName(covered)
    agg = stacked.groupBy("series_id", "date").agg(
        F.min(F.when(F.col("held"), F.col("tag"))).alias("first_tag"),
        F.min(F.when(~F.col("held"), F.col("tag"))).alias("earliest_covering_tag"),
    )
    return agg.filter(
        F.col("first_tag").isNotNull() & (F.col("earliest_covering_tag") < F.col("first_tag"))
    ).select("series_id", "date", "first_tag", "earliest_covering_tag")


def rate_at_quarter_start(fact_rate: DataFrame) -> DataFrame:
    """As-of lookup: each series' rate in force on the first day of each quarter it spans.

    Quarter starts are stacked with the observations and a forward fill per
    series carries the latest observation onto each quarter start; this is
    an as-of join without comparing every quarter with every day.
    """
    obs = fact_rate.filter(F.col("rate").isNotNull()).select("series_id", "date", "rate")
    span = obs.groupBy("series_id").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    first_q = F.when(F.trunc("d0", "quarter") == F.col("d0"), F.col("d0")).otherwise(
        F.add_months(F.trunc("d0", "quarter"), 3)
    )
    last_q = F.trunc("d1", "quarter")
    starts = span.select(
        "series_id",
        F.explode(
            F.when(first_q <= last_q, F.sequence(first_q, last_q, F.expr("INTERVAL 3 MONTHS")))
            .otherwise(F.array().cast("array<date>"))
        ).alias("date"),
    )
    stacked = obs.select("series_id", "date", "rate", F.col("date").alias("obs_date"), F.lit(0).alias("kind")) \
        .unionByName(starts.select("series_id", "date", F.lit(None).cast("double").alias("rate"),
                                   F.lit(None).cast("date").alias("obs_date"), F.lit(1).alias("kind")))
    w = Window.partitionBy("series_id").orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, 0)
    filled = stacked.select(
        "series_id", "date", "kind",
        F.last("obs_date", ignorenulls=True).over(w).alias("asof_date"),
        F.last("rate", ignorenulls=True).over(w).alias("asof_rate"),
    )
    return filled.filter(F.col("kind") == 1).select(
        "series_id",
        quarter_label("date").alias("quarter"),
        F.col("date").alias("quarter_start"),
        "asof_date",
        F.col("asof_rate").alias("rate"),
    )
