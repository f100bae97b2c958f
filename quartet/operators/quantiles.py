"""Exact percentiles of groups too large for one aggregation buffer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, shares: list[float], accuracy: int = 1000) -> DataFrame:
    """Percentiles with linear interpolation per group: ``keys``, ``n`` and ``q``, an array in the order of ``shares``.

    An approximate percentile, whose rank error is at most n / ``accuracy``,
    brackets each wanted rank.  Values below a bracket are only counted,
    those inside are put in order: a few thousandths of a large group.
    Groups of up to ``accuracy`` values are put in order whole.  NULL values
    are ignored.  The brackets, one row per group, are broadcast, so ``keys``
    must have few different values, such as calendar quarters.
    """
    known = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("__v"))
    slack = 3 / accuracy
    edges = [edge for p in shares for edge in (max(p - slack, 0.0), min(p + slack, 1.0))]
    bounds = known.groupBy(*keys).agg(
        F.count("__v").alias("n"), F.percentile_approx("__v", edges, accuracy).alias("__edges")
    )
    small = F.col("n") <= accuracy
    ranges = F.array(*[
        F.struct(
            F.lit(p).alias("share"),
            F.when(~small, F.col("__edges")[2 * i]).alias("low"),
            F.when(~small, F.col("__edges")[2 * i + 1]).alias("high"),
        )
        for i, p in enumerate(shares)
    ])
    at = known.join(F.broadcast(bounds), keys).select(*keys, "n", "__v", F.inline(ranges))
    inside = F.when(F.coalesce(F.col("__v") >= F.col("low"), F.lit(True)), F.col("__v"))
    counted = (
        at.where(F.coalesce(F.col("__v") <= F.col("high"), F.lit(True)))
        .groupBy(*keys, "n", "share", inside.alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    upwards = Window.partitionBy(*keys, "n", "share").orderBy(F.asc_nulls_first("v"))
    place = F.col("share") * (F.col("n") - 1)
    ranked = counted.withColumn("reached", F.sum("c").over(upwards)).groupBy(*keys, "n", "share").agg(
        F.min(F.when(F.col("reached") > F.floor(place), F.col("v"))).alias("below"),
        F.min(F.when(F.col("reached") > F.ceil(place), F.col("v"))).alias("above"),
    )
    part = place - F.floor(place)
    one = ranked.withColumn("x", (1 - part) * F.col("below") + part * F.col("above"))
    return one.groupBy(*keys, "n").agg(F.array(*[F.max(F.when(F.col("share") == p, F.col("x"))) for p in shares]).alias("q"))
