"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    ``upwards``: only neighbours above the node move; else only those below it, and the node itself.
    """
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if not upwards:
        both = both.where("v < u")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    if upwards:
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = both.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.unionAll(least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (``u``, ``v``: long) can reach, as (``node``, ``component``).

    Alternates moving the larger and the smaller neighbours of every node to its least neighbour, which
    ends in one star per component after about log(nodes) rounds.  A node with very many edges is
    reduced to a minimum before any shuffle and joined back, so it never meets in one task.  Loops and
    edges with a null end are ignored; nodes without another edge don't appear in the result.
    """
    stars = edges.select(F.col("u").cast("long"), F.col("v").cast("long")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        stars = _towards_least(_towards_least(stars, upwards=True), upwards=False).checkpoint()
