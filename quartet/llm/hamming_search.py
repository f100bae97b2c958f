"""Exact nearest neighbours of binary codes, by incremental multi-index hashing.

A code is cut into segments.  Two codes that differ in few bits agree in some segment up to very few, so
looking up all segment values within a small radius finds every near code.  The radius grows by one bit at a
time; a query leaves as soon as its k-th distance is within what the radius so far provably covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 16


def binary_codes(vectors: DataFrame, id_col: str, vector_col: str, segments: int = 2, seed: int = 9) -> DataFrame:
    """A code of ``16 * segments`` bits (at most 48) for each vector: its sides of random planes, as (``id``, ``code``).

    Vectors that are null, empty or hold a null or NaN have no code and are left out.
    """
    bits = SEGMENT * segments

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for vector in batch.column("vector"):
                x = np.array(vector.as_py() or [np.nan], float)
                if np.isnan(x).any():
                    codes.append(None)
                    continue
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(seed).normal(size=(len(x), bits))
                codes.append(int((x @ planes[len(x)] > 0) @ (1 << np.arange(bits))))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "code": pa.array(codes, pa.int64())})

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.mapInArrow(run, "id long, code long").where("id is not null and code is not null")


def _segment(code: Column, i: int) -> Column:
    return F.shiftright(code, SEGMENT * i).bitwiseAND(F.lit((1 << SEGMENT) - 1))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, segments: int = 2) -> DataFrame:
    """The ``k`` nearest other rows of each query: (``query_id``, ``rank``, ``neighbor_id``, ``distance`` in bits).

    ``codes`` and ``queries``: (``id``, ``code``).  Of equal distances the smaller id comes first.  Of the rows
    that share a code only the first k + 1 can be among a query's neighbours; so many are kept, and equal
    queries are searched once, which makes large groups of copies harmless.  With fewer than ``k`` other rows,
    all are returned.
    """
    per_code = Window.partitionBy("code").orderBy("id")
    first = codes.distinct().withColumn("n", F.row_number().over(per_code)).where(F.col("n") <= k + 1)
    known = first.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")).checkpoint()
    room = min(k + 1, known.select(F.size("ids").alias("n")).agg(F.sum("n")).first()[0] or 0)
    places = F.explode(F.array(*(F.struct(F.lit(i).alias("segment"), _segment(F.col("code"), i).alias("key")) for i in range(segments))))
    index = known.select("code", F.element_at("ids", 1).alias("least_id"), F.size("ids").alias("n"), places.alias("at")).select(
        "code", "least_id", "n", "at.segment", "at.key"
    ).checkpoint()

    open_queries = queries.select(F.col("code").alias("query")).distinct().checkpoint()
    best = open_queries.limit(0).selectExpr("query", "query as code", "0L as least_id", "0 as n", "0 as distance")
    results = []
    for radius in range(SEGMENT + 1):
        masks = [sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), radius)]
        probes = open_queries.withColumn("code", F.col("query")).select("query", places.alias("at")).select(
            "query", "at.segment", F.explode(F.lit(masks)).alias("mask"), F.col("at.key").alias("own")
        ).select("query", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("key"))
        apart = F.col("query").bitwiseXOR(F.col("code"))
        # A code is taken where it is first found: at its least segment distance, in the first such segment.
        new = F.lit(True)
        for i in range(segments):
            off = F.bit_count(_segment(apart, i))
            new &= F.when(F.lit(i) < F.col("segment"), off > radius).otherwise(off >= radius)
        found = probes.join(index, ["segment", "key"]).where(new)
        found = found.select("query", "code", "least_id", "n", F.bit_count(apart).alias("distance"))
        nearest = Window.partitionBy("query").orderBy("distance", "least_id")
        best = best.unionAll(found).withColumn("r", F.row_number().over(nearest)).where(F.col("r") <= k + 1).drop("r").checkpoint()

        covered = segments * (radius + 1) - 1
        done = best.where(F.col("distance") <= covered).groupBy("query").agg(F.sum("n").alias("rows")).where(F.col("rows") >= room)
        results.append(best.join(done, "query", "left_semi"))
        open_queries = open_queries.join(done, "query", "left_anti").checkpoint()
        best = best.join(done, "query", "left_anti")
        if open_queries.isEmpty():
            break
    every = results[0]
    for more in results[1:]:
        every = every.unionAll(more)
    rows = every.join(known, "code").select("query", "distance", F.explode("ids").alias("neighbor_id"))
    shortlist = Window.partitionBy("query").orderBy("distance", "neighbor_id")
    rows = rows.withColumn("r", F.row_number().over(shortlist)).where(F.col("r") <= k + 1)
    own = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct()
    final = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return (
        own.join(rows, "query")
        .where("query_id <> neighbor_id")
        .withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "neighbor_id", F.col("distance").cast("int").alias("distance"))
    )
