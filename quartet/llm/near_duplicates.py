"""Near-duplicate groups by SuperMinHash signatures, banding, verification and connected components.

Documents are linked when their sets of word shingles are similar enough; linked documents form groups.

1. One pass over the texts gives each document the size and a fingerprint of its shingle set and a
   SuperMinHash signature of one byte per register; of 256 that differ, one looks equal.  Exact copies
   share the fingerprint, so one document stands for all of them.
2. Signatures are cut into bands.  Documents with an equal band meet in a bucket.  Every member is first
   compared with the largest one only, which joins most of a group without looking at its pairs.
3. Buckets that still hold several groups are finished: members outside the bucket's first group are
   compared with everything from other groups that their sizes and signatures allow to be similar.
4. Every candidate is confirmed on both full shingle sets.

With the default bands, a pair exactly at the threshold shares no band with a probability of three in a million.  One
in 700 such pairs is set aside in step 3 because its signatures look too different, and far fewer of more similar pairs.
Groups only lose a document if this happens to all of its links.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.llm.components import components
from quartet.llm.superminhash import deviation, signature
from quartet.llm.words import NOT_SPACE, mix, runs_of, slices, split_words

REGISTERS, BAND_ROWS = 252, 6
#: Signatures this many standard deviations below the threshold are not worth a comparison.
DEVIATIONS = 3
#: Shingles of the pairs that are compared in one task at a time, about, and the pairs of one document among them.
CELL, SHARE = 1 << 22, 1 << 12


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct ``width``-word shingles of each text; a shorter text is one shingle, no words give none."""
    words = split_words(texts, NOT_SPACE)
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        yield np.unique(runs_of(words.hashes[a:b], min(width, b - a))) if b > a else words.hashes[:0]


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text"), width))
            prints = [(s.sum(), mix(s + np.uint64(1)).sum()) for s in sets]
            registers = [mix(signature(s, REGISTERS)).astype(np.uint8).view(np.int8) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": batch.column("doc"),
                    "size": pa.array([len(s) for s in sets], pa.int64()),
                    "print_a": pa.array(np.array([p[0] for p in prints], np.uint64).view(np.int64)),
                    "print_b": pa.array(np.array([p[1] for p in prints], np.uint64).view(np.int64)),
                    "registers": pa.array(registers, pa.list_(pa.int8())),
                }
            )

    return run


def _similar(width: int, percent: int):
    """The pairs of one cell whose shingle sets are similar enough; each text's set is built once."""

    def run(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        sets = defaultdict(list)  # an id may stand for several texts
        for batch in texts.to_batches():
            for doc, shingles in zip(batch.column("doc").to_pylist(), shingle_sets(batch.column("text"), width)):
                sets[doc].append(shingles)

        def alike(a: np.ndarray, b: np.ndarray) -> bool:
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared)

        ends = zip(pairs["u"].to_pylist(), pairs["v"].to_pylist())
        keep = [any(alike(a, b) for a in sets[u] for b in sets[v]) for u, v in ends]
        return pairs.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v, ``weight``: shingles of both) whose full shingle sets are similar enough.

    Pairs are dealt to cells, and a text is sent once to every cell that needs it, however many of its pairs lie
    there.  A pair goes by its end with fewer pairs, and the pairs of an end with very many go to several cells: no
    cell grows with the size of a group.
    """
    pairs = pairs.checkpoint()
    cells = (pairs.agg(F.sum("weight")).first()[0] or 0) // CELL + 1
    ends = pairs.select(F.col("u").alias("end")).unionAll(pairs.select("v")).groupBy("end").agg(F.count("*").alias("n"))
    dealt = pairs.join(ends.toDF("u", "n_u"), "u").join(ends.toDF("v", "n_v"), "v")
    by_u = F.col("n_u") <= F.col("n_v")
    part = F.pmod(F.xxhash64(F.when(by_u, F.col("v")).otherwise(F.col("u"))), F.ceil(F.least("n_u", "n_v") / SHARE))
    cell = F.pmod(F.xxhash64(F.when(by_u, F.col("u")).otherwise(F.col("v")), part), F.lit(cells))
    dealt = dealt.select("u", "v", cell.alias("cell")).checkpoint()
    wanted = dealt.select("cell", F.col("u").alias("doc")).unionAll(dealt.select("cell", "v")).distinct()
    sent = wanted.join(texts, "doc").select(F.col("cell").alias("at"), "doc", "text")
    return dealt.groupBy("cell").cogroup(sent.groupBy("at")).applyInArrow(_similar(width, percent), "u long, v long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The near-duplicate group of every document: (id, ``n_shingles``, ``component_id``, ``kept``).

    Words are runs of anything but ASCII white space, A to Z in lower case.  Two documents are linked
    when ``100 * |intersection| >= percent * |union|`` of their ``width``-word shingle sets.
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the document that has it.

    Null and empty texts have no shingles and are linked with nothing.  Rows that repeat an id are
    returned as often as they occur.  A row without an id is linked with nothing, has a null component
    and is kept.  Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(
        _signatures(width), "doc long, size long, print_a long, print_b long, registers array<byte>"
    ).checkpoint()

    prints = ["size", "print_a", "print_b"]
    models = (
        signed.where("size > 0 and doc is not null")
        .groupBy(*prints)
        .agg(F.min(F.struct("doc", "registers")).alias("m"))
        .select(*prints, "m.doc", "m.registers")
    ).checkpoint()
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND_ROWS - 1)),
        lambda i: F.xxhash64(i, F.slice("registers", i * BAND_ROWS + 1, F.lit(BAND_ROWS))),
    )
    banded = models.select("doc", "size", F.posexplode(bands).alias("place", "band"))
    largest = banded.groupBy("band").agg(F.max(F.struct("size", "doc")).alias("hub"), F.count("*").alias("members"))
    buckets = banded.join(largest.where("members > 1"), "band").select("band", "place", "doc", "size", "hub").checkpoint()

    near_size = "100 * least(size, other_size) >= {p} * greatest(size, other_size)".format(p=percent)
    pair = [F.least("doc", "other").alias("u"), F.greatest("doc", "other").alias("v"), F.expr("size + other_size").alias("weight")]
    first = (
        buckets.select("doc", "size", F.col("hub.doc").alias("other"), F.col("hub.size").alias("other_size"))
        .where("doc <> other")
        .where(near_size)
        .select(*pair)
        .distinct()
    )
    links = _confirmed(first, texts, width, percent).checkpoint()
    groups = components(links)

    labelled = buckets.join(groups, buckets.doc == groups.node, "left").select(
        "band", "place", "doc", "size", F.coalesce("component", "doc").alias("component")
    )
    leading = labelled.groupBy("band").agg(F.min("component").alias("leading"), F.max("component").alias("last"))
    open_rows = labelled.join(leading.where("leading <> last"), "band").join(models.select("doc", "registers"), "doc")
    open_rows = open_rows.checkpoint()
    other = open_rows.select(
        "band",
        F.col("doc").alias("other"),
        F.col("size").alias("other_size"),
        F.col("component").alias("other_component"),
        F.col("leading").alias("other_leading"),
        F.col("registers").alias("other_registers"),
    )
    equal = F.size(F.filter(F.zip_with("registers", "other_registers", lambda a, b: a == b), lambda same: same))
    least = percent / 100
    slack = F.array(*(F.lit(DEVIATIONS * deviation(least, 2**i, REGISTERS)) for i in range(25)))
    union = F.ceil(F.log2(F.least("size", "other_size") / least)).cast("int")  # its most, as a power of two
    rows = lambda name, i: F.slice(name, i * BAND_ROWS + 1, F.lit(BAND_ROWS))
    met_before = F.exists(
        F.slice(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_ROWS)), F.lit(1), F.col("place")),
        lambda i: rows("registers", i) == rows("other_registers", i),
    )
    rest = (
        open_rows.where("component <> leading")
        .join(other, "band")
        .where("component <> other_component and (doc < other or other_component = other_leading)")
        .where(near_size)
        .where(equal >= REGISTERS * (least - F.element_at(slack, F.least(union, F.lit(24)) + 1)))
        .where(~met_before)
        .select(*pair)
        .distinct()
    )
    more = _confirmed(rest, texts, width, percent)
    moved = components(more.unionAll(groups.select(F.col("node").alias("u"), F.col("component").alias("v"))))

    grouped = models.join(moved, models.doc == moved.node, "left").select(
        *prints, F.coalesce("component", "doc").alias("component")
    )
    own = F.col("size").eqNullSafe(0) | F.col("doc").isNull()
    return (
        signed.drop("registers")
        .join(grouped, prints, "left")
        .select(
            F.col("doc").alias(id_col),
            F.col("size").alias("n_shingles"),
            F.when(own, F.col("doc")).otherwise(F.col("component")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
