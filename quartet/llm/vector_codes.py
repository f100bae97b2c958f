"""Short codes for vectors: each vector is cut into parts, and a part is stored as the number of its nearest entry.

Each part has a codebook of entries, moved for a few rounds to the mean of the parts nearest to them.  Few parts change
their entry in a round.  For every part, the numbers of its nearest entries are kept with lower bounds on their
distances, in ascending order, and one more bound for all other entries.  When entries move, the bounds shrink by as
much.  Only entries whose bound doesn't exceed the distance to the part's present entry can have become nearer; these
are compared in integers, so that the result is the same as comparing all.  How many entries are kept follows from how
many the last round needed.

Between rounds, everything lies in tables of the shared folder; the driver holds codebooks only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.sources.tables import shared_folder

#: Entries kept for every part at first.
KEPT = 16
#: Components are cut to this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: More than the rounding errors of distances.
SLACK = 0.01


@dataclass
class Nearest:
    """Per part: its nearest entries, the present one first, with lower bounds; and one bound for all others."""

    entries: np.ndarray
    bounds: np.ndarray
    outside: np.ndarray

    @staticmethod
    def layout(parts: int, depth: int) -> np.dtype:
        return np.dtype([("entries", "u2", (parts, depth)), ("bounds", "f4", (parts, depth)), ("outside", "f4", (parts,))])


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance, exact, of every row of ``x`` to every entry."""
    largest = int(max(abs(x).max(initial=0), abs(entries).max(initial=0)))
    if 4 * x.shape[1] * largest**2 < 1 << 53:  # floating-point numbers hold such integers exactly
        a, b = x.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - e) ** 2).sum(1) for e in entries], 1)


def _below(x: np.ndarray) -> np.ndarray:
    """Numbers in single precision that aren't larger than the given ones."""
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def search_all(x: np.ndarray, entries: np.ndarray, depth: int) -> tuple[Nearest, np.ndarray]:
    """The nearest entries of each row by comparing all, and the squared distance of the first."""
    squares = squared_distances(x, entries)
    order = np.argsort(squares, axis=1, kind="stable")
    ranked = np.sqrt(np.take_along_axis(squares, order[:, : depth + 1], 1).astype(np.float64))
    outside = ranked[:, depth] if len(entries) > depth else np.full(len(x), np.inf)
    found = Nearest(order[:, :depth].astype(np.uint16), _below(ranked[:, :depth]), _below(outside))
    return found, np.take_along_axis(squares, order[:, :1], 1)[:, 0]


def search_again(x: np.ndarray, entries: np.ndarray, kept: Nearest, moved: np.ndarray, depth: int) -> tuple[Nearest, np.ndarray, np.ndarray]:
    """The nearest entries of each row after every entry has moved by the distance ``moved``.

    Also returned: the squared distance of the first entry, and how many of the kept ones a row needed; one more than
    were kept if entries outside of them had to be compared.
    """
    near = kept.entries.astype(np.int64)
    bounds = kept.bounds.astype(np.float64) - moved[near]
    outside = kept.outside.astype(np.float64) - moved.max()
    square = ((x - entries[near[:, 0]]) ** 2).sum(1)
    reach = np.sqrt(square.astype(np.float64))
    bounds[:, 0] = reach
    open_ = bounds <= reach[:, None] + SLACK
    everything = outside <= reach + SLACK
    needed = np.where(everything, near.shape[1] + 1, open_.sum(1))

    some = np.flatnonzero(~everything & (needed > 1))
    if len(some):
        listed = near[some]
        squares = ((x[some, None] - entries[listed]) ** 2).sum(2)
        order = np.lexsort((listed, squares))
        near[some] = np.take_along_axis(listed, order, 1)
        squares = np.take_along_axis(squares, order, 1)
        bounds[some], square[some] = np.sqrt(squares.astype(np.float64)), squares[:, 0]
    # The present entry stays in front; the others follow by their new bounds.
    order = 1 + np.argsort(bounds[:, 1:], axis=1, kind="stable")
    order = np.concatenate([np.zeros((len(x), 1), np.int64), order], 1)
    near, bounds = np.take_along_axis(near, order, 1), np.take_along_axis(bounds, order, 1)

    width = min(depth, near.shape[1])
    outside = np.minimum(outside, bounds[:, width:].min(1, initial=np.inf))
    found = Nearest(near[:, :width].astype(np.uint16), _below(bounds[:, :width]), _below(outside))
    if everything.any():
        fresh, square[everything] = search_all(x[everything], entries, width)
        found.entries[everything], found.bounds[everything], found.outside[everything] = fresh.entries, fresh.bounds, fresh.outside
    return found, square, needed


def _assign(books: np.ndarray, moved: np.ndarray | None, kept: int, depth: int):
    """Finds the nearest entry of every part; ``kept`` entries per part are known from the round before."""
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)
            new = np.zeros(batch.num_rows, Nearest.layout(parts, depth))
            needed, error = np.ones(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            if moved is not None:
                old = np.frombuffer(b"".join(batch.column("near").to_pylist()), Nearest.layout(parts, kept))
            for i, book in enumerate(books):
                if moved is None:
                    found, square = search_all(vectors[:, i], book, depth)
                else:
                    before = Nearest(*(old[name][:, i] for name in ("entries", "bounds", "outside")))
                    found, square, used = search_again(vectors[:, i], book, before, moved[i], depth)
                    needed = np.maximum(needed, used)
                new["entries"][:, i], new["bounds"][:, i], new["outside"][:, i] = found.entries, found.bounds, found.outside
                error += square
            codes = new["entries"][:, :, 0].astype(np.int32).reshape(-1)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * parts)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "label": batch.column("label"),
                    "vector": batch.column("vector"),
                    "codes": pa.ListArray.from_arrays(ends, pa.array(codes)),
                    "error": error,
                    "needed": needed,
                    "near": pa.array([row.tobytes() for row in new], pa.binary()),
                }
            )

    return run


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean, rounded down, of its parts; entries without parts stay."""
    parts, _, length = books.shape
    part = assigned.select("vector", F.posexplode("codes").alias("part", "entry"))
    at = lambda i: F.element_at("vector", F.col("part") * length + i + 1).cast("long")
    sums = part.groupBy("part", "entry").agg(F.count("*").alias("n"), *(F.sum(at(i)).alias(f"s{i}") for i in range(length)))
    books = books.copy()
    for part_, entry, n, *total in sums.collect():
        books[part_, entry] = [x // n for x in total]
    return books


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down, and cut to ``LARGEST``."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))).cast("int"))


def vector_codes(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: arrays (part, entry, component) of whole numbers.

    Components count in 1024ths, rounded down; those beyond 2 ** 17 count as that.  Codebooks start from the
    vectors with the smallest ids.  Equally near entries go by their number.

    Returned per vector: id, label, ``codes`` (one entry number per part) and ``error`` (squared distance to the
    entries, summed over the parts).  Vectors that are null or hold a null or non-finite component are left out;
    repeated rows are coded each, and other columns don't matter.  An empty table gives no rows and empty codebooks.
    Vectors must have one length, a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = vectors.where(F.col(vector_col).isNotNull() & F.forall(vector_col, finite))
    rows = sound.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_numbers(F.col(vector_col)).alias("vector"))
    first = np.array([r.vector for r in rows.orderBy("id", "vector").limit(entries).collect()], np.int64)
    if not len(first):
        return rows.selectExpr("id", "label", "cast(null as array<int>) as codes", "0L as error").toDF(id_col, label_col, "codes", "error"), first.reshape(parts, 0, 0)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    books = np.ascontiguousarray(first.reshape(len(first), parts, -1).swapaxes(0, 1))

    folder = f"{shared_folder(spark)}/vector-codes-{uuid.uuid4().hex}"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, vector array<int>, codes array<int>, error long, needed long, near binary"
    kept = depth = min(KEPT, len(first))
    moved, assigned = None, rows
    for number in range(rounds + 1):
        assigned.mapInArrow(_assign(books, moved, kept, depth), schema).write.parquet(f"{folder}/{number}")
        assigned = spark.read.parquet(f"{folder}/{number}")
        if number:
            _remove(spark, f"{folder}/{number - 1}")
        if number < rounds:
            old, books = books, _means(assigned, books)
            moved = np.sqrt(((books - old).astype(np.float64) ** 2).sum(2))
            kept = depth
            if number:
                # Enough for 99 of 100 vectors; the others compare all entries.
                enough = assigned.agg(F.percentile_approx("needed", 0.99)).first()[0]
                depth = min(depth, max(2, enough + 1))
    return assigned.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "codes", "error"), books


def _remove(spark: SparkSession, folder: str) -> None:
    """Deletes the table of a finished round, which this run wrote."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
