"""Benchmark passages in documents, found by winnowing.

Both sides keep, of every few consecutive k-word hashes, only the least.  Two texts that share a long
enough run of words keep the same hash inside it, so looking up a document's kept hashes among those of
the benchmark misses no shared run.  Each hit is then extended word by word on both sides.

The benchmark is cut into blocks of bounded size.  Each block goes to all executors, where one pass over
the documents searches it; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.llm.words import ALPHANUMERIC, mix, runs_of, slices, split_words

#: Words in a hashed k-gram.
GRAM = 5
#: Bytes of benchmark text that one pass over the documents searches at most, unless one item is longer.
BLOCK_BYTES = 16 << 20


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash (the last of equals) of every ``window`` consecutive ones."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(1))


@dataclass
class _Block:
    """Benchmark items: their ids and words, and per length of run the hashes to look up, in order."""

    ids: list[str]
    words: np.ndarray
    #: run length -> (hashes in order, item of each, position of each in ``words``)
    lookup: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    item_ends: np.ndarray


def _block(ids: list[str], texts: list[str | None], width: int) -> _Block:
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for item, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        own = words.hashes[a:b]
        if len(own) >= width:
            grams = runs_of(own, GRAM)
            seen = set()
            for p in winnow(grams, width - GRAM + 1):
                # Equal surroundings give equal hits: one entry for them is enough.
                around = own[max(0, p - width + GRAM) : p + width].tobytes()
                if (around, min(p, width - GRAM)) not in seen:
                    seen.add((around, min(p, width - GRAM)))
                    found.setdefault(GRAM, []).append((int(grams[p]), item, int(a + p)))
        elif len(own):
            found.setdefault(-len(own), []).append((int(runs_of(own, len(own))[0]), item, int(a)))
    lookup = {}
    for n, rows in found.items():
        rows.sort()
        lookup[n] = (
            np.array([r[0] for r in rows], np.uint64),
            np.array([r[1] for r in rows], np.int64),
            np.array([r[2] for r in rows], np.int64),
        )
    return _Block(ids, words.hashes, lookup, words.offsets[1:])


def _meetings(wanted: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with ``wanted[i] == keys[j]``; keys are in order."""
    low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    n = high - low
    i = np.repeat(np.arange(len(wanted)), n)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + low[i]


def _hits(own: np.ndarray, block: _Block, width: int) -> tuple[np.ndarray, set[int]]:
    """Which words of a document lie in a window of an item, and the items with such windows."""
    edges, items = np.zeros(len(own) + 1, np.int64), set()
    for n, (keys, of, at) in block.lookup.items():
        grams = runs_of(own, abs(n))
        positions = np.arange(len(grams)) if n < 0 else winnow(grams, width - GRAM + 1)
        i, j = _meetings(grams[positions], keys)
        if not len(i):
            continue
        start, there, item = positions[i], at[j], of[j]
        end = start + abs(n)
        if n > 0:
            first, last = np.r_[0, block.item_ends[:-1]][item], block.item_ends[item]
            left, right = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
            for grown, step in ((left, -1), (right, 1)):
                going = np.ones(len(i), bool)
                for k in range(width - GRAM):
                    a = start - 1 - k if step < 0 else end + k
                    b = there - 1 - k if step < 0 else there + GRAM + k
                    going &= (a >= 0) & (a < len(own)) & (b >= first) & (b < last)
                    going[going] = own[a[going]] == block.words[b[going]]
                    grown += going
            long = left + right + GRAM >= width
            start, end, item = (start - left)[long], (end + right)[long], item[long]
        np.add.at(edges, start, 1)
        np.add.at(edges, end, -1)
        items.update(item.tolist())
    return np.cumsum(edges[:-1]) > 0, items


def _print(own: np.ndarray) -> int:
    """A fingerprint of a sequence of words."""
    return int(mix(own + np.arange(len(own), dtype=np.uint64)).sum()) >> 1


def _search(block: _Block, width: int, every: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            rows = {"doc": [], "print": [], "n_words": [], "hits": [], "items": []}
            for doc, a, b in zip(batch.column("doc").to_pylist(), words.offsets[:-1], words.offsets[1:]):
                hit, items = _hits(words.hashes[a:b], block, width)
                if every or items:
                    rows["doc"].append(doc)
                    rows["print"].append(_print(words.hashes[a:b]))
                    rows["n_words"].append(int(b - a))
                    rows["hits"].append(np.flatnonzero(hit))
                    rows["items"].append(sorted({block.ids[x] for x in items}))
            yield pa.RecordBatch.from_pydict(
                rows,
                schema=pa.schema(
                    {
                        "doc": pa.int64(),
                        "print": pa.int64(),
                        "n_words": pa.int64(),
                        "hits": pa.list_(pa.int64()),
                        "items": pa.list_(pa.string()),
                    }
                ),
            )

    return run


def _blocks(items: DataFrame, width: int) -> Iterator[_Block]:
    """The benchmark's items in blocks; the driver holds one at a time."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row.item)
        texts.append(row.text)
        size += len(row.text or "")
        if size >= BLOCK_BYTES:
            yield _block(ids, texts, width)
            ids, texts, size = [], [], 0
    yield _block(ids, texts, width)


def contaminated_words(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 10,
) -> DataFrame:
    """Per document: (id, ``n_words``, ``hits``: positions of hit words, ``items``: ids of found items).

    Words are runs of ASCII letters and digits and of characters above 127, A to Z in lower case.  A word
    is hit when it lies in an occurrence of ``width`` consecutive words of an item; a shorter item is
    searched as a whole.  ``items`` holds distinct ids as text, in text order.

    Null and empty texts have no words and no hits.  Items without an id or without words are never found.
    Rows of documents that repeat an id, or lack one, are each judged on their own text.  ``width`` must
    exceed the length of a hashed k-gram, 5.
    """
    if width <= GRAM:
        raise ValueError(f"width must exceed {GRAM}")
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    kind = "doc long, print long, n_words long, hits array<long>, items array<string>"
    first, *later = (
        texts.mapInArrow(_search(block, width, every=not i), kind)
        for i, block in enumerate(_blocks(items.where("item is not null and text is not null"), width))
    )
    if later:
        union = lambda name: F.array_distinct(F.flatten(F.collect_list(name)))
        more = (
            reduce(DataFrame.unionAll, later)
            .groupBy(F.col("doc").alias("d"), F.col("print").alias("p"))
            .agg(union("hits").alias("more_hits"), union("items").alias("more_items"))
        )
        both = lambda a, b: F.array_sort(F.array_union(a, F.coalesce(b, F.slice(a, 1, 0))))
        first = first.join(more, F.col("doc").eqNullSafe(F.col("d")) & (F.col("print") == F.col("p")), "left").select(
            "doc", "n_words", both("hits", "more_hits").alias("hits"), both("items", "more_items").alias("items")
        )
    return first.select(F.col("doc").alias(id_col), "n_words", "hits", "items")
