"""Phrases whose words occur together more often than their parts suggest, counted in quotient filters.

A phrase of ``w`` words is a row of ``w`` 64-bit word ids.  An invertible permutation spreads these rows evenly.  The
first bytes of a permuted row are its quotient, all others its remainder.  Each task sends one run per quotient:
the sorted remainders and their counters.  Runs of equal quotients are then merged, and undoing the permutation gives
the words back, so counters are compact and exact.  Equal phrases are counted before they are sent, and the
permutation spreads the others: no frequent phrase fills a partition.

Phrases are counted by length.  A phrase can only be frequent if the two phrases within it that are one word shorter
are.  A bitmap of fixed size tells which of these may be; a wrong yes costs a counter and never changes a result.

Word ids are hashes.  Among ten million words, two share an id with a chance of 3 in a million.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartet.llm.words import mix, runs_of, slices, split_words

#: Characters that end a piece of text; no phrase reaches across one.
STOPS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
WORD_BYTES = ~(STOPS | np.isin(np.arange(256), [ord(" "), ord("\t")]))
UNKNOWN = "und"
#: log2 of the bits of the map of frequent phrases (8 MB).
MAP_BITS = 26
#: Counters that runs of one quotient hold at most, unless there are more than 2 ** 24 quotients.
RUN_SIZE = 1 << 22

_COUNTS = "lang string, ids array<long>, n long"
_RUNS = "lang string, quotient long, remainders binary, counters binary"


def permute(rows: np.ndarray) -> np.ndarray:
    """Phrases (one word id per column) under a bijection whose first column depends on all words."""
    rows = rows.copy()
    for i in range(1, rows.shape[1]):
        rows[:, i] ^= mix(rows[:, i - 1])
    rows[:, 0] ^= mix(rows[:, -1] + np.uint64(1))
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """The phrases that ``permute`` was given."""
    rows = rows.copy()
    rows[:, 0] ^= mix(rows[:, -1] + np.uint64(1))
    for i in range(rows.shape[1] - 1, 0, -1):
        rows[:, i] ^= mix(rows[:, i - 1])
    return rows


def tally(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in ascending order, and the sum of the counts of each."""
    if not len(rows):
        return rows, counts
    order = np.argsort(rows[:, 0], kind="stable")
    new = (rows[order][1:] != rows[order][:-1]).any(1)
    if (new & (np.diff(rows[order, 0]) == 0)).any():
        order = np.lexsort(rows.T[::-1])
        new = (rows[order][1:] != rows[order][:-1]).any(1)
    first = np.flatnonzero(np.r_[True, new])
    return rows[order[first]], np.add.reduceat(counts[order], first)


def write_runs(rows: np.ndarray, counts: np.ndarray, quotient_bytes: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(quotient, remainders, counters) of sorted permuted rows; a counter takes as many bytes as the run's largest."""
    data = rows.astype(">u8").view(np.uint8).reshape(len(rows), 8 * rows.shape[1])
    quotients = rows[:, 0] >> np.uint64(64 - 8 * quotient_bytes) if quotient_bytes else np.zeros(len(rows), np.uint64)
    bounds = np.r_[np.flatnonzero(np.r_[True, np.diff(quotients) > 0]), len(rows)] if len(rows) else [0]
    for a, b in zip(bounds[:-1], bounds[1:]):
        counters = counts[a:b].astype(np.min_scalar_type(int(counts[a:b].max())))
        yield int(quotients[a]), data[a:b, quotient_bytes:].tobytes(), counters.tobytes()


def read_run(quotient: int, remainders: bytes, counters: bytes, width: int, quotient_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows and counts that ``write_runs`` made a run of."""
    rest = np.frombuffer(remainders, np.uint8).reshape(-1, 8 * width - quotient_bytes)
    data = np.zeros((len(rest), 8 * width), np.uint8)
    data[:, :quotient_bytes] = list(quotient.to_bytes(quotient_bytes, "big"))
    data[:, quotient_bytes:] = rest
    counts = np.frombuffer(counters, f"u{len(counters) // len(rest)}").astype(np.int64)
    return data.view(">u8").astype(np.uint64), counts


def _map_places(phrases: np.ndarray, lang: int | np.ndarray) -> np.ndarray:
    """Where phrases of a language, given as hashes, lie in the map of frequent ones."""
    return (mix(phrases ^ np.uint64(lang)) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _lang_key(lang: str) -> int:
    return zlib.crc32(lang.encode()) << 20


def frequent_map(frequent: DataFrame, width: int) -> np.ndarray:
    """One bit per place: whether a frequent phrase of ``width`` words lies there."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([_lang_key(x) for x in batch.column("lang").to_pylist()], np.uint64)
            words = batch.column("ids").flatten().to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_pydict({"place": _map_places(runs_of(words, width)[::width], lang)})

    places_taken = frequent.select("lang", "ids").mapInArrow(places, "place long")
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    parts = places_taken.groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[parts["at"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _langs(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The languages of a batch, and the number of each word's one."""
    coded = batch.column("lang").dictionary_encode()
    return coded.dictionary.to_pylist(), np.repeat(coded.indices.to_numpy(), np.diff(offsets))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every language's words, and of all of them together as the word NULL."""
    for batch in slices(batches, most=8 << 20):
        text = split_words(batch.column("text"), WORD_BYTES)
        names, lang = _langs(batch, text.offsets)
        for number, name in enumerate(names):
            own = np.flatnonzero(lang == number)
            ids, first, counts = np.unique(text.hashes[own], return_index=True, return_counts=True)
            first = own[first]
            spelling = [text.data[a:b].tobytes().lower() for a, b in zip(text.starts[first], text.ends[first])]
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [name] * (len(ids) + 1),
                    "id": pa.array([*ids.view(np.int64).tolist(), None], pa.int64()),
                    "spelling": pa.array([*spelling, None], pa.binary()),
                    "n": np.r_[counts, len(own)],
                }
            )


def _phrase_runs(width: int, frequent: np.ndarray, quotient_bytes: int):
    """Runs of the phrases of ``width`` words whose two shorter parts may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=8 << 20):
            text = split_words(batch.column("text"), WORD_BYTES)
            names, lang = _langs(batch, text.offsets)
            piece = np.cumsum(STOPS[text.data], dtype=np.int32)[text.starts]
            doc = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(text.offsets))
            last = max(0, len(lang) - width + 1)
            parts = runs_of(text.hashes, width - 1)
            for number, name in enumerate(names):
                places = _map_places(parts, _lang_key(name))
                known = (frequent[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
                at = np.flatnonzero(known[:-1] & known[1:] & (lang[:last] == number)) if last else np.zeros(0, np.int64)
                end = at + width - 1
                at = at[(piece[at] == piece[end]) & (doc[at] == doc[end])]
                rows = np.stack([text.hashes[at + i] for i in range(width)], 1)
                rows, counts = tally(permute(rows), np.ones(len(rows), np.int64))
                runs = list(write_runs(rows, counts, quotient_bytes))
                quotients, remainders, counters = zip(*runs) if runs else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * len(runs), pa.string()),
                        pa.array(quotients, pa.int64()),
                        pa.array(remainders, pa.binary()),
                        pa.array(counters, pa.binary()),
                    ],
                    ["lang", "quotient", "remainders", "counters"],
                )

    return run


def _merge_runs(width: int, quotient_bytes: int, least: int):
    """The phrases of all runs of one quotient that occur ``least`` times or more."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        quotient = key[1].as_py()
        runs = zip(table["remainders"].to_pylist(), table["counters"].to_pylist())
        rows, counts = zip(*(read_run(quotient, *x, width, quotient_bytes) for x in runs))
        rows, counts = tally(np.concatenate(rows), np.concatenate(counts))
        rows, counts = restore(rows[counts >= least]), counts[counts >= least]
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width)
        ids = pa.ListArray.from_arrays(ends, pa.array(rows.reshape(-1).view(np.int64)))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(rows), pa.string()), "ids": ids, "n": counts})

    return run


def collocations(
    docs: DataFrame,
    longest: int = 5,
    least: int = 100,
    most: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``most`` best-scoring phrases of every language.

    Words are runs of anything but blanks, tabs and ``STOPS``, A to Z in lower case.  A phrase is 2 to ``longest``
    words in a row, not parted by a stop, that occur together ``least`` times or more; occurrences may overlap.
    Cutting a phrase in two gives the counts ``l`` and ``r`` of its parts, and floor(1000 * a * n / (l * r)) from its
    own count ``a`` and the number ``n`` of all words in the language.  The cut with the lowest value counts, the
    first of equal ones.  Phrases that occur only within one longer phrase are left out.

    Returned: lang, rank, phrase, a, l, r, n, score; by score, then ``a``, then the phrase's bytes.  Null languages are
    ``und``, null and empty texts have no words, repeated rows count each time, and other columns don't matter.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    words = (
        texts.mapInArrow(_count_words, "lang string, id long, spelling binary, n long")
        .groupBy("lang", "id")
        .agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"))
        .where(F.col("id").isNull() | (F.col("n") >= least))
        .checkpoint()
    )
    totals = words.where("id is null").select("lang", F.col("n").alias("total"))
    total = totals.agg(F.sum("total")).first()[0] or 0
    quotient_bytes = next((b for b in range(3) if total <= RUN_SIZE << (8 * b)), 3)

    known = words.where("id is not null")
    levels = [known.select("lang", F.array("id").alias("ids"), "n")]
    for width in range(2, longest + 1):
        runs = texts.mapInArrow(_phrase_runs(width, frequent_map(levels[-1], width - 1), quotient_bytes), _RUNS)
        merge = _merge_runs(width, quotient_bytes, least)
        levels.append(runs.groupBy("lang", "quotient").applyInArrow(merge, _COUNTS).checkpoint())
    counts = reduce(DataFrame.unionAll, levels)
    phrases = reduce(DataFrame.unionAll, levels[1:])
    best = _best(_scored(phrases, counts, totals), most)
    return _spelt(best, known, most)


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases with the counts and the value of their lowest cut, without those that only occur within a longer one."""
    size = F.size("ids")
    part = lambda name: counts.select("lang", F.col("ids").alias(name), F.col("n").alias(f"n_{name}"))
    cuts = phrases.join(totals, "lang").select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("ids", 1, F.col("cut")), "right": F.slice("ids", F.col("cut") + 1, size)})
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    over = F.lit(1000).cast("decimal(4,0)") * F.col("n").cast("decimal(15,0)") * F.col("total").cast("decimal(15,0)")
    value = cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
    value = value.withColumns({"over": over, "under": whole("n_left") * whole("n_right")}).withColumn("score", F.expr("over div under"))
    lowest = F.min(F.struct("score", "cut", "n_left", "n_right")).alias("lowest")
    scored = value.groupBy("lang", "ids", F.col("n").alias("a"), F.col("total").alias("n")).agg(lowest)

    # What a longer phrase always contains, the phrase one word shorter contains as well: two parts are enough to see.
    longer = phrases.where(size > 2)
    inner = longer.select("lang", "n", F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"))
    covered = inner.groupBy("lang", "ids").agg(F.max("n").alias("within"))
    free = scored.join(covered, ["lang", "ids"], "left").where("within is null or within < a")
    return free.select("lang", "ids", "a", F.col("lowest.n_left").alias("l"), F.col("lowest.n_right").alias("r"), "n", "lowest.score")


def _best(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of a language by score and count, and all that equal the last of them."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    return scored.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= most).drop("rank")


def _spelt(best: DataFrame, words: DataFrame, most: int) -> DataFrame:
    spelling = words.select("lang", "id", F.decode("spelling", "UTF-8").alias("word"))
    one = best.select("*", F.posexplode("ids").alias("place", "id")).join(spelling, ["lang", "id"])
    spelt = one.groupBy("lang", "ids", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelt.withColumn("phrase", F.array_join("words.word", " ")).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
