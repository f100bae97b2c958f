"""Probability of a text under a subword vocabulary, summed over all of its segmentations.

A piece of the vocabulary never spans white space, so a text's probability is the product of its words'.
Every distinct word is scored once, by a forward recursion in log space over the lattice of its pieces,
and the result is joined back to the documents with the word's count.

Words that are frequent in the corpus are looked up in a table of bounded size on every executor; only
the others are shuffled, so no word is frequent enough to fill a task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.llm.words import NOT_SPACE, slices, split_words

#: Distinct words that executors look up without a shuffle, the most frequent ones.
FREQUENT = 200_000
WORD_START = "▁"
_PER_TEXT = "doc long, n_words long, n_known long, base double, lattice double, rest array<long>"
_WORDS = "word long, spelling binary, n long, learnt long"


@dataclass
class Vocabulary:
    """Pieces of an existing subword model, with log10 scores once learnt."""

    model: bytes
    scores: np.ndarray | None = None

    @staticmethod
    def read(path: str | None = None) -> "Vocabulary":
        """The model file at ``path``, else ``piece_bpe_32k.model`` of the folder that TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            return Vocabulary(file.read())

    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


class Lattice:
    """Forward recursion over all segmentations of a word."""

    def __init__(self, vocabulary: Vocabulary):
        model = vocabulary.pieces()
        self.automaton = ahocorasick.Automaton()
        self.bytes = np.zeros(256)
        for i in range(model.get_piece_size()):
            piece, score = model.id_to_piece(i), float(vocabulary.scores[i]) * math.log(10)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = score
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.spelt = {}

    def _by_bytes(self, char: str) -> float:
        """Score of a character spelt out in byte pieces."""
        if char not in self.spelt:
            self.spelt[char] = float(self.bytes[list(char.encode())].sum())
        return self.spelt[char]

    def log10(self, word: str) -> float:
        """log10 of the summed probability of every way to build the word from pieces."""
        text = WORD_START + word
        #: forward[i]: log probability of the first i characters over all segmentations
        forward = [0.0] + [self._by_bytes(c) for c in text]
        exp, log1p = math.exp, math.log1p
        done = 0
        for end, (length, score) in self.automaton.iter(text):
            end += 1
            while done < end:
                done += 1
                forward[done] += forward[done - 1]
            a, b = forward[end], forward[end - length] + score
            forward[end] = a + log1p(exp(b - a)) if a > b else b + log1p(exp(a - b))
        for done in range(done + 1, len(forward)):
            forward[done] += forward[done - 1]
        return forward[-1] / math.log(10)


def _distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values, first, counts = np.unique(words, return_index=True, return_counts=True)
    return values.view(np.int64), first, counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct words of every few megabytes, in all texts and in those to learn from."""
    for batch in slices(batches, most=16 << 20):
        words = split_words(batch.column("text"), NOT_SPACE)
        values, first, counts = _distinct(words.hashes)
        learn = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), np.diff(words.offsets))
        place = np.searchsorted(values.view(np.uint64), words.hashes[learn])
        spelling = [words.data[a:b].tobytes().lower() for a, b in zip(words.starts[first], words.ends[first])]
        yield pa.RecordBatch.from_pydict(
            {
                "word": values,
                "spelling": pa.array(spelling, pa.binary()),
                "n": counts,
                "learnt": np.bincount(place, minlength=len(values)),
            }
        )


def _piece_counts(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary.pieces()
        total = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            spelling = [x.decode("utf-8", "replace") for x in batch.column("spelling").to_pylist()]
            for pieces, n in zip(model.encode(spelling, num_threads=1), batch.column("learnt").to_pylist()):
                for piece in pieces:
                    total[piece] += n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": used, "n": total[used]})

    return run


def _score_words(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        for batch in batches:
            scores = [lattice.log10(x.decode("utf-8", "replace")) for x in batch.column("spelling").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"word": batch.column("word"), "n": batch.column("n"), "learnt": batch.column("learnt"), "lattice": scores}
            )

    return run


def _score_frequent(words: np.ndarray, learnt: np.ndarray, lattice: np.ndarray, base: np.ndarray):
    """Per document: what its frequent words add up to, and the others as hashes and counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = split_words(batch.column("text"), NOT_SPACE)
            own = text.hashes.view(np.int64)
            place = np.minimum(np.searchsorted(words, own), max(0, len(words) - 1))
            known = words[place] == own if len(words) else np.zeros(len(own), bool)
            sums = lambda x: np.diff(np.r_[0, np.cumsum(np.where(known, x[place], 0) if len(words) else known)][text.offsets])
            rest = own[~known]
            ends = np.r_[0, np.cumsum(~known)][text.offsets].astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": batch.column("doc"),
                    "n_words": np.diff(text.offsets),
                    "n_known": sums(learnt > 0).astype(np.int64),
                    "base": sums(base).astype(np.float64),
                    "lattice": sums(lattice).astype(np.float64),
                    "rest": pa.ListArray.from_arrays(pa.array(ends), pa.array(rest)),
                }
            )

    return run


def text_likelihood(
    docs: DataFrame, learn: str = "true", id_col: str = "doc_id", text_col: str = "text", vocabulary: Vocabulary | None = None
) -> DataFrame:
    """log10 probability of every text, by whole words and by a subword lattice.

    ``learn`` is an SQL condition on ``docs``; texts that meet it teach both models.  Words are runs of
    anything but ASCII white space, A to Z in lower case; every text ends with one end token.

    Returned per row of ``docs``: id, ``n_tokens`` (words and the end), ``n_known`` (tokens that were
    learnt), ``train_tokens``, ``base_score`` (each token's count c gives (c + 0.5) / (N + 0.5 * (V + 1)),
    of N learnt tokens with V distinct ones) and ``score``: the lattice model's probability of the words
    and the end, with piece scores learnt from the vocabulary's own segmentation of the learnt words.
    Characters that no piece covers are spelt in byte pieces.

    Null and empty texts consist of the end token.  Repeated rows and rows without an id are scored like
    others.  If nothing is learnt, all tokens and all pieces are equally likely.
    """
    vocabulary = vocabulary or Vocabulary.read()
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"),
        F.col(text_col).alias("text"),
        F.coalesce(F.expr(learn), F.lit(False)).alias("learn"),
    )
    counted = (
        texts.mapInArrow(_count_words, _WORDS)
        .groupBy("word")
        .agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"), F.sum("learnt").alias("learnt"))
        .checkpoint()
    )
    ends = texts.where("learn").count()
    seen = counted.where("learnt > 0")
    totals = seen.agg(F.sum("learnt").alias("n"), F.count("*").alias("v")).first()
    train_tokens, distinct = (totals.n or 0) + ends, totals.v + (ends > 0)

    pieces = np.zeros(vocabulary.pieces().get_piece_size())
    for row in seen.mapInArrow(_piece_counts(vocabulary), "piece long, n long").groupBy("piece").agg(F.sum("n")).collect():
        pieces[row[0]] = row[1]
    weight = pieces.sum() + ends + 0.5 * (len(pieces) + 1)
    vocabulary = Vocabulary(vocabulary.model, np.log10((pieces + 0.5) / weight))
    end_lattice = math.log10((ends + 0.5) / weight)

    scored = counted.mapInArrow(
        _score_words(vocabulary), "word long, n long, learnt long, lattice double"
    ).checkpoint()
    by_count = lambda c: F.log10((c + 0.5) / F.lit(train_tokens + 0.5 * (distinct + 1)))
    scored = scored.withColumn("base", by_count(F.col("learnt")))
    often = F.floor(8 * F.log2("n"))
    least, room = math.inf, FREQUENT
    for row in sorted(scored.groupBy(often.alias("often")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row.often
    top = scored.where(often >= least).toPandas().sort_values("word")
    frequent = _score_frequent(*(top[x].to_numpy() for x in ("word", "learnt", "lattice", "base")))

    rows = texts.select("doc", "text").mapInArrow(frequent, _PER_TEXT).checkpoint()
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    others = (
        rows.select("row", F.explode("rest").alias("word"))
        .join(scored.where(often < least), "word")
        .groupBy("row")
        .agg(
            F.count_if(F.col("learnt") > 0).alias("more_known"),
            F.sum("base").alias("more_base"),
            F.sum("lattice").alias("more_lattice"),
        )
    )
    total = lambda name: F.col(name) + F.coalesce(F.col(f"more_{name.removeprefix('n_')}"), F.lit(0))
    return rows.join(others, "row", "left").select(
        F.col("doc").alias(id_col),
        (F.col("n_words") + 1).alias("n_tokens"),
        (total("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (total("base") + by_count(F.lit(ends))).alias("base_score"),
        (total("lattice") + end_lattice).alias("score"),
    )
