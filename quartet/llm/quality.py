"""Quality score of a text by a factorisation machine.

The features are a text's hashed words, statistics of its structure and its stated length.  Besides a
weight, every feature has a short vector, and each pair of features adds the product of their vectors.
The identity  sum of pairs = (square of the sum - sum of squares) / 2  scores a text in one pass over its
words, in time linear in their number, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.llm.words import NOT_SPACE, slices, split_words, text_bytes

#: Words are hashed to this many features.
BUCKETS = 1 << 15
#: Labelled texts to fit on, about.
SAMPLE = 4000
RANK = 8
#: Ranges that each statistic is cut into.
LEVELS = 32

#: Kinds of bytes whose share of a text is a statistic: capitals, digits, line ends, punctuation, symbols.
_KINDS = [
    np.array([b < 128 and chr(b) in kind for b in range(256)])
    for kind in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", ".,", "!?;:'\"()-", "#$%&*+/<=>@[\\]^_`{|}~")
]
STATISTICS = len(_KINDS) + 5


def _describe(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' features, the texts' offsets in them, and a row of statistics for each text."""
    words = split_words(batch.column("text"), NOT_SPACE)
    n = np.diff(words.offsets)
    _, bounds = text_bytes(batch.column("text"))
    size = np.diff(bounds)
    stated = batch.column("stated").to_numpy(zero_copy_only=False).astype(float)
    rows = np.zeros((batch.num_rows, STATISTICS))
    for i, kind in enumerate(_KINDS):
        rows[:, i] = np.sqrt(np.diff(np.r_[0, np.cumsum(kind[words.data])][bounds]) / np.maximum(size, 1))
    rows[:, -5] = np.log1p(n)
    rows[:, -4] = np.log1p(size / np.maximum(n, 1))
    rows[:, -3] = np.log1p(np.where(np.isnan(stated), size, np.maximum(stated, 0)))
    same = np.r_[False, words.hashes[1:] == words.hashes[:-1]]
    rows[:, -2] = np.diff(np.r_[0, np.cumsum(same)][words.offsets]) / np.maximum(n, 1)
    distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    rows[:, -1] = np.array(distinct, float) / np.maximum(np.sqrt(n), 1)
    return (words.hashes >> np.uint64(49)).astype(np.int64), words.offsets, rows


@dataclass
class FactorisationMachine:
    """Features 0 to BUCKETS - 1 are words, each of value 1 / (words of the text).

    Every statistic is cut into ``LEVELS`` ranges, each a feature of value 1.  Texts beyond all learnt ones fall in the
    outermost range, so that no feature counts for more than it did in learning.
    """

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray

    def probabilities(self, words: np.ndarray, offsets: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        share = 1 / np.maximum(np.diff(offsets), 1)
        own = levels(statistics, self.edges)
        per_text = lambda values: np.diff(np.r_[0, np.cumsum(values[words], dtype=np.float64)][offsets])
        total = self.bias + per_text(self.weights) * share + self.weights[own].sum(1)
        for v in self.vectors.T:
            linear = per_text(v) * share + v[own].sum(1)
            squares = per_text(v**2) * share**2 + (v[own] ** 2).sum(1)
            total += (linear**2 - squares) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def find_edges(statistics: np.ndarray) -> np.ndarray:
    """Where each statistic's ranges part: midway between learnt values, with about equally many texts in each."""
    edges = np.full((statistics.shape[1], LEVELS - 1), np.inf)
    for column, own in zip(statistics.T, edges):
        values = np.unique(column)
        at = np.unique(np.searchsorted(values, np.quantile(column, np.arange(1, LEVELS) / LEVELS, method="higher")))
        at = at[at > 0]
        own[: len(at)] = (values[at - 1] + values[at]) / 2
    return edges


def levels(statistics: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The feature of every statistic."""
    level = (statistics[:, :, None] > edges).sum(2)
    return BUCKETS + np.arange(len(edges)) * LEVELS + level


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, offsets, statistics = _describe(batch)
        counted = [np.unique(words[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_pydict(
            {
                "label": batch.column("label"),
                "words": pa.array([w for w, _ in counted], pa.list_(pa.int64())),
                "counts": pa.array([n for _, n in counted], pa.list_(pa.int64())),
                "statistics": pa.array(list(statistics), pa.list_(pa.float64())),
            }
        )


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", sample: int = SAMPLE) -> DataFrame:
    """The documents of about ``sample`` labels drawn at random, with all columns of ``labels``.

    Only the drawn labels are sent to where the texts are.
    """
    total = labels.count()
    drawn = labels.sample(min(1.0, sample / total), seed=10) if total > sample else labels
    return docs.join(F.broadcast(drawn), id_col)


def fit_quality(
    labelled: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    length_col: str = "n_chars",
    passes: int = 6,
    rate: float = 0.05,
    decay: float = 1e-5,
) -> FactorisationMachine:
    """A machine fitted to labels 0 and 1 of a few thousand texts, such as a ``labelled_sample``.

    The rows are gathered for that.  Those without a label are left out.  Without any, every text gets probability 0.5.
    """
    rows = labelled.select(
        F.col(text_col).alias("text"), F.col(length_col).cast("double").alias("stated"), F.col(label_col).cast("int").alias("label")
    ).where("label is not null")
    seen = rows.mapInArrow(
        _examples, "label int, words array<long>, counts array<long>, statistics array<double>"
    ).toPandas()
    random = np.random.default_rng(10)
    size = BUCKETS + STATISTICS * LEVELS
    w, v, bias = np.zeros(size), random.normal(0, 0.05, (size, RANK)), 0.0
    if seen.empty:
        return FactorisationMachine(0.0, w, v * 0, np.zeros((STATISTICS, LEVELS - 1)))
    edges = find_edges(np.stack(seen["statistics"]))
    own = levels(np.stack(seen["statistics"]), edges)
    past_w, past_v, past_bias = np.full(size, 1e-6), np.full((size, RANK), 1e-6), 1e-6
    for _ in range(passes):
        for i in random.permutation(len(seen)):
            words, counts = np.asarray(seen["words"][i], int), np.asarray(seen["counts"][i], float)
            n, ones = max(counts.sum(), 1), np.ones(STATISTICS)
            at, value = np.r_[words, own[i]], np.r_[counts / n, ones]
            square = np.r_[counts / n**2, ones]  # each occurrence is a feature of its own
            linear = value @ v[at]
            score = bias + value @ w[at] + ((linear**2).sum() - (square @ v[at] ** 2).sum()) / 2
            wrong = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - seen["label"][i]
            g = wrong * value + decay * w[at]
            past_w[at] += g**2
            w[at] -= rate * g / np.sqrt(past_w[at])
            g = wrong * (value[:, None] * linear - square[:, None] * v[at]) + decay * v[at]
            past_v[at] += g**2
            v[at] -= rate * g / np.sqrt(past_v[at])
            past_bias += wrong**2
            bias -= rate * wrong / np.sqrt(past_bias)
    return FactorisationMachine(float(bias), w, v, edges)


def _scores(machine: FactorisationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc": batch.column("doc"), "score": machine.probabilities(*_describe(batch))}
            )

    return run


def score_quality(
    docs: DataFrame,
    machine: FactorisationMachine,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str = "n_chars",
) -> DataFrame:
    """The probability of label 1 for every whole text: (id, ``score``).

    A null text counts as empty and gets the score of its statistics; a null length is replaced by the
    text's own.  Repeated rows and rows without an id are scored like others.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"),
        F.col(text_col).alias("text"),
        F.col(length_col).cast("double").alias("stated"),
    )
    return texts.mapInArrow(_scores(machine), "doc long, score double").withColumnRenamed("doc", id_col)
