"""Language of a text, by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from every labelled text.  The weights are fitted on a sample of bounded size
with follow-the-regularised-leader updates, whose elastic-net penalty keeps most of them at zero, and a
temperature fitted on texts held back from the sample turns scores into calibrated probabilities.
Scoring is one pass without a shuffle: each n-gram adds its weights to its text's scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartet.llm.words import slices

#: n-grams of 1 to 3 characters are hashed to this many features.
FEATURES = 1 << 15
#: Labelled texts to fit on, about; one in five of them fits the temperature.
SAMPLE = 3000
UNDETERMINED = "und"
_SCALE = 50.0
#: Characters that are scored at once, unless a text is longer.
_PART = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(1 << 16)])


def _ngrams(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Feature numbers at every character for each n, the texts' offsets, and which texts have a letter.

    Letters are taken in lower case; anything else counts as a space.  Each text begins and ends with one.
    """
    padded = [f" {(t or '').lower()}  " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.r_[0, np.cumsum([len(t) for t in padded])]
    letter = _letters()[np.minimum(codes, 0xFFFF)]
    for code in np.unique(codes[codes > 0xFFFF]):
        letter[codes == code] = chr(code).isalpha()
    codes = np.where(letter, codes, np.uint32(32))
    grams, rolled = [], np.zeros(len(codes), np.uint32)
    for n in range(3):
        rolled = rolled * np.uint32(0x01000193) + np.r_[codes[n:], np.full(min(n, len(codes)), 32, np.uint32)]
        grams.append(((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int32))
    return grams, offsets, np.add.reduceat(letter, offsets[:-1], dtype=np.int64) > 0


@dataclass
class LanguageModel:
    """``weights``: a row for each feature, with inverse document frequencies and temperature applied."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """A row of probabilities for each text, and which texts have a letter."""
        grams, offsets, lettered = _ngrams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for gram in grams:
            for i in range(len(self.languages)):
                total[:, i] += np.add.reduceat(self.weights[:, i][gram], offsets[:-1], dtype=np.float64)
        scores = total * (_SCALE / np.diff(offsets))[:, None] + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True), lettered


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FEATURES, np.int64)
    for batch in slices(batches, most=1 << 20):
        grams, offsets, _ = _ngrams(batch.column("text").to_pylist())
        for a, b in zip(offsets[:-1], offsets[1:]):
            seen = np.zeros(FEATURES, bool)
            for gram in grams:
                seen[gram[a:b]] = True
            counts += seen
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"feature": used, "n": counts[used]})


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's features and their shares of its characters."""
    for batch in slices(batches, most=1 << 20):
        grams, offsets, _ = _ngrams(batch.column("text").to_pylist())
        features, shares = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            counts = sum(np.bincount(gram[a:b], minlength=FEATURES) for gram in grams)
            features.append(np.flatnonzero(counts).astype(np.int32))
            shares.append((counts[features[-1]] / (b - a)).astype(np.float32))
        yield pa.RecordBatch.from_pydict(
            {
                "lang": batch.column("lang"),
                "features": pa.array(features, pa.list_(pa.int32())),
                "shares": pa.array(shares, pa.list_(pa.float32())),
            }
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


def _follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes=4, alpha=0.3, beta=1.0, l1=0.02, l2=0.02
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias after ``passes`` over the rows (features, values, class), one row at a time."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(4)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            features, values, label = rows[i]
            at, x = np.r_[features, FEATURES], np.r_[values, 1.0]
            w = weights(at)
            wrong = _softmax(x @ w)
            wrong[label] -= 1
            gradient = x[:, None] * wrong
            after = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(after) - np.sqrt(n[at])) / alpha * w
            n[at] = after
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages that label ``docs``; None if no text has a label.

    Rows with a null text or label are left out.  All others count for document frequencies; about
    ``sample`` of them, drawn at random, fit the weights and the temperature.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    labelled = labelled.where("text is not null and lang is not null")
    total = labelled.count()
    if not total:
        return None
    frequencies = np.zeros(FEATURES)
    counted = labelled.select("text").mapInArrow(_document_frequencies, "feature long, n long")
    for feature, n in counted.groupBy("feature").agg(F.sum("n")).collect():
        frequencies[feature] = n
    inverse = np.log((1 + total) / (1 + frequencies)) + 0.1

    drawn = labelled.sample(min(1.0, sample / total), seed=4) if total > sample else labelled
    vectors = drawn.mapInArrow(_vectors, "lang string, features array<int>, shares array<float>").toPandas()
    languages = sorted(set(vectors["lang"])) or [labelled.first().lang]
    rows = [
        (f, s * inverse[f] * _SCALE, languages.index(lang))
        for lang, f, s in zip(vectors["lang"], vectors["features"], vectors["shares"])
    ]
    held = rows[::5] if len(rows) >= 50 else []
    weights, bias = _follow_the_leader([r for i, r in enumerate(rows) if i % 5 or not held], len(languages))
    scores = [(x @ weights[f] + bias, label) for f, x, label in held]
    loss = lambda t: -sum(np.log(_softmax(s / t)[label] + 1e-12) for s, label in scores)
    temperature = min(np.geomspace(0.05, 10, 60), key=loss) if scores else 1.0
    return LanguageModel(languages, (weights * inverse[:, None] / temperature).astype(np.float32), bias / temperature)


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """The most likely language of a text, as a struct (``lang_pred``, ``score``: its probability).

    A null text, one without any letter, and every text if there is no model, is ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        best, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        ends = np.cumsum(texts.str.len().fillna(0))
        cuts = np.r_[0, np.flatnonzero(np.diff(ends // _PART)) + 1, len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if model and b > a:
                p, lettered = model.probabilities(list(texts[a:b]))
                best[a:b] = np.where(lettered, np.array(model.languages, object)[p.argmax(1)], UNDETERMINED)
                score[a:b] = np.where(lettered, p.max(1), 0.0)
        return pd.DataFrame({"lang_pred": best, "score": score})

    return classify(text)


def predict_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every text: (id, ``lang_pred``, ``score``), as ``language_of`` gives it.

    Whole texts are read, whatever their length; repeated rows are judged alike.
    """
    found = docs.select(F.col(id_col).alias("doc"), language_of(model, F.col(text_col)).alias("found"))
    return found.select(F.col("doc").alias(id_col), "found.lang_pred", "found.score")
