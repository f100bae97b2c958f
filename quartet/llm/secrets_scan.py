"""Credentials in texts: known forms, and random strings told from words by character Markov models.

Two first-order Markov models give the probability of each character after the one before it: one learnt
from samples of random strings, one from ordinary words and identifiers.  A string whose mean log-likelihood
ratio is high enough is random.  Counting and scoring are SQL expressions; only the counts of character
pairs, fewer than ten thousand, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartet.llm.spans import apart, find_spans, in_order

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
KNOWN = ["assign", "access", "hex"]

#: A string long enough to be judged by its characters.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
RANDOM = "random"
#: Mean log-likelihood ratio per character pair, in nats, from which a string counts as random.
THRESHOLD = 1.0
#: Printable ASCII characters; others count as the first.
_FIRST, _SYMBOLS = 32, 96


def known_secrets(text: Column) -> Column:
    """Assigned values of 8 characters or more, access keys of 16 and hexadecimal strings of 32."""
    return F.concat(
        F.filter(
            find_spans(text, ASSIGN, "assign", text.contains("=") | text.contains(":")),
            lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 8,
        ),
        find_spans(text, ACCESS, "access", text.contains("AKIA")),
        find_spans(text, HEX, "hex", text.rlike("[0-9a-f]{32}")),
    )


def _code(char: Column) -> Column:
    return F.greatest(F.ascii(char) - _FIRST, F.lit(0)) % _SYMBOLS


def _pairs(text: Column) -> Column:
    """The numbers of a string's pairs of neighbouring characters."""
    codes = F.transform(F.split(text, ""), _code)
    both = F.zip_with(codes, F.slice(codes, 2, F.length(text)), lambda a, b: a * _SYMBOLS + b)
    return F.filter(both, lambda pair: pair.isNotNull())


def fit_markov_models(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every character pair, random against ordinary, from labelled ``samples``.

    ``samples``: (``sample``: string, ``is_random``: boolean); rows with a null are left out.  Half a count is
    added to every pair; one that neither side has seen counts for nothing.
    """
    pairs = samples.where("sample is not null and is_random is not null").select(
        "is_random", F.explode(_pairs(F.col("sample"))).alias("pair")
    )
    counts = {(row.is_random, row.pair): row["count"] for row in pairs.groupBy("is_random", "pair").count().collect()}
    ratio = []
    for first in range(0, _SYMBOLS**2, _SYMBOLS):
        seen = {kind: [counts.get((kind, first + i), 0) + 0.5 for i in range(_SYMBOLS)] for kind in (True, False)}
        total = {kind: sum(row) for kind, row in seen.items()}
        ratio += [
            math.log(a / total[True] * total[False] / b) if a + b > 1 else 0.0 for a, b in zip(seen[True], seen[False])
        ]
    return ratio


def randomness(text: Column, ratio: list[float]) -> Column:
    """The mean log-likelihood ratio of a string's character pairs."""
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in ratio)), ",").cast("array<double>")
    total = F.aggregate(_pairs(text), F.lit(0.0), lambda sum_, pair: sum_ + F.element_at(table, pair + 1))
    return total / F.greatest(F.length(text) - 1, F.lit(1))


def labelled_samples(docs: DataFrame, text_col: str = "text", words_from: int = 2000) -> DataFrame:
    """Samples for the models: values of known secrets in all texts, and words of about ``words_from`` texts.

    Known secrets are mostly hexadecimal.  As many random strings of letters in both cases and digits join them,
    spelt from hashes of the secrets, and one more from each text whose words are taken.  Words that hold a known
    secret are left out.
    """
    scrambled = lambda value: F.regexp_replace(F.base64(F.unhex(F.sha2(value, 256))), "[^A-Za-z0-9]", "")
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    total = texts.count()
    secrets = texts.select(F.explode(known_secrets(F.col("text"))).alias("s"))
    value = F.when(F.col("s.kind") == "assign", F.regexp_extract("s.match", ASSIGN, 2)).otherwise(F.col("s.match"))
    drawn = texts.sample(min(1.0, words_from / total), seed=6) if total > words_from else texts
    words = drawn.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{4,}+"), F.lit(0))).alias("w"))
    random = secrets.select(value.alias("value")).select(F.explode(F.array("value", scrambled(F.col("value")))).alias("sample"))
    random = random.unionAll(drawn.select(scrambled(F.col("text"))))
    return random.withColumn("is_random", F.lit(True)).unionAll(
        words.where(F.size(known_secrets(F.col("w"))) == 0).select("w", F.lit(False))
    )


def find_secrets(
    docs: DataFrame, ratio: list[float], id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Per row: (id, ``known``, ``spans``): arrays of spans by start; ``spans`` adds random strings elsewhere.

    Null and empty texts have no spans.  Rows that repeat an id, or have none, are each searched.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = find_spans(text, TOKEN, RANDOM, text.rlike("[A-Za-z0-9+/_=-]{20}"))
    found = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).select(
        "doc", in_order(known_secrets(text), KNOWN).alias("known"), tokens.alias("tokens")
    )
    others = F.filter(apart(F.col("tokens"), F.col("known")), lambda s: randomness(s["match"], ratio) >= threshold)
    every = in_order(F.concat("known", others), [*KNOWN, RANDOM])
    return found.select(F.col("doc").alias(id_col), "known", every.alias("spans"))
