"""Spans of matches against Python's own search, and lists of very many spans.  All texts are made up."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from quartet.llm.spans import apart, find_spans, in_order, listed, mask_spans


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(4)
    made = ["".join(draw.choices("ab1é😀 ", k=draw.choice([0, 1, 5, 40, 3000]))) for _ in range(60)]
    return spark.createDataFrame(list(enumerate(made)) + [(60, None)], "id long, text string")


def _found(text, pattern):
    return [m.span() for m in re.finditer(pattern, text or "")]


def test_spans_masks_and_overlaps_equal_a_plain_search(texts):
    text = F.coalesce("text", F.lit(""))
    words, digits = find_spans(text, "a[b1]+", "word", F.lit(True)), find_spans(text, "1+ ?", "digit", F.lit(True))
    rows = texts.select("text", words.alias("words"), digits.alias("digits"))
    rows = rows.select("text", "words", "digits", apart(F.col("words"), F.col("digits")).alias("free"), in_order(F.concat("words", "digits"), ["word", "digit"]).alias("all"))
    for row in rows.select("*", mask_spans(F.col("text"), F.col("all")).alias("masked")).collect():
        words, digits = _found(row.text, "a[b1]+"), _found(row.text, "1+ ?")
        assert [(s.start, s.end) for s in row.words] == words
        assert [(s.start, s.end) for s in row.free] == [w for w in words if not any(w[0] < d[1] and d[0] < w[1] for d in digits)]
        masked, at = "", 0
        for start, end, kind in sorted([(*w, "[WORD]") for w in words] + [(*d, "[DIGIT]") for d in digits], key=lambda s: (s[0], s[2] == "[DIGIT]")):
            if start >= at:
                masked += row.text[at:start] + kind
            at = max(at, end)
        assert row.masked == (None if row.text is None else masked + row.text[at:])


def test_a_hundred_thousand_matches_in_one_text(spark):
    count = 100_000
    rows = spark.createDataFrame([("é 12 a " * count,)], "text string").repartition(1)
    began = time.monotonic()
    found = rows.select("text", find_spans(F.col("text"), "[0-9]+", "digit", F.lit(True)).alias("d"), find_spans(F.col("text"), "[a-z]", "letter", F.lit(True)).alias("l"))
    row = found.select(F.size(apart(F.col("l"), F.col("d"))), F.element_at("d", -1)["start"], mask_spans(F.col("text"), F.col("d")) == "é [DIGIT] a " * count, F.length(listed(F.col("d")))).first()
    assert row[0] == count and row[1] == 7 * count - 5 and row[2] and row[3] > count
    assert time.monotonic() - began < 60
