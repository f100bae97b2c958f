"""How well new random strings are told from new identifiers of known words.  All strings are made up."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from quartet.llm.secrets_scan import THRESHOLD, find_secrets, fit_markov_models, labelled_samples, randomness

WORDS = (
    "account access request number system customer reader process window session message result server "
    "language training document network connection performance management information available different"
).split()


def test_held_out_random_strings_and_identifiers(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=30)) + "_".join(draw.choices(WORDS, k=3)) for _ in range(1500)]
    texts += [f"password={''.join(draw.choices('0123456789abcdef', k=40))}" for _ in range(30)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratio = fit_markov_models(labelled_samples(docs))
    letters = string.ascii_letters + string.digits
    made = [("".join(draw.choices(letters, k=draw.randrange(20, 45))), True) for _ in range(1500)]
    made += [("_".join(draw.choices(WORDS, k=3)), False) for _ in range(1500)]
    scored = spark.createDataFrame(made, "text string, random boolean").withColumn("found", randomness(F.col("text"), ratio) >= THRESHOLD)
    wrong = {r.random: r.n for r in scored.where("found <> random").groupBy("random").agg(F.count("*").alias("n")).collect()}
    assert wrong.get(True, 0) <= 15 and wrong.get(False, 0) <= 3
    assert find_secrets(docs.limit(0), fit_markov_models(labelled_samples(docs.limit(0)))).count() == 0
