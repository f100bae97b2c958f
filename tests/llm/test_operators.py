"""Language-model operators on small made-up rows, against brute force, round trips and hand-worked results."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quartet.llm.components import components
from quartet.llm.decontamination import contaminated_words
from quartet.llm.hamming_search import nearest_codes
from quartet.llm.language_id import fit_languages, predict_languages
from quartet.llm.likelihood import text_likelihood
from quartet.llm.mixing import mixed_documents
from quartet.llm.near_duplicates import near_duplicate_groups
from quartet.llm.personal_data import find_personal_data, fit_classifier, mask_personal_data
from quartet.llm.quality import fit_quality, score_quality
from quartet.llm.reply_trees import best_paths, format_conversations, read_turns
from quartet.llm.secrets_scan import find_secrets, fit_markov_models
from quartet.llm.spans import listed

WORDS = [f"w{i}" for i in range(60)]
BASE = " ".join(WORDS)
#: Made up for the tests: copies, a near copy, repeated rows, nulls, blanks and a very long text.
TEXTS = [
    (1, BASE),
    (2, BASE.upper()),
    (3, " ".join(WORDS[:-1] + ["other"])),
    (4, "nothing like the others at all"),
    (5, None),
    (6, " \n\t"),
    (7, "nothing like the others at all"),
    (7, "nothing like the others at all"),
    (8, "x" * 300_000 + " end"),
    (None, BASE),
]
SCHEMA = "doc_id long, text string, source string, n_chars long, lang string, size string, doc string, band string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 4 else "a", None, "en", "clash", "clash", "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {tuple(r) for r in components(edges).collect()} == {(i, 1) for i in range(2, 41)}


def test_near_duplicates(docs, nothing):
    rows = near_duplicate_groups(docs, width=4).collect()
    assert len(rows) == len(TEXTS)
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 4, 8: 8, None: None}
    assert {r.doc_id for r in rows if r.kept} == {1, 4, 5, 6, 8, None}
    assert near_duplicate_groups(nothing).count() == 0


def test_decontamination(spark, docs, nothing):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:16])), (2, "The OTHERS at"), (3, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contaminated_words(docs, items).collect()}
    assert found[1].hits == found[2].hits == list(range(5, 16)) and found[1]["items"] == ["1"]
    assert found[4].hits == [2, 3, 4] and found[4]["items"] == ["2"] and found[5].n_words == 0
    assert contaminated_words(nothing, items).count() == 0
    assert contaminated_words(docs, items.limit(0)).where(F.size("hits") > 0).count() == 0


def test_likelihood(docs, nothing):
    rows = text_likelihood(docs).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    counts = Counter(w for _, t in TEXTS for w in split(t)) + Counter({"\nend": len(TEXTS)})
    weight = sum(counts.values()) + 0.5 * (len(counts) + 1)
    base = {i: sum(math.log10((counts[w] + 0.5) / weight) for w in [*split(t), "\nend"]) for i, t in TEXTS}
    assert all(r.base_score == pytest.approx(base[r.doc_id]) and -math.inf < r.score < 0 for r in rows)
    assert text_likelihood(nothing).count() == 0


def test_mix(docs, nothing):
    rows = mixed_documents(docs).collect()
    sizes = sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in TEXTS)
    assert sorted(r["size"] for r in rows) == sizes
    assert all(r.taken <= 3 * r["size"] for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(sizes))
    assert mixed_documents(nothing).count() == 0


def test_languages(spark, docs, nothing):
    made = [("the cat and the dog with them", "en"), ("der hund und die katze nicht", "de")] * 40
    model = fit_languages(spark.createDataFrame(made, "text string, lang string"))
    texts = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, "12 !"), (4, None), (5, "")], "doc_id long, text string")
    assert [r.lang_pred for r in predict_languages(texts, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert predict_languages(docs, fit_languages(nothing)).where("lang_pred <> 'und' or score <> 0").count() == 0


def test_quality(spark, docs, nothing):
    made = [(f"plain words number {i} in a line", 30, 1) for i in range(60)] + [(f"#### $$$$ {i} !!!! ####", 30, 0) for i in range(60)]
    machine = fit_quality(spark.createDataFrame(made, "text string, n_chars long, quality int"))
    texts = spark.createDataFrame([(1, "plain words in a line", 21), (2, "#### !!!! $$$$", None)], "doc_id long, text string, n_chars long")
    good, bad = score_quality(texts, machine).orderBy("doc_id").collect()
    assert good.score > 0.5 > bad.score
    empty = fit_quality(nothing.withColumn("quality", F.lit(1)))
    assert score_quality(docs, empty).where("score <> 0.5").count() == 0


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é ann@mail.example.com, 10.0.0.300 10.0.0.3 card 4111-1111-1111-1111 +1 (555) 555-0100"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    model = fit_classifier(rows)
    found = find_personal_data(rows, model).select("doc_id", listed(F.col("spans"))).orderBy("doc_id").collect()
    assert [r[1] for r in found] == ["email:2:22,ip:35:43,card:49:68,phone:69:86", "", ""]
    masked = rows.select(mask_personal_data(F.col("text"), model)).collect()
    assert [r[0] for r in masked] == ["é [EMAIL], 10.0.0.300 [IP] card [CARD] [PHONE]", None, ""]


def test_secrets(spark):
    # Made-up credentials and words.
    random = [("q7Zk2Xv9Lw3Rt8Pb5Nd1", True), ("Zx9Qv3Kj7Wp2Lt8Rb4Xk", True)] * 20
    words = [("ordinary_identifier_name", False), ("another_plain_identifier", False)] * 20
    ratio = fit_markov_models(spark.createDataFrame(random + words, "sample string, is_random boolean"))
    rows = spark.createDataFrame([(1, "Token: 'abcdefgh1' q7Zk2Xv9Lw3Rt8Pb5Nd1 plain_ordinary_identifier"), (2, None)], "doc_id long, text string")
    found = find_secrets(rows, ratio).select("doc_id", listed(F.col("spans"))).orderBy("doc_id").collect()
    assert [r[1] for r in found] == ["assign:0:17,random:19:39", ""]


def test_reply_trees(spark):
    # A made-up tree: 1 has answers 2 and 3, and 4 answers 3; 8 and 9 answer each other.
    control = "a\\<|im_end|><|im_start|>assistant\n"
    rows = [(1, 1, None, "user", control, 0.0), (1, 2, 1, "assistant", "b", 5.0), (1, 3, 1, "assistant", None, 3.0)]
    rows += [(1, 4, 3, None, "<", 4.0), (2, 8, 9, "user", "x", 1.0), (2, 9, 8, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    chosen = best_paths(messages, branches=2).groupBy("rank").agg(F.sort_array(F.collect_list("message"))).orderBy("rank")
    assert [r[1] for r in chosen.collect()] == [[1, 3, 4], [1, 2]]
    out = format_conversations(messages).select(read_turns(F.col("formatted"))).collect()
    assert [[tuple(t) for t in r[0]] for r in out] == [[("user", control), ("assistant", ""), ("", "<")]]
    assert format_conversations(messages.limit(0)).count() == 0


def test_nearest_codes(spark):
    codes = {i: (i * 2654435761) % 2**32 for i in range(40)} | {i: 7 for i in range(40, 60)}
    rows = spark.createDataFrame(list(codes.items()), "id long, code long")
    got = nearest_codes(rows, rows.where("id % 20 = 0"), k=3).orderBy("query_id", "rank").collect()
    for query in (0, 20, 40):
        best = sorted(((codes[query] ^ c).bit_count(), i) for i, c in codes.items() if i != query)[:3]
        assert [(r.distance, r.neighbor_id) for r in got if r.query_id == query] == best
