"""Shard draws of the training mix, against its targets and a plain count.  All texts are made up."""

from __future__ import annotations

from collections import Counter

from quartet.llm.mixing import draw_shards, fill_shards, mixed_documents, place_documents

BLOCK = 4


def _docs(spark):
    sizes = {"a": [30, 500, 1, 0, 77], "b": [900], "c": [2] * 60, None: [40, 41]}
    texts = [(source, "w " * n) for source, own in sizes.items() for n in own] + [("a", None)]
    return spark.createDataFrame([(i, text, source, "x") for i, (source, text) in enumerate(texts)], "doc_id long, text string, source string, block string")


def test_shards_draw_every_source_near_its_share(spark):
    _, sources = place_documents(_docs(spark), "doc_id", "text", "source")
    draws = draw_shards(sources, BLOCK, shard=100).collect()
    drawn = Counter()
    for r in draws:
        drawn[r.number] += r.drawn
    slots = {s.number: round(s.target / BLOCK) for s in sources.collect()}
    assert all(abs(drawn[n] - slots[n]) <= 3 for n in slots)
    full = Counter()
    for r in draws:
        full[r.shard] += r.drawn
    assert all(full[shard] == 100 for shard in range(len(full) - 1))
    assert len({r.drawn for r in draws if r.number == 0}) > 1  # drawn, not dealt evenly


def test_taken_words_are_those_of_the_shards_blocks(spark):
    docs = _docs(spark)
    placed, sources = place_documents(docs, "doc_id", "text", "source")
    times = Counter((r.number, r.block) for r in fill_shards(draw_shards(sources, BLOCK)).collect())
    expected = {
        r.doc: sum(times[r.number, word // BLOCK] for word in range(r.start, r.start + r.size)) for r in placed.collect()
    }
    found = mixed_documents(docs, block=BLOCK).collect()
    assert {r.doc_id: r.taken for r in found} == expected and len(found) == docs.count()
    assert all(r.taken <= 3 * r.size for r in found) and sum(expected.values()) > 1500


def test_shards_hold_the_text_of_their_blocks(spark):
    spaced = lambda doc, n: " \n" + "".join(f"{doc}.{i}" + (" " if i % 3 else "\t\n") for i in range(n))
    texts = [(1, spaced("a", 33), "x"), (1, spaced("b", 9), "x"), (1, spaced("b", 9), "x"), (None, spaced("c", 50), None), (4, None, "x"), (5, " ", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    placed, sources = place_documents(docs, "doc_id", "text", "source")
    times = Counter((r.number, r.block) for r in fill_shards(draw_shards(sources, BLOCK)).collect())
    found = mixed_documents(docs, block=BLOCK).collect()
    assert len(found) == len(texts) and sum(r.taken for r in found) > 50
    whole = Counter(text for _, text, _ in texts if text and text.strip())
    expected = Counter()
    for r in placed.where("size > 0").collect():
        name = {33: "a", 9: "b", 50: "c"}[r["size"]]
        expected.update({f"{name}.{i}": times[r.number, (r.start + i) // BLOCK] for i in range(r["size"])})
    assert Counter(w for r in found for p in r.pieces for w in p.text.split()) == +expected
    for r in found:
        assert r.taken == sum(p.n_words for p in r.pieces) and all(len(p.text.split()) == p.n_words for p in r.pieces)
        assert all(any(p.text in text for text in whole) for p in r.pieces)
