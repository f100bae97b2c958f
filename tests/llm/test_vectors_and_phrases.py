"""Vector codes, sequence packing and phrases on small made-up rows, against brute force and round trips."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quartet.llm.collocations import collocations, permute, read_run, restore, tally, write_runs
from quartet.llm.sequence_packing import VOCABULARY_FILE, pack, packed_documents
from quartet.llm.vector_codes import search_again, search_all, squared_distances, vector_codes


def brute_force_codes(x: np.ndarray, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and codebooks by comparing every part with every entry; ``x`` has axes (vector, part, component)."""
    books = x[:entries].swapaxes(0, 1).copy()
    nearest = lambda: np.stack([((x[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(len(books))], 1)
    for _ in range(rounds):
        codes = nearest()
        for p, book in enumerate(books):
            for e in set(codes[:, p]):
                mine = x[codes[:, p] == e, p]
                book[e] = mine.sum(0) // len(mine)
    return nearest(), books


@pytest.mark.parametrize("size", [1.0, 1e5], ids=["small numbers", "numbers at the limit"])
def test_vector_codes(spark, size):
    draw = np.random.default_rng(1)
    made = (draw.normal(0, size, (3, 8))[draw.integers(0, 3, 400)] + draw.normal(0, size / 4, (400, 8))).astype(np.float32)
    made[7] = made[3]
    odd = [(900, None, 1), (901, [1.0] * 7 + [None], 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, None)]
    rows = [(i, x.tolist(), i % 3 or None, "clash") for i, x in enumerate(made)] + [(*row, "clash") for row in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string")
    coded, books = vector_codes(table.repartition(3), parts=4, entries=32, rounds=4)
    found = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    whole = np.clip(np.floor(made.astype(np.float64) * 1024), -(2**27), 2**27).astype(np.int64).reshape(400, 4, 2)
    codes, wanted = brute_force_codes(whole, 32, 4)
    error = sum(((whole[:, p] - wanted[p][codes[:, p]]) ** 2).sum(1) for p in range(4))
    assert (books == wanted).all()
    assert found == {i: (codes[i].tolist(), error[i]) for i in range(400)}


def test_no_and_few_vectors(spark):
    table = spark.createDataFrame([(5, [1.0] * 4, None), (5, [1.0] * 4, None)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes(table)
    assert [tuple(r) for r in coded.collect()] == [(5, None, [0, 0, 0, 0], 0)] * 2 and books.shape == (4, 2, 1)
    coded, books = vector_codes(table.limit(0))
    assert coded.collect() == [] and books.size == 0


def test_bounds_find_what_a_full_search_finds():
    draw = np.random.default_rng(2)
    x, entries = draw.integers(-500, 500, (2000, 4)), draw.integers(-500, 500, (40, 4))
    kept, _ = search_all(x, entries, 6)
    compared = []
    for step in (30, 3, 1, 0):
        moved = entries + draw.integers(-step, step + 1, entries.shape)
        kept, square, needed = search_again(x, moved, kept, np.sqrt(((moved - entries) ** 2).sum(1)), 6)
        entries = moved
        everything = squared_distances(x, entries)
        assert (kept.entries[:, 0] == everything.argmin(1)).all() and (square == everything.min(1)).all()
        compared.append(needed.mean())
    assert 1 <= compared[-1] < 1.1 < compared[0]


def test_packing_fills_every_sequence():
    lengths = np.random.default_rng(3).integers(1, 700, 500)
    lengths[:3] = 5000, 1024, 1
    pieces = pack(lengths, 1024)
    fill, taken = defaultdict(int), defaultdict(int)
    for doc, start, length, sequence, offset in sorted(pieces.tolist(), key=lambda p: (p[0], p[1])):
        assert start == taken[doc]
        taken[doc] += length
    for doc, start, length, sequence, offset in sorted(pieces.tolist(), key=lambda p: (p[3], p[4])):
        assert offset == fill[sequence]
        fill[sequence] += length
    assert [taken[i] for i in range(500)] == lengths.tolist()
    assert all(n == 1024 or n & (n - 1) == 0 for n in fill.values()) and sum(n != 1024 for n in fill.values()) <= 10
    assert len(pieces) < 500 + len(fill) + 5


def test_packing_balances_costs():
    # 8 documents of 512 tokens and 32 of 128: every sequence gets one long document and four short ones.
    pieces = pack(np.array([512] * 8 + [128] * 32), 1024)
    long = Counter(sequence for doc, _, _, sequence, _ in pieces.tolist() if doc < 8)
    assert sorted(long.values()) == [1] * 8 and len(pieces) == 40


def test_packed_ids_are_the_tokenizers(spark):
    texts = [(1, "It's 2 o'clock, said ÉMILE… twice; it's"), (2, None), (3, " \n"), (3, "é re-run x"), (None, "word " * 3000), (4, "x" * 20000)]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, start int").coalesce(1)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    found = defaultdict(list)
    for r in sorted(packed_documents(docs).collect(), key=lambda r: r.start):
        found[r.doc_id, r.doc_tokens] += np.frombuffer(r.ids, "<u4").tolist()
    wanted = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in texts]
    assert found == {(i, len(ids)): ids for i, ids in wanted}
    assert packed_documents(docs.limit(0)).collect() == []


def brute_force_phrases(texts: list[tuple], longest: int, least: int, most: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for text, lang in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        rows = []
        for p, a in often.items():
            if not any(inside(p, q) and b >= a for q, b in often.items()):
                score, _, l, r = min((1000 * a * n[lang] // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return out


def test_collocations(spark):
    draw = random.Random(4)
    words = ["The", "the", "of", "état", "x" * 5000, "New", "york", "a,", "b.", "c!\n", "d\r"]
    texts = [(" ".join(draw.choices(words, k=draw.randrange(60))), draw.choice(["en", "fr", None])) for _ in range(150)]
    texts += [(None, "en"), ("", None), (" \t. ,", "de"), ("one two three four five six " * 20, "de"), ("same same same " * 9, "de")]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "text string, lang string, n int").repartition(4)
    for most in (1000, 7):
        found = [tuple(r) for r in collocations(docs, longest=4, least=5, most=most).collect()]
        assert sorted(found) == sorted(brute_force_phrases(texts, 4, 5, most))
    assert collocations(docs.limit(0)).collect() == []


@pytest.mark.parametrize("quotient_bytes", [0, 1, 2])
def test_runs_keep_every_phrase(quotient_bytes):
    rows = np.random.default_rng(5).integers(0, 1 << 63, (3000, 3)).astype(np.uint64)[np.random.default_rng(6).integers(0, 3000, 9000)]
    assert (restore(permute(rows)) == rows).all()
    sorted_rows, counts = tally(permute(rows), np.ones(len(rows), np.int64))
    back = [read_run(*run, 3, quotient_bytes) for run in write_runs(sorted_rows, counts, quotient_bytes)]
    assert (np.concatenate([b[0] for b in back]) == sorted_rows).all()
    assert (np.concatenate([b[1] for b in back]) == counts).all()
    assert Counter(map(tuple, rows.tolist())) == dict(zip(map(tuple, restore(sorted_rows).tolist()), counts.tolist()))


def test_rows_that_share_a_first_column_are_told_apart():
    rows = np.array([[1, 2], [1, 3], [1, 2], [0, 9]], np.uint64)
    distinct, counts = tally(rows, np.ones(4, np.int64))
    assert distinct.tolist() == [[0, 9], [1, 2], [1, 3]] and counts.tolist() == [1, 2, 1]
