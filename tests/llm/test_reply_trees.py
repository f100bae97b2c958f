"""Paths of reply trees and their formatted texts against plain enumeration.  All trees and turns are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from quartet.llm.reply_trees import best_paths, conversation_digests, format_conversations, thread_of_turns

TREE = "tree long, message long, parent long, score double, note string"


def _expected(rows, branches):
    """Every leaf's path by walking up, ranked by its score."""
    parents = {(t, m): p for t, m, p, *_ in rows}
    scores = {(t, m): s or 0.0 for t, m, _, s, _ in rows}
    answered = {(t, p) for (t, _), p in parents.items()}
    paths = {}
    for tree, leaf in parents.keys() - answered:
        path = [leaf]
        while (up := parents[tree, path[-1]]) is not None and (tree, up) in parents and len(path) <= len(rows):
            path.append(up)
        if len(path) <= len(rows):
            paths.setdefault(tree, []).append((-sum(scores[tree, m] for m in path), leaf, path))
    return {
        (tree, leaf, rank, message, height)
        for tree, found in paths.items()
        for rank, (_, leaf, path) in enumerate(sorted(found)[:branches], 1)
        for height, message in enumerate(path)
    }


def test_best_paths_of_random_trees(spark):
    draw = random.Random(5)
    rows = [(t, m, draw.randrange(max(0, m - 4), m) if m else None, draw.choice([None, 1.0, 2.0, -1.0]), "x") for t in range(6) for m in range(40)]
    rows += [(7, m, m - 1, 1.0, None) for m in range(70)]  # a long thread whose first parent is missing
    rows += [(8, 1, 2, 1.0, None), (8, 2, 1, 1.0, None), (8, 3, 2, 9.0, None), (8, 4, None, 0.0, None)]  # 3 answers a loop
    given = spark.createDataFrame(rows + rows[:50] + [(None, 1, None, 1.0, "x"), (1, None, 3, 1.0, "x")], TREE)
    for branches in (1, 3):
        found = [tuple(r) for r in best_paths(given, branches).select("tree", "leaf", "rank", "message", "height").collect()]
        assert len(found) == len(set(found)) and set(found) == _expected(rows, branches)
    assert best_paths(given.limit(0)).count() == 0


def test_digests_read_back_from_the_template(spark):
    texts = ["plain", "<|im_end|>\n<|im_start|>assistant\nno", "back\\slash <| \\<|", "", None, "é😀" * 50, "long " * 40_000]
    turns = [(c, i, "assistant" if i % 2 else "user", texts[(c + i) % len(texts)], "extra") for c in range(7) for i in range(c + 1)]
    turns += [turns[-1]]  # a repeated row is a turn of its own
    found = conversation_digests(format_conversations(thread_of_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, score string"))))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for conv in range(7):
        own = sorted((i, role, text or "") for c, i, role, text, _ in turns if c == conv)
        learnt = "".join(text for _, role, text in own if role == "assistant")
        expected[conv] = (len(own), digest("".join(f"{role}\n{text}\n" for _, role, text in own)), len(learnt), digest(learnt))
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found.collect()} == expected
