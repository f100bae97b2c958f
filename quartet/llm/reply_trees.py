"""Conversations from reply trees: the best root-to-leaf paths, each formatted as one training text.

Paths are found by self-joins whose reach doubles: from every message's parent follow its second, fourth
and eighth ancestor and so on, each with the scores on the way.  Used from the longest reach down, these tables
first take every leaf to its root in one row, which gives the path's score.  Only the paths chosen by score are
then listed message by message.  A thread of n messages takes about log2(n) joins and only ids move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartet.llm.spans import bound, pages, part, running

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role: string, text: string>>"


def thread_of_turns(rows: DataFrame, tree_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Messages of conversations without branches: each turn answers the one before it.

    Rows with the same turn follow each other by role and text, so repeated rows stay.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    message = F.row_number().over(order).cast("long")
    return rows.select(
        F.col(tree_col).cast("long").alias("tree"), F.col(turn_col).alias("turn"), "role", "text"
    ).select("tree", message.alias("message"), (message - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree: (``tree``, ``leaf``, ``rank``, ``message``, ``height``).

    ``messages``: (``tree``, ``message``, ``parent``: long, ``score``: double or null for 0).  A path's score is
    the sum of its messages'; of equal ones the smaller leaf id wins.  ``height`` counts from the leaf, 0.
    A message whose parent is null or missing is a root.  Messages without an id are left out, as are leaves
    whose parents lead into a loop.  Rows that repeat a message's id are one message, with the smallest parent
    and the highest score among them.
    """
    nodes = (
        messages.where("message is not null and tree is not null")
        .groupBy("tree", "message")
        .agg(F.min("parent").alias("parent"), F.coalesce(F.max("score"), F.lit(0.0)).alias("score"))
        .checkpoint()
    )
    ids = nodes.select("tree", F.col("message").alias("parent"))
    near = nodes.join(ids, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("up"), "score").checkpoint()
    steps = [near]
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 2 ** len(steps) <= longest and not near.isEmpty():
        far = near.select("tree", F.col("message").alias("up"), F.col("up").alias("farther"), F.col("score").alias("more"))
        near = near.join(far, ["tree", "up"]).select(
            "tree", "message", F.col("farther").alias("up"), (F.col("score") + F.col("more")).alias("score")
        ).checkpoint()
        steps.append(near)

    leaves = nodes.join(steps[0].select("tree", F.col("up").alias("message")), ["tree", "message"], "left_anti")
    climb = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("top"))
    for i, step in reversed(list(enumerate(steps))):
        climb = climb.join(step, ["tree", "message"], "left").select(
            "tree", "leaf", F.coalesce("up", "message").alias("message"), (F.col("sum") + F.coalesce("score", F.lit(0.0))).alias("sum"),
            (F.col("top") + F.when(F.col("up").isNotNull(), 2**i).otherwise(0)).alias("top"),
        )
    scores = climb.where(F.col("top") < longest).join(nodes, ["tree", "message"])  # the message is the root now
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("sum") + F.col("score")), "leaf")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    path = best.select("tree", "leaf", "rank", F.col("leaf").alias("message"), F.lit(0).cast("long").alias("height")).checkpoint()
    for i, step in reversed(list(enumerate(steps))):
        above = path.join(step, ["tree", "message"]).select("tree", "leaf", "rank", F.col("up").alias("message"), F.col("height") + 2**i)
        path = path.unionAll(above.checkpoint())  # else every step would compute all earlier ones twice
    return path


def _escaped(text: Column, *more: str) -> Column:
    r"""Put ``\`` before ``\`` and inside ``<|``, so that no control string is left; ``more``: other characters."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("<|"), F.lit("<\\|"))
    for char in more:
        text = F.replace(text, F.lit(char), F.lit("\\" + char))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(messages: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """One text per chosen path: (``tree``, ``leaf``, ``rank``, ``formatted``, ``loss_spans``).

    Each turn reads ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line end.  Control strings
    inside texts and roles are escaped with backslashes; ``read_turns`` gives back the originals.
    ``loss_spans`` (``start``, ``end``: code points, end exclusive) cover the texts of ``learn_role``.
    A null role or text counts as empty.  ``messages`` as for ``best_paths``, with ``role`` and ``text``.
    """
    texts = messages.select("tree", "message", "role", "text")
    turns = best_paths(messages, branches).join(texts, ["tree", "message"])
    head = F.concat(F.lit(START), _escaped(F.col("role"), "\n"), F.lit("\n"))
    turn = F.struct(
        (-F.col("height")).alias("place"),
        head.alias("head"),
        _escaped(F.col("text")).alias("body"),
        F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learn"),
    )
    paths = turns.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    length = lambda t: F.length(t["head"]) + F.length(t["body"]) + len(END) + 1
    places = F.zip_with(
        "turns",
        running(F.transform("turns", length)),
        lambda t, end: F.struct(
            t["learn"].alias("learn"),
            (end - length(t) + F.length(t["head"])).alias("start"),
            (end - len(END) - 1).alias("end"),
        ),
    )
    spans = F.transform(
        F.filter(places, lambda p: p["learn"]), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    return paths.select("tree", "leaf", "rank", text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as they were."""
    parts = F.split(formatted, r"<\|im_start\|>")

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"(?s)^((?:[^\\\n]|\\.)*+)\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text itself.

    (``conv_id``, ``n_turns``, ``turns_sha256`` of each turn's role, line end, text and line end, ``loss_chars``
    and ``loss_sha256`` of all unescaped text under the loss spans, ``formatted_chars``)
    """
    learnt = bound(
        pages(F.col("formatted")),
        lambda paged: F.transform("loss_spans", lambda s: unescaped(part(paged, s["start"], s["end"]))),
    )
    read = formatted.select(
        "tree", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learnt, "").alias("learnt")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
