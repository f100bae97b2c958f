"""JSON-stat dimension metadata as tables.

A document is parsed with ``from_json`` in stages: nested objects are
kept as JSON text and parsed again with the shape they may have.  The
category index may be a list of codes or an object mapping code to
position; parsing with the wrong shape gives NULL, so both shapes are
tried and the one that parses wins.  Everything stays in Spark
expressions; invalid documents parse to NULL and give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DOC = "struct<id: array<string>, dimension: map<string, string>>"
_DIM = "struct<category: struct<index: string, label: map<string, string>>>"


def _read_json(text: Column, shape: str) -> Column:
    """JSON text as the given shape; names and texts in single quotes aren't JSON."""
    return F.from_json(text, shape, {"allowSingleQuotes": "false"})


def dimension_members(docs: DataFrame, doc_col: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """One row per document, dimension and member.

    Columns: ``keep`` columns, ``dimension``, ``dim_pos`` (0-based place in
    the dimension order), ``pos`` (member position), ``code`` and ``label``
    (as written, NULL when missing).  Dimension order comes from the
    top-level ``id`` list, else from ``dimension.id``.
    """
    keep = keep or []
    # Parsing stops after the first JSON value.  Text behind it breaks or lengthens an array made of both.
    closed = _read_json(F.concat(F.lit("["), F.col(doc_col), F.lit(', {"end": true}]')), "array<struct<end: boolean>>")
    whole = docs.where((F.size(closed) == 2) & F.try_element_at(closed, F.lit(2))["end"])
    parsed = whole.select(*keep, _read_json(F.col(doc_col), _DOC).alias("j"))
    ids = F.coalesce(
        F.col("j.id"), _read_json(F.try_element_at(F.col("j.dimension"), F.lit("id")), "array<string>")
    )
    dims = parsed.select(*keep, F.col("j.dimension").alias("dmap"), F.posexplode(ids).alias("dim_pos", "dimension"))
    cat = dims.select(
        *keep,
        "dimension",
        F.col("dim_pos").cast("int").alias("dim_pos"),
        _read_json(F.try_element_at(F.col("dmap"), F.col("dimension")), _DIM).alias("d"),
    )
    index_text = F.col("d.category.index")
    as_list = _read_json(index_text, "array<string>")
    as_map = _read_json(index_text, "map<string, int>")
    members = F.coalesce(
        F.transform(as_list, lambda code, i: F.struct(i.alias("pos"), code.alias("code"))),
        F.transform(F.map_entries(as_map), lambda e: F.struct(e["value"].alias("pos"), e["key"].alias("code"))),
    )
    out = cat.select(*keep, "dimension", "dim_pos", F.col("d.category.label").alias("labels"),
                     F.inline(members))
    return out.select(
        *keep,
        "dimension",
        "dim_pos",
        F.col("pos").cast("int").alias("pos"),
        "code",
        F.try_element_at(F.col("labels"), F.col("code")).alias("label"),
    )


def periods_from(members: DataFrame, start: str, by: list[str]) -> DataFrame:
    """Members from the first code (by ``pos``) starting with ``start`` onward.

    All members are kept when no code starts with ``start``.  The first
    matching position is a grouped minimum joined back on ``by``.
    """
    first = members.groupBy(*by).agg(
        F.min(F.when(F.col("code").startswith(start), F.col("pos"))).alias("__from")
    )
    joined = members.join(first, by, "inner")
    return joined.filter(F.col("__from").isNull() | (F.col("pos") >= F.col("__from"))).drop("__from")


def total_member(members: DataFrame, by: list[str], label_terms: list[str], codes: list[str]) -> DataFrame:
    """Per group, the member a request would pick as the total.

    First member by position whose lower-cased label contains any of
    ``label_terms`` (substring match), else the first present of ``codes``
    in list order, else the member with the smallest position.
    """
    label = F.lower(F.col("label"))
    matches = None
    for t in label_terms:
        m = label.contains(t)
        matches = m if matches is None else (matches | m)
    code_rank = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("code"))
    tier = (
        F.when(F.coalesce(matches, F.lit(False)), F.lit(1))
        .when(code_rank > 0, F.lit(2))
        .otherwise(F.lit(3))
    )
    rank = F.when(tier == 2, code_rank.cast("int")).otherwise(F.col("pos"))
    rule = F.when(tier == 1, F.lit("label")).when(tier == 2, F.lit("code")).otherwise(F.lit("first"))
    pick = F.min_by(
        F.struct(F.col("code"), F.col("label"), rule.alias("rule")),
        F.struct(tier.alias("t"), rank.alias("r"), F.col("pos").alias("p")),
    )
    return members.groupBy(*by).agg(pick.alias("m")).select(*by, "m.code", "m.label", "m.rule")


def preferred_members(members: DataFrame, by: list[str], terms: list[str], max_n: int) -> DataFrame:
    """Cuts each group to ``max_n`` members, preferred labels first.

    Groups with more than ``max_n`` members rank members by the first term
    (in list order) their lower-cased label contains, then the rest; ties
    by position.  Smaller groups keep all members in position order.  The
    rank filter lets Spark keep only the top ``max_n`` rows per group
    before the final sort.
    """
    label = F.lower(F.col("label"))
    term_rank = F.lit(len(terms))
    for i in reversed(range(len(terms))):
        term_rank = F.when(F.coalesce(label.contains(terms[i]), F.lit(False)), F.lit(i)).otherwise(term_rank)
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    df = members.withColumn("__n", n).withColumn(
        "__pref", F.when(F.col("__n") > max_n, term_rank).otherwise(F.lit(0))
    )
    w = Window.partitionBy(*by).orderBy(F.col("__pref"), F.col("pos"), F.col("code"))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= max_n).drop("__n", "__pref")
