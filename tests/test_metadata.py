"""Metadata documents: members, period slices, total and preferred members."""

from __future__ import annotations

import json

from quartet.plans import metadata


def _docs(spark, docs):
    rows = [(f"hpi_40117_2020010{i}_0600.json", "hpi_40117", json.dumps(d) if isinstance(d, dict) else d)
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "source_file string, dataset string, doc string")


def test_index_as_list_or_map_gives_the_same_members(spark):
    a = {"id": ["X"], "dimension": {"X": {"category": {"index": ["a", "b"]}}}}
    b = {"dimension": {"id": ["X"], "X": {"category": {"index": {"b": 1, "a": 0}}}}}
    out = metadata.dimension_members(_docs(spark, [a, b, "not json"])).orderBy("source_file", "pos").collect()
    assert [(r.source_file[-16:-10], r.pos, r.code) for r in out] == [
        ("200100", 0, "a"), ("200100", 1, "b"), ("200101", 0, "a"), ("200101", 1, "b")
    ]


def test_single_quotes_are_not_json(spark):
    doc = {"id": ["X"], "dimension": {"X": {"category": {"index": ["a"]}}}}
    text = json.dumps(doc)
    inner = text.replace('"a"', "'a'")
    assert metadata.dimension_members(_docs(spark, [text, text.replace('"', "'"), inner])).count() == 1


def test_periods_from_a_year(spark):
    doc = {"id": ["Tid"], "dimension": {"Tid": {"category": {"index": ["1991K4", "1992K1", "1992K2"]}}}}
    df = _docs(spark, [doc])
    assert [r.code for r in metadata.periods_from(df, "1992").orderBy("pos").collect()] == ["1992K1", "1992K2"]
    assert len(metadata.periods_from(df, "1980").collect()) == 3


def test_total_member_matches_label_substrings(spark):
    labels = {"01": "Flats", "02": "Small houses", "00": "Total"}
    doc = {"id": ["Boligtype"], "dimension": {"Boligtype": {"category": {"index": ["01", "02", "00"],
                                                                         "label": labels}}}}
    r = metadata.total_member(_docs(spark, [doc])).first()
    assert (r.code, r.rule) == ("02", "label")


def test_preferred_members_rank_terms_first(spark):
    codes = ["w", "x", "y", "z"]
    doc = {"id": ["Region"], "dimension": {"Region": {"category": {"index": codes,
                                                                   "label": {c: c for c in codes}}}}}
    out = metadata.preferred_members(_docs(spark, [doc]), ["z", "y"], 3).orderBy("rank").collect()
    assert [r.code for r in out] == ["z", "y", "w"]
