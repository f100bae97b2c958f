"""Tables that are replaced in one step, writes that a stop interrupts, and the release of a checked mart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quartet.plans.facts import fact_hpi_long
from quartet.plans.panel import MART_COLUMNS
from quartet.sources import tables
from quartet.sources.tables import Warehouse


def test_a_staged_version_is_read_only_once_published(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    version = wh.stage(spark.range(3), "numbers")
    assert not wh.exists("numbers")
    wh.publish("numbers", version)
    before = wh.read("numbers")
    version = wh.stage(spark.range(5), "numbers")
    assert wh.exists("numbers") and wh.read("numbers").count() == 3
    wh.publish("numbers", version)
    assert wh.read("numbers").count() == 5
    assert before.count() == 3, "a reader that has begun keeps its version"


def test_a_replacement_that_a_stop_interrupts_is_finished(spark, scratch, monkeypatch):
    path = f"{scratch}/by_bucket"
    rows = lambda *r: spark.createDataFrame(list(r), "n int, bucket int")
    tables.replace_partitions(rows((1, 0), (2, 1)), path, "bucket")

    def stop(*_):
        # As a stop in mid-write would: the partition's old rows are gone, the new ones not there yet.
        folder, fs = tables.files_of(spark, f"{path}/bucket=0")
        fs.delete(folder, True)
        raise KeyboardInterrupt

    put_in_place = tables._put_in_place
    monkeypatch.setattr(tables, "_put_in_place", stop)
    with pytest.raises(KeyboardInterrupt):
        tables.replace_partitions(spark.read.parquet(path).where("bucket = 0").withColumn("n", F.col("n") + 10), path, "bucket")
    monkeypatch.setattr(tables, "_put_in_place", put_in_place)
    for _ in range(2):
        tables.finish_replacement(spark, path, "bucket")
        spark.catalog.refreshByPath(path)
        assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(2, 1), (11, 0)]


def _mart(spark, *rows: dict):
    sound = {"region_code": "0", "boligtype_code": 0, "quarter": "2020Q1", "quarter_start": "2020-01-01", "hpi_index": 1.0,
             "hpi_sa_index": 1.0, "cpi_index": 1.0}
    values = [[{**sound, **r}.get(c) for c in MART_COLUMNS] for r in rows]
    types = {"region_code": "string", "boligtype_code": "int", "quarter": "string", "quarter_start": "string"}
    return spark.createDataFrame(values, ", ".join(f"{c} {types.get(c, 'double')}" for c in MART_COLUMNS))
