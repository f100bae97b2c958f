"""How much is stored, held in a task and computed again, on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quartet.plans import facts
from quartet.plans.analytics import entity_growth_clusters
from quartet.sources.tables import Warehouse


def _prices(spark, n):
    cells = [F.expr(f"cast(100 + id % 7 + {q} as string)").alias(f"boligindeks_2020k{q}") for q in (1, 2, 3)]
    file = F.lit("hpi_40117_20210101_0600.csv").alias("source_file")
    return spark.range(n).select(file, F.col("id").cast("string").alias("region"), F.expr("cast(id % 2 as string)").alias("boligtype"), *cells)


def test_tasks_melt_a_bounded_number_of_rows(spark):
    packed, _ = facts.hpi_newest_packed(_prices(spark, 5 * facts.ROWS_PER_TASK))
    assert packed.rdd.getNumPartitions() == 6
    assert max(packed.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 1.3 * facts.ROWS_PER_TASK


def test_clusters_compute_the_mart_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(str(e), 0, f"{y}-01-01", float(e % 2 * 10 + y % 3)) for e in range(12) for y in range(2000, 2006)]
    rows = spark.sparkContext.parallelize(rows, 2).map(counted)
    mart = spark.createDataFrame(rows, "region_code string, boligtype_code int, day string, hpi_yoy_pct double")
    found = entity_growth_clusters(mart.withColumn("quarter_start", F.to_date("day")), k=2).collect()
    assert len({(int(r.region_code) % 2, r.cluster) for r in found}) == 2 and {r.n_years for r in found} == {6}
    assert read.value == 72


def test_text_copies_are_compressed(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(5), "numbers")
    wh.write_text("numbers")
    assert spark.read.csv(wh.path("text/numbers"), header=True).count() == 5
    assert all(f.endswith(".csv.gz") for f in spark.read.text(wh.path("text/numbers")).inputFiles())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("names_sent", [0, 100])
def test_only_newest_price_rows_are_shuffled(spark, monkeypatch, names_sent):
    monkeypatch.setattr(facts, "BROADCAST_ENTITIES", names_sent)
    rows = [("2020", "1", "0", "10"), ("2020", "2", "0", "20"), ("2021", "1", "00", "11"), ("2021", "1", "0", "12"), ("2019", "2", "0", "19")]
    rows = [(f"hpi_40117_{year}0101_0600.csv", *row) for year, *row in rows]
    extract = spark.createDataFrame(rows, "source_file string, region string, boligtype string, boligindeks_2018k1 string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        newest, _ = facts.hpi_newest_packed(extract)
        assert ("SortMergeJoin" in _plan(newest)) == (names_sent == 0)
        found = sorted((r.region_code, r.tag[:4], r.cells[0]) for r in newest.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == [("1", "2021", "11"), ("1", "2021", "12"), ("2", "2020", "20")]
