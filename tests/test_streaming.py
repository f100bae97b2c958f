"""Streaming rate maintenance equals the batch tables, whatever the arrival order."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from quartet.plans.facts import fact_policy_rate
from quartet.plans.rates import fact_policy_rate_changes
from quartet.plans.rates import quarterly_rate_stats_all_series
from quartet.streaming import rates as stream


def _line(file, series, day, value):
    inst, tenor = series
    return (file, "B", "Business", inst, inst, tenor, tenor, "R", "Percent", "2", "E", "End", day, value, None, None)


def _files(spark):
    a = [("s1", "ON")]
    rows = {
        "policy_rate_daily_20200101_0600.csv": [
            _line("policy_rate_daily_20200101_0600.csv", a[0], d, v)
            for d, v in [("2019-12-30", "1.0"), ("2019-12-31", "1.0"), ("2020-01-02", "1.5"), ("2020-03-31", "2")]
        ],
        "policy_rate_daily_20200601_0600.csv": [
            _line("policy_rate_daily_20200601_0600.csv", a[0], d, v)
            for d, v in [("2019-12-31", "1.25"), ("2020-01-02", "1.5"), ("2020-04-01", "2"), ("2020-04-01", "2"),
                         ("n/a", "3")]
        ],
        "policy_rate_daily_20200301_0600.csv": [
            _line("policy_rate_daily_20200301_0600.csv", a[0], d, v)
            for d, v in [("2020-01-02", "9.0"), ("2020-01-03", "NaN")]
        ],
    }
    return {k: spark.createDataFrame(v, stream.RAW_RATE_SCHEMA) for k, v in rows.items()}


def _same(a, b):
    cols = a.columns
    assert a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_stream_equals_batch_with_late_older_file_and_restart(spark, scratch):
    files = _files(spark)
    arrivals = f"{scratch}/arrivals"
    tables = stream.RateTables(f"{scratch}/tables", n_buckets=4)
    order = ["policy_rate_daily_20200601_0600.csv", "policy_rate_daily_20200101_0600.csv",
             "policy_rate_daily_20200301_0600.csv"]
    files[order[0]].coalesce(1).write.parquet(f"{arrivals}/{order[0]}")
    stream.run_rate_stream(spark, f"{arrivals}/*", tables)
    for name in order[1:]:
        files[name].coalesce(1).write.parquet(f"{arrivals}/{name}")
    stream.run_rate_stream(spark, f"{arrivals}/*", tables)

    raw = files[order[0]].unionByName(files[order[1]]).unionByName(files[order[2]])
    daily = fact_policy_rate(raw)
    _same(stream.daily_table(spark, tables), daily)
    _same(stream.change_table(spark, tables), fact_policy_rate_changes(daily))
    _same(stream.stats_table(spark, tables), quarterly_rate_stats_all_series(daily))
    newest = stream.daily_table(spark, tables).filter(F.col("date") == "2019-12-31").first()
    assert newest.tag == "20200601_0600" and newest.rate == 1.25


def test_replayed_batch_changes_nothing(spark, scratch):
    files = _files(spark)
    tables = stream.RateTables(f"{scratch}/tables", n_buckets=4)
    batch = files["policy_rate_daily_20200101_0600.csv"]
    stream.upsert_batch(batch, 0, tables)
    first = stream.daily_table(spark, tables).collect()
    stream.upsert_batch(batch, 0, tables)
    assert sorted(map(tuple, first)) == sorted(map(tuple, stream.daily_table(spark, tables).collect()))


def test_a_backlog_of_small_files_is_one_batch(spark, scratch):
    for name, rows in _files(spark).items():
        rows.coalesce(1).write.parquet(f"{scratch}/arrivals/{name}")
    tables = stream.RateTables(f"{scratch}/tables", n_buckets=4)
    stream.run_rate_stream(spark, f"{scratch}/arrivals/*", tables)
    assert spark.read.text(f"{tables.progress}/commits/*").select("_metadata.file_name").distinct().count() == 1
    assert stream.daily_table(spark, tables).count() == 6


def test_tables_are_written_at_the_same_time_and_a_failed_write_counts(spark):
    both_run = Barrier(2, timeout=30)
    stream.at_once(spark, both_run.wait, both_run.wait)
    with pytest.raises(ZeroDivisionError):
        stream.at_once(spark, lambda: 1 / 0, lambda: None)


def test_a_batch_stopped_after_its_daily_rows_still_refreshes_the_other_tables(spark, scratch, monkeypatch):
    files = _files(spark)
    tables = stream.RateTables(f"{scratch}/tables", n_buckets=4)
    first, second = files["policy_rate_daily_20200101_0600.csv"], files["policy_rate_daily_20200601_0600.csv"]
    stream.upsert_batch(first, 0, tables)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(stream, "_refresh_changes", stop)
        stopped.setattr(stream, "_refresh_stats", stop)
        stream.upsert_batch(second, 1, tables)
    stream.upsert_batch(second, 1, tables)
    daily = fact_policy_rate(first.unionByName(second))
    _same(stream.daily_table(spark, tables), daily)
    _same(stream.change_table(spark, tables), fact_policy_rate_changes(daily))
    _same(stream.stats_table(spark, tables), quarterly_rate_stats_all_series(daily))
