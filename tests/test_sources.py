"""Landed-file reading, snapshot stores, newest snapshot and sorted export."""

from __future__ import annotations

import os

import pytest

from quartet import jobs
from quartet.plans.facts import LayoutError


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_rate_facts_from_files_of_different_layouts(spark, scratch):
    landing = f"{scratch}/landing"
    _write_text(
        f"{landing}/policy_rate_daily_20200101_0600.csv",
        "tenor,tenor_label,instrument_type,unit_measure,collection,time_period,obs_value,decimals\n"
        "ON,Overnight,MM,R,E,2020-01-01,1.0,2\nON,Overnight,MM,R,E,2020-01-02,1.5,2\nON,Overnight,,R,E,2020-01-02,9,2\n",
    )
    newer = [("2020-01-02", "2.0", "MM", "ON", "R", "E"), ("2020-01-02", None, "MM", "ON", "R", "E"), ("n/a", "3", "MM", "ON", "R", "E")]
    spark.createDataFrame(newer, "time_period string, obs_value string, instrument_type string, tenor string, unit_measure string, collection string") \
        .write.parquet(f"{landing}/policy_rate_daily_20200201_0600.parquet")
    _write_text(f"{landing}/policy_rate_daily_20200301_0600.csv", "tenor;time_period;obs_value\nON;2020-01-03;4\n")
    facts = jobs.rate_facts_of_landing(spark, landing, f"{scratch}/wh")
    assert sorted((str(r.date), r.rate, r.tenor_label, r.decimals, r.freq_code) for r in facts.collect()) == [
        ("2020-01-01", 1.0, "Overnight", 2, None), ("2020-01-02", 2.0, None, None, None),
    ]
    assert spark.read.parquet(f"{scratch}/wh/fact_policy_rate_quarantine").count() == 3
    profile = {(r.source_file[18:26], r.key_column): r[2:] for r in spark.read.parquet(f"{scratch}/wh/fact_policy_rate_key_columns").collect()}
    assert profile["20200101", "instrument_type"] == (3, 1, 1) and profile["20200201", "time_period"] == (3, 0, 2)
    assert profile["20200301", "instrument_type"] == (1, None, None) and len(profile) == 15

    _write_text(f"{landing}/policy_rate_daily_20200401_0600.csv", "tenor;obs_value\nON;4\n")
    with pytest.raises(LayoutError, match="time_period"):
        jobs.rate_facts_of_landing(spark, landing, f"{scratch}/wh")


def test_price_facts_of_files_with_other_quarters_or_no_types(spark, scratch):
    folder = f"{scratch}/landing"
    _write_text(f"{folder}/hpi_40117_20200501_0600.csv", "region;boligtype;boligindeks_2020k1\n1;00;10\n2;0;20\n2;bad;9\n")
    _write_text(f"{folder}/hpi_40117_20200801_0600.csv", "boligindeks_2020k2,region,boligtype\n12,1,0\n")
    _write_text(f"{folder}/hpi_40117_20201101_0600.csv", "region,boligindeks_2020k1,boligindeks_2020k2\n1,.,13\n")
    facts = jobs.price_facts_of_landing(spark, folder, f"{scratch}/wh")
    assert {(r.region_code, r.boligtype_code, r.quarter, r.value, r.tag[:6]) for r in facts.collect()} == {
        ("1", 0, "2020Q1", None, "202008"), ("1", 0, "2020Q2", 12.0, "202008"),
        ("2", 0, "2020Q1", 20.0, "202005"), ("2", 0, "2020Q2", None, "202005"),
        ("1", None, "2020Q1", None, "202011"), ("1", None, "2020Q2", 13.0, "202011"),
    }
    rejects = spark.read.parquet(f"{scratch}/wh/fact_hpi_long_rejects").collect()
    assert [(r.region, r.boligtype, r.reason) for r in rejects] == [("2", "bad", "bad_boligtype")]
    _write_text(f"{folder}/hpi_40117_20210201_0600.csv", "region,boligtype\n1,0\n")
    with pytest.raises(LayoutError):
        jobs.price_facts_of_landing(spark, folder, f"{scratch}/wh")
