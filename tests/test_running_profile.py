"""Stored profiles of rate files: exact figures, sketches within their error, older files not read again."""

from __future__ import annotations

import bisect

from quartet import jobs
from quartet.plans.facts import typed_rates
from quartet.plans.running_profile import add_files, running_profile, stored_profiles
from quartet.sources.tables import read_raw

LINE = "source_file string, instrument_type string, tenor string, unit_measure string, collection string, time_period string, obs_value string"


def _file(spark, tag, lines):
    name = f"policy_rate_daily_{tag}.csv"
    return spark.createDataFrame([(name, "A", tenor, "R", "E", day, value) for tenor, day, value in lines], LINE)


def _rows(spark, store):
    return [tuple(r) for r in running_profile(stored_profiles(spark, store)).orderBy("tag").collect()]


def test_files_in_any_order_without_the_older_ones(spark, scratch):
    january = _file(spark, "20200105_0600", [("X", "2020-01-01", "."), (None, "2020-01-02", None)])
    later = _file(spark, "20200120_0600", [("X", "2020-01-01", "2"), ("X", "2020-01-01", "2"), (None, "2020-01-02", "4"), ("X", "n/a", "-1")])
    march = _file(spark, "20200301_0600", [("X", "2020-01-01", "3"), ("Y", "2020-01-01", "1d")])
    store = f"{scratch}/profiles"
    for newcomer in (march, january, later):  # each call sees the lines of one file alone
        assert len(add_files(newcomer, store)) == 1
    assert _rows(spark, store) == [
        ("20200105_0600", 1, 2, 0, None, None, 1, None, None, None),
        ("20200120_0600", 2, 6, 4, -1.0, 4.0, 1, -1.0, 2.0, 2.0),
        ("20200301_0600", 3, 8, 5, -1.0, 4.0, 2, 2.0, 2.0, 3.0),
    ]
    assert add_files(january.union(later).union(march), store) == []
    assert add_files(january.union(january), store) == ["policy_rate_daily_20200105_0600.csv"]  # landed again, longer
    assert [r[2] for r in _rows(spark, store)] == [4, 8, 10]


def test_no_files(spark, scratch):
    assert add_files(_file(spark, "20200101_0600", []), f"{scratch}/none") == []
    assert _rows(spark, f"{scratch}/none") == []


def test_whole_table_within_error(spark, sf001, scratch):
    found = jobs.running_rate_profile(spark, sf001, scratch).collect()
    lines = typed_rates(read_raw(spark, sf001, "rate_obs")).select("source_file", "tag", "series_id", "date", "rate").toPandas()
    assert sorted(r.tag for r in found) == sorted(lines.tag.dropna().unique())
    for row in found:
        known = lines[lines.tag <= row.tag]
        rates = sorted(known.rate.dropna())
        keys = len(known.dropna(subset=["series_id", "date"])[["series_id", "date"]].drop_duplicates())
        assert (row.files, row.lines, row.n_rates) == (known.source_file.nunique(), len(known), len(rates))
        assert (row.min_rate, row.max_rate) == (rates[0], rates[-1])
        assert abs(row.keys_estimate - keys) <= 0.05 * keys
        for p, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            first, last = bisect.bisect_left(rates, value) + 1, bisect.bisect_right(rates, value)
            assert first <= last and first - 0.01 * len(rates) - 1 <= p * len(rates) <= last + 0.01 * len(rates) + 1
