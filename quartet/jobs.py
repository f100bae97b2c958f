"""Runnable jobs: one function per table or report, taking (spark, source_dir).

``source_dir`` is a folder holding the landed raw tables as Parquet
(``rate_obs``, ``hpi_extract``, ``cpi_extract``, ``dim_meta``).  Jobs that
produce a stored table write it to the warehouse (see
``quartet.sources.tables.Warehouse``) and return it read back; report jobs
return lazy DataFrames over the mart, built from the raw tables in the same
plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.functions import snapshot_tag
from quartet.plans import (
    analytics,
    checks,
    cycles,
    dashboards,
    facts,
    metadata,
    panel,
    profiling,
    rates,
    refresh,
    release,
    reports,
    running_profile,
    vintages,
)
from quartet.plans.pipeline import Pipeline
from quartet.plans.refresh import save_mart
from quartet.sources import landed
from quartet.sources.tables import Warehouse, read_raw



def pipeline(spark: SparkSession, source_dir: str, **kw) -> Pipeline:
    return Pipeline.from_source(spark, source_dir, **kw)


def mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline(spark, source_dir).quarterly_mart


# ---- fact tables (written) -------------------------------------------------


def fact_hpi_long(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Tidy price-index facts; rows with a bad region or boligtype are recorded."""
    p = pipeline(spark, source_dir)
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    wh.write(facts.hpi_rejects(p.hpi_extract), "fact_hpi_long_rejects")
    return wh.write(p.fact_hpi_long, "fact_hpi_long")


def fact_cpi_long(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return wh.write(pipeline(spark, source_dir).fact_cpi_long, "fact_cpi_long")


def fact_cpi_quarterly(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return wh.write(pipeline(spark, source_dir).fact_cpi_quarterly, "fact_cpi_quarterly")


def fact_policy_rate(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Consolidated daily rates; lines without series or date go to quarantine."""
    p = pipeline(spark, source_dir)
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    wh.write(facts.rate_rejects(p.rate_obs), "fact_policy_rate_quarantine")
    return wh.write(p.fact_policy_rate, "fact_policy_rate")


def fact_policy_rate_changes(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return wh.write(pipeline(spark, source_dir).fact_policy_rate_changes, "fact_policy_rate_changes")


def quarterly_cpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline(spark, source_dir).quarterly_cpi


def policy_rate_quarterly(spark: SparkSession, source_dir: str, series_id: str | None = None) -> DataFrame:
    return pipeline(spark, source_dir, rate_series=series_id).policy_rate_quarterly


def dominant_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return rates.dominant_series_summary(pipeline(spark, source_dir).fact_policy_rate)


def quarterly_rate_stats_all_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return rates.quarterly_rate_stats_all_series(pipeline(spark, source_dir).fact_policy_rate)


def rate_plateaus(spark: SparkSession, source_dir: str) -> DataFrame:
    return rates.rate_plateaus(pipeline(spark, source_dir).fact_policy_rate)


def analysis_ready_quarterly(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The panel; fails when the quarterly CPI repeats a quarter."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return wh.write(pipeline(spark, source_dir).analysis_ready_quarterly, "analysis_ready_quarterly")


def quarterly_mart(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The mart, saved as a named table with a SQL view over it."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return save_mart(spark, pipeline(spark, source_dir).quarterly_mart, wh)


# ---- analyst queries ---------------------------------------------------------


def top_qoq(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_qoq(mart(spark, source_dir))


def bottom_qoq(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.bottom_qoq(mart(spark, source_dir))


def top_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_yoy(mart(spark, source_dir))


def bottom_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.bottom_yoy(mart(spark, source_dir))


def latest_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.latest_headline(mart(spark, source_dir))


def rolling_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_volatility(mart(spark, source_dir))


def top_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_volatility(mart(spark, source_dir))


def tightening_coincidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tightening_coincidence(mart(spark, source_dir))


def rate_growth_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rate_growth_correlation(mart(spark, source_dir))


def deflator_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.deflator_gaps(mart(spark, source_dir))


# ---- checks ------------------------------------------------------------------


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.key_uniqueness(mart(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_keys(mart(spark, source_dir))


def missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.missingness(mart(spark, source_dir))


def missing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.missing_rows(mart(spark, source_dir))


def entity_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.entity_coverage(mart(spark, source_dir))


def sign_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline(spark, source_dir)
    return checks.sign_violations(p.quarterly_mart, p.analysis_ready_quarterly)


def reconcile_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.reconcile_kpis(mart(spark, source_dir))


def sa_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.sa_availability(mart(spark, source_dir))


def mart_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.mart_summary(mart(spark, source_dir))


# ---- dashboards --------------------------------------------------------------


def flag_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.flag_latest(mart(spark, source_dir))


def yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.yearly_trend(mart(spark, source_dir))


def latest_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.latest_kpis(mart(spark, source_dir))


def yearly_growth(
    spark: SparkSession, source_dir: str, decade_from: int | None = None, decade_to: int | None = None
) -> DataFrame:
    return dashboards.yearly_growth(mart(spark, source_dir), decade_from, decade_to)


def decade_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.decade_volatility(mart(spark, source_dir))


def yearly_policy_context(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.yearly_policy_context(mart(spark, source_dir))


def qoq_with_decade_std(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.qoq_with_decade_std(mart(spark, source_dir))




# ---- metadata ------------------------------------------------------------------


def _dim_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "dim_meta")


def dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return metadata.dimension_members(_dim_meta(spark, source_dir))


def periods_from_1992(spark: SparkSession, source_dir: str, start: str = "1992") -> DataFrame:
    return metadata.periods_from(_dim_meta(spark, source_dir), start)


def total_member(spark: SparkSession, source_dir: str) -> DataFrame:
    return metadata.total_member(_dim_meta(spark, source_dir))


def preferred_members(
    spark: SparkSession, source_dir: str, terms: list[str] | None = None, max_n: int = 50
) -> DataFrame:
    return metadata.preferred_members(_dim_meta(spark, source_dir), terms, max_n)


def regions_missing_from_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return metadata.regions_missing_from_metadata(
        read_raw(spark, source_dir, "hpi_extract"), _dim_meta(spark, source_dir)
    )


# ---- snapshot history ----------------------------------------------------------


def rate_vintage_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return vintages.rate_vintage_revisions(read_raw(spark, source_dir, "rate_obs"))


def hpi_vintage_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return vintages.hpi_vintage_revisions(read_raw(spark, source_dir, "hpi_extract"))


def late_rate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return vintages.late_rate_rows(read_raw(spark, source_dir, "rate_obs"))


def rate_at_quarter_start(spark: SparkSession, source_dir: str) -> DataFrame:
    return vintages.rate_at_quarter_start(pipeline(spark, source_dir).fact_policy_rate)


def hpi_long_as_of_tag(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Price facts as they stood at download ``as_of`` (default: the second-newest tag)."""
    hpi = read_raw(spark, source_dir, "hpi_extract")
    if as_of is None:
        tags = hpi.select(snapshot_tag("source_file").alias("t")).distinct().orderBy(F.col("t").desc()).limit(2)
        as_of = tags.orderBy("t").first()[0]
    return facts.fact_hpi_long(hpi, as_of=as_of)


# ---- cross-entity analytics ------------------------------------------------------


def regional_growth_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.regional_growth_rank(mart(spark, source_dir))


def region_national_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.region_national_correlation(mart(spark, source_dir))


def entity_rate_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.entity_rate_correlation(mart(spark, source_dir))


def hpi_rate_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hpi_rate_regression(mart(spark, source_dir))


def hpi_ar1_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hpi_ar1_forecast(mart(spark, source_dir))


def hpi_outlier_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hpi_outlier_quarters(mart(spark, source_dir))


# ---- profiles -------------------------------------------------------------------


def rate_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.rate_quarantine(read_raw(spark, source_dir, "rate_obs"))


def duplicate_rate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_rate_lines(read_raw(spark, source_dir, "rate_obs"))


def raw_extract_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.raw_extract_profile(
        read_raw(spark, source_dir, "rate_obs"),
        read_raw(spark, source_dir, "hpi_extract"),
        read_raw(spark, source_dir, "cpi_extract"),
    )


def time_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline(spark, source_dir)
    return profiling.time_coverage({
        "fact_hpi_long": (p.fact_hpi_long, "quarter_start", "series"),
        "fact_cpi_long": (p.fact_cpi_long, "year", "series"),
        "fact_cpi_quarterly": (p.fact_cpi_quarterly, "quarter_start", "series"),
        "fact_policy_rate": (p.fact_policy_rate, "date", "series_id"),
        "fact_policy_rate_changes": (p.fact_policy_rate_changes, "change_date", "series_id"),
        "analysis_ready_quarterly": (p.analysis_ready_quarterly, "quarter_start", None),
    })


def profile_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline(spark, source_dir)
    return profiling.profile_keys({
        "fact_hpi_long": (p.fact_hpi_long, ["dataset", "region_code", "boligtype_code", "series", "quarter"]),
        "fact_cpi_long": (p.fact_cpi_long, ["dataset", "series", "year", "maaned_code"]),
        "fact_cpi_quarterly": (p.fact_cpi_quarterly, ["dataset", "series", "quarter", "maaned_code"]),
        "fact_policy_rate": (p.fact_policy_rate, ["dataset", "series_id", "date"]),
        "fact_policy_rate_changes": (p.fact_policy_rate_changes, ["dataset", "series_id", "change_date"]),
    })


def _measures(p: Pipeline) -> dict:
    return {
        "fact_hpi_long": (p.fact_hpi_long, "value"),
        "fact_cpi_long": (p.fact_cpi_long, "value"),
        "fact_policy_rate": (p.fact_policy_rate, "rate"),
    }


def value_sanity(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.value_sanity(_measures(pipeline(spark, source_dir)))


def approx_value_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_value_quartiles(_measures(pipeline(spark, source_dir)))


def approx_distinct_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_distinct_per_file(read_raw(spark, source_dir, "rate_obs"))


def running_rate_profile(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Profile of all rate files up to each tag; only files that have no stored profile yet are read."""
    store = Warehouse.for_source(spark, source_dir, warehouse).path("rate_file_profiles")
    running_profile.add_files(read_raw(spark, source_dir, "rate_obs"), store)
    return running_profile.running_profile(running_profile.stored_profiles(spark, store))


# ---- landed snapshots, exports and refresh -----------------------------------


def land_rate_snapshots(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Lands raw rate lines in a store partitioned by tag; lines per file."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    counts = landed.land_snapshots(read_raw(spark, source_dir, "rate_obs"), wh.path("snapshots/rate_obs"))
    return counts.select("source_file", "tag", "dataset", "lines")


def latest_rate_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.latest_snapshot(read_raw(spark, source_dir, "rate_obs"))


def export_mart_sorted(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Exports the mart sorted by entity and quarter as CSV and Parquet; rows read back."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return landed.export_sorted(
        pipeline(spark, source_dir, in_order=True).quarterly_mart,
        ["region_code", "boligtype_code", "quarter_start"],
        wh.path("export/quarterly_mart_csv"),
        wh.path("export/quarterly_mart_parquet"),
    )


def rate_facts_of_landing(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily rate facts from landed files whose columns differ; an absent column counts as NULL.

    Files are read into one table by column name.  Lines without series or
    date go to quarantine, each file's key columns are profiled, and a file
    without dates or rates fails the job before anything is written.
    """
    layouts = landed.column_layouts(spark, landing_dir, facts.RATE_DATASET)
    facts.require_columns(layouts)
    rows = landed.read_dataset(spark, landing_dir, facts.RATE_DATASET)
    absent = [c for c in profiling.RATE_SERIES_PARTS if c not in rows.columns]
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in absent})
    wh = Warehouse.for_source(spark, landing_dir, warehouse)
    wh.write(facts.rate_rejects(rows), "fact_policy_rate_quarantine")
    keys = [*profiling.RATE_SERIES_PARTS, "time_period"]
    wh.write(profiling.file_key_columns(rows, keys, layouts), "fact_policy_rate_key_columns")
    return wh.write(facts.rate_facts_by_column(rows), "fact_policy_rate")


def price_facts_of_landing(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Tidy price-index facts from landed files whose columns differ.

    Files are read into one table by column name, so a quarter that an
    entity's newest file lacks is NULL.  Files without dwelling types give
    entities of their own.  A file without any quarter fails the job before
    anything is written.
    """
    layouts = landed.column_layouts(spark, landing_dir, facts.HPI_DATASET)
    facts.require_quarters(layouts)
    untyped = [name for name, columns in layouts.items() if "boligtype" not in columns]
    rows = landed.read_dataset(spark, landing_dir, facts.HPI_DATASET)
    wh = Warehouse.for_source(spark, landing_dir, warehouse)
    wh.write(facts.with_untyped_files(rows, untyped, facts.hpi_rejects, "boligtype"), "fact_hpi_long_rejects")
    return wh.write(facts.with_untyped_files(rows, untyped, facts.fact_hpi_long, "boligtype_code"), "fact_hpi_long")


def refresh_all(spark: SparkSession, source_dir: str, stage: str = "all", warehouse: str | None = None) -> DataFrame:
    return refresh.refresh(spark, source_dir, stage, Warehouse.for_source(spark, source_dir, warehouse))


def incremental_mart_refresh(
    spark: SparkSession, source_dir: str, new_tag: str | None = None, warehouse: str | None = None
) -> DataFrame:
    return refresh.incremental_mart_refresh(
        spark, source_dir, new_tag, Warehouse.for_source(spark, source_dir, warehouse)
    )


def seasonal_adjustment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonally adjusted index derived from the plain price index."""
    return analytics.seasonal_adjustment(panel.hpi_panel_base(read_raw(spark, source_dir, "hpi_extract")))


def entity_growth_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    return analytics.entity_growth_clusters(mart(spark, source_dir), k=k)


# ---- cycles and dispersion ---------------------------------------------------


def quarterly_cpi_from_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.quarterly_cpi_from_months(pipeline(spark, source_dir).fact_cpi_long)


def price_drawdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    return cycles.price_drawdowns(mart(spark, source_dir))


def rate_regime_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return cycles.rate_regime_growth(mart(spark, source_dir))


def entity_rank_stability(spark: SparkSession, source_dir: str, places: int = 5) -> DataFrame:
    return cycles.entity_rank_stability(analytics.regional_growth_rank(mart(spark, source_dir)), places)


def deflated_regional_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    return cycles.deflated_regional_dispersion(mart(spark, source_dir))


def rate_cycle_price_response(spark: SparkSession, source_dir: str) -> DataFrame:
    p = pipeline(spark, source_dir)
    return cycles.rate_cycle_price_response(p.quarterly_mart, p.policy_rate_quarterly)


def growth_forecast_backtest(spark: SparkSession, source_dir: str, min_pairs: int = 20) -> DataFrame:
    return analytics.growth_forecast_backtest(mart(spark, source_dir), min_pairs)


def code_label_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return metadata.code_label_history(_dim_meta(spark, source_dir))


# ---- releases ------------------------------------------------------------------


def publish_checked_mart(
    spark: SparkSession, source_dir: str, blocking: list[str] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Builds everything and publishes the mart if its blocking checks pass; a row per check."""
    wh = Warehouse.for_source(spark, source_dir, warehouse)
    return release.publish_checked_mart(spark, source_dir, wh, release.BLOCKING if blocking is None else blocking)


def mart_release_changes(
    spark: SparkSession, source_dir: str, old_tag: str | None = None, new_tag: str | None = None
) -> DataFrame:
    """Headline figures that changed between two downloads, by default the two newest price-index ones."""
    raw = [read_raw(spark, source_dir, name) for name in ("hpi_extract", "cpi_extract", "rate_obs")]
    tags = [*release.newest_tags(raw[0], 2), None, None]
    old, new = (release.mart_as_of(*raw, tag) for tag in (old_tag or tags[1], new_tag or tags[0]))
    return release.mart_release_changes(old, new)
