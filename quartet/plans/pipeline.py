"""The quarterly panel pipeline: raw landed tables to the quarterly mart.

``Pipeline`` holds lazy plans only; nothing runs until a result is written
or collected.  Each table is defined once, so a query that uses a table
twice shares one plan and Spark can reuse its exchanges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quartet.plans import facts, panel, rates
from quartet.sources.tables import read_raw


@dataclass
class Pipeline:
    hpi_extract: DataFrame
    cpi_extract: DataFrame | None
    rate_obs: DataFrame | None
    hpi_as_of: str | None = None
    rate_series: str | None = None
    in_order: bool = False  # deal ranges of entities to tasks, for a mart that is sorted by entity

    @staticmethod
    def from_source(spark: SparkSession, source_dir: str, **kw) -> "Pipeline":
        return Pipeline(
            read_raw(spark, source_dir, "hpi_extract"),
            read_raw(spark, source_dir, "cpi_extract"),
            read_raw(spark, source_dir, "rate_obs"),
            **kw,
        )

    @cached_property
    def fact_hpi_long(self) -> DataFrame:
        return facts.fact_hpi_long(self.hpi_extract, self.hpi_as_of)

    @cached_property
    def fact_cpi_long(self) -> DataFrame:
        if self.cpi_extract is None:
            raise ValueError("consumer-price extract is required")
        return facts.fact_cpi_long(self.cpi_extract)

    @cached_property
    def fact_cpi_quarterly(self) -> DataFrame:
        return facts.fact_cpi_quarterly(self.fact_cpi_long)

    @cached_property
    def fact_policy_rate(self) -> DataFrame:
        if self.rate_obs is None:
            raise ValueError("rate observations are required")
        return facts.fact_policy_rate(self.rate_obs)

    @cached_property
    def fact_policy_rate_changes(self) -> DataFrame:
        return rates.fact_policy_rate_changes(self.fact_policy_rate)

    @cached_property
    def quarterly_cpi(self) -> DataFrame:
        return panel.quarterly_cpi(self.fact_cpi_quarterly)

    @cached_property
    def daily_rates(self) -> DataFrame:
        if self.rate_obs is None:
            raise ValueError("rate observations are required")
        return facts.daily_rates(self.rate_obs)

    @cached_property
    def policy_rate_quarterly(self) -> DataFrame | None:
        if self.rate_obs is None:
            return None
        return rates.policy_rate_quarterly(self.daily_rates, self.rate_series)

    @cached_property
    def hpi_panel_base(self) -> DataFrame:
        return panel.hpi_panel_base(self.hpi_extract, self.hpi_as_of, self.in_order)

    @cached_property
    def analysis_ready_quarterly(self) -> DataFrame:
        return panel.with_context(self.hpi_panel_base, self.quarterly_cpi, self.policy_rate_quarterly)

    @cached_property
    def quarterly_mart(self) -> DataFrame:
        return panel.quarterly_mart(self.analysis_ready_quarterly)
