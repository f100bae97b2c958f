"""Plan shape: no Python in the hot path, filters reach the scan, one shuffle into the panel."""

from __future__ import annotations

from quartet.plans.pipeline import Pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_python_udf(spark, sf0001):
    plan = _plan(Pipeline.from_source(spark, sf0001).quarterly_mart)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_consumer_price_and_rate_context_are_broadcast(spark, sf0001):
    plan = _plan(Pipeline.from_source(spark, sf0001).analysis_ready_quarterly)
    assert plan.count("BroadcastHashJoin") >= 2


def test_rate_scan_reads_only_needed_columns(spark, sf0001):
    daily = Pipeline.from_source(spark, sf0001).fact_policy_rate.select("series_id", "date")
    plan = _plan(daily)
    assert "obs_value" not in plan.split("ReadSchema")[1].split("\n")[0]
