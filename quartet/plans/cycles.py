"""How entities' prices move over time: falls and recoveries, rate regimes, stability of ranks, spread of regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartet.functions import growth_pct
from quartet.operators.quantiles import exact_percentiles
from quartet.operators.timeseries import ordered
from quartet.plans.analytics import NATIONAL_REGION
from quartet.plans.facts import ENTITY


def price_drawdowns(mart: DataFrame) -> DataFrame:
    """Every fall of an entity's price index below its earlier peak, with its trough and recovery.

    A run of quarters below the highest earlier index belongs to the quarter
    just before it, the latest one at the peak.  ``recovery_quarter`` is NULL
    while prices are still below it, ``depth_pct`` if the peak is zero.
    """
    w = ordered(ENTITY, "quarter_start")
    peak = F.max("hpi_index").over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = mart.where(F.col("hpi_index").isNotNull()).select(
        *ENTITY, "quarter", "quarter_start", "hpi_index",
        F.coalesce(F.col("hpi_index") < peak, F.lit(False)).alias("below"),
        F.lead("quarter").over(w).alias("next_quarter"),
    )
    runs = rows.withColumn("run", F.count_if(~F.col("below")).over(w))
    low = F.when(F.col("below"), F.struct("hpi_index", "quarter_start", "quarter"))
    found = runs.groupBy(*ENTITY, "run").agg(
        F.min_by(F.struct("quarter", "hpi_index"), "quarter_start").alias("peak"),
        F.min(low).alias("trough"),
        F.max_by("next_quarter", "quarter_start").alias("recovery_quarter"),
        F.count_if("below").alias("quarters_below"),
    )
    return found.where(F.col("quarters_below") > 0).select(
        *ENTITY,
        F.col("peak.quarter").alias("peak_quarter"),
        F.col("trough.quarter").alias("trough_quarter"),
        "recovery_quarter",
        (100 * (F.try_divide("trough.hpi_index", "peak.hpi_index") - 1)).alias("depth_pct"),
        "quarters_below",
    )


def rate_cycles(rates_by_quarter: DataFrame) -> DataFrame:
    """Tightening and easing cycles: successive moves of the quarter-end rate in one direction.

    Quarters without a move don't end a cycle, and quarters without a rate
    are skipped.  The table has a row per calendar quarter, so one task
    orders it.
    """
    w = Window.orderBy("quarter")
    rate = F.col("policy_rate_end")
    listed = rates_by_quarter.where(rate.isNotNull()).select(
        "quarter", rate, F.lag("quarter").over(w).alias("quarter_before"), F.lag(rate).over(w).alias("rate_before")
    )
    moves = listed.where("policy_rate_end <> rate_before").withColumn("up", rate > F.col("rate_before"))
    turned = moves.withColumn("turn", F.coalesce(F.col("up") != F.lag("up").over(w), F.lit(True)))
    return turned.withColumn("cycle", F.count_if("turn").over(w)).groupBy("cycle").agg(
        F.min_by("quarter_before", "quarter").alias("start_quarter"),
        F.max("quarter").alias("end_quarter"),
        F.when(F.first("up"), "tightening").otherwise("easing").alias("direction"),
        (F.max_by(rate, "quarter") - F.min_by("rate_before", "quarter")).alias("rate_change"),
    )


def rate_cycle_price_response(mart: DataFrame, rates_by_quarter: DataFrame) -> DataFrame:
    """How far every entity's prices moved during each rate cycle, and in the year after it.

    Each cycle names three quarters in which prices are looked up.  They are
    fewer than three times the calendar's quarters and are broadcast, so the
    mart is read once and keeps its partitioning by entity.
    """
    end = F.col("end_quarter")
    year_later = F.concat((F.left(end, F.lit(4)).cast("int") + 1).cast("string"), F.right(end, F.lit(2)))
    looked_up = F.create_map(F.lit("start"), F.col("start_quarter"), F.lit("end"), end, F.lit("later"), year_later)
    points = rate_cycles(rates_by_quarter).select("*", F.explode(looked_up).alias("point", "quarter")).drop("cycle")
    found = mart.select(*ENTITY, "quarter", "hpi_index").join(F.broadcast(points), "quarter")
    price = lambda point: F.max(F.when(F.col("point") == point, F.col("hpi_index"))).alias(point)
    cycle = ["start_quarter", "end_quarter", "direction", "rate_change"]
    prices = found.groupBy(*ENTITY, *cycle).agg(price("start"), price("end"), price("later"))
    return prices.where("start is not null and end is not null").select(
        *ENTITY, *cycle,
        growth_pct(F.col("end"), F.col("start")).alias("hpi_change_pct"),
        growth_pct(F.col("later"), F.col("end")).alias("hpi_change_next_4q_pct"),
    )


def rate_regime_growth(mart: DataFrame) -> DataFrame:
    """Mean and spread of quarterly price growth while the quarter-end rate rose, held or fell, per entity."""
    w = ordered(ENTITY, "quarter_start")
    delta = F.col("policy_rate_end") - F.lag("policy_rate_end").over(w)
    rows = mart.select(*ENTITY, "hpi_qoq_pct", delta.alias("delta")).where("delta is not null and hpi_qoq_pct is not null")
    regime = F.when(F.col("delta") > 0, "rose").when(F.col("delta") < 0, "fell").otherwise("held")
    return rows.groupBy(*ENTITY, regime.alias("regime")).agg(
        F.count(F.lit(1)).alias("n_quarters"),
        F.avg("hpi_qoq_pct").alias("mean_qoq_pct"),
        F.stddev_samp("hpi_qoq_pct").alias("std_qoq_pct"),
    )


def entity_rank_stability(ranks: DataFrame, places: int = 5) -> DataFrame:
    """How often a region's growth rank moves by more than ``places`` from one calendar quarter to the next.

    ``ranks``: rows of ``regional_growth_rank``.  Gaps between quarters are not bridged.
    """
    number = F.substring("quarter", 1, 4).cast("int") * 4 + F.substring("quarter", 6, 1).cast("int")
    w = ordered(ENTITY, "number")
    rows = ranks.withColumn("number", number)
    move = F.when(
        F.col("number") - F.lag("number").over(w) == 1, F.abs(F.col("yoy_rank") - F.lag("yoy_rank").over(w))
    )
    moves = rows.select(*ENTITY, move.alias("move")).groupBy(*ENTITY).agg(
        F.count("move").alias("n_pairs"),
        F.count_if(F.col("move") > places).alias("n_moves"),
        F.max("move").alias("max_move"),
    )
    return moves.select(
        *ENTITY, "n_pairs", "n_moves", F.try_divide("n_moves", "n_pairs").alias("share_moved"), "max_move"
    )


def deflated_regional_dispersion(mart: DataFrame, national: str = NATIONAL_REGION) -> DataFrame:
    """How far regions' real year-on-year growth lies apart per quarter and dwelling type, without the whole country."""
    keys = ["quarter", "boligtype_code"]
    growth = F.col("real_hpi_proxy_yoy_pct")
    rows = mart.where(growth.isNotNull() & (F.col("region_code") != national)).select(*keys, growth.alias("g")).checkpoint()
    spread = rows.groupBy(*keys).agg(F.stddev_samp("g").alias("stddev"))
    return exact_percentiles(rows, keys, "g", [0.25, 0.75]).join(spread, keys).select(
        *keys, F.col("n").alias("n_regions"), (F.col("q")[1] - F.col("q")[0]).alias("iqr"), "stddev"
    )
