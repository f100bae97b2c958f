"""Cross-entity analytics over the mart: ranks, correlations, fits, outliers.

Per-entity statistics are grouped aggregates (partial on the map side).
Per (quarter, dwelling type) statistics are keyed by a calendar quarter
and a dwelling-type code, so the group tables hold one row per type and
quarter; they are broadcast back to the mart rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartet.functions import next_quarter_label
from quartet.operators.quantiles import exact_percentiles
from quartet.operators.timeseries import ordered
from quartet.plans.facts import ENTITY
from quartet.plans.reports import pearson

NATIONAL_REGION = "0"


def regional_growth_rank(mart: DataFrame) -> DataFrame:
    """Rank of each region's YoY growth within its quarter and dwelling type (ties share a rank)."""
    kept = mart.filter(F.col("hpi_yoy_pct").isNotNull())
    g = ["quarter", "boligtype_code"]
    w = Window.partitionBy(*g).orderBy(F.col("hpi_yoy_pct").desc())
    return kept.select(
        "quarter", "boligtype_code", "region_code", "hpi_yoy_pct",
        F.rank().over(w).cast("int").alias("yoy_rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*g)).alias("n_ranked"),
    )


def region_national_correlation(mart: DataFrame, national: str = NATIONAL_REGION) -> DataFrame:
    """Correlation of each region's QoQ growth with the whole country's, per dwelling type."""
    nat = mart.filter(F.col("region_code") == national).groupBy("boligtype_code", "quarter").agg(
        F.max("hpi_qoq_pct").alias("nat_qoq")
    )
    regions = mart.filter((F.col("region_code") != national) | F.col("region_code").isNull())
    joined = regions.join(F.broadcast(nat), ["boligtype_code", "quarter"], "left")
    both = F.col("hpi_qoq_pct").isNotNull() & F.col("nat_qoq").isNotNull()
    x = F.when(both, F.col("hpi_qoq_pct"))
    y = F.when(both, F.col("nat_qoq"))
    return joined.groupBy(*ENTITY).agg(
        F.count_if(both).alias("n_pairs"),
        pearson(x, y).alias("corr_with_national"),
    )


def entity_rate_correlation(mart: DataFrame) -> DataFrame:
    """Per entity: correlation of the quarter-end rate with YoY growth over complete pairs."""
    both = F.col("policy_rate_end").isNotNull() & F.col("hpi_yoy_pct").isNotNull()
    return mart.groupBy(*ENTITY).agg(
        F.count_if(both).alias("n_pairs"),
        pearson(F.when(both, F.col("policy_rate_end")), F.when(both, F.col("hpi_yoy_pct")))
        .alias("corr_policy_end_vs_hpi_yoy"),
    )


def _ols(x, y, n):
    """Slope, intercept and r-squared of y on x over the pairs where both are set."""
    var_x = F.var_samp(x)
    slope = F.when((n >= 3) & (var_x > 0), F.try_divide(F.covar_samp(x, y), var_x))
    intercept = F.avg(y) - slope * F.avg(x)
    r = F.when((n >= 3) & (var_x > 0) & (F.var_samp(y) > 0), pearson(x, y))
    return slope, intercept, r


def hpi_rate_regression(mart: DataFrame) -> DataFrame:
    """Per entity: least-squares line of YoY growth on the quarter-end rate."""
    both = F.col("policy_rate_end").isNotNull() & F.col("hpi_yoy_pct").isNotNull()
    x = F.when(both, F.col("policy_rate_end"))
    y = F.when(both, F.col("hpi_yoy_pct"))
    n = F.count_if(both)
    slope, intercept, r = _ols(x, y, n)
    return mart.groupBy(*ENTITY).agg(
        n.alias("n"), slope.alias("slope"), intercept.alias("intercept"), (r * r).alias("r2")
    )


def hpi_ar1_forecast(mart: DataFrame) -> DataFrame:
    """Per entity: AR(1) fit of QoQ growth and the next quarter's forecast.

    The lag window and the grouped fit share the partitioning by entity,
    so the mart rows are shuffled once.
    """
    w = ordered(ENTITY, "quarter_start")
    df = mart.select(*ENTITY, "quarter", "quarter_start", "hpi_qoq_pct",
                     F.lag("hpi_qoq_pct").over(w).alias("prev_qoq"))
    both = F.col("prev_qoq").isNotNull() & F.col("hpi_qoq_pct").isNotNull()
    x = F.when(both, F.col("prev_qoq"))
    y = F.when(both, F.col("hpi_qoq_pct"))
    n = F.count_if(both)
    b, a, _ = _ols(x, y, n)
    fit = df.groupBy(*ENTITY).agg(
        n.alias("n"), a.alias("a"), b.alias("b"),
        F.max_by("hpi_qoq_pct", "quarter_start").alias("last_qoq"),
        F.max_by("quarter", "quarter_start").alias("last_quarter"),
    )
    return fit.select(
        *ENTITY, "n", "a", "b",
        next_quarter_label("last_quarter").alias("forecast_quarter"),
        (F.col("a") + F.col("b") * F.col("last_qoq")).alias("forecast_qoq_pct"),
    )


def growth_forecast_backtest(mart: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Per entity: mean error of AR(1) forecasts of past quarters, beside that of repeating the growth before.

    Each quarter's forecast is fitted to the pairs that end before it.  The
    window only grows, so Spark carries the sums of the regression along and
    passes over an entity's rows once.  Quarters with fewer than ``min_pairs``
    pairs, or with equal growth in all of them, have no forecast.
    """
    w = ordered(ENTITY, "quarter_start")
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    pairs = mart.select(*ENTITY, "quarter_start", F.col("hpi_qoq_pct").alias("y"), F.lag("hpi_qoq_pct").over(w).alias("x"))
    fitted = pairs.select(
        *ENTITY, "x", "y",
        F.regr_count("y", "x").over(past).alias("n"),
        F.regr_slope("y", "x").over(past).alias("b"),
        F.regr_intercept("y", "x").over(past).alias("a"),
    )
    forecast = F.when(F.col("n") >= min_pairs, F.col("a") + F.col("b") * F.col("x"))
    errors = fitted.select(*ENTITY, F.abs(F.col("y") - forecast).alias("ar1"), F.abs(F.col("y") - F.col("x")).alias("no_change"))
    made = F.col("ar1").isNotNull()
    return errors.groupBy(*ENTITY).agg(
        F.count("ar1").alias("n_forecasts"),
        F.avg("ar1").alias("mae_ar1"),
        F.avg(F.when(made, F.col("no_change"))).alias("mae_no_change"),
    )


def hpi_outlier_quarters(mart: DataFrame, k: float = 3.0, min_group: int = 4) -> DataFrame:
    """Regions whose QoQ growth lies outside k interquartile ranges of their quarter and type."""
    g = ["quarter", "boligtype_code"]
    vals = mart.filter(F.col("hpi_qoq_pct").isNotNull()).select(*g, "region_code", "hpi_qoq_pct").checkpoint()
    fences = exact_percentiles(vals, g, "hpi_qoq_pct", [0.25, 0.75]).select(
        *g, F.col("n").alias("n_group"),
        (F.col("q")[0] - F.lit(k) * (F.col("q")[1] - F.col("q")[0])).alias("fence_lo"),
        (F.col("q")[1] + F.lit(k) * (F.col("q")[1] - F.col("q")[0])).alias("fence_hi"),
    )
    joined = vals.join(F.broadcast(fences), g, "inner")
    out = joined.filter(
        (F.col("n_group") >= min_group)
        & ((F.col("hpi_qoq_pct") < F.col("fence_lo")) | (F.col("hpi_qoq_pct") > F.col("fence_hi")))
    )
    return out.select("quarter", "boligtype_code", "region_code", "hpi_qoq_pct", "fence_lo", "fence_hi", "n_group")


def seasonal_adjustment(panel_base: DataFrame) -> DataFrame:
    """Seasonally adjusted index derived from the plain index (ratio to moving average).

    Per entity: a centred 2x4 moving average (needs the two quarters either
    side), the ratio of the index to it, a seasonal factor per quarter of
    the year (mean ratio), normalised so an entity's four factors average
    to one, and the index divided by its factor.  A ratio needs five adjacent
    calendar quarters; gaps are not bridged.  All steps are windows
    over an entity, or an entity and quarter of the year, so nothing is
    joined back.  Rows whose quarter has no factor get NULL.
    """
    w = ordered(ENTITY, "quarter_start")
    x = F.col("hpi_index")
    lags = [F.lag("hpi_index", k).over(w) for k in (2, 1)]
    leads = [F.lead("hpi_index", k).over(w) for k in (1, 2)]
    ma = (F.lit(0.5) * lags[0] + lags[1] + x + leads[0] + F.lit(0.5) * leads[1]) / F.lit(4.0)
    start = F.col("quarter_start")
    adjacent = (F.lag(start, 2).over(w) == F.add_months(start, -6)) & (F.lead(start, 2).over(w) == F.add_months(start, 6))
    df = panel_base.select(*ENTITY, "quarter", "quarter_start", "hpi_index",
                           F.quarter("quarter_start").alias("qy"), F.when(adjacent, F.try_divide(x, ma)).alias("ratio"))
    by_q = Window.partitionBy(*ENTITY, "qy")
    df = df.withColumn("raw_factor", F.avg("ratio").over(by_q)).withColumn(
        "first_of_q", F.row_number().over(by_q.orderBy("quarter_start")) == 1
    )
    by_e = Window.partitionBy(*ENTITY)
    mean_factor = F.sum(F.when(F.col("first_of_q"), F.col("raw_factor"))).over(by_e) / F.count(
        F.when(F.col("first_of_q") & F.col("raw_factor").isNotNull(), F.lit(1))
    ).over(by_e)
    df = df.withColumn("seasonal_factor", F.try_divide(F.col("raw_factor"), mean_factor))
    return df.select(
        *ENTITY, "quarter", "quarter_start", "hpi_index", "seasonal_factor",
        F.try_divide(F.col("hpi_index"), F.col("seasonal_factor")).alias("hpi_sa_derived"),
    )


def entity_growth_clusters(mart: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Groups entities with similar year-on-year growth paths (k-means).

    Each entity's path is its mean YoY growth per calendar year, one
    feature per year between the mart's first and last year; a year the
    entity lacks takes the entity's own mean.  Features are standardised
    and clustered with Spark ML's distributed k-means, which stops after
    ``max_iter`` rounds even if groups still change.  Fewer distinct paths
    than ``k`` (at least 2) give fewer groups.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    yearly = mart.filter(F.col("hpi_yoy_pct").isNotNull()).groupBy(
        *ENTITY, F.year("quarter_start").alias("year")
    ).agg(F.avg("hpi_yoy_pct").alias("g"))
    year = F.struct("year", "g")
    paths = yearly.groupBy(*ENTITY).agg(
        F.count("g").alias("n_years"), F.avg("g").alias("mean_yoy_pct"), F.map_from_entries(F.collect_list(year)).alias("path")
    ).checkpoint()  # a row per entity; every step below passes over them, none over the mart
    known = F.map_keys("path")
    span = paths.agg(F.min(F.array_min(known)), F.max(F.array_max(known))).first()
    if span[0] is None:
        schema = "region_code string, boligtype_code int, cluster int, n_years bigint, mean_yoy_pct double"
        return mart.sparkSession.createDataFrame([], schema)
    years = range(span[0], span[1] + 1)
    names = [f"y{y}" for y in years]
    filled = paths.select(
        *ENTITY, "n_years", "mean_yoy_pct",
        *[F.coalesce(F.try_element_at("path", F.lit(y)), F.col("mean_yoy_pct")).alias(n) for y, n in zip(years, names)],
    )
    vec = VectorAssembler(inputCols=names, outputCol="raw").transform(filled)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        *ENTITY, F.col("cluster").cast("int"), "n_years", "mean_yoy_pct"
    )
