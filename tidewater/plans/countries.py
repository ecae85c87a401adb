"""Country study: seasonal temperatures, a one-row-per-country panel of heights,
temperature and indicators, and the regression analysis of boys' height on it.

The two source tables are fixed in size, but the jobs are written for any size: the
panel is built with grouped aggregates and a pivot over the (bounded) indicator
names, and every model is fitted from one Gram-matrix aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tidewater.functions.columns import month_name, positive_log, season_label
from tidewater.functions.distributions import norm_ppf_col, t_ppf_col
from tidewater.operators import linear
from tidewater.operators.joins import attach_group_stats, materialize
from tidewater.operators.ranking import global_row_number
from tidewater.operators.sampling import assign_parts
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table

# Temperature the deviation is measured from (°C).
REFERENCE_TEMP = 14.0

HEIGHT_COLS = ["height_boys_19", "height_girls_19"]
# Indicator columns the panel always carries, present in the data or not.
LISTED_INDICATORS = ["meat_supply_kg", "gdp_per_capita"]

# Response and predictors of the height regression, and the columns they come from.
RESPONSE = "height_boys_19"
PREDICTORS = ["mean_temp", "log_meat", "log_gdp", "log_cereal", "health_expenditure_pc"]
LOGGED = {"log_meat": "meat_supply_kg", "log_gdp": "gdp_per_capita", "log_cereal": "cereal_yield_t_ha"}


def temperature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Temperature rows with a mean, tagged with month number and season."""
    t = read_table(spark, sf_dir, "country_temps").where(F.col("average_surface_temp_mean").isNotNull())
    month = F.month(F.try_to_timestamp(F.col("Day"), F.lit("yyyy-MM-dd"))).cast("int")
    return t.select("country", month.alias("month"),
                    F.col("average_surface_temp_mean").alias("temp")) \
            .withColumn("season", season_label("month"))


def country_seasonal_temps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per country and month: the monthly mean and, beside it, the mean over all raw
    rows of that month's season (sums and counts re-added, not a mean of means)."""
    rows = temperature_rows(spark, sf_dir)
    monthly = rows.groupBy("country", "month", "season").agg(
        F.sum("temp").alias("s"), F.count("temp").alias("c"))
    seasonal = monthly.groupBy("country", "season").agg(
        (F.sum("s") / F.sum("c")).alias("seasonal_mean"))
    return (monthly.join(seasonal, ["country", "season"], "inner")
            .select("country", "month", month_name("month").alias("month_name"), "season",
                    (F.col("s") / F.col("c")).alias("monthly_mean"), "seasonal_mean"))


def winter_summer(rows: DataFrame) -> DataFrame:
    """Per country: winter and summer means and the overall mean temperature."""
    t = F.col("temp")
    return rows.groupBy("country").agg(
        F.avg(F.when(F.col("season") == "Winter", t)).alias("winter_temp"),
        F.avg(F.when(F.col("season") == "Summer", t)).alias("summer_temp"),
        F.avg(t).alias("mean_temp"))


def country_winter_summer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per country with winter and summer mean temperatures as columns."""
    return winter_summer(temperature_rows(spark, sf_dir)).select("country", "winter_temp", "summer_temp")


def build_country_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The panel as a lazy plan: base countries with a height, left-joined to the
    mean of every indicator and to the temperature summaries."""
    ind = read_table(spark, sf_dir, "country_indicators").where(F.col("value").isNotNull())
    levels = sorted(r[0] for r in ind.select("indicator").distinct().collect())
    wide = ind.groupBy("country").pivot("indicator", levels).agg(F.avg("value"))
    for c in HEIGHT_COLS + LISTED_INDICATORS:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("double"))
    base = wide.where(F.col(HEIGHT_COLS[0]).isNotNull() | F.col(HEIGHT_COLS[1]).isNotNull())
    temps = winter_summer(temperature_rows(spark, sf_dir))
    panel = base.join(temps, "country", "left")
    others = [c for c in levels if c not in HEIGHT_COLS + LISTED_INDICATORS]
    return panel.select(
        "country", *HEIGHT_COLS, "winter_temp", "summer_temp", "mean_temp",
        F.abs(F.col("mean_temp") - F.lit(REFERENCE_TEMP)).alias("temp_deviation"),
        *LISTED_INDICATORS, *others)


def country_panel(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the panel and write it as Parquet for the modelling jobs; returns the
    written table."""
    path = out_path or fresh_dir(spark, "country_panel")
    build_country_panel(spark, sf_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def regression_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Panel rows with the response and every predictor present (logged values need a
    positive input), materialised once for the several fits that follow."""
    panel = build_country_panel(spark, sf_dir)
    cols = [F.col("country"), F.col(RESPONSE)]
    for p in PREDICTORS:
        cols.append((positive_log(LOGGED[p]) if p in LOGGED else F.col(p)).alias(p))
    rows = panel.select(*cols).na.drop(subset=[RESPONSE] + PREDICTORS)
    return materialize(rows)


def _fit_gram(spark, sf_dir, const=True):
    rows = regression_rows(spark, sf_dir)
    return rows, linear.gram(rows, RESPONSE, PREDICTORS, const=const)


def _nan_none(v):
    v = float(v)
    return None if np.isnan(v) or np.isinf(v) else v


def height_temp_simple_ols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """OLS of boys' height on mean temperature with errors, t, p and R²."""
    panel = build_country_panel(spark, sf_dir).select(RESPONSE, "mean_temp").na.drop()
    fit = linear.ols_from_gram(linear.gram(panel, RESPONSE, ["mean_temp"]))
    schema = StructType([StructField(n, t) for n, t in [
        ("n", LongType()), ("intercept", DoubleType()), ("slope", DoubleType()),
        ("se_intercept", DoubleType()), ("se_slope", DoubleType()), ("t_slope", DoubleType()),
        ("p_slope", DoubleType()), ("r_squared", DoubleType())]])
    row = (fit.n, _nan_none(fit.coef[0]), _nan_none(fit.coef[1]), _nan_none(fit.std_err[0]),
           _nan_none(fit.std_err[1]), _nan_none(fit.t[1]), _nan_none(fit.p_value[1]),
           _nan_none(fit.r_squared))
    return spark.createDataFrame([row], schema)


COEF_SCHEMA = StructType([StructField(n, t) for n, t in [
    ("term", StringType()), ("coef", DoubleType()), ("std_err", DoubleType()), ("t", DoubleType()),
    ("p_value", DoubleType()), ("ci_low", DoubleType()), ("ci_high", DoubleType()), ("n", LongType()),
    ("r_squared", DoubleType()), ("adj_r_squared", DoubleType()), ("f_stat", DoubleType()),
    ("aic", DoubleType()), ("bic", DoubleType())]])


def height_drivers_ols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiple regression of boys' height on logged indicators and temperature."""
    _, g = _fit_gram(spark, sf_dir)
    fit = linear.ols_from_gram(g)
    rows = [(nm, *[_nan_none(a[i]) for a in (fit.coef, fit.std_err, fit.t, fit.p_value, fit.ci_low, fit.ci_high)],
             fit.n, *[_nan_none(v) for v in (fit.r_squared, fit.adj_r_squared, fit.f_stat, fit.aic, fit.bic)])
            for i, nm in enumerate(fit.names)]
    return spark.createDataFrame(rows, COEF_SCHEMA)


def height_ols_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fitted values and residuals per country, with the residuals' skew, kurtosis
    (population moments, not excess) and Jarque-Bera statistic on every row."""
    rows, g = _fit_gram(spark, sf_dir)
    fit = linear.ols_from_gram(g)
    fitted = F.lit(float(fit.coef[0]))
    for i, p in enumerate(PREDICTORS, start=1):
        fitted = fitted + F.lit(float(fit.coef[i])) * F.col(p)
    res = rows.select("country", fitted.alias("fitted"), (F.col(RESPONSE) - fitted).alias("residual"))
    shape = res.agg(F.skewness("residual").alias("skew"),
                    (F.kurtosis("residual") + 3).alias("kurtosis"),
                    F.count(F.lit(1)).alias("__n"))
    shape = shape.withColumn(
        "jarque_bera", F.col("__n") / 6 * (F.pow("skew", 2) + F.pow(F.col("kurtosis") - 3, 2) / 4)).drop("__n")
    return attach_group_stats(res, shape, []).select(
        "country", "fitted", "residual", "skew", "kurtosis", "jarque_bera")


def height_backward_elimination(spark: SparkSession, sf_dir: str, alpha: float = 0.05) -> DataFrame:
    """Backward elimination on p-values, the constant included among the candidates."""
    _, g = _fit_gram(spark, sf_dir)
    fit, steps = linear.backward_elimination(g, alpha)
    rows = [(nm, _nan_none(fit.coef[i]), _nan_none(fit.p_value[i]), steps) for i, nm in enumerate(fit.names)]
    schema = StructType([StructField("term", StringType()), StructField("coef", DoubleType()),
                         StructField("p_value", DoubleType()), StructField("step", IntegerType())])
    return spark.createDataFrame(rows, schema)


def height_model_anova(spark: SparkSession, sf_dir: str) -> DataFrame:
    """F test of const + mean_temp against the full height regression."""
    _, g = _fit_gram(spark, sf_dir)
    a = linear.anova_nested(g, [linear.CONST, "mean_temp"], g.names)
    schema = StructType([StructField(n, t) for n, t in [
        ("model", StringType()), ("df_resid", DoubleType()), ("ssr", DoubleType()), ("df_diff", DoubleType()),
        ("ss_diff", DoubleType()), ("f", DoubleType()), ("p_value", DoubleType())]])
    rows = [("small", a["small"].df_resid, a["small"].ssr, None, None, None, None),
            ("large", a["large"].df_resid, a["large"].ssr, float(a["df_diff"]), float(a["ss_diff"]),
             _nan_none(a["f"]), _nan_none(a["p_value"]))]
    return spark.createDataFrame(rows, schema)


def indicator_vif(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uncentred variance inflation factor of each predictor (no constant)."""
    _, g = _fit_gram(spark, sf_dir, const=False)
    vif = linear.vif_uncentred(g)
    return spark.createDataFrame([(k, _nan_none(v)) for k, v in vif.items()], "variable string, vif double")


def indicator_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Principal components of the centred, unscaled predictors."""
    _, g = _fit_gram(spark, sf_dir)
    ratios, vecs = linear.pca_from_gram(g)
    rows = [(i + 1, float(ratios[i]), [float(v) for v in vecs[:, i]]) for i in range(len(ratios))]
    schema = StructType([StructField("component", IntegerType()),
                         StructField("explained_variance_ratio", DoubleType()),
                         StructField("loadings", ArrayType(DoubleType()))])
    return spark.createDataFrame(rows, schema)


def height_penalised_fits(spark: SparkSession, sf_dir: str, ridge_alpha: float = 1.0,
                          lasso_alpha: float = 0.1) -> DataFrame:
    """Lasso and ridge fits on the unscaled predictors with an unpenalised intercept."""
    _, g = _fit_gram(spark, sf_dir)
    out = []
    for model, (b0, b, r2) in (("lasso", linear.lasso_from_gram(g, lasso_alpha)),
                               ("ridge", linear.ridge_from_gram(g, ridge_alpha))):
        out.append((model, linear.CONST, b0, r2))
        out += [(model, p, float(b[i]), r2) for i, p in enumerate(PREDICTORS)]
    return spark.createDataFrame(out, "model string, term string, coef double, r_squared double")


def height_boosted_importance(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """Gradient-boosted regression trees (100 trees, rate 0.01, depth 3) on an 80/20
    split by seeded hash of the country (the same split on any partitioning): test
    MSE and R², and normalised feature importances."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    rows = assign_parts(regression_rows(spark, sf_dir), None, ["country"], [("test", 0.2)], "train", seed)
    data = VectorAssembler(inputCols=PREDICTORS, outputCol="features").transform(rows)
    train, test = data.where(F.col("part") == "train"), data.where(F.col("part") == "test")
    model = GBTRegressor(featuresCol="features", labelCol=RESPONSE, maxIter=100, stepSize=0.01,
                         maxDepth=3, seed=seed).fit(train)
    pred = model.transform(test)
    err = F.col(RESPONSE) - F.col("prediction")
    m = pred.agg(F.avg(err * err).alias("mse"),
                 (1 - F.sum(err * err) / (F.count(F.lit(1)) * F.var_pop(RESPONSE))).alias("r_squared"))
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    fi = spark.createDataFrame([(p, float(imp[i]) / total) for i, p in enumerate(PREDICTORS)],
                               "feature string, importance double")
    return attach_group_stats(fi, m, []).select("feature", "importance", "mse", "r_squared")


def height_trend_band(spark: SparkSession, sf_dir: str, grid: int = 20, level: float = 0.95) -> DataFrame:
    """Per predictor: simple regression of height on it, evaluated on an even grid from
    its minimum to its maximum, with the confidence band of the mean.

    The panel is unpivoted to (variable, x, y), so all predictors are fitted by one
    grouped aggregate; the grid is generated per group with ``sequence``.
    """
    panel = build_country_panel(spark, sf_dir)
    cols = [F.col(RESPONSE).alias("y")] + [
        (positive_log(LOGGED[p]) if p in LOGGED else F.col(p)).alias(p) for p in PREDICTORS]
    wide = panel.select(*cols)
    long = wide.unpivot("y", PREDICTORS, "variable", "x").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    fits = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    fits = fits.withColumn("s", F.sqrt((F.col("syy") - F.col("sxy") * F.col("b")) / (F.col("n") - 2))) \
               .withColumn("tq", t_ppf_col(F.lit(1 - (1 - level) / 2), (F.col("n") - 2).cast("double")))
    steps = F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k")
    pts = fits.select("*", steps).withColumn(
        "x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("k") / F.lit(grid - 1))
    fitted = F.col("a") + F.col("b") * F.col("x")
    half = F.col("tq") * F.col("s") * F.sqrt(
        F.lit(1.0) / F.col("n") + F.pow(F.col("x") - F.col("mx"), 2) / F.col("sxx"))
    return pts.select("variable", "x", fitted.alias("fitted"), (fitted - half).alias("lower"),
                      (fitted + half).alias("upper"))


def height_qq_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normal quantile-quantile points of the height regression residuals."""
    res = materialize(height_ols_residuals(spark, sf_dir).select("residual"))
    stats = res.agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("m"),
                    F.stddev_samp("residual").alias("sd"))
    ranked = global_row_number(res, ["residual"], "i").withColumn("i", F.col("i").cast("int"))
    pts = attach_group_stats(ranked, stats, [])
    theo = norm_ppf_col((F.col("i") - 0.5) / F.col("n"))
    return pts.select("i", theo.alias("theoretical"), F.col("residual").alias("sample"),
                      (F.col("m") + F.col("sd") * theo).alias("line"))


# DuckDB SQL stating what the exact country jobs return; the tests compare with it.
COUNTRY_SEASONAL_TEMPS_SQL = """
WITH r AS (
  SELECT country, CAST(month(CAST(Day AS DATE)) AS INTEGER) AS month, average_surface_temp_mean AS temp
  FROM country_temps WHERE average_surface_temp_mean IS NOT NULL),
s AS (SELECT *, CASE WHEN month IN (10, 11, 12, 1, 2, 3) THEN 'Winter'
                     WHEN month BETWEEN 4 AND 9 THEN 'Summer' ELSE 'Unknown' END AS season FROM r)
SELECT country, month, monthname(make_date(2000, month, 1)) AS month_name, season,
  avg(temp) OVER (PARTITION BY country, month) AS monthly_mean,
  avg(temp) OVER (PARTITION BY country, season) AS seasonal_mean
FROM s QUALIFY row_number() OVER (PARTITION BY country, month) = 1
"""

COUNTRY_WINTER_SUMMER_SQL = """
SELECT country,
  avg(average_surface_temp_mean) FILTER (WHERE month(CAST(Day AS DATE)) IN (10, 11, 12, 1, 2, 3)) AS winter_temp,
  avg(average_surface_temp_mean) FILTER (WHERE month(CAST(Day AS DATE)) BETWEEN 4 AND 9) AS summer_temp
FROM country_temps WHERE average_surface_temp_mean IS NOT NULL GROUP BY country
"""

COUNTRY_PANEL_SQL = """
WITH ind AS (
  SELECT country,
    avg(value) FILTER (WHERE indicator = 'height_boys_19') AS height_boys_19,
    avg(value) FILTER (WHERE indicator = 'height_girls_19') AS height_girls_19,
    avg(value) FILTER (WHERE indicator = 'meat_supply_kg') AS meat_supply_kg,
    avg(value) FILTER (WHERE indicator = 'gdp_per_capita') AS gdp_per_capita,
    avg(value) FILTER (WHERE indicator = 'cereal_yield_t_ha') AS cereal_yield_t_ha,
    avg(value) FILTER (WHERE indicator = 'freedom_of_expression') AS freedom_of_expression,
    avg(value) FILTER (WHERE indicator = 'health_expenditure_pc') AS health_expenditure_pc,
    avg(value) FILTER (WHERE indicator = 'population') AS population,
    avg(value) FILTER (WHERE indicator = 'population_density') AS population_density,
    avg(value) FILTER (WHERE indicator = 'women_empowerment') AS women_empowerment
  FROM country_indicators WHERE value IS NOT NULL GROUP BY country),
t AS (
  SELECT country,
    avg(average_surface_temp_mean) FILTER (WHERE month(CAST(Day AS DATE)) IN (10, 11, 12, 1, 2, 3)) AS winter_temp,
    avg(average_surface_temp_mean) FILTER (WHERE month(CAST(Day AS DATE)) BETWEEN 4 AND 9) AS summer_temp,
    avg(average_surface_temp_mean) AS mean_temp
  FROM country_temps WHERE average_surface_temp_mean IS NOT NULL GROUP BY country)
SELECT ind.country, height_boys_19, height_girls_19, winter_temp, summer_temp, mean_temp,
  abs(mean_temp - 14) AS temp_deviation, meat_supply_kg, gdp_per_capita, cereal_yield_t_ha,
  freedom_of_expression, health_expenditure_pc, population, population_density, women_empowerment
FROM ind LEFT JOIN t ON ind.country = t.country
WHERE height_boys_19 IS NOT NULL OR height_girls_19 IS NOT NULL
"""


def indicator_collinear_pairs(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of height-regression predictors whose absolute correlation over the
    regression rows is at least ``threshold``, candidates to leave out."""
    from tidewater.operators.profiling import collinear_pairs
    return collinear_pairs(regression_rows(spark, sf_dir), PREDICTORS, threshold)


def significant_height_predictors(spark: SparkSession, sf_dir: str, alpha: float = 0.05) -> DataFrame:
    """Backward elimination that stops as soon as the constant has the largest p-value
    (so the constant is never dropped), with the terms left and their p-values."""
    _, g = _fit_gram(spark, sf_dir)
    fit, steps = linear.backward_elimination(g, alpha, stop_at_const=True)
    rows = [(nm, _nan_none(fit.coef[i]), _nan_none(fit.p_value[i]), steps) for i, nm in enumerate(fit.names)]
    return spark.createDataFrame(rows, "term string, coef double, p_value double, step int")
