"""Employee attrition data: cleaning, profiling, encoding, splitting and the
evaluation of a fixed stand-in attrition score.

The raw export repeats about a fifth of its rows and misspells a header; the
cleaned table (renamed columns, one copy of each distinct row) feeds every model
job and is written to the shared folder for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import logistic, ordinal_code, threshold_flag
from tidewater.operators.evaluation import confusion_aggs, log_loss_col, metric_cols, roc_auc
from tidewater.operators.joins import attach_group_stats, join_null_safe
from tidewater.operators.profiling import describe_numeric
from tidewater.operators.quantiles import group_quantiles
from tidewater.operators.quantiles import iqr_fences, iqr_outlier_counts
from tidewater.operators.sampling import assign_parts
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table

# Raw header names and their cleaned names; other columns keep their names.
RENAMES = {"Work_accident": "work_accident", "average_montly_hours": "average_monthly_hours",
           "time_spend_company": "tenure", "Department": "department"}
CLEAN_COLUMNS = ["satisfaction_level", "last_evaluation", "number_project", "average_monthly_hours", "tenure",
                 "work_accident", "left", "promotion_last_5years", "department", "salary"]
RAW_NUMERIC = ["satisfaction_level", "last_evaluation", "number_project", "average_montly_hours",
               "time_spend_company", "Work_accident", "left", "promotion_last_5years"]
# Salary bands in order; their position is the salary code.
SALARY_LEVELS = ["low", "medium", "high"]
# Monthly hours above which an employee counts as overworked.
OVERWORK_HOURS = 175
ENCODED_BASE = ["last_evaluation", "number_project", "tenure", "work_accident", "promotion_last_5years",
                "salary_code", "overworked"]
SEED = 42


def clean_employees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Renamed columns, one copy of each distinct row (a shuffle on the whole row)."""
    raw = read_table(spark, sf_dir, "employees")
    return raw.withColumnsRenamed(RENAMES).select(*CLEAN_COLUMNS).distinct()


def employee_clean(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned employees for the model jobs and return the written table."""
    path = out_path or fresh_dir(spark, "employee_clean")
    clean_employees(spark, sf_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def employee_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows occurring more than once with their number of copies (NULLs equal)."""
    raw = read_table(spark, sf_dir, "employees")
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def employee_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, nulls, mean, sample deviation, extremes and quartiles of every numeric
    column of the raw table (repeats count)."""
    return describe_numeric(read_table(spark, sf_dir, "employees"), RAW_NUMERIC)


def tenure_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interquartile fences of tenure over cleaned employees and the rows outside."""
    out = iqr_outlier_counts(clean_employees(spark, sf_dir).select("tenure"), [], "tenure")
    return out.select(F.col("n").alias("n_rows"), "q1", "q3", "lower", "upper", "n_outliers")


def without_tenure_outliers(clean: DataFrame) -> DataFrame:
    """Cleaned rows whose tenure lies inside its interquartile fences (inclusive)."""
    fences = iqr_fences(clean.select("tenure"), [], "tenure").select("lower", "upper")
    rows = attach_group_stats(clean, fences, [])
    return rows.where(F.col("tenure").between(F.col("lower"), F.col("upper"))).drop("lower", "upper")


def attrition_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stayed and left counts and the share that left, per department and salary."""
    c = clean_employees(spark, sf_dir)
    return c.groupBy("department", "salary").agg(
        F.count_if(F.col("left") == 0).alias("stayed"), F.count_if(F.col("left") == 1).alias("left_count")) \
        .withColumn("share_left", F.col("left_count") / (F.col("stayed") + F.col("left_count")))


def hours_by_attrition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean and median hours and satisfaction for leavers and stayers."""
    c = clean_employees(spark, sf_dir)
    means = c.groupBy("left").agg(F.count(F.lit(1)).alias("n"), F.avg("average_monthly_hours").alias("mean_hours"),
                                  F.avg("satisfaction_level").alias("mean_satisfaction"))
    mh = group_quantiles(c, ["left"], "average_monthly_hours", [0.5], ["median_hours"]).drop("n")
    ms = group_quantiles(c, ["left"], "satisfaction_level", [0.5], ["median_satisfaction"]).drop("n")
    out = join_null_safe(join_null_safe(means, mh, ["left"], "left"), ms, ["left"], "left")
    return out.select("left", "n", "mean_hours", "median_hours", "mean_satisfaction", "median_satisfaction")


def department_levels(df: DataFrame) -> list[str]:
    """Distinct department names (a bounded list of levels)."""
    return sorted(r[0] for r in df.select("department").distinct().collect() if r[0] is not None)


def encode_employees(clean: DataFrame, levels: list[str] | None = None, keep: list[str] = ()) -> DataFrame:
    """Model features: salary code, overwork flag and one 0/1 column per department
    level, plus the label ``left`` and any ``keep`` columns."""
    levels = department_levels(clean) if levels is None else levels
    dummies = [F.when(F.col("department") == F.lit(lv), 1).otherwise(0).alias(f"department_{lv}") for lv in levels]
    return clean.select(
        *[F.col(k) for k in keep],
        "last_evaluation", "number_project", "tenure", "work_accident", "promotion_last_5years",
        ordinal_code("salary", SALARY_LEVELS).alias("salary_code"),
        threshold_flag("average_monthly_hours", OVERWORK_HOURS).alias("overworked"),
        *dummies, "left")


def employee_model_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encoded cleaned employees for modelling."""
    return encode_employees(clean_employees(spark, sf_dir))


def stratified_split(spark: SparkSession, sf_dir: str, seed: int = SEED) -> DataFrame:
    """Train (60%), validation (20%) and test (20%) within each class of ``left``."""
    return split_parts(clean_employees(spark, sf_dir), seed).select("left", "part")


def split_parts(clean: DataFrame, seed: int = SEED) -> DataFrame:
    return assign_parts(clean, "left", CLEAN_COLUMNS, [("test", 0.2), ("validation", 0.2)], "train", seed)


def stand_in_scores(clean: DataFrame) -> DataFrame:
    """A fixed scoring rule: label = left, score from satisfaction and hours,
    prediction = score >= 0.5."""
    z = 4 * (0.6 - F.col("satisfaction_level")) + 0.01 * (F.col("average_monthly_hours") - 200)
    return clean.select("department", F.col("left").alias("label"), logistic(z).alias("score")) \
                .withColumn("pred", (F.col("score") >= 0.5).cast("int"))


def score_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confusion counts, metrics, ranking AUC and log loss of the stand-in score."""
    s = stand_in_scores(clean_employees(spark, sf_dir))
    counts = s.agg(*confusion_aggs("label", "pred"), log_loss_col("label", "score").alias("log_loss"))
    m = counts.select("tp", "fp", "tn", "fn", *metric_cols(), "log_loss")
    auc = roc_auc(s, "label", "score")
    return attach_group_stats(m, auc, []).select(
        "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "roc_auc", "log_loss")


# Decision thresholds 0.05, 0.10, ..., 0.95.
THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Binary metrics of the stand-in score at each threshold. Rows are first counted
    per (score, label), then each count is spread over the threshold grid."""
    s = stand_in_scores(clean_employees(spark, sf_dir))
    per = s.groupBy("score", "label").agg(F.count(F.lit(1)).alias("c"))
    grid = per.select("*", F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("threshold"))
    pos, pred = F.col("label") == 1, F.col("score") >= F.col("threshold")
    c = F.col("c")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("bigint")

    counts = grid.groupBy("threshold").agg(total(pos & pred).alias("tp"), total(~pos & pred).alias("fp"),
                                           total(~pos & ~pred).alias("tn"), total(pos & ~pred).alias("fn"))
    return counts.select("threshold", "tp", "fp", "tn", "fn", *metric_cols()) \
                 .select("threshold", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "accuracy")


def error_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """False-positive and false-negative rates and accuracy of the stand-in
    predictions per department (NULL rates on zero denominators)."""
    s = stand_in_scores(clean_employees(spark, sf_dir))
    g = s.groupBy("department").agg(F.count(F.lit(1)).alias("n"), *confusion_aggs("label", "pred"))
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    return g.select("department", "n", F.try_divide(fp.cast("double"), fp + tn).alias("false_positive_rate"),
                    F.try_divide(fn.cast("double"), fn + tp).alias("false_negative_rate"),
                    ((tp + tn) / F.col("n")).alias("accuracy"))


# DuckDB SQL stating what the exact jobs of this module return; the tests compare with it.
EMPLOYEE_DUPLICATE_REPORT_SQL = """
SELECT *, count(*) AS copies FROM employees GROUP BY ALL HAVING count(*) > 1
"""

EMPLOYEE_CLEAN_SQL = """
SELECT DISTINCT satisfaction_level, last_evaluation, number_project,
  average_montly_hours AS average_monthly_hours, time_spend_company AS tenure,
  Work_accident AS work_accident, "left", promotion_last_5years, Department AS department, salary
FROM employees
"""

_CLEAN = f"({EMPLOYEE_CLEAN_SQL})"

TENURE_OUTLIERS_SQL = f"""
WITH c AS {_CLEAN},
f AS (SELECT count(*) AS n_rows, quantile_cont(tenure, 0.25) AS q1, quantile_cont(tenure, 0.75) AS q3 FROM c)
SELECT n_rows, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM c WHERE tenure < q1 - 1.5 * (q3 - q1) OR tenure > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM f
"""

ATTRITION_CROSSTAB_SQL = f"""
WITH c AS {_CLEAN}
SELECT department, salary, count(*) FILTER (WHERE "left" = 0) AS stayed,
  count(*) FILTER (WHERE "left" = 1) AS left_count,
  count(*) FILTER (WHERE "left" = 1) / count(*) AS share_left
FROM c GROUP BY department, salary
"""

HOURS_BY_ATTRITION_SQL = f"""
WITH c AS {_CLEAN}
SELECT "left", count(*) AS n, avg(average_monthly_hours) AS mean_hours,
  CAST(median(average_monthly_hours) AS DOUBLE) AS median_hours,
  avg(satisfaction_level) AS mean_satisfaction, median(satisfaction_level) AS median_satisfaction
FROM c GROUP BY "left"
"""

_SCORES = f"""(SELECT department, "left" AS label,
    1 / (1 + exp(-(4 * (0.6 - satisfaction_level) + 0.01 * (average_monthly_hours - 200)))) AS score
  FROM {_CLEAN})"""

SCORE_EVALUATION_SQL = f"""
WITH s AS {_SCORES},
p AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS pred FROM s),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn,
             avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
                   + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS log_loss FROM p),
a AS (SELECT avg(CASE WHEN n.score < q.score THEN 1.0 WHEN n.score = q.score THEN 0.5 ELSE 0.0 END) AS roc_auc
      FROM s q JOIN s n ON q.label = 1 AND n.label = 0)
SELECT tp, fp, tn, fn, CAST(tp + tn AS DOUBLE) / (tp + fp + tn + fn) AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  roc_auc, log_loss
FROM c, a
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS {_SCORES},
t AS (SELECT round(0.05 * i, 2) AS threshold FROM range(1, 20) r(i)),
c AS (SELECT threshold, count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
        count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
        count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn,
        count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn
      FROM t, s GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  CAST(tp + tn AS DOUBLE) / (tp + fp + tn + fn) AS accuracy
FROM c
"""

ERROR_BY_DEPARTMENT_SQL = f"""
WITH s AS {_SCORES},
p AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS pred FROM s),
c AS (SELECT department, count(*) AS n,
        count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
        count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn
      FROM p GROUP BY department)
SELECT department, n,
  CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS false_positive_rate,
  CASE WHEN fn + tp = 0 THEN NULL ELSE fn / (fn + tp) END AS false_negative_rate,
  CAST(tp + tn AS DOUBLE) / n AS accuracy
FROM c
"""

EMPLOYEE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count("{c}") AS n, count(*) - count("{c}") AS n_null,
  avg("{c}") AS mean, stddev_samp("{c}") AS std, CAST(min("{c}") AS DOUBLE) AS min,
  quantile_cont("{c}", 0.25) AS q25, quantile_cont("{c}", 0.5) AS q50, quantile_cont("{c}", 0.75) AS q75,
  CAST(max("{c}") AS DOUBLE) AS max FROM employees""" for c in RAW_NUMERIC)


# Columns whose pairwise bins describe leavers and stayers.
PAIR_COLUMNS = ["satisfaction_level", "last_evaluation", "average_monthly_hours"]


def employee_pair_bins(spark: SparkSession, sf_dir: str, bins: int = 10) -> DataFrame:
    """Counts of cleaned employees in 10 × 10 bins of every pair of satisfaction,
    evaluation and monthly hours, split by ``left`` (the numbers behind pair plots)."""
    from tidewater.operators.profiling import pair_bins
    return pair_bins(clean_employees(spark, sf_dir), PAIR_COLUMNS, bins, hue="left")
