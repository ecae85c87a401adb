"""Two-sample tests from grouped moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.distributions import t_two_sided_p_col


def welch_ttest(df: DataFrame, value: str, group: str, a, b) -> DataFrame:
    """Welch's unequal-variance t-test of ``value`` between groups ``a`` and ``b``:
    one row with sizes, means, t, Welch-Satterthwaite df and the two-sided p-value.
    The data pass is a single aggregate of counts, means and sample variances."""
    x = F.col(value).cast("double")
    ga, gb = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    s = df.agg(F.count_if(ga & x.isNotNull()).alias("n_a"), F.count_if(gb & x.isNotNull()).alias("n_b"),
               F.avg(F.when(ga, x)).alias("mean_a"), F.avg(F.when(gb, x)).alias("mean_b"),
               F.var_samp(F.when(ga, x)).alias("va"), F.var_samp(F.when(gb, x)).alias("vb"))
    ea, eb = F.col("va") / F.col("n_a"), F.col("vb") / F.col("n_b")
    t = (F.col("mean_a") - F.col("mean_b")) / F.sqrt(ea + eb)
    dof = F.pow(ea + eb, 2) / (F.pow(ea, 2) / (F.col("n_a") - 1) + F.pow(eb, 2) / (F.col("n_b") - 1))
    out = s.select("n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    return out.withColumn("p_value", t_two_sided_p_col(F.col("t"), F.col("df")))
