"""Row and column cleaning: renames, missing values, duplicates and outlier fences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import attach_group_stats, join_null_safe
from tidewater.operators.quantiles import group_quantiles, iqr_fences


def rename_columns(df: DataFrame, names: dict[str, str] | list[str]) -> DataFrame:
    """Rename by a mapping (unlisted columns keep their names) or by a full list in
    column order."""
    if isinstance(names, dict):
        return df.withColumnsRenamed(names)
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs per column by a default of the column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def dedupe(df: DataFrame, subset: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Keep one row per distinct ``subset`` (all columns by default): the first in
    ``order_by`` order. A grouped ``min_by`` keeps a hot key's work in map-side
    partial aggregates instead of a window over the whole key."""
    if not subset or set(subset) == set(df.columns):
        return df.distinct()
    if not order_by:
        raise ValueError("a subset de-duplication needs order_by to say which row is first")
    rest = [c for c in df.columns if c not in subset]
    key = F.struct(*[F.col(c) for c in order_by])
    kept = df.groupBy(*subset).agg(F.min_by(F.struct(*rest), key).alias("__r"))
    return kept.select(*subset, "__r.*").select(*df.columns)


def duplicate_report(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring more than once (NULLs equal) with their copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def iqr_filter(df: DataFrame, col: str, k: float = 1.5, keys: list[str] | None = None) -> DataFrame:
    """Rows whose value lies inside the interquartile fences of its group, inclusive."""
    keys = keys or []
    fences = iqr_fences(df, keys, col, k).select(*keys, "lower", "upper")
    rows = attach_group_stats(df, fences, keys)
    return rows.where(F.col(col).between(F.col("lower"), F.col("upper"))).drop("lower", "upper")


def cap_upper_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Replace values above q3 + k·IQR by that fence; lower values are untouched.
    One aggregate finds every column's fence."""
    fences = None
    for c in cols:
        q = group_quantiles(df, [], c, [0.25, 0.75], ["q1", "q3"])
        u = q.select((F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias(f"__u_{c}"))
        fences = u if fences is None else fences.join(u, F.lit(True))
    out = attach_group_stats(df, fences, [])
    for c in cols:
        u = F.col(f"__u_{c}")
        out = out.withColumn(c, F.when(F.col(c) > u, u).otherwise(F.col(c)))
    return out.drop(*[f"__u_{c}" for c in cols])


def membership_flag(df: DataFrame, other: DataFrame, key: list[str], flag: str = "split_flag",
                    inside: int = 0, outside: int = -1) -> DataFrame:
    """``inside`` for rows whose key occurs in ``other``, else ``outside`` (a left join
    to the distinct keys, so repeated keys never multiply rows)."""
    keys = other.select(*key).distinct().withColumn("__in", F.lit(True))
    joined = join_null_safe(df, keys, key, "left")
    return joined.withColumn(flag, F.when(F.col("__in"), F.lit(inside)).otherwise(F.lit(outside))).drop("__in")
