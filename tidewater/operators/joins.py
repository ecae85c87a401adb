"""Join helpers: size-checked broadcasts and NULL-safe key joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_root

# Largest side table, in rows, that a job broadcasts to every executor.
BROADCAST_MAX_ROWS = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute a derived table once and cut its lineage by checkpointing it to the
    shared checkpoint folder, so reuse and executor loss never recompute it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the table holds at most ``max_rows`` rows.

    Above the bound the table is returned as is and the join shuffles, with adaptive
    execution splitting skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (a NULL group matches its own row).

    The right side's key columns are dropped, so the result keeps one copy of each key.
    """
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    return left.join(r, cond, how).drop(*renamed.values())


def attach_group_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Attach one row of per-group statistics to every row of its group.

    ``stats`` holds one row per group, so it is materialised once and broadcast when
    its size is proven small; a hot group then never lands in a single join task.
    With no keys the one-row table is joined on a constant.
    """
    stats = bounded_broadcast(materialize(stats))
    if not keys:
        return df.join(stats, F.lit(True), "inner")
    return join_null_safe(df, stats, keys, "inner")


def scalar_lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, value: str,
                  alias: str | None = None) -> DataFrame:
    """Attach one value of ``dim`` per key (the smallest when a key repeats), NULL when
    unmatched; it never multiplies rows, like a correlated scalar subquery."""
    one = dim.groupBy(F.col(right_on).alias("__k")).agg(F.min(value).alias(alias or value))
    return df.join(bounded_broadcast(one), df[left_on] == F.col("__k"), "left").drop("__k")


def enrich_lookup(df: DataFrame, lookup: DataFrame, on: str, value: str, default) -> DataFrame:
    """Left join to a caller's lookup table (one row per key) with a default for
    unmatched keys; the lookup is broadcast after a size check."""
    return df.join(bounded_broadcast(lookup.select(on, value)), on, "left") \
             .withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def attach_indicators(base: DataFrame, key: str, panels: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each named panel (frame, value column): drop missing values, average per
    entity, and left-join the mean to ``base`` — aggregating before each join keeps
    every join one row per key."""
    out = base
    for name, (frame, col) in panels.items():
        means = frame.where(F.col(col).isNotNull()).groupBy(key).agg(F.avg(col).alias(name))
        out = out.join(means, key, "left")
    return out
