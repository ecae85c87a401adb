"""Seeded, partition-independent sampling: splits, stratified splits, folds and
upsampling.

Every draw is a function of a seeded MD5 hash of the row's key, so the same rows are
chosen on any cluster and any partitioning. Ranking within a class never sorts a
whole class in one task: rows are first spread over hash-prefix buckets, ranked
inside each (class, bucket), and shifted by the counts of earlier buckets, which is
a table of at most classes × buckets rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import seeded_hash
from tidewater.operators.joins import attach_group_stats

N_BUCKETS = 1024


def rank_within_class(df: DataFrame, label: str | None, key_cols: list[str], seed: int,
                      n_buckets: int = N_BUCKETS) -> DataFrame:
    """Add ``__rank`` (1-based position of the row in seeded-hash order within its
    class) and ``__class_n`` (the class size). ``label=None`` ranks the whole table."""
    cls = F.col(label) if label else F.lit(0)
    h = seeded_hash(seed, *key_cols)
    x = df.withColumn("__cls", cls).withColumn("__h", h) \
          .withColumn("__b", (F.col("__h") * F.lit(n_buckets) / F.lit(2 ** 32)).cast("int"))
    tie = [F.col(k) for k in key_cols]
    w = Window.partitionBy("__cls", "__b").orderBy(F.col("__h"), *tie)
    local = x.withColumn("__lr", F.row_number().over(w))
    counts = x.groupBy("__cls", "__b").agg(F.count(F.lit(1)).alias("__bn"))
    wo = Window.partitionBy("__cls").orderBy("__b")
    offsets = counts.select(
        "__cls", "__b",
        F.coalesce(F.sum("__bn").over(wo.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        F.sum("__bn").over(Window.partitionBy("__cls")).alias("__class_n"))
    # At most classes × buckets rows: a bounded broadcast by construction.
    out = local.join(F.broadcast(offsets), ["__cls", "__b"], "inner")
    return out.withColumn("__rank", F.col("__off") + F.col("__lr")) \
              .drop("__cls", "__h", "__b", "__lr", "__off")


def assign_parts(df: DataFrame, label: str | None, key_cols: list[str], shares: list[tuple[str, float]],
                 rest: str, seed: int, column: str = "part") -> DataFrame:
    """Stratified split: within each class of c rows, the first round(share·c) rows
    in hash order go to the first part, the next round(share·c) to the second, and so
    on; the remaining rows go to ``rest``."""
    r = rank_within_class(df, label, key_cols, seed)
    expr = None
    upper = F.lit(0)
    for name, share in shares:
        upper = upper + F.round(F.col("__class_n") * F.lit(share))
        cond = F.col("__rank") <= upper
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(rest)) if expr is not None else F.lit(rest)
    return r.withColumn(column, expr).drop("__rank", "__class_n")


def assign_folds(df: DataFrame, label: str | None, key_cols: list[str], k: int, seed: int,
                 column: str = "fold") -> DataFrame:
    """Stratified k folds: row rank within its class modulo k."""
    r = rank_within_class(df, label, key_cols, seed)
    return r.withColumn(column, ((F.col("__rank") - 1) % k).cast("int")).drop("__rank", "__class_n")


def upsample_minority(df: DataFrame, label: str, key_cols: list[str], seed: int) -> DataFrame:
    """Every class other than the largest is drawn with replacement up to exactly the
    majority size m; majority rows appear once. Adds ``copy_id`` (0 for the majority).

    The draws are ``spark.range(m)`` per class, each hashed to a rank of that class and
    equi-joined to the ranked rows, so no class is collected anywhere.
    """
    spark = df.sparkSession
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()  # one row per class
    if not sizes:
        return df.withColumn("copy_id", F.lit(0).cast("bigint"))
    majority = max(sizes, key=lambda r: (r["n"], str(r[label])))
    m = int(majority["n"])
    parts = [df.where(F.col(label).eqNullSafe(F.lit(majority[label]))).withColumn("copy_id", F.lit(0).cast("bigint"))]
    for r in sizes:
        if r[label] == majority[label]:
            continue
        c = int(r["n"])
        minority = rank_within_class(df.where(F.col(label).eqNullSafe(F.lit(r[label]))), None, key_cols, seed) \
            .drop("__class_n")
        draws = spark.range(m).withColumnRenamed("id", "copy_id").withColumn(
            "__rank", (seeded_hash(f"{seed}:draw:{r[label]}", "copy_id") % F.lit(c)) + 1)
        parts.append(draws.join(minority, "__rank", "inner").drop("__rank").select(*df.columns, "copy_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_test_split(df: DataFrame, key_cols: list[str], test_size: float, seed: int,
                     label: str | None = None, column: str = "part") -> DataFrame:
    """Disjoint train and test parts with round(test_size·n) test rows (per class
    when ``label`` is given), chosen by seeded hash, independent of partitioning."""
    return assign_parts(df, label, key_cols, [("test", test_size)], "train", seed, column)


def sample_n(df: DataFrame, n: int, key_cols: list[str], seed: int) -> DataFrame:
    """Exactly n rows (all when fewer) without replacement: the n smallest seeded
    hashes. The limit is the sampling itself; Spark keeps a top-n per task."""
    return df.withColumn("__h", seeded_hash(seed, *key_cols)) \
             .orderBy("__h", *key_cols).limit(n).drop("__h")


def sample_per_group(df: DataFrame, n: int, groups: list[str], key_cols: list[str], seed: int) -> DataFrame:
    """Exactly n rows of each group (all of a smaller one) without replacement, with
    ``weight``: the group's rows divided by those drawn from it.

    The rows with the smallest seeded hashes are drawn, so the partitioning does not matter.
    Each task keeps the n smallest of each group it meets, and only those are shuffled."""
    smallest = Window.partitionBy(*groups).orderBy("__h", *key_cols)
    drawn = df.withColumn("__h", seeded_hash(seed, *key_cols)).withColumn("__i", F.row_number().over(smallest)).where(F.col("__i") <= n)
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n"))
    return attach_group_stats(drawn, sizes, groups).withColumn("weight", F.col("__n") / F.least("__n", F.lit(n))).drop("__h", "__i", "__n")
