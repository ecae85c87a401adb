"""Profiles of whole tables and groups: counts, frequencies, summaries, cross
tables, correlations, histograms, densities and 2-D bins.

Each profile is one aggregate (or one grouped aggregate) over the table; wide
one-row results are unpivoted into tidy rows afterwards.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tidewater.operators.joins import attach_group_stats
from tidewater.operators.quantiles import group_quantiles


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _unpivot_structs(wide: DataFrame, n: int) -> DataFrame:
    return wide.select(F.explode(F.array(*[f"__c{i}" for i in range(n)])).alias("r")).select("r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column and the row count, as rows (column, n_null, n_rows)."""
    wide = df.agg(F.count(F.lit(1)).alias("__n"),
                  *[F.count_if(F.col(c).isNull()).alias(f"__{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"__{i}").alias("n_null"))
                      for i, c in enumerate(df.columns)])
    return wide.select(F.explode(pairs).alias("r"), "__n").select("r.column", "r.n_null",
                                                                  F.col("__n").alias("n_rows"))


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, type and non-null count; every row also carries the
    row count (the shape, dtypes and info of a frame)."""
    wide = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(f"__{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"),
                              F.lit(f.dataType.simpleString()).alias("type"), F.col(f"__{i}").alias("non_null"))
                     for i, f in enumerate(df.schema.fields)])
    return wide.select(F.explode(rows).alias("r"), "__n").select("r.*", F.col("__n").alias("n_rows"))


def describe_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per numeric column: n, n_null, mean, sample std, min, quartiles (linear
    interpolation) and max. Moments come from one wide aggregate; the quartiles from
    the exact two-pass quantiles over the table unpivoted to (column, value)."""
    cols = cols or numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column"), F.count(x).alias("n"), F.count_if(x.isNull()).alias("n_null"),
            F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.max(x).alias("max")).alias(f"__c{i}"))
    moments = _unpivot_structs(df.agg(*aggs), len(cols))
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                         for c in cols])).alias("r")).select("r.*")
    qs = group_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    return moments.join(qs, "column", "left").select(
        "column", "n", "n_null", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_all(df: DataFrame) -> DataFrame:
    """Per column: count, distinct values, and for text the most frequent value and
    its frequency (ties to the smallest value); numeric columns also get mean, std,
    min and max. Frequencies come from one grouped count over (column, value)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                         for c in df.columns])).alias("r")).select("r.*")
    freq = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    per = freq.groupBy("column").agg(F.sum("freq").alias("count"), F.count(F.lit(1)).alias("unique"),
                                     F.min_by(F.struct(F.col("freq"), F.col("value")),
                                              F.struct(-F.col("freq"), F.col("value"))).alias("__top"))
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    per = per.select("column", "count", "unique",
                     F.when(F.col("column").isin(list(strings) or [""]), F.col("__top.value")).alias("top"),
                     F.when(F.col("column").isin(list(strings) or [""]), F.col("__top.freq")).alias("freq"))
    nums = numeric_columns(df)
    if nums:
        stats = describe_numeric(df, nums).select("column", "mean", "std", "min", "max")
        per = per.join(stats, "column", "left")
    return per


def value_counts(df: DataFrame, col: str, normalize: bool = False, dropna: bool = True) -> DataFrame:
    """Rows per value, largest first (ties by value); with ``normalize`` the share
    of all counted rows instead. NULL is a value unless ``dropna``."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if normalize:
        total = counts.agg(F.sum("count").alias("__t"))
        counts = attach_group_stats(counts, total, []).select(col, (F.col("count") / F.col("__t")).alias("share"))
        return counts.orderBy(F.desc("share"), F.asc_nulls_last(col))
    return counts.orderBy(F.desc("count"), F.asc_nulls_last(col))


def collect_arrays(df: DataFrame, keys: list[str], cols: list[str], order_by: str | None = None) -> DataFrame:
    """Per group, one array per column of its non-NULL values (repeats kept), in
    ``order_by`` order when given."""
    if order_by is None:
        return df.groupBy(*keys).agg(*[F.collect_list(c).alias(c) for c in cols])
    aggs = [F.transform(F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(c).alias("v")))),
                        lambda s: s["v"]).alias(c) for c in cols]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.filter(c, lambda x: x.isNotNull()).alias(c) for c in cols])


def integrity_report(df: DataFrame, rules: dict[str, object]) -> DataFrame:
    """One row of named counts, ``rules`` mapping a name to a boolean condition."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(F.expr(r) if isinstance(r, str) else r).alias(n) for n, r in rules.items()])


def crosstab(df: DataFrame, rows: list[str], col: str, values: list | None = None) -> DataFrame:
    """Counts per row keys and each level of ``col`` as columns, empty cells 0. The
    levels are passed or read once (a bounded list)."""
    if values is None:
        values = sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)
    wide = df.groupBy(*rows).pivot(col, values).count()
    return wide.na.fill(0, subset=[str(v) for v in values])


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows; NULL with under
    two rows or a constant side. One aggregate of co-moments."""
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = list(product(cols, cols))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [F.regr_count(b, a).alias(f"n{i}"), F.regr_sxy(b, a).alias(f"xy{i}"),
                 F.regr_sxx(b, a).alias(f"xx{i}"), F.regr_syy(b, a).alias(f"yy{i}")]
    wide = x.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"xx{i}") > 0) & (F.col(f"yy{i}") > 0)
        r = F.when(ok, F.col(f"xy{i}") / F.sqrt(F.col(f"xx{i}") * F.col(f"yy{i}")))
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def collinear_pairs(df: DataFrame, cols: list[str], threshold: float) -> DataFrame:
    """Unordered pairs of distinct columns whose |r| is at least ``threshold``."""
    order = {c: i for i, c in enumerate(cols)}
    m = corr_matrix(df, cols)
    first = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    return m.where((first[F.col("a")] < first[F.col("b")]) & (F.abs("r") >= threshold))


def histogram(df: DataFrame, col: str, bins: int, lo: float | None = None, hi: float | None = None,
              hue: str | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from lo to hi (the data's range by default),
    the maximum falling in the last bin, optionally split by ``hue``."""
    x = F.col(col).cast("double")
    keys = [hue] if hue else []
    src = df.where(x.isNotNull())
    if lo is None or hi is None:
        rng = src.agg(F.min(x).alias("__lo"), F.max(x).alias("__hi"))
        src = attach_group_stats(src, rng, [])
        lo_c, hi_c = F.col("__lo"), F.col("__hi")
    else:
        lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    width = (hi_c - lo_c) / bins
    b = F.when(hi_c == lo_c, F.lit(0)).otherwise(
        F.least(F.greatest(F.floor((x - lo_c) / width), F.lit(0)), F.lit(bins - 1))).cast("int")
    out = src.select(*keys, b.alias("bin"), lo_c.alias("__lo"), width.alias("__w"))
    return out.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"),
                                         (F.first("__lo") + F.col("bin") * F.first("__w")).alias("bin_start"),
                                         (F.first("__lo") + (F.col("bin") + 1) * F.first("__w")).alias("bin_end"))


def density(df: DataFrame, col: str, grid: list[float]) -> DataFrame:
    """Gaussian kernel density on a grid, bandwidth = sample std · n^(-1/5)
    (Scott's rule): every row adds its kernel to every grid point in one aggregate,
    so the cost is rows × grid points with no shuffle of rows."""
    x = F.col(col).cast("double")
    src = df.where(x.isNotNull())
    stats = src.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(x).alias("s"))
    rows = attach_group_stats(src.select(x.alias("x")), stats, [])
    h = F.col("s") * F.pow(F.col("n"), F.lit(-0.2))
    sums = [F.sum(F.exp(-0.5 * F.pow((F.lit(float(g)) - F.col("x")) / h, 2))).alias(f"g{i}") for i, g in enumerate(grid)]
    agg = rows.agg(F.first("n").alias("n"), F.first(h).alias("h"), *sums)
    pts = F.array(*[F.struct(F.lit(float(g)).alias("x"),
                             (F.col(f"g{i}") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))
                    for i, g in enumerate(grid)])
    return agg.select(F.explode(pts).alias("p")).select("p.*")


def pair_bins(df: DataFrame, cols: list[str], bins: int, hue: str | None = None) -> DataFrame:
    """Counts in 2-D equal-width bins for every ordered pair of distinct columns (the
    numbers behind scatter and pair plots). Ranges come from one aggregate."""
    keys = [hue] if hue else []
    rng = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols])
    src = attach_group_stats(df.select(*keys, *cols), rng, [])

    def b(c):
        lo, hi = F.col(f"lo_{c}"), F.col(f"hi_{c}")
        w = (hi - lo) / bins
        x = F.col(c).cast("double")
        # least() skips NULLs, so a missing value is kept NULL explicitly.
        return F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(0)).otherwise(
            F.least(F.floor((x - lo) / w), F.lit(bins - 1))).cast("int")

    cells = F.array(*[F.struct(F.lit(a).alias("x_col"), F.lit(c2).alias("y_col"), b(a).alias("x_bin"),
                               b(c2).alias("y_bin"))
                      for a in cols for c2 in cols if a != c2])
    long = src.select(*keys, F.explode(cells).alias("p")).select(*keys, "p.*") \
              .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return long.groupBy(*keys, "x_col", "y_col", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count"))


def group_flag(df: DataFrame, keys: list[str], expr, threshold: float, name: str = "flag") -> DataFrame:
    """Per group: ``max(expr) > threshold``; NULL when the group has no value of the
    expression (for example no reading of the wanted kind)."""
    e = F.expr(expr) if isinstance(expr, str) else expr
    return df.groupBy(*keys).agg((F.max(e) > F.lit(threshold)).alias(name))


def pivot_values(df: DataFrame, index: list[str], col: str, value: str, values: list,
                 names: list[str] | None = None) -> DataFrame:
    """One row per index with the mean of ``value`` for each level of ``col`` as its
    own column (NULL where a level has no row)."""
    names = names or [str(v) for v in values]
    return df.groupBy(*index).agg(*[F.avg(F.when(F.col(col) == F.lit(v), F.col(value))).alias(n)
                                    for v, n in zip(values, names)])


def arg_max_row(df: DataFrame, col: str, order_by: list[str]) -> DataFrame:
    """The first row (in ascending ``order_by`` order) holding the maximum of ``col``,
    found by one aggregate instead of a sort: the maximum first, then the smallest
    ordering key among the rows that hold it."""
    top = df.agg(F.max(col).alias("__m"))
    rows = attach_group_stats(df, top, []).where(F.col(col) == F.col("__m"))
    best = rows.agg(F.min_by(F.struct(*df.columns), F.struct(*[F.col(c) for c in order_by])).alias("__r"))
    return best.select("__r.*")
