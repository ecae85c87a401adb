"""Mix sources to target weights by entropy balancing.

Each source has a token target. Among all document rates that meet it, the job takes
those nearest to one copy of everything (least relative entropy), which keeps as many
different documents as the target allows. The solution tilts exponentially in a
document's size; Newton steps on the convex dual find one multiplier per source, each
step one distributed aggregate over a histogram of (source, size). Rates are then
rounded into copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, stored, without

OUTPUTS = ("size", "source_size", "target", "copies")


def word_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> np.ndarray:
    """Share the total size by weight; a target stops at ``most`` times its source's size
    and the excess is shared again by weight until none is above."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    target, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), sizes.sum()
    while free.any():
        share = np.where(free, left * weights / weights[free].sum(), 0.0)
        over = free & (share > most * sizes)
        if not over.any():
            return np.where(free, share, target)
        target[over] = most * sizes[over]
        left -= target[over].sum()
        free &= ~over
    return target


def _tilts(bins: DataFrame, sources: pd.DataFrame, most: float, tolerance: float = 1e-3, steps: int = 40) -> np.ndarray:
    """The multiplier of each source: sum of size * min(most, exp(tilt * size / mean)) = target."""
    spark = bins.sparkSession
    size, target = sources["source_size"].to_numpy(float), sources["target"].to_numpy(float)
    tilt, low, high = np.zeros(len(size)), np.full(len(size), -np.inf), np.full(len(size), np.inf)
    full = target >= most * size * (1 - 1e-9)
    tilt[full] = np.inf
    for _ in range(steps):
        todo = np.flatnonzero(np.isfinite(tilt))
        now = spark.createDataFrame([(int(i), float(tilt[i])) for i in todo], "src int, tilt double")
        rate = F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(50.0)))
        got = (bins.join(F.broadcast(now), "src").withColumn("rate", rate).groupBy("src")
               .agg(F.sum(F.col("n") * F.col("size") * F.least("rate", F.lit(most))).alias("value"),
                    F.sum(F.when(F.col("rate") < most, F.col("n") * F.col("size") * F.col("x") * F.col("rate"))
                          .otherwise(0.0)).alias("slope")).toPandas())
        i = got["src"].to_numpy(int)
        gap, slope = got["value"].to_numpy() - target[i], got["slope"].to_numpy()
        open_ = np.abs(gap) > tolerance * np.maximum(target[i], 1.0)
        if not open_.any():
            break
        i, gap, slope = i[open_], gap[open_], slope[open_]
        high[i[gap > 0]], low[i[gap < 0]] = tilt[i[gap > 0]], tilt[i[gap < 0]]
        with np.errstate(divide="ignore", invalid="ignore"):
            step = tilt[i] - gap / slope
        bounded = np.isfinite(low[i]) & np.isfinite(high[i])
        middle = np.where(bounded, (low[i] + high[i]) / 2, np.where(gap > 0, np.minimum(tilt[i] * 2, -1.0),
                                                                    np.maximum(tilt[i] * 2, 1.0)))
        tilt[i] = np.where(np.isfinite(step) & (step > low[i]) & (step < high[i])
                           & (np.abs(step - tilt[i]) <= 10 + np.abs(tilt[i])), step, middle)
    return tilt


def _round(most: float):
    def copies(part: pd.DataFrame) -> pd.DataFrame:
        """Whole copies for each size of one source, largest first; what a size takes too
        much or too little is carried to the next, so the source ends near its target."""
        part = part.sort_values("size", ascending=False)
        size, n, rate = (part[c].to_numpy() for c in ("size", "n", "rate"))
        left, out = float(part["target"].iloc[0]) - float((size * n * rate).sum()), np.zeros(len(part), np.int64)
        for j in range(len(part)):
            if size[j] == 0:
                out[j] = n[j]
                continue
            want = n[j] * rate[j] * size[j] + left
            out[j] = min(max(round(want / size[j]), 0), int(most) * int(n[j]))
            left = want - float(out[j]) * size[j]
        return part[["src", "size", "n"]].assign(k=out)
    return copies


def mix_to_weights(df: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, text: str = "text",
                   source: str = "source", key: str = "doc_id", rows_per_cell: int = 10_000) -> DataFrame:
    """Every row with ``size`` (words of its text), ``source_size``, ``target`` (both of
    its source) and ``copies`` (0 to ``most``: how often the mix takes the row).

    Sources in code point order, null last, weigh ``weights``, repeating. The job keeps
    one row per source on the driver. Null and empty texts have size 0 and are taken
    once; repeated rows are rows of their own; an empty table gives an empty result.
    Input columns named like the new ones are replaced. The result depends only on the
    rows, so reruns agree.
    """
    spark = df.sparkSession
    rows = (without(df, OUTPUTS).withColumn("size", F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn("__none", F.col(source).isNull()).withColumn("__name", F.coalesce(F.col(source), F.lit(""))))
    counted = stored(rows.groupBy("__none", "__name", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    sources = (counted.groupBy("__none", "__name")
               .agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("rows")).toPandas())
    sources = sources.iloc[sorted(range(len(sources)), key=lambda i: (bool(sources["__none"][i]), sources["__name"][i]))]
    sources = sources.reset_index(drop=True).assign(src=range(len(sources)))
    sources["target"] = word_targets(sources["source_size"], np.resize(np.asarray(weights, float), len(sources)), most)
    sources["mean"] = np.maximum(sources["source_size"] / sources["rows"], 1e-9) if len(sources) else []
    named = spark.createDataFrame(
        [(bool(r[0]), r[1], int(r[2]), int(r[3]), float(r[4]), float(r[5])) for r in
         sources[["__none", "__name", "src", "source_size", "target", "mean"]].itertuples(index=False, name=None)],
        "__none boolean, __name string, src int, source_size long, target double, mean double")

    bins = counted.join(F.broadcast(named), ["__none", "__name"]).withColumn("x", F.col("size") / F.col("mean"))
    tilts = _tilts(bins, sources, float(most))
    tilt = spark.createDataFrame([(i, float(min(t, 1e300))) for i, t in enumerate(tilts)], "src int, tilt double")
    rated = bins.join(F.broadcast(tilt), "src").select(
        "src", "size", "n", "target",
        F.when(F.col("tilt") >= 1e300, float(most))
        .otherwise(F.least(F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(50.0))), F.lit(float(most)))).alias("rate"))
    # A group holds one row per distinct size of a source, however many documents it has.
    taken = rated.groupBy("src").applyInPandas(_round(float(most)), "src int, size long, n long, k long")

    # Split a size's copies over cells of its documents, then over the documents of each cell.
    cells = int(min(max(sources["rows"].sum() // rows_per_cell, 1), 4096)) if len(sources) else 1
    order = F.xxhash64(F.col(key), F.lit("mix"))
    rows = (rows.join(F.broadcast(named.drop("mean")), ["__none", "__name"])
            .withColumn("__h", order).withColumn("__cell", F.pmod("__h", F.lit(cells)).cast("int")))
    along = Window.partitionBy("src", "size").orderBy("__cell").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum("m").over(along)
    quota = (rows.groupBy("src", "size", "__cell").agg(F.count(F.lit(1)).alias("m")).join(taken, ["src", "size"])
             .withColumn("__upto", upto)
             .select("src", "size", "__cell", "m",
                     (F.expr("(k * __upto) div n") - F.expr("(k * (__upto - m)) div n")).alias("__k")))
    i = F.row_number().over(Window.partitionBy("src", "size", "__cell").orderBy("__h", F.col(key)))
    return (rows.withColumn("__i", i).join(quota, ["src", "size", "__cell"])
            .withColumn("copies", (F.expr("__k div m") + (F.col("__i") <= F.col("__k") % F.col("m")).cast("long")).cast("int"))
            .drop("__none", "__name", "src", "__h", "__cell", "__i", "__k", "m"))
