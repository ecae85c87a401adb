"""Shards of near-equal size by sampled splitters.

A size-weighted sample of record keys gives quantile boundaries; records are
range-partitioned on them into many small ranges, ranges that turn out overfull are
subdivided with more splitters, and whole ranges are packed into shards. The driver
sees the sample and one row per range, both bounded by parameters.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import without

# The low bits of a record key order the copies of one text; the high bits order texts.
COPY_BITS = 23
OUTPUTS = ("size", "shard", "slot")


def _splitters(keys: np.ndarray, weights: np.ndarray, n: int, whole: int) -> np.ndarray:
    """n - 1 weighted quantiles of the sampled keys. A boundary moves to the start of its
    text, so copies stay together, unless that text alone spans ``whole`` quantiles."""
    if n < 2 or not len(keys):
        return np.empty(0, np.int64)
    order = np.argsort(keys, kind="stable")
    keys, mass = keys[order], np.cumsum(weights[order])
    cuts = keys[np.searchsorted(mass, mass[-1] * np.arange(1, n) / n).clip(0, len(keys) - 1)]
    texts = cuts >> COPY_BITS
    _, which, spanned = np.unique(texts, return_inverse=True, return_counts=True)
    return np.unique(np.where(spanned[which] < whole, texts << COPY_BITS, cuts))


def _pack(size: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each range: the largest first, always into the emptiest shard."""
    heap, out = [(0, s) for s in range(n_shards)], np.zeros(len(size), np.int64)
    for r in np.argsort(-size, kind="stable"):
        full, s = heapq.heappop(heap)
        out[r] = s
        heapq.heappush(heap, (full + int(size[r]), s))
    return out


def shard_by_size(df: DataFrame, n_shards: int, text: str = "text", key: str = "doc_id", overhead: int = 16,
                  ranges_per_shard: int = 32, sample_size: int = 40_000, rows_per_range: int = 500_000) -> DataFrame:
    """Every row with ``size`` (UTF-8 bytes of the text plus ``overhead``), ``shard``
    (0 to n_shards - 1, sizes near equal) and ``slot`` (gapless from 0 in each shard).

    Equal texts lie side by side and share a shard unless they alone fill a quarter of one.
    A null text has no bytes; null keys are ordered first; repeated rows each get their
    own slot; an empty table gives an empty result. Input columns named like the three
    new ones are replaced.
    """
    spark = df.sparkSession
    rows = without(df, OUTPUTS).withColumn("size", (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long"))
    mask = (1 << COPY_BITS) - 1
    rows = rows.withColumn("__key", F.shiftleft(F.xxhash64(F.col(text)).bitwiseAND((1 << 40) - 1), COPY_BITS)
                           .bitwiseOR(F.xxhash64(F.col(key), F.lit(1)).bitwiseAND(mask)))
    narrow = rows.select("__key", "size", F.xxhash64(F.col(key), F.lit(2)).alias("__draw"))
    total, count = narrow.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    n_ranges = min(max(n_shards * ranges_per_shard, count // rows_per_range), 50_000)
    whole = max(n_ranges // n_shards // 4, 2)

    def sampled(part: DataFrame, mass: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys drawn with chance size * sample_size / mass, weighted where that is above 1."""
        step = max(mass / max(sample_size, 4 * n_ranges), 1.0)
        chance = (F.col("__draw").bitwiseAND((1 << 52) - 1)) / float(1 << 52)
        got = part.where(chance < F.col("size") / step).select("__key", "size").toPandas()
        return got["__key"].to_numpy(np.int64), np.maximum(got["size"].to_numpy(float) / step, 1.0)

    def range_of(cuts: np.ndarray):
        held = spark.sparkContext.broadcast(cuts)

        @F.pandas_udf("int")
        def find(keys: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(held.value, keys.to_numpy(np.int64), side="right").astype(np.int32))
        return find("__key")

    cuts = _splitters(*sampled(narrow, total), n_ranges, whole)
    for _ in range(4):
        found = (narrow.withColumn("__range", range_of(cuts)).groupBy("__range")
                 .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"),
                      F.min("__key").alias("first"), F.max("__key").alias("last")).toPandas())
        several = found["first"] // (1 << COPY_BITS) < found["last"] // (1 << COPY_BITS)
        most = np.where(several, 2, whole) * total / n_ranges
        over = found[(found["bytes"] > most) & (found["first"] < found["last"])]
        if over.empty:
            break
        held = spark.createDataFrame([(int(r),) for r in over["__range"]], "__range int")
        inside = narrow.withColumn("__range", range_of(cuts)).join(F.broadcast(held), "__range")
        keys, weights = sampled(inside, int(over["bytes"].sum()))
        more = [cuts]
        for r in over.itertuples():
            at = (keys > r.first) & (keys <= r.last)
            pieces = _splitters(keys[at], weights[at], int(np.ceil(r.bytes * n_ranges / total)) + 1, whole)
            more.append(pieces[(pieces > r.first) & (pieces <= r.last)])
        grown = np.unique(np.concatenate(more))
        if len(grown) == len(cuts):
            break
        cuts = grown

    size, n_rows = np.zeros(len(cuts) + 1, np.int64), np.zeros(len(cuts) + 1, np.int64)
    size[found["__range"]], n_rows[found["__range"]] = found["bytes"], found["rows"]
    shard, before = _pack(size, n_shards), np.zeros(len(size), np.int64)
    for s in range(n_shards):
        own = np.flatnonzero(shard == s)
        before[own] = np.cumsum(n_rows[own]) - n_rows[own]
    ranges = spark.createDataFrame(pd.DataFrame({"__range": np.arange(len(size), dtype=np.int32), "shard": shard,
                                                 "__before": before}),
                                   "__range int, shard int, __before long")
    within = Window.partitionBy("__range").orderBy("__key", F.col(key))
    # At most 50,000 splitters plus the subdivisions: a bounded broadcast by construction.
    placed = rows.withColumn("__range", range_of(cuts)).withColumn("__i", F.row_number().over(within))
    return (placed.join(F.broadcast(ranges), "__range")
            .withColumn("slot", F.col("__before") + F.col("__i") - 1)
            .drop("__range", "__key", "__before", "__i"))
