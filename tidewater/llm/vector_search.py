"""Exact top-k inner products by scanning quantised vectors first.

Every vector is approximated by one small cell number per component. A scan of the
approximations bounds each score from both sides; only vectors whose upper bound reaches
the k-th best lower bound are read exactly, best bound first, until the k-th result
cannot change. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

CELL_BITS = 6


def _matrix(arrays: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(arrays), width))
    for i, a in enumerate(arrays):
        out[i, :len(a)] = a
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector",
                 block: int = 16_384, query_block: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k largest
    integer inner products with other vectors, ties to the smaller id.

    Both tables hold an id and an array<long>. Rows with a null id or vector, or a null
    inside the vector, take no part; a shorter vector counts as ending in zeros. A query
    never meets rows of its own id. Of one query id given twice with different vectors,
    the smaller vector asks. Fewer than k other vectors give fewer rows.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))
                .where("id is not null and v is not null and not exists(v, x -> x is null)"))

    # Of equal vectors, only the k + 1 smallest ids can be in any answer.
    same = Window.partitionBy("v").orderBy("id")
    known = stored(usable(vectors).distinct().withColumn("i", F.row_number().over(same)).where(F.col("i") <= k + 1)
                   .select("id", "v"), "vectors")
    asked = stored(usable(queries).groupBy("id").agg(F.min("v").alias("v")), "queries")
    width, n = known.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count(F.lit(1))).first()
    width = max(width, asked.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0], 1)
    n_blocks, n_asked = max(1, -(-n // block)), max(1, -(-asked.count() // query_block))
    each = [F.coalesce(F.get("v", F.lit(d)), F.lit(0)) for d in range(width)]
    ends = known.agg(F.array(*map(F.min, each)), F.array(*map(F.max, each))).first()
    low = np.array([x or 0 for x in ends[0]], float)
    step = np.maximum(np.ceil((np.array([x or 0 for x in ends[1]]) - low + 1) / (1 << CELL_BITS)), 1)

    def pack(quantise: bool):
        def run(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values("id")
            m = _matrix(part["v"], width)
            m = ((m - low) // step).astype(np.uint8) if quantise else m
            return pd.DataFrame({"b": part["b"].iloc[:1], "ids": [part["id"].to_numpy(np.int64).tobytes()], "m": [m.tobytes()]})
        return run

    cells = (known.withColumn("b", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
             .groupBy("b").applyInPandas(pack(True), "b int, ids binary, m binary"))
    blocks = (asked.withColumn("b", F.pmod(F.xxhash64("id"), F.lit(n_asked)).cast("int"))
              .groupBy("b").applyInPandas(pack(False), "b int, ids binary, m binary").toDF("q", "q_ids", "q_m"))
    grid = (cells.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1)))).join(blocks, "q")
            .repartition(n_blocks * n_asked, "b", "q"))

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = (step - 1) / 2
        for part in parts:
            for row in part.itertuples():
                ids, q_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
                middle = np.frombuffer(row.m, np.uint8).reshape(len(ids), width) * step + low + half
                q = np.frombuffer(row.q_m, float).reshape(len(q_ids), width)
                slack = np.abs(q) @ half
                for a in range(0, len(q_ids), 128):
                    about = q[a:a + 128] @ middle.T
                    about[q_ids[a:a + 128, None] == ids] = -np.inf
                    kth = np.partition(about, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(about), -np.inf)
                    i, j = np.nonzero((about >= (kth - 2 * slack[a:a + 128])[:, None]) & (about > -np.inf))
                    yield pd.DataFrame({"query_id": q_ids[a + i], "id": ids[j], "upper": about[i, j] + slack[a + i],
                                        "lower": about[i, j] - slack[a + i]})

    bounds = stored(grid.mapInPandas(scan, "query_id long, id long, upper double, lower double"), "bounds")
    best = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    sure = (bounds.withColumn("i", F.row_number().over(best)).where(F.col("i") <= k)
            .groupBy("query_id").agg(F.min("lower").alias("least"), F.count(F.lit(1)).alias("m")))
    near = bounds.join(sure, "query_id").where((F.col("upper") >= F.col("least")) | (F.col("m") < k))
    near = (near.select("query_id", "id", "upper").join(known, "id")
            .join(asked.toDF("query_id", "q"), "query_id"))

    def read(part: pd.DataFrame) -> pd.DataFrame:
        """Exact scores, best bound first, until the k-th is above every bound left."""
        part = part.sort_values(["upper", "id"], ascending=[False, True])
        q, upper, ids = _matrix(part["q"].iloc[:1], width)[0].astype(np.int64), part["upper"].to_numpy(), part["id"].to_numpy()
        score = np.empty(0, np.int64)
        for a in range(0, len(part), 4 * k):
            if len(score) >= k and np.partition(score, -k)[-k] > upper[a]:
                break
            score = np.append(score, _matrix(part["v"].iloc[a:a + 4 * k], width).astype(np.int64) @ q)
        order = np.lexsort((ids[:len(score)], -score))[:k]
        return pd.DataFrame({"query_id": part["query_id"].iloc[0], "rank": np.arange(1, len(order) + 1),
                             "vec_id": ids[order], "score": score[order]})
    return near.groupBy("query_id").applyInPandas(read, "query_id long, rank int, vec_id long, score long")
