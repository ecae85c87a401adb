"""Hard negatives: rows of other labels that score close to an anchor's own matches.

Anchors are clustered by direction. Each batch of candidates is sorted once per cluster by
an upper bound of its scores, from the angle to the cluster's centre, and all members walk
that one list. A member stops as soon as no candidate further down can enter its results,
so they are exact. A block of anchors has a fixed size and is broadcast; the candidates
stay where they are, and only each task's best matches are shuffled.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

BLOCK_BYTES = 16 << 20  # vectors of the anchors that are broadcast at once
MEMBERS = 64            # anchors per cluster, on average
TASK_ROWS = 1 << 16     # candidates per task, at least


def _dense(values: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _units(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the rows, and the rows at length one (zeros stay)."""
    norm = np.sqrt((m * m).sum(1))
    return norm, m / np.where(norm > 0, norm, 1)[:, None]


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b, -1, 1))


def _cluster(m: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, list[tuple]]:
    """The rows' order by cluster, and (first, end, centre, widest angle) of each cluster."""
    unit = _units(m)[1]
    centres = unit[:: MEMBERS]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = _units(sums)[1]
    nearest = (unit @ centres.T).argmax(1)
    order = np.argsort(nearest, kind="stable")
    edges = np.searchsorted(nearest[order], np.arange(len(centres) + 1))
    return order, [(a, z, c, _angles(unit[order[a:z]], c).max())
                   for a, z, c in zip(edges, edges[1:], centres) if a < z]


class _Walk:
    """The anchors of one block and the best matches that each has met so far.

    An anchor has one or more bands of scores (``low`` to ``high``) and keeps ``k`` matches
    in each, with its own label (``same``) or with others.
    """

    def __init__(self, ids, labels, matrix, low, high, k: int, same: bool):
        order, self.clusters = _cluster(matrix)
        self.ids, self.labels, self.matrix = ids[order], labels[order], matrix[order]
        self.norm, self.high, self.floor = _units(self.matrix)[0], high[order], low[order]
        self.k, self.same = k, same
        self.forget()

    def forget(self) -> None:
        """Drop the matches, but keep what they proved about the scores needed."""
        self.found = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))] * len(self.clusters)

    def _keep(self, cluster: int, new: list[tuple]) -> None:
        """Add matches of one cluster's members; only that cluster's are sorted again."""
        if not any(len(band) for band, _, _ in new):
            return
        band, score, ids = (np.concatenate(x) for x in zip(self.found[cluster], *new))
        order = np.lexsort((ids, -score, band))
        band, score, ids = band[order], score[order], ids[order]
        rank = np.arange(len(band)) - np.searchsorted(band, band)
        last = rank == self.k - 1
        self.floor.flat[band[last]] = np.maximum(self.floor.flat[band[last]], score[last])
        best = rank < self.k
        self.found[cluster] = band[best], score[best], ids[best]

    def meet(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray) -> None:
        norm, unit = _units(matrix)
        bands = self.floor.shape[1]
        for cluster, (a, z, centre, widest) in enumerate(self.clusters):
            # The small surplus covers rounding.
            bound = norm * (np.cos(np.maximum(_angles(unit, centre) - widest, 0)) + 1e-6)
            shared, at, step = np.argsort(-bound, kind="stable"), 0, 256
            while at < len(shared):
                top = self.norm[a:z] * bound[shared[at]]
                going = a + np.flatnonzero((top[:, None] >= self.floor[a:z]).any(1))
                if not len(going):
                    break
                part = shared[at:at + step]
                score = self.matrix[going] @ matrix[part].T
                # Few scores reach an anchor's lowest floor; labels, ids and bands are looked up for those only.
                i, j = np.nonzero(score >= self.floor[going].min(1)[:, None])
                score, i, j = score[i, j], going[i], part[j]
                fits = ((self.labels[i] == labels[j]) == self.same) & (self.ids[i] != ids[j])
                score, i, j = score[fits], i[fits], j[fits]
                new = []
                for band in range(bands):
                    inside = (score >= self.floor[i, band]) & (score <= self.high[i, band])
                    new.append((i[inside] * bands + band, score[inside], ids[j[inside]]))
                self._keep(cluster, new)
                at, step = at + step, min(2 * step, 4096)

    def results(self) -> pd.DataFrame:
        band, score, ids = (np.concatenate(x) for x in zip(*self.found))
        anchor, band = np.divmod(band, self.floor.shape[1])
        return pd.DataFrame({"anchor_id": self.ids[anchor], "band": band.astype(np.int32), "id": ids, "score": score.astype(np.int64)})


def _best(rows: DataFrame, anchors: DataFrame, width: int, tasks: int, k: int, same: bool) -> DataFrame:
    """``anchor_id``, ``band``, ``rank``, ``id`` and ``score`` of the k best rows in each band
    of each anchor (``id``, ``label``, ``v`` and arrays ``low`` and ``high``)."""
    spark = rows.sparkSession
    n_blocks = max(1, math.ceil(anchors.count() * width * 8 / BLOCK_BYTES))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        def dense(name: str, wide: int) -> np.ndarray:
            return _dense(np.concatenate(part[name].to_numpy()).astype(float), part[name].str.len().to_numpy(), wide)
        part = part.sort_values("id")
        bands = int(part["low"].str.len().max())
        low, high = dense("low", bands), dense("high", bands)
        low[np.arange(bands) >= part["low"].str.len().to_numpy()[:, None]] = np.inf
        walk = _Walk(part["id"].to_numpy(), part["label"].to_numpy(), dense("v", width), low, high, k, same)
        # The anchors are candidates too: what they find among themselves is a first lower limit.
        walk.meet(walk.ids, walk.labels, walk.matrix)
        walk.forget()
        return pd.DataFrame({"block": part["block"].iloc[:1], "walk": [pickle.dumps(walk)]})

    blocks = stored(anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
                    .groupBy("block").applyInPandas(pack, "block int, walk binary"), "anchor-blocks")
    found = []
    for number in range(n_blocks):
        block = blocks.where(F.col("block") == number).first()
        if block is None:
            continue
        sent = spark.sparkContext.broadcast(bytes(block["walk"]))

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            walk = pickle.loads(sent.value)
            for b in batches:
                v = b.column(2)
                walk.meet(b.column(0).to_numpy(), b.column(1).to_numpy(),
                          _dense(v.flatten().to_numpy().astype(float), np.diff(v.offsets.to_numpy()), width))
            yield pa.RecordBatch.from_pandas(walk.results(), preserve_index=False)

        found.append(stored(rows.select("id", "label", "v").coalesce(tasks)
                            .mapInArrow(scan, "anchor_id long, band int, id long, score long"), "anchor-matches"))
        sent.destroy()
    if not found:
        return spark.createDataFrame([], "anchor_id long, band int, id long, score long, rank int")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, key: str = "vec_id", vector: str = "vector", label: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best
    ``negatives`` rows of other labels that score ``least`` to ``most`` percent of the positive.

    ``anchor`` is a condition on ``rows``; the score is the inner product of the array<long>
    vectors, exact up to 2^53. Ties go to the smaller id, ranks count from 1. Columns:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label, vector or component take no part; a shorter vector counts as
    ending in zeros. No row of an anchor's own id is its match. Each of several rows with one
    id is a candidate, but an id is only one anchor, with its smallest label and vector.
    Anchors without a positive, or whose positives score below zero, have no rows. Other
    columns are ignored.
    """
    usable = rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("__label"), F.col(vector).cast("array<long>").alias("v"),
                         anchor.alias("anchor")).where("id is not null and __label is not null and v is not null and not exists(v, x -> x is null)")
    # Four passes read these rows.
    usable = stored(usable.select("id", F.xxhash64("__label").alias("label"), "v", "anchor"), "usable-vectors")
    n, width = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width, tasks = max(width, 1), max(rows.sparkSession.sparkContext.defaultParallelism, n // TASK_ROWS)
    anchors = stored(usable.where("anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"), "anchors")

    def double(x: float) -> Column:
        return F.lit(x).cast("double")
    every = anchors.withColumns({"low": F.array(double(-math.inf)), "high": F.array(double(math.inf))})
    matches = stored(_best(usable, every, width, tasks, positives, same=True).select(
        "anchor_id", (F.col("rank") - 1).alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    bands = matches.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("band", "positive_score"))).alias("found"))
    # Whole scores s with least * p <= 100 * s <= most * p.
    banded = anchors.join(bands, "id").select(
        "id", "label", "v", F.transform("found", lambda p: F.ceil(p["positive_score"] * least / 100).cast("double")).alias("low"),
        F.transform("found", lambda p: F.floor(p["positive_score"] * most / 100).cast("double")).alias("high"))
    near = _best(usable, banded, width, tasks, negatives, same=False)
    return near.join(matches, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
