"""Many decision trees at once: cross-validated searches from few passes over the data.

Training rows are kept as blocks of binned features. One job per tree level gathers the
histograms of every open node of every tree, whichever candidate or fold the tree belongs
to, and picks the splits where the histograms are summed; only splits reach the driver.
A table of a single block has nothing to sum, so each task grows its share of the trees by
the same steps without stopping at every level.
The blocks are RDD elements because boosting changes a state per row and model hundreds of
times, in jobs too short to plan as queries.

Candidates that nest share their trees: cutting a deep tree at depth d gives the tree that
stops at d, and the first n trees of a forest are the forest of n trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.evaluation import metric_cols
from tidewater.operators.joins import materialize
from tidewater.operators.ranking import global_cumsum
from tidewater.session import shared_root

BLOCK_ROWS = 1 << 20      # about 50 MB
NODES_AT_ONCE = 1 << 10   # nodes of a tree whose histograms are made and summed together
JOINT_VALUES = 512        # features are counted together while they have no more combined values
ROUNDS_PER_CHECKPOINT = 25
PAIR = 1 << 26            # two sums of whole numbers below this fit into one exact number
NO_FOLD = -1              # a tree without held-out rows; as a row's fold: never trained on


@dataclass
class Bins:
    """Upper ends of each feature's bins (all but the last), and where its bins start."""

    edges: list[np.ndarray]

    def __post_init__(self):
        sizes = [len(e) + 1 for e in self.edges]
        self.start = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        self.total = int(sum(sizes))
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        self.last = np.zeros(self.total, bool)
        self.last[self.start + np.array(sizes) - 1] = True


@dataclass
class Block:
    """Training rows: bin codes (features x rows), label, fold, a hash of the row's key, and
    how many equal rows it stands for.

    ``joint`` has one code for each group of features with few combined values (groups x
    rows), so that a row is counted once per group; ``spread`` (joint codes x bins) turns
    such counts into those of every feature's bins.
    """

    codes: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray
    weight: np.ndarray
    joint: np.ndarray
    spread: np.ndarray
    copy: int = 0                      # which share of the trees this copy of the rows works on
    margin: np.ndarray | None = None   # boosting: the score so far, per model and row


@dataclass
class Trees:
    """Trees in flat arrays. Node t is the root of tree t; a right child follows the left one,
    and the nodes of one tree and level follow each other.

    Rows whose code is above ``cut`` go right. A leaf has ``feature`` -1 and leads to itself.
    ``sums`` holds the label sum (or gradient), the weight (or curvature) and the row count
    of each node.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    tree: np.ndarray
    depth: np.ndarray
    sums: np.ndarray

    @classmethod
    def roots(cls, n: int) -> Trees:
        return cls(np.full(n, -1), np.full(n, 255), np.arange(n), np.arange(n), np.zeros(n, int), np.zeros((n, 3)))

    def step(self, codes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """One level further down for each row."""
        n = codes.shape[1]
        return self.left[nodes] + (codes.ravel()[self.feature[nodes] * n + np.arange(n)] > self.cut[nodes])

    def reach(self, codes: np.ndarray, tree: int, depth: int) -> np.ndarray:
        """The node of each row after at most ``depth`` levels of a tree."""
        nodes = np.full(codes.shape[1], tree)
        for _ in range(min(depth, int(self.depth.max()))):
            nodes = self.step(codes, nodes)
        return nodes

    def shares(self) -> np.ndarray:
        """The share of label 1 in each node."""
        return self.sums[:, 0] / np.maximum(self.sums[:, 1], 1e-12)

    def cut_at(self, depth: int) -> np.ndarray:
        """For each node its ancestor, or itself, where a tree of at most ``depth`` levels ends."""
        above, up, inner = np.arange(len(self.left)), np.arange(len(self.left)), np.flatnonzero(self.feature >= 0)
        above[self.left[inner]] = above[self.left[inner] + 1] = inner
        for _ in range(depth, int(self.depth.max())):
            up = np.where(self.depth[up] > depth, above[up], up)
        return up

    def split(self, node: np.ndarray, feature: np.ndarray, cut: np.ndarray, sums: np.ndarray) -> None:
        """Give nodes their split and two children each; ``sums`` is (node, side, 3)."""
        first, n = len(self.feature), 2 * len(node)
        self.feature[node], self.cut[node], self.left[node] = feature, cut, first + 2 * np.arange(len(node))
        self.feature = np.concatenate([self.feature, np.full(n, -1)])
        self.cut = np.concatenate([self.cut, np.full(n, 255)])
        self.left = np.concatenate([self.left, first + np.arange(n)])
        self.tree = np.concatenate([self.tree, np.repeat(self.tree[node], 2)])
        self.depth = np.concatenate([self.depth, np.repeat(self.depth[node] + 1, 2)])
        self.sums = np.concatenate([self.sums, sums.reshape(-1, 3)])


@dataclass
class Growth:
    """What decides how each tree grows; one entry per tree."""

    fold: np.ndarray                 # rows of this fold are left out
    least: np.ndarray                # rows that a leaf must have
    depth: np.ndarray
    rate: np.ndarray                 # bagging: expected draws of a row (0: every row once); boosting: learning rate
    draw: np.ndarray                 # bagging: which draw; equal numbers see equal samples
    ridge: float
    of_copy: list[np.ndarray]        # the trees that each copy of the rows works on

    def only(self, tree: int) -> Growth:
        """The same for a single tree, which becomes number 0."""
        return replace(self, **{a: getattr(self, a)[tree:tree + 1] for a in ("fold", "least", "depth", "rate", "draw")}, of_copy=[np.arange(1)])


@dataclass
class Sample:
    """What one tree sees of a block: its rows, their figures, and the nodes they have reached."""

    codes: np.ndarray
    joint: np.ndarray
    figures: list[np.ndarray]
    nodes: np.ndarray


def _draws(key: np.ndarray, draw: int, rate: float) -> np.ndarray:
    """How often a tree draws each row: Poisson numbers that only key and draw decide."""
    if not rate:
        return np.ones(len(key))
    with np.errstate(over="ignore"):
        h = key + np.uint64((int(draw) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        chance = ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) / 2.0 ** 53
    ends = np.cumsum([math.exp(-rate) * rate ** k / math.factorial(k) for k in range(12)])
    return sum((chance >= end).astype(np.uint8) for end in ends).astype(float)


def _sample(b: Block, g: Growth, tree: int, column: int) -> Sample:
    """Bagging: the rows that the tree draws, with label sum and weight. Boosting: all rows,
    with gradient, curvature and count, which are 0 for those left out."""
    used = (b.fold != g.fold[tree]) & (b.fold != NO_FOLD)
    if b.margin is None:
        rows = np.flatnonzero(used)
        drawn = _draws(b.key[rows], g.draw[tree], g.rate[tree])
        drawn *= b.weight[rows]
        rows, drawn = rows[drawn > 0], drawn[drawn > 0]
        return Sample(b.codes[:, rows], b.joint[:, rows], [drawn * b.label[rows], drawn], np.full(len(rows), tree))
    p = 1 / (1 + np.exp(-b.margin[column]))
    return Sample(b.codes, b.joint, [used * (b.label - p), used * p * (1 - p), used.astype(float)], np.full(len(p), tree))


def _paired(ones: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Both as one figure, to be summed in a single pass, if their sums stay exact that way."""
    return [ones * PAIR + rows] if rows.sum() < PAIR else [ones, rows]


def _unpaired(sums: np.ndarray) -> np.ndarray:
    """The sums of both figures (2 x ...) from those of ``_paired`` ones (1 or 2 x ...)."""
    if len(sums) == 2:
        return sums
    ones = np.floor(sums / PAIR)
    return np.concatenate([ones, sums - ones * PAIR])


def _histograms(s: Sample, first: int, n: int, b: Block, bins: Bins) -> Iterator[tuple[int, np.ndarray]]:
    """(first node, figures x nodes x bins) for the n nodes from ``first`` on, some at a time."""
    at, order, size = s.nodes - first, slice(None), len(b.spread)
    if n > NODES_AT_ONCE or at.min(initial=0) < 0:
        order = np.flatnonzero(at >= 0)
        order = order[np.argsort(at[order], kind="stable")] if n > NODES_AT_ONCE else order
    bagged = len(s.figures) == 2
    at, figures = at[order], [f[order] for f in (_paired(*s.figures) if bagged else s.figures)]
    # Joint codes save passes over the rows, but cost a product per node: not for nodes of few rows.
    joint = min(n, NODES_AT_ONCE) * size * bins.total < 50 * len(s.codes) * max(len(at) * min(1, NODES_AT_ONCE / n), 1)
    groups, size = (s.joint[:, order], size) if joint else (s.codes[:, order] + bins.start[:, None], bins.total)
    for a in range(0, n, NODES_AT_ONCE):
        m = min(NODES_AT_ONCE, n - a)
        here = slice(*np.searchsorted(at, [a, a + m])) if n > NODES_AT_ONCE else slice(None)
        row, sums = (at[here] - a) * size, np.zeros((len(figures), m * size))
        for codes in groups:
            slot = row + codes[here]
            for total, figure in zip(sums, figures):
                total += np.bincount(slot, figure[here], m * size)
        sums = sums.reshape(-1, size)
        sums = (sums @ b.spread if joint else sums).reshape(len(figures), m, -1)
        yield first + a, _unpaired(sums) if bagged else sums


def _best_splits(nodes: np.ndarray, figures: np.ndarray, g: Growth, tree: int, bins: Bins) -> tuple:
    """For each node its total and, if it should split, feature, cut and the children's sums."""
    sums = np.stack(figures, -1).astype(float)
    three = [0, 1, -1]  # in bagging the weight is the row count
    run = sums.cumsum(1)
    before = np.concatenate([np.zeros((len(nodes), 1, len(figures))), run], 1)[:, bins.start]
    left = run - before[:, bins.feature]
    total = left[:, np.flatnonzero(bins.last)[:1]]
    right = total - left

    def score(s: np.ndarray) -> np.ndarray:
        return s[..., 0] ** 2 / np.maximum(s[..., 1] + g.ridge, 1e-12)
    least = g.least[tree]
    gain = np.where((left[..., -1] >= least) & (right[..., -1] >= least) & ~bins.last, score(left) + score(right) - score(total), -1)
    # Equal gains differ by rounding only; the first of them wins everywhere.
    best = np.round(gain, 9).argmax(1)
    some = np.flatnonzero(gain[np.arange(len(nodes)), best] > 1e-9)
    best = best[some]
    return (nodes, total[:, 0, three], nodes[some], bins.feature[best], best - bins.start[bins.feature[best]],
            np.stack([left[some, best], right[some, best]], 1)[..., three])


def _apply(grown: Trees, parts: list[tuple], level: int) -> bool:
    """Add the splits found at one level; false if there are none."""
    if not parts:
        return False
    nodes, totals, *found = (np.concatenate(x) for x in zip(*parts))
    if level == 0:
        grown.sums[nodes] = totals
    order = np.argsort(found[0])
    if len(order):
        grown.split(*(x[order] for x in found))
    return len(order) > 0


def _grow_tree(b: Block, g: Growth, bins: Bins, grown: Trees, tree: int, column: int, s: Sample | None = None) -> np.ndarray:
    """Grow one tree on a table of one block, or on a given sample of it; returns the leaf
    that each of the sample's rows reaches."""
    s, open_ = s or _sample(b, g, tree, column), np.array([tree])
    for level in range(int(g.depth[tree])):
        if not len(open_):
            break
        place = np.full(len(grown.feature), -1)
        place[open_] = np.arange(len(open_))
        found = [_best_splits(open_[at:at + sums.shape[1]], sums, g, tree, bins)
                 for at, sums in _histograms(replace(s, nodes=place[s.nodes]), 0, len(open_), b, bins)]
        first = len(grown.feature)
        if not _apply(grown, found, level):
            break
        s.nodes, (ones, weight, rows) = grown.step(s.codes, s.nodes), grown.sums[first:].T
        # Nodes of one label, or of too few rows, are done.
        open_ = first + np.flatnonzero((rows >= 2 * g.least[tree]) & ((b.margin is not None) | (ones > 0) & (ones < weight)))
    return s.nodes


def _grow_alone(b: Block, g: Growth, bins: Bins, tree: int, s: Sample | None = None) -> Trees:
    """One tree by itself, as number 0, for a table of one block or a given sample of it."""
    grown = Trees.roots(1)
    _grow_tree(b, g.only(tree), bins, grown, 0, 0, s)
    return grown


@dataclass
class Cells:
    """The different rows of features in a block: their codes, and which of them each row has.

    Sums over the rows of each cell, apart by fold, serve the trees of all folds.
    """

    codes: np.ndarray
    joint: np.ndarray
    of: np.ndarray
    folds: int

    @classmethod
    def of_block(cls, b: Block, folds: int) -> Cells:
        of = np.zeros(len(b.label), np.int64)
        for code in b.joint:
            first, of = np.unique(of * len(b.spread) + code, return_index=True, return_inverse=True)[1:]
        # Rows of further folds are only trained on.
        return cls(np.ascontiguousarray(b.codes[:, first]), np.ascontiguousarray(b.joint[:, first]), of * (folds + 1) + np.minimum(b.fold, folds), folds)

    def side_by_side(self, b: Block) -> tuple[Cells, Block]:
        """The same with the rows of each cell next to each other, which are summed faster.
        The block keeps no codes: its cells have them."""
        order = np.argsort(self.of, kind="stable")
        rows = {a: getattr(b, a)[order] for a in ("label", "fold", "key", "weight")}
        return replace(self, of=self.of[order]), replace(b, codes=b.codes[:, :0], joint=b.joint[:, :0], **rows)

    def sums(self, b: Block, rows: np.ndarray) -> np.ndarray:
        """Label sum and row count (2 x cells x folds) when each row counts ``rows`` times."""
        rows, place = np.where(b.fold == NO_FOLD, 0, rows), np.maximum(self.of, 0)
        size = self.codes.shape[1] * (self.folds + 1)
        return _unpaired(np.stack([np.bincount(place, x, size).reshape(-1, self.folds + 1) for x in _paired(rows * b.label, rows)]))

    def sample(self, ones: np.ndarray, rows: np.ndarray) -> Sample:
        """What a tree sees when each cell has that many rows, of which ``ones`` have label 1."""
        return Sample(self.codes, self.joint, [ones, rows], np.zeros(self.codes.shape[1], int))


def _grow_together(blocks: RDD, g: Growth, bins: Bins) -> Trees:
    """All trees over all blocks, one job per level."""
    grown = Trees.roots(len(g.fold))
    for level in range(int(g.depth.max())):
        sent = blocks.context.broadcast((grown, g, bins))

        def histograms(b: Block, sent=sent, level=level) -> Iterator[tuple]:
            grown, g, bins = sent.value
            deepest = np.flatnonzero(grown.depth == level)
            for column, tree in enumerate(g.of_copy[b.copy]):
                a, z = np.searchsorted(grown.tree[deepest], [tree, tree + 1])
                if a < z and level < g.depth[tree]:
                    s = _sample(b, g, tree, column)
                    for _ in range(level):
                        s.nodes = grown.step(s.codes, s.nodes)
                    for first, sums in _histograms(s, deepest[a], z - a, b, bins):
                        yield (int(tree), int(first)), sums if len(sums) == 3 else sums.astype(np.int32)

        def splits(found: tuple, sent=sent) -> tuple:
            (tree, first), sums = found
            return _best_splits(first + np.arange(sums.shape[1]), sums, sent.value[1], tree, sent.value[2])
        parts = blocks.flatMap(histograms).reduceByKey(lambda x, y: x + y).map(splits).collect()
        sent.destroy()
        if not _apply(grown, parts, level):
            break
    return grown


def _numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes, and for each code its place among them."""
    found = np.bincount(codes) > 0
    return np.flatnonzero(found), (np.cumsum(found) - 1)[codes]


def _joined(codes: np.ndarray, bins: Bins) -> tuple[np.ndarray, np.ndarray]:
    """Joint codes of groups of features with few combined values, and the bins they stand for."""
    groups = []
    for f in np.argsort([len(e) for e in bins.edges], kind="stable"):
        for group in groups:
            values, both = _numbered(group[0] * 256 + codes[f])
            if len(values) <= JOINT_VALUES:
                group[0] = both
                group[1].append(f)
                break
        else:
            groups.append([_numbered(codes[f])[1], [f]])
    joint, spread = [], []
    for code, members in groups:
        rows = np.unique(code, return_index=True)[1]
        meant = np.zeros((len(rows), bins.total))
        for f in members:
            meant[np.arange(len(rows)), bins.start[f] + codes[f, rows]] = 1
        joint.append(code + sum(map(len, spread)))
        spread.append(meant)
    return np.array(joint, np.int32), np.concatenate(spread)


def _coded(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """The rows with one byte per feature, the number of its bin, instead of the values ``x``."""
    def code(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                m = np.stack(part["x"].to_numpy()).astype(float)
                codes = np.stack([np.searchsorted(e, np.where(np.isnan(c), -np.inf, c)) for e, c in zip(edges, m.T)], 1).astype(np.uint8)
                yield part.drop(columns="x").assign(codes=[c.tobytes() for c in codes])[["codes", "label", "fold", "key"]]
    return rows.mapInPandas(code, "codes binary, label double, fold int, key long")


def bin_rows(data: DataFrame, features: list[str], label: str, fold: str, key: str, max_bins: int = 255, copies: int = 0,
             alike: bool = False) -> tuple[RDD, Bins, int]:
    """The rows as persisted blocks, the features' bins, and the number of different blocks.

    A small table has few blocks; each is copied, so that every core has trees to grow,
    or as often as ``copies`` says. With ``alike``, rows that no tree can tell apart are one
    row with a weight, whatever their keys.
    Null features count as the smallest value.
    """
    spark = data.sparkSession
    x = [F.col(f"`{f}`").cast("double") for f in features]
    shares = [i / max_bins for i in range(1, max_bins)]
    ends = data.agg(F.count(F.lit(1)), *[F.array(F.percentile_approx(c, shares, 10_000), F.array(F.min(c)), F.array(F.max(c))) for c in x]).first()
    n, edges = ends[0], []
    for found in ends[1:]:
        values = np.unique([v for part in found[:2] if part for v in part if v is not None])
        edges.append(values[values < (found[2][0] if found[2][0] is not None else -math.inf)])
    rows = data.select(F.array(*x).alias("x"), F.col(label).cast("double").alias("label"), F.col(fold).cast("int").alias("fold"),
                       F.xxhash64(key).alias("key"))
    rows = _coded(rows, edges)
    if alike:
        rows = materialize(rows.groupBy("codes", "label", "fold").agg(F.count(F.lit(1)).alias("weight")).withColumn("key", F.xxhash64("codes")))
        n = rows.select("key").distinct().count()
    else:
        rows = rows.withColumn("weight", F.lit(1).cast("long"))
    n_blocks = max(1, math.ceil(n / BLOCK_ROWS))

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for rows in parts:
            if len(rows):
                codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(len(rows), -1)
                found.append((codes, rows["label"].to_numpy(float), rows["fold"].to_numpy(np.int32), rows["key"].to_numpy(np.int64),
                              rows["weight"].to_numpy(float)))
        if found:
            whole = [np.concatenate(x) for x in zip(*found)]
            yield pd.DataFrame({"block": [TaskContext.get().partitionId()], "n": [len(whole[0])]}
                               | {name: [x.tobytes()] for name, x in zip(("codes", "label", "fold", "key", "weight"), whole)})
    packed = rows.repartition(n_blocks, "key").coalesce(n_blocks).sortWithinPartitions("key")
    copies = copies or max(1, spark.sparkContext.defaultParallelism // n_blocks)

    def unpack(row) -> list[tuple[int, Block]]:
        codes = np.ascontiguousarray(np.frombuffer(row.codes, np.uint8).reshape(row.n, -1).T)
        block = codes, np.frombuffer(row.label), np.frombuffer(row.fold, np.int32), np.frombuffer(row.key, np.uint64), np.frombuffer(row.weight), *_joined(codes, Bins(edges))
        return [(row.block * copies + copy, Block(*block, copy)) for copy in range(copies)]
    blocks = packed.mapInPandas(pack, "block int, n int, codes binary, label binary, fold binary, key binary, weight binary").rdd.flatMap(unpack)
    if copies > 1:
        blocks = blocks.partitionBy(copies * n_blocks, lambda number: number)
    return blocks.values().persist(StorageLevel.MEMORY_AND_DISK), Bins(edges), n_blocks


def _shared_out(n: int, blocks: RDD, n_blocks: int) -> list[np.ndarray]:
    """The trees of each copy of the rows."""
    copies = max(1, blocks.context.defaultParallelism // n_blocks)
    return [np.arange(c, n, copies) for c in range(copies)]


# ---------------------------------------------------------------- scores of all candidates

def grouped_metrics(scored: RDD, spark: SparkSession) -> dict[tuple[int, int], dict]:
    """Metrics and ranking AUC per (candidate, fold) of (candidate, fold, probabilities, rows
    of label 1, rows of label 0) tuples. Class 1 is predicted from a probability of one half on."""
    lists = spark.createDataFrame(scored, "candidate int, fold int, prob array<double>, pos array<long>, neg array<long>", verifySchema=False)
    rows = lists.select("candidate", "fold", F.inline(F.arrays_zip("prob", "pos", "neg")))
    per = materialize(rows.groupBy(F.struct("candidate", "fold", "prob").alias("k")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    p = F.col("k.prob") >= 0.5

    def count(what: str, condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(what))), F.lit(0)).cast("long")
    below = F.col("before_neg") + F.col("neg") * 0.5
    counts = global_cumsum(per, "k", ["neg"]).groupBy("k.candidate", "k.fold").agg(
        count("pos", p).alias("tp"), count("neg", p).alias("fp"), count("neg", ~p).alias("tn"), count("pos", ~p).alias("fn"),
        F.try_divide(F.sum(F.col("pos") * below) - F.sum("pos") * F.min("before_neg"), F.sum("pos") * F.sum("neg")).alias("roc_auc"))
    return {(r["candidate"], r["fold"]): r.asDict() for r in counts.select("*", *metric_cols()).collect()}


def _counted(candidate: int, fold: int, prob: np.ndarray, ones: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
    """Rows of one candidate and fold, counted per probability and label, in lists of some
    thousand probabilities. ``ones`` of the ``rows`` behind each entry have label 1."""
    values, place = np.unique(np.round(prob, 12), return_inverse=True)
    pos, neg = (np.bincount(place, x, len(values)).astype(int) for x in (ones, rows - ones))
    for a in range(0, len(values), 10_000):
        yield candidate, fold, *(x[a:a + 10_000].tolist() for x in (values, pos, neg))


# ---------------------------------------------------------------- forests and single trees

@dataclass(frozen=True)
class Bagged:
    """A forest of ``n_trees``, or a single tree on all rows (``share`` 0)."""

    n_trees: int
    depth: int
    least: int
    share: float


def score_bagged(data: DataFrame, features: list[str], candidates: list[Bagged], label: str, fold: str, key: str, k: int) -> list[dict[str, float]]:
    """Mean over k folds of roc_auc, f1, precision, recall and accuracy of each candidate.

    Candidates of one ``least`` and ``share`` are read off the same trees: the most trees and
    the greatest depth among them are grown once per fold.
    """
    spark = data.sparkSession
    # Only draws need to tell equal rows apart.
    blocks, bins, n_blocks = bin_rows(data, features, label, fold, key, alike=not any(c.share for c in candidates))
    families = {}
    for i, c in enumerate(candidates):
        families.setdefault((c.least, c.share), []).append(i)
    kinds = [(least, share, max(candidates[i].n_trees for i in members), max(candidates[i].depth for i in members), members)
             for (least, share), members in families.items()]
    trees = [(f, least, depth, share, t, number) for number, (least, share, n, depth, _) in enumerate(kinds) for f in range(k) for t in range(n)]
    f, least, depth, share, draw, number = (np.array(x) for x in zip(*trees))
    of_copy = _shared_out(len(trees), blocks, n_blocks)
    if n_blocks == 1:
        # Trees of one draw stay together, as they share its sums.
        order = np.where(share > 0, draw, np.arange(len(trees)))
        of_copy = [np.flatnonzero(order % len(of_copy) == copy) for copy in range(len(of_copy))]
    g = Growth(f, least, depth, share, draw, 0.0, of_copy)
    sent = spark.sparkContext.broadcast((None if n_blocks == 1 else _grow_together(blocks, g, bins), g, f, draw, number))

    def alone(b: Block) -> Iterator[tuple]:
        """Per candidate and fold, the summed leaf shares of each cell with held-out rows over
        the trees of this copy, which are grown here and not kept; and, once, those rows."""
        _, g, f, draw, number = sent.value
        mine = g.of_copy[b.copy]
        cells, b = Cells.of_block(b, k).side_by_side(b)
        ones, rows = cells.sums(b, b.weight)
        held = [np.flatnonzero(rows[:, fold_number]) for fold_number in range(k)]
        scores, last, like = {}, None, None
        for tree in mine[np.lexsort([x[mine] for x in (g.least, g.depth, f, draw, g.rate)])]:
            if last != (last := (g.rate[tree], draw[tree])):
                drawn = cells.sums(b, _draws(b.key, draw[tree], g.rate[tree]) * b.weight)
                whole = drawn.sum(2)
            # A tree whose nodes all have enough rows for the next ``least`` is the next tree too.
            if like != (like := (*last, f[tree], g.depth[tree])) or grown.sums[1:, 2].min(initial=math.inf) < g.least[tree]:
                grown = Trees.roots(1)
                s = cells.sample(*(whole - drawn[:, :, f[tree]]))
                leaves = _grow_tree(b, g.only(tree), bins, grown, 0, 0, s)[held[f[tree]]]
            for i in kinds[number[tree]][-1]:
                if draw[tree] < candidates[i].n_trees:
                    score = scores.setdefault((i, int(f[tree])), np.zeros(len(leaves)))
                    score += grown.shares()[grown.cut_at(candidates[i].depth)][leaves]
        for i in range(len(candidates)):
            for fold_number, here in enumerate(held):
                if len(here) and (b.copy == 0 or (i, fold_number) in scores):
                    known = (ones[here, fold_number], rows[here, fold_number]) if b.copy == 0 else None
                    yield (0, i, fold_number), (scores.pop((i, fold_number), 0.0), known)

    def together(b: Block) -> Iterator[tuple]:
        """The same for each held-out row, from trees grown over all blocks."""
        grown, g, f, draw, number = sent.value
        value, mine, deepest = grown.shares(), g.of_copy[b.copy], int(grown.depth.max())
        for fold_number in range(k):
            rows = np.flatnonzero(b.fold == fold_number)
            for n, (*_, members) in enumerate(kinds):
                own = mine[(f[mine] == fold_number) & (number[mine] == n)]
                score, codes = np.zeros((len(members), len(rows))), b.codes[:, rows]
                for tree in own:
                    nodes, level = np.full(len(rows), tree), 0
                    for m, i in sorted(enumerate(members), key=lambda x: candidates[x[1]].depth):
                        if draw[tree] < candidates[i].n_trees:
                            while level < min(candidates[i].depth, deepest):
                                nodes, level = grown.step(codes, nodes), level + 1
                            score[m] += value[nodes]
                for m, i in enumerate(members):
                    yield (int(b.key[0]), i, fold_number), (score[m], (b.label[rows] * b.weight[rows], b.weight[rows]))
    whole = blocks.flatMap(alone if n_blocks == 1 else together).reduceByKey(lambda x, y: (x[0] + y[0], x[1] or y[1]))
    scored = grouped_metrics(whole.flatMap(lambda x: _counted(x[0][1], x[0][2], x[1][0] / candidates[x[0][1]].n_trees, *x[1][1])), spark)
    blocks.unpersist()
    return _means(scored, len(candidates), k)


def grow_forest(data: DataFrame, features: list[str], shape: Bagged, label: str, key: str) -> DataFrame:
    """A forest of all rows, one row per tree with its nodes in arrays.

    Rows up to ``threshold`` of a feature go to ``left``, others to the node after it; leaves
    have feature -1. ``probability`` is that of label 1, ``n_samples`` the number of drawn rows.
    """
    blocks, bins, n_blocks = bin_rows(data.withColumn("__fold", F.lit(0)), features, label, "__fold", key)
    n = shape.n_trees
    g = Growth(np.full(n, NO_FOLD), np.full(n, shape.least), np.full(n, shape.depth), np.full(n, shape.share), np.arange(n), 0.0,
               _shared_out(n, blocks, n_blocks))
    schema = "tree int, feature array<int>, threshold array<double>, left array<int>, probability array<double>, n_samples array<double>"

    def row(tree: int, grown: Trees, own: np.ndarray) -> tuple:
        feature = grown.feature[own]
        ends = np.concatenate([*bins.edges, [math.nan]])
        starts = np.cumsum([0] + [len(e) for e in bins.edges])
        threshold = ends[np.where(feature >= 0, starts[feature] + grown.cut[own], len(ends) - 1)]
        return (int(tree), *(x.tolist() for x in (feature, threshold, np.searchsorted(own, grown.left[own]), grown.shares()[own], grown.sums[own, 1])))

    def alone(b: Block) -> Iterator[tuple]:
        cells, b = Cells.of_block(b, 0).side_by_side(b)
        for tree in g.of_copy[b.copy]:
            drawn = cells.sums(b, _draws(b.key, g.draw[tree], g.rate[tree]) * b.weight)[:, :, 0]
            grown = _grow_alone(b, g, bins, tree, cells.sample(*drawn))
            yield row(tree, grown, np.arange(len(grown.feature)))
    if n_blocks == 1:
        return data.sparkSession.createDataFrame(blocks.flatMap(alone), schema)
    grown = _grow_together(blocks, g, bins)
    return data.sparkSession.createDataFrame((row(tree, grown, np.flatnonzero(grown.tree == tree)) for tree in range(n)), schema)


class Forest:
    """A forest that ``grow_forest`` has made, read back to score rows of the same features."""

    def __init__(self, trees: DataFrame):
        rows = trees.orderBy("tree").collect()  # one row per tree
        self.roots = np.cumsum([0] + [len(r.feature) for r in rows])[:-1]
        self.feature, self.threshold, self.share, self.n = (np.concatenate([getattr(r, a) for r in rows])
                                                            for a in ("feature", "threshold", "probability", "n_samples"))
        self.left = np.concatenate([np.array(r.left) + root for r, root in zip(rows, self.roots)])

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Of each row of features (rows x features), how likely its label is 1."""
        flat, start, total = np.where(np.isnan(x), -np.inf, x).ravel(), np.arange(len(x)) * x.shape[1], np.zeros(len(x))
        for root in self.roots:
            nodes = np.full(len(x), root)
            while ((feature := self.feature[nodes]) >= 0).any():
                nodes = np.where(feature < 0, nodes, self.left[nodes] + (flat[start + feature] > self.threshold[nodes]))
            total += self.share[nodes]
        return total / len(self.roots)

    def score(self, rows: DataFrame, features: list[str], name: str = "probability") -> DataFrame:
        """The rows with the probability of label 1."""
        sent = rows.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def probability(x: pd.Series) -> pd.Series:
            return pd.Series(sent.value.probability(np.stack(x.to_numpy()).astype(float)) if len(x) else [], dtype=float)
        return rows.withColumn(name, probability(F.array(*[F.col(f"`{f}`").cast("double") for f in features])))

    def importances(self, n_features: int) -> np.ndarray:
        """Each feature's share of the decrease in Gini impurity, every tree counting the same."""
        inner, total = np.flatnonzero(self.feature >= 0), np.zeros(n_features)
        impurity = 2 * self.share * (1 - self.share) * self.n
        gain = impurity[inner] - impurity[self.left[inner]] - impurity[self.left[inner] + 1]
        for first, end in zip(*np.searchsorted(inner, [self.roots, [*self.roots[1:], len(self.feature)]])):
            own = np.bincount(self.feature[inner[first:end]], gain[first:end], n_features)
            total += own / (own.sum() or 1.0)
        return total / (total.sum() or 1.0)


def _means(scored: dict, n: int, k: int) -> list[dict[str, float]]:
    names = ("roc_auc", "f1", "precision", "recall", "accuracy")
    folds = [[scored[i, f] for f in range(k) if (i, f) in scored] for i in range(n)]
    return [{m: sum(r[m] or 0.0 for r in rows) / max(len(rows), 1) for m in names} for rows in folds]


# ---------------------------------------------------------------- boosting

@dataclass(frozen=True)
class Boosted:
    """Trees added one after the other, each fitted to the gradient of the log loss."""

    n_trees: int
    depth: int
    least: int
    rate: float


def boost(data: DataFrame, features: list[str], candidates: list[Boosted], label: str, fold: str, key: str, k: int,
          ridge: float = 1.0) -> tuple[list[dict[str, float]], list[dict], np.ndarray]:
    """All candidates on k folds and on all folds together, boosted side by side.

    Returns each candidate's mean metrics over the folds; its metrics on the rows of fold
    ``NO_FOLD``, which no model sees, when trained on all others; and how often that model
    splits on each feature (candidate x feature). Splits use first and second derivatives;
    all candidates need the same number of trees.
    """
    spark = data.sparkSession
    blocks, bins, n_blocks = bin_rows(data, features, label, fold, key)
    folds = [*range(k), k]  # no row is in fold k: that model trains on all of them
    models = [(i, f) for i in range(len(candidates)) for f in folds]
    of, held = np.array(models).T
    g = Growth(held, *(np.array([getattr(candidates[i], a) for i in of]) for a in ("least", "depth", "rate")), np.zeros(len(of), int),
               ridge, _shared_out(len(models), blocks, n_blocks))
    shared_root(spark)

    def start(b: Block) -> Block:
        return replace(b, margin=np.zeros((len(g.of_copy[b.copy]), len(b.label))))

    def values(grown: Trees) -> np.ndarray:
        return g.rate[grown.tree] * grown.sums[:, 0] / (grown.sums[:, 1] + ridge)

    def add(b: Block, grown: Trees) -> Block:
        value, depth = values(grown), int(g.depth.max())
        return replace(b, margin=b.margin + np.array([value[grown.reach(b.codes, m, depth)] for m in g.of_copy[b.copy]]).reshape(b.margin.shape))

    def count(used: np.ndarray, grown: Trees) -> None:
        whole = (grown.feature >= 0) & (held[grown.tree] == k)
        np.add.at(used, (of[grown.tree[whole]], grown.feature[whole]), 1)

    def alone(b: Block) -> tuple[Block, np.ndarray]:
        used = np.zeros((len(candidates), len(features)), int)
        for _ in range(candidates[0].n_trees):
            grown = Trees.roots(len(g.fold))
            leaves = [_grow_tree(b, g, bins, grown, m, column) for column, m in enumerate(g.of_copy[b.copy])]
            count(used, grown)
            value = values(grown)
            for margin, leaf in zip(b.margin, leaves):
                margin += value[leaf]
        return b, used

    state, old, used = blocks.map(start), [], np.zeros((len(candidates), len(features)), int)
    if n_blocks == 1:
        both = state.map(alone).persist(StorageLevel.MEMORY_AND_DISK)
        used, state = sum(both.values().collect()), both.keys()
        old.append(both)
    for number in range(1, 1 if n_blocks == 1 else candidates[0].n_trees + 1):
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        grown = _grow_together(state, g, bins)
        count(used, grown)
        old.append(state)
        state = state.map(lambda b, grown=grown: add(b, grown))
        if number % ROUNDS_PER_CHECKPOINT == 0:
            state = state.persist(StorageLevel.MEMORY_AND_DISK)
            state.checkpoint()
            state.count()
        for earlier in old[:-1]:
            earlier.unpersist()
        old = old[-1:]

    def counted(b: Block) -> Iterator[tuple]:
        for column, m in enumerate(g.of_copy[b.copy]):
            rows = b.fold == (held[m] if held[m] < k else NO_FOLD)
            yield from _counted(int(of[m]), int(held[m]), 1 / (1 + np.exp(-b.margin[column, rows])), b.label[rows], b.weight[rows])
    scored = grouped_metrics(state.flatMap(counted), spark)
    for rdd in (*old, state, blocks):
        rdd.unpersist()
    return _means(scored, len(candidates), k), [scored.get((i, k), {}) for i in range(len(candidates))], used


# ---------------------------------------------------------------- one boosted model, to keep

@dataclass
class Model:
    """Boosted trees that score new rows; ``rate`` is already in the leaves' values."""

    bins: Bins
    trees: list[tuple[Trees, np.ndarray]]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Of each row of features (rows x features), how likely its label is 1."""
        codes = np.stack([np.searchsorted(e, column) for e, column in zip(self.bins.edges, x.T)]).astype(np.uint8)
        total = sum((value[grown.reach(codes, 0, int(grown.depth.max()))] for grown, value in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-total))


def fit_boosted(data: DataFrame, features: list[str], shape: Boosted, label: str, fold: str, key: str,
                steps: int = 10_000, ridge: float = 1.0) -> tuple[Model, np.ndarray]:
    """A model of all rows outside fold 0, and how the rows of fold 0 score.

    The second result counts fold 0's rows per label (0, 1) and probability, cut into
    ``steps`` equal steps.
    """
    blocks, bins, n_blocks = bin_rows(data, features, label, fold, key, copies=1)
    g = Growth(*(np.array([v]) for v in (0, shape.least, shape.depth, shape.rate, 0)), ridge, [np.arange(1)])
    shared_root(data.sparkSession)

    def start(b: Block) -> Block:
        return replace(b, margin=np.zeros((1, len(b.label))))

    def values(grown: Trees) -> np.ndarray:
        return shape.rate * grown.sums[:, 0] / (grown.sums[:, 1] + ridge)

    def held_out(b: Block) -> np.ndarray:
        rows = b.fold == 0
        step = np.minimum(steps / (1 + np.exp(-b.margin[0, rows])), steps - 1).astype(int)
        return np.bincount(b.label[rows].astype(int) * steps + step, minlength=2 * steps).reshape(2, steps)

    def alone(b: Block) -> tuple[list, np.ndarray]:
        b, trees = start(b), []
        for _ in range(shape.n_trees):
            grown = Trees.roots(1)
            leaf = _grow_tree(b, g, bins, grown, 0, 0)
            trees.append((grown, values(grown)))
            b.margin[0] += trees[-1][1][leaf]
        return trees, held_out(b)

    if n_blocks == 1:
        trees, counts = next(iter(blocks.map(alone).collect()), ([], np.zeros((2, steps), int)))
        blocks.unpersist()
        return Model(bins, trees), counts
    state, trees, before = blocks.map(start), [], []
    for number in range(1, shape.n_trees + 1):
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        if number % ROUNDS_PER_CHECKPOINT == 0:
            state.checkpoint()
        grown = _grow_together(state, g, bins)
        for earlier in before:
            earlier.unpersist()
        value = values(grown)
        trees.append((grown, value))
        before, state = [state], state.map(lambda b, grown=grown, value=value: replace(b, margin=b.margin + value[grown.reach(b.codes, 0, shape.depth)]))
    counts = state.map(held_out).fold(np.zeros((2, steps), int), lambda x, y: x + y)
    for rdd in (*before, blocks):
        rdd.unpersist()
    return Model(bins, trees), counts
