"""Trees grown together against trees grown one by one, and against a plain recursive tree."""

import random

import numpy as np
import pytest

from tidewater.operators import trees as T
from tidewater.operators.trees import NO_FOLD, Bagged, Boosted, boost, score_bagged

FEATURES, K = ["a", "b", "c"], 3


@pytest.fixture(scope="module")
def rows():
    r = random.Random(8)
    out = []
    for i in range(400):
        a, b, c = r.randint(0, 9), round(r.random(), 2), r.choice([0, 1])
        y = int((a > 4) ^ (b > 0.5)) if r.random() < 0.9 else r.choice([0, 1])
        out.append((i, a, b, c, y, i % K))
    return out


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "id int, a int, b double, c int, y int, fold int").cache()


def recursive(x, y, depth, least):
    """A Gini tree as a function from a row to its probability; the first of equal splits wins."""
    value, best = y.mean(), None
    if depth and 0 < value < 1:
        for f in range(x.shape[1]):
            for cut in np.unique(x[:, f])[:-1]:
                left = x[:, f] <= cut
                if min(left.sum(), (~left).sum()) >= least:
                    gain = sum(y[s].sum() ** 2 / s.sum() for s in (left, ~left)) - y.sum() ** 2 / len(y)
                    if gain > 1e-9 and (best is None or round(gain, 9) > best[0]):
                        best = round(gain, 9), f, cut
    if best is None:
        return lambda row: value
    _, f, cut = best
    left = x[:, f] <= cut
    low, high = (recursive(x[s], y[s], depth - 1, least) for s in (left, ~left))
    return lambda row: low(row) if row[f] <= cut else high(row)


@pytest.mark.parametrize("block_rows", [1 << 16, 90])
def test_trees_equal_a_recursive_one(table, rows, monkeypatch, block_rows):
    monkeypatch.setattr(T, "BLOCK_ROWS", block_rows)
    m = np.array(rows, float)
    x, y, fold = m[:, 1:4], m[:, 4], m[:, 5]
    candidates = [Bagged(1, depth, least, 0.0) for depth in (1, 3, 30) for least in (1, 7)]
    got = score_bagged(table, FEATURES, candidates, "y", "fold", "id", K)
    for c, scores in zip(candidates, got):
        hits, auc = [], []
        for f in range(K):
            tree = recursive(x[fold != f], y[fold != f], c.depth, c.least)
            p, t = np.array([tree(row) for row in x[fold == f]]), y[fold == f]
            hits.append(((p >= 0.5) == t).mean())
            gap = p[t == 1][:, None] - p[t == 0]
            auc.append(((gap > 1e-12) + (abs(gap) <= 1e-12) / 2).mean())
        assert scores["accuracy"] == pytest.approx(np.mean(hits))
        assert scores["roc_auc"] == pytest.approx(np.mean(auc))


def test_nested_forests_equal_forests_of_their_own(table, monkeypatch):
    nested = [Bagged(n, depth, 2, 0.7) for n in (5, 20) for depth in (2, 5)]
    together = score_bagged(table, FEATURES, nested, "y", "fold", "id", K)
    alone = [score_bagged(table, FEATURES, [c], "y", "fold", "id", K)[0] for c in nested]
    assert [pytest.approx(s) for s in alone] == together
    assert together[3]["roc_auc"] > 0.8
    monkeypatch.setattr(T, "BLOCK_ROWS", 90)
    assert [pytest.approx(s) for s in score_bagged(table, FEATURES, nested, "y", "fold", "id", K)] == together


def test_boosting_learns_and_does_not_depend_on_blocks(table, monkeypatch):
    split = table.selectExpr("id", "a", "b", "c", "y", f"if(id % 10 = 9, {NO_FOLD}, fold) as fold")
    candidates = [Boosted(12, 3, 3, 0.3), Boosted(12, 1, 3, 0.3)]
    scores, tests, splits = boost(split, FEATURES, candidates, "y", "fold", "id", K)
    assert scores[0]["accuracy"] > 0.8 > 0.7 > scores[1]["accuracy"]  # one level cannot tell the two apart
    assert tests[0]["accuracy"] > 0.75
    assert splits[0].sum() <= 12 * 7 and splits[1].sum() <= 12 and splits[0][2] < splits[0][:2].min()
    monkeypatch.setattr(T, "BLOCK_ROWS", 150)
    monkeypatch.setattr(T, "ROUNDS_PER_CHECKPOINT", 5)
    again, tests_again, splits_again = boost(split, FEATURES, candidates, "y", "fold", "id", K)
    assert again == [pytest.approx(s) for s in scores] and (splits == splits_again).all()
    assert tests_again[0]["accuracy"] == tests[0]["accuracy"]


def test_features_with_few_combined_values_are_counted_once():
    r = np.random.default_rng(4)
    sizes = [2, 2, 3, 10, 200, 90]
    codes = np.stack([r.integers(0, n, 5000) for n in sizes]).astype(np.uint8)
    bins = T.Bins([np.arange(n - 1.0) for n in sizes])
    joint, spread = T._joined(codes, bins)
    assert len(joint) == 3  # the four small features are one
    counts = sum(np.bincount(group, minlength=len(spread)) for group in joint) @ spread
    assert (counts == np.concatenate([np.bincount(c, minlength=n) for c, n in zip(codes, sizes)])).all()


def test_a_small_table_is_one_block_however_it_is_dealt_out(spark, table, monkeypatch):
    def fit(parts):
        repartition = type(table).repartition
        with monkeypatch.context() as m:
            m.setattr(type(table), "repartition", lambda self, n, *columns: repartition(self, max(n, parts), *columns))
            before = spark.sparkContext.statusTracker().getJobIdsForGroup("boosted")
            spark.sparkContext.setJobGroup("boosted", "one model")
            model, counts = T.fit_boosted(table, FEATURES, Boosted(12, 3, 3, 0.3), "y", "fold", "id")
            jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosted")) - len(before)
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return model, counts, jobs
    (one, counts, jobs), (other, counts_again, _) = fit(1), fit(30)
    assert jobs < 12  # not one for each tree, let alone each level
    x = np.array([[a, b, c] for a in range(10) for b in (0.2, 0.7) for c in (0, 1)], float)
    assert other.probability(x) == pytest.approx(one.probability(x)) and (counts == counts_again).all()
    monkeypatch.setattr(T, "BLOCK_ROWS", 90)
    together, counts_again, _ = fit(1)
    assert together.probability(x) == pytest.approx(one.probability(x)) and (counts == counts_again).all()


@pytest.mark.parametrize("block_rows", [1 << 16, 90])
def test_a_forest_to_keep_is_a_table_of_its_trees(table, rows, monkeypatch, block_rows):
    monkeypatch.setattr(T, "BLOCK_ROWS", block_rows)
    m = np.array(rows, float)
    x, y = m[:, 1:4], m[:, 4]
    one = T.grow_forest(table, FEATURES, Bagged(1, 30, 2, 0.0), "y", "id").first()
    tree = recursive(x, y, 30, 2)
    for row in x:
        node = 0
        while one.feature[node] >= 0:
            node = one.left[node] + int(row[one.feature[node]] > one.threshold[node])
        assert one.probability[node] == pytest.approx(tree(row))
    assert one.n_samples[0] == len(rows)
    many = T.grow_forest(table, FEATURES, Bagged(20, 30, 1, 0.7), "y", "id").collect()
    assert sorted(r.tree for r in many) == list(range(20)) and len({tuple(r.threshold) for r in many}) > 1


@pytest.mark.parametrize("share", [0.0, 0.7])
def test_equal_rows_are_grown_from_as_one(share):
    rng = np.random.default_rng(5)
    n = 4000
    codes = rng.integers(0, 4, (3, n)).astype(np.uint8)
    label = (codes.sum(0) + rng.integers(0, 4, n) > 6).astype(float)
    bins, fold, key = T.Bins([np.arange(3.0)] * 3), rng.integers(0, K, n), rng.integers(0, 1 << 60, n).astype(np.uint64)
    block = T.Block(codes, label, fold, key, np.ones(n), *T._joined(codes, bins))
    cells = T.Cells.of_block(block, K)
    assert cells.codes.shape[1] == 4 ** 3
    drawn = cells.sums(block, T._draws(key, 2, share))
    for held in range(K):
        g = T.Growth(*(np.array([v]) for v in (held, 2, 6, share, 2)), 0.0, [np.arange(1)])
        sample = T.Sample(cells.codes, cells.joint, list(drawn.sum(2) - drawn[:, :, held]), np.zeros(4 ** 3, int))
        grown, by_row = T.Trees.roots(1), T._grow_alone(block, g, bins, 0)
        T._grow_tree(block, g, bins, grown, 0, 0, sample)
        assert all(np.array_equal(getattr(grown, a), getattr(by_row, a)) for a in ("feature", "cut", "left", "depth", "sums"))


def test_rows_that_trees_cannot_tell_apart_take_the_room_of_one(spark):
    table = spark.range(3000).selectExpr("id", "id % 5 AS a", "CAST(id % 3 AS DOUBLE) AS b", "id % 2 AS y", "CAST(id % 4 AS INT) AS fold")
    blocks, _, n_blocks = T.bin_rows(table, ["a", "b"], "y", "fold", "id", copies=1, alike=True)
    block, = blocks.collect()
    assert (n_blocks, len(block.label), block.weight.sum()) == (1, 5 * 3 * 4, 3000)
    blocks.unpersist()


def test_a_forest_read_back_scores_rows_and_features(spark, table, rows):
    trees = T.grow_forest(table, FEATURES, Bagged(6, 4, 2, 0.7), "y", "id").cache()
    forest = T.Forest(trees)

    def walk(tree, row):
        node = 0
        while tree.feature[node] >= 0:
            node = tree.left[node] + int(row[tree.feature[node]] > tree.threshold[node])
        return tree.probability[node]
    grown = trees.collect()
    got = {r.id: r.probability for r in forest.score(table, FEATURES).collect()}
    assert [got[row[0]] for row in rows] == pytest.approx([np.mean([walk(tree, row[1:4]) for tree in grown]) for row in rows])
    shares = forest.importances(len(FEATURES))
    assert shares.sum() == pytest.approx(1) and shares[2] < shares[:2].min()  # the label does not depend on c


def test_every_tree_counts_the_same_in_importances(spark):
    schema = "tree int, feature array<int>, threshold array<double>, left array<int>, probability array<double>, n_samples array<double>"
    stumps = [(0, [1, -1, -1], [0.5, None, None], [1, 1, 2], [0.5, 0.0, 1.0], [100.0, 50.0, 50.0]),
              (1, [0, -1, -1], [0.5, None, None], [1, 1, 2], [0.5, 0.4, 0.6], [10.0, 5.0, 5.0]),
              (2, [-1], [None], [0], [0.5], [10.0])]
    assert T.Forest(spark.createDataFrame(stumps, schema)).importances(3).tolist() == [0.5, 0.5, 0.0]
