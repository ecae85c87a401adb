"""Hard negatives against a full scan."""

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives as module
from tidewater.llm.hard_negatives import hard_negatives


def brute(rows, is_anchor, positives=5, negatives=10):
    rows = [(i, v, label) for i, v, label in rows if None not in (i, v, label) and None not in v]
    width, out = max(len(v) for _, v, _ in rows), []
    m = np.array([v + [0] * (width - len(v)) for _, v, _ in rows])
    for a, (anchor, _, label) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(m[a] @ m[j]), rows[j][0], rows[j][2]) for j in range(len(rows)) if rows[j][0] != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [x for x in scored if x[2] != label and -30 * p <= -100 * x[0] <= -90 * p][:negatives]
            out += [(anchor, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


def test_equals_a_full_scan(spark, monkeypatch):
    r = np.random.default_rng(6)
    centres = r.integers(-30, 30, (4, 6))
    rows = [(i, [int(x) for x in centres[i % 4] + r.integers(-12, 12, 6)], int(r.integers(0, 3))) for i in range(500)]
    rows += [(500 + i, rows[8][1], i % 3) for i in range(60)]  # one very common vector
    rows += [(700, None, 1), (701, [1, None], 1), (None, [1] * 6, 1), (702, [1] * 6, None), (703, [9], 0), (704, [0] * 6, 2), (710, [], 1)]
    df = spark.createDataFrame([(*row, 1.0) for row in rows], "vec_id long, vector array<long>, label int, score double").repartition(5)
    want = brute(rows, lambda i: i % 10 == 0)
    assert len(want) > 1000
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == want
    monkeypatch.setattr(module, "BLOCK_BYTES", 1000)  # several blocks of anchors
    monkeypatch.setattr(module, "MEMBERS", 3)
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == want


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1, 2], 1), (1, [2, 2], 1), (2, [1, 1], 0)], "vec_id long, vector array<long>, label int")
    assert [tuple(x) for x in hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 6, 3)]
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(df, F.col("vec_id") == 2).count() == 0


def test_matches_of_one_cluster_leave_the_others_alone():
    r = np.random.default_rng(2)
    matrix = np.repeat([[100.0, 0.0], [-100.0, 0.0]], 64, axis=0) + r.integers(-5, 5, (128, 2))
    n, none = len(matrix), np.full((len(matrix), 1), np.inf)
    walk = module._Walk(np.arange(n), np.zeros(n, np.int64), matrix, np.ones((n, 1)), none, 3, True)
    walk.meet(np.arange(200, 210), np.zeros(10, np.int64), matrix[:10])
    assert len(walk.clusters) == len(walk.found) == 2
    assert sorted(len(band) for band, _, _ in walk.found) == [0, 64 * 3]
    assert len(walk.results()) == 64 * 3


def test_rows_are_derived_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(v):
        seen.add(1)
        return v
    df = spark.createDataFrame([(i, [i % 7, i % 5, 1], i % 3) for i in range(50)], "vec_id long, vector array<long>, label int")
    df = df.withColumn("vector", F.udf(counted, "array<long>").asNondeterministic()("vector"))
    assert hard_negatives(df, F.col("vec_id") % 10 == 0).count()
    assert seen.value == 50
