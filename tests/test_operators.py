import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.functions.columns import date_age, date_from_parts, parse_amount
from tidewater.functions.nested import expand_struct, unnest, unnest_path
from tidewater.operators import cleaning, features, profiling
from tidewater.operators.inference import welch_ttest
from tidewater.operators.joins import attach_indicators, enrich_lookup, scalar_lookup
from tidewater.operators.sampling import sample_n, train_test_split, upsample_minority

# Small made-up rows with NULLs, ties, repeats and a constant column.
ROWS = [("a", 1.0, 10, "x", 5.0), ("a", 2.0, 10, "y", 5.0), ("b", None, 20, "x", 5.0),
        ("b", 4.0, None, None, 5.0), ("c", 4.0, 30, "x", 5.0), ("a", 1.0, 10, "x", 5.0),
        ("c", 100.0, 40, "y", 5.0), ("d", -3.0, 50, "z", 5.0)]
SCHEMA = "k string, v double, n int, s string, const double"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def pdf():
    return pd.DataFrame(ROWS, columns=["k", "v", "n", "s", "const"])


def test_dedupe_keeps_first_by_order(df):
    got = {r.k: r.v for r in cleaning.dedupe(df, ["k"], ["n", "v"]).collect()}
    assert got == {"a": 1.0, "b": 4.0, "c": 4.0, "d": -3.0}
    assert cleaning.dedupe(df).count() == 7


def test_duplicate_report(df):
    rep = cleaning.duplicate_report(df).collect()
    assert len(rep) == 1 and rep[0].copies == 2


def test_iqr_filter_matches_pandas(df, pdf):
    got = sorted(r.v for r in cleaning.iqr_filter(df, "v").collect())
    v = pdf.v.dropna()
    q1, q3 = v.quantile(0.25), v.quantile(0.75)
    want = sorted(x for x in v if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1))
    assert got == want


def test_cap_upper_fences(df, pdf):
    got = sorted(r.v for r in cleaning.cap_upper_fences(df.na.drop(subset=["v"]), ["v"]).collect())
    v = pdf.v.dropna()
    hi = v.quantile(0.75) + 1.5 * (v.quantile(0.75) - v.quantile(0.25))
    assert got == sorted(min(x, hi) for x in v)


def test_membership_flag(spark, df):
    other = spark.createDataFrame([("a",), ("a",), ("c",)], "k string")
    got = cleaning.membership_flag(df, other, ["k"])
    assert got.count() == df.count()
    assert {r.k: r.split_flag for r in got.collect()} == {"a": 0, "b": -1, "c": 0, "d": -1}


def test_value_counts(df, pdf):
    got = [(r.s, r["count"]) for r in profiling.value_counts(df, "s").collect()]
    want = list(pdf.s.value_counts().sort_index().sort_values(ascending=False, kind="stable").items())
    assert got == want
    shares = profiling.value_counts(df, "s", normalize=True, dropna=False).collect()
    assert abs(sum(r.share for r in shares) - 1) < 1e-12


def test_describe_numeric(df, pdf):
    got = {r.column: r for r in profiling.describe_numeric(df).collect()}
    for c in ["v", "n", "const"]:
        x = pdf[c].dropna().astype(float)
        assert got[c].n == len(x) and got[c].n_null == len(pdf) - len(x)
        assert math.isclose(got[c].mean, x.mean())
        assert math.isclose(got[c].q25, x.quantile(0.25)) and math.isclose(got[c].q75, x.quantile(0.75))
        assert math.isclose(got[c].std, x.std(ddof=1), abs_tol=1e-12)


def test_describe_all_top(df):
    got = {r.column: r for r in profiling.describe_all(df).collect()}
    assert got["s"].top == "x" and got["s"].freq == 4 and got["s"].unique == 3


def test_crosstab_zero_cells(df):
    got = profiling.crosstab(df, ["k"], "s").toPandas().set_index("k")
    assert got.loc["d", "x"] == 0 and got.loc["a", "x"] == 2


def test_collect_arrays_order(df):
    got = {r.k: r.v for r in profiling.collect_arrays(df, ["k"], ["v"], order_by="n").collect()}
    assert got["a"] in ([1.0, 2.0, 1.0], [1.0, 1.0, 2.0], [2.0, 1.0, 1.0])
    assert got["b"] == [4.0]


def test_corr_and_collinear(df, pdf):
    got = {(r.a, r.b): r.r for r in profiling.corr_matrix(df, ["v", "n", "const"]).collect()}
    both = pdf[["v", "n"]].dropna()
    assert math.isclose(got[("v", "n")], np.corrcoef(both.v, both.n)[0, 1])
    assert got[("v", "const")] is None
    pairs = profiling.collinear_pairs(df, ["v", "n"], 0.1).collect()
    assert len(pairs) == 1


def test_histogram_puts_max_in_last_bin(df, pdf):
    got = {r.bin: r["count"] for r in profiling.histogram(df, "v", 4).collect()}
    v = pdf.v.dropna()
    counts, _ = np.histogram(v, bins=4)
    assert [got.get(i, 0) for i in range(4)] == list(counts)


def test_density_integrates_to_one(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame([(float(x),) for x in rng.normal(size=500)], "x double")
    grid = list(np.linspace(-6, 6, 241))
    got = profiling.density(df, "x", grid).toPandas()
    assert abs(np.trapezoid(got.density, got.x) - 1) < 1e-3


def test_pair_bins_counts(df):
    got = profiling.pair_bins(df, ["v", "n"], 3).toPandas()
    assert got[got.x_col == "v"]["count"].sum() == 6


def test_integrity_report(df):
    r = profiling.integrity_report(df, {"neg": "v < 0", "missing_n": F.col("n").isNull()}).first()
    assert (r.n_rows, r.neg, r.missing_n) == (8, 1, 1)


def test_lookups(spark, df):
    dim = spark.createDataFrame([("a", "A2"), ("a", "A1"), ("b", "B")], "key string, name string")
    got = {(r.k, r.name) for r in scalar_lookup(df, dim, "k", "key", "name").collect()}
    assert ("a", "A1") in got and ("d", None) in got
    assert scalar_lookup(df, dim, "k", "key", "name").count() == df.count()
    lk = spark.createDataFrame([("a", "north")], "k string, region string")
    assert {r.region for r in enrich_lookup(df, lk, "k", "region", "Unknown").collect()} == {"north", "Unknown"}
    panel = attach_indicators(df.select("k").distinct(), "k", {"mean_v": (df, "v")})
    assert {r.k: r.mean_v for r in panel.collect()}["b"] == 4.0


def test_sampling(spark, df):
    assert sample_n(df, 3, ["k", "v", "n"], 7).count() == 3
    a = sample_n(df.repartition(3), 3, ["k", "v", "n"], 7).collect()
    b = sample_n(df.repartition(1), 3, ["k", "v", "n"], 7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    split = train_test_split(df, ["k", "v", "n", "s"], 0.25, 1).toPandas()
    assert (split.part == "test").sum() == 2
    up = upsample_minority(df, "s", ["k", "v", "n"], 5).toPandas()
    assert up.s.value_counts().nunique() == 1


def test_features(spark, df):
    train = df.where("k != 'd'")
    tr, te = features.one_hot(train, df, ["s"])
    assert "s_x" not in tr.columns and {"s_y"} <= set(te.columns)
    assert te.where("k = 'd'").first()["s_y"] == 0
    sc = features.standard_scale(df.na.drop(subset=["v"]), ["v", "const"]).toPandas()
    assert abs(sc.v.mean()) < 1e-12 and abs(sc.v.std(ddof=0) - 1) < 1e-12 and (sc.const == 0).all()
    mtr, mte = features.minmax_scale(train.na.drop(subset=["v"]), df.na.drop(subset=["v"]), ["v"])
    assert mtr.agg(F.min("v"), F.max("v")).first() == (0.0, 1.0)
    assert mte.where("k = 'd'").first().v < 0


def test_pca_scores(spark):
    rng = np.random.default_rng(0)
    X = rng.normal(size=(300, 3)) @ np.array([[3, 0, 0], [1, 1, 0], [0, 0, 0.1]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in X], "a double, b double, c double")
    scores, ratios = features.pca_scores(df, ["a", "b", "c"])
    s = scores.toPandas()
    assert abs(s.pc1.var() / (s.pc1.var() + s.pc2.var() + s.pc3.var()) - ratios[0]) < 1e-9
    assert abs(np.corrcoef(s.pc1, s.pc2)[0, 1]) < 1e-9


def test_welch(spark, df):
    r = welch_ttest(df, "v", "s", "x", "y").first()
    a, b = np.array([1.0, 4.0, 1.0]), np.array([2.0, 100.0])
    va, vb = a.var(ddof=1) / 3, b.var(ddof=1) / 2
    assert math.isclose(r.t, (a.mean() - b.mean()) / math.sqrt(va + vb))
    assert 0 <= r.p_value <= 1


def test_column_helpers(spark):
    # Made-up valuations and date parts, including an impossible date.
    d = spark.createDataFrame([("$12B", "2021", "02", "29"), ("$7B", "2024", "2", "29")],
                              "val string, y string, m string, d string")
    got = d.select(parse_amount("val").alias("a"), date_from_parts("y", "m", "d").alias("dt")).collect()
    assert [r.a for r in got] == [12, 7] and got[0].dt is None and str(got[1].dt) == "2024-02-29"
    import datetime as dtm
    assert d.select(date_age(date_from_parts("y", "m", "d"), dtm.date(2024, 3, 1))).collect()[1][0] == 1


def test_nested(spark):
    df = spark.createDataFrame(
        [("r1", [("a", [1.0, 23.2]), ("b", [])]), ("r2", []), ("r3", None)],
        "race string, participants array<struct<name:string, splits:array<double>>>")
    assert unnest(df, "participants").count() == 2
    assert unnest(df, "participants", keep_empty=True).count() == 4
    got = unnest_path(df, ["participants", "splits"], ["p", "s"]).where("s > 20").collect()
    assert len(got) == 1 and got[0].p.name == "a"
    flat = expand_struct(unnest(df, "participants", "p"), "p")
    assert {"name", "splits"} <= set(flat.columns)


def test_group_flag_pivot_argmax(spark, df):
    from tidewater.operators.profiling import arg_max_row, group_flag, pivot_values
    flags = {r.k: r.flag for r in group_flag(df, ["k"], F.when(F.col("s") == "y", F.col("v")), 1.5).collect()}
    assert flags == {"a": True, "b": None, "c": True, "d": None}
    wide = {r.k: (r.x, r.y) for r in pivot_values(df, ["k"], "s", "v", ["x", "y"]).collect()}
    assert wide["a"] == (1.0, 2.0) and wide["d"] == (None, None)
    best = arg_max_row(df, "n", ["k"]).first()
    assert best.n == 50 and best.k == "d"
