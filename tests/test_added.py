import numpy as np

from tests.oracle import duck
from tidewater.plans import countries, employees


def test_pair_bins_total(spark, sf01):
    got = employees.employee_pair_bins(spark, sf01).toPandas()
    n = duck(sf01, f"SELECT count(*) c FROM {employees._CLEAN}").c[0]
    per_pair = got.groupby(["x_col", "y_col"])["count"].sum()
    assert (per_pair == n).all() and len(per_pair) == 6


def test_collinear_pairs_symmetric_threshold(spark, sf01):
    got = countries.indicator_collinear_pairs(spark, sf01, 0.5).toPandas()
    assert (got.r.abs() >= 0.5).all()
    assert not ((got.a == got.b).any())


def test_significant_predictors_keep_constant(spark, sf01):
    got = countries.significant_height_predictors(spark, sf01).toPandas()
    assert "const" in set(got.term)
