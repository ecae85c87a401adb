import numpy as np
import pytest

from tests.oracle import assert_same
from tidewater.functions.distributions import t_two_sided_p
from tidewater.plans import countries as c


@pytest.mark.parametrize("name,sql", [
    ("country_seasonal_temps", c.COUNTRY_SEASONAL_TEMPS_SQL),
    ("country_winter_summer", c.COUNTRY_WINTER_SUMMER_SQL),
    ("country_panel", c.COUNTRY_PANEL_SQL),
])
def test_exact_country_jobs(spark, odd_dir, name, sql):
    assert_same(getattr(c, name)(spark, odd_dir), odd_dir, sql)


@pytest.fixture(scope="module")
def design(spark, sf01):
    rows = c.regression_rows(spark, sf01).toPandas()
    y = rows[c.RESPONSE].to_numpy()
    X = np.column_stack([np.ones(len(rows))] + [rows[p].to_numpy() for p in c.PREDICTORS])
    return rows, y, X


def test_drivers_ols_matches_lstsq(spark, sf01, design):
    rows, y, X = design
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = c.height_drivers_ols(spark, sf01).toPandas().set_index("term")
    assert list(got.index) == ["const"] + c.PREDICTORS
    np.testing.assert_allclose(got["coef"].to_numpy(), b, rtol=1e-6, atol=1e-9)
    resid = y - X @ b
    n, k = X.shape
    s2 = resid @ resid / (n - k)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * s2)
    np.testing.assert_allclose(got["std_err"].to_numpy(), se, rtol=1e-5)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert abs(got["r_squared"].iloc[0] - r2) < 1e-9
    assert got["n"].iloc[0] == n
    # p-values against the t statistic
    for t, p in zip(got["t"], got["p_value"]):
        assert abs(t_two_sided_p(t, n - k) - p) < 1e-12


def test_elimination_keeps_only_significant(spark, sf01):
    got = c.height_backward_elimination(spark, sf01).toPandas()
    assert (got["p_value"] <= 0.05).all()
    assert got["step"].nunique() == 1


def test_vif_is_uncentred(spark, sf01, design):
    rows, y, X = design
    got = c.indicator_vif(spark, sf01).toPandas().set_index("variable")["vif"]
    Z = X[:, 1:]
    for j, p in enumerate(c.PREDICTORS):
        others = np.delete(Z, j, axis=1)
        b, *_ = np.linalg.lstsq(others, Z[:, j], rcond=None)
        r = Z[:, j] - others @ b
        r2 = 1 - r @ r / (Z[:, j] @ Z[:, j])
        assert abs(got[p] - 1 / (1 - r2)) / got[p] < 1e-6


def test_pca_ratios(spark, sf01, design):
    rows, y, X = design
    got = c.indicator_pca(spark, sf01).toPandas()
    vals = np.linalg.eigvalsh(np.cov(X[:, 1:].T))[::-1]
    np.testing.assert_allclose(got["explained_variance_ratio"].to_numpy(), vals / vals.sum(), rtol=1e-6, atol=1e-12)
    assert abs(got["explained_variance_ratio"].sum() - 1) < 1e-12


def test_penalised_optimality(spark, sf01, design):
    rows, y, X = design
    got = c.height_penalised_fits(spark, sf01).toPandas()
    Z = X[:, 1:]
    n = len(y)
    ridge = got[got.model == "ridge"].set_index("term")["coef"]
    Zc, yc = Z - Z.mean(0), y - y.mean()
    b = np.linalg.solve(Zc.T @ Zc + 1.0 * np.eye(Z.shape[1]), Zc.T @ yc)
    np.testing.assert_allclose(ridge[c.PREDICTORS].to_numpy(), b, rtol=1e-6, atol=1e-9)
    lasso = got[got.model == "lasso"].set_index("term")["coef"]
    bl = lasso[c.PREDICTORS].to_numpy()
    grad = Zc.T @ (yc - Zc @ bl) / n
    for g, bj in zip(grad, bl):
        if bj != 0:
            assert abs(g - 0.1 * np.sign(bj)) < 1e-6
        else:
            assert abs(g) <= 0.1 + 1e-6


def test_qq_points_sorted(spark, sf01):
    got = c.height_qq_points(spark, sf01).toPandas().sort_values("i")
    assert list(got["i"]) == list(range(1, len(got) + 1))
    assert got["sample"].is_monotonic_increasing
    assert got["theoretical"].is_monotonic_increasing


def test_trend_band_contains_fit(spark, sf01):
    got = c.height_trend_band(spark, sf01).toPandas()
    assert len(got) == 20 * len(c.PREDICTORS)
    assert (got["lower"] <= got["fitted"]).all() and (got["fitted"] <= got["upper"]).all()


def test_boosted_importance_laws(spark, sf01):
    got = c.height_boosted_importance(spark, sf01).toPandas()
    assert abs(got.importance.sum() - 1) < 1e-9 and got.importance.between(0, 1).all()
    assert (got.r_squared <= 1).all() and (got.mse >= 0).all()
