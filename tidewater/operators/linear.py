"""Linear models from one pass over the data.

Spark computes the cross-product (Gram) matrix of the response and predictors in a
single aggregate, combined map-side in every task; everything after that is p x p
algebra on a bounded matrix. One Gram pass serves OLS with its full summary,
backward elimination, nested-model F tests, variance inflation, principal
components and ridge or lasso fits, since each of those only needs sub-matrices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.distributions import f_sf, t_ppf, t_two_sided_p

CONST = "const"


@dataclass
class Gram:
    """Cross products of the columns ``names`` (a leading ``const`` column of ones is
    included when requested) with each other and with the response."""

    names: list[str]
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    sum_y: float
    n: int

    def sub(self, keep: list[str]) -> "Gram":
        idx = [self.names.index(k) for k in keep]
        return Gram(list(keep), self.xtx[np.ix_(idx, idx)], self.xty[idx], self.yty, self.sum_y, self.n)


def gram(df: DataFrame, y: str, xs: list[str], const: bool = True) -> Gram:
    """One aggregate over the rows of ``df`` (callers drop incomplete rows first)."""
    cols = ([F.lit(1.0)] if const else []) + [F.col(x).cast("double") for x in xs]
    names = ([CONST] if const else []) + list(xs)
    yc = F.col(y).cast("double")
    p = len(cols)
    exprs = [F.count(F.lit(1)).alias("n"), F.sum(yc * yc).alias("yy"), F.sum(yc).alias("sy")]
    for i in range(p):
        exprs.append(F.sum(cols[i] * yc).alias(f"xy{i}"))
        for j in range(i, p):
            exprs.append(F.sum(cols[i] * cols[j]).alias(f"xx{i}_{j}"))
    row = df.agg(*exprs).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"] or 0.0
    xty = np.array([row[f"xy{i}"] or 0.0 for i in range(p)])
    return Gram(names, xtx, xty, row["yy"] or 0.0, row["sy"] or 0.0, int(row["n"]))


@dataclass
class OlsFit:
    names: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    t: np.ndarray
    p_value: np.ndarray
    ci_low: np.ndarray
    ci_high: np.ndarray
    n: int
    df_resid: float
    df_model: float
    ssr: float
    r_squared: float
    adj_r_squared: float
    f_stat: float
    aic: float
    bic: float
    extra: dict = field(default_factory=dict)


def ols_from_gram(g: Gram, alpha: float = 0.05) -> OlsFit:
    """Ordinary least squares summary from cross products.

    R² is centred when the model holds the constant and uncentred otherwise; the
    log-likelihood is Gaussian with the ML variance SSR / n.
    """
    k = len(g.names)
    inv = np.linalg.pinv(g.xtx)
    coef = inv @ g.xty
    ssr = max(float(g.yty - 2 * coef @ g.xty + coef @ g.xtx @ coef), 0.0)
    n = g.n
    df_resid = float(n - k)
    has_const = CONST in g.names
    tss = g.yty - g.sum_y ** 2 / n if has_const else g.yty
    df_model = float(k - 1 if has_const else k)
    sigma2 = ssr / df_resid if df_resid > 0 else float("nan")
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    with np.errstate(divide="ignore", invalid="ignore"):
        t = coef / se
    p = np.array([t_two_sided_p(float(v), df_resid) if df_resid > 0 and np.isfinite(v) else float("nan")
                  for v in t])
    q = t_ppf(1 - alpha / 2, df_resid) if df_resid > 0 else float("nan")
    r2 = 1 - ssr / tss if tss > 0 else float("nan")
    adj = 1 - (1 - r2) * (n - (1 if has_const else 0)) / df_resid if df_resid > 0 else float("nan")
    ess = tss - ssr
    f_stat = (ess / df_model) / (ssr / df_resid) if df_model > 0 and df_resid > 0 and ssr > 0 else float("nan")
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1) if ssr > 0 else float("inf")
    return OlsFit(list(g.names), coef, se, t, p, coef - q * se, coef + q * se, n, df_resid, df_model,
                  ssr, r2, adj, f_stat, -2 * llf + 2 * k, -2 * llf + k * math.log(n))


def backward_elimination(g: Gram, alpha: float = 0.05, stop_at_const: bool = False) -> tuple[OlsFit, int]:
    """Drop the term with the largest p-value while it exceeds ``alpha``; the constant
    may be dropped like any other term (unless ``stop_at_const``, which stops once the
    constant has the largest p-value). Ties drop the earlier term. Returns the final
    fit and the number of terms dropped."""
    keep = list(g.names)
    steps = 0
    while True:
        fit = ols_from_gram(g.sub(keep))
        if len(keep) <= 1:
            return fit, steps
        pv = np.nan_to_num(fit.p_value, nan=np.inf)
        worst = int(np.argmax(pv))
        if not pv[worst] > alpha:
            return fit, steps
        if stop_at_const and keep[worst] == CONST:
            return fit, steps
        keep.pop(worst)
        steps += 1


def anova_nested(g: Gram, small: list[str], large: list[str]) -> dict:
    """F test of a small model against a larger one holding all its terms."""
    fs, fl = ols_from_gram(g.sub(small)), ols_from_gram(g.sub(large))
    df_diff = fs.df_resid - fl.df_resid
    ss_diff = fs.ssr - fl.ssr
    f = (ss_diff / df_diff) / (fl.ssr / fl.df_resid) if df_diff > 0 and fl.ssr > 0 else float("nan")
    return {"small": fs, "large": fl, "df_diff": df_diff, "ss_diff": ss_diff, "f": f,
            "p_value": f_sf(f, df_diff, fl.df_resid) if df_diff > 0 else float("nan"),
            "nested": set(small) <= set(large)}


def vif_uncentred(g: Gram) -> dict[str, float]:
    """VIF of each column regressed on the others without a constant: diag(G)·diag(G⁻¹)."""
    inv = np.linalg.pinv(g.xtx)
    return {nm: float(g.xtx[i, i] * inv[i, i]) for i, nm in enumerate(g.names)}


def centred_cross(g: Gram) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, float]:
    """Centred predictor cross products, centred X'y, means and centred y'y, from a
    Gram matrix that includes the constant."""
    i0 = g.names.index(CONST)
    idx = [i for i in range(len(g.names)) if i != i0]
    n = g.n
    sx = g.xtx[i0, idx]
    mean_x = sx / n
    mean_y = g.sum_y / n
    sxx = g.xtx[np.ix_(idx, idx)] - np.outer(sx, sx) / n
    sxy = g.xty[idx] - sx * mean_y
    syy = g.yty - g.sum_y ** 2 / n
    return sxx, sxy, mean_x, mean_y, syy


def pca_from_gram(g: Gram) -> tuple[np.ndarray, np.ndarray]:
    """Explained-variance ratios and unit loadings (largest absolute entry positive) of
    the centred, unscaled predictors, largest variance first."""
    sxx, _, _, _, _ = centred_cross(g)
    cov = sxx / (g.n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0, None), vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals / vals.sum(), vecs


def ridge_from_gram(g: Gram, alpha: float) -> tuple[float, np.ndarray, float]:
    """Ridge with an unpenalised intercept: minimise ||y - Xb||² + alpha·||b||²."""
    sxx, sxy, mx, my, syy = centred_cross(g)
    b = np.linalg.solve(sxx + alpha * np.eye(len(sxy)), sxy)
    ssr = syy - 2 * b @ sxy + b @ sxx @ b
    return float(my - mx @ b), b, float(1 - ssr / syy)


def lasso_from_gram(g: Gram, alpha: float, tol: float = 1e-12, max_iter: int = 100_000) -> tuple[float, np.ndarray, float]:
    """Lasso with an unpenalised intercept: minimise ||y - Xb||²/(2n) + alpha·||b||₁,
    by cyclic coordinate descent on the centred cross products."""
    sxx, sxy, mx, my, syy = centred_cross(g)
    n = g.n
    p = len(sxy)
    b = np.zeros(p)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            if sxx[j, j] <= 0:
                continue
            rho = sxy[j] - sxx[j] @ b + sxx[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - n * alpha, 0.0) / sxx[j, j]
            delta = max(delta, abs(new - b[j]) * math.sqrt(sxx[j, j]))
            b[j] = new
        if delta < tol * max(1.0, math.sqrt(syy)):
            break
    ssr = syy - 2 * b @ sxy + b @ sxx @ b
    return float(my - mx @ b), b, float(1 - ssr / syy)
