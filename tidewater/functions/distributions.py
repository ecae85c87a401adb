"""Tail probabilities and quantiles of the t, F and normal distributions.

These are applied to final aggregates (a t statistic, an F ratio) and never to raw
rows, so scalar Python is the right tool; the ``*_col`` variants wrap them as
Arrow-batched pandas UDFs for use inside a query plan.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t) or math.isnan(df):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    half = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - half if t > 0 else half


def t_ppf(q: float, df: float) -> float:
    """Quantile of Student's t, by bisection on the CDF (monotone, so it always converges)."""
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > q:
        lo *= 2
    while t_cdf(hi, df) < q:
        hi *= 2
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float | None, d1: float | None, d2: float | None) -> float | None:
    """Upper tail P(F > f) of the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def norm_ppf(p: float) -> float:
    return NormalDist().inv_cdf(p)


def _pmap(fn, *series: pd.Series) -> pd.Series:
    vals = [fn(*[None if pd.isna(v) else float(v) for v in row]) for row in zip(*series)]
    return pd.Series(vals, dtype="float64")


@F.pandas_udf(DoubleType())
def t_two_sided_p_col(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided t p-values as a column expression."""
    return _pmap(t_two_sided_p, t, df)


@F.pandas_udf(DoubleType())
def f_sf_col(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """F upper-tail probabilities as a column expression."""
    return _pmap(f_sf, f, d1, d2)


@F.pandas_udf(DoubleType())
def norm_ppf_col(p: pd.Series) -> pd.Series:
    """Standard normal quantiles as a column expression."""
    return _pmap(lambda x: None if x is None or not 0 < x < 1 else norm_ppf(x), p)


@F.pandas_udf(DoubleType())
def t_ppf_col(q: pd.Series, df: pd.Series) -> pd.Series:
    """Student t quantiles as a column expression."""
    return _pmap(lambda a, b: None if a is None or b is None or b <= 0 else t_ppf(a, b), q, df)
