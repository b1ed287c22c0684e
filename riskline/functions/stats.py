"""Tail probabilities of test statistics, as vectorised pandas UDFs.

They run on small aggregated tables (one row per batch and column), never on
fact rows. Pure Python (no SciPy): the normal tail from ``math.erfc``, the
chi-square tail from the regularised incomplete gamma function, and the
asymptotic Kolmogorov distribution from its alternating series.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def normal_two_sided(z: float | None) -> float | None:
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_p_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10_000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-15:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_q_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float | None, dof: float | None) -> float | None:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or math.isnan(x) or dof <= 0:
        return None
    if math.isinf(x):
        return 0.0
    if x <= 0:
        return 1.0
    a, half = dof / 2.0, x / 2.0
    if half < a + 1.0:
        return max(0.0, 1.0 - _gamma_p_series(a, half))
    return min(1.0, _gamma_q_fraction(a, half))


def kolmogorov_sf(lam: float | None) -> float | None:
    """P(K > lam) for the limiting Kolmogorov distribution."""
    if lam is None or math.isnan(lam):
        return None
    if lam <= 0:
        return 1.0
    if lam < 1.18:
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * lam * lam)) for k in range(1, 60))
        return max(0.0, min(1.0, 1.0 - math.sqrt(2 * math.pi) / lam * s))
    s = sum((-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam) for k in range(1, 101))
    return max(0.0, min(1.0, 2.0 * s))


def _opt(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


@pandas_udf(DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda v: normal_two_sided(_opt(v))).astype("float64")


@pandas_udf(DoubleType())
def chi2_sf_p(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(_opt(a), _opt(b)) for a, b in zip(x, dof)], dtype="float64")


@pandas_udf(DoubleType())
def kolmogorov_sf_p(lam: pd.Series) -> pd.Series:
    return lam.map(lambda v: kolmogorov_sf(_opt(v))).astype("float64")
