"""Distribution functions for regression inference.

Spark SQL has no Student's t or F distribution.  Tail probabilities call the
regularised incomplete beta function of Apache Commons Math, which ships with
Spark, through ``reflect``, so they are evaluated in the JVM.  The t quantile
is a column expression too (exact values for small degrees of freedom, an
expansion above).  Only the eigenvalues behind the condition number use an
Arrow-batched pandas UDF, over the one-row-per-model table, never over price
rows.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); null when any argument is null or out of range."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (x >= 0) & (x <= 1) & (a > 0) & (b > 0)
    call = F.reflect(
        F.lit(_BETA_CLASS), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    )
    return F.when(ok, call.cast("double"))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t statistic with ``df`` degrees of freedom."""
    dfd = df.cast("double")
    return regularized_beta(dfd / (dfd + t * t), dfd / 2.0, F.lit(0.5))


def f_upper_p(f: Column, df1: Column, df2: Column) -> Column:
    """Upper tail P(F > f) of the F(df1, df2) distribution."""
    d1 = df1.cast("double")
    d2 = df2.cast("double")
    return F.when(f.isNotNull() & (f >= 0), regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def _t_central_mass(t: float, nu: int) -> float:
    """P(|T| <= t) for integer degrees of freedom (finite series, A&S 26.7.3-4)."""
    theta = math.atan(t / math.sqrt(nu))
    s, c = math.sin(theta), math.cos(theta)
    if nu % 2 == 1:
        if nu == 1:
            return 2.0 * theta / math.pi
        term, total = c, c
        for k in range(3, nu - 1, 2):
            term *= c * c * (k - 1) / k
            total += term
        return 2.0 / math.pi * (theta + s * total)
    term, total = 1.0, 1.0
    for k in range(2, nu - 1, 2):
        term *= c * c * (k - 1) / k
        total += term
    return s * total


def t_quantile_value(p: float, nu: int) -> float:
    """Quantile of Student's t at probability ``p`` (> 0.5) by bisection."""
    target = 2.0 * p - 1.0
    lo, hi = 0.0, 1.0
    while _t_central_mass(hi, nu) < target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if _t_central_mass(mid, nu) < target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * hi:
            break
    return 0.5 * (lo + hi)


# Degrees of freedom up to which t quantiles are tabulated exactly; above it
# the Cornish-Fisher expansion in 1/df is accurate to far below 1e-10.
_EXACT_DF = 100


def _cornish_fisher(z: Column, df: Column) -> Column:
    """t quantile from the normal quantile ``z`` by the Cornish-Fisher expansion in 1/df."""
    g1 = (z ** 3 + z) / 4.0
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96.0
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384.0
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160.0
    v = df.cast("double")
    return z + g1 / v + g2 / v ** 2 + g3 / v ** 3 + g4 / v ** 4


def t_quantile(p: float, df: Column) -> Column:
    """Quantile of Student's t at probability ``p`` (> 0.5) for integer ``df``, in the JVM.

    Degrees of freedom up to 100 take exact values computed once on the
    driver by bisection on the finite series; larger ones use the expansion.
    """
    exact = F.create_map(*[x for n, q in enumerate(_exact_table(p), start=1) for x in (F.lit(n), F.lit(q))])
    z = F.lit(_normal_quantile(p))
    d = df.cast("long")
    return (
        F.when(d < 1, F.lit(None).cast("double"))
        .when(d <= _EXACT_DF, F.element_at(exact, d.cast("int")))
        .otherwise(_cornish_fisher(z, d))
    )


@functools.lru_cache(maxsize=8)
def _exact_table(p: float) -> tuple[float, ...]:
    return tuple(t_quantile_value(p, n) for n in range(1, _EXACT_DF + 1))


def _normal_quantile(p: float) -> float:
    """Standard normal quantile by bisection on the error function."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if 0.5 * math.erfc(-mid / math.sqrt(2.0)) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def t_975(df: Column) -> Column:
    """t_0.975(df): the two-sided 95% critical value, null when df < 1."""
    return t_quantile(0.975, df)


@F.pandas_udf(T.DoubleType())
def _condition_number(n, s1, s2, s3, s11, s12, s13, s22, s23, s33):
    rows = len(n)
    m = np.empty((rows, 4, 4))
    cols = [
        [n, s1, s2, s3],
        [s1, s11, s12, s13],
        [s2, s12, s22, s23],
        [s3, s13, s23, s33],
    ]
    for i in range(4):
        for j in range(4):
            m[:, i, j] = np.asarray(cols[i][j], dtype="float64")
    ok = np.isfinite(m).all(axis=(1, 2))
    out = np.full(rows, np.nan)
    if ok.any():
        ev = np.linalg.eigvalsh(m[ok])
        with np.errstate(divide="ignore", invalid="ignore"):
            out[ok] = np.sqrt(ev[:, -1] / ev[:, 0])
    return pd.Series(out).where(~np.isnan(out), None)


def condition_number(n, s1, s2, s3, s11, s12, s13, s22, s23, s33) -> Column:
    """sqrt(largest / smallest eigenvalue) of X'X for X = [1, x1, x2, x3].

    Arguments are the count, the sums of each regressor and the sums of their
    cross products.
    """
    args = [c.cast("double") for c in (n, s1, s2, s3, s11, s12, s13, s22, s23, s33)]
    return _condition_number(*args)
