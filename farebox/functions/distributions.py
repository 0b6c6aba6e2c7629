"""Student t tail probabilities, vectorised with NumPy (no SciPy needed).

The two-sided p-value of a t statistic with ``df`` degrees of freedom is the
regularised incomplete beta function I_x(df/2, 1/2) at x = df / (df + t^2).
It is evaluated with the modified Lentz continued fraction, the standard
method for this function.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _betacf(a: float, b: float, x: float, iters: int = 300, eps: float = 1e-15) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not math.isfinite(df) or df <= 0 or (isinstance(t, float) and math.isnan(t)):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def corr_p_value(r: float, n: float) -> float:
    """Two-sided p-value of a correlation r over n rows (t test with n - 2 df); 0 when |r| = 1."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)) or n < 3:
        return float("nan")
    if abs(r) >= 1.0:
        return 0.0
    df = n - 2.0
    return t_two_sided_p(r * math.sqrt(df / (1.0 - r * r)), df)


@F.pandas_udf(T.DoubleType())
def _corr_p_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    out = [corr_p_value(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b)) for a, b in zip(r, n)]
    return pd.Series(np.array(out, dtype="float64"))


def corr_p(r: Column, n: Column) -> Column:
    """Column of two-sided p-values of correlations, NULL where undefined.

    Applied to small tables (one row per feature pair) as an Arrow-batched UDF.
    """
    p = _corr_p_udf(r.cast("double"), n.cast("double"))
    return F.when(r.isNull() | (n < 3), F.lit(None).cast("double")).otherwise(F.nanvl(p, F.lit(None).cast("double")))
