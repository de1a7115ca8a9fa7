"""Distribution functions as Spark Columns.

The standard normal quantile and density run on every row (quantile-quantile
coordinates, Shapiro-Wilk weights), so they are plain Column expressions that
stay inside whole-stage code generation. Tail probabilities and quantiles of
t, F, chi-square and the studentized range are only needed once per group or
pair, so they are vectorised pandas UDFs over those aggregated rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cairn.functions import special as S
from cairn.session import ship_package


def _poly_col(coefs, x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def norm_ppf(p) -> Column:
    """Standard normal quantile of a probability column (AS 241)."""
    p = F.col(p) if isinstance(p, str) else p
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly_col(S.PPND16_A, r_c) / _poly_col(S.PPND16_B, r_c)
    r = F.sqrt(-F.log(F.when(q < 0, p).otherwise(F.lit(1.0) - p)))
    mid = _poly_col(S.PPND16_C, r - F.lit(1.6)) / _poly_col(S.PPND16_D, r - F.lit(1.6))
    far = _poly_col(S.PPND16_E, r - F.lit(5.0)) / _poly_col(S.PPND16_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, mid).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(tail))


def norm_pdf(z) -> Column:
    z = F.col(z) if isinstance(z, str) else z
    return F.exp(-z * z / 2.0) / F.lit(math.sqrt(2.0 * math.pi))


def _vectorize(fn, nargs):
    vec = np.vectorize(fn, otypes=[float])

    def run(*cols: pd.Series) -> pd.Series:
        arrays = [c.astype("float64").to_numpy(na_value=np.nan) for c in cols]
        if len(arrays[0]) == 0:
            return pd.Series([], dtype="float64")
        out = vec(*arrays)
        return pd.Series(np.where(np.isnan(out), None, out), dtype="object").astype("float64")

    run.__name__ = fn.__name__
    udf = F.pandas_udf(run, DoubleType())

    def apply(*cols):
        ship_package()
        return udf(*cols)

    return apply


_norm_sf = _vectorize(S.norm_sf, 1)
_t_sf = _vectorize(S.t_sf, 2)
_t_ppf = _vectorize(S.t_ppf, 2)
_chi2_sf = _vectorize(S.chi2_sf, 2)
_chi2_ppf = _vectorize(S.chi2_ppf, 2)
_f_sf = _vectorize(S.f_sf, 3)
_tukey_sf = _vectorize(S.ptukey_sf, 3)
_qtukey = _vectorize(S.qtukey, 3)
_shapiro_p = _vectorize(S.shapiro_p, 2)


def _c(x) -> Column:
    if isinstance(x, Column):
        return x.cast("double")
    if isinstance(x, str):
        return F.col(x).cast("double")
    return F.lit(float(x))


def norm_sf(z) -> Column:
    """P(Z > z) for a standard normal."""
    return _norm_sf(_c(z))


def t_sf(t, df) -> Column:
    return _t_sf(_c(t), _c(df))


def t_two_sided(t, df) -> Column:
    return F.least(F.lit(1.0), F.lit(2.0) * _t_sf(F.abs(_c(t)), _c(df)))


def t_ppf(p, df) -> Column:
    return _t_ppf(_c(p), _c(df))


def chi2_sf(x, df) -> Column:
    return _chi2_sf(_c(x), _c(df))


def chi2_ppf(p, df) -> Column:
    return _chi2_ppf(_c(p), _c(df))


def f_sf(f, df1, df2) -> Column:
    return _f_sf(_c(f), _c(df1), _c(df2))


def tukey_sf(q, k, df) -> Column:
    """Upper-tail probability of the studentized range for k means."""
    return _tukey_sf(_c(q), _c(k), _c(df))


def tukey_ppf(p, k, df) -> Column:
    return _qtukey(_c(p), _c(k), _c(df))


def shapiro_p(w, n) -> Column:
    return _shapiro_p(_c(w), _c(n))
