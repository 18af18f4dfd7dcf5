"""Scalers, imputation, quantile fences and the row-wise Fourier transform.

Fitting collects a handful of numbers per column (or per group) and applies
them as literals or through a join on the group keys; the data stays on the
executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from shotline.sources.workspace import cut_lineage


@dataclass
class ColumnStats:
    """Per-column constants of a fitted scaler (``by`` groups use a joined table instead)."""

    center: dict
    scale: dict


def _apply(df: DataFrame, cols, fn) -> DataFrame:
    return df.withColumns({c: fn(c) for c in cols})


# ------------------------------------------------------------- standard
def fit_standard(df: DataFrame, cols: list[str], by: list[str] | None = None):
    """Mean and population std of each column (per ``by`` group when given)."""
    aggs = [F.avg(c).alias(f"{c}__mean") for c in cols] + [F.stddev_pop(c).alias(f"{c}__std") for c in cols]
    if by:
        return df.groupBy(*by).agg(*aggs)
    r = df.agg(*aggs).first()
    return ColumnStats({c: r[f"{c}__mean"] for c in cols}, {c: r[f"{c}__std"] for c in cols})


def transform_standard(df: DataFrame, model, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """z-scores; a column with zero spread becomes 0."""
    if by:
        j = df.join(model, on=by, how="left")
        out = _apply(
            j,
            cols,
            lambda c: F.when(F.col(f"{c}__std") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__std")),
        )
        return out.drop(*[f"{c}__mean" for c in cols], *[f"{c}__std" for c in cols])

    def z(c):
        m, s = model.center[c], model.scale[c]
        if m is None:
            return F.lit(None).cast("double")
        if s == 0:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(m)) / F.lit(s)

    return _apply(df, cols, z)


def inverse_standard(df: DataFrame, model: ColumnStats, cols: list[str]) -> DataFrame:
    return _apply(df, cols, lambda c: F.col(c) * F.lit(model.scale[c]) + F.lit(model.center[c]))


def standardize(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    return transform_standard(df, fit_standard(df, cols, by), cols, by)


# --------------------------------------------------------------- min-max
def fit_minmax(df: DataFrame, cols: list[str]) -> ColumnStats:
    r = df.agg(*[F.min(c).alias(f"{c}__min") for c in cols], *[F.max(c).alias(f"{c}__max") for c in cols]).first()
    return ColumnStats({c: r[f"{c}__min"] for c in cols}, {c: r[f"{c}__max"] for c in cols})


def transform_minmax(df: DataFrame, model: ColumnStats, cols: list[str], lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Scale to [lo, hi] by the fitted min and max, without clipping new data; a constant becomes ``lo``."""

    def mm(c):
        mn, mx = model.center[c], model.scale[c]
        if mn is None:
            return F.lit(None).cast("double")
        if mx == mn:
            return F.when(F.col(c).isNotNull(), F.lit(float(lo)))
        return (F.col(c) - F.lit(mn)) / F.lit(mx - mn) * F.lit(hi - lo) + F.lit(float(lo))

    return _apply(df, cols, mm)


def minmax(df: DataFrame, cols: list[str], lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    return transform_minmax(df, fit_minmax(df, cols), cols, lo, hi)


# ----------------------------------------------------------- imputation
def impute_mean(df: DataFrame, cols: list[str], axis: str = "column") -> DataFrame:
    """Fill NULLs with the column mean (``axis='column'``) or with the mean of the row's other values."""
    if axis == "row":
        vals = F.array(*[F.col(c) for c in cols])
        present = F.array_compact(vals)
        row_mean = F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / F.size(present))
        return _apply(df, cols, lambda c: F.coalesce(F.col(c), row_mean))
    r = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return _apply(df, cols, lambda c: F.coalesce(F.col(c), F.lit(r[c]).cast("double")))


# ------------------------------------------------------ quantile bounds
def quantiles(df: DataFrame, cols: list[str], probs: list[float], exact: bool = True) -> dict:
    """Quantiles of each column's non-NULL values, linear interpolation (exact) or approximate."""
    arr = F.array(*[F.lit(p) for p in probs])
    agg = (lambda c: F.percentile(c, arr)) if exact else (lambda c: F.percentile_approx(c, arr, 10000))
    r = df.agg(*[agg(c).alias(c) for c in cols]).first()
    return {c: r[c] for c in cols}


def mask_tails(df: DataFrame, cols: list[str], lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """NULL out values strictly outside each column's [lo, hi] quantiles, keeping the row."""
    q = quantiles(df, cols, [lo, hi])

    def mask(c):
        if q[c] is None:
            return F.col(c)
        a, b = q[c]
        return F.when((F.col(c) >= F.lit(a)) & (F.col(c) <= F.lit(b)), F.col(c))

    return _apply(df, cols, mask)


def quantile_fence(df: DataFrame, cols: list[str], lo: float = 0.025, hi: float = 0.975, k: float = 1.5, by: list[str] | None = None) -> DataFrame:
    """Drop outlier rows column by column, each fence computed on the rows that survived the previous ones.

    For column ``c``: ``w = q_hi - q_lo``, keep ``q_lo - k*w <= c <= q_hi + k*w``;
    NULLs in ``c`` drop the row. Without ``by`` the input is materialised once
    and every step's bounds are literals, so the plan stays linear in the
    number of columns. With ``by`` each step joins its per-group bounds and
    the survivors are checkpointed before the next column.
    """
    if by:
        current = cut_lineage(df)
        for c in cols:
            bounds = current.groupBy(*by).agg(F.percentile(c, F.array(F.lit(lo), F.lit(hi))).alias("__q"))
            w = F.col("__q")[1] - F.col("__q")[0]
            kept = current.join(bounds, on=by, how="inner").where(
                F.col(c).between(F.col("__q")[0] - k * w, F.col("__q")[1] + k * w)
            ).drop("__q")
            current = cut_lineage(kept)
        return current
    base = cut_lineage(df)
    cond: Column = F.lit(True)
    for c in cols:
        current = base.where(cond)
        r = current.agg(F.percentile(c, F.array(F.lit(lo), F.lit(hi))).alias("q")).first()["q"]
        if r is None:
            return current.where(F.lit(False))
        qa, qb = r
        w = qb - qa
        cond = cond & F.col(c).between(qa - k * w, qb + k * w)
    return base.where(cond)


# --------------------------------------------------------- Fourier (rows)
def row_dft(df: DataFrame, cols: list[str], prefix_re: str = "re_", prefix_im: str = "im_") -> DataFrame:
    """Discrete Fourier transform across the columns of each row: X_k = sum_n x_n e^{-2 pi i k n / N}.

    Weights are constants; terms with a zero weight are left out, so exact
    zeros stay exact.
    """
    n = len(cols)
    out = {}
    for k in range(n):
        re_terms, im_terms = [], []
        for j, c in enumerate(cols):
            ang = 2 * math.pi * k * j / n
            cw, sw = round(math.cos(ang), 12), round(-math.sin(ang), 12)
            if cw != 0:
                re_terms.append(F.col(c) * F.lit(cw) if cw != 1 else F.col(c))
            if sw != 0:
                im_terms.append(F.col(c) * F.lit(sw) if sw != 1 else F.col(c))
        out[f"{prefix_re}{k}"] = sum(re_terms[1:], re_terms[0]) if re_terms else F.lit(0.0)
        out[f"{prefix_im}{k}"] = sum(im_terms[1:], im_terms[0]) if im_terms else F.lit(0.0)
    return df.withColumns(out)
