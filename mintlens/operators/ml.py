"""Standardisation and principal components of the per-coin metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import is_finite

METRICS = ("return", "volatility", "max_drawdown")


def standardize_metrics(table: DataFrame, columns: Sequence[str] = METRICS,
                        key: str = "symbol", label: str = "label") -> DataFrame:
    """Z-score each column over rows where all columns are finite.

    ``z = (x - mean) / sd`` with the population deviation; a column with
    ``sd == 0`` gives 0 on every row.  The means and deviations are one
    aggregation whose six numbers are folded into the projection.
    """
    keep = table.where(F.lit(True) if not columns else
                       _all(is_finite(F.col(c)) for c in columns))
    stats = keep.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    zs = []
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if s is None:
            z = F.lit(None).cast("double")
        elif s == 0:
            z = F.lit(0.0)
        else:
            z = (F.col(c) - F.lit(m)) / F.lit(s)
        zs.append(z.alias(f"z_{c}"))
    return keep.select(key, label, *zs)


def _all(conds):
    out = None
    for c in conds:
        out = c if out is None else out & c
    return out


def pca_projection(standardized: DataFrame, k: int = 2,
                   columns: Sequence[str] = tuple(f"z_{c}" for c in METRICS),
                   key: str = "symbol", label: str = "label") -> DataFrame:
    """Project centred inputs onto their first ``k`` principal components.

    Components are the unit eigenvectors of the covariance with the largest
    eigenvalues, each signed so that its largest-magnitude loading is
    positive; ``explained{i}`` is eigenvalue i over the sum of all.  The
    covariance is one aggregation of column cross-products across the
    cluster (partial sums per partition); only the ``d x d`` matrix reaches
    the driver, where it is decomposed.  Empty input gives an empty result.
    """
    cols = list(columns)
    d = len(cols)
    sums = [F.avg(F.col(cols[i]) * F.col(cols[j])).alias(f"c{i}_{j}")
            for i in range(d) for j in range(i, d)]
    row = standardized.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    out = [F.col(key), F.col(label)]
    if not row["n"]:
        nulls = [F.lit(None).cast("double").alias(f"pc{i + 1}") for i in range(k)]
        nulls += [F.lit(None).cast("double").alias(f"explained{i + 1}") for i in range(k)]
        return standardized.select(*out, *nulls)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    total = float(values.sum())
    for i in range(k):
        v = vectors[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        proj = None
        for coef, c in zip(v, cols):
            term = F.lit(float(coef)) * F.col(c)
            proj = term if proj is None else proj + term
        out.append(proj.alias(f"pc{i + 1}"))
    for i in range(k):
        share = float(values[i]) / total if total else float("nan")
        out.append(F.lit(share).alias(f"explained{i + 1}"))
    return standardized.select(*out)
