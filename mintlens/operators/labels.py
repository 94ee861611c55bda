"""Performer thresholds, labels, decile flags and extremes across coins.

Thresholds are "nearest" quantiles: sort the non-NULL values ascending with NaN
above every number, and take the value at 0-based index
``round((n - 1) * q)`` with halves rounded up.

:func:`nearest_rank_values` computes this exactly without a global sort or an
unpartitioned window.  A quantile sketch (``percentile_approx``, rank error at
most ``n / accuracy``) brackets each target index with a band of about 2% of
the ranks, and two ranks more on each side; one pass counts the values below each
band, and only the distinct values inside a band are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import pos_inf

SKETCH_ACCURACY = 10_000
BAND_HALF_WIDTH = 0.01
BAND_RANKS = 2

TOP = "top_performer"
WORST = "worst_performer"
AVERAGE = "average"


def _rank_index(n: int, q: float) -> int:
    """``round((n - 1) * q)`` with halves rounded up."""
    return math.floor((n - 1) * q + 0.5)


def nearest_rank_values(values: DataFrame, column: str,
                        quantiles: Mapping[str, float]) -> DataFrame:
    """One row: per name in ``quantiles`` its nearest-rank value, and ``n``.

    ``n`` counts non-NULL values, NaN included.  Values are NULL when n is 0.
    The sketch and the counts below each band are a few numbers, fetched
    once and folded into the ranking query as literals.
    """
    v = F.col("v")
    vals = values.select(F.col(column).cast("double").alias("v")).where(v.isNotNull())
    # NaN ranks above +inf in Spark's order; the sketch sees it as +inf.
    sketch_v = F.when(F.isnan(v), pos_inf()).otherwise(v)
    names = list(quantiles)
    n = vals.count()
    half = BAND_HALF_WIDTH + BAND_RANKS / max(n, 1)
    probs = [p for q in quantiles.values() for p in (max(0.0, q - half), min(1.0, q + half))]
    edges = vals.agg(F.percentile_approx(sketch_v, probs, SKETCH_ACCURACY)).first()[0] or [0.0] * len(probs)
    lo, hi = (dict(zip(names, map(float, edges[i::2]))) for i in (0, 1))
    k = {nm: _rank_index(n, q) for nm, q in quantiles.items()}

    def in_band(nm: str) -> Column:
        upper = v <= F.lit(hi[nm])
        if hi[nm] == float("inf"):
            upper = upper | F.isnan(v)
        return (v >= F.lit(lo[nm])) & upper

    below = vals.agg(*[F.count_if(v < F.lit(lo[nm])).alias(nm) for nm in names]).first()
    band = (vals.select(v, F.explode(F.array_compact(F.array(
                *[F.when(in_band(nm), F.lit(nm)) for nm in names]))).alias("name"))
            .groupBy("name", "v").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("name").orderBy("v")
    ranked = band.select("name", "v", "cnt",
                         (F.sum("cnt").over(w) - F.col("cnt")).alias("before"))
    start = F.lit(None).cast("long")
    target = F.lit(None).cast("long")
    for nm in names:
        start = F.when(F.col("name") == nm, F.lit(int(below[nm]))).otherwise(start)
        target = F.when(F.col("name") == nm, F.lit(k[nm])).otherwise(target)
    first = start + F.col("before")
    picked = ranked.where((first <= target) & (target < first + F.col("cnt")))
    return picked.agg(
        *[F.max(F.when(F.col("name") == nm, v)).alias(nm) for nm in names],
    ).select(*names, F.lit(n).cast("long").alias("n"))


def return_thresholds(metrics: DataFrame, top_pct: float = 0.1,
                      column: str = "return") -> DataFrame:
    """Upper (``1 - top_pct``) and lower (``top_pct``) nearest-rank returns."""
    return nearest_rank_values(metrics, column, {"upper": 1.0 - top_pct, "lower": top_pct})


def _with_thresholds(metrics: DataFrame, top_pct: float, column: str) -> tuple[Column, Column]:
    t = return_thresholds(metrics, top_pct, column).first()
    return F.lit(t["upper"]).cast("double"), F.lit(t["lower"]).cast("double")


def label_performers(metrics: DataFrame, top_pct: float = 0.1,
                     column: str = "return") -> DataFrame:
    """Label each row top, worst or average performer, sorted by return.

    Both tests are inclusive and top is tested first; NULL is average, and NaN
    is above every number (so it is top).
    """
    upper, lower = _with_thresholds(metrics, top_pct, column)
    r = F.col(column)
    label = (F.when(r >= upper, F.lit(TOP)).when(r <= lower, F.lit(WORST))
             .otherwise(F.lit(AVERAGE)))
    return metrics.withColumn("label", label)


def decile_flags(metrics: DataFrame, top_pct: float = 0.1,
                 column: str = "return") -> DataFrame:
    """Independent 0/1 flags for the top and bottom ``top_pct`` by return."""
    upper, lower = _with_thresholds(metrics, top_pct, column)
    r = F.col(column)
    return metrics.select(
        *metrics.columns,
        F.coalesce((r >= upper).cast("tinyint"), F.lit(0).cast("tinyint")).alias("top_10_performer"),
        F.coalesce((r <= lower).cast("tinyint"), F.lit(0).cast("tinyint")).alias("bottom_10_performer"),
    )


def extreme_returns(metrics: DataFrame, k: int = 10, column: str = "return",
                    key: str = "symbol") -> DataFrame:
    """The ``k`` best and ``k`` worst rows by return, ties by key ascending.

    NULL and NaN returns are left out; ``rank`` is 1-based per direction.
    """
    r = F.col(column)
    valid = metrics.where(r.isNotNull() & ~F.isnan(r)).select(key, column)
    parts = []
    for direction, order in (("best", r.desc()), ("worst", r.asc())):
        top = valid.orderBy(order, F.col(key).asc()).limit(k)
        w = Window.orderBy(order, F.col(key).asc())
        parts.append(top.select(F.lit(direction).alias("direction"),
                                F.row_number().over(w).alias("rank"), key, column))
    return parts[0].unionByName(parts[1])
