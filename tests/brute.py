"""Brute-force single-machine versions of the series rules, for tests only.

Each series is sorted in Python and evaluated with NumPy, one series at a
time, exactly as the rules are stated; the Spark jobs must agree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq

EPS = 1e-9


def load_history(path: str) -> dict[tuple[str, str], list[tuple]]:
    """Series key -> distinct rows sorted by the series order.

    Rows are (timestamp, price, market_cap, volume, fetched_at) with None for
    NULL and float('nan') for NaN.
    """
    t = pq.read_table(path).to_pylist()
    seen = set()
    series: dict[tuple[str, str], list[tuple]] = {}
    for r in t:
        row = (r["timestamp"], r["price"], r["market_cap"], r["volume"], r["fetched_at"])
        ident = (r["coin_id"], r["frequency"]) + tuple(
            "nan" if isinstance(x, float) and math.isnan(x) else x for x in row)
        if ident in seen:
            continue
        seen.add(ident)
        series.setdefault((r["coin_id"], r["frequency"]), []).append(row)

    def k(x):
        if x is None:
            return (0, 0.0)
        if isinstance(x, float) and math.isnan(x):
            return (2, 0.0)
        return (1, x)

    for key in series:
        series[key].sort(key=lambda r: (r[0], k(r[1]), k(r[2]), k(r[3]), r[4]))
    return series


def arr(rows, i):
    return np.array([np.nan if r[i] is None else r[i] for r in rows], dtype=float)


def metrics(rows):
    p = arr(rows, 1)
    with np.errstate(all="ignore"):
        ret = (p[-1] - p[0]) / p[0]
        if len(p) == 1 or np.any(~(p > 0)):
            vol = math.nan
        else:
            vol = float(np.std(np.diff(np.log(p))))
        peak = np.maximum.accumulate(p)
        dd = np.where(peak == 0, np.nan, (p - peak) / peak)
        mdd = float(np.min(dd))
    return float(ret), vol, mdd


def _clean(x):
    return float(x) if x is not None and np.isfinite(x) else 0.0


def window_features(rows, d, eps=EPS):
    p, cap, vol = arr(rows[:d], 1), arr(rows[:d], 2), arr(rows[:d], 3)
    with np.errstate(all="ignore"):
        growth = lambda x: (x[-1] - x[0]) / (x[0] + eps)
        bad = np.any(~(p > 0))
        lr = np.diff(np.log(p))
        sd = 0.0 if bad else _clean(np.std(lr))
        sharpe = 0.0 if bad else _clean(np.mean(lr) / (np.std(lr) + eps))
        sr = np.diff(p) / p[:-1]
        peak = np.maximum.accumulate(p)
        dd = np.where(peak == 0, np.nan, (p - peak) / peak)
        return {
            "return": _clean(growth(p)),
            "volatility": sd,
            "sharpe": sharpe,
            "max_drawdown": _clean(np.min(dd)),
            "volume_growth": _clean(growth(vol)),
            "marketcap_growth": _clean(growth(cap)),
            "avg_volume": _clean(np.mean(vol)),
            "positive": int(np.sum(sr > 0)),
        }


def raw_early(rows, d=3):
    p, cap, vol = arr(rows[:d], 1), arr(rows[:d], 2), arr(rows[:d], 3)
    with np.errstate(all="ignore"):
        ret = (p[-1] - p[0]) / p[0]
        v = math.nan if np.any(~(p > 0)) else float(np.std(np.diff(np.log(p))))
        mg = (cap[-1] - cap[0]) / cap[0]
        av = float(np.mean(vol))
        pos = int(np.sum(np.diff(p) / p[:-1] > 0))
    return float(ret), v, float(mg), av, pos


def nearest(values, q):
    """Nearest-rank quantile: NaN above all numbers, NULL (None) ignored."""
    vals = sorted((v for v in values if v is not None),
                  key=lambda v: (1, 0.0) if math.isnan(v) else (0, v))
    if not vals:
        return None
    return vals[math.floor((len(vals) - 1) * q + 0.5)]


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
