"""Per-series metrics and features as one fused aggregation.

All features are aggregates over a sequenced series (see
:func:`mintlens.operators.series.sequence_series`): "days" are row counts from
the start of the series, not calendar days.  Every feature set here shares one
ordering pass and one ``groupBy(series)``, whose partial aggregation runs
map-side, so a hot series costs no more than its rows.

Bad values follow two regimes:

* raw (core metrics and :func:`early_features_raw`): IEEE arithmetic, NULL read
  as NaN, nothing cleaned;
* cleaned (:func:`early_features`, :func:`horizon_features`): growth uses an
  epsilon, volatility and Sharpe are 0.0 when any price in scope is zero,
  negative or missing, and any remaining NaN, infinity or NULL becomes 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import (NAN_SQL, finite_or_zero_sql, ieee_div_sql, ieee_ln_sql,
                                 nan_if_null_sql)
from .series import (DEFAULT_CHUNK_ROWS, SERIES_KEY, distinct_points, order_key, sequence_head,
                     sequence_series)

EPS = 1e-9
HORIZONS = (30, 90, 180, 365)



def _row_columns(seq: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per-point helper columns used by the aggregates."""
    exprs = {
        "_p": nan_if_null_sql("price"),
        "_cap": nan_if_null_sql("market_cap"),
        "_vol": nan_if_null_sql("volume"),
        "_nonpos": "CAST((price IS NULL OR isnan(price) OR price <= 0) AS INT)",
        "_lr": f"CASE WHEN position >= 2 THEN {ieee_ln_sql('price')} - "
               f"{ieee_ln_sql('prev_price')} END",
        "_sr": f"CASE WHEN position >= 2 THEN {ieee_div_sql('price - prev_price', 'prev_price')} END",
        "_dd": f"CASE WHEN peak = 0 THEN {NAN_SQL} "
               f"ELSE {ieee_div_sql(nan_if_null_sql('price') + ' - peak', 'peak')} END",
    }
    return seq.select(*key, "position", "price", "market_cap", "volume",
                      *[F.expr(e).alias(k) for k, e in exprs.items()])


def _positive_step(d: int | None = None) -> str:
    scope = "" if d is None else f" AND position <= {d}"
    return f"count_if(_sr IS NOT NULL AND NOT isnan(_sr) AND _sr > 0{scope})"


def _value_at(pos: int, name: str) -> str:
    return f"max(CASE WHEN position = {pos} THEN {name} END)"


def _any(cond: str) -> str:
    return f"max(CAST(({cond}) AS INT)) > 0"


def metric_aggs() -> dict[str, str]:
    """Core metrics: total return, volatility of log returns, max drawdown."""
    return {
        "_n": "count(1)",
        "_first": _value_at(1, "_p"),
        "_last": "max_by(_p, position)",
        "_nonpos_any": _any("_nonpos > 0"),
        "_vol_raw": "stddev_pop(_lr)",
        "_dd_min": "min(_dd)",
        "_dd_nan": _any("isnan(_dd)"),
    }


def metric_columns() -> dict[str, str]:
    return {
        "return": ieee_div_sql("_last - _first", "_first"),
        "volatility": f"CASE WHEN _n = 1 OR _nonpos_any THEN {NAN_SQL} ELSE _vol_raw END",
        "max_drawdown": f"CASE WHEN _dd_nan THEN {NAN_SQL} ELSE _dd_min END",
    }


def _window_aggs(prefix: str, d: int, with_drawdown: bool) -> dict[str, str]:
    """Aggregates over the first ``d`` points, named with ``prefix``."""
    in_d = f"position <= {d}"
    aggs = {
        f"{prefix}_last_p": _value_at(d, "_p"),
        f"{prefix}_last_cap": _value_at(d, "_cap"),
        f"{prefix}_last_vol": _value_at(d, "_vol"),
        f"{prefix}_nonpos": _any(f"{in_d} AND _nonpos > 0"),
        f"{prefix}_lr_sd": f"stddev_pop(CASE WHEN {in_d} THEN _lr END)",
        f"{prefix}_lr_mean": f"avg(CASE WHEN {in_d} THEN _lr END)",
        f"{prefix}_avg_vol": f"avg(CASE WHEN {in_d} THEN _vol END)",
        f"{prefix}_up": _positive_step(d),
    }
    if with_drawdown:
        aggs[f"{prefix}_dd_min"] = f"min(CASE WHEN {in_d} THEN _dd END)"
        aggs[f"{prefix}_dd_nan"] = _any(f"{in_d} AND isnan(_dd)")
    return aggs


def _first_aggs() -> dict[str, str]:
    return {
        "_first_p": _value_at(1, "_p"),
        "_first_cap": _value_at(1, "_cap"),
        "_first_vol": _value_at(1, "_vol"),
        "_first_raw": _value_at(1, "price"),
    }


def _growth(last: str, first: str, eps: float) -> str:
    return ieee_div_sql(f"{last} - {first}", f"{first} + CAST({eps!r} AS DOUBLE)")


def _window_ratios(w: str, eps: float, raw: bool) -> dict[str, str]:
    """Unclean ratios over one scope, computed from aggregated columns."""
    e = 0.0 if raw else eps
    out = {
        f"{w}_g_p": _growth(f"{w}_last_p", "_first_p", e),
        f"{w}_g_cap": _growth(f"{w}_last_cap", "_first_cap", e),
        f"{w}_g_vol": _growth(f"{w}_last_vol", "_first_vol", e),
    }
    if not raw:
        out[f"{w}_sharpe"] = ieee_div_sql(f"{w}_lr_mean",
                                          f"{w}_lr_sd + CAST({eps!r} AS DOUBLE)")
    return out


def _clean_risk(w: str, name: str) -> str:
    """0.0 when a price in scope is zero, negative or missing; else cleaned."""
    return f"CASE WHEN {w}_nonpos THEN 0.0D ELSE {finite_or_zero_sql(name)} END"


def early_columns(days: int, eps: float) -> dict[str, str]:
    w = "_e"
    return {
        "early_return": finite_or_zero_sql(f"{w}_g_p"),
        "early_volatility": _clean_risk(w, f"{w}_lr_sd"),
        "early_sharpe": _clean_risk(w, f"{w}_sharpe"),
        "early_marketcap_growth": finite_or_zero_sql(f"{w}_g_cap"),
        "early_volume_growth": finite_or_zero_sql(f"{w}_g_vol"),
        "early_avg_volume": finite_or_zero_sql(f"{w}_avg_vol"),
        "early_positive_days": f"CAST({w}_up AS BIGINT)",
    }


def raw_early_columns() -> dict[str, str]:
    w = "_r"
    return {
        "early_return": f"{w}_g_p",
        "early_volatility": f"CASE WHEN {w}_nonpos THEN {NAN_SQL} ELSE {w}_lr_sd END",
        "marketcap_growth": f"{w}_g_cap",
        "avg_volume": f"{w}_avg_vol",
        "positive_days": f"CAST({w}_up AS BIGINT)",
    }


def horizon_columns(horizons: Sequence[int], eps: float) -> dict[str, str]:
    out: dict[str, str] = {}
    for d in horizons:
        w = f"_h{d}"

        def gate(c: str) -> str:
            return f"CASE WHEN _n >= {d} THEN {c} END"

        out[f"return_{d}d"] = gate(finite_or_zero_sql(f"{w}_g_p"))
        out[f"volatility_{d}d"] = gate(_clean_risk(w, f"{w}_lr_sd"))
        out[f"sharpe_{d}d"] = gate(_clean_risk(w, f"{w}_sharpe"))
        out[f"max_drawdown_{d}d"] = gate(
            f"CASE WHEN {w}_dd_nan THEN 0.0D ELSE {finite_or_zero_sql(f'{w}_dd_min')} END")
        out[f"volume_growth_{d}d"] = gate(finite_or_zero_sql(f"{w}_g_vol"))
        out[f"marketcap_growth_{d}d"] = gate(finite_or_zero_sql(f"{w}_g_cap"))
    return out


def summarize_series(history: DataFrame, *, metrics: bool = False,
                     early_days: int | None = None, raw_days: int | None = None,
                     horizons: Sequence[int] = (), eps: float = EPS,
                     key: Sequence[str] = SERIES_KEY,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per series with the requested feature sets, ``n`` (row count)
    and ``first_price``.

    Without ``metrics`` only the rows that the longest scope needs are read, and
    ``n`` counts no further than that.

    One ordering pass and one aggregation compute every requested set; the
    final values are derived in two narrow projections (ratios, then clean-up)
    so that every expression refers to materialised columns.
    """
    key = list(key)
    if metrics:
        points = sequence_series(history, key, chunk_rows)
    else:
        points = sequence_head(history, max(early_days or 1, raw_days or 1, *horizons, 1), key)
    rows = _row_columns(points, key)
    aggs: dict[str, str] = {"_n": "count(1)"}
    aggs.update(_first_aggs())
    ratios: dict[str, str] = {}
    if metrics:
        aggs.update(metric_aggs())
    if early_days is not None:
        aggs.update(_window_aggs("_e", early_days, with_drawdown=False))
        ratios.update(_window_ratios("_e", eps, raw=False))
    if raw_days is not None:
        aggs.update(_window_aggs("_r", raw_days, with_drawdown=False))
        ratios.update(_window_ratios("_r", eps, raw=True))
    for d in horizons:
        aggs.update(_window_aggs(f"_h{d}", d, with_drawdown=True))
        ratios.update(_window_ratios(f"_h{d}", eps, raw=False))
    agg = rows.groupBy(*key).agg(*[F.expr(c).alias(k) for k, c in aggs.items()])
    agg = agg.select("*", *[F.expr(c).alias(k) for k, c in ratios.items()])

    cols: dict[str, str] = {}
    if metrics:
        cols.update(metric_columns())
    if early_days is not None:
        cols.update(early_columns(early_days, eps))
    if raw_days is not None:
        cols.update(raw_early_columns())
    cols.update(horizon_columns(horizons, eps))
    return agg.select(*key, F.col("_n").alias("n"),
                      F.col("_first_raw").alias("first_price"),
                      *[F.expr(c).alias(k) for k, c in cols.items()])


def series_metrics(history: DataFrame, key: Sequence[str] = SERIES_KEY,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Total return, volatility of log returns and max drawdown per series.

    ``return = (p_n - p_1) / p_1`` (IEEE); ``volatility`` is the population
    deviation of the n-1 log returns, NaN if any price is zero, negative,
    NULL or NaN or n is 1; ``max_drawdown`` is the least relative fall from
    the running peak, NaN if any price is NULL/NaN or the first is 0.
    """
    out = summarize_series(history, metrics=True, key=key, chunk_rows=chunk_rows)
    return out.select(*key, "return", "volatility", "max_drawdown", "n")


def series_returns(history: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Total return (as in :func:`series_metrics`) and ``n`` of each series, without sorting it."""
    order = order_key(history)
    price = F.expr(nan_if_null_sql("price"))
    ends = distinct_points(history).groupBy(*key).agg(
        F.min_by(price, order).alias("_first"), F.max_by(price, order).alias("_last"),
        F.count(F.lit(1)).alias("n"))
    return ends.select(*key, F.expr(ieee_div_sql("_last - _first", "_first")).alias("return"), "n")


def series_metrics_guarded(history: DataFrame, key: Sequence[str] = SERIES_KEY,
                           chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Series metrics without series of under 2 points or a first price of 0."""
    out = summarize_series(history, metrics=True, key=key, chunk_rows=chunk_rows)
    first = F.col("first_price")
    return (out.where((F.col("n") >= 2) & (first.isNull() | (first != 0)))
            .select(*key, "return", "volatility", "max_drawdown"))


def early_features(history: DataFrame, early_days: int = 3, eps: float = EPS,
                   key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Seven cleaned features over the first ``early_days`` points."""
    out = summarize_series(history, early_days=early_days, eps=eps, key=key)
    return out.where(F.col("n") >= early_days).select(*key, *EARLY_COLUMNS)


def early_features_raw(history: DataFrame, days: int = 3,
                       key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Five early features with IEEE arithmetic and no clean-up."""
    out = summarize_series(history, raw_days=days, key=key)
    return out.where(F.col("n") >= days).select(*key, *RAW_EARLY_COLUMNS)


def horizon_features(history: DataFrame, horizons: Sequence[int] = HORIZONS,
                     eps: float = EPS, min_rows: int = 3,
                     key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Six cleaned features per horizon; NULL where the series is shorter."""
    out = summarize_series(history, horizons=horizons, eps=eps, key=key)
    return out.where(F.col("n") >= min_rows).select(*key, *horizon_names(horizons))


EARLY_COLUMNS = ("early_return", "early_volatility", "early_sharpe",
                 "early_marketcap_growth", "early_volume_growth",
                 "early_avg_volume", "early_positive_days")
RAW_EARLY_COLUMNS = ("early_return", "early_volatility", "marketcap_growth",
                     "avg_volume", "positive_days")
HORIZON_MEASURES = ("return", "volatility", "sharpe", "max_drawdown",
                    "volume_growth", "marketcap_growth")


def horizon_names(horizons: Sequence[int] = HORIZONS) -> list[str]:
    return [f"{m}_{d}d" for d in horizons for m in HORIZON_MEASURES]


def feature_table(history: DataFrame, early_days: int = 3,
                  horizons: Sequence[int] = HORIZONS, eps: float = EPS,
                  min_rows: int = 3, frequency: str = "daily",
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Core metrics, early and horizon features of each coin's series.

    One row per coin (``symbol`` is the coin id) with at least ``min_rows``
    points at ``frequency``; metrics are raw, features cleaned.
    """
    daily = history.where(F.col("frequency") == frequency)
    out = summarize_series(daily, metrics=True, early_days=early_days,
                           horizons=horizons, eps=eps, chunk_rows=chunk_rows)
    return (out.where(F.col("n") >= min_rows)
            .select(F.col("coin_id").alias("symbol"), "return", "volatility",
                    "max_drawdown", *EARLY_COLUMNS, *horizon_names(horizons)))
