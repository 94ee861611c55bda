"""Ordered price-series operators on the long history table.

A history table holds one row per stored point of a price series, keyed by
``(coin_id, frequency)``.  Rows arrive unordered and dirty: exact repeats,
several points at one time, NULL/NaN/zero prices.

Ordering rule used by every operator here: exact repeated rows count once;
points sort by ``timestamp``, then price ascending with NULL first and NaN last
(Spark's natural NaN order), then the remaining columns so that the order is
total and results do not depend on partitioning.

Scale.  A single series can hold a large share of all rows (overlapping
refetches of one minute series).  A plain ``Window.partitionBy(series)`` would
put all of it in one task, so :func:`sequence_series` cuts each long series into
stretches of time with about equally many rows, orders rows inside a chunk with a
window over ``(series, chunk)``, and stitches chunks together with a small
per-chunk summary (row offsets, last price, running peak).  Results are exact.
Whoever needs only the start of each series uses :func:`sequence_head`, which
drops all later rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan, ieee_div, ieee_ln, nan_if_null

SERIES_KEY = ("coin_id", "frequency")

# Rows per ordering chunk that a single task sorts at most (on average).
DEFAULT_CHUNK_ROWS = 1_000_000
# Chunks begin at whole minutes.
BUCKET_MICROS = 60_000_000


def series_order(df: DataFrame) -> list[Column]:
    """Total order of the points of one series."""
    cols = [F.col("timestamp").asc(), F.col("price").asc_nulls_first()]
    for name in ("market_cap", "volume", "fetched_at"):
        if name in df.columns:
            cols.append(F.col(name).asc_nulls_first())
    return cols


def order_key(df: DataFrame) -> Column:
    """The same order as one value: structs compare field by field with NULL first."""
    return F.struct(*[c for c in ("timestamp", "price", "market_cap", "volume", "fetched_at")
                      if c in df.columns])


def distinct_points(history: DataFrame) -> DataFrame:
    """Exact repeated rows count once (NaN equals NaN here)."""
    return history.distinct()


def _chunk_starts(pts: DataFrame, key: Sequence[str], chunk_rows: int) -> DataFrame:
    """First minute of every chunk, as one sorted array per series with more than ``chunk_rows`` rows.

    A chunk ends once it has ``chunk_rows`` rows, so stray timestamps and gaps
    do not change its size, and the arrays hold about one entry per ``chunk_rows`` rows of the history.
    """
    long_series = pts.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > chunk_rows).select(*key)
    minutes = pts.join(F.broadcast(long_series), list(key), "left_semi").groupBy(*key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*key).orderBy("_bucket")) - F.col("_n")
    starts = minutes.select(*key, "_bucket", F.floor(before / chunk_rows).alias("_chunk")).groupBy(
        *key, "_chunk").agg(F.min("_bucket").alias("_start"))
    return starts.groupBy(*key).agg(F.sort_array(F.collect_list("_start")).alias("_starts"))


# Number of chunk starts up to a row's minute, by binary search.
_CHUNK = """CASE WHEN _starts IS NULL THEN 0L ELSE aggregate(sequence(int(log2(size(_starts))), 0, -1), 0L, (at, i) ->
    CASE WHEN at + shiftleft(1, i) <= size(_starts) AND _starts[int(at + shiftleft(1, i) - 1)] <= _bucket
         THEN at + shiftleft(1, i) ELSE at END) END"""


def _in_chunks(pts: DataFrame, key: Sequence[str], chunk_rows: int) -> DataFrame:
    """Add ``_chunk`` to every row, without shuffling the history."""
    starts = F.broadcast(_chunk_starts(pts, key, chunk_rows))
    return pts.join(starts, list(key), "left").withColumn("_chunk", F.expr(_CHUNK)).drop("_starts")


def _in_order(rows: DataFrame, part: Sequence[str]) -> DataFrame:
    """Row number, previous price, peak and bad-price flag within each part."""
    w = Window.partitionBy(*part).orderBy(*series_order(rows))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("_prev_in", F.lag("price").over(w))
            .withColumn("_peak_in", F.max(nan_if_null(F.col("price"))).over(upto))
            .withColumn("_bad_in", F.max(_bad_price()).over(upto)))


def _bad_price() -> Column:
    return (F.col("price").isNull() | F.isnan(F.col("price"))).cast("int")


def sequence_series(history: DataFrame, key: Sequence[str] = SERIES_KEY,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``position``, ``prev_price``, ``peak`` and ``bad_seen`` to each point.

    * ``position``: 1-based row number of the point in series order.
    * ``prev_price``: price of the preceding point (NULL at position 1, or
      when that price is NULL).
    * ``peak``: running maximum of the price over positions 1..i, where a
      NULL price reads as NaN and NaN propagates from there on.
    * ``bad_seen``: whether a NULL or NaN price occurred at positions 1..i.
    """
    key = list(key)
    pts = history.withColumn("_bucket", F.floor(F.unix_micros("timestamp") / BUCKET_MICROS))

    # 1. One shuffle by (series, chunk); de-duplication and ordering both run
    #    on that partitioning, with bounded work per task.  The chunk is never
    #    NULL, so both uses of ``rows`` below plan the same exchange and Spark
    #    shuffles the history once.
    rows = _in_chunks(pts, key, chunk_rows).select(*history.columns, "_chunk")
    rows = rows.repartition(*key, "_chunk").distinct()

    # 2. Per-chunk summary straight from the de-duplicated rows (no sort):
    #    row count, price of the chunk's last row in series order, peak and
    #    whether a bad price occurred.
    chunks = rows.groupBy(*key, "_chunk").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max_by("price", order_key(history)).alias("_last"),
        F.max(nan_if_null(F.col("price"))).alias("_cpeak"),
        F.max(_bad_price()).alias("_cbad"),
    )

    # 3. Stitch chunks: offsets, previous chunk's last price, prior peak.
    wc = Window.partitionBy(*key).orderBy("_chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *key, "_chunk",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.lag("_last").over(wc).alias("_prior_last"),
        F.max("_cpeak").over(before).alias("_prior_peak"),
        F.coalesce(F.max("_cbad").over(before), F.lit(0)).alias("_prior_bad"),
    )

    out = _in_order(rows, [*key, "_chunk"]).join(chunks, [*key, "_chunk"])
    return out.select(
        *history.columns,
        (F.col("_offset") + F.col("_rn")).cast("int").alias("position"),
        F.when(F.col("_rn") == 1, F.col("_prior_last"))
         .otherwise(F.col("_prev_in")).alias("prev_price"),
        F.greatest(F.col("_prior_peak"), F.col("_peak_in")).alias("peak"),
        (F.greatest(F.col("_prior_bad"), F.col("_bad_in")) > 0).alias("bad_seen"),
    )


def sequence_head(history: DataFrame, n: int, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """The first ``n`` points of every series, with the columns of :func:`sequence_series`.

    Exact repeats share a rank, so the filter keeps ``n`` distinct points; Spark
    applies it before the shuffle as well (for ``n`` up to 1,000).
    """
    rank = F.dense_rank().over(Window.partitionBy(*key).orderBy(*series_order(history)))
    head = history.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank").distinct()
    return _in_order(head, key).select(
        *history.columns, F.col("_rn").alias("position"), F.col("_prev_in").alias("prev_price"),
        F.col("_peak_in").alias("peak"), (F.col("_bad_in") > 0).alias("bad_seen"))


def step_returns(history: DataFrame, key: Sequence[str] = SERIES_KEY,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Log and simple return between consecutive points (positions >= 2).

    IEEE results: ``ln 0 = -inf``, ``ln`` of a negative is NaN, division by
    zero gives an infinity or NaN; a NULL price on either side gives NULL.
    """
    seq = sequence_series(history, key, chunk_rows)
    p, q = F.col("price"), F.col("prev_price")
    return seq.where(F.col("position") >= 2).select(
        *key, "position", "timestamp",
        (ieee_ln(p) - ieee_ln(q)).alias("log_return"),
        ieee_div(p - q, q).alias("simple_return"),
    )


def drawdown_curve(history: DataFrame, key: Sequence[str] = SERIES_KEY,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running peak and relative fall from it at every point.

    Once a NULL or NaN price occurred, peak and drawdown are NaN; a zero peak
    gives a NaN drawdown.
    """
    seq = sequence_series(history, key, chunk_rows)
    return seq.select(
        *key, "position", "timestamp", "price", "peak",
        drawdown_column().alias("drawdown"),
    )


def drawdown_column() -> Column:
    """``(price - peak) / peak`` on a sequenced series; NaN for a zero peak."""
    peak = F.col("peak")
    return F.when(peak == 0, nan()).otherwise(
        ieee_div(nan_if_null(F.col("price")) - peak, peak))


def series_head(history: DataFrame, n: int = 3, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """First ``n`` points of every series in series order, with position."""
    cols = [c for c in history.columns if c not in key and c != "timestamp"]
    return sequence_head(history, n, key).select(*key, "position", "timestamp", *cols)


def relevant_series(history: DataFrame, min_rows: int = 3,
                    key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Series with at least ``min_rows`` distinct points: the analysis gate."""
    return (distinct_points(history)
            .groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= min_rows))
