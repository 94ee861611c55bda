"""Landed market replies to typed tables, plus collector run reports.

Listing pages and chart replies are stored exactly as they arrived; these
operators shape them into the ranked coin listing and the long history table
without calling any service.  Only status-200 bodies are parsed (an error
object would otherwise parse as a row of NULLs).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one coin in a listing page (array of these, by market cap desc).
LISTING_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("market_cap_rank", T.LongType()),
    T.StructField("price_change_percentage_24h", T.DoubleType()),
])

_POINTS = T.ArrayType(T.ArrayType(T.DoubleType()))
CHART_BODY = T.StructType([
    T.StructField("prices", _POINTS),
    T.StructField("market_caps", _POINTS),
    T.StructField("total_volumes", _POINTS),
])
CHART_ARRAYS = ("prices", "market_caps", "total_volumes")

# Look-back window of each chart frequency, in days.
LOOKBACK_DAYS = {"minute": 7, "hourly": 90, "daily": 365}


def ranked_listing(pages: DataFrame, n: int = -1) -> DataFrame:
    """The listing of every run with 0-based ``fetch_rank`` and ``fetched_at``.

    Per run, pages are read in page order using each page's earliest copy;
    failed pages are skipped; the first empty page ends the listing.  Ids are
    not de-duplicated.  ``fetch_rank`` counts kept rows, so a skipped page
    leaves no gap; ``fetched_at`` is the time of the run's first page.  With
    ``n >= 0`` only ranks below ``n`` are kept.
    """
    first_copy = F.min_by(F.struct("status", "body"), "observed_at")
    page = (pages.groupBy("listing_run", "page")
            .agg(first_copy.alias("r"), F.min("observed_at").alias("observed_at"))
            .select("listing_run", "page", "observed_at", "r.status", "r.body"))
    page = page.withColumn(
        "entries", F.when(F.col("status") == 200,
                          F.from_json("body", T.ArrayType(LISTING_ENTRY))))
    n_entries = F.coalesce(F.greatest(F.size("entries"), F.lit(0)), F.lit(0))
    empty = (F.col("status") == 200) & F.col("entries").isNotNull() & (n_entries == 0)
    run = Window.partitionBy("listing_run")
    ordered = run.orderBy("page")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    page = (page
            .withColumn("fetched_at", F.min_by("observed_at", "page").over(run))
            .withColumn("ended", F.coalesce(F.max(empty.cast("int")).over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)))
            .where((F.col("status") == 200) & (F.col("ended") == 0))
            .withColumn("offset", F.coalesce(
                F.sum(n_entries).over(before), F.lit(0)).cast("long")))
    rows = page.select("listing_run", "fetched_at", "offset",
                       F.posexplode("entries").alias("pos", "e"))
    out = rows.select(
        "listing_run", (F.col("offset") + F.col("pos")).alias("fetch_rank"),
        F.col("e.id").alias("id"), F.col("e.symbol").alias("symbol"),
        F.col("e.name").alias("name"), F.col("e.market_cap_rank").alias("market_cap_rank"),
        "fetched_at")
    if n >= 0:
        out = out.where(F.col("fetch_rank") < n)
    return out


def listed_ids(listing: DataFrame) -> DataFrame:
    """Distinct coin ids of a listing, as ``coin_id``."""
    return listing.select(F.col("id").alias("coin_id")).where(F.col("coin_id").isNotNull()).distinct()


def latest_run(listing: DataFrame) -> DataFrame:
    """The listing rows of the latest run (latest fetch time, then run id)."""
    last = listing.agg(F.max_by("listing_run", F.struct("fetched_at", "listing_run"))
                       .alias("r")).first()["r"]
    return listing.where(F.col("listing_run") == F.lit(last))


def pending_series(listing: DataFrame, stored: DataFrame,
                   frequencies: Sequence[str] = ("daily", "hourly"),
                   resume: bool = True) -> DataFrame:
    """Coin/frequency pairs of a listing that still lack a stored history."""
    pairs = (listed_ids(listing)
             .select("coin_id", F.explode(F.array(*[F.lit(f) for f in frequencies]))
                     .alias("frequency")))
    if not resume:
        return pairs
    have = stored.select("coin_id", "frequency").distinct()
    return pairs.join(have, ["coin_id", "frequency"], "left_anti")


def missing_histories(listing: DataFrame, history: DataFrame) -> DataFrame:
    """Listed ids with no stored history of any frequency."""
    return listed_ids(listing).join(
        history.select("coin_id").distinct(), "coin_id", "left_anti")


def extraction_status(listing: DataFrame, history: DataFrame,
                      frequency: str = "daily", min_rows: int = 3) -> DataFrame:
    """Each listed coin's distinct row count at ``frequency`` and its status."""
    counts = (history.where(F.col("frequency") == frequency).distinct()
              .groupBy("coin_id").agg(F.count(F.lit(1)).alias("rows")))
    out = listed_ids(listing).join(counts, "coin_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return out.select("coin_id", rows.alias("rows"),
                      F.when(rows >= min_rows, "processed").otherwise("failed").alias("status"))


def task_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: tasks by the status of their latest attempt, and coins by the states of their tasks.

    A coin is ok if all its tasks are; it counts as insufficient or error (or
    both) if any task ended so.
    """
    known = outcomes.where(F.col("status").isin("ok", "insufficient", "error"))
    # Of attempts at the same time, ok wins over insufficient over error.
    order = F.when(F.col("status") == "ok", 2).when(F.col("status") == "insufficient", 1).otherwise(0)
    tasks = known.groupBy("listing_run", "coin_id", "frequency").agg(
        F.max_by("status", F.struct("attempted_at", order)).alias("state"))
    states = ["ok", "insufficient", "error"]
    coins = tasks.groupBy("listing_run", "coin_id").agg(*[F.count_if(F.col("state") == s).alias(s) for s in states])
    return coins.groupBy("listing_run").agg(
        *[F.sum(s).cast("long").alias(f"tasks_{s}") for s in states],
        F.count_if((F.col("insufficient") == 0) & (F.col("error") == 0)).alias("coins_ok"),
        *[F.count_if(F.col(s) > 0).alias(f"coins_{s}") for s in states[1:]])


def ingest_report(outcomes: DataFrame) -> DataFrame:
    """Per run: task counts by status and coin counts by best status."""
    s = F.col("status")
    per_coin = outcomes.groupBy("listing_run", "coin_id").agg(
        F.max((s == "ok").cast("int")).alias("ok"),
        F.max((s == "insufficient").cast("int")).alias("short"),
        F.max(s.isin("insufficient", "error").cast("int")).alias("failed"),
        F.count_if(s == "ok").alias("t_ok"),
        F.count_if(s == "insufficient").alias("t_short"),
        F.count_if(s == "error").alias("t_error"),
    )
    return per_coin.groupBy("listing_run").agg(
        F.sum("t_ok").cast("long").alias("tasks_ok"),
        F.sum("t_short").cast("long").alias("tasks_insufficient"),
        F.sum("t_error").cast("long").alias("tasks_error"),
        F.count_if(F.col("ok") == 1).alias("coins_ok"),
        F.count_if((F.col("ok") == 0) & (F.col("short") == 1)).alias("coins_insufficient"),
        F.count_if((F.col("ok") == 0) & (F.col("short") == 0)).alias("coins_error"),
        F.count_if(F.col("failed") == 1).alias("failed_ids"),
    )


def failed_ids(outcomes: DataFrame) -> DataFrame:
    """(run, coin) pairs with any errored or too-short fetch, for retry."""
    return (outcomes.where(F.col("status").isin("insufficient", "error"))
            .select("listing_run", "coin_id").distinct())


def chart_series(replies: DataFrame) -> DataFrame:
    """One row per point of each array of every successful chart reply.

    A reply that landed more than once counts once.
    """
    ok = replies.where(F.col("status") == 200).groupBy("coin_id", "frequency", "observed_at").agg(
        F.min("body").alias("body")).select(
        "coin_id", "frequency", "observed_at", F.from_json("body", CHART_BODY).alias("b"))
    arrays = F.array(*[F.struct(F.lit(a).alias("series"), F.col(f"b.{a}").alias("pts"))
                       for a in CHART_ARRAYS])
    per_array = ok.select("coin_id", "frequency", "observed_at",
                          F.explode(arrays).alias("a")).select(
        "coin_id", "frequency", "observed_at", "a.series", "a.pts")
    pts = per_array.select("coin_id", "frequency", "observed_at", "series",
                           F.posexplode("pts").alias("position", "p"))
    return pts.select(
        "coin_id", "frequency", "observed_at", "series", "position",
        F.timestamp_millis(F.get("p", 0).cast("long")).alias("timestamp"),
        F.get("p", 1).alias("value"))


def align_history(replies: DataFrame) -> DataFrame:
    """Price, cap and volume points of each reply matched on exact time.

    Inner on all three; a time repeated in each array multiplies.
    """
    reply = ["coin_id", "frequency", "observed_at", "timestamp"]
    names = {"prices": "price", "market_caps": "market_cap", "total_volumes": "volume"}
    # A struct keeps null values in the lists; times without a match in each array drop out.
    aligned = chart_series(replies).where(F.col("timestamp").isNotNull()).groupBy(*reply).agg(*[
        F.collect_list(F.when(F.col("series") == series, F.struct("value"))).alias(name)
        for series, name in names.items()])
    for name in names.values():
        aligned = aligned.withColumn(name, F.explode(name))
    return aligned.select(*reply, *[F.col(f"{name}.value").alias(name) for name in names.values()])


def latest_replies(replies: DataFrame) -> DataFrame:
    """The latest status-200 reply of each (coin, frequency): refetches win."""
    ok = replies.where(F.col("status") == 200)
    last = F.max_by(F.struct("status", "body", "observed_at"), "observed_at")
    return ok.groupBy("coin_id", "frequency").agg(last.alias("r")).select(
        "coin_id", "frequency", "r.status", "r.body", "r.observed_at")


def history_from_replies(replies: DataFrame, min_rows: int = 3) -> tuple[DataFrame, DataFrame]:
    """Aligned series of the latest reply per series, split by the row gate.

    Returns ``(stored, too_short)``: points of series with at least
    ``min_rows`` aligned rows, and one row per shorter series with its count.
    """
    latest = latest_replies(replies)
    aligned = align_history(latest)
    found = aligned.groupBy("coin_id", "frequency").agg(F.count(F.lit(1)).alias("rows"))
    counts = latest.select("coin_id", "frequency").join(found, ["coin_id", "frequency"], "left").fillna(0, "rows")
    keep = counts.where(F.col("rows") >= min_rows).select("coin_id", "frequency")
    stored = aligned.join(keep, ["coin_id", "frequency"], "left_semi").select(
        "coin_id", "frequency", "timestamp", "price", "market_cap", "volume")
    return stored, counts.where(F.col("rows") < min_rows)


def merge_history(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace refetched series in ``existing`` by ``fresh``; keep the others."""
    key = ["coin_id", "frequency"]
    kept = existing.join(fresh.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(fresh, allowMissingColumns=True)


def frequency_lookback(history: DataFrame, frequency: str = "daily",
                       as_of: dt.datetime = dt.datetime(2026, 12, 31,
                                                        tzinfo=dt.timezone.utc)) -> DataFrame:
    """Rows of one frequency inside its look-back window ending at ``as_of``."""
    if frequency not in LOOKBACK_DAYS:
        raise ValueError(f"unknown frequency {frequency!r}; expected one of "
                         f"{sorted(LOOKBACK_DAYS)}")
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(LOOKBACK_DAYS[frequency]))
    ts = F.col("timestamp")
    return history.where((F.col("frequency") == frequency) & (ts >= start) & (ts <= end))


def coin_snapshots(replies: DataFrame) -> DataFrame:
    """One semi-structured provider document per coin (latest reply).

    ``snapshot`` is the body parsed as a VARIANT; a failed fetch or a body
    that is not JSON gives NULL.  ``points`` counts its price points.
    """
    last = F.max_by(F.struct("status", "body", "observed_at"), "observed_at")
    per_coin = replies.groupBy("coin_id").agg(last.alias("r"))
    doc = F.when(F.col("r.status") == 200, F.try_parse_json("r.body"))
    out = per_coin.select("coin_id", F.col("r.observed_at").alias("observed_at"),
                          doc.alias("snapshot"))
    return out.select("coin_id", "observed_at", "snapshot",
                      F.size(F.try_variant_get("snapshot", "$.prices", "array<variant>"))
                      .alias("points"))
