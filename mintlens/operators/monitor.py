"""Screening, tiering, registering and sampling newly launched tokens.

A launched token is screened once, one hour after discovery, on the latest
market measures seen in that hour; admitted tokens get a registry id and a
monitoring tier, and are then price-sampled at a tier-dependent interval
until they expire eight days after creation.

All "latest row per mint" steps aggregate first (``max_by`` with partial
aggregation, so a mint holding a large share of rows is combined map-side)
and only then join one row per mint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_AS_OF = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
SOL_USD_RATE = 50.0
DECISION_DELAY_S = 3600
LIFETIME_DAYS = 8
PLATFORM = "pump_fun"
UNKNOWN = "Unknown"

# Sampling interval in seconds per monitoring tier; any other tier uses 1800.
TIER_INTERVAL_S = {1: 300, 2: 900, 3: 1800}
DEFAULT_INTERVAL_S = 1800

MEASURES = ("liquidity_sol", "holder_count", "tx_count", "liquidity_change", "volume_1h")

QUOTE_BODY = T.StructType([
    T.StructField("data", T.MapType(T.StringType(), T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]))),
])


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def checks_passed() -> Column:
    """Number of the five screen checks passed; a NULL measure counts as 0."""
    checks = [_z("liquidity_sol") >= 3, _z("holder_count") >= 20, _z("volume_1h") > 10,
              _z("tx_count") >= 50, _z("liquidity_change") > -50]
    total = None
    for c in checks:
        total = c.cast("int") if total is None else total + c.cast("int")
    return total


def tier_score() -> Column:
    """0-9 points from banded liquidity, holders and hourly volume."""
    def bands(name, t1, t2, t3):
        v = _z(name)
        return F.when(v > t3, 3).when(v > t2, 2).when(v > t1, 1).otherwise(0)

    return (bands("liquidity_sol", 5, 10, 20) + bands("holder_count", 25, 50, 100)
            + bands("volume_1h", 20, 50, 100))


def tier_of(score: Column) -> Column:
    return F.when(score >= 7, 1).when(score >= 4, 2).otherwise(3)


def admission_screen(metrics: DataFrame) -> DataFrame:
    c = checks_passed()
    return metrics.select("mint", "observed_at", c.alias("checks_passed"),
                          (c >= 3).alias("admitted"))


def monitoring_tier(metrics: DataFrame) -> DataFrame:
    s = tier_score()
    return metrics.select("mint", "observed_at", s.alias("score"), tier_of(s).alias("tier"))


def interval_seconds(tier: Column) -> Column:
    out = F.lit(DEFAULT_INTERVAL_S)
    for t, secs in sorted(TIER_INTERVAL_S.items(), reverse=True):
        out = F.when(tier == t, secs).otherwise(out)
    return out


def price_quotes(replies: DataFrame, rate: float = SOL_USD_RATE) -> DataFrame:
    """Price samples from status-200 replies holding an entry for their mint."""
    ok = replies.distinct().where(F.col("status") == 200)
    data = F.from_json("body", QUOTE_BODY)["data"]
    parsed = ok.select("mint", "observed_at", data.alias("d"))
    has = parsed.where(F.col("d").isNotNull() & F.map_contains_key("d", F.col("mint")))
    price = F.coalesce(F.element_at("d", F.col("mint"))["price"], F.lit(0.0))
    return has.select("mint", F.col("observed_at").alias("timestamp"),
                      price.alias("price_usd"), (price / F.lit(rate)).alias("price_sol"))


def token_records(launches: DataFrame) -> DataFrame:
    """Monitoring token records: defaults for missing name and symbol."""
    return launches.select(
        "mint", F.coalesce("name", F.lit(UNKNOWN)).alias("name"),
        F.coalesce("symbol", F.lit(UNKNOWN)).alias("symbol"),
        F.col("timestamp").alias("created_at"), F.lit(PLATFORM).alias("platform"),
        F.col("signature").alias("creation_tx"))


def delayed_admission(first_launches: DataFrame, metrics: DataFrame,
                      delay_s: int = DECISION_DELAY_S) -> DataFrame:
    """Screen and tier each launched mint on its latest measures in the hour
    after creation (ties by larger liquidity); none means all measures 0.

    ``first_launches`` has one row per mint with ``created_at``.
    """
    window = F.make_dt_interval(secs=F.lit(delay_s))
    created = first_launches.select("mint", "created_at")
    cand = metrics.join(created, "mint").where(
        (F.col("observed_at") >= F.col("created_at"))
        & (F.col("observed_at") <= F.col("created_at") + window))
    best = F.max_by(F.struct("observed_at", *MEASURES), F.struct("observed_at", "liquidity_sol"))
    chosen = cand.groupBy("mint").agg(best.alias("m")).select(
        "mint", F.col("m.observed_at").alias("metrics_at"), *[F.col(f"m.{c}") for c in MEASURES])
    return decisions(created.join(chosen, "mint", "left"), delay_s)


def decisions(chosen: DataFrame, delay_s: int = DECISION_DELAY_S) -> DataFrame:
    """Screen and tier each launched mint on the measures chosen for it."""
    score, passed = tier_score(), checks_passed()
    return chosen.select(
        "mint", "created_at", (F.col("created_at") + F.make_dt_interval(secs=F.lit(delay_s))).alias("decided_at"), "metrics_at",
        passed.alias("checks_passed"), (passed >= 3).alias("admitted"),
        score.alias("score"), tier_of(score).alias("tier"),
        *MEASURES)


def sequence_ids(df: DataFrame, order: list[str], bucket: Column,
                 start: Column | int = 1) -> DataFrame:
    """Add consecutive ``id`` values in ``order`` without a single-task window.

    ``bucket`` must be monotone in ``order`` (e.g. the day of the first order
    column): rows are numbered inside each bucket and offset by the counts of
    the earlier buckets, which form a small table.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_cnt").over(wb), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_bucket").orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = b.withColumn("_rn", F.row_number().over(w)).join(offsets, "_bucket")
    return numbered.withColumn(
        "id", (start_col + F.col("_off") + F.col("_rn") - 1).cast("long")
    ).drop("_bucket", "_rn", "_off")


def registry_from_decisions(decisions: DataFrame, first_launches: DataFrame) -> DataFrame:
    """Registry rows of admitted tokens, ids 1.. by creation time then mint."""
    adm = decisions.where("admitted").join(
        first_launches.select("mint", "name", "symbol", "signature"), "mint")
    with_ids = sequence_ids(adm, ["created_at", "mint"], F.to_date("created_at"))
    return with_ids.select(
        "id", "mint", F.coalesce("name", F.lit(UNKNOWN)).alias("name"),
        F.coalesce("symbol", F.lit(UNKNOWN)).alias("symbol"), "created_at",
        F.lit(PLATFORM).alias("platform"), F.col("signature").alias("creation_tx"),
        F.coalesce(F.col("liquidity_sol"), F.lit(0.0)).cast("double").alias("initial_liquidity_sol"),
        F.coalesce(F.col("holder_count"), F.lit(0)).cast("long").alias("initial_holders"),
        F.lit("active").alias("status"), F.col("tier").cast("int").alias("monitoring_tier"))


REGISTRY_COLUMNS = ("id", "mint", "name", "symbol", "created_at", "platform", "creation_tx",
                    "initial_liquidity_sol", "initial_holders", "status")


def _earliest_record(records: DataFrame) -> DataFrame:
    first = F.min_by(F.struct(*[c for c in records.columns if c != "mint"]),
                     F.struct("created_at", "creation_tx"))
    return records.groupBy("mint").agg(first.alias("r")).select("mint", "r.*")


def new_registry_rows(registry: DataFrame | None, records: DataFrame) -> DataFrame:
    """Rows to insert for unseen mints: earliest record, id after the max.

    First write wins: mints already in ``registry`` are never touched, so
    running the merge again inserts nothing.
    """
    fresh = _earliest_record(records)
    start: Column | int = 1
    if registry is not None:
        fresh = fresh.join(registry.select("mint"), "mint", "left_anti")
        start = (registry.agg(F.max("id")).first()[0] or 0) + 1
    with_ids = sequence_ids(fresh, ["created_at", "mint"], F.to_date("created_at"), start)
    return with_ids.select(
        "id", "mint", "name", "symbol", "created_at", "platform", "creation_tx",
        F.lit(0.0).alias("initial_liquidity_sol"), F.lit(0).cast("long").alias("initial_holders"),
        F.lit("active").alias("status"))


def expire_tokens(tokens: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  lifetime_days: int = LIFETIME_DAYS) -> DataFrame:
    """Keep tokens with ``as_of < created_at + lifetime`` (8 full days)."""
    end = F.col("created_at") + F.make_dt_interval(F.lit(lifetime_days))
    return tokens.where(F.lit(as_of).cast("timestamp") < end)


def latest_at_or_before(df: DataFrame, time_col: str, as_of: dt.datetime,
                        value_cols: list[str], tie: str | None = None) -> DataFrame:
    """Per mint, the row with the latest ``time_col`` at or before ``as_of``."""
    order = F.struct(time_col, tie) if tie else F.col(time_col)
    pick = F.max_by(F.struct(time_col, *value_cols), order)
    return (df.where(F.col(time_col) <= F.lit(as_of).cast("timestamp"))
            .groupBy("mint").agg(pick.alias("r")).select("mint", "r.*"))


def stale_tokens(tokens: DataFrame, quotes: DataFrame,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Tokens never sampled, or last sampled at least one interval ago."""
    now = F.lit(as_of).cast("timestamp")
    last = latest_at_or_before(quotes, "timestamp", as_of, []).withColumnRenamed(
        "timestamp", "last_price_check")
    t = tokens.where(F.col("created_at") <= now).join(last, "mint", "left")
    gap = F.unix_micros(now) - F.unix_micros(F.col("last_price_check"))
    stale = (F.col("last_price_check").isNull()
             | (gap >= interval_seconds(F.col("monitoring_tier")) * F.lit(1_000_000)))
    return t.where(stale).select("mint", "monitoring_tier", "last_price_check")


def token_metric_samples(tokens: DataFrame, quotes: DataFrame, metrics: DataFrame,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One sample per watched token at ``as_of`` from its latest quote and
    measures (price 0 and as_of time without a quote; measures default 0)."""
    now = F.lit(as_of).cast("timestamp")
    q = latest_at_or_before(quotes, "timestamp", as_of, ["price_usd", "price_sol"])
    m = latest_at_or_before(metrics, "observed_at", as_of,
                            ["liquidity_sol", "holder_count", "tx_count", "volume_1h"],
                            tie="liquidity_sol")
    t = (tokens.where(F.col("created_at") <= now).select("mint", "monitoring_tier")
         .join(q, "mint", "left").join(m.drop("observed_at"), "mint", "left"))
    return t.select(
        "mint", F.coalesce("timestamp", now).alias("timestamp"),
        F.coalesce("price_usd", F.lit(0.0)).alias("price_usd"),
        F.coalesce("price_sol", F.lit(0.0)).alias("price_sol"),
        F.coalesce("liquidity_sol", F.lit(0.0)).alias("liquidity_sol"),
        F.coalesce("holder_count", F.lit(0)).cast("long").alias("holder_count"),
        F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
        F.coalesce("volume_1h", F.lit(0.0)).alias("volume_1h"),
        "monitoring_tier")


def resolve_token_ids(samples: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the registry id by exact mint; unregistered samples are dropped."""
    return samples.join(registry.select(F.col("id").alias("token_id"), "mint"), "mint").select(
        "token_id", "mint", "timestamp", "price_usd", "price_sol")


def poll_prices(replies: DataFrame, rate: float = SOL_USD_RATE) -> DataFrame:
    """Distinct (mint, observed_at) polls with the reply's price, 0.0 if none.

    One aggregation per poll: the price of a status-200 reply holding an
    entry for its mint (as :func:`price_quotes`), the largest if a poll
    landed more than once; partial aggregation combines a busy mint's
    replies before the shuffle.
    """
    data = F.from_json("body", QUOTE_BODY)["data"]
    usable = (F.col("status") == 200) & data.isNotNull() & F.map_contains_key(data, F.col("mint"))
    price = F.when(usable, F.coalesce(F.element_at(data, F.col("mint"))["price"], F.lit(0.0)))
    out = replies.groupBy("mint", "observed_at").agg(F.max(price).alias("price_usd"))
    p = F.coalesce("price_usd", F.lit(0.0))
    return out.select("mint", "observed_at", p.alias("price_usd"),
                      (p / F.lit(rate)).alias("price_sol"))


SAMPLE_SCHEMA = T.StructType([
    T.StructField("token_id", T.LongType()),
    T.StructField("mint", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("price_sol", T.DoubleType()),
    T.StructField("monitoring_tier", T.IntegerType()),
])


def keep_by_interval(times_us: np.ndarray, interval_us: int) -> np.ndarray:
    """Indexes of sorted times kept when each must be at least ``interval``
    after the last kept one (the first is always kept)."""
    kept = []
    j, n = 0, len(times_us)
    while j < n:
        kept.append(j)
        j = int(np.searchsorted(times_us, times_us[j] + interval_us, side="left"))
    return np.asarray(kept, dtype=np.int64)


# A mint's polls are cut into time chunks of about this many polls, each
# chunk at least this many tier intervals wide; a mint with fewer polls is
# one chunk and needs no chaining.
CHUNK_POLLS = 100_000
CHUNK_INTERVALS = 32

_I64_MIN = np.iinfo(np.int64).min


def chunk_exit_map(times_us: np.ndarray, interval_us: int,
                   chunk_start_us: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Step map of one chunk from entry threshold to exit threshold.

    The entry threshold is the earliest time a poll may be kept (last kept
    poll of an earlier chunk plus the interval, or the admission time); it
    is below ``chunk_start + interval``.  The exit threshold is the last
    poll kept in the chunk plus the interval.  Returns arrays ``lo, hi,
    exit``: an entry ``theta`` with ``lo < theta <= hi`` exits at ``exit``;
    an entry above every ``hi`` keeps nothing here and passes on unchanged.
    """
    t = times_us
    n = len(t)
    nxt = np.searchsorted(t, t + interval_us, side="left")
    last = int(np.searchsorted(t, chunk_start_us + interval_us, side="left"))
    cand = np.arange(min(last, n - 1) + 1)
    pos = cand.copy()
    while True:
        step = nxt[pos]
        moving = step < n
        if not moving.any():
            break
        pos = np.where(moving, step, pos)
    exits = t[pos] + interval_us
    lo = np.concatenate([[_I64_MIN], t[cand[:-1]]])
    hi = t[cand]
    # Entries whose paths merge share one exit: keep one row per run.
    run_end = np.append(exits[1:] != exits[:-1], True)
    run_start = np.insert(run_end[:-1], 0, True)
    return lo[run_start], hi[run_end], exits[run_end]


_EXIT_SCHEMA = T.StructType([
    T.StructField("mint", T.StringType()),
    T.StructField("_chunk", T.LongType()),
    T.StructField("_start", T.LongType()),
    T.StructField("_width", T.LongType()),
    T.StructField("_lo", T.LongType()),
    T.StructField("_hi", T.LongType()),
    T.StructField("_exit", T.LongType()),
])

_ENTRY_SCHEMA = T.StructType([
    T.StructField("mint", T.StringType()),
    T.StructField("_chunk", T.LongType()),
    T.StructField("_entry", T.LongType()),
])


def _chunk_exits(pdf: pd.DataFrame) -> pd.DataFrame:
    t = np.sort(pdf["_t"].to_numpy(dtype=np.int64))
    interval_us = int(pdf["_iv"].iloc[0])
    start = int(pdf["_start"].iloc[0])
    width = int(pdf["_width"].iloc[0])
    chunk = int(pdf["_chunk"].iloc[0])
    lo, hi, ex = chunk_exit_map(t, interval_us, start + chunk * width)
    return pd.DataFrame({"mint": pdf["mint"].iloc[0], "_chunk": chunk, "_start": start,
                         "_width": width, "_lo": lo, "_hi": hi, "_exit": ex})


def _chunk_entries(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one mint's chunks in order, carrying the threshold across them."""
    pdf = pdf.sort_values(["_chunk", "_hi"], kind="stable")
    theta = int(pdf["_start"].iloc[0])
    chunks, entries = [], []
    for chunk, rows in pdf.groupby("_chunk", sort=True):
        hi = rows["_hi"].to_numpy(dtype=np.int64)
        k = int(np.searchsorted(hi, theta, side="left"))
        if k < len(hi):
            chunks.append(chunk)
            entries.append(theta)
            theta = int(rows["_exit"].iloc[k])
    return pd.DataFrame({"mint": pdf["mint"].iloc[0], "_chunk": pd.Series(chunks, dtype="int64"),
                         "_entry": pd.Series(entries, dtype="int64")})


def _scan_sorted_polls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Greedy interval scan over polls sorted by (mint, chunk, time).

    Rows of one (mint, chunk) are contiguous and may span batches, so the
    next allowed time carries over from one batch to the next.
    """
    cols = list(SAMPLE_SCHEMA.fieldNames())
    key, threshold = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        mint = pdf["mint"].to_numpy()
        chunk = pdf["_chunk"].to_numpy(dtype=np.int64)
        t = pdf["_t"].to_numpy(dtype=np.int64)
        iv = pdf["_iv"].to_numpy(dtype=np.int64)
        entry = pdf["_entry"].to_numpy(dtype=np.int64)
        starts = np.flatnonzero(np.r_[True, (mint[1:] != mint[:-1]) | (chunk[1:] != chunk[:-1])])
        ends = np.r_[starts[1:], len(pdf)]
        kept: list[int] = []
        for s, e in zip(starts, ends):
            k = (mint[s], int(chunk[s]))
            if k != key:
                key, threshold = k, int(entry[s])
            step = int(iv[s])
            run = t[s:e]
            j = int(np.searchsorted(run, threshold, side="left"))
            while j < len(run):
                kept.append(s + j)
                threshold = int(run[j]) + step
                j = int(np.searchsorted(run, threshold, side="left"))
        if kept:
            yield pdf.iloc[kept][cols]


def tiered_sampling(tokens: DataFrame, polls: DataFrame, until: str | None = None,
                    delay_s: int = DECISION_DELAY_S,
                    lifetime_days: int = LIFETIME_DAYS,
                    chunk_polls: int = CHUNK_POLLS) -> DataFrame:
    """Polls kept per token once its tier interval passed since the last kept.

    Polls count from admission (``created_at + delay``) until expiry
    (``created_at + lifetime``) or, when given, the ``until`` column of
    ``tokens`` (e.g. eviction time).

    The greedy chain is exact but never holds a large mint's polls in one
    task: a mint with more than ``chunk_polls`` polls is cut into time
    chunks (each at least ``CHUNK_INTERVALS`` intervals wide); each chunk
    summarises how an entry threshold maps to an exit threshold (a short
    step table); one small pass per mint chains those tables in time order;
    a last pass per chunk emits the kept polls from the chunk's entry.  A
    mint with fewer polls is one chunk entered at admission.
    """
    t = tokens.select(F.col("id").alias("token_id"), "mint", "created_at", "monitoring_tier",
                      *([F.col(until).alias("_until")] if until else []))
    start = F.col("created_at") + F.make_dt_interval(secs=F.lit(delay_s))
    end = F.col("created_at") + F.make_dt_interval(F.lit(lifetime_days))
    ts = F.col("observed_at")
    cond = (ts >= start) & (ts < end)
    if until:
        cond = cond & (F.col("_until").isNull() | (ts < F.col("_until")))
    iv = interval_seconds(F.col("monitoring_tier")).cast("long") * F.lit(1_000_000)
    span_us = (lifetime_days * 86_400 - delay_s) * 1_000_000
    scoped = polls.join(t, "mint").where(cond).select(
        "token_id", "mint", F.col("observed_at").alias("timestamp"), "price_usd", "price_sol",
        F.col("monitoring_tier").cast("int").alias("monitoring_tier"),
        F.unix_micros("observed_at").alias("_t"), F.unix_micros(start).alias("_start"),
        iv.alias("_iv"))
    sizes = scoped.groupBy("mint").agg(F.count(F.lit(1)).alias("_n"))
    n_chunks = F.ceil(F.col("_n") / F.lit(chunk_polls))
    sizes = sizes.select(
        "mint", (n_chunks > 1).alias("_multi"),
        F.ceil(F.lit(span_us) / n_chunks).cast("long").alias("_even"))
    width = F.greatest(F.col("_iv") * CHUNK_INTERVALS, F.col("_even"))
    chunked = (scoped.join(sizes, "mint")
               .withColumn("_width", F.when(F.col("_multi"), width).otherwise(F.lit(span_us)))
               .withColumn("_chunk", F.when(F.col("_multi"), F.floor(
                   (F.col("_t") - F.col("_start")) / F.col("_width"))).otherwise(0)
                   .cast("long")))
    exits = (chunked.where("_multi")
             .select("mint", "_chunk", "_t", "_start", "_iv", "_width")
             .groupBy("mint", "_chunk").applyInPandas(_chunk_exits, _EXIT_SCHEMA))
    entries = exits.groupBy("mint").applyInPandas(_chunk_entries, _ENTRY_SCHEMA)
    # Multi-chunk mints keep only chunks the chain entered; single-chunk
    # mints start at admission.
    entered = (chunked.join(entries, ["mint", "_chunk"], "left")
               .where(~F.col("_multi") | F.col("_entry").isNotNull())
               .withColumn("_entry", F.coalesce("_entry", "_start")))
    ordered = (entered.select(*SAMPLE_SCHEMA.fieldNames(), "_chunk", "_t", "_iv", "_entry")
               .repartition("mint", "_chunk").sortWithinPartitions("mint", "_chunk", "_t"))
    return ordered.mapInPandas(_scan_sorted_polls, SAMPLE_SCHEMA)


PRICE_HISTORY_SCHEMA = T.StructType([
    T.StructField("token_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price_sol", T.DoubleType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap_usd", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("liquidity_sol", T.DoubleType()),
    T.StructField("holder_count", T.LongType()),
    T.StructField("tx_count_5min", T.LongType()),
    T.StructField("buy_count_5min", T.LongType()),
    T.StructField("sell_count_5min", T.LongType()),
    T.StructField("largest_buy_5min", T.DoubleType()),
    T.StructField("monitoring_tier", T.IntegerType()),
])


def price_history_rows(samples: DataFrame) -> DataFrame:
    """Samples as price-history rows: unset measures 0, trade counts NULL,
    missing tier 3; one row per (token_id, timestamp)."""
    def opt(name, default, typ):
        if name in samples.columns:
            return F.coalesce(F.col(name), F.lit(default)).cast(typ)
        return F.lit(default).cast(typ)

    rows = samples.select(
        F.col("token_id").cast("long"), "timestamp",
        opt("price_sol", 0.0, "double").alias("price_sol"),
        opt("price_usd", 0.0, "double").alias("price_usd"),
        opt("market_cap_usd", 0.0, "double").alias("market_cap_usd"),
        opt("volume_24h", 0.0, "double").alias("volume_24h"),
        opt("liquidity_sol", 0.0, "double").alias("liquidity_sol"),
        opt("holder_count", 0, "long").alias("holder_count"),
        opt("tx_count_5min", 0, "long").alias("tx_count_5min"),
        F.lit(None).cast("long").alias("buy_count_5min"),
        F.lit(None).cast("long").alias("sell_count_5min"),
        F.lit(None).cast("double").alias("largest_buy_5min"),
        opt("monitoring_tier", 3, "int").alias("monitoring_tier"))
    return rows.dropDuplicates(["token_id", "timestamp"])


WATCHLIST_SCHEMA = T.StructType([
    T.StructField("mint", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("evicted_at", T.TimestampType()),
    T.StructField("evicted_by", T.StringType()),
])

# Admissions are cut into chunks of this length (by decision time) for the
# watchlist replay; each chunk is one task.
WATCHLIST_CHUNK_S = 3600


def evict_step(h: np.ndarray | int, a3: int, live_other: int, expired3: int,
               capacity: int):
    """One admission of the watchlist replay on the tier-3 removal count.

    ``h`` counts tier-3 tokens already gone (evicted or expired); they are
    always the oldest ones, so the live tier-3 tokens are ranks ``h+1..a3``.
    Returns the new count and whether this admission evicted rank ``h+1``.
    """
    h = np.maximum(h, expired3)
    evict = (live_other + a3 - h >= capacity) & (a3 - h > 0)
    return h + evict, evict


_COUNTS_SCHEMA = T.StructType([
    T.StructField("_w", T.StringType()),
    T.StructField("_chunk", T.LongType()),
    T.StructField("_e0", T.LongType()),
    T.StructField("_x", T.LongType()),
    T.StructField("_out", T.LongType()),
])

_CHUNK_ENTRY_SCHEMA = T.StructType([
    T.StructField("_w", T.StringType()),
    T.StructField("_chunk", T.LongType()),
    T.StructField("_x", T.LongType()),
])

_EVICTION_SCHEMA = T.StructType([
    T.StructField("_w", T.StringType()),
    T.StructField("_rank", T.LongType()),
    T.StructField("evicted_at", T.TimestampType()),
    T.StructField("evicted_by", T.StringType()),
])


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["_d", "mint"], kind="stable")


def _chunk_count_map(capacity: int):
    """Per chunk: the exit removal count for every feasible entry count.

    At most ``capacity`` tier-3 tokens are ever live, so the entry count
    lies in ``[a3 - capacity, a3]`` at the chunk's first admission: at most
    ``capacity + 1`` candidates, replayed together as one vector.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        a3 = pdf["_a3"].to_numpy(dtype=np.int64)
        other = pdf["_other"].to_numpy(dtype=np.int64)
        e3 = pdf["_e3"].to_numpy(dtype=np.int64)
        lo = max(int(e3[0]), int(a3[0]) - capacity, 0)
        x = np.arange(lo, int(a3[0]) + 1, dtype=np.int64)
        h = x.copy()
        for i in range(len(a3)):
            h, _ = evict_step(h, a3[i], other[i], e3[i], capacity)
        return pd.DataFrame({"_w": pdf["_w"].iloc[0], "_chunk": pdf["_chunk"].iloc[0],
                             "_e0": int(e3[0]), "_x": x, "_out": h})
    return run


def _chain_chunks(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per watchlist: walk the chunk maps in time order from an empty list."""
    h = 0
    chunks, entries = [], []
    for chunk, rows in pdf.sort_values(["_chunk", "_x"]).groupby("_chunk", sort=True):
        x = max(h, int(rows["_e0"].iloc[0]))
        hit = rows[rows["_x"] == x]
        if hit.empty:
            raise ValueError(f"watchlist chunk {chunk}: entry count {x} outside its map")
        chunks.append(chunk)
        entries.append(x)
        h = int(hit["_out"].iloc[0])
    return pd.DataFrame({"_w": pdf["_w"].iloc[0], "_chunk": pd.Series(chunks, dtype="int64"),
                         "_x": pd.Series(entries, dtype="int64")})


def _chunk_evictions(capacity: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        h = int(pdf["_x"].iloc[0])
        a3 = pdf["_a3"].to_numpy(dtype=np.int64)
        other = pdf["_other"].to_numpy(dtype=np.int64)
        e3 = pdf["_e3"].to_numpy(dtype=np.int64)
        when, mints = pdf["decided_at"].to_numpy(), pdf["mint"].to_numpy()
        ranks, at, by = [], [], []
        for i in range(len(a3)):
            h2, evict = evict_step(h, a3[i], other[i], e3[i], capacity)
            if evict:
                ranks.append(int(h2))
                at.append(when[i])
                by.append(mints[i])
            h = int(h2)
        return pd.DataFrame({"_w": pdf["_w"].iloc[0], "_rank": pd.Series(ranks, dtype="int64"),
                             "evicted_at": pd.Series(at, dtype="datetime64[us]"),
                             "evicted_by": pd.Series(by, dtype="object")})
    return run


def bounded_watchlist(decisions: DataFrame, capacity: int = 30,
                      lifetime_days: int = LIFETIME_DAYS,
                      watchlist: Column | None = None,
                      chunk_s: int = WATCHLIST_CHUNK_S) -> DataFrame:
    """Evictions of each watchlist under a soft capacity.

    Admissions are replayed at ``decided_at`` (ties by mint): tokens with
    ``created_at + lifetime <= decided_at`` leave; at capacity the oldest
    tier-3 token (by ``created_at``, then mint) is evicted; the newcomer
    joins.  ``decided_at - created_at`` must be the same for every row (as
    :func:`delayed_admission` produces), so creation and admission order agree.

    Evictions and expiry both remove the oldest tier-3 tokens, so the state
    is one number: how many tier-3 tokens are gone.  The running counts each
    admission needs (tier-3 admissions before it, live other-tier tokens,
    expired tier-3 tokens) are prefix sums over time buckets; the replay
    then runs per time chunk over at most ``capacity + 1`` entry states, a
    small pass per watchlist chains the chunks, and a last pass per chunk
    names the evicted rank, joined back to its mint.
    """
    lifetime_us = lifetime_days * 86_400 * 1_000_000
    chunk_us = chunk_s * 1_000_000
    wl = watchlist if watchlist is not None else F.lit("default")
    adm = decisions.where("admitted").select(
        wl.cast("string").alias("_w"), "mint", F.col("tier").cast("int").alias("tier"),
        "decided_at", F.unix_micros("created_at").alias("_c"),
        F.unix_micros("decided_at").alias("_d"))
    is3 = (F.col("tier") == 3).cast("long")
    # Admissions at their creation time, and for each one a probe at the
    # latest creation time already expired at its decision; at equal times
    # admissions sort first (the expiry test is inclusive).
    events = adm.select("_w", "mint", F.col("_c").alias("_t"), F.lit(0).alias("_k"),
                        is3.alias("_is3"), (1 - is3).alias("_iso"))
    probes = adm.select("_w", "mint", (F.col("_d") - lifetime_us).alias("_t"),
                        F.lit(1).alias("_k"), F.lit(0).cast("long").alias("_is3"),
                        F.lit(0).cast("long").alias("_iso"))
    seq = events.unionByName(probes).withColumn("_b", F.floor(F.col("_t") / chunk_us))
    per_bucket = seq.groupBy("_w", "_b").agg(F.sum("_is3").alias("_n3"),
                                             F.sum("_iso").alias("_no"))
    wb = Window.partitionBy("_w").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_w", "_b", F.coalesce(F.sum("_n3").over(wb), F.lit(0)).alias("_o3"),
        F.coalesce(F.sum("_no").over(wb), F.lit(0)).alias("_oo"))
    wi = (Window.partitionBy("_w", "_b").orderBy("_t", "_k", "mint")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = seq.join(offsets, ["_w", "_b"]).select(
        "_w", "mint", "_k", "_is3", "_iso",
        (F.col("_o3") + F.sum("_is3").over(wi)).alias("_c3"),
        (F.col("_oo") + F.sum("_iso").over(wi)).alias("_co"))
    before = cum.where(F.col("_k") == 0).select(
        "_w", "mint", (F.col("_c3") - F.col("_is3")).alias("_a3"),
        (F.col("_co") - F.col("_iso")).alias("_ob"))
    expired = cum.where(F.col("_k") == 1).select(
        "_w", "mint", F.col("_c3").alias("_e3"), F.col("_co").alias("_oe"))
    counted = (adm.join(before, ["_w", "mint"]).join(expired, ["_w", "mint"])
               .select("_w", "mint", "tier", "decided_at", "_d", "_a3", "_e3",
                       (F.col("_ob") - F.col("_oe")).alias("_other"),
                       F.floor(F.col("_d") / chunk_us).cast("long").alias("_chunk")))
    maps = (counted.select("_w", "_chunk", "mint", "_d", "_a3", "_other", "_e3")
            .groupBy("_w", "_chunk").applyInPandas(_chunk_count_map(capacity), _COUNTS_SCHEMA))
    entries = maps.groupBy("_w").applyInPandas(_chain_chunks, _CHUNK_ENTRY_SCHEMA)
    evictions = (counted.select("_w", "_chunk", "mint", "decided_at", "_d", "_a3", "_other",
                                "_e3")
                 .join(entries, ["_w", "_chunk"])
                 .groupBy("_w", "_chunk").applyInPandas(_chunk_evictions(capacity),
                                                        _EVICTION_SCHEMA))
    ranked = counted.select("_w", "mint", "tier", "decided_at",
                            F.when(F.col("tier") == 3, F.col("_a3") + 1).alias("_rank"))
    return ranked.join(evictions, ["_w", "_rank"], "left").select(
        "mint", "tier", "decided_at", "evicted_at", "evicted_by")
