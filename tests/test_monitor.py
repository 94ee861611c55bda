"""Screen, tier, watchlist, expiry and sampling rules on small built inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mintlens.operators import monitor

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 1, tzinfo=UTC)

METRICS_DDL = ("mint string, observed_at timestamp, liquidity_sol double, holder_count long, "
               "tx_count long, liquidity_change double, volume_1h double")


@pytest.mark.parametrize("row,checks,admitted,score,tier", [
    ((None, None, None, None, None), 1, False, 0, 3),
    ((3.0, 20, 50, -50.0, 10.0), 3, True, 0, 3),
    ((3.0, 19, 50, -50.0, 10.0), 2, False, 0, 3),
    ((11.0, 51, 0, 0.0, 20.0), 4, True, 4, 2),
    ((20.0, 100, 0, 0.0, 100.0), 4, True, 6, 2),
    ((21.0, 100, 50, 0.0, 100.0), 5, True, 7, 1),
])
def test_screen_and_tier_boundaries(spark, row, checks, admitted, score, tier):
    liq, holders, txs, change, vol = row
    df = spark.createDataFrame([("m", T0, liq, holders, txs, change, vol)], METRICS_DDL)
    s = monitor.admission_screen(df).first()
    t = monitor.monitoring_tier(df).first()
    assert (s.checks_passed, s.admitted, t.score, t.tier) == (checks, admitted, score, tier)


def test_keep_by_interval():
    secs = np.array([0, 290, 310, 600, 610]) * 1_000_000
    assert list(monitor.keep_by_interval(secs, 300 * 1_000_000)) == [0, 2, 4]


def test_tiered_sampling_window_and_interval(spark):
    tokens = spark.createDataFrame(
        [(1, "a", T0, 1), (2, "b", T0, 3)],
        "id long, mint string, created_at timestamp, monitoring_tier int")
    start = T0 + dt.timedelta(hours=1)
    polls = [("a", start + dt.timedelta(seconds=s), 1.0, 0.02) for s in (0, 290, 310, 600, 610)]
    polls += [("a", T0 + dt.timedelta(minutes=30), 1.0, 0.02),          # before admission
              ("a", T0 + dt.timedelta(days=8), 1.0, 0.02),              # at expiry
              ("b", start + dt.timedelta(seconds=1799), 1.0, 0.02),
              ("b", start, 1.0, 0.02)]
    df = spark.createDataFrame(polls, "mint string, observed_at timestamp, price_usd double, "
                                      "price_sol double")
    naive_start = start.replace(tzinfo=None)
    got = sorted((r.mint, (r.timestamp - naive_start).total_seconds())
                 for r in monitor.tiered_sampling(tokens, df).collect())
    assert got == [("a", 0), ("a", 310), ("a", 610), ("b", 0)]


def replay_watchlist(admissions: pd.DataFrame, capacity: int,
                     lifetime: pd.Timedelta) -> pd.DataFrame:
    """The watchlist rules as a plain loop over admissions in order."""
    adm = admissions.sort_values(["decided_at", "mint"], kind="stable").reset_index(drop=True)
    evicted_at = [pd.NaT] * len(adm)
    evicted_by: list = [None] * len(adm)
    live: list[int] = []
    for i, row in adm.iterrows():
        now = row["decided_at"]
        live = [j for j in live if not (adm.at[j, "created_at"] + lifetime <= now)]
        if len(live) >= capacity:
            tier3 = [j for j in live if adm.at[j, "tier"] == 3]
            if tier3:
                victim = min(tier3, key=lambda j: (adm.at[j, "created_at"], adm.at[j, "mint"]))
                live.remove(victim)
                evicted_at[victim] = now
                evicted_by[victim] = row["mint"]
        live.append(i)
    out = adm[["mint", "tier", "decided_at"]].copy()
    out["evicted_at"] = evicted_at
    out["evicted_by"] = evicted_by
    return out


def test_watchlist_eviction_order():
    names = ["a", "b", "c", "d", "e"]
    tiers = [3, 1, 1, 3, 2]
    base = pd.Timestamp("2026-11-01")
    adm = pd.DataFrame({
        "mint": names, "tier": tiers,
        "created_at": [base + pd.Timedelta(minutes=i) for i in range(5)],
        "decided_at": [base + pd.Timedelta(hours=1, minutes=i) for i in range(5)],
    })
    out = replay_watchlist(adm, 2, pd.Timedelta(days=8)).set_index("mint")
    assert out.loc["a", "evicted_by"] == "c"
    assert out.loc["d", "evicted_by"] == "e"
    assert out.loc[["b", "c", "e"], "evicted_by"].isna().all()


def test_expiry_boundary_and_staleness(spark):
    as_of = dt.datetime(2026, 12, 31, tzinfo=UTC)
    tokens = spark.createDataFrame([
        ("stay", as_of - dt.timedelta(days=8) + dt.timedelta(seconds=1), 1),
        ("gone", as_of - dt.timedelta(days=8), 1),
        ("future", as_of + dt.timedelta(days=1), 1),
    ], "mint string, created_at timestamp, monitoring_tier int")
    kept = {r.mint for r in monitor.expire_tokens(tokens, as_of).collect()}
    assert kept == {"stay", "future"}

    watched = spark.createDataFrame([
        ("old", as_of - dt.timedelta(days=3), 3),
        ("fresh", as_of - dt.timedelta(days=3), 1),
        ("never", as_of - dt.timedelta(days=3), 2),
    ], "mint string, created_at timestamp, monitoring_tier int")
    quotes = spark.createDataFrame([
        ("old", as_of - dt.timedelta(hours=24, seconds=10), 1.0, 0.02),
        ("fresh", as_of - dt.timedelta(seconds=299), 1.0, 0.02),
    ], "mint string, timestamp timestamp, price_usd double, price_sol double")
    stale = {r.mint for r in monitor.stale_tokens(watched, quotes, as_of).collect()}
    assert stale == {"old", "never"}


def test_price_quotes_rules(spark):
    # Made-up quote replies for the test.
    rows = [
        ("M", 200, '{"data":{"M":{"id":"M","type":"derivedPrice","price":2.5}},"timeTaken":0.1}', T0),
        ("M", 200, '{"data":{"M":{"id":"M","type":"derivedPrice","price":2.5}},"timeTaken":0.1}', T0),
        ("M", 200, '{"data":{"M":{"id":"M","price":null}}}', T0 + dt.timedelta(seconds=1)),
        ("M", 200, '{"data":{"m":{"id":"m","price":1.0}}}', T0 + dt.timedelta(seconds=2)),
        ("M", 200, '{"data":{}}', T0 + dt.timedelta(seconds=3)),
        ("M", 429, '{"error":"Too Many Requests"}', T0 + dt.timedelta(seconds=4)),
        ("M", 500, "<html><body>upstream error</body></html>", T0 + dt.timedelta(seconds=5)),
    ]
    df = spark.createDataFrame(rows, "mint string, status int, body string, observed_at timestamp")
    got = sorted((r.timestamp, r.price_usd, r.price_sol)
                 for r in monitor.price_quotes(df).collect())
    assert [(p, s) for _, p, s in got] == [(2.5, 0.05), (0.0, 0.0)]


def test_sequence_ids_are_consecutive(spark):
    rows = [(f"m{i:03d}", T0 + dt.timedelta(hours=7 * i)) for i in range(60)]
    df = spark.createDataFrame(rows, "mint string, created_at timestamp")
    out = monitor.sequence_ids(df, ["created_at", "mint"], F.to_date("created_at"), 5)
    got = [r.mint for r in out.orderBy("id").collect()]
    assert got == [m for m, _ in rows]
    assert sorted(r.id for r in out.collect()) == list(range(5, 65))


def _greedy_by_mint(pdf: pd.DataFrame, start: dict, interval_s: dict) -> set:
    """Kept (mint, timestamp) pairs from a plain loop over each mint's polls."""
    kept = set()
    for mint, g in pdf.groupby("mint"):
        last = None
        for ts in sorted(g["observed_at"]):
            if ts < start[mint]:
                continue
            if last is None or (ts - last).total_seconds() >= interval_s[mint]:
                kept.add((mint, ts))
                last = ts
    return kept


@pytest.mark.parametrize("chunk_polls,batch_rows", [(50, 10_000), (monitor.CHUNK_POLLS, 10_000),
                                                    (monitor.CHUNK_POLLS, 64)])
def test_tiered_sampling_across_chunks_matches_plain_loop(spark, chunk_polls, batch_rows):
    # A dense mint with irregular gaps spanning many chunks, a sparse one,
    # polls exactly one interval apart, and long silences between bursts.
    rng = np.random.default_rng(7)
    tokens = [(1, "hot", T0, 1), (2, "sparse", T0, 2), (3, "grid", T0, 3), (4, "bursty", T0, 1)]
    start = T0 + dt.timedelta(hours=1)
    rows = []
    gaps = rng.integers(1, 400, size=3000)
    offsets = np.cumsum(gaps)
    rows += [("hot", start + dt.timedelta(seconds=int(s))) for s in offsets]
    rows += [("sparse", start + dt.timedelta(seconds=int(s)))
             for s in np.sort(rng.choice(7 * 86400, size=60, replace=False))]
    rows += [("grid", start + dt.timedelta(seconds=1800 * i)) for i in range(300)]
    for b in range(12):
        base = b * 40_000
        rows += [("bursty", start + dt.timedelta(seconds=base + int(s)))
                 for s in np.sort(rng.choice(3000, size=50, replace=False))]
    pdf = pd.DataFrame(rows, columns=["mint", "observed_at"]).drop_duplicates()
    pdf = pdf[pdf["observed_at"] < T0 + dt.timedelta(days=8)]
    polls = spark.createDataFrame(
        [(m, ts.to_pydatetime(), 1.0, 0.02) for m, ts in pdf.itertuples(index=False)],
        "mint string, observed_at timestamp, price_usd double, price_sol double")
    tok = spark.createDataFrame(tokens, "id long, mint string, created_at timestamp, "
                                        "monitoring_tier int")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(batch_rows))  # small batches split one mint's run
    try:
        got = {(r.mint, pd.Timestamp(r.timestamp, tz="UTC"))
               for r in monitor.tiered_sampling(tok, polls, chunk_polls=chunk_polls).collect()}
    finally:
        spark.conf.set(key, before)
    interval = {m: monitor.TIER_INTERVAL_S[t] for _, m, _, t in tokens}
    want = _greedy_by_mint(pdf, {m: pd.Timestamp(start) for m in interval}, interval)
    assert got == want
    assert len(want) > 500


@pytest.mark.parametrize("capacity,seed", [(2, 1), (5, 2), (30, 3)])
def test_bounded_watchlist_matches_plain_replay(spark, capacity, seed):
    # Bursts of admissions over three weeks, so the list fills, overflows with
    # tiers 1-2, drains by expiry and is replayed across many hour chunks.
    rng = np.random.default_rng(seed)
    n = 400
    base = pd.Timestamp("2026-11-01")
    gaps = rng.choice([1, 30, 600, 4000, 40000], size=n, p=[0.3, 0.3, 0.2, 0.15, 0.05])
    created = base + pd.to_timedelta(np.cumsum(gaps), unit="s")
    tiers = rng.choice([1, 2, 3], size=n, p=[0.15, 0.25, 0.6])
    adm = pd.DataFrame({"mint": [f"t{i:04d}" for i in range(n)], "tier": tiers,
                        "created_at": created, "decided_at": created + pd.Timedelta(hours=1)})
    want = replay_watchlist(adm, capacity, pd.Timedelta(days=8)).set_index("mint")
    decisions = spark.createDataFrame(
        [(m, int(t), c.to_pydatetime(), d.to_pydatetime(), True)
         for m, t, c, d in adm.itertuples(index=False)],
        "mint string, tier int, created_at timestamp, decided_at timestamp, admitted boolean")
    got = {r.mint: r for r in monitor.bounded_watchlist(decisions, capacity).collect()}
    assert set(got) == set(want.index)
    for mint, r in got.items():
        w = want.loc[mint]
        assert r.evicted_by == w["evicted_by"], mint
        same_time = (r.evicted_at is None and pd.isna(w["evicted_at"])) or \
            pd.Timestamp(r.evicted_at) == w["evicted_at"]
        assert same_time, mint
    assert want["evicted_by"].notna().sum() > 20


RECORD_DDL = ("mint string, name string, symbol string, created_at timestamp, "
              "platform string, creation_tx string")


def test_registry_merge_first_write_wins(spark):
    # Made-up token records: mint "b" launches twice, "c" before and after the cut.
    cut = T0 + dt.timedelta(days=10)
    recs = [("a", "A", "A", T0 + dt.timedelta(days=1), "pump_fun", "tx1"),
            ("b", "B", "B", T0 + dt.timedelta(days=2), "pump_fun", "tx3"),
            ("b", "B2", "B2", T0 + dt.timedelta(days=2), "pump_fun", "tx2"),
            ("c", "C", "C", T0 + dt.timedelta(days=3), "pump_fun", "tx4"),
            ("c", "C2", "C2", T0 + dt.timedelta(days=11), "pump_fun", "tx5"),
            ("e", "E", "E", T0 + dt.timedelta(days=12), "pump_fun", "tx7"),
            ("d", "D", "D", T0 + dt.timedelta(days=12), "pump_fun", "tx6")]
    df = spark.createDataFrame(recs, RECORD_DDL)
    before = df.where(F.col("created_at") < F.lit(cut))
    after = df.where(F.col("created_at") >= F.lit(cut))
    first = monitor.new_registry_rows(None, before)
    rows = {r.mint: (r.id, r.creation_tx) for r in first.collect()}
    assert rows == {"a": (1, "tx1"), "b": (2, "tx2"), "c": (3, "tx4")}
    fresh = {r.mint: (r.id, r.creation_tx)
             for r in monitor.new_registry_rows(first, after).collect()}
    assert fresh == {"d": (4, "tx6"), "e": (5, "tx7")}
    merged = first.unionByName(monitor.new_registry_rows(first, after))
    assert monitor.new_registry_rows(merged, after).count() == 0


def test_delayed_admission_window_and_ties(spark):
    # Made-up launches and measures around the one-hour decision window.
    launches = spark.createDataFrame(
        [("m1", T0), ("m2", T0), ("m3", T0)], "mint string, created_at timestamp")
    hour = dt.timedelta(hours=1)
    rows = [("m1", T0 + hour, 3.0, 20, 50, 0.0, 11.0),               # at the end: counts
            ("m1", T0 + hour, 25.0, 200, 60, 0.0, 150.0),            # same time, more liquidity
            ("m1", T0 + hour + dt.timedelta(seconds=1), 0.0, 0, 0, 0.0, 0.0),  # too late
            ("m2", T0 - dt.timedelta(seconds=1), 50.0, 500, 500, 0.0, 500.0),  # too early
            ("m3", T0, None, None, None, None, None)]
    metrics = spark.createDataFrame(rows, METRICS_DDL)
    got = {r.mint: r for r in monitor.delayed_admission(launches, metrics).collect()}
    naive = T0.replace(tzinfo=None)
    assert got["m1"].metrics_at == naive + hour
    assert (got["m1"].checks_passed, got["m1"].admitted, got["m1"].score, got["m1"].tier) \
        == (5, True, 9, 1)
    assert got["m2"].metrics_at is None
    assert (got["m2"].checks_passed, got["m2"].admitted, got["m2"].tier) == (1, False, 3)
    assert (got["m3"].checks_passed, got["m3"].admitted, got["m3"].tier) == (1, False, 3)
    assert all(r.decided_at == naive + hour for r in got.values())


def test_samples_at_poll_time_use_latest_rows(spark):
    as_of = T0 + dt.timedelta(days=1)
    tokens = spark.createDataFrame([("q", T0, 2), ("none", T0, 3), ("later", as_of + dt.timedelta(1), 1)],
                                   "mint string, created_at timestamp, monitoring_tier int")
    quotes = spark.createDataFrame(
        [("q", T0 + dt.timedelta(hours=1), 1.0, 0.02), ("q", T0 + dt.timedelta(hours=2), 2.0, 0.04),
         ("q", as_of + dt.timedelta(seconds=1), 9.0, 0.18)],
        "mint string, timestamp timestamp, price_usd double, price_sol double")
    metrics = spark.createDataFrame(
        [("q", T0 + dt.timedelta(hours=3), 4.0, 10, 5, 0.0, None),
         ("q", T0 + dt.timedelta(hours=3), 7.0, None, 6, 0.0, 1.0)], METRICS_DDL)
    got = {r.mint: r for r in monitor.token_metric_samples(tokens, quotes, metrics, as_of).collect()}
    assert set(got) == {"q", "none"}
    q = got["q"]
    assert (q.price_usd, q.price_sol, q.liquidity_sol, q.holder_count, q.tx_count, q.volume_1h) \
        == (2.0, 0.04, 7.0, 0, 6, 1.0)
    n = got["none"]
    assert n.timestamp == as_of.replace(tzinfo=None)
    assert (n.price_usd, n.liquidity_sol, n.holder_count, n.monitoring_tier) == (0.0, 0.0, 0, 3)


def test_token_records_and_id_resolution(spark):
    # Made-up launches: a missing name and symbol default, an empty one stays.
    launches = spark.createDataFrame(
        [("m1", "sig1", 1, T0, None, None, "u"), ("m2", "sig2", 2, T0, "", "S", "u")],
        "mint string, signature string, slot long, timestamp timestamp, name string, "
        "symbol string, uri string")
    recs = {r.creation_tx: r for r in monitor.token_records(launches).collect()}
    assert (recs["sig1"].name, recs["sig1"].symbol) == (monitor.UNKNOWN, monitor.UNKNOWN)
    assert (recs["sig2"].name, recs["sig2"].symbol, recs["sig2"].platform) == ("", "S", "pump_fun")
    registry = spark.createDataFrame([(7, "m1")], "id long, mint string")
    samples = spark.createDataFrame(
        [("m1", T0, 1.0, 0.02), ("m1", T0, 1.0, 0.02), ("m9", T0, 3.0, 0.06)],
        "mint string, timestamp timestamp, price_usd double, price_sol double")
    got = [(r.token_id, r.mint) for r in monitor.resolve_token_ids(samples, registry).collect()]
    assert got == [(7, "m1"), (7, "m1")]


def test_price_history_rows_defaults(spark):
    samples = spark.createDataFrame(
        [(1, T0, 2.0, None, None), (1, T0, 2.0, None, None), (2, T0, None, 0.5, 1)],
        "token_id long, timestamp timestamp, price_usd double, price_sol double, "
        "monitoring_tier int")
    rows = {r.token_id: r for r in monitor.price_history_rows(samples).collect()}
    assert len(rows) == 2 and monitor.price_history_rows(samples).count() == 2
    a, b = rows[1], rows[2]
    assert (a.price_usd, a.price_sol, a.market_cap_usd, a.holder_count, a.monitoring_tier) \
        == (2.0, 0.0, 0.0, 0, 3)
    assert (a.buy_count_5min, a.sell_count_5min, a.largest_buy_5min) == (None, None, None)
    assert (b.price_usd, b.price_sol, b.monitoring_tier) == (0.0, 0.5, 1)
