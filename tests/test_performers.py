"""Ranks, early signals and the performer model against plain Python and NumPy."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintlens.operators import performers, ranks
from mintlens.plans import market, monitor
from mintlens.session import scratch_path

FEATURES = performers.RAW_EARLY_COLUMNS


def test_ranks_and_medians_of_uneven_groups(spark):
    pick = random.Random(1)
    groups = {"large": 500, "even": 4, "one": 1, "odd": 5}
    rows = [(g, float(pick.choice([0, -1.5, 2, i, i]))) for g, n in groups.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "g string, v double")
    of = {g: [v for h, v in rows if h == g] for g in groups}
    assert {r.g: r.median for r in ranks.medians(frame, ["g"], "v").collect()} == {g: statistics.median(v) for g, v in of.items()}
    counted = frame.groupBy("g", "v").agg(F.count("*").alias("count"))
    assert {(r.g, r.v): (r.below, r.n) for r in ranks.ranked_values(counted, ["g"], "v").collect()} == {
        (g, v): (sum(x < v for x in of[g]), len(of[g])) for g, v in rows}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_early_signals_match_plain_ranking(spark, data_root, scale):
    folder = str(data_root / scale)
    coins = market.training_set(spark, folder).collect()
    want = {}
    for f in FEATURES:
        part = [(float(c[f]), c.top_10_performer) for c in coins if c[f] is not None and math.isfinite(c[f])]
        share = sum(top for _, top in part) / max(1, len(part))
        for value, top in part:
            bucket = 1 + 10 * sum(v < value for v, _ in part) // len(part)
            want.setdefault((f, bucket), []).append((value, top, share))
    found = {(r.feature, r.bucket): r for r in market.early_signal_report(spark, folder).collect()}
    assert found.keys() == want.keys() and len(want) > 20
    for key, part in want.items():
        values, tops, (share, *_) = zip(*part)
        r = found[key]
        assert (r.low, r.high, r.coins, r.top_performers) == (min(values), max(values), len(part), sum(tops))
        assert r.top_share == pytest.approx(sum(tops) / len(part)) and r.lift == pytest.approx(sum(tops) / len(part) / share)


def plain_model(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Small gradient steps to the optimum, then checked by the caller."""
    z, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    ridge = np.r_[0.0, np.full(x.shape[1], 2 * penalty)]
    rate = 1 / (np.linalg.eigvalsh(z.T @ z / len(z) / 4 + np.diag(ridge)).max())
    for _ in range(200_000):
        slope = z.T @ (1 / (1 + np.exp(-z @ w)) - y) / len(z) + ridge * w
        if np.abs(slope).max() < 1e-13:
            break
        w = w - rate * slope
    return w


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_performer_model_reaches_the_optimum(spark, data_root, scale):
    folder, output = str(data_root / scale), scratch_path(spark, "model")
    coins = market.training_set(spark, folder).collect()
    found = {r.symbol: r for r in market.performer_model_job(spark, folder, output).collect()}
    x = np.array([[float(c[f]) if c[f] is not None and math.isfinite(c[f]) else 0.0 for f in FEATURES] for c in coins])
    y, held = np.array([c.top_10_performer for c in coins]), np.array([zlib.crc32(c.symbol.encode()) % 5 == 0 for c in coins])
    spread = x[~held].std(0) > 0
    z = ((x - x[~held].mean(0)) / np.where(spread, x[~held].std(0), 1))[:, spread]
    w = plain_model(z[~held], y[~held], 0.005)
    p = 1 / (1 + np.exp(-(w[0] + z @ w[1:])))
    assert len(found) == len(coins) and [found[c.symbol].held_out for c in coins] == list(held)
    assert [found[c.symbol].probability for c in coins] == pytest.approx(list(p), abs=1e-9)
    quality, model = (spark.read.parquet(f"{output}/{name}") for name in ("quality", "model"))
    r = quality.first()
    wins = [(a > b) + (a == b) / 2 for a in p[held & (y == 1)] for b in p[held & (y == 0)]]
    assert (r.coins, r.top_performers) == (held.sum(), y[held].sum()) and r.log_loss == pytest.approx(
        -np.mean(np.log(np.where(y == 1, p, 1 - p)[held])))
    assert r.area_under_curve == (pytest.approx(np.mean(wins)) if wins else None)
    again = performers.score_performers(market.training_set(spark, folder), model)
    assert {s.symbol: s.probability for s in again.collect()} == {s: r.probability for s, r in found.items()}


def test_models_without_rows_or_with_one_label(spark):
    schema = "symbol string, top_10_performer tinyint, " + ", ".join(f"{f} double" for f in FEATURES)
    rows = [(str(i), 1, float(i), None, float("nan"), 1.0, 2.0) for i in range(5)]
    coins = spark.createDataFrame(rows, schema)
    for label, want in ((1, 1.0), (0, 0.0)):
        model = performers.fit_performer_model(coins.withColumn("top_10_performer", F.lit(label)))
        assert {r.probability for r in performers.score_performers(coins, model).collect()} == {want}
    empty = performers.score_performers(coins, performers.fit_performer_model(coins.limit(0)))
    assert {r.probability for r in empty.collect()} == {None} and performers.model_quality(empty).first().coins == 0


def test_fitting_ends_where_rounding_hides_the_loss(spark):
    pick, tracker = random.Random(3), spark.sparkContext.statusTracker()
    schema = "top_10_performer int, " + ", ".join(f"{f} double" for f in FEATURES)
    for size in (300, 1000, 3000):
        rows = [(int(pick.random() < 0.3), *[pick.lognormvariate(0, 2) for _ in FEATURES]) for _ in range(size)]
        coins = spark.createDataFrame([(int(y or a > 9), a, *rest) for y, a, *rest in rows], schema)
        spark.sparkContext.setJobGroup(f"fit {size}", "model of made-up coins")
        performers.fit_performer_model(coins)
        assert len(tracker.getJobIdsForGroup(f"fit {size}")) < 40
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_launch_model_reaches_the_optimum(spark, data_root, scale):
    folder, output = str(data_root / scale), scratch_path(spark, "launch_model")
    end = spark.read.parquet(f"{folder}/chain_txs.parquet").agg(F.max("observed_at")).first()[0]
    screened = {r.mint: (r.checks_passed, r.score) for r in monitor.delayed_admission(spark, folder).collect()}
    want = {}
    for r in monitor.launch_outcome_job(spark, folder).collect():
        watched = r.created_at + dt.timedelta(days=8)
        if r.pool_at is None or r.pool_at >= r.created_at + dt.timedelta(hours=1):
            reached = int(r.pool_at is not None and r.pool_at < watched) if watched <= end else None
            want[r.mint] = (reached, [float(v or 0) for v in (r.buys_1h, r.sells_1h, r.buyers_1h, *screened[r.mint])])
    found = {r.mint: r for r in monitor.launch_model_job(spark, folder, output).collect()}
    assert {m: r.reached_pool for m, r in found.items()} == {m: y for m, (y, _) in want.items()}
    held = {m: zlib.crc32(m.encode()) % 5 == 0 for m in want}
    assert {m: r.held_out for m, r in found.items()} == held
    fit = [m for m, (y, _) in want.items() if y is not None and not held[m]]
    x, y = np.array([want[m][1] for m in fit]), np.array([want[m][0] for m in fit])
    if 0 < y.sum() < len(y):
        used = x.std(0) > 0
        w = plain_model(((x - x.mean(0)) / np.where(used, x.std(0), 1))[:, used], y, 0.005)
        z = ((np.array([v for _, v in want.values()]) - x.mean(0)) / np.where(used, x.std(0), 1))[:, used]
        p = 1 / (1 + np.exp(-(w[0] + z @ w[1:])))
    else:
        p = np.full(len(want), float(y.max()))
    assert [found[m].probability for m in want] == pytest.approx(list(p), abs=1e-9)
    quality = spark.read.parquet(f"{output}/quality").first()
    known = [want[m][0] for m in want if held[m] and want[m][0] is not None]
    assert (quality.tokens, quality.reached_pool) == (len(known), sum(known))
    assert not spark.read.parquet(f"{output}/model").isEmpty()
