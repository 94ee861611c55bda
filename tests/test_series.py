"""Series metrics and features agree with a one-series-at-a-time computation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import brute
from mintlens.operators import features, labels, series
from mintlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def history(request, spark, data_root):
    folder = str(data_root / request.param)
    return folder, read_table(spark, folder, "coin_history")


@pytest.fixture(scope="module")
def expected(history):
    folder, _ = history
    return brute.load_history(f"{folder}/coin_history.parquet")


def _assert_same(got, want, what):
    for name, g, w in zip(("a", "b", "c", "d", "e", "f", "g"), got, want):
        assert brute.same(g, w, 1e-7), f"{what}: {name} {g!r} != {w!r}"


def test_metrics_match(history, expected):
    _, h = history
    rows = features.series_metrics(h, chunk_rows=50).collect()
    assert len(rows) == len(expected)
    for r in rows:
        want = brute.metrics(expected[(r.coin_id, r.frequency)])
        _assert_same((r["return"], r.volatility, r.max_drawdown), want, r.coin_id)


def test_chunking_does_not_change_order(history):
    _, h = history
    cols = ["coin_id", "frequency", "position", "timestamp", "price", "prev_price", "peak"]
    one = series.sequence_series(h).select(*cols)
    many = series.sequence_series(h, chunk_rows=7).select(*cols)
    assert one.exceptAll(many).count() == 0
    assert many.exceptAll(one).count() == 0


def test_stray_timestamp_leaves_chunks_even(spark):
    """One point years before the rest does not put the rest in one chunk."""
    rows = spark.range(10_001).selectExpr(
        "'c' AS coin_id", "'minute' AS frequency", "CASE WHEN id = 0 THEN timestamp'1990-01-01' "
        "ELSE timestamp'2026-01-01' + make_interval(0, 0, 0, 0, 0, id) END AS timestamp", "double(id) AS price")
    minutes = rows.withColumn("_bucket", F.floor(F.unix_micros("timestamp") / series.BUCKET_MICROS))
    sizes = series._in_chunks(minutes, series.SERIES_KEY, 1000).groupBy(
        "_chunk").count().collect()
    assert len(sizes) == 11 and max(r["count"] for r in sizes) <= 1001
    found = series.sequence_series(rows, chunk_rows=1000).where("position <> price + 1 OR peak <> price")
    assert found.count() == 0


def test_heads_are_cut_before_the_shuffle(history):
    _, h = history
    plan = series.series_head(h)._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:]


def test_returns_equal_those_of_the_ordered_series(history):
    _, h = history
    found = {(r.coin_id, r.frequency): r for r in features.series_returns(h).collect()}
    for r in features.series_metrics(h).collect():
        other = found.pop((r.coin_id, r.frequency))
        assert other.n == r.n and brute.same(other["return"], r["return"])
    assert not found


@pytest.mark.parametrize("n", [1, 2, 16, 17, 300])
def test_nearest_rank_on_small_inputs(spark, n):
    df = spark.range(n).selectExpr("double(id * 7 % 11) AS r")
    got = labels.nearest_rank_values(df, "r", {"a": 0.9, "b": 0.1}).first()
    values = [float(i * 7 % 11) for i in range(n)]
    assert (got.a, got.b, got.n) == (brute.nearest(values, 0.9), brute.nearest(values, 0.1), n)


def test_early_features_match(history, expected):
    _, h = history
    rows = features.early_features(h).collect()
    assert len(rows) == sum(1 for v in expected.values() if len(v) >= 3)
    for r in rows:
        w = brute.window_features(expected[(r.coin_id, r.frequency)], 3)
        got = (r.early_return, r.early_volatility, r.early_sharpe,
               r.early_marketcap_growth, r.early_volume_growth, r.early_avg_volume,
               r.early_positive_days)
        want = (w["return"], w["volatility"], w["sharpe"], w["marketcap_growth"],
                w["volume_growth"], w["avg_volume"], w["positive"])
        _assert_same(got, want, r.coin_id)


def test_raw_early_features_match(history, expected):
    _, h = history
    rows = features.early_features_raw(h).collect()
    for r in rows:
        want = brute.raw_early(expected[(r.coin_id, r.frequency)])
        got = (r.early_return, r.early_volatility, r.marketcap_growth, r.avg_volume,
               r.positive_days)
        _assert_same(got, want, r.coin_id)


def test_horizon_features_match(history, expected):
    _, h = history
    rows = features.horizon_features(h).collect()
    for r in rows:
        pts = expected[(r.coin_id, r.frequency)]
        for d in features.HORIZONS:
            if len(pts) < d:
                assert r[f"return_{d}d"] is None
                continue
            w = brute.window_features(pts, d)
            for m in features.HORIZON_MEASURES:
                assert brute.same(r[f"{m}_{d}d"], w[m], 1e-7), (r.coin_id, d, m)


def test_thresholds_and_labels(history, expected, spark):
    _, h = history
    daily = h.where(F.col("frequency") == "daily")
    m = features.series_metrics(daily).where("n >= 3").select(
        F.col("coin_id").alias("symbol"), "return")
    t = labels.return_thresholds(m).first()
    rets = [brute.metrics(v)[0] for (c, f), v in expected.items()
            if f == "daily" and len(v) >= 3]
    assert brute.same(t.upper, brute.nearest(rets, 0.9))
    assert brute.same(t.lower, brute.nearest(rets, 0.1))


def test_nearest_rank_on_large_input(spark):
    """The sketch band path (large n) picks the exact nearest-rank value."""
    n = 50_001
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("r"))
    df = df.union(spark.createDataFrame([(float("nan"),), (None,)], "r double"))
    got = labels.nearest_rank_values(df, "r", {"a": 0.9, "b": 0.1, "c": 1.0, "d": 0.0}).first()
    vals = [float(i) for i in range(n)] + [math.nan]
    assert got.n == n + 1
    assert got.a == brute.nearest(vals, 0.9)
    assert got.b == brute.nearest(vals, 0.1)
    assert math.isnan(got.c)
    assert got.d == 0.0


def test_label_rules_on_known_returns(spark):
    df = spark.createDataFrame([(f"c{i}", float(i)) for i in range(10)]
                               + [("cn", None)], "symbol string, return double")
    out = {r.symbol: r.label for r in labels.label_performers(df).collect()}
    assert [s for s, lab in out.items() if lab == labels.TOP] == ["c8", "c9"]
    assert sorted(s for s, lab in out.items() if lab == labels.WORST) == ["c0", "c1"]
    assert out["cn"] == labels.AVERAGE
    same = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "symbol string, return double")
    flags = labels.decile_flags(same).collect()
    assert all(r.top_10_performer == 1 and r.bottom_10_performer == 1 for r in flags)
    assert {r.label for r in labels.label_performers(same).collect()} == {labels.TOP}


def test_history_is_shuffled_once_whatever_the_number_of_chunks(spark, history):
    _, h = history
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = series.step_returns(h, chunk_rows=50)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert any("BroadcastHashJoin" in line and "_chunk" not in line for line in joins)
    assert not any("SortMergeJoin" in line and "_bucket" in line for line in joins)
