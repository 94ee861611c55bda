"""Chart snapshots against Python's JSON module."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from mintlens.operators import ingest
from mintlens.sources.tables import read_table


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_coin_snapshots_take_latest_reply(spark, data_root, scale):
    folder = str(data_root / scale)
    latest: dict = {}
    for r in pq.read_table(f"{folder}/chart_replies.parquet").to_pylist():
        if r["coin_id"] not in latest or r["observed_at"] > latest[r["coin_id"]]["observed_at"]:
            latest[r["coin_id"]] = r
    got = {r.coin_id: r for r in ingest.coin_snapshots(
        read_table(spark, folder, "chart_replies")).collect()}
    assert set(got) == set(latest)
    for coin, r in latest.items():
        doc = None
        if r["status"] == 200:
            try:
                doc = json.loads(r["body"])
            except ValueError:
                doc = None
        g = got[coin]
        assert (g.snapshot is None) == (doc is None), coin
        want = len(doc["prices"]) if isinstance(doc, dict) and isinstance(
            doc.get("prices"), list) else None
        assert g.points == want, coin


def test_frequency_lookback_bounds_and_unknown_frequency(spark):
    import datetime as dt

    as_of = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
    rows = [("c", "minute", as_of - dt.timedelta(days=7)),                        # first kept
            ("c", "minute", as_of - dt.timedelta(days=7, microseconds=1)),        # just outside
            ("c", "minute", as_of),                                               # last kept
            ("c", "minute", as_of + dt.timedelta(microseconds=1)),                # after as_of
            ("c", "daily", as_of - dt.timedelta(days=300))]
    df = spark.createDataFrame(rows, "coin_id string, frequency string, timestamp timestamp")
    got = sorted(r.timestamp for r in ingest.frequency_lookback(df, "minute", as_of).collect())
    naive = as_of.replace(tzinfo=None)
    assert got == [naive - dt.timedelta(days=7), naive]
    assert ingest.frequency_lookback(df, "daily", as_of).count() == 1
    with pytest.raises(ValueError):
        ingest.frequency_lookback(df, "weekly", as_of)
