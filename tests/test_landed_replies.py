"""Repeated, empty and odd landed rows, with expected values written by hand."""

from __future__ import annotations

import datetime as dt

from mintlens.operators import chain, ingest
from mintlens.plans import pairs

NOW = dt.datetime(2026, 5, 1, 12)
REPLY = "coin_id string, frequency string, status int, observed_at timestamp, body string"


def test_repeated_reply_counts_once_and_empty_series_are_reported(spark):
    body = '{"prices":[[1000,1.0],[2000,2.0]],"market_caps":[[1000,5.0],[2000,null]],"total_volumes":[[1000,7.0],[2000,8.0]]}'
    empty = '{"prices":[],"market_caps":[],"total_volumes":[]}'
    replies = spark.createDataFrame([("a", "daily", 200, NOW, body)] * 2 + [("b", "daily", 200, NOW, empty)], REPLY)
    assert ingest.chart_series(replies).count() == 6
    found = sorted((r.price, r.market_cap, r.volume) for r in ingest.align_history(replies).collect())
    assert found == [(1.0, 5.0, 7.0), (2.0, None, 8.0)]
    _, short = ingest.history_from_replies(replies)
    assert sorted((r.coin_id, r.rows) for r in short.collect()) == [("a", 2), ("b", 0)]


def test_task_summary_after_retries(spark):
    later = NOW + dt.timedelta(minutes=5)
    rows = [(1, "a", "daily", "error", NOW), (1, "a", "daily", "ok", later), (1, "a", "hourly", "insufficient", NOW),
            (1, "b", "daily", "error", NOW), (1, "c", "daily", "ok", NOW), (1, "d", "daily", "skipped", NOW)]
    outcomes = spark.createDataFrame(
        rows, "listing_run long, coin_id string, frequency string, status string, attempted_at timestamp")
    assert [tuple(r) for r in ingest.task_summary(outcomes).collect()] == [(1, 2, 1, 1, 1, 1, 1)]


def test_program_index_out_of_range_is_no_program(spark):
    tx = [("s", 1, None, None, ["k"], [(9, [0], "x")], NOW)]
    txs = spark.createDataFrame(tx, "signature string, slot long, err string, raw_base64 string, account_keys array<string>, "
                                    "instructions array<struct<program_id_index int, accounts array<int>, data string>>, "
                                    "observed_at timestamp")
    row = chain.transaction_summary(txs).first()
    assert (row.has_launch_program, row.has_pool_program) == (False, False)


def test_pair_fields_survive_the_csv(spark, tmp_path):
    odd = [' a "b", c ', "", None, "two\nlines", "\\"]
    spark.createDataFrame([(1, 1, *odd)], pairs.CSV_SCHEMA).write.options(**pairs.CSV_OPTIONS).csv(str(tmp_path / "out"))
    back = spark.read.schema(pairs.CSV_SCHEMA).options(multiLine=True, **pairs.CSV_OPTIONS).csv(str(tmp_path / "out"))
    assert list(back.first())[2:] == odd
