"""Collector jobs: landed listing pages and chart replies to stored tables.

Each function takes a session and the folder that holds the landed tables.
Jobs that store a table write it to a new folder under the session's
checkpoint root (or ``output``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest
from ..sinks.tables import write_id_list, write_table
from ..sources.tables import read_table


def _listing(spark: SparkSession, folder: str, n: int = -1) -> DataFrame:
    return ingest.ranked_listing(read_table(spark, folder, "listing_pages"), n)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coin_history")


def ranked_listing(spark: SparkSession, folder: str, n: int = -1) -> DataFrame:
    return _listing(spark, folder, n).select("listing_run", "fetch_rank", "id", "fetched_at")


def coin_listing_ingest(spark: SparkSession, folder: str,
                        output: str | None = None) -> DataFrame:
    """Build the ranked listing of every run and store it as Parquet."""
    return write_table(spark, _listing(spark, folder), "coin_listing", output)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.chart_series(read_table(spark, folder, "chart_replies"))


def align_history(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.align_history(read_table(spark, folder, "chart_replies"))


def coin_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.coin_snapshots(read_table(spark, folder, "chart_replies"))


def market_history_ingest(spark: SparkSession, folder: str, existing: str | None = None,
                          output: str | None = None, min_rows: int = 3) -> DataFrame:
    """Parse chart replies into series and store those of at least 3 rows.

    A refetched series replaces its stored copy in ``existing`` (a history
    folder), other stored series are kept; the merged table is written to a
    new folder partitioned by frequency.  Too-short series are reported
    beside it under ``too_short``.
    """
    stored, too_short = ingest.history_from_replies(
        read_table(spark, folder, "chart_replies"), min_rows)
    if existing:
        stored = ingest.merge_history(spark.read.parquet(existing), stored)
    out = write_table(spark, stored, "history", output, partition_by=["frequency"])
    report_path = None if output is None else f"{output.rstrip('/')}_too_short"
    write_table(spark, too_short, "history_too_short", report_path)
    return out.select("coin_id", "frequency", "timestamp", "price", "market_cap", "volume")


def history_backfill_resume(spark: SparkSession, folder: str,
                            frequencies: Sequence[str] = ("daily", "hourly"),
                            resume: bool = True) -> DataFrame:
    """Pairs of the latest listing still lacking a stored history."""
    latest = ingest.latest_run(_listing(spark, folder))
    return ingest.pending_series(latest, _history(spark, folder), frequencies, resume)


def missing_histories(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.missing_histories(_listing(spark, folder), _history(spark, folder))


def extraction_status(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.extraction_status(_listing(spark, folder), _history(spark, folder))


def failed_ids(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Failed (run, coin) pairs; also writes the sorted ids, one per line."""
    ids = ingest.failed_ids(read_table(spark, folder, "ingest_outcomes"))
    write_id_list(spark, ids, "coin_id", "failed_ids", output)
    return ids


def ingest_run_report(spark: SparkSession, folder: str,
                      output: str | None = None) -> DataFrame:
    """Task and coin outcome counts per run; writes the failed ids for retry."""
    outcomes = read_table(spark, folder, "ingest_outcomes")
    write_id_list(spark, ingest.failed_ids(outcomes), "coin_id", "failed_ids", output)
    return ingest.ingest_report(outcomes)


def frequency_lookback(spark: SparkSession, folder: str, frequency: str = "daily",
                       as_of: dt.datetime = dt.datetime(2026, 12, 31,
                                                        tzinfo=dt.timezone.utc)) -> DataFrame:
    return ingest.frequency_lookback(_history(spark, folder), frequency, as_of)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How each collector run ended after its retries, by task and by coin."""
    return ingest.task_summary(read_table(spark, folder, "ingest_outcomes"))
