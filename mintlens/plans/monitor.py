"""Token monitoring jobs: screen, register, watch and sample launched tokens.

Each function takes a session and the folder that holds the landed tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backtest, bars, chain, monitor, performers, trades, wallets
from ..session import materialize, scratch_path
from ..sinks.tables import append_new_keys, table_exists, write_table
from ..sources.tables import read_table

AS_OF = monitor.DEFAULT_AS_OF
REGISTRY_CUT = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "token_metrics")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_replies")


def _first_launches(spark: SparkSession, folder: str) -> DataFrame:
    launches = chain.token_launches(read_table(spark, folder, "chain_txs"))
    first = chain.earliest_launch_per_mint(launches)
    return first.withColumn("created_at", F.col("timestamp"))


def price_quotes(spark: SparkSession, folder: str, rate: float = monitor.SOL_USD_RATE) -> DataFrame:
    return monitor.price_quotes(_replies(spark, folder), rate)


def admission_screen(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.admission_screen(_metrics(spark, folder))


def monitoring_tier(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.monitoring_tier(_metrics(spark, folder))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.token_records(chain.token_launches(read_table(spark, folder, "chain_txs")))


def _decisions(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.delayed_admission(_first_launches(spark, folder), _metrics(spark, folder))


def delayed_admission(spark: SparkSession, folder: str) -> DataFrame:
    return _decisions(spark, folder).select(
        "mint", "created_at", "decided_at", "metrics_at", "checks_passed", "admitted",
        "score", "tier")


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted tokens with registry id and tier (checkpointed: read often).

    The per-mint launch and decision tables are each read twice below, so
    they are checkpointed too: the transactions are decoded once.
    """
    first = materialize(_first_launches(spark, folder))
    decisions = materialize(monitor.delayed_admission(first, _metrics(spark, folder)))
    return materialize(monitor.registry_from_decisions(decisions, first))


def token_registry_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Screen launches one hour after discovery and append admitted tokens to
    the registry table (first write per mint wins)."""
    rows = registry(spark, folder)
    path = output or scratch_path(spark, "token_registry")
    if output and table_exists(spark, path):
        stored = spark.read.parquet(path)
        unseen = rows.drop("id").join(stored.select("mint"), "mint", "left_anti")
        last = stored.agg(F.max("id")).first()[0] or 0
        rows = materialize(monitor.sequence_ids(unseen, ["created_at", "mint"], F.to_date("created_at"), last + 1).select(
            rows.columns))
    return append_new_keys(spark, rows, path, ["mint"])


def register_tokens(spark: SparkSession, folder: str, cut: dt.datetime = REGISTRY_CUT,
                    output: str | None = None) -> DataFrame:
    """Build a registry from records before ``cut``, then merge later records:
    unseen mints are inserted with the next ids; stored rows never change."""
    records = materialize(monitor.token_records(chain.token_launches(read_table(spark, folder, "chain_txs"))))
    cut_ts = F.lit(cut).cast("timestamp")
    path = output or scratch_path(spark, "registry")
    if not table_exists(spark, path):
        existing = monitor.new_registry_rows(None, records.where(F.col("created_at") < cut_ts))
        write_table(spark, existing, "registry", path)
        records = records.where(F.col("created_at") >= cut_ts)
    fresh = materialize(monitor.new_registry_rows(spark.read.parquet(path), records))
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def expire_tokens(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    reg = registry(spark, folder)
    return monitor.expire_tokens(reg, as_of).select("mint", "created_at", "monitoring_tier")


def stale_tokens(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return monitor.stale_tokens(registry(spark, folder), price_quotes(spark, folder), as_of)


def token_metric_samples(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return monitor.token_metric_samples(registry(spark, folder), price_quotes(spark, folder),
                                        _metrics(spark, folder), as_of)


def resolve_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.resolve_token_ids(price_quotes(spark, folder), registry(spark, folder))


def tiered_sampling(spark: SparkSession, folder: str) -> DataFrame:
    polls = monitor.poll_prices(_replies(spark, folder))
    return monitor.tiered_sampling(registry(spark, folder), polls)


def append_price_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append the tiered samples to the price-history table, skipping keys already stored."""
    rows = monitor.price_history_rows(tiered_sampling(spark, folder))
    return append_new_keys(spark, rows, output or scratch_path(spark, "price_history"),
                           ["token_id", "timestamp"], within="timestamp")


def bounded_watchlist(spark: SparkSession, folder: str, capacity: int = 30) -> DataFrame:
    return monitor.bounded_watchlist(materialize(_decisions(spark, folder)), capacity)


def token_monitoring_job(spark: SparkSession, folder: str, capacity: int = 30,
                         output: str | None = None) -> DataFrame:
    """Admission, bounded watchlist with eviction, expiry and tiered sampling,
    appended to the price-history table; returns that table."""
    first = materialize(_first_launches(spark, folder))
    decisions = materialize(monitor.delayed_admission(first, _metrics(spark, folder)))
    reg = monitor.registry_from_decisions(decisions, first)
    watch = monitor.bounded_watchlist(decisions, capacity).select("mint", "evicted_at")
    tokens = materialize(reg.join(watch, "mint", "left"))
    polls = monitor.poll_prices(_replies(spark, folder))
    samples = monitor.tiered_sampling(tokens, polls, until="evicted_at")
    path = output or scratch_path(spark, "price_history")
    return append_new_keys(spark, monitor.price_history_rows(samples), path,
                           ["token_id", "timestamp"], within="timestamp")


def price_history_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The complete price history of watched tokens: each kept sample with market
    cap, latest measures and the trading before it, stored as one table."""
    samples = materialize(tiered_sampling(spark, folder))
    rows = trades.price_history(samples, trades.trades(read_table(spark, folder, "chain_txs")),
                                _metrics(spark, folder), read_table(spark, folder, "mint_supply"))
    return write_table(spark, rows.select(
        "token_id", "mint", "timestamp", "price_sol", "price_usd", "market_cap_usd", "volume_24h", "liquidity_sol", "holder_count",
        "tx_count_5min", "buy_count_5min", "sell_count_5min", "largest_buy_5min", "monitoring_tier"), "price_history", output)


def _launch_outcomes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Outcomes and screening decisions of all launches."""
    txs = read_table(spark, folder, "chain_txs")
    first = materialize(_first_launches(spark, folder))
    decisions = monitor.delayed_admission(first, _metrics(spark, folder))
    return trades.launch_outcomes(first, decisions, trades.trades(txs), read_table(spark, folder, "curve_states"),
                                  chain.first_pool_per_token(chain.pool_launches(txs))), decisions


def launch_outcome_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Follow every launched token: trading in its first hour, screening result, curve
    completion and first liquidity pool, stored as one table."""
    return write_table(spark, _launch_outcomes(spark, folder)[0], "launch_outcomes", output)


def launch_model_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Predict from a token's first hour whether it gets a liquidity pool, and score every launch.

    Stores the fitted model as ``{output}/model`` (see :func:`performers.score_performers`) and its quality on
    held-out tokens whose outcome is known as ``{output}/quality``.
    """
    seen_until = read_table(spark, folder, "chain_txs").agg(F.max("observed_at")).first()[0]
    tokens = materialize(trades.launch_examples(*_launch_outcomes(spark, folder), seen_until))
    known = tokens.where(F.col("reached_pool").isNotNull())
    root = output or scratch_path(spark, "launch_model")
    model = write_table(spark, performers.fit_performer_model(
        known.where(~F.col("held_out")), trades.LAUNCH_FEATURES, label="reached_pool"), "model", f"{root}/model")
    quality = performers.model_quality(performers.score_performers(known.where("held_out"), model), "reached_pool")
    write_table(spark, quality.withColumnsRenamed({"coins": "tokens", "top_performers": "reached_pool"}), "quality", f"{root}/quality")
    return performers.score_performers(tokens, model).select("mint", "held_out", "reached_pool", "probability")


def trade_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless hourly price bars of every traded token."""
    return bars.trade_price_bars(trades.trades(read_table(spark, folder, "chain_txs")), read_table(spark, folder, "mint_supply"))


def screen_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """What tokens returned after their screening, by checks passed and tier."""
    return backtest.screen_backtest(_decisions(spark, folder), price_quotes(spark, folder))


def wallet_profit_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Find the wallets that make money on launched tokens; stored as one table."""
    return write_table(spark, wallets.wallet_profits(trades.trades(read_table(spark, folder, "chain_txs"))), "wallet_profits", output)


def linked_buyers_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Expose tokens whose buyers belong together.

    Stores every linked wallet with its group as ``{output}/wallet_groups`` and the result as ``{output}/linked_buyers``.
    """
    txs = read_table(spark, folder, "chain_txs")
    root = output or scratch_path(spark, "linked_buyers")
    groups = write_table(spark, wallets.wallet_groups(txs), "wallet_groups", f"{root}/wallet_groups")
    return write_table(spark, wallets.linked_buyers(trades.trades(txs), groups), "linked_buyers", f"{root}/linked_buyers")
