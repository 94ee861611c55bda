"""Launch-discovery jobs over landed Solana transactions.

Each function takes a session and the folder that holds the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import solana as S
from ..operators import chain, copycats, curve, ingest
from ..sinks.tables import write_table
from ..sources.tables import read_table


def _txs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chain_txs")


def program_instructions(spark: SparkSession, folder: str,
                         program: str = S.LAUNCH_PROGRAM) -> DataFrame:
    return chain.program_instructions(_txs(spark, folder), program)


def decode_instructions(spark: SparkSession, folder: str) -> DataFrame:
    return chain.decode_instructions(_txs(spark, folder))


def instruction_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return chain.instruction_kinds(_txs(spark, folder))


def launch_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return chain.launch_metadata(_txs(spark, folder))


def token_launches(spark: SparkSession, folder: str) -> DataFrame:
    return chain.token_launches(_txs(spark, folder))


def pool_launches(spark: SparkSession, folder: str) -> DataFrame:
    return chain.pool_launches(_txs(spark, folder))


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return chain.transaction_summary(_txs(spark, folder))


def recent_transactions(spark: SparkSession, folder: str,
                        address: str = S.POOL_PROGRAM, n: int = 10) -> DataFrame:
    return chain.recent_transactions(_txs(spark, folder), address, n)


def pool_scan_stats(spark: SparkSession, folder: str) -> DataFrame:
    return chain.pool_scan_stats(_txs(spark, folder))


def launch_summary(spark: SparkSession, folder: str) -> DataFrame:
    txs = _txs(spark, folder)
    return chain.launch_summary(chain.token_launches(txs), chain.pool_launches(txs))


def instruction_kind_daily(spark: SparkSession, folder: str) -> DataFrame:
    return chain.instruction_kind_daily(_txs(spark, folder))


def launch_table(spark: SparkSession, folder: str) -> DataFrame:
    """One launch per signature with supply and decimals (NULL when unknown)."""
    launches = chain.token_launches(_txs(spark, folder))
    supply = read_table(spark, folder, "mint_supply").select("mint", "supply", "decimals")
    return launches.join(supply, "mint", "left").select(
        "signature", "mint", "slot", "timestamp", "name", "symbol", "uri",
        "supply", "decimals")


def launch_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Supply and decimals of every token launch; NULL where the lookup failed."""
    return launch_table(spark, folder).select("signature", "mint", "timestamp", "supply", "decimals")


def launch_discovery_job(spark: SparkSession, folder: str,
                         output: str | None = None) -> DataFrame:
    """Find launches, attach supply and store the launch table."""
    return write_table(spark, launch_table(spark, folder), "token_launches", output)


def pool_discovery_job(spark: SparkSession, folder: str,
                       output: str | None = None) -> DataFrame:
    """Report each new token once, at its first SOL-paired pool, and store it."""
    first = chain.first_pool_per_token(chain.pool_launches(_txs(spark, folder)))
    return write_table(spark, first, "new_tokens", output)


def _curve_states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "curve_states")


def bonding_curve_price(spark: SparkSession, folder: str) -> DataFrame:
    return curve.bonding_curve_price(_curve_states(spark, folder))


def market_cap_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return curve.market_cap_estimate(_curve_states(spark, folder))


def launch_valuation(spark: SparkSession, folder: str) -> DataFrame:
    first = chain.earliest_launch_per_mint(chain.token_launches(_txs(spark, folder)))
    return curve.launch_valuation(_curve_states(spark, folder), first)


def copycat_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Launched tokens that reuse the name of an earlier launch or of a listed coin."""
    first = chain.earliest_launch_per_mint(chain.token_launches(_txs(spark, folder)))
    listing = ingest.ranked_listing(read_table(spark, folder, "listing_pages"))
    return copycats.copycat_launches(first.withColumnRenamed("timestamp", "created_at"), listing)
