"""Bonding-curve price and market-cap estimates of launched tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def curve_price(sol_reserves: Column, token_reserves: Column) -> Column:
    """SOL per token on the curve: SOL reserves over token reserves.

    0.0 when token reserves are 0 (a completed curve); NULL inputs give NULL.
    """
    return F.when(token_reserves == 0, F.lit(0.0)).otherwise(sol_reserves / token_reserves)


def bonding_curve_price(states: DataFrame) -> DataFrame:
    return states.select("mint", "observed_at",
                         curve_price(F.col("virtual_sol_reserves"),
                                     F.col("virtual_token_reserves")).alias("price_sol"))


def market_cap_estimate(states: DataFrame) -> DataFrame:
    price = curve_price(F.col("virtual_sol_reserves"), F.col("virtual_token_reserves"))
    return states.select("mint", "observed_at",
                         (price * F.col("total_supply")).alias("market_cap_sol"))


def launch_valuation(states: DataFrame, first_launches: DataFrame) -> DataFrame:
    """Latest curve read per mint with price, cap, completion and launch name.

    ``first_launches`` holds one row per mint (its earliest launch).
    Ties at the latest time take the larger SOL reserves.
    """
    latest = F.max_by(
        F.struct("observed_at", "virtual_sol_reserves", "virtual_token_reserves",
                 "total_supply"),
        F.struct("observed_at", "virtual_sol_reserves"))
    per_mint = states.groupBy("mint").agg(latest.alias("s"),
                                          F.count(F.lit(1)).alias("reads"))
    price = curve_price(F.col("s.virtual_sol_reserves"), F.col("s.virtual_token_reserves"))
    valued = per_mint.select(
        "mint", F.col("s.observed_at").alias("observed_at"), price.alias("price_sol"),
        (price * F.col("s.total_supply")).alias("market_cap_sol"),
        (F.col("s.virtual_token_reserves") == 0).alias("completed"), "reads")
    names = first_launches.select("mint", "name", "symbol")
    return valued.join(names, "mint", "left").select(
        "mint", "observed_at", "price_sol", "market_cap_sol", "completed",
        "name", "symbol", "reads")
