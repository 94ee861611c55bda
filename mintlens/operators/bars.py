"""Hourly price bars of launched tokens, from their trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .trades import sol

# Decimals of a mint whose supply lookup is missing.
DEFAULT_DECIMALS = 6


def trade_price_bars(trade_rows: DataFrame, supply: DataFrame) -> DataFrame:
    """One bar per mint and full hour, from its first trade to its last.

    A trade's price is its sol over its token amount; trades of no units are left out.  Open and
    close go by slot, signature and position.  An hour without trades repeats the
    close of the hour before it, with no amount, volume or trades.

    Bars are aggregated per hour first, so only hours, not trades, are ordered per mint.
    """
    amount = F.col("units").cast("double") / F.pow(F.lit(10.0), F.coalesce("decimals", F.lit(DEFAULT_DECIMALS)))
    priced = trade_rows.where(F.col("units") > 0).join(supply.select("mint", "decimals"), "mint", "left").select(
        "mint", F.date_trunc("hour", "observed_at").alias("hour"), F.struct("slot", "signature", "position").alias("place"),
        amount.alias("amount"), sol(F.col("lamports")).alias("sol")).withColumn("price", F.col("sol") / F.col("amount"))
    bars = priced.groupBy("mint", "hour").agg(
        F.min_by("price", "place").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "place").alias("close"), F.sum("amount").alias("amount"), F.sum("sol").alias("volume_sol"),
        F.count("*").alias("trades"))
    following = F.lead("hour").over(Window.partitionBy("mint").orderBy("hour"))
    hours = bars.withColumn("next", following).selectExpr(
        "*", "posexplode(sequence(hour, coalesce(next - INTERVAL 1 HOUR, hour), INTERVAL 1 HOUR)) AS (quiet, at)")
    traded = F.col("quiet") == 0
    return hours.select(
        "mint", F.col("at").alias("hour"), *[F.when(traded, F.col(c)).otherwise(F.col("close")).alias(c) for c in ("open", "high", "low")],
        "close", *[F.when(traded, F.col(c)).otherwise(F.lit(0.0)).alias(c) for c in ("amount", "volume_sol")],
        F.when(traded, F.col("trades")).otherwise(F.lit(0)).cast("long").alias("trades"))
