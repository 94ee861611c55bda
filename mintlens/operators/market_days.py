"""Daily movement of the whole market, from the daily series of all coins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import is_finite
from ..session import materialize
from .ranks import medians


def _known(name: str) -> Column:
    """NaN read as NULL, which sorts lowest."""
    return F.when(~F.isnan(name), F.col(name))


def daily_closes(history: DataFrame) -> DataFrame:
    """Last usable row of each coin and UTC day (ties: highest price, then cap, then volume)."""
    usable = history.where((F.col("frequency") == "daily") & is_finite(F.col("price")) & (F.col("price") > 0))
    last = F.max(F.struct("timestamp", "price", _known("market_cap").alias("market_cap"), _known("volume").alias("volume")))
    return usable.groupBy("coin_id", F.to_date("timestamp").alias("day")).agg(last.alias("c")).select("coin_id", "day", "c.*")


def market_daily_summary(history: DataFrame) -> DataFrame:
    """Per day: coins with a close, their summed cap and volume, how many rose and fell, and the middle return.

    A coin's return needs a close on the calendar day before.  The median is exact and
    does not gather a day's returns in one task.
    """
    coin = Window.partitionBy("coin_id").orderBy("day")
    before = F.when(F.lag("day").over(coin) == F.date_sub("day", 1), F.lag("price").over(coin))
    closes = materialize(daily_closes(history).select("day", "market_cap", "volume", (F.col("price") / before - 1).alias("return")))
    middle = medians(closes.where(F.col("return").isNotNull()), ["day"], "return").withColumnRenamed("median", "median_return")
    days = closes.groupBy("day").agg(
        F.count("*").alias("coins"), F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("market_cap"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"), F.count_if(F.col("return") > 0).alias("rising"),
        F.count_if(F.col("return") < 0).alias("falling"))
    return days.join(middle, "day", "left").select("day", "coins", "market_cap", "volume", "rising", "falling", "median_return")
