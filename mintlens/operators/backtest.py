"""Whether screening and tiers pay: what tokens returned after the decision on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import is_finite
from ..session import materialize, small_side
from .monitor import LIFETIME_DAYS
from .ranks import medians

GROUP = ["checks_passed", "tier"]


def screen_backtest(decisions: DataFrame, quotes: DataFrame, lifetime_days: int = LIFETIME_DAYS) -> DataFrame:
    """Returns per number of passed checks and tier, rejected tokens included.

    ``decisions`` has one row per mint, ``quotes`` its ``timestamp`` and ``price_usd``.  Prices count from the
    decision until the token expires, the lowest of several at one time.  A token needs prices at two
    times; its return is from the first to the last, its peak return from the first to the highest.
    """
    decided = materialize(decisions.select("mint", "created_at", "decided_at", *GROUP))
    usable = quotes.where(is_finite(F.col("price_usd")) & (F.col("price_usd") > 0))
    watched = usable.join(small_side(decided), "mint").where(
        (F.col("timestamp") >= F.col("decided_at")) & (F.col("timestamp") < F.col("created_at") + F.make_dt_interval(F.lit(lifetime_days))))
    prices = watched.groupBy("mint", *GROUP, "timestamp").agg(F.min("price_usd").alias("price"))
    first = F.min_by("price", "timestamp")
    priced = materialize(prices.groupBy("mint", *GROUP).agg(
        F.count("*").alias("times"), (F.max_by("price", "timestamp") > first).alias("won"),
        (F.max_by("price", "timestamp") / first - 1).alias("return"), (F.max("price") / first - 1).alias("peak")).where("times > 1"))
    totals = decided.groupBy(*GROUP).agg(F.count("*").alias("tokens"))
    won = priced.groupBy(*GROUP).agg(F.count("*").alias("priced"), F.count_if("won").alias("winners"))
    middle, peak = (medians(priced, GROUP, name).withColumnRenamed("median", f"median_{said}")
                    for name, said in (("return", "return"), ("peak", "peak_return")))
    return totals.join(won, GROUP, "left").join(middle, GROUP, "left").join(peak, GROUP, "left").select(
        *GROUP, "tokens", F.coalesce("priced", F.lit(0)).alias("priced"), F.coalesce("winners", F.lit(0)).alias("winners"),
        "median_return", "median_peak_return")
