"""Defects of stored price series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import is_finite
from .series import SERIES_KEY

# Distance of neighbouring points, in microseconds.
STEP_US = {"daily": 86_400_000_000, "hourly": 3_600_000_000, "minute": 300_000_000}
# A long series is cut into spans of this many steps.
SPAN_STEPS = 10_000


def _step() -> Column:
    """Step of the row's frequency; NULL for an unknown one."""
    found = F.lit(None).cast("long")
    for name, us in STEP_US.items():
        found = F.when(F.col("frequency") == name, us).otherwise(found)
    return found


def distinct_rows(history: DataFrame) -> DataFrame:
    """Every distinct row once, with its number of ``copies``, whether its price is ``bad``, and its time ``span``.

    NULL equals NULL and NaN equals NaN.  Rows are shuffled once, by series and span, which
    everything in :func:`series_defects` can use, so a long series is spread over tasks.
    """
    span = F.floor(F.unix_micros("timestamp") / (F.coalesce(_step(), F.lit(STEP_US["daily"])) * SPAN_STEPS))
    spread = history.withColumn("span", span).repartition(*SERIES_KEY, "span")
    bad = ~(is_finite(F.col("price")) & (F.col("price") > 0))
    return spread.groupBy(*history.columns, "span").agg(F.count("*").alias("copies")).withColumn(
        "bad", F.coalesce(bad, F.lit(True)))


def series_defects(distinct: DataFrame) -> DataFrame:
    """Count the defects of each series from the result of :func:`distinct_rows`.

    All counts but ``rows`` and ``repeats`` look at distinct rows.  ``gaps`` counts neighbouring
    timestamps at least two steps apart, also across spans.
    """
    times = distinct.groupBy(*SERIES_KEY, "span", "timestamp").agg(
        F.count("*").alias("distinct"), F.sum("copies").alias("rows"), F.count_if("bad").alias("bad_prices"),
        F.count_if(F.col("volume").isNull() | F.isnan("volume")).alias("missing_volumes"),
        F.count_if(F.col("market_cap") == 0).alias("zero_caps"))

    def gap(earlier: Column, later: Column) -> Column:
        return (F.unix_micros(later) - F.unix_micros(earlier) >= 2 * _step()).cast("long")

    inside = Window.partitionBy(*SERIES_KEY, "span").orderBy("timestamp")
    counts = ("rows", "distinct", "bad_prices", "missing_volumes", "zero_caps")
    spans = times.withColumn("gap", gap(F.lag("timestamp").over(inside), F.col("timestamp"))).groupBy(*SERIES_KEY, "span").agg(
        *[F.sum(c).alias(c) for c in counts], F.count_if(F.col("distinct") > 1).alias("conflicting_times"),
        F.sum("gap").alias("gaps"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
    before = F.lag("last_at").over(Window.partitionBy(*SERIES_KEY).orderBy("span"))
    series = spans.withColumn("between", gap(before, F.col("first_at"))).groupBy(*SERIES_KEY).agg(
        *[F.sum(c).alias(c) for c in (*counts, "conflicting_times")],
        (F.coalesce(F.sum("gaps"), F.lit(0)) + F.coalesce(F.sum("between"), F.lit(0))).alias("gaps"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return series.select(
        *SERIES_KEY, "rows", (F.col("rows") - F.col("distinct")).alias("repeats"), "bad_prices", "missing_volumes", "zero_caps",
        "conflicting_times", F.when(_step().isNotNull(), F.col("gaps")).alias("gaps"), "first_at", "last_at")
