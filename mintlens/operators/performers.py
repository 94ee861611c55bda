"""What a coin's first days say about whether it becomes a top performer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import finite_or_zero, is_finite
from .features import RAW_EARLY_COLUMNS
from .ranks import ranked_values

LABEL = "top_10_performer"
MODEL_SCHEMA = "feature string, mean double, deviation double, weight double"
INTERCEPT = "intercept"
# Mean log losses that differ by less count as equal.
ROUNDING = 1e-10


def early_signal_report(training: DataFrame, features: Sequence[str] = RAW_EARLY_COLUMNS, buckets: int = 10) -> DataFrame:
    """Share of top performers by tenths of each feature's value.

    A coin's bucket follows from how many coins have a strictly lower value, so equal
    values share one.  Coins without a finite value are left out for that feature.
    """
    each = training.select(LABEL, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("f")).select(LABEL, "f.*")
    values = each.where(is_finite(F.col("value"))).groupBy("feature", "value").agg(
        F.count("*").alias("count"), F.sum(F.col(LABEL).cast("long")).alias("top"))
    ranked = ranked_values(values, ["feature"], "value")
    rows = ranked.groupBy("feature", (1 + F.floor(buckets * F.col("below") / F.col("n"))).cast("int").alias("bucket")).agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("count").alias("coins"), F.sum("top").alias("top_performers"))
    overall = ranked.groupBy("feature").agg((F.sum("top") / F.sum("count")).alias("overall"))
    share = F.col("top_performers") / F.col("coins")
    return rows.join(overall, "feature").select(
        "feature", "bucket", "low", "high", "coins", "top_performers", share.alias("top_share"),
        F.when(F.col("overall") > 0, share / F.col("overall")).alias("lift"))


def fit_performer_model(training: DataFrame, features: Sequence[str] = RAW_EARLY_COLUMNS, penalty: float = 0.005,
                        tolerance: float = 1e-8, max_steps: int = 100, label: str = LABEL) -> DataFrame:
    """Logistic regression of the 0/1 column ``label`` on the standardised features, as a small table.

    Minimises the mean log loss plus ``penalty`` times the sum of squared weights (not the
    intercept) by Newton steps.  One aggregation per step sums gradient and curvature over
    all rows; only these few numbers reach the driver.  A step shorter than ``tolerance`` is the
    last one, as it leaves an error of about its square.  A feature without spread
    gets no row.  If all labels are equal, the intercept is infinite; without rows the model is empty.
    """
    spark = training.sparkSession
    x = [finite_or_zero(F.col(f).cast("double")) for f in features]
    rows = training.select(F.col(label).cast("double").alias("y"), *[c.alias(f"x{i}") for i, c in enumerate(x)])
    facts = rows.agg(F.count("*").alias("n"), F.avg("y").alias("y"), *[
        f(f"x{i}").alias(f"{name}{i}") for i in range(len(x)) for name, f in (
            ("mean", F.avg), ("deviation", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    if not facts.n:
        return spark.createDataFrame([], MODEL_SCHEMA)
    if facts.y in (0.0, 1.0):
        return spark.createDataFrame([(INTERCEPT, 0.0, 1.0, float("inf") if facts.y else float("-inf"))], MODEL_SCHEMA)
    used = [i for i in range(len(x)) if facts[f"low{i}"] < facts[f"high{i}"]]
    scaled = [F.lit(1.0), *[(F.col(f"x{i}") - facts[f"mean{i}"]) / facts[f"deviation{i}"] for i in used]]
    rows = rows.select("y", *[c.alias(f"z{i}") for i, c in enumerate(scaled)])
    z, size = [F.col(f"z{i}") for i in range(len(scaled))], len(scaled)
    ridge = np.diag([0.0] + [2 * penalty] * (size - 1))

    def objective(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margin = _weighted(at, z)
        p = _chance(F.col("m"))
        # log(1 + e^m) - y m, without overflow
        loss = F.greatest(F.col("m"), F.lit(0.0)) + F.log1p(F.exp(-F.abs("m"))) - F.col("y") * F.col("m")
        sums = rows.withColumn("m", margin).agg(
            F.avg(loss), *[F.avg((p - F.col("y")) * c) for c in z],
            *[F.avg(p * (1 - p) * z[i] * z[j]) for i in range(size) for j in range(i + 1)]).first()
        curve = np.zeros((size, size))
        curve[np.tril_indices(size)] = sums[1 + size:]
        curve = curve + np.tril(curve, -1).T
        return sums[0] + at @ ridge @ at / 2, np.array(sums[1:1 + size]) + ridge @ at, curve + ridge

    weights = np.zeros(size)
    loss, slope, curve = objective(weights)
    for _ in range(max_steps):
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        if slope @ step < tolerance**2:
            weights = weights - step
            break
        # A full Newton step can overshoot far from the optimum; halve it until the loss falls.
        # Close to the optimum the loss changes by less than the rounding of its sum over all rows.
        for _ in range(60):
            tried = objective(weights - step)
            if tried[0] <= loss + ROUNDING:
                break
            step = step / 2
        else:
            break
        weights, (loss, slope, curve) = weights - step, tried
    table = [(INTERCEPT, 0.0, 1.0, float(weights[0]))]
    table += [(features[i], facts[f"mean{i}"], facts[f"deviation{i}"], float(w)) for i, w in zip(used, weights[1:])]
    return spark.createDataFrame(table, MODEL_SCHEMA)


def _weighted(weights: np.ndarray, columns: list[Column]) -> Column:
    total = F.lit(0.0)
    for weight, column in zip(weights, columns):
        total = total + F.lit(float(weight)) * column
    return total


def _chance(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def score_performers(coins: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``probability``, the model's chance that a coin is a top performer (NULL for an empty model)."""
    table = model.collect()
    if not table:
        return coins.withColumn("probability", F.lit(None).cast("double"))
    terms = [F.lit(1.0) if r.feature == INTERCEPT else (finite_or_zero(F.col(r.feature).cast("double")) - r["mean"]) / r.deviation
             for r in table]
    return coins.withColumn("probability", _chance(_weighted([r.weight for r in table], terms)))


def model_quality(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Coins, top performers, log loss, accuracy and ranking quality (area under the ROC curve) of scored coins.

    Measures are NULL where they have no meaning: all without coins, the area without both kinds of them.
    """
    y, p = F.col(label).cast("double"), F.col("probability")
    chance = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), F.when(y == 1, p).otherwise(1 - p)))
    usable = scored.where(p.isNotNull())
    totals = usable.agg(F.count("*").alias("coins"), F.coalesce(F.sum(y), F.lit(0.0)).cast("long").alias("top_performers"),
                        F.avg(-F.log(chance)).alias("log_loss"), F.avg(((p >= 0.5) == (y == 1)).cast("double")).alias("accuracy"))
    values = usable.groupBy(F.lit(0).alias("all"), p.alias("value")).agg(F.count("*").alias("both"), F.sum(y).alias("top"))
    # A top performer wins against every other coin that scores lower, and half against equals.
    ranked = ranked_values(values.withColumn("count", F.col("both") - F.col("top")), ["all"], "value")
    wins = ranked.agg((F.sum(F.col("top") * (F.col("below") + F.col("count") / 2))).alias("wins"))
    pairs = F.col("top_performers") * (F.col("coins") - F.col("top_performers"))
    return totals.crossJoin(F.broadcast(wins)).select(
        "coins", "top_performers", "log_loss", "accuracy", F.when(pairs > 0, F.col("wins") / pairs).alias("area_under_curve"))
