"""Market-history analytics jobs over a folder of landed tables.

Each function takes a session and the folder that holds the landed tables and
returns the job's result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import clean_non_finite as replace_non_finite
from ..operators import features, labels, market_days, ml, performers, quality, series
from ..sinks.tables import write_table
from ..session import materialize, scratch_path
from ..sources.tables import read_table

MIN_ROWS = 3
TOP_PCT = 0.1


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coin_history")


def _daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return of each daily series with at least 3 rows, keyed by symbol."""
    h = _history(spark, folder).where(F.col("frequency") == "daily")
    m = features.series_returns(h)
    return materialize(m.where(F.col("n") >= MIN_ROWS)
                       .select(F.col("coin_id").alias("symbol"), "return"))


def step_returns(spark: SparkSession, folder: str) -> DataFrame:
    return series.step_returns(_history(spark, folder))


def drawdown_curve(spark: SparkSession, folder: str) -> DataFrame:
    return series.drawdown_curve(_history(spark, folder))


def series_head(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return series.series_head(_history(spark, folder), n)


def relevant_series(spark: SparkSession, folder: str, min_rows: int = MIN_ROWS) -> DataFrame:
    return series.relevant_series(_history(spark, folder), min_rows)


def series_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return features.series_metrics(_history(spark, folder)).drop("n")


def series_metrics_guarded(spark: SparkSession, folder: str) -> DataFrame:
    return features.series_metrics_guarded(_history(spark, folder))


def early_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.early_features(_history(spark, folder))


def early_features_raw(spark: SparkSession, folder: str) -> DataFrame:
    return features.early_features_raw(_history(spark, folder))


def horizon_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.horizon_features(_history(spark, folder))


def clean_non_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Raw early features with NaN and infinities replaced by 0.0."""
    return replace_non_finite(features.early_features_raw(_history(spark, folder)))


def return_thresholds(spark: SparkSession, folder: str, top_pct: float = TOP_PCT) -> DataFrame:
    return labels.return_thresholds(_daily_returns(spark, folder), top_pct)


def label_performers(spark: SparkSession, folder: str, top_pct: float = TOP_PCT) -> DataFrame:
    out = labels.label_performers(_daily_returns(spark, folder), top_pct)
    return out.orderBy(F.col("return").asc_nulls_first(), "symbol")


def decile_flags(spark: SparkSession, folder: str, top_pct: float = TOP_PCT) -> DataFrame:
    return labels.decile_flags(_daily_returns(spark, folder), top_pct)


def extreme_returns(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return labels.extreme_returns(_daily_returns(spark, folder), k)


def feature_table(spark: SparkSession, folder: str, top_pct: float = TOP_PCT) -> DataFrame:
    """Per-coin metrics, early and horizon features and the performer label."""
    ft = materialize(features.feature_table(_history(spark, folder)))
    return labels.label_performers(ft, top_pct)


def coin_feature_job(spark: SparkSession, folder: str, top_pct: float = TOP_PCT,
                     output: str | None = None) -> DataFrame:
    """Compute the labelled feature table and store it as Parquet (overwrite).

    Returns the stored table as read back.
    """
    return write_table(spark, feature_table(spark, folder, top_pct), "coin_features", output)


def standardize_metrics(spark: SparkSession, folder: str) -> DataFrame:
    ft = materialize(feature_table(spark, folder).select(
        "symbol", "label", *ml.METRICS))
    return ml.standardize_metrics(ft)


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    return ml.pca_projection(materialize(standardize_metrics(spark, folder)))


def training_set(spark: SparkSession, folder: str, days: int = 3,
                 top_pct: float = TOP_PCT) -> DataFrame:
    """Raw early features of each daily series joined to its top-decile flag."""
    h = _history(spark, folder).where(F.col("frequency") == "daily")
    raw = (features.early_features_raw(h, days)
           .withColumnRenamed("coin_id", "symbol").drop("frequency"))
    flags = labels.decile_flags(_daily_returns(spark, folder), top_pct)
    out = raw.join(flags.select("symbol", "top_10_performer"), "symbol", "inner")
    return out.orderBy(F.col("top_10_performer").desc(), "symbol")


def market_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return market_days.market_daily_summary(_history(spark, folder))


def early_signal_report(spark: SparkSession, folder: str) -> DataFrame:
    """How well each early feature separates later top performers, by tenths of its value."""
    return performers.early_signal_report(training_set(spark, folder))


def history_quality_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Count the defects of every stored series.

    Stores the distinct rows with a usable price as ``{output}/clean`` and the others as
    ``{output}/quarantine``.
    """
    history = _history(spark, folder)
    rows = materialize(quality.distinct_rows(history))
    root = output or scratch_path(spark, "history_quality")
    for name, chosen in (("clean", ~F.col("bad")), ("quarantine", F.col("bad"))):
        write_table(spark, rows.where(chosen).select(history.columns), name, f"{root}/{name}")
    return quality.series_defects(rows)


def performer_model_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Predict top performers from their first days and score every coin.

    A fifth of the coins is held out by a checksum of the symbol.  Stores the fitted model as
    ``{output}/model`` (see :func:`performers.score_performers`) and its quality on the held-out coins as ``{output}/quality``.
    """
    coins = materialize(training_set(spark, folder).withColumn("held_out", F.crc32("symbol") % 5 == 0))
    root = output or scratch_path(spark, "performer_model")
    model = write_table(spark, performers.fit_performer_model(coins.where(~F.col("held_out"))), "model", f"{root}/model")
    scored = performers.score_performers(coins, model)
    write_table(spark, performers.model_quality(scored.where("held_out")), "quality", f"{root}/quality")
    return scored.select("symbol", "held_out", performers.LABEL, "probability")
