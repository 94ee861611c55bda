"""New-pairs capture jobs.

Each function takes a session and the folder that holds the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import pairs
from ..session import scratch_path
from ..sources.tables import read_table

# Fields come back exactly as written: blanks, empty text, line breaks and NULL (a mark that no field holds).
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_SCHEMA = T.StructType(
    [T.StructField("capture_id", T.LongType()), T.StructField("priority", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in pairs.PAIR_FIELDS])


def _captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_captures")


def pairs_from_json(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.pairs_from_json(_captures(spark, folder))


def pairs_from_html(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.pairs_from_html(_captures(spark, folder))


def pair_capture_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rows of each capture's first usable source, stored as CSV with a
    header (no index column); returns the stored file read back."""
    rows = pairs.first_usable_source(_captures(spark, folder))
    out = rows.orderBy("capture_id", "position").select(*CSV_SCHEMA.fieldNames())
    path = output or scratch_path(spark, "new_pairs_csv")
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(CSV_SCHEMA).options(multiLine=True, **CSV_OPTIONS).csv(path)


def first_available_source(spark: SparkSession, folder: str) -> DataFrame:
    """Pair rows of each capture's first source, by priority, that gave any."""
    return pairs.first_usable_source(_captures(spark, folder))


def new_pairs_screen(spark: SparkSession, folder: str, min_liquidity: float = 1000.0,
                     max_age_hours: float = 12.0) -> DataFrame:
    """Liquid, young pairs ranked by trending score, from the HTML captures
    (the only source that shows a pair's age)."""
    rows = pairs.pairs_from_html(_captures(spark, folder), with_age=True)
    best = rows.groupBy("capture_id").agg(F.min("priority").alias("priority"))
    rows = rows.join(best, ["capture_id", "priority"], "left_semi")
    return pairs.new_pairs_screen(pairs.typed_pairs(rows), min_liquidity, max_age_hours)


def pair_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each new pair from its first to its latest capture."""
    return pairs.pair_trends(_captures(spark, folder))
