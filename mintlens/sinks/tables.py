"""Table sinks: overwrite-or-append Parquet writes that return what they wrote."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, scratch_path


def write_table(spark: SparkSession, df: DataFrame, name: str,
                path: str | None = None, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a new folder under the checkpoint
    root when omitted) and return the stored table as read back."""
    target = path or scratch_path(spark, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def write_id_list(spark: SparkSession, ids: DataFrame, column: str, name: str,
                  path: str | None = None) -> str | None:
    """Write sorted distinct ids one per line as text; nothing when empty.

    The sort range-partitions the ids, so the part files are written in
    parallel and read in part order give the ids in sorted order.  Returns
    the folder written, or None when there were no ids.
    """
    distinct_ids = ids.select(column).where(ids[column].isNotNull()).distinct()
    if distinct_ids.isEmpty():
        return None
    target = path or scratch_path(spark, name)
    distinct_ids.orderBy(column).write.mode("overwrite").text(target)
    return target


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path``; other errors than a missing one are raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str,
                    key: list[str], within: str | None = None) -> DataFrame:
    """Append rows whose key is not yet in the Parquet table at ``path``.

    Keys already stored are skipped (first write wins), so replaying the
    same rows changes nothing.  ``within`` names a key column whose range in the
    new rows limits what is read of the stored ones, as time does where
    tables grow by time.  Returns the table after the append.
    """
    fresh = rows.dropDuplicates(key)
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        if within:
            fresh = materialize(fresh)
            low, high = fresh.agg(F.min(within), F.max(within)).first()
            stored = stored.where(F.col(within).between(F.lit(low), F.lit(high)))
        fresh = fresh.join(stored.select(*key), key, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)
