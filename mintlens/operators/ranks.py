"""Exact ranks within groups of any size, without a task that sorts a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, small_side


def ranked_values(values: DataFrame, group: Sequence[str], value: str, count: str = "count") -> DataFrame:
    """Add ``below``, the rows with a lower value in the group, and ``n``, all its rows.

    ``values`` has one row per group and distinct value, with its number of rows in
    ``count``; other columns are kept.  The values are range-partitioned once;
    each partition sums its own stretch of a group, and one small row per group and
    partition carries the sums of the stretches before.
    """
    group = list(group)
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(values.repartitionByRange(parts, *group, value).withColumn("_part", F.spark_partition_id()))
    in_order = Window.partitionBy(*group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy(*group, "_part").agg(F.sum(count).alias("_sum")).select(
        *group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(*group)).alias("n"))
    return placed.withColumn("_inside", F.coalesce(F.sum(count).over(in_order), F.lit(0))).join(
        small_side(stretches), [*group, "_part"]).select(*values.columns, (F.col("_before") + F.col("_inside")).alias("below"), "n")


def medians(values: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Exact ``median`` per group: the middle value, or the mean of the two middle ones."""
    counted = values.groupBy(*group, value).agg(F.count("*").alias("count"))
    ranked = ranked_values(counted, group, value)
    last = F.col("below") + F.col("count")  # 1-based rank of the value's last row

    def at(rank):
        return F.max(F.when((F.col("below") < rank) & (rank <= last), F.col(value)))

    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    return ranked.groupBy(*group).agg(((at(low) + at(high)) / 2).alias("median"))
