"""Exact duplicates: frequent texts are settled map-side, the others by one shuffle of digests."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _summary(slots: int):
    """Misra-Gries counters of one partition, without those that a partition's share of noise explains."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            counts = counts.add(batch["digest"].value_counts(), fill_value=0)
            if len(counts) > slots:
                counts -= counts.nlargest(slots + 1).iloc[-1]
                counts = counts[counts > 0]
        counts = counts[counts > max(1, rows / (slots + 1))].astype("int64")
        yield pd.DataFrame({"digest": counts.index, "n": counts.to_numpy()})
    return run


def frequent_digests(digests: DataFrame, slots: int) -> DataFrame:
    """At most ``slots`` digests, among them each that more than 3 in ``slots`` rows have.

    A partition's counter is short of the true count by at most 2 in ``slots`` of
    its rows (and by one row), so the summed counters of a digest that frequent
    pass 1 in ``slots`` of all rows, which at most ``slots`` digests can do.
    """
    rows = digests.count()
    return (digests.select("digest").mapInPandas(_summary(slots), "digest binary, n long")
            .groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > rows / (slots + 1)).select("digest"))


def copy_groups(docs: DataFrame, slots: int | None = None) -> DataFrame:
    """Group texts that are equal but for the case of A-Z; the largest doc_id of a group stays.

    ``docs`` needs ``doc_id, text``; a null text counts as empty and a null doc_id
    as the smallest.  Of repeated rows with that largest id, one stays.  Texts are
    compared by SHA-256.  Returns one row per row of ``docs``: ``doc_id, keep_id,
    group_size, kept, text_sha256``.

    Misra-Gries counters find the digests that could fill a task by themselves; a
    second count verifies them, and their winners (at most ``slots``, by default
    three for each shuffle partition) are broadcast.  Only the other digests
    are shuffled, and none of their groups is larger than a partition's share.
    """
    spark = docs.sparkSession
    slots = slots or max(300, 3 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    folded = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    digests = materialize(docs.select("doc_id", F.unhex(F.sha2(folded, 256)).alias("digest"),
                                      F.monotonically_increasing_id().alias("row")))
    newest, group = F.max(F.struct("doc_id", "row")), Window.partitionBy("digest")
    found = F.broadcast(frequent_digests(digests, slots))
    winners = F.broadcast(materialize(digests.join(found, "digest", "left_semi").groupBy("digest").agg(
        newest.alias("last"), F.count("*").alias("group_size"))))
    rare = digests.join(winners, "digest", "left_anti").select(
        "*", newest.over(group).alias("last"), F.count("*").over(group).alias("group_size"))
    return digests.join(winners, "digest").unionByName(rare).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
