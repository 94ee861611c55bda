"""Shards of nearly equal bytes by histogram sort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

DIGIT = 16  # bits by which a round refines a splitter
LEVELS = 8  # digits of the 128-bit sort key: text hash, then doc_id


def _digit(level: int) -> Column:
    """One digit of the key (unsigned order of hash and id)."""
    part = F.col("h" if level < 4 else "id").bitwiseXOR(F.lit(-(1 << 63)))
    return F.shiftrightunsigned(part, 64 - DIGIT * (level % 4 + 1)).bitwiseAND(F.lit((1 << DIGIT) - 1))


def _splitters(rows: DataFrame, shards: int, tolerance: float, group_tolerance: float) -> list[int]:
    """Keys at which the shards after the first begin.

    Every round counts the exact bytes below each candidate key inside the
    ranges that still hold a splitter, for all splitters at once.  A splitter is
    final when an edge lies within ``tolerance`` of a shard's size from its
    target, or when the range is down to rows with one key.  Once it is down to copies of one
    text, an edge within ``group_tolerance`` will do, so that only large groups are cut.
    """
    final: dict[int, int] = {}
    open_in: dict[int, tuple[tuple[int, ...], int]] = {j: ((), 0) for j in range(1, shards)}
    total = 0
    for level in range(LEVELS):
        prefixes = sorted({prefix for prefix, _ in open_in.values()})
        inside = [reduce(Column.__and__, [_digit(i) == d for i, d in enumerate(p)], F.lit(True)) for p in prefixes]
        which = F.coalesce(*[F.when(c, F.lit(i)) for i, c in enumerate(inside)])
        counted = rows.where(reduce(Column.__or__, inside)).groupBy(which.alias("p"), _digit(level).alias("d")).agg(
            F.sum("size").alias("n")).collect()
        bins: dict[tuple[int, ...], list[tuple[int, int]]] = {p: [] for p in prefixes}
        for row in sorted(counted):
            bins[prefixes[row.p]].append((row.d, row.n))
        if level == 0:
            total = sum(n for _, n in bins[()])
        for j, (prefix, below) in list(open_in.items()):
            target = total * j / shards
            for digit, n in bins[prefix]:
                if below + n >= target:
                    break
                below += n
            else:
                digit, n = (1 << DIGIT) - 1, 0
            after = below + n - target < target - below
            near = group_tolerance if level == LEVELS // 2 - 1 else tolerance
            if min(target - below, below + n - target) <= near * total / shards or level == LEVELS - 1:
                key = 0
                for d in (*prefix, digit):
                    key = key << DIGIT | d
                final[j] = key + after << DIGIT * (LEVELS - 1 - level)
                del open_in[j]
            else:
                open_in[j] = ((*prefix, digit), below)
        if not open_in:
            break
    return [final[j] for j in range(1, shards)]


def balanced_shards(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, group_tolerance: float = 0.01) -> DataFrame:
    """Deal all documents into shards whose byte counts are nearly equal.

    ``docs`` needs ``doc_id, text``.  A document's size is its UTF-8 bytes (null
    text: none) plus one.  Documents are ordered by a hash of the text, then by
    doc_id, and cut at exact byte counts.  Copies stay together unless that moves a cut by more
    than ``group_tolerance`` of a shard.  Only ids, sizes and hashes are sorted, once.  Returns
    ``doc_id, size, text_crc32, shard`` and ``slot``, the document's gapless place
    in its shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("h"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id")))
    shard = F.lit(0)
    for key in _splitters(rows, shards, tolerance, group_tolerance):
        if key < 1 << 128:
            h, first = (key >> 64) - (1 << 63), (key & (1 << 64) - 1) - (1 << 63)
            shard = shard + ((F.col("h") > h) | (F.col("h") == h) & (F.col("id") >= first)).cast("int")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(rows.withColumn("shard", shard).repartitionByRange(parts, "shard", "h", "id").sortWithinPartitions(
        "shard", "h", "id").select("doc_id", "size", "text_crc32", "shard", F.spark_partition_id().alias("part"),
                                   F.monotonically_increasing_id().alias("at")))
    runs = placed.groupBy("shard", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    runs = runs.selectExpr("shard", "part", "first - coalesce(sum(n) OVER (PARTITION BY shard ORDER BY part ROWS "
                           "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base")
    # One row for each part and shard in it: fewer than parts + shards.
    return placed.join(F.broadcast(runs), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("at") - F.col("base")).alias("slot"))
