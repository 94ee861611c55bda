"""SimHash fingerprints and groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BITS_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    shingles (repeats included) are hashed with XXH64, seed 42.  A bit is set
    if it is set in more than half of the hashes.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BITS_AT_ONCE):
        part = hashes[at:at + BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its signed 64-bit ``fp``; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fp long")


class BKTree:
    """Integers under Hamming distance; a child's key is its distance to the parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value`` and return the stored values within ``radius`` of it."""
        near, todo = [], [self.root]
        while todo:
            node, children = todo.pop()
            apart = (node ^ value).bit_count()
            if apart <= radius:
                near.append(node)
            todo += [child for edge, child in children.items() if abs(edge - apart) <= radius]
        node, children = self.root
        while (apart := (node ^ value).bit_count()) in children:
            node, children = children[apart]
        if apart:
            children[apart] = (value, {})
        return near


def _band_masks(max_distance: int) -> list[int]:
    """Bit masks of which at least one is free of differences for any near pair.

    The 64 bits are cut into ``max_distance + 4`` bands; differences touch at
    most ``max_distance`` of them, so some four bands agree whole.
    """
    edges = np.linspace(0, 64, max_distance + 5).astype(int)
    bands = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(bands, 4)]


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct ``fp`` values.  Every fingerprint goes to the
    shards named by its bands; a shard keeps its members in a BK-tree and links
    each new member to those the tree finds.  A member already connected in the shard gives no
    second link, so a shard of n fingerprints gives fewer than n links.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in _band_masks(max_distance)]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree, parent = None, None, {}

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for batch in batches:
            shard, fp = (batch.column(i).to_numpy() for i in (0, 1))
            same = shard[1:] == shard[:-1]
            paired = np.zeros(len(shard), bool)
            paired[1:] |= same
            paired[:-1] |= same
            paired[[0, -1]] = True  # a shard may go on in the next batch
            links = []
            for s, value in zip(shard[paired].tolist(), fp[paired].tolist()):
                value &= (1 << 64) - 1
                if s != last:
                    last, tree, parent = s, BKTree(value), {value: value}
                    continue
                near = tree.add(value, max_distance)
                parent.setdefault(value, value)
                for other in near:
                    if root(value) != root(other):
                        parent[root(value)] = root(other)
                        links.append((value, other))
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return prints.select(F.explode(shards).alias("shard"), "fp").repartition("shard").sortWithinPartitions(
        "shard", "fp").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by near agreement.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id that a chain of links reaches.  Texts
    without words share fingerprint zero and are linked like any others; rows
    without a doc_id are grouped too but never name a group that has an id.
    """
    found = materialize(fingerprints(docs, shingle_words))
    first = materialize(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    joined = connected_components(near_links(first.select("fp"), max_distance))
    ids = first.join(joined.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = ids.join(least, "component").select("fp", "component_id")
    return found.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
