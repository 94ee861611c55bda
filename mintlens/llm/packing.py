"""Packing of token sequences into fixed-length training sequences."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Pre-tokenisation pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes.

    A text without runs of blanks is cut before each blank, where no token can
    reach across, and the pieces, mostly single words, are remembered.  Tokens that
    the vocabulary file adds, such as a mark for the end of a text, are found in a text first.
    """

    def __init__(self, vocabulary: bytes):
        parsed = json.loads(vocabulary)
        tokens = parsed["model"]["vocab"]
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in parsed.get("added_tokens") or []}
        self.mark = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        char = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(char[c] for c in token): i for token, i in tokens.items() if all(c in char for c in token)}
        special = {token.encode() for token in self.added}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={t: i for t, i in ranks.items() if t not in special})
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if self.mark is None or not self.mark.search(text):
            return self._plain(text)
        return b"".join(self.added.get(part) or self._plain(part) for part in self.mark.split(text))

    def _plain(self, text: str) -> bytes:
        if "  " in text:
            return self._ids(text)
        first, *rest = text.split(" ")
        known = self.known
        for word in set(rest).difference(known):
            known[word] = self._ids(" " + word)
        found = self._ids(first) + b"".join([known[word] for word in rest])
        if len(known) > CACHED_WORDS:
            known.clear()
        return found


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


def tokenize(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int) -> DataFrame:
    """Cut every tokenised document into pieces of at most ``capacity`` ids.

    ``vocabulary_file`` is the JSON file of a byte-level BPE tokenizer.  Each
    document (null text: empty) ends with ``end_id``.  Of a longer document the
    first piece takes the remainder.  Returns ``doc_id, piece, start, length, ids_crc32``.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encode(text.as_py() or "") + end)
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    stop = start + ((n - start - 1) % capacity + 1 if piece == 0 else capacity)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, piece = stop, piece + 1
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats of the patterns that come closest to the length counts (least squares)."""
    size, width = len(counts), patterns.shape[1]
    scale = max(counts.max(), 1)
    used = patterns > 0
    wanted = counts / scale
    columns = np.bincount(patterns[used], minlength=size)
    step = 1 / (width * max(columns.max(), 1))
    x = ahead = np.zeros(len(patterns))
    for t in range(rounds):
        packed = np.bincount(patterns.ravel(), np.repeat(ahead, width), minlength=size)
        packed[0] = 0
        off = packed - wanted
        off[0] = 0
        new = np.maximum(0, ahead - step * off[patterns].sum(axis=1))
        ahead = new + t / (t + 3) * (new - x)
        x = new
    return x * scale


def plan_patterns(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how often to use each, so that every piece is placed.

    ``counts[n]`` pieces have length n; the last index is the capacity.  All
    full patterns of up to three pieces are fitted to the counts by
    non-negative least squares and rounded down.  What is left is packed longest first, each
    time with the longest piece that still fits.
    """
    capacity = len(counts) - 1
    left, plan = counts.copy(), []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    have = np.flatnonzero(left)
    first, second = (g.ravel() for g in np.meshgrid(have, np.append(have, 0)[:len(have)], indexing="ij"))
    third = capacity - first - second
    good = (first >= second) & (third >= 0) & (third <= second)
    patterns = np.stack([first, second, third], axis=1)[good]
    patterns = patterns[(left[patterns] > 0).all(axis=1) | (patterns[:, 2] == 0) & (left[patterns[:, :2]] > 0).all(axis=1)]
    if len(patterns):
        repeats = _fit_repeats(patterns, left.astype(float))
        for k in np.argsort(-repeats, kind="stable"):
            lengths = tuple(int(n) for n in patterns[k] if n)
            times = min(int(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if repeats[k] < 1:
                break
            if times > 0:
                plan.append((lengths, times))
                np.subtract.at(left, list(lengths), times)
    while (have := np.flatnonzero(left)).size:
        room, lengths, rest = capacity, [], left.copy()
        while (at := np.searchsorted(have, room, side="right") - 1) >= 0:
            while at >= 0 and not rest[have[at]]:
                at -= 1
            if at < 0:
                break
            length = int(have[at])
            lengths.append(length)
            rest[length] -= 1
            room -= length
        times = min(int(left[n]) // lengths.count(n) for n in set(lengths))
        plan.append((tuple(lengths), times))
        np.subtract.at(left, lengths, times)
    return plan


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 1024, end_id: int = 2,
                   group_rows: int = 200_000) -> DataFrame:
    """Pack whole tokenised documents into as few sequences of ``capacity`` ids as possible.

    Adds ``sequence_id`` and ``offset`` to the columns of ``tokenize``.  Only
    the counts of each length reach the driver, which plans patterns of lengths; the
    n-th piece of a length then takes the n-th place planned for that length.
    Pieces of a length are numbered in groups of about ``group_rows``, as one length may be very common.
    """
    pieces = materialize(tokenize(docs, vocabulary_file, capacity, end_id))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    keys, sequences, offsets = [], [], []
    used, sequence = np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan_patterns(counts):
        offset = 0
        for length in lengths:
            keys.append((length << 48) + int(used[length]))
            sequences.append(sequence)
            offsets.append(offset)
            used[length] += times
            offset += length
        sequence += times
    order = np.argsort(keys)
    keys, sequences, offsets = (np.array(a, np.int64)[order] for a in (keys, sequences, offsets))

    groups = max(8, int(counts.sum()) // group_rows)
    salted = pieces.withColumn("g", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = salted.groupBy("length", "g").agg(F.count("*").alias("n")).selectExpr(
        "length", "g", "sum(n) OVER (PARTITION BY length ORDER BY g) - n AS before")
    ranked = salted.join(before, ["length", "g"]).selectExpr(
        "doc_id", "piece", "start", "length", "ids_crc32",
        "before + row_number() OVER (PARTITION BY length, g ORDER BY doc_id, piece, ids_crc32) - 1 AS rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch.column(3).to_numpy() << 48) + batch.column(5).to_numpy()
            at = np.searchsorted(keys, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
