"""Phrases whose words keep company more often than chance: exact counts in counting quotient filters.

Texts are tokenised once, into numbers.  A phrase of up to five words is packed from
their numbers and permuted invertibly, so that its bits look random yet lead back to
the phrase.  The leading bits (the quotient) choose the filter's bucket, which keeps the
other bits (the remainder) sorted, in full, with one-byte counters; a larger count takes
several slots.  Tasks build such filters for their own texts, and Spark merges the
filters bucket by bucket.  Nothing is approximate.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, small_side

BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]+")
STRETCH_BYTES = 8 << 20
BUCKET_ROWS = 1 << 20
# Odd multiplier of the permutation (2^64 over the golden ratio).
ODD = 0x9E3779B97F4A7C15
# Leading bits by which a phrase is looked up among the frequent shorter ones: 8 MB at most.
SEEN_BITS = 26
SALTS = 64


# ---------------------------------------------------------------- texts as numbers

def _stretch(lang: str, texts: list[bytes]) -> dict:
    """Texts of one language as word numbers of their own, 0 between pieces."""
    tokens = BREAK.sub(b" . ", b".".join(texts).lower()).split()
    numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__, {b".": 0})
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
    return {"lang": lang, "words": list(numbers)[1:], "counts": np.bincount(ids, minlength=len(numbers))[1:],
            "size": len(ids), "tokens": pa.compress(ids, "zstd", asbytes=True)}


STRETCH = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64())),
                     ("size", pa.int64()), ("tokens", pa.binary())])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: defaultdict[str, list[bytes]] = defaultdict(list)
    sizes: defaultdict[str, int] = defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            held[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] > STRETCH_BYTES:
                yield pa.RecordBatch.from_pylist([_stretch(lang, held.pop(lang))], STRETCH)
                del sizes[lang]
    for lang, texts in held.items():
        yield pa.RecordBatch.from_pylist([_stretch(lang, texts)], STRETCH)


def _renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a stretch's own numbers by the corpus's; words that are too rare break a piece."""
    for batch in batches:
        for row in batch.to_pylist():
            table = np.zeros(row["n_words"] + 1, np.uint32)
            for known in row["known"] or []:
                table[known["at"]] = known["id"]
            ids = table[_unpacked(row["tokens"], row["size"], np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["size"]], pa.int64()), pa.array([pa.compress(ids, "zstd", asbytes=True)], pa.binary())], ["size", "tokens"])


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * 4, "zstd"), kind)


# ---------------------------------------------------------------- filters

class Packing:
    """Invertible packing of ``size`` word numbers of ``width`` bits into 64-bit limbs."""

    def __init__(self, size: int, width: int):
        per_limb = 64 // width
        self.width = width
        self.groups = np.array_split(np.arange(size), ceil(size / per_limb))
        self.bits = [len(g) * width for g in self.groups]
        self.masks = [np.uint64((1 << b) - 1) for b in self.bits]

    def pack(self, ids: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """Permuted limbs of the phrases that start at the given places."""
        limbs = []
        for group in self.groups:
            limb = np.zeros(len(at), np.uint64)
            for i in group:
                limb = limb << np.uint64(self.width) | ids[at + i]
            limbs.append(limb)
        for _ in range(2):
            for j, (bits, mask) in enumerate(zip(self.bits, self.masks)):
                limbs[j] = limbs[j] * np.uint64(ODD) & mask
                limbs[j] = limbs[j] ^ limbs[j] >> np.uint64((bits + 1) // 2)
                if len(limbs) > 1:
                    k = (j + 1) % len(limbs)
                    limbs[k] = limbs[k] ^ limbs[j] & self.masks[k]
        return limbs

    def unpack(self, limbs: list[np.ndarray]) -> np.ndarray:
        """Word numbers of permuted phrases, one row each: every step of ``pack`` undone."""
        limbs = list(limbs)
        for _ in range(2):
            for j, (bits, mask) in reversed(list(enumerate(zip(self.bits, self.masks)))):
                if len(limbs) > 1:
                    k = (j + 1) % len(limbs)
                    limbs[k] = limbs[k] ^ limbs[j] & self.masks[k]
                limbs[j] = limbs[j] ^ limbs[j] >> np.uint64((bits + 1) // 2)
                limbs[j] = limbs[j] * np.uint64(pow(ODD, -1, 1 << 64)) & mask
        low = np.uint64((1 << self.width) - 1)
        return np.stack([limb >> np.uint64(self.width * (len(group) - 1 - i)) & low
                         for limb, group in zip(limbs, self.groups) for i in range(len(group))], 1)

    def leading(self, limb: np.ndarray, bits: int) -> np.ndarray:
        return (limb >> np.uint64(self.bits[0] - min(bits, self.bits[0]))).astype(np.int64)


def _sums(limbs: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order and how often each occurs (or the sum of its counts).

    The stable sort merges runs that are sorted already.
    """
    if len(limbs) == 1 and counts is None:
        limbs = [np.sort(limbs[0])]
    else:
        order = np.argsort(limbs[0], kind="stable") if len(limbs) == 1 else np.lexsort(limbs[::-1])
        limbs = [limb[order] for limb in limbs]
        counts = counts[order] if counts is not None else None
    new = np.ones(len(limbs[0]), bool)
    new[1:] = np.any([limb[1:] != limb[:-1] for limb in limbs], axis=0)
    first = np.flatnonzero(new)
    totals = np.diff(np.append(first, len(new))) if counts is None else np.add.reduceat(counts, first)
    return [limb[first] for limb in limbs], totals


def _filters(size: int, width: int, quotient_bits: int, seen: np.ndarray | None):
    """Filter of each stretch for phrases of ``size`` words, one row per bucket.

    ``seen`` marks the leading bits of frequent phrases one word shorter; a phrase
    that holds an infrequent one cannot be frequent and is left out.
    """
    packing, shorter = Packing(size, width), Packing(size - 1, width)
    left = packing.bits[0] - quotient_bits
    low, room = np.uint64((1 << left) - 1), (left + 7) // 8

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, length in zip(batch["tokens"], batch["size"]):
                if length < size:
                    continue
                ids = _unpacked(data, length, np.uint32)
                ok = ids > 0
                if seen is not None:
                    at = np.flatnonzero(np.all([ok[i:len(ok) - size + 2 + i] for i in range(size - 1)], axis=0))
                    slot = shorter.leading(shorter.pack(ids, at)[0], SEEN_BITS)
                    at = at[seen[slot >> 3] >> (slot & 7) & 1 > 0]
                    at = at[:-1][np.diff(at) == 1]
                else:
                    at = np.flatnonzero(ok[:-1] & ok[1:])
                if not len(at):
                    continue
                limbs, totals = _sums(packing.pack(ids, at))
                slots = -(-totals // 255)
                used = np.repeat(np.arange(len(totals)), slots)
                counts = np.full(len(used), 255, np.uint8)
                counts[np.cumsum(slots) - 1] = totals - 255 * (slots - 1)
                quotients = packing.leading(limbs[0], quotient_bits)[used]
                rest = np.concatenate([(limbs[0] & low).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :room],
                                       *[x.astype("<u8").view(np.uint8).reshape(-1, 8) for x in limbs[1:]]], axis=1)[used]
                edges = np.flatnonzero(np.diff(quotients, prepend=-1, append=1 << 62))
                yield pd.DataFrame({"quotient": quotients[edges[:-1]],
                                    "remainders": [rest[a:b].tobytes() for a, b in zip(edges, edges[1:])],
                                    "counts": [counts[a:b].tobytes() for a, b in zip(edges, edges[1:])]})
    return run


def _merge(size: int, width: int, quotient_bits: int, min_count: int):
    """Sum one bucket over all stretches and turn its frequent entries back into word numbers."""
    packing = Packing(size, width)
    left = packing.bits[0] - quotient_bits
    room = (left + 7) // 8

    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        rest = np.frombuffer(b"".join(bucket["remainders"]), np.uint8).reshape(-1, room + 8 * (len(packing.bits) - 1))
        limbs = []
        for i in range(len(packing.bits)):
            cell = np.zeros((len(rest), 8), np.uint8)
            part = rest[:, :room] if i == 0 else rest[:, room + 8 * (i - 1):room + 8 * i]
            cell[:, :part.shape[1]] = part
            limbs.append(cell.view("<u8").ravel())
        limbs, totals = _sums(limbs, np.frombuffer(b"".join(bucket["counts"]), np.uint8).astype(np.int64))
        often = totals >= min_count
        limbs = [limb[often] for limb in limbs]
        limbs[0] = limbs[0] | np.uint64(int(bucket["quotient"].iloc[0]) << left)
        return pd.DataFrame({"ids": pd.Series(list(packing.unpack(limbs).astype(np.int64)), dtype=object), "a": totals[often],
                             "slot": packing.leading(limbs[0], SEEN_BITS)})
    return run


def _marked(phrases: DataFrame) -> np.ndarray:
    """Bits set at the slots of frequent phrases; at most ``2 ** SEEN_BITS`` bits reach the driver."""
    words = phrases.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toArrow()
    seen = np.zeros(1 << SEEN_BITS - 6, np.int64)
    seen[words["at"].to_numpy()] = words["bits"].to_numpy()
    return seen.view(np.uint8)


# ---------------------------------------------------------------- phrases

def count_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``max_words`` words with at least ``min_count`` occurrences in its language.

    ``docs`` needs ``text, lang``; null texts are empty and a null language is
    ``und``.  Only A-Z is lower-cased, phrases do not cross ``. , ; : ! ?`` or line breaks, and
    overlapping occurrences count.  Returns the phrases (``lang, phrase, size, a``) and the
    number of words per language (``lang, n``).
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    stretches = materialize(texts.mapInArrow(
        _stretches, "lang string, words array<binary>, counts array<long>, size long, tokens binary")
        .withColumn("stretch", F.monotonically_increasing_id()))
    words = stretches.select("stretch", "lang", F.posexplode(F.arrays_zip("words", "counts"))).selectExpr(
        "stretch", "lang", "pos + 1 AS at", "col.words AS word", "col.counts AS n")
    lengths = words.groupBy("lang").agg(F.sum("n").alias("n"))
    # One shuffle by word sums, filters and numbers them: each bucket counts its words in steps of ``parts``.
    same = Window.partitionBy("bucket", "lang", "word")
    often = words.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(parts))).select(
        "*", F.sum("n").over(same).alias("a"), (F.col("stretch") == F.min("stretch").over(same)).alias("first")).where(F.col("a") >= min_count)
    places = materialize(often.select(
        "stretch", "at", (F.dense_rank().over(Window.partitionBy("bucket").orderBy("lang", "word")) * parts - F.col("bucket")).alias("id"),
        F.when(F.col("first"), F.struct("lang", "word", "a")).alias("entry")))
    numbered = places.where("entry IS NOT NULL").select("id", "entry.*")
    top = numbered.agg(F.max("id")).first()[0] or 0
    width, quotient_bits = max(12, top.bit_length()), 8
    size = stretches.agg(F.sum("size")).first()[0] or 0
    if size > BUCKET_ROWS:
        quotient_bits = min(24, max(quotient_bits, ceil(log2(size / BUCKET_ROWS))))

    known = places.groupBy("stretch").agg(F.collect_list(F.struct("at", "id")).alias("known"))
    texts = materialize(stretches.select("stretch", "size", "tokens", F.size("words").alias("n_words")).join(
        known, "stretch").drop("stretch").mapInArrow(_renumber, "size long, tokens binary"))

    found, seen = [numbered.select(F.array("id").alias("ids"), "a")], None
    for length in range(2, max_words + 1):
        filters = texts.mapInPandas(_filters(length, width, quotient_bits, seen), "quotient long, remainders binary, counts binary")
        often = materialize(filters.groupBy("quotient").applyInPandas(
            _merge(length, width, quotient_bits, min_count), "ids array<long>, a long, slot long"))
        found.append(often.select("ids", "a"))
        if length < max_words:
            seen = _marked(often)
            if not seen.any():
                break
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    spelled = every.select("ids", "a", F.posexplode("ids").alias("at", "id")).join(
        numbered.select("id", "lang", F.col("word").cast("string").alias("word")), "id")
    phrases = spelled.groupBy("ids", "a").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
    return phrases.select("lang", F.array_join("w.word", " ").alias("phrase"), F.size("ids").alias("size"), "a"), lengths


def find_collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, absorbed_percent: int = 100,
                      top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts meet most often beyond chance.

    See :func:`count_phrases` for what counts as a phrase.  A phrase of two words or more
    that occurs ``a`` times among ``n`` words is cut in two at every place; with ``l`` and
    ``r`` occurrences of the parts, its score is the lowest floor(1000 a n / (l r)), taken
    at the first cut that gives it.  Phrases inside a longer counted one that has at
    least ``absorbed_percent`` of their occurrences are dropped.  Ties are ordered by
    ``a`` (descending), then by the phrase's bytes.  Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    phrases, lengths = count_phrases(docs, max_words, min_count)
    phrases = materialize(phrases)
    longer = phrases.where("size > 1")
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumn(
        "first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .join(small_side(lengths), "lang")
              .withColumn("score", F.expr("CAST(a AS DECIMAL(19)) * 1000 * n DIV (CAST(l AS DECIMAL(19)) * r)"))
              .groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = longer.where("size > 2").select(
        "lang", "a", F.split("phrase", " ").alias("w"), F.explode(F.expr("sequence(2, size - 1)")).alias("m")).select(
        "lang", "a", F.expr("explode(transform(sequence(1, size(w) - m + 1), i -> array_join(slice(w, i, m), ' ')))").alias("phrase"))
    absorbing = inside.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(absorbing, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < absorbed_percent * F.col("a"))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # A language can hold most phrases, so each is first ranked in slices.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    sliced = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
