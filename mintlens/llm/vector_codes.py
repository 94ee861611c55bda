"""Short codes for vectors: product quantisation in exact integer arithmetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

SCALE = 1024
BROADCAST_ROWS = 1_000_000
RESULT = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, exact where the result fits 64 bits.

    Integers are cut into limbs so short that a float64 product of two limb
    matrices stays below 2^53 and hence exact; BLAS does the products, and int64
    shifts put them together.
    """
    bits = (53 - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            out += (x @ y.T).astype(np.int64) << bits * (i + j)
    return out


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 limbs from the lowest up; the highest one carries the sign."""
    out = []
    while values.size and (values.min() < -(1 << bits) or values.max() >= 1 << bits):
        out.append((values & (1 << bits) - 1).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def nearest_entries(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the first of equals) and the squared distance to it.

    ``books`` has the shape (parts, entries, part length); both results are (vectors, parts).
    """
    codes = np.empty((len(vectors), len(books)), np.int64)
    errors = np.empty_like(codes)
    for p, book in enumerate(books):
        part = vectors[:, p * book.shape[1]:(p + 1) * book.shape[1]]
        apart = (book * book).sum(1) - 2 * exact_products(part, book)
        codes[:, p] = apart.argmin(1)
        errors[:, p] = apart.min(1) + (part * part).sum(1)
    return codes, errors


def _integers(length: int, limit: int):
    """Rows whose vector has ``length`` finite components, as floor(1024 x)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch["x"]), length))
            values = batch["x"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
            finite = np.isfinite(values).all(1)
            values = np.floor(values[finite] * SCALE)
            if values.size and np.abs(values).max() > limit:
                raise ValueError(f"a vector component beyond {limit / SCALE:g} would overflow 64-bit distances")
            kept = batch.filter(pa.array(finite))
            flat = pa.array(values.astype(np.int32).ravel())
            x = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * length), flat)
            yield pa.RecordBatch.from_arrays([kept["vec_id"], kept["label"], x], ["vec_id", "label", "x"])
    return run


def _matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy().astype(np.int64).reshape(-1, length)


def _totals(books: np.ndarray):
    """Per entry: how many parts chose it, then the sum of each of their components, as one flat list."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch, parts * width)
            if not len(vectors):
                continue
            codes, _ = nearest_entries(vectors, books)
            for p in range(parts):
                order = codes[:, p].argsort(kind="stable")
                used, first, count = np.unique(codes[order, p], return_index=True, return_counts=True)
                totals[p, used, 0] += count
                totals[p, used, 1:] += np.add.reduceat(vectors[order, p * width:(p + 1) * width], first)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], ["at", "n"])
    return run


def _codes(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest_entries(_matrix(batch, books.shape[0] * books.shape[2]), books)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([bytes(c).hex() for c in codes.astype(np.uint8)], pa.string()),
                 pa.array(errors.sum(1))], ["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Replace every vector by one byte for each of its ``parts`` equal parts.

    ``vectors`` needs ``vec_id, embedding, label``.  Components become
    floor(1024 x).  The codebooks start as the vectors with the smallest ids and
    are refined ``rounds`` times: every part is assigned to its nearest entry and
    each entry becomes the floor of its parts' mean.  All arithmetic is exact, so
    the result depends neither on the order of rows nor on the machine.

    Rows whose vector is null, holds null or non-finite components or has another
    length than most are left out.  Repeated ids count each.  Returns ``vec_id, code``
    (two hex digits per part), ``error`` (squared distance), ``label_error`` (its sum over
    the label; nulls together) and ``codebooks_sha256`` of the final codebooks.

    Only the codebooks pass through the driver; their size does not depend on the rows.
    """
    spark = vectors.sparkSession
    usual = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count().orderBy(
        F.desc("count"), "length").first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    length, width = usual.length, usual.length // parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    limit = min(isqrt((1 << 61) // width), (1 << 31) - 1)
    label = vectors.schema["label"].dataType.simpleString()
    rows = materialize(vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").alias("x")).mapInArrow(
        _integers(length, limit), f"vec_id long, label {label}, x array<int>"))
    first = rows.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    books = np.array([r.x for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        totals = np.zeros((*books.shape[:2], width + 1), np.int64)
        summed = rows.select("x").mapInArrow(_totals(books), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        totals.ravel()[summed["at"].to_numpy()] = summed["n"].to_numpy()
        used = totals[:, :, 0] > 0
        books[used] = totals[used][:, 1:] // totals[used][:, :1]
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    coded = materialize(rows.mapInArrow(_codes(books), f"vec_id long, label {label}, code string, error long"))
    sums = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of"))
    if sums.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        sums = F.broadcast(sums)  # otherwise the join shuffles by label
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
