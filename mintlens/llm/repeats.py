"""Removal of long strings that occur earlier in the corpus.

A string of ``LENGTH`` bytes is named by the least hashed 24-byte piece in it
(its anchor), so equal strings have equal anchors wherever they stand.  A
stretch of neighbouring strings with one anchor forms a run, of which a text has
one for about 35 bytes.  Runs that agree whole are settled by their hashes.  Only where runs
share an anchor but differ, at the edges of repeated passages, are the bytes
themselves fetched and sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH = 100
PIECE = 24
SEGMENT = 1 << 22  # bytes of a text handled at a time
COVERED = 128  # flag beside the number of strings in a run
TEXT_BITS = 40  # of a place in a text
GROUP_RUNS = 20_000  # runs with one anchor that a task compares at once

MULTIPLIER = 0x9E3779B97F4A7C15
U64 = np.uint64
# Random values of the bytes, for a second hash that doesn't depend on the first.
SYMBOLS = np.random.default_rng(1).integers(0, 1 << 64, 256, U64)


def _power(exponent: int) -> np.uint64:
    return U64(pow(MULTIPLIER, exponent, 1 << 64))


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every string of ``length`` bytes, joined from hashes of doubling lengths."""
    part, size = data.astype(U64) + U64(1), 1
    whole, done = None, 0
    while True:
        if length & size:
            if whole is None:
                whole, done = part, size
            else:
                count = len(data) - done - size + 1
                whole, done = whole[:count] * _power(size) + part[done:done + count], done + size
        if size * 2 > length:
            return whole
        count = len(part) - size
        part, size = part[:count] * _power(size) + part[size:size + count], size * 2


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> U64(29))) * U64(0xBF58476D1CE4E5B9)
    return values ^ (values >> U64(32))


def _prefix_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, MULTIPLIER, U64)
    down = np.full(size, pow(MULTIPLIER, -1, 1 << 64), U64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_runs(text: bytes, tables: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, content hash, first string and number of strings of every run of a text."""
    up, down = tables
    for at in range(0, max(1, len(text) - LENGTH + 1), SEGMENT):
        data = np.frombuffer(text, np.uint8)[at:at + SEGMENT + LENGTH - 1]
        if len(data) < LENGTH:
            return
        pieces = _mix(_string_hashes(data, PIECE))
        # The place in the low bits makes the leftmost of equal pieces the least.
        least, size, width = (pieces >> U64(24) << U64(24)) | np.arange(len(pieces), dtype=U64), 1, LENGTH - PIECE + 1
        while size * 2 <= width:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        least = np.minimum(least[:len(least) - (width - size)], least[width - size:]) if size < width else least
        anchor = (least & U64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        count = np.diff(np.append(first, len(anchor)))
        total = np.append(U64(0), np.cumsum((data.astype(U64) + U64(1)) * up[:len(data)]))
        content = (total[first + count + LENGTH - 1] - total[first]) * down[first]
        yield pieces[anchor[first]].view(np.int64), _mix(content + count.astype(U64)).view(np.int64), first + at, count


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of all texts; a run that repeats an earlier one of the batch is flagged and goes anywhere."""
    tables = _prefix_tables(1 << 12)
    for batch in batches:
        found = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            if (need := min(len(text), SEGMENT + LENGTH)) > len(tables[0]):
                tables = _prefix_tables(need * 2)
            found += [(a, c, np.full(len(a), doc), first << 8 | n) for a, c, first, n in text_runs(text, tables)]
        if found:
            anchor, content, doc, run = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((run, doc, content, anchor))
            anchor, content, doc, run = (c[order] for c in (anchor, content, doc, run))
            again = np.append(False, (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]))
            moved = again & np.append(False, (doc[1:] != doc[:-1]) | (run[1:] != run[:-1]))
            anchor = np.where(moved, doc * 31 + run, anchor)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, content, doc, run | moved * COVERED)],
                                             ["anchor", "content", "doc_id", "run"])


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle runs sorted by anchor, content and place.

    A run equal to an earlier one is covered.  The first run of each content is
    open if its anchor has runs of other content too.
    """
    last = waiting = None
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy() for i in range(4)])
        flagged = rows[3] & COVERED > 0
        out = [(rows[2:, flagged], False)]
        rows = rows[:, ~flagged]
        if rows.shape[1]:
            before = np.concatenate([rows[:, :1] if last is None else last, rows[:, :-1]], axis=1)
            same = rows == before
            if last is None:
                same[:, 0] = False
            last = rows[:, -1:]
            new_content = ~(same[0] & same[1])
            out.append((rows[2:, ~new_content & ~(same[2] & same[3])], False))
            first = rows[:, new_content]
            if waiting is not None:
                first = np.concatenate([waiting, first], axis=1)
            shared = first[0, 1:] == first[0, :-1]
            is_open = np.append(shared, False) | np.append(False, shared)
            if first.shape[1]:
                waiting = first[:, -1:]
            out.append((first[2:, is_open], True))
        docs = np.concatenate([o[0][0] for o in out])
        runs = np.concatenate([o[0][1] for o in out])
        is_open = np.concatenate([np.full(o[0].shape[1], o[1]) for o in out])
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(runs >> 8), pa.array(runs & (COVERED - 1)), pa.array(is_open)],
                                         ["doc_id", "first", "n", "open"])


def column_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of equally long strings, and whether each agrees with the one before it.

    Built column by column from the end: each round puts one more symbol in
    front of every string, which moves it to a new place in the order, and
    carries along which neighbours agree so far.
    """
    order = np.arange(len(strings))
    rank = np.zeros(len(strings), np.int64)  # equal for strings that agree in the columns so far
    for column in range(strings.shape[1] - 1, -1, -1):
        symbol = strings[order, column]
        move = np.argsort(symbol, kind="stable")
        order, symbol = order[move], symbol[move]
        tail = rank[order]
        rank[order] = np.cumsum(np.append(False, (symbol[1:] != symbol[:-1]) | (tail[1:] != tail[:-1])))
    return order, np.append(False, np.diff(rank[order]) == 0)[:len(order)]


def _compare_strings(batches: Iterator[pa.RecordBatch], group_runs: int) -> Iterator[pa.RecordBatch]:
    """Find repeated strings in open runs sorted by anchor.

    Covered strings have a null ``hash``.  An anchor with more than ``group_runs`` runs
    gives each string with two hashes instead, 128 bits in all, to be compared elsewhere.
    """
    def strings(rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Row, offset and hash of every string, and the bytes they start in."""
        data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
        counts = rows["n"].to_numpy()
        starts = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
        row = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = starts[row] + offset
        return row, offset, _mix(_string_hashes(data, LENGTH))[at], data, at

    def result(doc: np.ndarray, first: np.ndarray, *hashes: np.ndarray) -> pa.RecordBatch:
        named = [pa.array(h.view(np.int64)) for h in hashes] or [pa.nulls(len(doc), pa.int64())] * 2
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(first), *named], ["doc_id", "first", "hash", "second"])

    def settle(rows: pa.Table) -> pa.RecordBatch:
        row, offset, hashes, data, at = strings(rows)
        order = np.argsort(hashes, kind="stable")
        equal = hashes[order][1:] == hashes[order][:-1]
        some = order[np.append(equal, False) | np.append(False, equal)]
        doc, first = rows["doc_id"].to_numpy()[row[some]], rows["first"].to_numpy()[row[some]] + offset[some]
        by_place = np.lexsort((first, doc))
        doc, first, some = doc[by_place], first[by_place], some[by_place]
        if not len(some):
            return result(doc, first)
        order, equal = column_order(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at[some]])
        doc, first = doc[order], first[order]
        lead = np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))
        later = equal & ((doc != doc[lead]) | (first != first[lead]))
        return result(doc[later], first[later])

    def spread(rows: pa.Table) -> pa.RecordBatch:
        row, offset, hashes, data, at = strings(rows)
        second = _mix(_string_hashes(SYMBOLS[data], LENGTH))[at]
        return result(rows["doc_id"].to_numpy()[row], rows["first"].to_numpy()[row] + offset, hashes, second)

    kept, large = None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if kept is not None:
            rows = pa.concat_tables([kept, rows])
        anchor = rows["anchor"].to_numpy()
        if not len(anchor):
            continue
        if large is not None:
            end = int(np.searchsorted(anchor, large, side="right"))
            if end:
                yield spread(rows.slice(0, end))
            rows, anchor = rows.slice(end), anchor[end:]
            if not len(anchor):
                kept = None
                continue
            large = None
        begin = int(np.searchsorted(anchor, anchor[-1]))
        if begin:
            yield settle(rows.slice(0, begin))
        kept = rows.slice(begin)
        if len(kept) > group_runs:
            large = anchor[-1]
            yield spread(kept)
            kept = None
    if kept is not None:
        yield settle(kept)


def _listed(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, pa.StructArray]:
    """Entries of a column of lists, and the row that each stands in."""
    lists = batch[name]
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.values


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and anchor of every open run."""
    for batch in batches:
        row, runs = _listed(batch, "runs")
        first, n = (runs.field(c).to_numpy() for c in ("first", "n"))
        end = first + n + LENGTH - 1
        # Of rows that repeat a doc_id, only those that hold the run give it.
        chosen = runs.field("open").to_numpy(zero_copy_only=False) & (end <= pc.binary_length(batch["data"]).to_numpy()[row])
        row, first, n, end = (c[chosen] for c in (row, first, n, end))
        doc = batch["doc_id"].to_numpy()[row]
        data, last, text = [], None, b""
        for at, begin, stop in zip(row.tolist(), first.tolist(), end.tolist()):
            if at != last:
                last, text = at, batch["data"][at].as_py()
            data.append(text[begin:stop])
        # All strings of a run have its anchor, so the first string gives it.
        heads = np.frombuffer(b"".join(d[:LENGTH] for d in data), np.uint8).reshape(-1, LENGTH)
        anchor = np.zeros(len(heads), np.int64)
        if len(heads):
            pieces = _mix(_string_hashes(heads.ravel(), PIECE))
            inside = np.arange(len(heads))[:, None] * LENGTH + np.arange(LENGTH - PIECE + 1)
            pieces = pieces[inside]
            anchor = pieces[np.arange(len(heads)), np.argmin(pieces >> U64(24), axis=1)].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(doc), pa.array(first), pa.array(n), pa.array(data, pa.binary())], ["anchor", "doc_id", "first", "n", "bytes"])


def merged_spans(batch: pa.RecordBatch) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Every text of a batch with its maximal byte ranges covered by repeated strings."""
    row, spans = _listed(batch, "spans")
    first, n = (spans.field(c).to_numpy() for c in ("first", "n"))
    # A span beyond the text belongs to another row with the same doc_id.
    fits = first + n + LENGTH - 1 <= pc.binary_length(batch["data"]).to_numpy()[row]
    # Places count on from text to text, so one pass merges the ranges of all.
    begin = ((row << TEXT_BITS) + first)[fits]
    end = begin + n[fits] + LENGTH - 1
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1])[:len(begin)])
    begin, end = begin[new], reach[np.append(new[1:], len(reach))[:len(new)] - 1]
    edges = np.searchsorted(begin >> TEXT_BITS, np.arange(len(batch) + 1))
    inside = (1 << TEXT_BITS) - 1
    for data, a, b in zip(batch["data"], edges, edges[1:]):
        yield data.as_py(), list(zip((begin[a:b] & inside).tolist(), (end[a:b] & inside).tolist()))


def repeated_spans(docs: DataFrame, group_runs: int = GROUP_RUNS) -> DataFrame:
    """Every text as bytes with the places of its strings that also start earlier.

    ``docs`` needs ``doc_id, text`` (null: empty).  A string starts earlier if it does so in a
    document with a smaller doc_id or before in the same one; null ids come
    first.  Rows that repeat a doc_id count as one document.  Returns ``doc_id, data, rest,
    spans``: ``rest`` holds all columns but the text, and spans are ``{first, n}`` for
    strings that begin at n places in a row.  More than ``group_runs`` different runs with one
    anchor are compared by hash, spread over tasks.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62))).alias("doc_id"),
                         F.coalesce("text", F.lit("")).cast("binary").alias("data"),
                         F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("rest"))
    texts = source.repartition(parts, "doc_id")
    runs = source.select("doc_id", "data").mapInArrow(_find_runs, "anchor long, content long, doc_id long, run long").repartition(
        parts, "anchor").sortWithinPartitions("anchor", "content", "doc_id", "run").mapInArrow(
        _compare_runs, "doc_id long, first long, n long, open boolean")
    by_doc = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "open")).alias("runs"))
    edges = texts.join(by_doc.where(F.exists("runs", lambda r: r["open"])).hint("shuffle_hash"), "doc_id").mapInArrow(
        _cut_runs, "anchor long, doc_id long, first long, n long, bytes binary").repartition(
        parts, "anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _compare_strings(batches, group_runs), "doc_id long, first long, hash long, second long")
    # Strings of very frequent anchors, spread by their own hashes.
    rest = edges.where("hash IS NOT NULL").selectExpr(
        "doc_id", "first", "min(struct(doc_id, first)) OVER (PARTITION BY hash, second) AS lead").where(
        "lead <> struct(doc_id, first)")
    found = edges.where("hash IS NULL").select("doc_id", "first").union(rest.select("doc_id", "first"))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("first", F.lit(1).cast("long").alias("n"))).alias("edges"))
    covered = by_doc.selectExpr("doc_id", "transform(filter(runs, r -> NOT r.open), r -> struct(r.first, r.n)) AS runs")
    both = covered.join(spans, "doc_id", "left").selectExpr(
        "doc_id", "concat(runs, coalesce(edges, array())) AS spans")
    return texts.join(both.hint("shuffle_hash"), "doc_id", "left")


def remove_repeats(docs: DataFrame, group_runs: int = GROUP_RUNS) -> DataFrame:
    """What is left of every text without the bytes of strings that also start earlier.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, merged in merged_spans(batch):
                kept, at = hashlib.sha256(), 0
                for begin, end in merged:
                    kept.update(data[at:begin])
                    at = end
                kept.update(data[at:])
                rows.append((len(data), sum(e - b for b, e in merged), len(merged), kept.hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["rest"].field("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()]))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return repeated_spans(docs.select(F.col("doc_id").cast("long"), "text"), group_runs).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def trim_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated strings cut out of ``text``, and ``n_chars`` brought up to date.

    Whole characters are kept where a string ends inside one.  All other columns stay as they are; a
    document of which nothing is left keeps its row with an empty text.
    """
    def starts(data: bytes, at: int) -> int:
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1
        return at

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for data, merged in merged_spans(batch):
                kept, at = [], 0
                for begin, end in merged:
                    kept.append(data[at:starts(data, begin)])
                    at = starts(data, end)
                texts.append(b"".join([*kept, data[at:]]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch["rest"], pa.array(texts, pa.string())], ["rest", "text"])

    spans = repeated_spans(docs)
    trimmed = spans.mapInArrow(run, T.StructType([spans.schema["rest"], T.StructField("text", T.StringType())]))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return trimmed.select(*[new[c].alias(c) if c in new else F.col(f"rest.`{c}`") for c in docs.columns])
