"""Benchmark items that occur in documents, also as edited copies."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BLOCK_ITEMS = 20_000
REMEMBERED = 50_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower().replace("_", " "))


def alignment_score(item: np.ndarray, passage: np.ndarray, penalty: float = 0.5) -> float:
    """Best local alignment (Smith-Waterman) of word ids, as a share of a perfect match of the item.

    A word in common counts 1; a replaced, missing or extra word costs ``penalty``.
    """
    slide = penalty * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row - penalty, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -penalty))
        row = np.maximum.accumulate(new + slide) - slide
        best = max(best, row.max())
    return float(best / len(item))


class ItemIndex:
    """Word ids and n-gram seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], seed_words: int):
        self.vocabulary: dict[str, int] = {}
        self.n = seed_words
        self.ids = [item_id for item_id, _ in items]
        self.words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int64)
                      for _, text in items]
        rows = [np.stack([self._keys(w), np.full(max(0, len(w) - seed_words + 1), i), np.arange(max(0, len(w) - seed_words + 1))])
                for i, w in enumerate(self.words)]
        rows = np.concatenate([np.zeros((3, 0), np.int64), *rows], axis=1)
        self.keys, self.item, self.at = rows[:, np.argsort(rows[0], kind="stable")]
        self.grams = np.unique(self.keys)

    def _keys(self, ids: np.ndarray) -> np.ndarray:
        """One number for each n-gram; 0 where a word is not in any item."""
        size = max(0, len(ids) - self.n + 1)
        key, known = np.zeros(size, np.int64), np.ones(size, bool)
        for i in range(self.n):
            part = ids[i:i + size]
            key = key * 0x5851F42D4C957F2D + part
            known &= part > 0
        return np.where(known, key, 0)

    def find(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word ids of a text, and place and number of each item n-gram in it."""
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words_of(text)], np.int64)
        keys = self._keys(ids)
        places = np.flatnonzero(keys)
        if not len(places) or not len(self.grams):
            return ids, places[:0], places[:0]
        number = np.minimum(np.searchsorted(self.grams, keys[places]), len(self.grams) - 1)
        hit = self.grams[number] == keys[places]
        return ids, places[hit], number[hit]


def _passages(index: ItemIndex, text: str | None) -> Iterator[tuple[int, int, np.ndarray]]:
    """Item number, first word and word ids of each stretch that seeds point to."""
    ids, places, number = index.find(text)
    if not len(places):
        return
    low, high = (np.searchsorted(index.keys, index.grams[number], side=s) for s in ("left", "right"))
    times = high - low
    seed = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    item, start = index.item[seed], np.repeat(places, times) - index.at[seed]
    order = np.lexsort((start, item))
    item, start = item[order], start[order]
    size = np.array([len(index.words[i]) for i in item])
    new = np.append(True, (item[1:] != item[:-1]) | (np.diff(start) > size[1:] // 2))
    edges = np.append(np.flatnonzero(new), len(item))
    for a, b in zip(edges, edges[1:]):
        slack = size[a] // 4 + 2
        first = max(0, start[a] - slack)
        yield int(item[a]), int(first), ids[first:start[b - 1] + size[a] + slack]


class Matcher:
    """Aligned passages of texts; copies of a passage are aligned once."""

    def __init__(self, index: ItemIndex, min_score: float):
        self.index, self.min_score = index, min_score
        self.scores: dict[tuple[int, bytes], float] = {}
        self.present = np.zeros(len(index.vocabulary) + 1, bool)

    def _score(self, item: int, passage: np.ndarray) -> float:
        """The alignment score; 0 if the passage has too few of the item's words to reach ``min_score``."""
        words = self.index.words[item]
        self.present[passage] = True
        common = np.count_nonzero(self.present[words])
        self.present[passage] = False
        return alignment_score(words, passage) if common / len(words) >= self.min_score else 0.0

    def best(self, text: str | None) -> dict[int, tuple[float, int]]:
        """Score and first word of the best passage for each item that the text holds."""
        found: dict[int, tuple[float, int]] = {}
        for item, first, passage in _passages(self.index, text):
            key = (item, passage.tobytes())
            if key not in self.scores:
                if len(self.scores) > REMEMBERED:
                    self.scores.clear()
                self.scores[key] = self._score(item, passage)
            if self.scores[key] >= self.min_score:
                found[item] = max(found.get(item, (0.0, 0)), (self.scores[key], first))
        return found


def _indexes(benchmark: DataFrame, seed_words: int) -> Iterator[ItemIndex]:
    """Seeds of the benchmark, a block of items at a time."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield ItemIndex([tuple(r) for r in part.distinct().collect()], seed_words)


def find_contamination(docs: DataFrame, benchmark: DataFrame, seed_words: int = 4, min_score: float = 0.7) -> DataFrame:
    """Documents that hold a benchmark item whole or edited.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``.  Every word
    n-gram of an item, however frequent, leads to passages, which are then aligned
    with the item.  The score is 1 for an exact copy; 0.7 stands for one word in
    five replaced.  Returns ``doc_id, item_id, score, first_word`` (where the
    aligned stretch begins) for the best passage of each pair.  Items are taken
    in blocks of a fixed size, so a large benchmark takes more passes, not more
    memory.  Null or empty texts, and items shorter than a seed, match nothing.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def matches(index: ItemIndex) -> DataFrame:
        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(index, min_score)
            for batch in batches:
                found = [(doc_id, index.ids[item], score, first) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                         for item, (score, first) in matcher.best(text.as_py()).items()]
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64(), pa.int64()])],
                    ["doc_id", "item_id", "score", "first_word"])

        return rows.mapInArrow(align, "doc_id long, item_id long, score double, first_word long")

    return reduce(DataFrame.union, map(matches, _indexes(benchmark, seed_words)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, seed_words: int = 4, min_score: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item (see ``find_contamination``)."""
    text = docs.columns.index("text")
    kept = docs
    for index in _indexes(benchmark, seed_words):
        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(index, min_score)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.best(t.as_py()) for t in batch.column(text)], pa.bool_()))

        kept = kept.mapInArrow(clean, docs.schema)
    return kept
