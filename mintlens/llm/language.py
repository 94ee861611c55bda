"""Language identification by nearest centroid over character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1 << 12
BANDS = DIMENSIONS.bit_length()
UNDETERMINED = "und"
CHARS_AT_ONCE = 1 << 20
# Fewest texts that settle a cutoff.
LEAST_TEXTS = 50
# Letters below U+00C0 beside a-z: the ordinal signs and micro.
LOW_LETTERS = np.array([0xAA, 0xB5, 0xBA], np.uint64)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the letter bigrams and trigrams of a whole text; None without a letter.

    Case is folded and every run of other characters counts as one space, so
    markup, digits and punctuation give no features of their own.
    """
    if not text or not any(map(str.isalpha, text)):
        return None
    counts = np.zeros(DIMENSIONS)
    for at in range(0, len(text), CHARS_AT_ONCE):
        part = text[at:at + CHARS_AT_ONCE].lower()
        code = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        letter = (code >= 0xC0) | ((code >= 97) & (code <= 122)) | np.isin(code, LOW_LETTERS)
        keep = letter.copy()
        keep[0] = True
        keep[1:] |= letter[:-1]
        code = np.where(letter, code, 32)[keep]
        two = code[:-1] * np.uint64(0x9E3779B1) + code[1:]
        three = two[:-1] * np.uint64(0x85EBCA6B) + code[2:]
        for grams in (two, three):
            mixed = grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)
            counts += np.bincount(mixed.astype(np.int64), minlength=DIMENSIONS)
    return counts if counts.any() else None


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _band(counts: np.ndarray) -> int:
    """How much a text tells: its number of different n-grams as a power of two.

    One word repeated many times tells no more than the word.
    """
    return int(np.count_nonzero(counts)).bit_length() - 1


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids (several per language) over weighted n-gram counts.

    ``cutoffs`` holds, for each centroid, the least cosine of a text of each band.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    cutoffs: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The language of the nearest centroid, its cosine (0 to 1), and whether that is too low."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        cosine = self.centroids @ _unit(np.sqrt(counts) * self.weights)
        best = int(np.argmax(cosine))
        score = float(np.clip(cosine[best], 0, 1))
        return self.languages[best], score, bool(score < self.cutoffs[best, _band(counts)])

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language of the nearest centroid and its cosine, 0 to 1."""
        return self.identify(text)[:2]


def _cutoffs(texts: Iterable[str], weights: np.ndarray, centroids: np.ndarray, quantile: float) -> np.ndarray:
    """The given quantile, for each band, of the cosines of texts and of their beginnings.

    Beginnings of 4, 8, 16... characters stand for short texts.  A band with
    few texts takes the cutoff of the one below, which is lower.
    """
    cosines: list[list[float]] = [[] for _ in range(BANDS)]
    for text in texts:
        for size in [*(4 << i for i in range(max(0, (len(text) - 1).bit_length() - 2))), len(text)]:
            if (counts := ngram_counts(text[:size])) is not None:
                cosines[_band(counts)].append((centroids @ _unit(np.sqrt(counts) * weights)).max())
    found = [0.0]
    for band in cosines:
        found.append(float(np.quantile(band, quantile)) if len(band) >= LEAST_TEXTS else found[-1])
    return np.array(found[1:])


def _clusters(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from the rows least like the centroids chosen so far."""
    chosen = [_unit(rows.mean(axis=0))]
    for _ in range(min(k, len(rows)) - 1):
        chosen.append(rows[np.argmin((rows @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        used = np.unique(nearest)
        centroids = _unit(np.array([rows[nearest == c].mean(axis=0) for c in used]))
    return centroids


def train_language_model(labelled: DataFrame, clusters: int = 4, rows_per_language: int = 1500,
                         reject_quantile: float = 0.01, reject_margin: float = 0.9) -> LanguageModel:
    """Fit centroids on labelled texts (columns ``doc_id, text, lang``).

    Inverse document frequencies count every labelled text.  The clusters of a
    language are fitted on about ``rows_per_language`` of its texts, chosen by a
    hash of the doc_id.  A text is rejected if its cosine to the nearest
    centroid is under ``reject_margin`` times the given quantile of the cosines of that
    language's fitted texts that have about as many different n-grams; so a short
    text may be further off than a long one.  Rows with a null language or a text without
    letters teach nothing; without any usable row every text is undetermined.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros((0, BANDS)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                if (counts := ngram_counts(text.as_py())) is not None:
                    seen += counts > 0
                    total += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(total, seen))], ["feature", "n"])

    counted = rows.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(
        F.sum("n").alias("n")).toPandas().set_index("feature")["n"]
    total, seen = counted[-1], counted.drop(-1).sort_index().to_numpy()
    weights = np.log((1 + total) / (1 + seen)) + 1

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows_per_language / n)])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        counts = [c.astype(np.float32) for c in map(ngram_counts, group["text"]) if c is not None]
        if not counts:
            return pd.DataFrame({"lang": [], "centroid": [], "cutoffs": []})
        unit = np.array(counts)
        counts.clear()
        np.sqrt(unit, out=unit)
        unit *= weights.astype(np.float32)
        unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)
        centroids = _clusters(unit, clusters)
        cutoffs = reject_margin * _cutoffs(group["text"], weights, centroids, reject_quantile)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centroids), "cutoffs": [cutoffs] * len(centroids)})

    fitted = sample.groupBy("lang").applyInPandas(
        fit, "lang string, centroid array<double>, cutoffs array<double>").toPandas().sort_values("lang", kind="stable")
    if fitted.empty:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), weights, np.zeros((0, BANDS)))
    return LanguageModel(list(fitted["lang"]), np.stack(fitted["centroid"].to_list()), weights,
                         np.stack(fitted["cutoffs"].to_list()))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id, lang_pred, score, rejected``.  The score is the cosine to
    the nearest centroid.  A null text or one without letters is ``und`` with
    score 0 and is rejected, as is a text too far from every centroid for its length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.identify(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[2] for f in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text the model does not reject."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not model.identify(t.as_py())[2] for t in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
