"""Toxicity scores from a linear model over character n-grams weighted by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 20
NGRAMS = (5, 6)
CHARS_AT_ONCE = 1 << 20


def ngram_features(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """Sorted distinct hashes of the character n-grams of a whole text, or of those ``wanted``.

    Case is folded and each run of non-letters counts as one space, so n-grams
    see where words begin and end.
    """
    found = []
    for at in range(0, len(text or ""), CHARS_AT_ONCE):
        part = text[max(0, at - max(NGRAMS)):at + CHARS_AT_ONCE].lower()
        code = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        letter = (code >= 0xC0) | ((code >= 97) & (code <= 122))
        keep = letter.copy()
        keep[0] = True
        keep[1:] |= letter[:-1]
        code = np.where(letter, code, 32)[keep]
        grams = code
        for n in range(2, max(NGRAMS) + 1):
            grams = grams[:-1] * np.uint64(0x100000001B3) + code[n - 1:]
            if n in NGRAMS:
                found.append((grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32))
    if not found:
        return np.zeros(0, np.int32)
    if wanted is not None:
        return np.unique(np.concatenate([grams[wanted[grams]] for grams in found]))
    present = np.zeros(FEATURES, bool)
    for grams in found:
        present[grams] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` already hold the naive Bayes ratio of each feature; ``used`` marks those not zero."""

    weights: np.ndarray
    used: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        margin = self.bias + self.weights[ngram_features(text, self.used)].sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _fit(indices: np.ndarray, starts: np.ndarray, labels: np.ndarray, ratios: np.ndarray,
         penalty: float, rounds: int) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features by accelerated gradient descent."""
    values, sizes = ratios[indices], np.diff(starts)
    row = np.repeat(np.arange(len(labels)), sizes)
    # Clean texts weigh three times as much in all: a false alarm costs a document.
    balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 1.5 / max((1 - labels).sum(), 1))
    direction, curvature = np.abs(ratios), 1.0
    for _ in range(20):  # largest curvature of the loss, by power iteration
        direction = direction / max(np.linalg.norm(direction), 1e-12)
        along = balance / 4 * np.bincount(row, values * direction[indices], minlength=len(labels))
        direction = np.bincount(indices, values * along[row], minlength=len(ratios))
        curvature = np.linalg.norm(direction)
    step = 1 / (1.1 * curvature + penalty + 0.5)
    weights = ahead = np.zeros(len(ratios))
    bias = ahead_bias = 0.0
    for t in range(rounds):
        margin = ahead_bias + np.bincount(row, values * ahead[indices], minlength=len(labels))
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels)
        gradient = np.bincount(indices, values * error[row], minlength=len(ratios)) + penalty * ahead
        new, new_bias = ahead - step * gradient, ahead_bias - step * error.sum()
        ahead = new + t / (t + 3) * (new - weights)
        ahead_bias = new_bias + t / (t + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def _sample(rows: DataFrame, size: int, totals: dict[int, int]) -> DataFrame:
    """About ``size`` rows, half of each class where there are enough, chosen by a hash of the doc_id."""
    share = F.when(F.col("toxic") == 1, size / 2 / totals[1]).otherwise(size / 2 / totals[0])
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def train_toxicity_model(labelled: DataFrame, ratio_rows: int = 100_000, linear_rows: int = 20_000,
                         least_deviations: float = 3.0, least_ratio: float = 1.0, penalty: float = 1e-5,
                         rounds: int = 200) -> ToxicityModel:
    """Fit on labelled texts (columns ``doc_id, text, toxic``).

    Naive Bayes log-count ratios come from about ``ratio_rows`` labelled texts
    and the linear weights over them from about ``linear_rows``.  Features whose ratio is under
    ``least_ratio`` or within ``least_deviations`` standard errors of zero are left out.  Null labels are
    ignored; if a class is missing, every text scores as the other one.
    """
    rows = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    totals = {0: 0, 1: 0} | {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not totals[0] or not totals[1]:
        return ToxicityModel(np.zeros(FEATURES), np.zeros(FEATURES, bool), 5.0 if totals[1] else -5.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic, ngram_features(text.as_py())] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(seen[c, used]) for c in (0, 1))], ["feature", "clean", "toxic"])

    sample = _sample(rows, ratio_rows, totals)
    sizes = {0: 0, 1: 0} | {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    counted = sample.select("text", "toxic").mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature").agg(
        (F.sum("clean") + 1).alias("clean"), (F.sum("toxic") + 1).alias("toxic"))
    ratio = F.log(F.col("toxic") / (sizes[1] + 2)) - F.log(F.col("clean") / (sizes[0] + 2))
    told = counted.select("feature", ratio.alias("ratio"), F.sqrt(1 / F.col("toxic") + 1 / F.col("clean")).alias("error")).where(
        F.abs("ratio") > F.greatest(F.lit(least_ratio), least_deviations * F.col("error"))).select("feature", "ratio").toPandas()
    ratios = np.zeros(FEATURES)
    ratios[told["feature"]] = told["ratio"]
    used = ratios != 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_features(text.as_py(), used).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["features", "toxic"])

    fitted = _sample(rows, linear_rows, totals).select("text", "toxic").mapInArrow(
        encode, "features binary, toxic int").toPandas()
    found = [np.frombuffer(f, np.int32) for f in fitted["features"]]
    starts = np.cumsum([0, *map(len, found)])
    weights, bias = _fit(np.concatenate([*found, np.zeros(0, np.int32)]), starts, fitted["toxic"].to_numpy(),
                         ratios, penalty, rounds)
    return ToxicityModel(weights * ratios, used, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id, score`` (0 to 1, higher is likelier toxic).

    Null and empty texts have no features and get the model's base score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
