"""Exact copies, vector codes and collocations against plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintlens.llm import exact_dedup, phrases, vector_codes


@pytest.mark.parametrize("slots", [None, 3])
def test_copy_groups_match_a_dictionary(spark, slots):
    pick = random.Random(3)
    texts = [pick.choice(["Hot copy"] * 5 + ["hot COPY", "", None, "É", "é", "x" * 50_000, str(pick.random()), f"pair {pick.randrange(40)}"])
             for _ in range(600)]
    rows = [(3 * i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, row string").repartition(5)
    folded = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t, *_ in rows}
    groups = defaultdict(list)
    for i, text in folded.items():
        groups[text].append(i)
    found = exact_dedup.copy_groups(docs, slots).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        (i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in folded.items())


def test_copies_with_repeated_or_missing_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(7, "a"), (7, "A"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.copy_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == {
        (7, 7, 3, True): 1, (7, 7, 3, False): 1, (None, 7, 3, False): 1, (None, None, 1, True): 1}


def test_frequent_digests_are_all_found_and_few(spark):
    digests = spark.range(4000).select(F.unhex(F.sha2(F.when(F.col("id") % 4 == 0, F.lit("hot")).otherwise(
        F.col("id").cast("string")), 256)).alias("digest")).repartition(7)
    found = [bytes(r.digest) for r in exact_dedup.frequent_digests(digests, 20).collect()]
    assert hashlib.sha256(b"hot").digest() in found and len(found) <= 20


def test_products_of_large_integers_are_exact():
    pick = np.random.default_rng(5)
    for top in (3, 1 << 11, 1 << 27):
        a, b = (pick.integers(-top, top + 1, (n, 16)) for n in (40, 9))
        assert (vector_codes.exact_products(a, b) == a @ b.T).all()


def brute_codes(rows: list, entries: int) -> tuple[dict, str]:
    kept = sorted((i, [int(np.floor(float(x) * 1024)) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    books = [[v[p * width:(p + 1) * width] for _, v, _ in kept[:entries]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            chosen = defaultdict(list)
            for _, v, _ in kept:
                part = v[p * width:(p + 1) * width]
                chosen[nearest(part, book)[1]].append(part)
            books[p] = [[sum(c) // len(chosen[k]) for c in zip(*chosen[k])] if k in chosen else entry for k, entry in enumerate(book)]
    out, by_label = {}, Counter()
    for i, v, label in kept:
        near = [nearest(v[p * width:(p + 1) * width], books[p]) for p in range(4)]
        out[i] = ("".join(f"{k:02x}" for _, k in near), sum(e for e, _ in near), label)
        by_label[label] += out[i][1]
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: (code, error, by_label[label]) for i, (code, error, label) in out.items()}, hashlib.sha256(numbers.encode()).hexdigest()


def test_vector_codes_match_plain_k_means(spark):
    pick = random.Random(9)
    rows = [(5 * i, [pick.choice([0.0, -0.25, pick.uniform(-1, 1)]) for _ in range(8)], pick.choice([None, 1, 2])) for i in range(300)]
    rows += [(1, None, 1), (2, [float("nan")] + [0.0] * 7, 1), (3, [None] + [0.0] * 7, 1), (4, [float("inf")] + [0.0] * 7, None), (6, [], 2), (7, [1.0] * 4, 2)]
    rows += [(2000 + i, rows[3][1], 2) for i in range(20)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    rows = [(i, None if v is None or len(v) != 8 else [x if x is None else np.float32(x) for x in v], label) for i, v, label in rows]
    expected, digest = brute_codes(rows, 12)
    found = vector_codes.compress_vectors(vectors.repartition(4), entries=12).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == expected and len(found) == len(expected)
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_packed_phrases_unpack_to_the_same_words():
    pick = np.random.default_rng(2)
    for size in (1, 2, 3, 4, 5):
        for width in (12, 17, 25, 32):
            ids = pick.integers(1, 1 << width, 500).astype(np.uint32)
            packing, at = phrases.Packing(size, width), np.arange(500 - size)
            assert (packing.unpack(packing.pack(ids, at)) == np.stack([ids[at + i] for i in range(size)], 1)).all()


def brute_collocations(rows: list, min_count: int, top: int) -> dict:
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        kept = []
        for p, a in candidates.items():
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if inside[p] < a:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, l, r, n[lang], -score)
    return out


@pytest.mark.parametrize("stretch", [1 << 23, 2000])
def test_collocations_match_plain_counting(spark, stretch, monkeypatch):
    pick = random.Random(4)
    common = ["New York", "the end of the day", "a a a a", "Zürich see", "ß x\x00y"]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["", " ", ", ", "\n", "\t"]).join(
        pick.choice([*common, "the", "of", "a", "b", "word. ", "UPPER", f"rare{pick.randrange(999)}"]) + " " for _ in range(60))) for _ in range(80)]
    rows += [("en", None), ("fr", ""), ("en", "the end of the day " * 3000), ("es", "...")]
    monkeypatch.setattr(phrases, "BUCKET_ROWS", stretch)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, n int, word string").repartition(3)
    found = phrases.find_collocations(docs, min_count=10, top=60).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == brute_collocations(rows, 10, 60)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert exact_dedup.copy_groups(docs).count() == phrases.find_collocations(docs).count() == 0
    assert vector_codes.compress_vectors(vectors).count() == 0
    nothing = spark.createDataFrame([(1, None, 1), (2, [float("nan")], 2)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress_vectors(nothing, parts=1).count() == 0
