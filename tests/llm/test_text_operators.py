"""Text operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from mintlens.llm import decontaminate, language, licenses, minhash, packing, repeats, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeiourstlnmdk") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = prose(1, 3000)
    shared = prose(2, 60)
    return [None, "", "x", "two words", "éé", prose(3, 200), prose(3, 200), prose(3, 200) + " end",
            prose(4, 80) + shared + prose(5, 90), "Ünicode " + shared + " ß", long, long[:9000] + "!" + long[9000:],
            "ab" * 400, " \n\t ", "a   b\n\n  c", shared, "one <|endoftext|> two<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, t, "en" if i % 2 else None, None, len(t or "")) for i, t in enumerate(texts)]
    extra = spark.createDataFrame(rows, SCHEMA)
    return extra.selectExpr("*", "1 AS fp", "'x' AS component_id", "2 AS shard", "doc_id AS first", "text AS data")


def by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def plain_fingerprint(text: str) -> int:
    """Bit by bit, from the hashes of all shingles of three words."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in re.split(r"[ \t-\r]+", lowered) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_all_pairs(docs, texts):
    found = by_id(simhash.simhash_groups(docs))
    prints = {3 * i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_bk_tree_finds_every_near_value():
    pick = random.Random(7)
    values = [pick.getrandbits(10) for _ in range(300)]
    tree, seen = simhash.BKTree(values[0]), {values[0]}
    for value in values[1:]:
        assert set(tree.add(value, 2)) == {v for v in seen if (v ^ value).bit_count() <= 2}
        seen.add(value)


def brute_repeats(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - repeats.LENGTH + 1):
            piece = data[at:at + repeats.LENGTH]
            if piece in seen:
                gone[at:at + repeats.LENGTH] = [True] * repeats.LENGTH
            seen.add(piece)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("group_runs", [repeats.GROUP_RUNS, 1])
def test_repeated_strings_match_brute_force(docs, texts, group_runs):
    found = by_id(repeats.remove_repeats(docs, group_runs))
    assert [tuple(found[3 * i])[1:] for i in range(len(texts))] == brute_repeats(texts)


def test_trimmed_texts_keep_columns_and_characters(docs):
    trimmed = repeats.trim_repeats(docs)
    assert trimmed.schema == docs.schema
    rows = by_id(trimmed)
    assert rows[18].text == "" and rows[15].text == prose(3, 200)
    assert rows[27].text.startswith("Ünicode") and rows[27].text.endswith("ß") and rows[27].n_chars == len(rows[27].text)


def test_short_text_stays_whole_beside_a_longer_one_of_the_same_id(spark):
    rows = spark.createDataFrame([(1, prose(8, 60)), (2, prose(8, 60)), (2, "short")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in repeats.trim_repeats(rows).collect()) == [(1, prose(8, 60)), (2, ""), (2, "short")]


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack_documents(docs, VOCABULARY).collect()
    sequences: dict[int, list] = {}
    pieces: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        pieces.setdefault(row.doc_id, []).append(row)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[3 * i], key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 1024 for r in own[1:])
        for r in own:
            part = b"".join(n.to_bytes(4, "little") for n in ids[r.start:r.start + r.length])
            assert r.ids_crc32 == zlib.crc32(part)


def test_edited_likeness_estimates_jaccard(docs, texts):
    def shingles(text: str) -> set:
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    found = by_id(minhash.compare_edited(docs))
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        after, half = plain[(i + 1) % len(plain)], len(text) // 2
        edited, row = text[:len(text) - half] + after[:half], found[3 * i]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(text)
        for other, near in ((edited, row.near_edited), (after, row.near_next)):
            a, b = shingles(text), shingles(other)
            assert abs(near - len(a & b) / len(a | b)) < 0.2
    assert found[15].fingerprint == found[18].fingerprint and found[15].near_next == 1


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'same' WHEN id % 7 = 0 THEN NULL "
                                        "ELSE repeat(char(97 + id % 26), int(id % 90)) END AS text")
    shards: dict[int, list] = {}
    for row in sharding.balanced_shards(rows).collect():
        shards.setdefault(row.shard, []).append(row)
    sizes = [sum(r["size"] for r in part) for part in shards.values()]
    assert len(shards) == 16 and max(sizes) - min(sizes) < 200
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())


def test_small_groups_of_equal_texts_stay_in_one_shard(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "repeat(concat('text ', id div 8), 3) AS text").union(
        spark.range(30_000, 38_000).selectExpr("id", "'one text in very many copies'"))
    found = sharding.balanced_shards(rows).join(rows, "doc_id")
    sizes = [r[0] for r in found.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    cut = found.groupBy("text").agg(F.countDistinct("shard").alias("shards")).where("shards > 1").collect()
    assert [r.text for r in cut] == ["one text in very many copies"] and max(sizes) < 1.05 * min(sizes)


def test_license_notices_and_their_edits(spark):
    rows = [(1, "Intro.\nReleased under the MIT License.\nMore"), (2, "licensed*** UNDER!! the Apache License, Version 2.0"),
            (3, "The licence was released to the public under the tree."), (4, None), (5, ""),
            (6, "Permission to use, copy, modify, and/or distribute this software for any purpose with or without\nfee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.unit) for r in found) == [
        (1, "MIT", "line"), (1, "MIT", "paragraph"), (2, "Apache-2.0", "line"), (6, "ISC", "paragraph")]


def test_every_license_of_a_dual_notice_is_reported(spark):
    rows = ["Licensed under the MIT License or the Apache License, Version 2.0", "SPDX-License-Identifier: MIT OR Apache-2.0",
            "SPDX-License-Identifier: Apache-2.0 OR MIT", "Released under the MIT License. Released under the ISC License.",
            "Licensed under the GNU General Public License, version 2", "Released under CC BY-NC 4.0"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    both = ["Apache-2.0", "MIT"]
    assert [sorted(r.license for r in found if r.doc_id == i) for i in range(len(rows))] == [
        both, both, both, ["ISC", "MIT"], ["GPL-2.0"], ["CC-BY-NC"]]


def test_license_notices_among_other_words_and_standard_notices(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    rows = [("MIT", "Copyright 2020 Foo. Released under the MIT License. See the file LICENSE for details."),
            ("MIT", f"{prose(60, 500)} released under the MIT License {prose(61, 700)}"), ("GPL-2.0", gnu.format("", 2)),
            ("GPL-3.0", prose(62, 30) + " " + gnu.format("", 3) + " " + prose(63, 30)), ("LGPL-2.1", gnu.format("Lesser ", 2.1)),
            ("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0-or-later"), ("MIT", "# SPDX-License-Identifier: MIT"),
            ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
            ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007"),
            (None, "This work is licensed under the terms that we agreed on in the public house.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(rows) if name}


def test_benchmark_items_found_whole_and_edited(spark):
    item = prose(20, 40)
    words = item.split()
    edited = " ".join("changed" if i % 10 == 5 else w for i, w in enumerate(words))
    rows = [(1, prose(21, 100) + " " + item + " " + prose(22, 50)), (2, prose(23, 100) + " " + edited.upper() + "!"),
            (3, prose(24, 300)), (4, " ".join(words[:15])), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_contamination(docs, items).collect()}
    assert found.keys() == {(1, 7), (2, 7)} and found[1, 7] == 1 and 0.7 < found[2, 7] < 1
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [3, 4, 5]


def test_many_equal_edited_copies_of_a_benchmark_item_are_all_found(spark):
    item = prose(25, 40)
    edited = " ".join("changed" if i in (4, 9, 14, 19, 24, 29) else w for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(i, f"{prose(40 + i, 30)} {edited} {prose(80 + i, 30)}") for i in range(25)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontaminate.find_contamination(docs, items).collect()
    assert sorted(r.doc_id for r in found) == list(range(25)) and {r.score for r in found} == {0.775}
    assert decontaminate.drop_contaminated(docs, items).count() == 0


def test_language_and_toxicity_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    model = language.train_language_model(docs.where(~held))
    found = language.identify_language(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    assert model.nearest(None) == (language.UNDETERMINED, 0.0) and model.nearest("12 34")[0] == language.UNDETERMINED
    labelled = spark.createDataFrame(
        [(i, prose(i, 60) + (" you idiot" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)],  # made up
        "doc_id long, text string, toxic int")
    scorer = toxicity.train_toxicity_model(labelled.where("doc_id < 300"))
    scored = toxicity.score_toxicity(labelled.where("doc_id >= 300"), scorer).join(labelled, "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.95 * len(scored)


def test_long_texts_in_an_unlearned_language_are_rejected_and_short_clean_ones_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id < 4000 and text is not null")
    model = language.train_language_model(docs.where("lang <> 'es' and doc_id % 4 > 0"))
    held = docs.where("doc_id % 4 = 0")
    foreign = held.where("lang = 'es' and n_chars > 500")
    assert foreign.count() > 50 and language.keep_identified(foreign, model).count() <= 0.02 * foreign.count()
    known = held.where("lang <> 'es' and text rlike '^[^0-9]{12}'")
    for size in (12, 100, 1 << 30):
        cut = known.withColumn("text", F.substring("text", 1, size))
        assert language.keep_identified(cut, model).count() >= 0.98 * known.count()


def test_pipeline_stages_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("doc_id < 300")
    docs = docs.union(docs.where("doc_id < 3")).withColumn("component_id", F.lit("clash"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.schema == docs.schema and 0 < kept.count() <= docs.count()
        docs = kept.checkpoint()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_copies_and_repeated_rows_give_one_row(spark, odd_dir):
    texts = {1: prose(95, 80), 2: prose(95, 80), 3: prose(96, 80), 4: None, 5: ""}
    rows = [*texts.items(), (1, texts[1]), (3, texts[3]), (3, texts[3]), (None, prose(97, 80))]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, odd_dir)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, texts[1]), (3, texts[3]), (4, None), (None, prose(97, 80))], key=str)
