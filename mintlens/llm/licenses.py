"""Licence notices found in texts by the Dice coefficient of word bigrams."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names under which notices mention each licence.
LICENSE_NAMES = {
    "Apache-2.0": ["the apache license version 2 0", "apache 2 0"],
    "BSD": ["the bsd license", "a bsd style license", "the 3 clause bsd license"],
    "CC-BY": ["cc by 4 0", "a creative commons attribution 4 0 international license"],
    "CC-BY-NC": ["cc by nc 4 0", "a creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-SA": ["cc by sa 4 0", "a creative commons attribution sharealike 4 0 international license"],
    "GPL-2.0": ["the gnu general public license version 2", "gpl v2"],
    "GPL-3.0": ["the gnu general public license version 3", "gpl v3"],
    "ISC": ["the isc license"],
    "LGPL-2.1": ["the gnu lesser general public license version 2 1"],
    "LGPL-3.0": ["the gnu lesser general public license version 3"],
    "MIT": ["the mit license"],
    "MPL-2.0": ["the mozilla public license version 2 0"],
}
# Phrases that introduce the name in a notice.
LEADS = ["licensed under", "released under", "distributed under", "available under", "this work is licensed under",
         "this project is licensed under", "this software is released under"]
# Names in SPDX-License-Identifier lines.
SPDX_NAMES = {
    "Apache-2.0": ["apache 2 0"], "BSD": ["bsd 2 clause", "bsd 3 clause"], "CC-BY": ["cc by 4 0"], "CC-BY-NC": ["cc by nc 4 0"],
    "CC-BY-SA": ["cc by sa 4 0"], "GPL-2.0": ["gpl 2 0", "gpl 2 0 only", "gpl 2 0 or later"],
    "GPL-3.0": ["gpl 3 0", "gpl 3 0 only", "gpl 3 0 or later"], "ISC": ["isc"],
    "LGPL-2.1": ["lgpl 2 1", "lgpl 2 1 only", "lgpl 2 1 or later"],
    "LGPL-3.0": ["lgpl 3 0", "lgpl 3 0 only", "lgpl 3 0 or later"], "MIT": ["mit"], "MPL-2.0": ["mpl 2 0"],
}
# The notice that GNU licences ask for in each source file.
GNU_NOTICE = ("this program is free software you can redistribute it and or modify it under the terms of the gnu {} as published by "
              "the free software foundation either version {} of the license or at your option any later version")
GNU_NAMES = {"GPL-2.0": ("general public license", "2"), "GPL-3.0": ("general public license", "3"),
             "LGPL-2.1": ("lesser general public license", "2 1"), "LGPL-3.0": ("lesser general public license", "3")}
# Titles and first sentences of whole licence texts, and notices of one licence only.
PASSAGES = [
    ("Apache-2.0", "apache license version 2 0 january 2004"),
    ("Apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www "
                   "apache org licenses license 2 0"),
    ("CC-BY", "creative commons attribution 4 0 international public license"),
    ("CC-BY-NC", "creative commons attribution noncommercial 4 0 international public license"),
    ("CC-BY-SA", "creative commons attribution sharealike 4 0 international public license"),
    ("GPL-2.0", "gnu general public license version 2 june 1991"),
    ("GPL-2.0", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu "
                "general public license is intended to guarantee your freedom to share and change free software"),
    ("GPL-3.0", "gnu general public license version 3 29 june 2007"),
    ("GPL-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("LGPL-2.1", "gnu lesser general public license version 2 1 february 1999"),
    ("LGPL-3.0", "gnu lesser general public license version 3 29 june 2007"),
    ("MPL-2.0", "mozilla public license version 2 0"),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
                "distributed with this file you can obtain one at https mozilla org mpl 2 0"),
]
# Opening paragraphs of licence texts.
PARAGRAPHS = {
    "MIT": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction including without limitation the "
           "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
           "persons to whom the software is furnished to do so subject to the following conditions",
    "ISC": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies",
    "BSD": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met",
}


# Words too frequent in any English text to tell a notice.
COMMON_WORDS = {"a", "all", "and", "any", "by", "for", "in", "is", "of", "or", "that", "the", "this", "to", "under", "use",
                "version", "with", "without", "work"}


def default_templates() -> list[tuple[str, str]]:
    """``(license, normalised text)`` of every known notice."""
    notices = [(name, f"{lead} {said}") for name, forms in LICENSE_NAMES.items() for said in forms for lead in LEADS]
    spdx = [(name, f"spdx license identifier {said}") for name, forms in SPDX_NAMES.items() for said in forms]
    gnu = [(name, GNU_NOTICE.format(*said)) for name, said in GNU_NAMES.items()]
    # A second licence follows the first, as in "the MIT License or the Apache License, Version 2.0".  Short
    # names say too little by themselves ("mit" is a German word), so their templates begin earlier.
    second = [(name, f"{before} {word} {said}") for name, forms in LICENSE_NAMES.items() for said in forms
              for before in ("license", "apache license version 2 0") for word in ("or", "and")]
    second += [(name, f"or {said}") for name, forms in SPDX_NAMES.items() for said in forms if len(said.split()) > 1]
    second += [(name, f"spdx license identifier {other} or {name.lower()}") for name in ("ISC", "MIT") for forms in SPDX_NAMES.values()
               for other in forms if other != name.lower()]
    return list(dict.fromkeys(notices + spdx + gnu + second + PASSAGES + list(PARAGRAPHS.items())))


def _telling_words(known: list[tuple[str, str, list[str]]], ratio: float) -> list[str]:
    """Words of which a passage has at least one if it matches any template.

    A match holds at least ``ratio`` of the template's bigrams, so it cannot
    miss all of any larger remainder.  Long words come first, frequent ones last.
    """
    chosen: set[str] = set()
    for _, _, grams in known:
        need = len(grams) - math.ceil(ratio * len(grams) - 1e-9) + 1
        words = sorted({w for g in grams for w in g.split()}, key=lambda w: (w not in chosen, w in COMMON_WORDS, -len(w), w))
        used: set[str] = set()
        for word in words:
            if sum(not used.isdisjoint(g.split()) for g in grams) >= need:
                break
            used.add(word)
        chosen |= used
    return sorted(chosen)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_dice: float = 0.8) -> DataFrame:
    """Find the passages of ``docs`` (``doc_id, text``) that state a licence.

    Texts are lower-cased and everything but letters and digits counts as white
    space.  A passage is a line, or a paragraph of several lines (up to an empty
    line).  Each template (``license, normalised text``, two words at least) is
    compared with the stretches of a passage that are as long as the template or longer, or with
    the whole passage if that is shorter; so a notice is found among other words too.
    Only words near one that a match cannot lack are compared.  Returns ``doc_id, unit`` (``line`` or
    ``paragraph``), ``position`` (from 0), ``license``, ``template`` and
    ``dice``, for the best template of each licence that a passage states.  Where the matches of two
    licences overlap, the better one counts; both do if both are exact (otherwise the first by name).
    Null and empty texts match nothing.
    """
    known = [(name, text, [f"{a} {b}" for a, b in zip(text.split(), text.split()[1:])])
             for name, text in (default_templates() if templates is None else templates)]
    ratio = min_dice / (2 - min_dice)
    # A stretch beyond this many bigrams has too many that no template holds.
    reach = math.ceil(max([len(grams) for _, _, grams in known] + [1]) / ratio)
    numbers = {gram: i for i, gram in enumerate(sorted({g for _, _, grams in known for g in grams}))}
    table = docs.sparkSession.createDataFrame(
        [(name, text, len(set(grams)), len(grams) - len(set(grams)), gram, numbers[gram]) for name, text, grams in known
         for gram in sorted(set(grams))],
        "license string, template string, m int, again int, gram string, number int")

    telling = _telling_words([(name, text, sorted(set(grams))) for name, text, grams in known if grams], ratio)
    # inline() computes each list once; a plain column would be computed again wherever it is used.
    lower = docs.selectExpr("doc_id", "inline(array(struct(lower(text) AS text)))").where(
        reduce(Column.__or__, [F.col("text").contains(w) for w in telling], F.lit(False)))
    clean = lower.select("doc_id", F.regexp_replace("text", r"[^\p{L}\p{N}\n]+", " ").alias("text")).selectExpr(
        "doc_id", "inline(array(struct(text, concat(' ', translate(text, '\n', ' '), ' ') AS flat)))").where(
        reduce(Column.__or__, [F.col("flat").contains(f" {w} ") for w in telling], F.lit(False)))
    lines = clean.select("doc_id", F.lit("line").alias("unit"), F.posexplode(F.split("text", "\n")).alias("position", "words"))
    paragraphs = clean.select("doc_id", F.lit("paragraph").alias("unit"), F.posexplode(
        F.split("text", r"\n ?\n")).alias("position", "words")).where(F.trim("words").contains("\n"))
    words = lines.union(paragraphs).selectExpr(
        "doc_id", "unit", "position", "inline(array(struct(split(trim(translate(words, '\n', ' ')), ' +') AS w)))").where(
        F.arrays_overlap("w", F.array(*map(F.lit, telling)).cast("array<string>")))
    # Blocks of words that hold a telling word, and those beside them.
    is_telling = f"x IN ({', '.join(repr(w) for w in telling) or 'NULL'})"
    blocks = words.selectExpr("doc_id", "unit", "position", "w", f"""explode(array_distinct(flatten(transform(
        filter(transform(w, (x, i) -> if({is_telling}, i div {reach}, NULL)), b -> b IS NOT NULL),
        b -> array(b - 1, b, b + 1))))) AS block""").where(f"block >= 0 AND block * {reach} < size(w) - 1")
    grams = blocks.selectExpr("doc_id", "unit", "position", "size(w) - 1 AS n", f"block * {reach} AS first",
                              f"slice(w, int(block * {reach} + 1), {reach + 1}) AS w").selectExpr(
        "doc_id", "unit", "position", "n", "first",
        "posexplode(transform(slice(w, 1, size(w) - 1), (x, i) -> concat(x, ' ', w[i + 1]))) AS (at, gram)").withColumn(
        "at", F.expr("int(first + at)"))
    near = Window.partitionBy("doc_id", "unit", "position", "license", "template").orderBy("at").rangeBetween(0, reach)
    starts = grams.join(F.broadcast(table), "gram").withColumn("hits", F.collect_list(F.struct("at", "number")).over(near)).where(
        F.size(F.array_distinct("hits.number")) >= ratio * F.col("m") - 1e-9)
    # Bigrams that the template repeats count once on both sides.
    scored = starts.withColumn("best", F.expr("""array_max(transform(hits, (hit, i) -> transform(
        array(size(array_distinct(slice(hits.number, 1, i + 1)))),
        same -> struct(2D * same / (m + greatest(same, hit.at - at + 1 - again, least(m, n))) AS dice, hit.at AS last))[0]))""")).where(
        F.col("best.dice") >= min_dice)
    passage = ["doc_id", "unit", "position"]
    matches = scored.groupBy(*passage).agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("best.dice")).alias("less"), "license", "template", F.col("at").alias("first"), "best.last"))).alias("found"))
    # Best first: a match stands unless a better one of another licence overlaps it.
    kept = matches.selectExpr(*passage, """explode(aggregate(found, slice(found, 1, 0), (kept, x) -> if(
        exists(kept, k -> k.license = x.license OR k.first <= x.last AND x.first <= k.last AND NOT (k.less = -1 AND x.less = -1)),
        kept, concat(kept, array(x))))) AS best""")
    return kept.select(*passage, "best.license", "best.template", (-F.col("best.less")).alias("dice"))
