"""Finding licence notices in texts.

A notice is a run of words, on one line or over several, that nearly equals a licence
template.  Words are compared in neighbouring pairs: a run that has c of a template's t
different pairs, and n other pairs, is 2c / (c + n + t) like it (the Dice coefficient),
which has to be ``min_dice`` at least.

A further template pair at either end never makes a run less like the template, and
another pair there always does.  So the best runs begin and end where unbroken stretches
of template pairs do, and only these are compared.  As n is at most t (2 / min_dice - 2),
a run has no more gaps than that.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence notices as published, by SPDX identifier; versions are words too.  Licences
# that share a text each have it.
REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:")
GNU = [("GPL", "General", "program", ("1", "2", "3")), ("LGPL", "Lesser General", "library", ("2", "2.1", "3")),
       ("LGPL", "Library General", "library", ("2",)), ("AGPL", "Affero General", "program", ("3",))]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License. See the LICENSE file in the project root for license information."),
    *[(name, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
             "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
             f"copies of the Software, and to permit persons to whom the Software is furnished to do so{end}")
      for name, end in (("MIT", ", subject to the following conditions:"), ("MIT-0", "."))],
    ("ISC", "Released under the ISC License."),
    *[(name, "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             f"hereby granted{end}")
      for name, end in (("ISC", ", provided that the above copyright notice and this permission notice appear in all copies."),
                        ("0BSD", "."))],
    *[(f"Apache-{v}", f"Licensed under the Apache License, Version {v}.") for v in ("1.0", "1.1", "2.0")],
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    *[(f"{name}-{float(v)}", f"This work is licensed under the GNU {kind} Public License, version {written}.")
      for name, kind, _, versions in GNU for v in versions for written in sorted({v, str(float(v))})],
    *[(f"{name}-{float(v)}", f"This {work} is free software: you can redistribute it and/or modify it under the terms of "
                             f"the GNU {kind} Public License as published by the Free Software Foundation, either version "
                             f"{v} of the License, or (at your option) any later version.")
      for name, kind, work, versions in GNU for v in versions],
    *[(f"BSD-{n}-Clause", f"Released under the BSD {n}-Clause License.") for n in (2, 3, 4)],
    *[(name, REDISTRIBUTION) for name in ("Apache-1.0", "Apache-1.1", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause")],
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
                "not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *[(f"EPL-{v}", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   f"License {sign}{v}") for v, sign in (("1.0", "v"), ("2.0", ""))],
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Released under the zlib License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(f"CC-{short}-{v}", text) for short, long in CREATIVE_COMMONS.items()
      for v, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
      for text in (f"Licensed under CC {short} {v}.", f"This work is licensed under a Creative Commons {long} {v} {scope} License.")],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
]

RUN = "struct<away: double, shortness: int, first: int, last: int, licence: string>"


def word_list(text: Column) -> Column:
    """Lower-case words: runs of letters and digits of any script."""
    return F.split(F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))), " ")


def word_pairs(words: Column) -> Column:
    """The set of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _runs(near: Column, min_dice: float) -> Column:
    """All runs of words that are like one template: how far ``away`` they are,
    how short, their first and last word and the licence."""
    hits = near["hits"]

    def run(first: Column, last: Column) -> Column:
        n_hits = last["nth"] - first["nth"] + 1
        others = last["at"] - first["at"] + 1 - n_hits
        away = lambda own: -2 * own / (own + others + near["size"])
        # Counting different pairs takes longest, so it is left to runs that could be near enough.
        return F.struct(F.when(away(F.least(n_hits, near["size"])) <= -min_dice,
                               away(F.size(F.array_distinct(F.slice(hits["pair"], first["nth"] + 1, n_hits))))).alias("away"),
                        (first["at"] - last["at"]).alias("shortness"), first["at"].alias("first"), (last["at"] + 1).alias("last"), near["licence"].alias("licence"))

    starts = F.filter(hits, lambda h: F.coalesce(F.get(hits, h["nth"] - 1)["at"] < h["at"] - 1, F.lit(True)))
    ends = F.filter(hits, lambda h: F.coalesce(F.get(hits, h["nth"] + 1)["at"] > h["at"] + 1, F.lit(True)))
    gaps = F.floor(near["size"] * F.lit(2 / min_dice - 2) + 1e-9).cast("int")
    # Bound once as an element, the ends are not looked for again at every start.
    runs = F.flatten(F.transform(F.array(ends), lambda ends: F.flatten(F.transform(
        starts, lambda first, k: F.transform(F.slice(ends, k + 1, gaps + 1), lambda last: run(first, last))))))
    return F.filter(runs, lambda r: r["away"] <= -min_dice)


def _apart(runs: Column) -> Column:
    """Runs in groups that share no word, in the order of the text."""
    def add(groups: Column, r: Column) -> Column:
        last = F.get(groups, F.size(groups) - 1)
        return F.when(r["first"] <= F.array_max(last["last"]), F.concat(
            F.slice(groups, 1, F.size(groups) - 1), F.array(F.concat(last, F.array(r))))
        ).otherwise(F.concat(groups, F.array(F.array(r))))

    return F.aggregate(F.array_sort(runs, lambda a, b: a["first"] - b["first"]), F.array().cast(f"array<array<{RUN}>>"), add)


def _best(runs: Column) -> Column:
    """The nearest run, of equally near ones the longest, then the nearest of those that
    share no word with it, and so on.  Licences that are equally near to the same run all stay."""
    def add(kept: Column, r: Column) -> Column:
        same = lambda k: (r["first"] == k["first"]) & (r["last"] == k["last"]) & (r["away"] == k["away"])
        return F.when(F.exists(kept, lambda k: (r["first"] <= k["last"]) & (k["first"] <= r["last"]) & ~same(k)),
                      kept).otherwise(F.concat(kept, F.array(r)))

    return F.aggregate(F.array_sort(runs), F.array().cast(f"array<{RUN}>"), add)


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_dice: float = 0.8) -> DataFrame:
    """One row for each different notice of a document and each licence it may
    stand for: ``doc_id``, ``notice`` (the text as it stands, from its first word),
    ``licence`` and ``dice``.  A notice has several licences if their templates are
    equally near, as when they share a text or the notice names no version.  NULL
    and empty texts have none, repeated rows repeat theirs, and texts of any length
    are read whole."""
    known = (docs.sparkSession.createDataFrame(templates or TEMPLATES, "licence string, template string")
             .select("licence", word_pairs(word_list(F.col("template"))).alias("wanted")).where(F.size("wanted") > 0).collect())
    all_pairs = sorted({pair for t in known for pair in t["wanted"]})
    part = min_dice / (2 - min_dice)  # of a template's pairs, which any near run has
    # One constant, as thousands of single ones take the planner many seconds.
    listed = F.from_json(F.lit(json.dumps([{**t.asDict(), "least": math.ceil(len(t["wanted"]) * part - 1e-9)} for t in known])),
                         "array<struct<licence: string, wanted: array<string>, least: int>>")

    words = docs.select("doc_id", "text", word_list(F.col("text")).alias("words"))
    hits = words.select("doc_id", "text", F.filter(F.transform("words", lambda w, k: F.struct(
        k.alias("at"), F.concat_ws(" ", w, F.get("words", k + 1)).alias("pair"))), lambda h: h["pair"].isin(all_pairs)).alias("hits"))
    near = hits.select("doc_id", "text", F.transform(
        F.filter(listed, lambda t: (F.size("hits") >= t["least"]) & (
            F.size(F.array_intersect(F.col("hits.pair"), t["wanted"])) >= t["least"])),
        lambda t: F.struct(t["licence"].alias("licence"), F.size(t["wanted"]).alias("size"), F.transform(
            F.filter("hits", lambda h: F.array_contains(t["wanted"], h["pair"])),
            lambda h, k: F.struct(h["at"].alias("at"), h["pair"].alias("pair"), k.alias("nth"))).alias("hits"))).alias("near"))
    found = near.select("doc_id", "text", F.flatten(F.transform(_apart(F.flatten(F.transform(
        "near", lambda t: _runs(t, min_dice)))), _best)).alias("found"))
    # Every word with what stands between it and the next.
    pieces = found.select("doc_id", "found", F.when(F.size("found") > 0, F.regexp_extract_all(
        "text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))).alias("pieces"))
    as_it_stands = lambda r: F.regexp_replace(F.array_join(F.slice(
        "pieces", r["first"] + 1, r["last"] - r["first"] + 1), ""), r"\s[^\p{L}\p{N}]*$", "")
    return pieces.select("doc_id", F.inline(F.array_distinct(F.transform("found", lambda r: F.struct(
        as_it_stands(r).alias("notice"), r["licence"].alias("licence"), (-r["away"]).alias("dice"))))))
