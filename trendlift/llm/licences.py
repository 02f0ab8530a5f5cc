"""Licence scans in SQL expressions: notices by TF-IDF cosine, then inheritance down the directory tree.

Every line of every file is compared with the notices of known licences as a
sparse vector of word weights, and so are the words around each telling word
("license", "permission"), wherever the lines break: these are also compared with
standard headers and with passages of the licence texts. An SPDX tag is taken at
its word. A file without a notice of its own takes the
licence of the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trendlift.llm.tasks import free_columns, quoted
from trendlift.sources.storage import stage

# Notices that projects put into file headers and licence files, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", "BSD 3-Clause License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under the Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "Proprietary": ["All rights reserved"],
}
_GPL = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
_BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
# Standard headers, and passages by which licence texts are known, by SPDX identifier.
PASSAGES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License", "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. License shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "GPL-2.0": [_GPL.format("General Public License", "2"), "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": [_GPL.format("General Public License", "3")],
    "LGPL-2.1": [_GPL.format("Lesser General Public License", "2.1"), "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": [_GPL.format("Lesser General Public License", "3"), "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": [_GPL.format("Affero General Public License", "3"), "GNU Affero General Public License Version 3, 19 November 2007"],
    "BSD-2-Clause": [_BINARY + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS", "BSD 2-Clause License"],
    "BSD-3-Clause": [_BINARY + "Neither the name of the copyright holder nor the names of its contributors may be used", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
}
# Many licence texts hold this notice too, so any other licence in a file goes first.
RESERVED = "Proprietary"
# Words around which notices are looked for.
TELLING = ["license", "licence", "licensed", "licenses", "rights", "permission", "redistribute", "redistributions", "contributors", "conditions"]
_SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"
LICENCE_FILES = r"(?i)^(licen[sc]e|copying|notice)(\.[a-z]+)?$"
MIN_COSINE = 0.8
_GAPS = r"[^a-z0-9.]+|\.(?![0-9])"


def _rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small table of literals."""
    structs = [F.struct(*[F.lit(x).alias(name) for x, name in zip(row, names, strict=True)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _GAPS), lambda w: w != "")


def _has_word(text: Column, word: str) -> Column:
    """Whether ``word`` is among the words of a lower-case text, without splitting it."""
    before = "[a-z0-9.]" if word[0].isdigit() else "[a-z0-9]"
    # Looking for the word first and at what surrounds it afterwards is fastest.
    literal = re.escape(word)
    return text.contains(word) & text.rlike(rf"{literal}(?<!{before}{literal})(?![a-z0-9]|\.[0-9])")


def _indispensable(vectors: list[Row], min_cosine: float) -> list[str]:
    """Words of which every line has one that reaches ``min_cosine`` with a notice.

    ``vectors`` has rows (notice, word, notice_weight) of unit length for each notice. The
    cosine is at most the length of the notice's part that the line shares, so a line cannot
    lack all of the heaviest words once their squares make up more than 1 - min_cosine**2.
    """
    found = set()
    missing: dict[str, float] = {}
    for row in sorted(vectors, key=lambda row: (-row.notice_weight, row.word)):
        if missing.get(row.notice, 0.0) <= 1 - min_cosine**2 + 1e-9:
            missing[row.notice] = missing.get(row.notice, 0.0) + row.notice_weight**2
            found.add(row.word)
    return sorted(found)


def notices_in(files: DataFrame, text: Column, notices: dict[str, list[str]], min_cosine: float) -> DataFrame:
    """Rows (file, licence, cosine) for the best-matching line of each file; files without a match get no row.

    ``files`` has a unique column ``file``. A word's weight is its inverse
    document frequency over all files; words that no notice has weigh as much as
    a word of one file only.
    """
    spark = files.sparkSession
    known = _rows(spark, [(name, f"{name} {i}", notice) for name, texts in notices.items() for i, notice in enumerate(texts)], ["licence", "notice", "text"])
    counted = known.select("licence", "notice", F.explode(_words(F.col("text"))).alias("word")).groupBy("licence", "notice", "word").agg(F.count("*").alias("tf"))
    vocabulary = [row.word for row in counted.select("word").distinct().collect()]  # as many words as the notices have

    # Splitting every text into words would take far longer than looking for the few that matter.
    counts = files.select(F.lower(text).alias("text")).agg(F.count("*"), *[F.count_if(_has_word(F.col("text"), w)) for w in vocabulary]).first()
    total, df = counts[0], dict(zip(vocabulary, counts[1:], strict=True))
    idf = _rows(spark, list(df.items()), ["word", "df"]).withColumn("idf", F.log((F.lit(total) + 1) / (F.col("df") + 1)) + 1)
    weights = {row.word: row.idf for row in idf.collect()}
    rarest = F.log((F.lit(total) + 1) / 2) + 1
    vectors = counted.join(idf, "word").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = vectors.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("notice_norm"))
    vectors = vectors.join(norms, "notice").select("licence", "notice", "word", F.col("idf"), (F.col("weight") / F.col("notice_norm")).alias("notice_weight"))

    # Few lines have a word that their notice cannot do without; only these are split into words.
    heavy = _indispensable(vectors.select("notice", "word", "notice_weight").collect(), min_cosine)
    lines = files.select("file", F.posexplode(F.split(F.lower(text), "\n")).alias("line", "text"))
    lines = lines.where(reduce(or_, [_has_word(F.col("text"), w) for w in heavy], F.lit(False)))
    # Written once: a filter on words would otherwise split the line anew for each mention of them.
    lines = stage(lines.select("file", "line", _words(F.col("text")).alias("words")), "lines")
    # A line whose known words carry too little of its length cannot reach the cosine.
    lines = lines.withColumn("found", F.filter("words", lambda w: w.isin(vocabulary)))
    unknown = F.size("words") - F.size("found")
    most = max(weights.values(), default=1.0)
    # The norm of the known part is at most the number of known words times the largest weight.
    possible = (F.size("found") > 0) & (F.size("found") * most * F.sqrt(F.lit(1 - min_cosine**2)) >= min_cosine * F.sqrt(unknown) * rarest)
    likely = lines.where(possible).select("file", "line", unknown.alias("unknown"), F.explode("found").alias("word")).groupBy("file", "line", "unknown", "word").agg(F.count("*").alias("tf"))
    scored = likely.join(F.broadcast(vectors), "word").groupBy("file", "line", "unknown", "licence", "notice").agg(F.sum(F.col("tf") * F.col("idf") * F.col("notice_weight")).alias("dot"))
    own = likely.join(F.broadcast(idf), "word").groupBy("file", "line").agg(F.sum(F.pow(F.col("tf") * F.col("idf"), F.lit(2))).alias("squares"))
    cosine = F.col("dot") / F.sqrt(F.col("squares") + F.col("unknown") * rarest * rarest)
    matched = scored.join(own, ["file", "line"]).withColumn("cosine", cosine).where(F.col("cosine") >= min_cosine)
    return _best(matched)


def _known(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """One row per notice: licence, notice (a name for it) and its words."""
    rows = _rows(spark, [(name, f"{name} {i}", notice) for name, texts in notices.items() for i, notice in enumerate(texts)], ["licence", "notice", "text"])
    return rows.select("licence", "notice", _words(F.col("text")).alias("known"))


def passages_in(files: DataFrame, text: Column, notices: dict[str, list[str]], min_cosine: float) -> DataFrame:
    """Rows (file, licence, cosine) for the best-matching run of words of each file, across line breaks.

    A run is as long as the notice it is compared with, and lies so that a telling
    word of both is in the same place. At least half of the notice's words must be in it.
    Words weigh as in ``notices_in``, by the files that have a telling word.
    """
    known = stage(_known(files.sparkSession, notices), "passages")
    telling = files.where(text.rlike("(?i)" + "|".join(TELLING))).select("file", _words(text).alias("words"))
    telling = stage(telling, "telling")
    total = telling.count()
    vocabulary = known.select(F.explode("known").alias("word")).distinct()
    df = telling.select(F.explode(F.array_distinct("words")).alias("word")).join(F.broadcast(vocabulary), "word").groupBy("word").agg(F.count("*").alias("df"))
    idf = stage(vocabulary.join(df, "word", "left").select("word", (F.log((F.lit(total) + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1).alias("idf")), "weights")
    vectors = known.select("notice", F.explode("known").alias("word")).groupBy("notice", "word").agg(F.count("*").alias("tf")).join(idf, "word")
    norms = vectors.groupBy("notice").agg(F.sqrt(F.sum(F.pow(F.col("tf") * F.col("idf"), F.lit(2)))).alias("norm"))
    vectors = vectors.join(norms, "notice").select("notice", "word", (F.col("tf") * F.col("idf") / F.col("norm")).alias("notice_weight"))

    reach = known.agg(F.max(F.size("known"))).first()[0] or 1
    # The words around each telling word travel alone, not the whole text once per telling word.
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(TELLING), i)), lambda i: i.isNotNull())
    near = telling.withColumn("places", places).select("file", F.explode(F.transform("places", lambda i: F.struct(i.alias("at"), F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("words")))).alias("near"))
    near = near.select("file", "near.at", "near.words", F.least("near.at", F.lit(reach)).alias("centre")).withColumn("word", F.col("words")[F.col("centre")])
    anchors = known.select("licence", "notice", "known", F.posexplode("known").alias("offset", "word")).where(F.col("word").isin(TELLING))
    runs = near.join(F.broadcast(anchors), "word")
    runs = runs.withColumn("run", F.slice("words", F.greatest(F.col("centre") - F.col("offset"), F.lit(0)) + 1, F.size("known")))
    runs = runs.where(2 * F.size(F.array_intersect("run", "known")) >= F.size(F.array_distinct("known")))
    runs = runs.select("file", "licence", "notice", (F.col("at") - F.col("offset")).alias("start"), "run").distinct()

    found = runs.select("file", "licence", "notice", "start", F.explode("run").alias("word")).groupBy("file", "licence", "notice", "start", "word").agg(F.count("*").alias("tf"))
    weight = F.col("tf") * F.coalesce("idf", F.log((F.lit(total) + 1) / 2) + 1)
    found = found.join(F.broadcast(idf), "word", "left").join(F.broadcast(vectors), ["notice", "word"], "left").withColumn("weight", weight)
    cosine = F.sum(F.col("weight") * F.coalesce("notice_weight", F.lit(0.0))) / F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    matched = found.groupBy("file", "licence", "notice", "start").agg(cosine.alias("cosine")).where(F.col("cosine") >= min_cosine)
    return _best(matched)


def _best(matched: DataFrame) -> DataFrame:
    """The closest licence of each file; a mere reservation of rights comes after all others."""
    rank = F.struct((F.col("licence") != RESERVED).alias("named"), F.round("cosine", 9).alias("cosine"), "licence")
    return matched.groupBy("file").agg(F.max(rank).alias("best")).select("file", "best.licence", "best.cosine")


def _own_licences(files: DataFrame, notices: dict[str, list[str]] | None, min_cosine: float) -> DataFrame:
    """Rows (file, licence, cosine) from SPDX tags, single lines and runs of words."""
    text, lines = F.col("text"), notices or NOTICES
    passages = lines if notices else {name: [*NOTICES.get(name, []), *PASSAGES.get(name, [])] for name in {**NOTICES, **PASSAGES}}
    tag = F.regexp_replace(F.regexp_extract(text, _SPDX, 1), r"-(only|or-later)\b", "")
    tagged = files.where(text.contains("SPDX-License-Identifier:")).select("file", tag.alias("licence"), F.lit(2.0).alias("cosine")).where("licence != ''")
    found = tagged.unionByName(notices_in(files, text, lines, min_cosine)).unionByName(passages_in(files, text, passages, min_cosine))
    # A tag goes before any likeness.
    return _best(found).withColumn("cosine", F.least("cosine", F.lit(1.0)))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, key: str, path: str, text: str, notices: dict[str, list[str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``files`` without the text, plus licence, cosine and inherited_from.

    ``key`` identifies a file. A file's own notice wins (an SPDX tag, else the
    closest one; of equal ones, the last in the alphabet; "all rights reserved"
    only if there is no other). Otherwise it inherits from the nearest
    directory, its own first, that holds a licence file with a notice, and
    ``inherited_from`` names that directory (the root is the empty string).

    Null and empty texts have no notice but inherit; files with a null path
    neither inherit nor pass on. Repeated keys share the best notice among them.
    Input columns named like an output column are replaced.
    """
    kept = [c for c in free_columns(files, ("licence", "cosine", "inherited_from")) if c != text]
    rows = files.select(F.col(quoted(key)).alias("file"), F.col(quoted(path)).alias("path"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    own = stage(_own_licences(rows.select("file", "text"), notices, min_cosine), "notices")

    # Directories inherit first: there are fewer of them than files, and none is listed twice.
    is_licence = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILES)
    given = rows.select("file", "path").where(is_licence).join(own, "file").groupBy(_folder(F.col("path")).alias("ancestor")).agg(F.max(F.struct("cosine", "licence"))["licence"].alias("inherited"))
    folders = rows.where(F.col("path").isNotNull()).select(_folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))
    nearest = folders.select("folder", F.explode(F.array_distinct(ancestors)).alias("ancestor")).join(given, "ancestor")
    nearest = nearest.groupBy("folder").agg(F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "inherited")).alias("near")).select("folder", "near.ancestor", "near.inherited")
    nearest = stage(nearest, "folders")

    out = files.select(*[F.col(quoted(c)).alias(f"carried {i}") for i, c in enumerate(kept)], F.col(quoted(key)).alias("file"), _folder(F.col(quoted(path))).alias("folder"))
    out = out.join(own, "file", "left").join(nearest, "folder", "left")
    return out.select(
        *[F.col(f"carried {i}").alias(c) for i, c in enumerate(kept)],
        F.coalesce("licence", "inherited").alias("licence"),
        "cosine",
        F.when(F.col("licence").isNull(), F.col("ancestor")).alias("inherited_from"),
    )
