"""Licences of files: TF-IDF cosine to known notices, then inheritance from the nearest directory above."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrolcast.llm.texts import pinned

#: Notices by SPDX identifier: short forms, titles and openings of the standard texts.
NOTICES = (
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
MIN_COSINE = 0.7
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def known_notices(spark: SparkSession) -> DataFrame:
    """The notices above as a table with columns ``licence`` and ``notice``."""
    rows = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("notice")) for name, text in NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _terms(text: Column) -> Column:
    """Distinct words of the text: a word counts once, however often it stands there."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda term: term != ""))


def _rarity(n_notices: int, held_by: Column) -> Column:
    """Inverse document frequency among the notices; a word that none of them holds weighs the most."""
    return F.log((n_notices + 1) / (held_by + 1)) + 0.01


def notice_index(notices: DataFrame) -> DataFrame:
    """Terms of the notices: licence, notice, term, idf and unit (its part of the notice's unit vector)."""
    terms = notices.distinct().select("licence", "notice", F.explode(_terms(F.col("notice"))).alias("term"))
    terms = terms.withColumn("idf", _rarity(notices.distinct().count(), F.count("*").over(Window.partitionBy("term"))))
    length = F.sqrt(F.sum(F.col("idf") * F.col("idf")).over(Window.partitionBy("licence", "notice")))
    return terms.withColumn("unit", F.col("idf") / length)


def _telling_terms(files: DataFrame, index: DataFrame, known: Column) -> list[str]:
    """Terms of which a passage must hold one to reach the least cosine: of each notice those rarest among the files.

    The cosine is at most the length of the notice's vector over the terms
    they share, so the other terms cannot reach it by themselves.
    """
    held = F.array_intersect(F.split(F.lower("text"), r"[^a-z0-9]+"), known)
    common = files.select(F.explode(held).alias("term")).groupBy("term").agg(F.count("*").alias("n_files"))
    rarer = Window.partitionBy("licence", "notice").orderBy(F.coalesce("n_files", F.lit(0)), "term").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.sum(F.col("unit") * F.col("unit")).over(rarer), F.lit(0.0))
    telling = index.join(common, "term", "left").select("term", covered.alias("covered")).where(1 - F.col("covered") >= MIN_COSINE**2)
    # Words of the notices only.
    return sorted(row["term"] for row in telling.select("term").distinct().collect())


def own_licences(files: DataFrame, notices: DataFrame) -> DataFrame:
    """The notice most like any one to three neighbouring lines or sentences of each file.

    Returns path, licence and cosine, only for files that reach the least
    cosine.  All words of a passage count in its length, so a notice of an
    unknown licence is not taken for a known one.  Of equally close notices
    (to two digits) the last licence by name is taken.
    """
    index = pinned(notice_index(notices))
    # One row for each word of the notices.
    vocabulary = sorted(index.groupBy("term").agg(F.max("idf")).collect())
    known = F.array(*[F.lit(term) for term, _ in vocabulary]).cast("array<string>")
    idf = F.create_map(F.lit(""), F.lit(0.0), *[F.lit(x) for term, weight in vocabulary for x in (term, weight)])
    telling = r"(?i)(?<![a-z0-9])(" + "|".join(_telling_terms(files, index, known)) + r")(?![a-z0-9])"

    pieces = F.split("text", r"\n|(?<=[.!?])\s")
    following = [F.slice(pieces, k, F.size(pieces)) for k in (2, 3)]
    near = files.where(F.col("text").rlike(telling)).select("path", F.inline(F.arrays_zip(pieces, *following))).toDF("path", "a", "b", "c")
    runs = F.array("a", F.concat_ws(" ", "a", "b"), F.concat_ws(" ", "a", "b", "c"))
    passages = near.select("path", F.explode(runs).alias("passage")).where(F.col("passage").rlike(telling))

    words = passages.select("path", _terms(F.col("passage")).alias("words"))
    words = words.select("path", F.array_sort(F.array_intersect("words", known)).alias("held"), F.size("words").alias("n"))
    # No known word outweighs an unknown one, so the squared cosine is at most the share of known words.
    close = words.where(F.size("held") >= MIN_COSINE**2 * F.col("n")).distinct()
    unknown = (F.col("n") - F.size("held")) * F.pow(_rarity(notices.distinct().count(), F.lit(0)), F.lit(2))
    square = F.aggregate("held", F.lit(0.0), lambda done, term: done + F.pow(F.element_at(idf, term), F.lit(2))) + unknown
    likeness = close.select("path", "held", square.alias("square"), F.explode("held").alias("term")).join(index, "term")
    cosine = F.round(F.sum(F.col("idf") * F.col("unit")) / F.sqrt("square"), 2)
    best = likeness.groupBy("path", "held", "square", "licence", "notice").agg(cosine.alias("cosine"))
    best = best.groupBy("path").agg(F.max(F.struct("cosine", "licence")).alias("best"))
    return best.select("path", "best.licence", "best.cosine").where(F.col("cosine") >= MIN_COSINE)


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def licensed(files: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Licence of each file: its own notice, else that of the nearest licence file in a directory above it.

    ``files`` has path and text; ``notices`` has licence and notice (some
    hundreds at most) and is the list of this module by default.  Returns a row
    for each input row: path, licence, origin (own, inherited or NULL) and
    cosine.  Of several licence files in one directory the closest match
    counts.  A licence file without a known notice, such as one that reserves
    all rights, ends the search: nothing below it inherits from above.

    Rows that repeat a path share its best notice.  A NULL path has no
    directory and inherits nothing.  NULL and empty texts have no notice, long
    ones are read whole.  No files give no rows.
    """
    files = files.select("path", "text")
    own = pinned(own_licences(files, known_notices(files.sparkSession) if notices is None else notices))
    stated = files.select("path").where(F.col("path").rlike(LICENCE_FILE)).distinct().join(own, "path", "left")
    declared = stated.groupBy(_folder(F.col("path")).alias("above")).agg(F.max(F.struct("cosine", "licence"))["licence"].alias("declared"))
    folders = files.where("path is not null").select(_folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    upward = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = (
        folders.select("folder", F.inline(upward))
        .join(declared, "above")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "declared"))["declared"].alias("inherited"))
    )
    found = files.select("path", _folder(F.col("path")).alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    origin = F.when(F.col("licence").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited")
    return found.select("path", F.coalesce("licence", "inherited").alias("licence"), origin.alias("origin"), "cosine")
