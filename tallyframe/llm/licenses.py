"""Licences of files: by their own text, or by the licence file of the nearest folder above."""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored

#: Notices by which files state their licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
_GNU = "general public license as published by the free software foundation"
#: Usual headers, which run over several lines: lower-case words with one space between them. The first found counts.
HEADERS = [
    *((f"{name}-{v}.0", f"gnu {kind}{_GNU} {either}version {v} of the license")
      for name, kind in (("AGPL", "affero "), ("LGPL", "lesser "), ("LGPL", "library "), ("GPL", "")) for v in (1, 2, 3) for either in ("either ", "")),
    *(("LGPL-2.1", f"gnu lesser {_GNU} {either}version 2 1 of the license") for either in ("either ", "")),
    ("GPL-1.0", f"gnu {_GNU} either version 1 or at your option any later version"),
    ("GPL-2.0", f"gnu {_GNU} either version 2 or at your option any later version"),
    ("GPL-2.0", "gnu general public license version 2 as published by the free software foundation"),
    ("GPL-3.0", "gnu general public license version 3 as published by the free software foundation"),
    ("Apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("MPL-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed"),
    ("GFDL-1.2", "under the terms of the gnu free documentation license version 1 2 or any later version"),
    ("GFDL-1.3", "under the terms of the gnu free documentation license version 1 3 or any later version"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-3-Clause", "contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-2-Clause", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
]
#: Every header has one of these.
HEADER_WORDS = "(?i)license|permission|permitted"
#: A licence expression after its tag, as in "SPDX-License-Identifier: MIT OR Apache-2.0".
_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?\)*"
TAG = rf"SPDX-License-Identifier:[ \t]*({_ID}(?: +(?:AND|OR|WITH) +{_ID})*)"
#: Every whole licence speaks of rights and of what they are tied to.
RIGHTS, TERMS = "(?i)licen[sc]e|copyright", "(?i)permission|permitted|warrant"
#: File names whose licence holds for everything in their folder and below.
LICENCE_FILES = ("LICENSE", "LICENCE", "COPYING")
LEAST_COSINE = 0.7
TERM = r"[a-z0-9]+"


def _vectors(notices: list[tuple[str, str]]) -> tuple[dict[str, float], list[tuple[int, str, str, float]]]:
    """Inverse frequency of each term, and the unit vector of each notice as rows."""
    terms = [Counter(re.findall(TERM, text.lower())) for _, text in notices]
    spread = Counter(term for counts in terms for term in counts)
    rarity = {term: log((1 + len(notices)) / times) for term, times in spread.items()}
    rows = []
    for place, ((name, _), counts) in enumerate(zip(notices, terms)):
        length = sqrt(sum((n * rarity[t]) ** 2 for t, n in counts.items()))
        rows += [(place, name, t, n * rarity[t] / length) for t, n in counts.items()]
    return rarity, rows


def _telling_terms(rows: list[tuple[int, str, str, float]]) -> set[str]:
    """Terms of which a line must have one to come near a notice: the others weigh too little.

    Long terms are taken first, since texts have them less often.
    """
    telling = set()
    for place in {row[0] for row in rows}:
        left = 1.0
        for _, weight, term in sorted(((len(t), w, t) for p, _, t, w in rows if p == place), reverse=True):
            if left < LEAST_COSINE**2:
                break
            telling.add(term)
            left -= weight**2
    return telling


def _may_be_near(terms: Column, rarity: dict[str, float], other: float) -> Column:
    """Whether a line's terms that notices have could bring it near one.

    The cosine is at most the share that these terms have in the line's length. Sorted terms
    are added up one by one: the n-th of a kind raises the square of its count by 2n - 1.
    """
    known = F.create_map(*[F.lit(x) for term, value in rarity.items() for x in (term, value**2)])
    start = F.struct(F.lit("").alias("term"), F.lit(0).alias("times"), F.lit(0.0).alias("own"), F.lit(0.0).alias("rest"))

    def add(seen: Column, term: Column) -> Column:
        times = F.when(seen["term"] == term, seen["times"] + 1).otherwise(1)
        squared, more = F.element_at(known, term), (2 * times - 1).cast("double")
        return F.struct(
            term.alias("term"), times.alias("times"),
            (seen["own"] + more * F.coalesce(squared, F.lit(0.0))).alias("own"),
            (seen["rest"] + F.when(squared.isNull(), more).otherwise(0.0)).alias("rest"),
        )

    least = (LEAST_COSINE - 1e-6) ** 2
    return F.aggregate(F.sort_array(terms), start, add, lambda seen: seen["own"] * (1 - least) >= seen["rest"] * (least * other**2))


def license_texts() -> list[tuple[str, str]]:
    """Name and whole text of each licence in the folder ``license_texts``."""
    folder = resources.files("tallyframe.llm") / "license_texts"
    return sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.iterdir() if file.name.endswith(".txt"))


def _near(terms: DataFrame, rarity: dict[str, float], rows: list[tuple[int, str, str, float]], other: float) -> DataFrame:
    """``path``, ``stated`` and ``cosine`` of passages near a notice.

    ``terms`` has ``path``, ``passage`` and ``term``, one row for each time that a passage has a term.
    """
    spark = terms.sparkSession
    vectors = F.broadcast(spark.createDataFrame(rows, "notice int, stated string, term string, weight double"))
    rare = F.broadcast(spark.createDataFrame(list(rarity.items()), "term string, rarity double"))
    weighed = terms.groupBy("path", "passage", "term").count().join(rare, "term", "left")
    weighed = weighed.withColumn("value", F.col("count") * F.coalesce("rarity", F.lit(other)))
    lengths = weighed.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    dots = weighed.join(vectors, "term").groupBy("path", "passage", "notice", "stated").agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
    near = dots.join(lengths, ["path", "passage"]).withColumn("cosine", F.round(F.col("dot") / F.col("length"), 9))
    return near.where(F.col("cosine") >= LEAST_COSINE).select("path", "stated", "cosine")


def _near_lines(files: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """Files with a line near a notice."""
    rarity, rows = _vectors(notices)
    telling = "\\b(" + "|".join(sorted(_telling_terms(rows))) + ")\\b"
    other = log(1 + len(notices))
    lines = F.filter(F.split(F.lower("text"), "\n"), lambda line: line.rlike(telling))
    # Equal lines of a path may share a key: together they point the same way.
    lines = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("passage"), F.regexp_extract_all(line, F.lit(TERM), F.lit(0)).alias("terms")))
    near = F.filter(lines, lambda line: _may_be_near(line["terms"], rarity, other))
    return _near(files.select("path", F.inline(near)).select("path", "passage", F.explode("terms").alias("term")), rarity, rows, other)


def _near_texts(files: DataFrame) -> DataFrame:
    """Files that are a whole licence, or nearly."""
    texts = license_texts()
    terms = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))).alias("term")
    whole = files.where(F.col("text").rlike(RIGHTS) & F.col("text").rlike(TERMS))
    return _near(whole.select("path", F.xxhash64("text").alias("passage"), terms), *_vectors(texts), log(1 + len(texts)))


def _headed(files: DataFrame) -> DataFrame:
    """Files with a usual header, however its lines are broken and marked as comments, or a licence tag."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " "), F.lit(" "))
    header = F.coalesce(*(F.when(F.contains("words", F.lit(f" {text} ")), F.lit(name)) for name, text in HEADERS))
    tag = F.regexp_replace(F.regexp_extract("text", TAG, 1), r"-only\b|-or-later\b|\+", "")
    found = files.where(F.col("text").rlike(HEADER_WORDS)).select("path", F.nullif(tag, F.lit("")).alias("tag"), words.alias("words"))
    return found.select("path", F.coalesce("tag", header).alias("stated"), F.lit(1.0).alias("cosine")).where("stated is not null")


def stated_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``path``, ``stated`` and ``cosine`` of files that state a licence.

    They have a line near a notice, a usual header or a licence tag (cosine 1), or are as a whole
    near a licence's text. Texts are compared as sparse TF-IDF vectors, in which a term of no
    notice is as rare as can be. Of equally near ones the first by name counts.
    """
    near = _near_lines(files, notices).union(_near_texts(files)).union(_headed(files))
    best = F.min(F.struct(-F.col("cosine"), "stated", "cosine")).alias("best")
    return near.groupBy("path").agg(best).select("path", "best.stated", "best.cosine")


def file_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence of every file.

    ``files`` has ``path`` (folders apart by ``/``) and ``text``; other columns are returned too. A file
    has the licence it states itself, or else that of the licence file in the nearest folder
    from its own upwards. Returns ``path``, the other columns, ``stated``, ``cosine``, ``inherited``, ``license``, with
    nulls where there is none. A null text states nothing; a null path is returned without a
    licence; rows that repeat a path are one file with the lines of all.
    """
    stated = stored(stated_licenses(files.where("path is not null"), notices))
    folder, name = F.regexp_extract("path", "^(.*)/", 1), F.regexp_extract("path", "([^/]*)$", 1)
    given = stated.where(F.upper(name).isin(*LICENCE_FILES)).groupBy(folder.alias("above")).agg(F.min("stated").alias("inherited"))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    steps = folders.select("folder", F.explode(above).alias("step")).select("folder", "step.depth", "step.above").join(given, "above")
    nearest = steps.groupBy("folder").agg(F.max_by("inherited", "depth").alias("inherited"))
    others = [column for column in files.columns if column not in ("path", "text")]
    return (
        files.select("path", *others, folder.alias("folder")).join(stated, "path", "left").join(nearest, "folder", "left")
        .select("path", *others, "stated", "cosine", "inherited", F.coalesce("stated", "inherited").alias("license"))
    )
