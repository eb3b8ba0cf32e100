"""Find the licence of every file: by its own text, else by the nearest licence file above it.

Sentences, also those that run over several lines of a comment, are compared with
the telling sentences of licence texts, headers and notices by the cosine of their
TF-IDF vectors.  Only the templates' terms can match, so the vectors stay sparse: how
often those terms occur is counted over all files, and any other term weighs as
much as a term seen in no file.  Sentences that lack all of the templates'
telling terms cannot reach the threshold and are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.intermediate import saved

# SPDX identifiers and sentences of their notices, standard headers and full texts.
TEMPLATES = [
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
SIMILARITY = 0.8
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\..*)?$"
SHARED = ["BSD-2-Clause"]  # known only by sentences that open other licences too, so any of those goes first
PHRASE_END = r"\n|(?<=[.!?;])\s+"
SENTENCE_END = r"\n|(?<=[.!?])\s+"
# A line break inside a paragraph, with the comment mark that opens the next line.
WRAP = r"\r?\n[ \t]*(?:[#*;]+|//+|--+)?[ \t]*(?=[^\s#*/;-])"
TERM = r"[^\p{L}\p{N}.]+|\.(?=\P{N}|$)"


def _terms(text):
    return F.filter(F.split(F.lower(text), TERM), lambda t: t != "")


def _templates(spark: SparkSession) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(n).alias("license"), F.lit(t).alias("text")) for i, (n, t) in enumerate(TEMPLATES)])
    return spark.range(1).select(F.inline(rows)).select("template", "license", F.explode(_terms(F.col("text"))).alias("term"))


UNKNOWN = "unknown"


def own_licenses(files: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``(file_id, license, similarity)`` of the template most like any sentence of a file, if one is close enough."""
    spark = files.sparkSession
    vocabulary = sorted({r.term for r in _templates(spark).select("term").distinct().collect()})
    known = F.array(*[F.lit(t) for t in vocabulary])
    words = F.array_distinct(_terms(F.col("text")))
    seen = files.select(F.explode(F.concat(F.array_intersect(words, known), F.array(F.lit("")))).alias("term"))
    counted = {r.term: r.n for r in seen.groupBy("term").agg(F.count("*").alias("n")).collect()}  # one row per template term
    total = F.lit(float(counted.get("", 0)))
    weight = F.create_map(*[x for t in vocabulary for x in (F.lit(t), F.log((total + 2) / (counted.get(t, 0) + 1)))])
    other = F.log(total + 2)

    templates = _templates(spark).groupBy("template", "license", "term").agg((F.count("*") * F.first(weight[F.col("term")])).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("template")))
    templates = templates.select("template", "license", "term", (F.col("w") / norm).alias("w"))
    # Terms that together can't reach the threshold tell nothing; a close sentence has one of the others.
    lighter = Window.partitionBy("template").orderBy("w", "term")
    telling = templates.withColumn("sum", F.sum(F.col("w") * F.col("w")).over(lighter)).where(F.col("sum") >= threshold**2)
    anchors = F.array(*[F.lit(r.term) for r in telling.select("term").distinct().collect()])

    # Short notices stand on a line or in a part of a sentence, longer ones run over several lines.
    pieces = F.concat(F.split("text", PHRASE_END), F.split(F.regexp_replace("text", WRAP, " "), SENTENCE_END))
    sentences = (
        files.where(F.arrays_overlap(_terms(F.col("text")), anchors))
        .select("file_id", F.posexplode(pieces).alias("sentence", "text"))
        .withColumn("terms", _terms(F.col("text")))
        .where(F.arrays_overlap("terms", anchors))
        .select("file_id", "sentence", F.explode("terms").alias("term"))
        .groupBy("file_id", "sentence", "term")
        .agg(F.count("*").alias("n"))
        .withColumn("v", F.col("n") * F.coalesce(weight[F.col("term")], other))
    )
    lengths = sentences.groupBy("file_id", "sentence").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    products = (
        sentences.join(F.broadcast(templates), "term")  # one row per template term
        .groupBy("file_id", "sentence", "template", "license")
        .agg(F.sum(F.col("v") * F.col("w")).alias("product"))
    )
    scored = products.join(lengths, ["file_id", "sentence"]).withColumn("similarity", F.col("product") / F.col("length"))
    best = F.max(F.struct(~F.col("license").isin(SHARED), "similarity", "license")).alias("best")
    return scored.where(F.col("similarity") >= threshold).groupBy("file_id").agg(best).select(
        "file_id", "best.license", "best.similarity"
    )


def scan_licenses(files: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Each file's licence, how close its notice is, and the directory it was inherited from, if any.

    ``files`` needs ``file_id``, ``path`` and ``text``; other columns are
    ignored.  A licence file covers its directory and all below it that have
    none nearer; when it is like no template, the licence there is ``unknown``.  Files without text, path or any licence above get nulls.
    """
    files = files.select("file_id", F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    own = saved(own_licenses(files.select("file_id", "text"), threshold), "own-licenses")
    directory = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), "")
    placed = files.select("file_id", "path", directory.alias("directory"), F.regexp_extract("path", "[^/]*$", 0).alias("name"))
    covering = (
        placed.where(F.col("name").rlike(LICENSE_FILE))
        .join(own, "file_id", "left")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max(F.struct("similarity", F.coalesce("license", F.lit(UNKNOWN)).alias("license"))).alias("found"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        placed.select("directory").where("directory IS NOT NULL").distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("ancestor"))
        .join(covering, "ancestor")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "found.license")).alias("near"))
    )
    return placed.join(own, "file_id", "left").join(nearest, "directory", "left").select(
        "file_id",
        "path",
        F.coalesce("license", "near.license").alias("license"),
        "similarity",
        F.when(F.col("license").isNull(), F.col("near.ancestor")).alias("inherited_from"),
    )
