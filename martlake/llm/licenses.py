"""Recognise licence notices with a trained paragraph classifier, in Spark's own functions only.

A multinomial logistic regression over hashed words and word pairs, most of whose
weights are zero, names the licence family of a paragraph. One of its classes is
"unknown", for wording about rights and licences that belongs to no family; how
sure the model must be of a family is set by such wording that it has not been
trained on. A family counts only if the paragraph also shares enough word pairs
with one of its templates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import table

UNKNOWN = "unknown"
#: Usual wording of licence notices, by family.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3",
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this program",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "SPDX-License-Identifier: ISC",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
}
#: Wording about rights and licences that belongs to no family.
OTHER_WORDING = [
    "Copyright. All rights reserved.",
    "No part of this publication may be reproduced without the prior written permission of the publisher",
    "He lost his driving licence after the accident",
    "The restaurant was granted a licence to sell alcohol",
    "This software is licensed, not sold, under the terms of your agreement",
    "The product comes with a two-year warranty against defects",
    "Please read the licence agreement before you install the program",
    "You need permission from the council to build here",
    "The fishing license costs ten dollars a year",
    "Contact us about a commercial license for your company",
    "The film is licensed for use in schools only",
    "Copyright law protects original works of authorship",
    "Their license plate was reported to the police",
    "The warranty is void if the seal is broken",
    "She asked for permission to leave early",
    "The authority may revoke the license at any time",
]
#: Every template has one of these; paragraphs without any are no notices.
SIGNS = "(?i)licen[cs]|spdx|permission|redistribut|public license|warrant|copyright"
#: A line break, with the marks of a comment, that only wraps a sentence: no sentence ends before it, and the next line
#: goes on in lower case, in brackets or with "GNU"; or it stands within the name of a public licence.
MARKS = r"[ \t\r]*\n[ \t]*(?:[#*;%>]+|//+|--+)?[ \t]*"
WRAP = rf"(?<=[^\s.!?:;]){MARKS}(?=[a-z(]|GNU\b)|(?<=\b(?:GNU|General|Lesser|Affero|Mozilla|Eclipse|Public)){MARKS}(?=[A-Z])"
HASHED_FEATURES = 4096
#: The share of a paragraph's or template's word pairs, whichever has fewer, that the two must have in common.
LEAST_OVERLAP = 0.6


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _described(paragraphs: DataFrame) -> DataFrame:
    """Add the word pairs of ``text`` as ``pairs`` and the hashed words and pairs as ``features``."""
    pairs = F.expr("transform(slice(words, 2, size(words)), (w, i) -> concat(words[i], ' ', w))")
    described = paragraphs.withColumn("words", _words(F.col("text"))).withColumn("pairs", F.array_distinct(pairs))
    described = described.withColumn("terms", F.concat("words", "pairs"))
    hashing = HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="terms", outputCol="features")
    return hashing.transform(described).drop("terms")


def _rows(spark: SparkSession, rows: list[tuple], names: str) -> DataFrame:
    """A small constant table."""
    one = F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names.split()))) for row in rows))
    return spark.range(1).select(F.inline(one))


def fit_families(spark: SparkSession) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the probability a family needs.

    Trained on the templates, whole and in halves, and on every second piece of
    other wording; the probability is the highest that any of the rest is given for
    a family, and one half at least.
    """
    labels = [UNKNOWN, *TEMPLATES]
    rows = []
    for family, texts in TEMPLATES.items():
        for text in texts:
            words = text.split()
            halves = [words[: len(words) // 2 + 2], words[len(words) // 2 - 2 :]] if len(words) > 12 else []
            rows += [(float(labels.index(family)), " ".join(w)) for w in [words, *halves]]
    rows += [(0.0, text) for text in OTHER_WORDING[::2]]
    examples = _described(_rows(spark, rows, "label text"))
    model = LogisticRegression(family="multinomial", regParam=0.003, elasticNetParam=0.3, maxIter=60).fit(examples.coalesce(1))
    unseen = model.transform(_described(_rows(spark, [(text,) for text in OTHER_WORDING[1::2]], "text")))
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(TEMPLATES)))
    return model, max(0.5, unseen.agg(F.max(best)).first()[0])


def find_licenses(docs: DataFrame) -> DataFrame:
    """The paragraphs that speak of licences or rights, with their licence family.

    A paragraph is a line, or several that one sentence is wrapped over. Returns
    ``doc_id``, ``paragraph`` (its number in the text, from 0), ``license``
    (a family or ``unknown``), ``probability`` of the most likely family, ``overlap``
    with its templates and ``text``. Null and empty texts have no paragraphs.
    """
    spark = docs.sparkSession
    model, least = fit_families(spark)
    paragraphs = (
        docs.where(F.col("text").rlike(SIGNS))
        .select("doc_id", F.posexplode(F.split(F.regexp_replace("text", WRAP, " "), "\n")).alias("paragraph", "text"))
        .where(F.col("text").rlike(SIGNS))
    )
    chances = F.slice(vector_to_array("probability"), 2, len(TEMPLATES))
    scored = model.transform(_described(paragraphs)).withColumn("chances", chances)
    scored = scored.withColumn("chance", F.array_max("chances"))
    families = F.array(*map(F.lit, TEMPLATES))
    scored = scored.withColumn("family", F.get(families, F.array_position("chances", F.col("chance")).cast("int") - 1))
    shares = []
    for family, texts in TEMPLATES.items():
        for text in texts:
            own = _pairs_of(text)
            shared = F.size(F.array_intersect("pairs", F.array(*map(F.lit, own))))
            fewer = F.greatest(F.least(F.size("pairs"), F.lit(len(own))), F.lit(1))
            shares.append(F.when(F.col("family") == family, shared / fewer).otherwise(0.0))
    scored = scored.withColumn("overlap", reduce(F.greatest, shares))
    sure = (F.col("chance") > least) & (F.col("overlap") >= LEAST_OVERLAP)
    return scored.select(
        "doc_id",
        F.col("paragraph").cast("long").alias("paragraph"),
        F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("license"),
        F.col("chance").alias("probability"),
        "overlap",
        "text",
    )


def _pairs_of(text: str) -> list[str]:
    words = "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(table(spark, folder, "documents"))
