"""Licence statements in documents, paragraph by paragraph.

A paragraph is a single line, and also each run of lines between blank ones, since notices are
often wrapped over several lines.

A logistic regression on word n-grams assigns each paragraph a licence family or ``unknown``.
It is trained on variants of known statements and on sentences that only sound like them, and
a temperature fitted on held-back variants calibrates its probabilities. A prediction is
confirmed when the paragraph holds most n-grams of one of the family's templates.

The model is sparse: a paragraph's score is the sum of the weights of its known n-grams, so
scoring is a join with the table of weights. All of it is DataFrame operations.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm import common

UNKNOWN = "unknown"
CONFIRMING = 0.8  # share of a template's n-grams that confirms a prediction
VARIANTS = 16  # training paragraphs per sentence

# How each licence is usually stated.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "LGPL": ["Licensed under the GNU Lesser General Public License.", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "BSD": ["Released under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright under the CC0 1.0 Universal Public Domain Dedication."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."],
}
# Full names, as in titles.
TITLES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License version 3"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License version 2"],
    "LGPL": ["GNU Lesser General Public License", "GNU Lesser General Public License v3.0", "GNU Lesser General Public License v2.1"],
    "AGPL-3.0": ["GNU Affero General Public License", "GNU Affero General Public License v3.0"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "ISC": ["ISC License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License - v 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}
# Short names, as in package metadata and file headers.
SHORT_NAMES = {
    "MIT": ["MIT"],
    "Apache-2.0": ["Apache-2.0", "Apache 2.0"],
    "GPL-3.0": ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "GPLv3", "GPL v3", "GNU GPL version 3"],
    "GPL-2.0": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPLv2", "GPL v2", "GNU GPL version 2"],
    "LGPL": ["LGPL-3.0", "LGPL-2.1", "LGPL-2.1-or-later", "LGPLv3", "LGPL"],
    "AGPL-3.0": ["AGPL-3.0", "AGPL-3.0-or-later", "AGPLv3"],
    "BSD": ["BSD-3-Clause", "BSD-2-Clause"],
    "MPL-2.0": ["MPL-2.0", "MPL 2.0"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "CC0": ["CC0-1.0"],
    "ISC": ["ISC"],
    "EPL-2.0": ["EPL-2.0"],
    "BSL-1.0": ["BSL-1.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["Zlib"],
}
# Notices that give only a licence's name.
TITLE_NOTICES = ["{}", "Licensed under the {}.", "Released under the terms of the {}."]
SHORT_NOTICES = ["SPDX-License-Identifier: {}", "License: {}", "Licensed under {}.", "Released under the {}."]


def statements() -> dict[str, list[str]]:
    """Per family all of its templates: paragraphs of the licence, and notices with its names."""
    named = [(TITLES, TITLE_NOTICES), (SHORT_NAMES, SHORT_NOTICES)]
    return {c: texts + [notice.format(n) for names, notices in named for n in names.get(c, []) for notice in notices] for c, texts in TEMPLATES.items()}


# Sentences on licences and their namesakes that state none of the above.
OTHER_SENTENCES = [
    "All rights reserved.",
    "Copyright of the author, no part of this work may be copied without permission.",
    "This product is licensed under a commercial agreement with the vendor.",
    "Released under the terms of a private contract between both parties.",
    "The driving license was issued in general by the public office.",
    "She studied at MIT and wrote free software in her first version.",
    "The Apache helicopter was released to the public in its second version.",
    "The creative team works for commons and parks in general.",
    "Version 2.0 of the source code is published with documentation.",
    "Version 3 of the form is subject to the terms of use.",
    "A copy of the files was obtained by the foundation.",
    "The mozilla browser and the gnu tools are software for any person.",
    "Licensed under the same conditions as before.",
    "The license at the office is binary, with or without modification of the law.",
    "The eclipse was seen by the general public in version after version of the story.",
    "A boost for the software industry, said the public office.",
    "The domain is open to the public and free of charge.",
    "Permission to use the hall is granted for any purpose with a fee.",
    "The identifier of the driving license is on the back.",
    "License: see the agreement with the vendor.",
    "Licensed under a public contract, version 1.0.",
    # Names that are words of their own, such as the German "mit".
    "MIT",
    "mit der Zeit und mit dem Wind",
    "Er kam mit ihr nach Hause.",
    "We work at MIT and they met a friend of MIT.",
    "ISC",
    "zlib",
    "The zlib library is used for compression.",
    "BSD",
    "LGPL",
]
# Words too common to tell anything on their own.
STOP_WORDS = (
    "a about all an and any are as at be been but by can for from had has have he her his i if in is it its may more not of on one or "
    "our she so such that the their them there these they this to was we were when which who will with would you your"
).split()


def _literal(rows: list, schema: str) -> Column:
    """A fixed list of rows as one constant."""
    return F.from_json(F.lit(json.dumps(rows)), schema)


def _table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.range(1).select(F.explode(_literal(rows, f"array<struct<{schema}>>")).alias("r")).select("r.*")


def _words(text: Column) -> Column:
    return F.split(F.lower(text), "[^a-z0-9]+")


def _pairs(words: Column) -> Column:
    """Neighbouring words; the last has none."""
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def _grams(words: Column) -> Column:
    """The n-grams that a model may know: words that tell something alone, and pairs with such a word."""
    telling = F.filter(words, lambda w: ~w.isin(["", *STOP_WORDS]))
    whole = F.filter(_pairs(words), lambda p: p.isNotNull() & ~p.startswith(" ") & ~p.endswith(" "))
    return F.concat(telling, F.filter(whole, lambda p: F.exists(F.split(p, " "), lambda w: ~w.isin(STOP_WORDS))))


class LicenseModel:
    """The trained weights: per known n-gram one for each class, intercepts, and the temperature."""

    def __init__(self, spark: SparkSession, templates: dict[str, list[str]] | None = None, others: list[str] | None = None):
        self.templates = templates or statements()
        self.classes = [*self.templates, UNKNOWN]
        sentences = [(i, t) for i, c in enumerate(self.templates) for t in self.templates[c]]
        sentences += [(len(self.templates), t) for t in others or OTHER_SENTENCES]
        rows = _table(spark, [{"label": c, "text": t} for c, t in sentences], "label: int, text: string")
        words = rows.select("label", _words(F.col("text")).alias("all"), F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("variant"))
        # Each variant lacks about a tenth of the words, the first none; a last set has hardly any.
        kept = F.filter("all", lambda w, i: F.pmod(F.xxhash64("variant", i, w), F.lit(100)) >= F.when(F.col("variant") % 8 == 7, 80).otherwise(F.least("variant", F.lit(10))))
        label = F.when(F.col("variant") % 8 == 7, len(self.templates)).otherwise(F.col("label")).cast("double")
        examples = words.select(label.alias("label"), "variant", F.array_distinct(_grams(kept)).alias("grams")).checkpoint()
        counted = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(examples)
        features = counted.transform(examples)
        held = F.col("variant") % 6 == 5
        model = LogisticRegression(regParam=0.002, elasticNetParam=0.5, maxIter=60, family="multinomial").fit(features.where(~held))
        raw = model.transform(features.where(held)).select("label", vector_to_array("rawPrediction").alias("raw"))
        steps = [2 ** (i / 4) for i in range(-6, 13)]
        losses = raw.agg(*[F.avg(self._log_sum(F.col("raw"), t) - F.element_at("raw", F.col("label").cast("int") + 1) / t) for t in steps]).first()
        self.temperature = steps[min(range(len(steps)), key=lambda i: losses[i])]
        self.intercepts = [float(b) for b in model.interceptVector.toArray()]
        weights = model.coefficientMatrix.toArray()
        self.weights = {gram: [float(w) for w in weights[:, i]] for i, gram in enumerate(counted.vocabulary)}

    @staticmethod
    def _log_sum(raw: Column, t: float) -> Column:
        top = F.array_max(raw)
        return top / t + F.log(F.aggregate(raw, F.lit(0.0), lambda s, x: s + F.exp((x - top) / t)))

    def telling_words(self) -> list[str]:
        """Every known n-gram contains one of these."""
        return sorted({w for gram in self.weights for w in gram.split(" ")} - set(STOP_WORDS))

    def weight_table(self, spark: SparkSession) -> DataFrame:
        rows = [{"gram": g, "weights": w} for g, w in self.weights.items()]
        return _table(spark, rows, "gram: string, weights: array<double>")


def _blocks(text: Column) -> Column:
    """Runs of lines between blank ones, as ``(block, lines)``: the number of the first, and all of them."""

    def cut(lines: Column, blank: Column) -> Column:
        spans = F.zip_with(
            F.concat(F.array(F.lit(-1)), blank), F.concat(blank, F.array(F.size(lines))), lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("size"))
        )
        return F.transform(F.filter(spans, lambda s: s["size"] > 0), lambda s: F.struct(s["first"].alias("block"), F.slice(lines, s["first"] + 1, s["size"]).alias("lines")))

    def numbers(lines: Column) -> Column:
        return F.filter(F.transform(lines, lambda line, i: F.when(~line.rlike("\\S"), i)), lambda i: i.isNotNull())

    # Each array is bound to a variable, so that it is made once.
    return F.flatten(F.transform(F.array(F.split(text, "\n")), lambda lines: F.flatten(F.transform(F.array(numbers(lines)), lambda blank: cut(lines, blank)))))


def scan(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, paragraph, lines, family, probability, template_share, confirmed)`` for each paragraph that
    states a known licence: its first line, counted from 0, and how many lines it has.

    Several lines are reported together unless one of them alone confirms the same family.
    NULL and empty texts state none. Rows equal in id and text are reported once.
    """
    spark = common.prepare(docs.sparkSession)
    texts = common.texts(docs, text_col, F.col(id_col).alias("id"))
    blocks = texts.select("id", F.xxhash64("text").alias("key"), F.explode(_blocks(F.col("text"))).alias("b")).select("id", "key", "b.*")
    # A paragraph without any telling word has no known n-gram: its score would be that of an empty one.
    telling = F.lit(model.telling_words())
    blocks = blocks.where(F.arrays_overlap(_words(F.array_join("lines", "\n")), telling))
    single = F.transform("lines", lambda line, i: F.struct((F.col("block") + i).alias("paragraph"), F.lit(1).alias("lines"), line.alias("line")))
    whole = F.array(F.struct(F.col("block").alias("paragraph"), F.size("lines").alias("lines"), F.array_join("lines", "\n").alias("line")))
    lines = blocks.select("id", "key", "block", F.explode(F.when(F.size("lines") > 1, F.concat(single, whole)).otherwise(single)).alias("p")).select("id", "key", "block", "p.*")
    lines = lines.where(F.arrays_overlap(_words(F.col("line")), telling))
    # Binding the words to a variable splits each line once.
    found = F.flatten(F.transform(F.array(_words(F.col("line"))), lambda words: F.concat(words, _pairs(words))))
    grams = lines.select("id", "key", "block", "paragraph", "lines", F.explode(found).alias("gram"))
    # The table has one row per n-gram of the templates: its size doesn't depend on the documents.
    known = grams.join(F.broadcast(model.weight_table(spark)), "gram").dropDuplicates(["id", "key", "block", "paragraph", "lines", "gram"])
    sums = [F.sum(F.col("weights")[i]) + b for i, b in enumerate(model.intercepts)]
    scored = known.groupBy("id", "key", "block", "paragraph", "lines").agg(F.array(*sums).alias("raw"), F.collect_set("gram").alias("grams"))
    best = F.array_position("raw", F.array_max("raw")).cast("int")
    probability = F.exp(F.array_max("raw") / model.temperature - model._log_sum(F.col("raw"), model.temperature))
    named = scored.select("id", "key", "block", "paragraph", "lines", "grams", F.element_at(F.array(*map(F.lit, model.classes)), best).alias("family"), probability.alias("probability"))
    templates = [{"family": c, "text": t} for c, all_ in model.templates.items() for t in all_]
    of_family = _table(spark, templates, "family: string, text: string").groupBy("family").agg(F.collect_list(F.array_distinct(_grams(_words(F.col("text"))))).alias("templates"))
    shares = F.transform("templates", lambda t: F.size(F.array_intersect(t, F.col("grams"))) / F.size(t))
    compared = named.where(F.col("family") != UNKNOWN).join(F.broadcast(of_family), "family").withColumn("template_share", F.array_max(shares))
    confirmed = compared.withColumn("confirmed", F.col("template_share") >= CONFIRMING)
    alone = F.max((F.col("lines") == 1) & F.col("confirmed")).over(Window.partitionBy("id", "key", "block", "family"))
    told = confirmed.withColumn("alone", alone).where((F.col("lines") == 1) | ~F.col("alone"))
    return told.select("id", "paragraph", "lines", "family", "probability", "template_share", "confirmed")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    docs = common.read(spark, data_dir, "documents")
    return scan(docs, LicenseModel(spark)).withColumnRenamed("id", "doc_id")
