"""Licence notices in texts, found by a trained paragraph classifier.

Each line of a text is a paragraph. Logistic regression names its licence family
or ``none``, the class of paragraphs that are no notice. It looks at the words and
word pairs that notices consist of; what else a paragraph says tells nothing about
licences. It learns from every different ordinary paragraph: those with the same
terms are one weighted row, so its input stays small. The probability a family
needs is set on a third of them, which the model has not seen, so that ordinary
text stays unknown, and a named paragraph must also contain most of the word pairs
of one of that family's notices.

Null, empty and blank texts have no paragraphs. A notice that a text repeats is
reported each time, and so are repeated rows. An empty table has no notices.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.storage import written

# Notices by which authors refer to each licence family, and paragraphs of the licences.
NOTICES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software under the terms of the GNU Affero General Public License.",
        "See the GNU Affero General Public License for more details.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Released under the Apache 2.0 license.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the GNU General Public License.",
        "Licensed under the GPL v3.",
        "See the GNU General Public License for more details.",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software under the terms of the GNU Lesser General Public License.",
        "See the GNU Lesser General Public License for more details.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "reserved": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior permission of the publisher.",
    ),
}
FAMILIES = ("none", *sorted(NOTICES))

FALSE_ALARMS = 0.001
MIN_SHARED_PAIRS = 0.6
"""Of a notice's word pairs that a paragraph must contain."""
NOTICE_WEIGHT, HOSTED_WEIGHT = 0.1, 0.3
"""What notices alone, and notices inside ordinary paragraphs, weigh in training; all ordinary paragraphs weigh 1."""
MIN_HOSTED = 5_000
"""A small corpus is used several times over to give about so many examples of notices inside paragraphs."""


def _words_of(notice: str) -> list[str]:
    return re.findall("[a-z0-9]+", notice.lower())


def _pairs_of(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in pairwise(words)]


NOTICE_PAIRS = {family: [_pairs_of(_words_of(notice)) for notice in NOTICES[family]] for family in NOTICES}
ALL_PAIRS = [pairs for family in NOTICES for pairs in NOTICE_PAIRS[family]]
PAIRS = sorted({pair for pairs in ALL_PAIRS for pair in pairs})
WORDS = sorted({word for pair in PAIRS for word in pair.split()})


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{Alnum}\x80-\x{10FFFF}]+"), "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def _array(terms: list[str]) -> Column:
    """One constant, which is planned faster than a literal for each term."""
    return F.split(F.lit("\n".join(terms)), "\n")


def _shared(notices: list[list[str]]) -> Column:
    """The largest share of a notice's word pairs that the column ``pairs`` contains."""
    return F.greatest(*(F.size(F.array_intersect(_array(pairs), "pairs")) / len(set(pairs)) for pairs in notices))


def _featured(rows: DataFrame) -> DataFrame:
    """Add the features of the columns ``words`` and ``pairs``."""
    vectors = CountVectorizerModel.from_vocabulary([*WORDS, *PAIRS], "terms", "features").setBinary(True)
    return vectors.transform(rows.withColumn("terms", F.concat("words", "pairs"))).drop("terms")


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, paragraph_number from 0, paragraph) of each line with a letter or digit."""
    lines = docs.select(F.col(id_col), F.posexplode(F.split(text_col, "\n")).alias("paragraph_number", "paragraph"))
    return lines.where(F.col("paragraph").rlike(r"[\p{Alnum}\x80-\x{10FFFF}]"))


def _with_terms(lines: DataFrame) -> DataFrame:
    """(key, words, pairs, line): a hash of each paragraph, the words and pairs of notices in it, and its row if it may be a notice."""
    fewest = min(len(set(pairs)) for pairs in ALL_PAIRS) * MIN_SHARED_PAIRS
    rows = lines.select(F.struct(*lines.columns).alias("line"), F.xxhash64("paragraph").alias("key"), _words(F.col("paragraph")).alias("words"))
    rows = rows.select("line", "key", F.array_intersect(_array(WORDS), "words").alias("words"), F.array_intersect(_array(PAIRS), _pairs(F.col("words"))).alias("pairs"))
    near = (F.size("pairs") >= fewest) & (_shared(ALL_PAIRS) >= MIN_SHARED_PAIRS)
    return rows.select("key", "words", "pairs", F.when(near, F.col("line")).alias("line"))


def _ordinary(rows: DataFrame) -> DataFrame:
    """(words, pairs, unseen, n): how many different ordinary paragraphs have the same terms; a third of all are kept from the model."""
    different = rows.where("line is null").select("key", "words", "pairs").distinct()
    return different.groupBy("words", "pairs", (F.pmod("key", F.lit(3)) == 0).alias("unseen")).agg(F.count("*").alias("n"))


def _examples(spark: SparkSession) -> DataFrame:
    """(number, label, notice_words, notice_pairs) of every notice, whole and without its first or last quarter."""
    rows = []
    for label, family in enumerate(FAMILIES[1:], 1):
        for words in map(_words_of, NOTICES[family]):
            cuts = (words, words[: -(len(words) // 4) or None], words[len(words) // 4 :])
            rows += [(len(rows) + k, float(label), cut, _pairs_of(cut)) for k, cut in enumerate(cuts)]
    return spark.createDataFrame(rows, "number long, label double, notice_words array<string>, notice_pairs array<string>").coalesce(1)


def train(ordinary: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability that a family needs; ordinary is a table as _ordinary makes it."""
    examples = _examples(ordinary.sparkSession)
    seen, n_examples = ordinary.where("not unseen"), examples.count()
    n_rows, total = seen.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    each = min(n_examples, MIN_HOSTED // max(n_rows, 1) + 1)
    share = F.col("n") / F.lit(float(max(total, 1)))
    numbers = F.transform(F.sequence(F.lit(0), F.lit(each - 1)), lambda k: F.pmod(F.xxhash64("words", "pairs") + k, F.lit(n_examples)))
    hosted = seen.withColumn("number", F.explode(numbers)).join(F.broadcast(examples), "number")
    rows = (
        seen.select(F.lit(0.0).alias("label"), "words", "pairs", share.alias("weight"))
        .union(examples.select("label", "notice_words", "notice_pairs", F.lit(NOTICE_WEIGHT / n_examples)))
        .union(hosted.select("label", F.array_union("words", "notice_words"), F.array_union("pairs", "notice_pairs"), share * HOSTED_WEIGHT / each))
    )
    model = LogisticRegression(regParam=0.001, maxIter=40, family="multinomial", weightCol="weight").fit(_featured(rows))
    top = F.round(F.array_max(F.slice(vector_to_array("probability"), 2, len(FAMILIES))), 4)
    unseen = model.transform(_featured(ordinary.where("unseen"))).select(F.percentile(top, F.lit(1 - FALSE_ALARMS), F.col("n")).alias("p")).first()["p"]
    return model, max(unseen or 0.0, 0.5)


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice: id, paragraph_number, family, probability, shared_pairs and the paragraph."""
    rows = written(_with_terms(paragraphs(docs, id_col, text_col)), "paragraph-terms")
    model, threshold = train(written(_ordinary(rows), "ordinary-terms"))
    chances = F.slice(vector_to_array("probability"), 2, len(FAMILIES))
    named = (
        model.transform(_featured(rows.where("line is not null")))
        .withColumn("chances", chances)
        .withColumn("probability", F.array_max("chances"))
        .where(F.col("probability") >= threshold)
        .withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES[1:])), F.array_position("chances", F.col("probability")).cast("int")))
    )
    shared = F.coalesce(*(F.when(F.col("family") == family, _shared(pairs)) for family, pairs in NOTICE_PAIRS.items()))
    confirmed = named.withColumn("shared_pairs", shared).where(F.col("shared_pairs") >= MIN_SHARED_PAIRS)
    line = F.col("line")
    return confirmed.select(line[id_col].alias(id_col), line["paragraph_number"].alias("paragraph_number"), "family", "probability", "shared_pairs", line["paragraph"].alias("paragraph"))
