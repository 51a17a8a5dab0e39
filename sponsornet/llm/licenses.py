"""Licence notices in texts: a paragraph classifier whose finds are confirmed against known notices.

A logistic regression over hashed words and word pairs is trained on the
labelled paragraphs below and scores the lines of every document, alone and
joined with the next ones of their paragraph, since notices are often wrapped.
The least probability that counts as a find is calibrated on paragraphs the
classifier has not seen. A find must also contain most words of a known notice
of the same licence.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Words that ordinary paragraphs use too, the most frequent ones first.
COMMON_WORDS = ("the of and to a in is it you for with this be as are by or not all any may can 1 2 3 4 0 use under person "
                "work free public general copy later source code version available files file forms released either terms "
                "software except project program library original").split()
# Share of a known notice's words that a find must contain.
MIN_OVERLAP = 0.7
HASHED_FEATURES = 1 << 15
# Most lines that a wrapped notice is looked for in; at 40 characters a line, the longest known one takes four.
MAX_LINES = 4

# Licence (SPDX identifier) and a notice that names it; "unknown" for paragraphs that are no notice.
LABELLED = """
MIT | Released under the MIT License.
MIT | Licensed under the MIT license.
MIT | This project is available under the terms of the MIT License.
MIT | SPDX-License-Identifier: MIT
MIT | Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
Apache-2.0 | Licensed under the Apache License, Version 2.0.
Apache-2.0 | Released under the Apache License 2.0.
Apache-2.0 | SPDX-License-Identifier: Apache-2.0
Apache-2.0 | You may not use this file except in compliance with the Apache License, Version 2.0.
GPL-3.0 | This work is licensed under the GNU General Public License, version 3.
GPL-3.0 | Licensed under the GNU GPL v3.
GPL-3.0 | SPDX-License-Identifier: GPL-3.0-or-later
GPL-3.0 | You can redistribute it under the terms of the GNU General Public License, either version 3 or any later version.
GPL-2.0 | This program is licensed under the GNU General Public License, version 2.
GPL-2.0 | SPDX-License-Identifier: GPL-2.0-only
GPL-2.0 | Licensed under the GNU GPL v2.
LGPL | This library is licensed under the GNU Lesser General Public License.
LGPL | SPDX-License-Identifier: LGPL-2.1-or-later
LGPL | Licensed under the LGPL.
AGPL-3.0 | Licensed under the GNU Affero General Public License, version 3.
AGPL-3.0 | SPDX-License-Identifier: AGPL-3.0-only
BSD | Redistribution and use in source and binary forms, with or without modification, are permitted
BSD | Released under the BSD license.
BSD | Licensed under the 3-clause BSD License.
BSD | SPDX-License-Identifier: BSD-3-Clause
MPL-2.0 | This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
MPL-2.0 | Licensed under the Mozilla Public License 2.0.
MPL-2.0 | SPDX-License-Identifier: MPL-2.0
CC-BY | This work is licensed under a Creative Commons Attribution 4.0 International License.
CC-BY | Licensed under CC BY 4.0.
CC-BY-SA | Licensed under CC BY-SA 4.0.
CC-BY-SA | This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.
CC-BY-NC | Licensed under CC BY-NC 4.0.
CC-BY-NC | This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.
CC0 | Released into the public domain under CC0 1.0.
CC0 | To the extent possible under law, the author has waived all copyright under CC0.
unknown | The licence plate of the car was hard to read.
unknown | She renewed her driving license in the public office last week.
unknown | The general version of the story is known to the public.
unknown | Version 2.0 of the report is available to all members.
unknown | All of the work was done under the old bridge.
unknown | The terms of the contract were read out to any person in the room.
unknown | This is the end of the first part of the book.
unknown | The bank lost its license and closed in May.
unknown | He released the dog and it ran to the water.
unknown | The software was slow and the files were lost.
unknown | A common creative idea is to begin with the end.
unknown | Permission to enter was granted by the guard.
unknown | The Apache people live in the south west.
unknown | Students of MIT built a small boat.
unknown | Copies of the letter were sent to the office and to the press.
unknown | Use of the pool is free for guests, with or without a ticket.
unknown | In the original form the song had four parts.
unknown | The project is late and over its budget.
unknown | Public transport is free on the first day of the month.
unknown | A person may not enter the park after dark.
"""


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _with_features(rows: DataFrame) -> DataFrame:
    """``rows`` of ``words`` with hashed counts of the words and of neighbouring pairs."""
    pairs = F.filter(F.zip_with("words", F.expr("slice(words, 2, size(words))"), lambda a, b: F.concat(a, F.lit(" "), b)),
                     lambda pair: pair.isNotNull())
    return HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="terms", outputCol="features").transform(
        rows.withColumn("terms", F.concat("words", pairs)))


def labelled_paragraphs() -> list[tuple[str, str]]:
    return [tuple(part.strip() for part in line.split("|")) for line in LABELLED.strip().split("\n")]


def telling_words() -> list[str]:
    """Words of which every find has at least one.

    A find may lack a few words of its known notice, but no more than
    ``MIN_OVERLAP`` leaves over; one word more than that from each notice is
    therefore enough to look for. The rarer a word is in ordinary
    paragraphs, the sooner it is taken, so that few of them have any.
    """
    notices = [set(re.findall(r"[^\W_]+", text.lower())) for name, text in labelled_paragraphs() if name != UNKNOWN]
    shared = Counter(word for words in notices for word in words)
    rank = {word: len(COMMON_WORDS) - n for n, word in enumerate(COMMON_WORDS)}
    chosen = set()
    for words in notices:
        may_lack = len(words) - math.ceil(MIN_OVERLAP * len(words))
        chosen |= set(sorted(words, key=lambda word: (rank.get(word, 0), -shared[word], word))[:may_lack + 1])
    return sorted(chosen)


def labelled_rows(spark: SparkSession) -> DataFrame:
    """The labelled paragraphs with their features; ``label`` numbers the licences by name."""
    names = sorted({name for name, _ in labelled_paragraphs()})
    rows = F.explode(F.array(*[F.struct(F.lit(float(names.index(name))).alias("label"), F.lit(text).alias("text"),
                                        F.lit(n).alias("n")) for n, (name, text) in enumerate(labelled_paragraphs())]))
    return _with_features(spark.range(0, 1, 1, 1).select(rows.alias("x")).select("x.*", _words(F.col("x.text")).alias("words")))


def train(spark: SparkSession) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the least probability of a find.

    The probability lies halfway between the highest that any unknown
    paragraph gets for a licence and the median of the right licences, each
    scored by a classifier trained without it.
    """
    rows = labelled_rows(spark).cache()
    learner = LogisticRegression(regParam=0.002, maxIter=60)
    other = float(sorted({name for name, _ in labelled_paragraphs()}).index(UNKNOWN))
    unknown, known = [0.0], []
    for fold in range(3):
        held = F.col("n") % 3 == fold
        scored = learner.fit(rows.where(~held)).transform(rows.where(held))
        for label, probability in scored.select("label", vector_to_array("probability")).collect():
            best = max(p for i, p in enumerate(probability) if i != other)
            if label == other:
                unknown.append(best)
            else:
                known.append(probability[int(label)] if label < len(probability) else 0.0)
    model = learner.fit(rows)
    rows.unpersist()
    least = (max(unknown) + sorted(known)[len(known) // 2]) / 2
    return model, min(max(least, max(unknown)), 0.9)


def _passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every 1 to ``MAX_LINES`` lines of a paragraph that have a telling word, with ``row``, first line and ``lines``."""
    telling = rf"(?:^|[^\p{{L}}\p{{N}}])(?:{'|'.join(telling_words())})(?:$|[^\p{{L}}\p{{N}}])"
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.split(text_col, "\n").alias("text_lines"))
    # 2: a telling word, 1: other words, 0: the end of a paragraph.
    marked = split.withColumn("marks", F.transform("text_lines", lambda line: F.when(F.lower(line).rlike(telling), 2).when(
        line.rlike(r"[\p{L}\p{N}]"), 1).otherwise(0))).where(F.array_contains("marks", 2))

    def passages(size):
        def passage(line, n):
            marks = F.slice("marks", n + 1, F.lit(size))
            fits = (F.size(marks) == size) & (F.array_max(marks) == 2) & (F.array_min(marks) > 0)
            return F.when(fits, F.struct(n.alias("paragraph"), F.lit(size).alias("lines")))
        return F.filter(F.transform("marks", passage), lambda x: x.isNotNull())

    places = F.concat(*[passages(size) for size in range(1, MAX_LINES + 1)])
    cut = F.transform(places, lambda x: F.struct(x["paragraph"].alias("paragraph"), x["lines"].alias("lines"), F.array_join(
        F.slice("text_lines", x["paragraph"] + 1, x["lines"]), "\n").alias("notice")))
    return marked.select("row", "doc_id", F.explode(cut).alias("x")).select("row", "doc_id", "x.*")


def _apart(finds: DataFrame) -> DataFrame:
    """The finds of each row that share no line: single lines first, then those closest to a known notice."""
    fields = ["paragraph", "license", "probability", "overlap", "notice"]
    ordered = F.sort_array(F.collect_list(F.struct(
        (F.col("lines") > 1).alias("wrapped"), (-F.col("overlap")).alias("far"), "lines", *fields)))
    grouped = finds.groupBy("row").agg(F.first("doc_id").alias("doc_id"), ordered.alias("finds"))

    def add(chosen, x):
        shared = F.exists(chosen, lambda y: (x["paragraph"] < y["paragraph"] + y["lines"])
                          & (y["paragraph"] < x["paragraph"] + x["lines"]))
        return F.when(shared, chosen).otherwise(F.concat(chosen, F.array(x)))

    chosen = F.aggregate("finds", F.slice("finds", 1, 0), add)
    return grouped.select("doc_id", F.explode(chosen).alias("x")).select("doc_id", *[f"x.{name}" for name in fields])


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice in ``docs``, on one line or wrapped over up to ``MAX_LINES``.

    Columns: ``doc_id``, ``paragraph`` (its first line, from 0), ``license``,
    ``probability``, ``overlap`` with the closest known notice, and
    ``notice``, its lines. Missing and blank texts have none; an
    empty table gives an empty result; other columns are ignored. Repeated
    rows are reported as often as they come.
    """
    model, least = train(docs.sparkSession)
    names = sorted({name for name, _ in labelled_paragraphs()})
    paragraphs = _passages(docs, id_col, text_col).withColumn("words", _words(F.col("notice")))
    # Exploding the one set of probabilities keeps Spark from moving later filters, and with them the classifier, below
    # the choice of paragraphs.
    scored = model.transform(_with_features(paragraphs)).select(
        "row", "doc_id", "paragraph", "lines", "notice", "words", F.explode(F.array(vector_to_array("probability"))).alias("p"))
    best = scored.withColumn("probability", F.array_max("p")).where(F.col("probability") >= least)
    named = (best.withColumn("license", F.get(F.array(*map(F.lit, names)), F.array_position("p", F.col("probability")).cast("int") - 1))
             .where(F.col("license") != UNKNOWN))
    known = F.array(*[F.struct(F.lit(name).alias("license"), _words(F.lit(text)).alias("words"))
                      for name, text in labelled_paragraphs() if name != UNKNOWN])
    same = F.filter(known, lambda k: k["license"] == F.col("license"))
    shares = F.transform(same, lambda k: F.size(F.array_intersect(k["words"], F.col("words"))) / F.size(F.array_distinct(k["words"])))
    return _apart(named.withColumn("overlap", F.array_max(shares)).where(F.col("overlap") >= MIN_OVERLAP))
