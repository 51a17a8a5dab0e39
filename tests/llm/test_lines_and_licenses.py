"""Repeated line runs and licence notices on texts made up for the tests."""

import os
import random
import re

from pyspark.sql import functions as F

from sponsornet.llm.licenses import MIN_OVERLAP, UNKNOWN, labelled_paragraphs, license_notices, telling_words
from sponsornet.llm.line_runs import drop_repeated_lines, repeated_lines

SCHEMA = "doc_id long, text string"


def plain_repeats(texts, min_words):
    """Lines inside a run of at least ``min_words`` words that also starts at an earlier place."""
    places = [(d, n, line) for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.split()]
    found = set()
    for i in range(len(places)):
        for j in range(i):
            k = words = 0
            while (i + k < len(places) and places[i + k][0] == places[i][0] and places[j + k][0] == places[j][0]
                   and places[i + k][2] == places[j + k][2]):
                words += len(places[i + k][2].split())
                k += 1
            if words >= min_words:
                found |= {places[i + m][:2] for m in range(k)}
    return found


def test_removed_lines_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(25)]
    passage = [rng.choice(pool) for _ in range(14)]
    texts = [None, "", " \n\n"]
    for _ in range(40):
        lines = [rng.choice(pool) for _ in range(rng.randint(0, 12))]
        if rng.random() < 0.5:
            at, start = rng.randint(0, len(lines)), rng.randint(0, 8)
            lines[at:at] = passage[start:start + rng.randint(1, 14)]
        if rng.random() < 0.3:
            lines.insert(rng.randint(0, len(lines)), "  ")
        texts.append("\n".join(lines))
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(1)
    for least in (5, 12, 20):
        got = {(r["doc_id"], r["n"]) for r in repeated_lines(frame, min_words=least).collect()}
        assert got == plain_repeats(texts, least), least


def test_texts_lose_later_copies_only(spark):
    passage = "\n".join(f"line {i} of a passage that is repeated word for word" for i in range(6))
    texts = [f"start\n{passage}\nend", f"other\n\n{passage}\nlast", "alone", None, f"{passage}\n{passage}"]
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(1).withColumn("removed", F.lit(1)).withColumn("n", F.lit(2))
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in drop_repeated_lines(frame).collect()}
    assert got == {0: (texts[0], 0), 1: ("other\n\nlast", 6), 2: ("alone", 0), 3: (None, 0), 4: ("", 12)}
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_a_repeated_row_keeps_its_first_copy(spark):
    passage = "\n".join(f"line {i} of a passage that is repeated word for word" for i in range(6))
    rows = [(1, passage), (1, passage), (1, f"other\n{passage}"), (None, f"{passage}\nlast"), (1, "a\nb\nc")]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sorted((r["text"], r["lines_removed"]) for r in got) == [
        ("", 6), ("a\nb\nc", 0), ("last", 6), (passage, 0), ("other", 6)]


def test_notices_are_found_and_other_paragraphs_left_alone(spark):
    texts = ["First line.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.\nThe end of the story.",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             "This library is distributed under the terms of the Apache License, Version 2.0.",
             "The license of the driver was lost in the city.", "A new version of the work is for the public.", None, "", "\n \n"]
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("license", F.lit("x"))
    got = {(r["doc_id"], r["paragraph"]): r["license"] for r in license_notices(frame).collect()}
    assert got == {(0, 1): "MIT", (1, 0): "Apache-2.0", (2, 0): "GPL-3.0", (3, 0): "CC-BY-NC", (4, 0): "Apache-2.0"}
    assert license_notices(frame.limit(0)).count() == 0


def test_wrapped_notices_are_found_once(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights")
    gpl = ("This program is free software: you can redistribute it and/or modify\n"
           "it under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    texts = [f"Title\n\n{mit}\n\nThe end.", f"{gpl}\n\nThe story begins here.", "# " + gpl.replace("\n", "\n# "),
             "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."]
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in rows) == [
        (0, "MIT"), (1, "GPL-3.0"), (2, "GPL-3.0"), (3, "Apache-2.0"), (3, "MIT")]
    assert all(r["notice"] in texts[r["doc_id"]] for r in rows)


def test_stored_documents_give_exactly_their_notices(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    wanted = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where("line rlike '(?i)licen[sc]e'").count()
    assert license_notices(docs).count() == wanted > 0


def test_every_possible_find_has_a_telling_word():
    telling = set(telling_words())
    for license, text in labelled_paragraphs():
        words = set(re.findall(r"[^\W_]+", text.lower()))
        if license != UNKNOWN:
            assert len(words - telling) < MIN_OVERLAP * len(words), text
