"""Repeated runs of lines across documents, by prefix doubling over the sequence of all lines.

Every line gets a number for its text. Prefix doubling then ranks the line
sequences that start at each position by their first 2, 4, 8... lines: two
positions have the same rank exactly if that many lines agree, so positions of
one rank form an interval of the suffix order with at least that common
prefix. A rank is the first position that has it, which makes "is there an
earlier copy" a comparison. Lines that occur once drop out before the first
doubling, and positions without a repeat drop out of each later one.

A run of lines is repeated text when it has at least ``min_words`` words.
Inside such a run every line lies in a shortest window of ``min_words`` words
that starts or ends inside the run, so looking these windows up finds all
maximal runs, however long, with a fixed number of rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsornet.session import materialize, materialize_counted, work_dir

WORD = r"[^\x20\x09-\x0D]+"


def numbered_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row``, ``doc_id`` and ``text``: every row with a number of its own that follows the table's order."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))


def numbered_lines(rows: DataFrame) -> DataFrame:
    """Every line with a word: ``row``, ``doc_id``, line number ``n``, position ``p``, text key and ``words``.

    Positions are consecutive within a row. The key is 128 bits of two hashes,
    so that different lines stay apart in very large corpora.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"),
                        lambda line, n: F.struct(n.alias("n"), line.alias("line")))
    worded = F.filter(lines, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))
    return (rows.select("row", "doc_id", F.explode(worded).alias("x")).withColumn("p", F.monotonically_increasing_id())
            .select("row", "doc_id", "x.n", "p",
                    F.struct(F.xxhash64("x.line"), F.xxhash64(F.lit(1), "x.line")).alias("key"),
                    F.regexp_count("x.line", F.lit(WORD)).alias("words")))


def _shortest_windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Windows ``(row, p, size)`` of repeated lines that reach ``min_words``, the shortest from and to every line."""
    in_doc = Window.partitionBy("run").orderBy("p")
    # Within a document, p minus its rank among the repeated lines is constant exactly along unbroken runs.
    unbroken = lines.withColumn("run", F.struct(
        "row", (F.col("p") - F.row_number().over(Window.partitionBy("row").orderBy("p"))).alias("shift")))

    def size(frame, nearest_first):
        words = F.collect_list("words").over(frame)
        words = words if nearest_first else F.reverse(words)
        counted = F.aggregate(words, F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")), lambda s, w: F.when(
            s["words"] >= min_words, s).otherwise(F.struct((s["words"] + w).alias("words"), (s["lines"] + 1).alias("lines"))))
        return F.when(counted["words"] >= min_words, counted["lines"])

    ahead = size(in_doc.rowsBetween(0, min_words - 1), True)
    behind = size(in_doc.rowsBetween(1 - min_words, 0), False)
    sized = unbroken.select("row", "p", ahead.alias("ahead"), behind.alias("behind"))
    return (sized.where(F.col("ahead").isNotNull()).select("row", "p", F.col("ahead").alias("size"))
            .union(sized.where(F.col("behind").isNotNull())
                   .select("row", F.col("p") - F.col("behind") + 1, F.col("behind"))).distinct())


def repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and line number ``n`` of every line in a later copy of a repeated run.

    A run is a sequence of lines of one document, blank ones aside, with at
    least ``min_words`` words that also occurs earlier in the table.
    """
    return _repeated(numbered_rows(docs, id_col, text_col), min_words).select("doc_id", "n")


def _repeated(rows: DataFrame, min_words: int) -> DataFrame:
    """``row``, ``doc_id`` and ``n`` of the lines that :func:`repeated_lines` finds in numbered rows."""
    lines = materialize(numbered_lines(rows))
    first = lines.groupBy("key").agg(F.min("p").alias("rank"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    kept = materialize(lines.join(first, "key").select("row", "doc_id", "n", "p", "words", "rank"))
    windows = materialize(_shortest_windows(kept, min_words))

    ranks, seen = materialize_counted(kept.select("p", "rank"))
    levels, length = [ranks.withColumn("length", F.lit(1))], 1
    while seen["rows"] and 2 * length <= min_words:
        # Windows stay inside unbroken runs of one document, so pairs that cross documents are never looked up.
        following = ranks.select((F.col("p") - length).alias("p"), F.col("rank").alias("next"))
        pairs = ranks.join(following, "p")
        shared = pairs.groupBy("rank", "next").agg(F.min("p").alias("first"), F.count(F.lit(1)).alias("copies"))
        ranks, seen = materialize_counted(pairs.join(shared.where("copies > 1"), ["rank", "next"])
                                          .select("p", F.col("first").alias("rank")))
        length *= 2
        levels.append(ranks.withColumn("length", F.lit(length)))
    ranked = reduce(DataFrame.union, levels)

    # Two overlapping windows of a ranked length identify a window of any size.
    part = F.greatest(*[F.when(F.col("size") >= 1 << k, 1 << k) for k in range(min_words.bit_length())], F.lit(1))
    looked_up = (windows.withColumn("length", part)
                 .join(ranked.withColumnRenamed("rank", "head"), ["p", "length"])
                 .withColumn("q", F.col("p") + F.col("size") - F.col("length"))
                 .join(ranked.select(F.col("p").alias("q"), "length", F.col("rank").alias("tail")), ["q", "length"]))
    # Positions follow the order in which rows were read; row numbers follow the table's.
    place = F.struct("row", "p")
    earliest = looked_up.groupBy("size", "head", "tail").agg(F.min(place).alias("first"))
    later = looked_up.join(earliest, ["size", "head", "tail"]).where(place > F.col("first"))
    covered = later.select(F.explode(F.sequence(F.col("p"), F.col("p") + F.col("size") - 1)).alias("p")).distinct()
    return kept.join(covered, "p").select("row", "doc_id", "n")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``doc_id``, ``text`` without later copies of repeated runs, and ``lines_removed``.

    A missing text stays missing. Rows that repeat an id are separate
    documents: the first copy of a repeated row keeps its text. An empty table
    gives an empty result; other columns are ignored.
    """
    # Stored, so that both reads below see the same row numbers.
    stored = f"{work_dir(docs.sparkSession, 'line-runs')}/rows"
    numbered_rows(docs, id_col, text_col).write.parquet(stored)
    texts = docs.sparkSession.read.parquet(stored)
    removed = _repeated(texts, min_words).groupBy("row").agg(F.collect_set("n").alias("removed"))
    left = F.filter(F.split("text", "\n"), lambda _, n: ~F.array_contains("removed", n))
    return texts.join(removed, "row", "left").select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"))
