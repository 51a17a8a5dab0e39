"""Applying per-document verdicts: the documents that stay, with all their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.llm.exact import exact_copies, fold_ascii_case
from sponsornet.llm.quality import quality_verdicts
from sponsornet.llm.simhash import near_duplicates


def without(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``rejected.doc_id``; rows without an id stay."""
    gone = rejected.select(F.col("doc_id").alias("rejected_id"))
    return docs.join(gone, docs[id_col] == gone["rejected_id"], "left_anti")


def drop_poor_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`quality_verdicts` keeps."""
    return without(docs, quality_verdicts(docs, id_col, text_col).where(~F.col("kept")), id_col)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """One document per text, as :func:`exact_copies` chooses it.

    Rows that repeat an id and its text are reduced to one. Rows without an
    id are only compared with each other.
    """
    verdicts = exact_copies(docs, id_col, text_col, keep)
    by_id = verdicts.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    left = without(docs, by_id.where(~F.col("kept")), id_col)
    if by_id.where(F.col("rows") > 1).isEmpty():
        return left
    key = "normalised_text_key"
    return (left.withColumn(key, F.sha2(fold_ascii_case(F.col(text_col)), 256))
            .dropDuplicates([id_col, key]).drop(key))


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group that :func:`near_duplicates` finds."""
    groups = near_duplicates(docs, shingle_words, distance, id_col, text_col)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")), id_col)
