"""The operators applied to the stored tables.

Each function takes ``(spark, location)``, where ``location`` holds one
Parquet dataset per table (``documents.parquet``, ``pages.parquet``, ...), and
works on every row and whole text. Tokenizer files are looked up in
``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsornet.llm.exact import exact_copies
from sponsornet.llm.filter_audit import filter_effects
from sponsornet.llm.html_blocks import extract_text
from sponsornet.llm.jaccard import jaccard_components
from sponsornet.llm.licenses import license_notices
from sponsornet.llm.line_runs import drop_repeated_lines
from sponsornet.llm.packing import pack
from sponsornet.llm.piece_counts import token_counts
from sponsornet.llm.quality import quality_verdicts
from sponsornet.llm.simhash import near_duplicates
from sponsornet.llm.word_bpe import encode_and_decode


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack(_table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Which document stays for each distinct text, the newest (largest id) of equal ones."""
    return exact_copies(_table(spark, location, "documents"), keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return quality_verdicts(_table(spark, location, "documents"))


def simhash_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups: four-word shingles, fingerprints at most four bits apart."""
    return near_duplicates(_table(spark, location, "documents"), shingle_words=4, distance=4)


def document_token_counts(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 4,096 tokens."""
    return token_counts(_table(spark, location, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_text(_table(spark, location, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    coded = encode_and_decode(_table(spark, location, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Every paragraph of the documents that is a licence notice, with the licence it names."""
    return license_notices(_table(spark, location, "documents"))


def documents_without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without later copies of line runs of 50 or more words that occur before."""
    return drop_repeated_lines(_table(spark, location, "documents"), min_words=50)


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What five document filters remove, alone and after each other, per language and order of the filters."""
    return filter_effects(_table(spark, location, "documents"), _table(spark, location, "labels"))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return jaccard_components(_table(spark, location, "documents"), shingle_words=5, percent=80)
