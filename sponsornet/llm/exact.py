"""Exact duplicates by sorting the content itself.

Texts are compared after lower-casing the letters A-Z; a missing text counts
as empty. The order is that of the normalised content: its first characters,
then its SHA-256 digest. Spark samples splitters of that order (64 characters
and a digest each, so they stay small however long the texts are), deals the
documents into ranges and sorts each range, spilling to disk where needed.
Equal texts are then neighbours, and each text is compared in full with the
one before it. The document id is part of the order, so a text with very many
copies is spread over several ranges; the runs at the ranges' edges are joined
afterwards by comparing the edge texts.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsornet.session import materialize

SPLITTER_CHARS = 64


def fold_ascii_case(text):
    """``text`` with A-Z in lower case and null as the empty string."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    Columns: ``doc_id``, ``keep_id`` (the smallest or, with
    ``keep="largest"``, the largest id among equal texts), ``group_size``,
    ``kept`` (true once per text, also where a row is repeated with its id)
    and ``text_sha256`` of the normalised text. A null id sorts as the
    smallest. An empty table gives an empty result. Other columns of ``docs``
    are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    by_id = F.asc_nulls_first("doc_id") if keep == "smallest" else F.desc_nulls_last("doc_id")
    order = [F.col("head"), F.col("text_sha256"), by_id]
    texts = docs.select(F.col(id_col).alias("doc_id"), fold_ascii_case(F.col(text_col)).alias("text"))
    ranged = (texts.select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"),
                           F.left("text", F.lit(SPLITTER_CHARS)).alias("head"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("doc_id", "text", "text_sha256"))
    id_type = ranged.schema["doc_id"].dataType.simpleString()
    runs = materialize(ranged.mapInArrow(
        _compare_neighbours,
        f"doc_id {id_type}, text_sha256 string, part int, run long, starts boolean, keep_id {id_type}, "
        f"size long, edge struct<first:string,last:string,last_run:long,last_keep:{id_type},last_size:long>"))
    spans = _join_edges(runs)
    joined = runs.join(F.broadcast(spans), ["part", "run"], "left")  # at most two rows per range
    spanning = F.col("chain_size").isNotNull()
    return joined.select(
        "doc_id",
        F.when(spanning, F.col("chain_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("chain_size", "size").alias("group_size"),
        (F.col("starts") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256")


def _compare_neighbours(batches):
    """Runs of equal texts in one sorted range; holds ids and digests of the range, never its texts."""
    part = TaskContext.get().partitionId()
    ids, digests, starts = [], [], []
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(1)
        new = np.ones(len(text), dtype=bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        if last is None:
            first = text[0].as_py()
        else:
            new[0] = text[0].as_py() != last
        last = text[len(text) - 1].as_py()
        every = pa.array(np.arange(len(text)))
        ids.append(batch.column(0).take(every))  # copies, so that the batch and its texts can be freed
        digests.append(batch.column(2).take(every))
        starts.append(new)
    if not starts:
        return
    ids, digests, starts = pa.concat_arrays(ids), pa.concat_arrays(digests), np.concatenate(starts)
    run = np.cumsum(starts) - 1
    heads = np.flatnonzero(starts)
    size = np.bincount(run)
    edge = {"first": first, "last": last, "last_run": int(run[-1]),
            "last_keep": ids[int(heads[-1])].as_py(), "last_size": int(size[-1])}
    edge_type = pa.struct([("first", pa.string()), ("last", pa.string()), ("last_run", pa.int64()),
                           ("last_keep", ids.type), ("last_size", pa.int64())])
    for at in range(0, len(run), 10_000):
        cut = slice(at, at + 10_000)
        n = len(run[cut])
        edges = pa.array([edge if at == 0 else None] + [None] * (n - 1), type=edge_type)
        yield pa.RecordBatch.from_arrays(
            [ids[cut], digests[cut], pa.array(np.full(n, part, dtype=np.int32)), pa.array(run[cut]),
             pa.array(starts[cut]), ids.take(pa.array(heads[run[cut]])), pa.array(size[run[cut]]), edges],
            names=["doc_id", "text_sha256", "part", "run", "starts", "keep_id", "size", "edge"])


def _join_edges(runs: DataFrame) -> DataFrame:
    """The first and last run of each range, with the totals of the text they belong to.

    A run at the start of a range continues the previous range when both edge
    texts are equal. The windows hold two rows of numbers per range; the texts
    are compared in a join.
    """
    edges = runs.where(F.col("edge").isNotNull())
    in_order = Window.orderBy("part")
    numbered = edges.select("part", F.lag("part").over(in_order).alias("before"))
    firsts = edges.select("part", "keep_id", "size", F.col("edge.first").alias("first"), F.col("edge.last_run"),
                          F.col("edge.last_keep"), F.col("edge.last_size"))
    lasts = edges.select(F.col("part").alias("before"), F.col("edge.last").alias("last"))
    compared = (firsts.join(numbered, "part").join(lasts, "before", "left")
                .select("part", "keep_id", "size", "last_run", "last_keep", "last_size",
                        F.coalesce(F.col("first") == F.col("last"), F.lit(False)).alias("continues")))
    ends = compared.select("part", F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("run"), F.col("keep_id").alias("keep"), F.col("size"),
                 (~F.col("continues")).alias("leads")),
        F.when(F.col("last_run") > 0, F.struct(F.col("last_run").alias("run"), F.col("last_keep").alias("keep"),
                                               F.col("last_size").alias("size"), F.lit(True).alias("leads"))))
    ).alias("end")).where(F.col("end").isNotNull()).select("part", "end.*")
    chained = ends.withColumn("chain", F.sum(F.col("leads").cast("long")).over(Window.orderBy("part", "run")))
    whole = Window.partitionBy("chain").orderBy("part", "run").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return chained.select("part", "run", "leads", F.first("keep").over(whole).alias("chain_keep"),
                          F.sum("size").over(whole).alias("chain_size"))
