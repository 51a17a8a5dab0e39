"""How the filters of a text corpus interact: what each removes, in every order they could run in.

Five filters are judged for every document: too few words (A), too few
different words (B), too many capitals (C), a symbol of menus and markup (D)
and a copy of a document with a smaller id (E). Copies are found with
compressed tries (:mod:`sponsornet.llm.text_tries`). What remains of a document
is a mask of the filters it fails, so all orders are worked out from counts of
masks instead of from documents.
"""

from __future__ import annotations

import json
from itertools import permutations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.llm.text_tries import TRIE_BYTES, TextTrie, range_of, shortest_separators

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

# Texts read to place each boundary between ranges.
SAMPLED_PER_RANGE = 20


def failed_alone(text: bytes, n_chars: int) -> int:
    """The mask of filters A to D that ``text`` fails; words are separated by ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * n_chars) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def text_separators(texts: DataFrame, ranges: int) -> list[bytes]:
    """At most ``ranges - 1`` prefixes that deal ``texts`` (one binary column) into ranges of about equal size.

    They are read off a sorted sample of ``SAMPLED_PER_RANGE`` texts a range,
    and only these prefixes reach the driver. The sample decides how even the
    ranges are, never the result.
    """
    rows = texts.count()
    wanted = ranges * SAMPLED_PER_RANGE
    sample = texts if rows <= wanted else texts.sample(fraction=wanted / rows, seed=11)
    column = texts.columns[0]

    def cut(batches):
        values = (v.as_py() for batch in batches for v in batch.column(0))
        found = list(shortest_separators(values, SAMPLED_PER_RANGE))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["prefix"])

    ordered = sample.distinct().coalesce(1).sortWithinPartitions(column)
    return sorted(bytes(r["prefix"]) for r in ordered.mapInArrow(cut, "prefix binary").collect())


class _Rows:
    """Output rows gathered into record batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.columns, self.size = schema, [[] for _ in schema], 0

    def add(self, *values, size: int = 0) -> None:
        for column, value in zip(self.columns, values):
            column.append(value)
        self.size += size + 100

    def batch(self) -> pa.RecordBatch:
        arrays = [pa.array(c, f.type) for c, f in zip(self.columns, self.schema)]
        self.columns, self.size = [[] for _ in self.schema], 0
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)


BATCH_BYTES = 16_000_000


def _settle(rows, out: _Rows, place):
    """Insert ``rows`` into tries; yields record batches in which every copy is settled.

    ``rows`` gives ``(text, id, part, n, mask)``, ``mask`` being a function
    that is called once per text, or no text for a row settled before. A row
    beaten by a smaller id fails the copy filter and loses its text. The
    smallest id of each text stays open: it comes out with its text, in the
    range that ``place`` names, when the trie is read out.
    """
    trie, last = TextTrie(), None
    for text, ident, part, n, mask in rows:
        if text is None or ident is None:
            out.add(None, None, ident, part, mask(), n)
        else:
            if trie.size > TRIE_BYTES and text != last:
                yield from _read_out(trie, out, place)
                trie = TextTrie()
            last = text
            node = trie.end_of(text)
            if node.terminal is None:
                node.terminal = [ident, {part: n}, mask()]
            else:
                smallest, parts, failed = node.terminal
                if ident == smallest:
                    parts[part] = parts.get(part, 0) + n
                elif ident > smallest:
                    out.add(None, None, ident, part, failed | COPY, n)
                else:
                    for beaten, rows_of_it in parts.items():
                        out.add(None, None, smallest, beaten, failed | COPY, rows_of_it)
                    node.terminal = [ident, {part: n}, failed]
        if out.size > BATCH_BYTES:
            yield out.batch()
    yield from _read_out(trie, out, place)
    yield out.batch()


def _read_out(trie: TextTrie, out: _Rows, place):
    for text, (ident, parts, failed) in trie.terminals():
        for part, n in parts.items():
            out.add(place(text), text, ident, part, failed, n, size=len(text))
            if out.size > BATCH_BYTES:
                yield out.batch()


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (a mask, filter A the lowest bit) and ``n`` rows of ``docs`` alike.

    A missing text or part is the empty string. Rows without an id have no
    order, so they are no copies and make none; rows that repeat an id and its
    text are no copies of each other and count as often as they occur.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                        F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    separators = text_separators(texts.select("text"), ranges)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"place int, text binary, doc_id {id_type}, part string, failed int, n long"

    def arrow_schema(ident: pa.DataType) -> pa.Schema:
        return pa.schema([("place", pa.int32()), ("text", pa.binary()), ("doc_id", ident), ("part", pa.string()),
                          ("failed", pa.int32()), ("n", pa.int64())])

    def opened(batches, read, place):
        first = next(batches, None)
        if first is None:
            return
        out = _Rows(arrow_schema(first.schema.field("doc_id").type))

        def rows():
            yield from read(first)
            for batch in batches:
                yield from read(batch)

        yield from _settle(rows(), out, place)

    def in_files(batches):
        def read(batch):
            for text, ident, part, n_chars in zip(*batch.columns):
                text, n_chars = text.as_py(), n_chars.as_py()
                yield text, ident.as_py(), part.as_py(), 1, lambda t=text, c=n_chars: failed_alone(t, c)

        return opened(batches, read, lambda text: range_of(text, separators))

    def in_ranges(batches):
        def read(batch):
            for _, text, ident, part, failed, n in zip(*batch.columns):
                yield text.as_py(), ident.as_py(), part.as_py(), n.as_py(), failed.as_py

        return opened(batches, read, lambda text: None)

    # Settled rows have no text and stay spread out by the task that settled them.
    settled_place = F.coalesce("place", F.spark_partition_id())
    return (texts.mapInArrow(in_files, columns)
            .withColumn("place", settled_place)
            .repartitionById(len(separators) + 1, "place").sortWithinPartitions("text")
            .mapInArrow(in_ranges, columns).select("doc_id", "part", "failed", "n"))


def _orders() -> F.Column:
    """Every order of the filters and each step in it: its filter's bit and the bits before."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "own": bit, "earlier": before})
            before |= bit
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>")


def filter_effects(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """What every filter removes at every step of every order, per part of the corpus.

    One row per ``part``, ``filter_order`` (120) and ``step`` (1 to 5) with the
    numbers of documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed before), ``unique_fails``
    (failing this filter alone), ``good_lost`` and ``toxic_lost`` (removed
    here though labelled good; removed here and labelled toxic), and
    ``shapley``: what the filter removes, summed over all orders. ``labels``
    has ``doc_id``, ``quality`` and ``toxic``; a document with several labels is
    good or toxic if any says so, one without labels is neither. Documents are
    handled as :func:`failed_filters` says; an empty table gives no rows.
    """
    marks = (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    n = F.col("n")
    masks = (failed_filters(docs, id_col, text_col, part_col).join(marks, "doc_id", "left")
             .groupBy("part", "failed")
             .agg(F.sum(n).alias("n"), F.sum(n * F.coalesce("good", F.lit(0))).alias("good"),
                  F.sum(n * F.coalesce("toxic", F.lit(0))).alias("toxic")))
    steps = masks.select("*", F.explode(_orders()).alias("at")).select("part", "failed", "n", "good", "toxic", "at.*")
    failed, own, earlier = F.col("failed"), F.col("own"), F.col("earlier")
    fails = failed.bitwiseAND(own) != 0
    gone = failed.bitwiseAND(earlier) != 0
    removed = fails & ~gone

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.col(value)).otherwise(F.lit(0)))

    # Of all orders, a filter comes first among the k that a document fails in one k-th.
    first_in = F.lit(len(list(permutations(FILTERS)))) / F.bit_count(failed)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(failed == own).alias("unique_fails"), total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, n * first_in.cast("long")).otherwise(F.lit(0))).alias("shapley"))
