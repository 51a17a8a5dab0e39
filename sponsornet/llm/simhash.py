"""Near duplicates by SimHash fingerprints, joined by ball hashing that meets in the middle.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it. Two fingerprints within ``distance`` bits of each
other share at least one variant within half that distance of both. So every
fingerprint emits all its variants within half the distance; variants are
brought together by their leading bits, each block expands the remaining bits
itself, and equal variants meet after a sort. All fingerprints that meet at
one variant are within ``distance`` of each other, so linking each to the
smallest of them loses no connection and never lists the pairs of a group.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.llm.components import components
from sponsornet.session import materialize, materialize_counted

HASH_SEED = 42
BITS = 64
# Variants that one block expands at a time: 8 bytes each, sorted in a task's memory.
BLOCK_VARIANTS = 2_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of ``text``'s word shingles; 0 without words.

    Words are separated by ASCII white space and compared after lower-casing
    A-Z. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - k].tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[k - 1:] - 1).tolist())])
    n = len(starts)
    set_bits = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 4096):
        part = np.frombuffer(hashes, dtype=np.uint8)[at * 8:(at + 4096) * 8]
        set_bits += np.unpackbits(part.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""
    def hashed(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def flips(bits: int, most: int) -> list[int]:
    """Masks that flip at most ``most`` of the lowest ``bits`` bits."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]


def fingerprint_links(distinct: DataFrame, count: int, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints connected at ``distance`` or fewer bits.

    ``distinct`` holds each fingerprint once, ``count`` says how many. The
    number of leading bits that name a block grows with the logarithm of
    ``count``, so that a block's variants fit in a task. ``distance`` must be
    even: only then are all fingerprints that meet at a variant linked.
    """
    if distance % 2:
        raise ValueError(f"distance must be even, not {distance}")
    half = distance // 2
    variants = max(1, count) * len(flips(BITS, half))
    lead = min(24, max(3, math.ceil(math.log2(variants / BLOCK_VARIANTS))) if variants > BLOCK_VARIANTS else 3)
    rest = BITS - lead
    emitted = F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(m.bit_count()).alias("used"))
                                  for m in flips(lead, half)]))
    sent = (distinct.select("fingerprint", emitted.alias("v"))
            .select((F.shiftrightunsigned("fingerprint", rest).bitwiseXOR(F.col("v.mask"))).alias("block"),
                    "fingerprint", F.col("v.used").alias("used")))
    masks = [np.array(flips(rest, half - used), dtype=np.uint64) for used in range(half + 1)]

    def meet(block: pd.DataFrame) -> pd.DataFrame:
        values = block["fingerprint"].to_numpy().view(np.uint64)
        used = block["used"].to_numpy()
        a, b = _links_in_block(values, used, masks, rest, distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return sent.groupBy("block").applyInPandas(meet, "a long, b long").distinct()


def _links_in_block(values, used, masks, rest, distance):
    """Links between the fingerprints of one block; a crowded block is expanded slice by slice."""
    found = []
    low = np.uint64((1 << rest) - 1)
    total = sum(int((used == u).sum()) * len(m) for u, m in enumerate(masks))
    slices = max(1, math.ceil(total / BLOCK_VARIANTS))
    cut = max(0, math.ceil(math.log2(slices)))
    for piece in range(1 << cut):
        variants, source = [], []
        for u, m in enumerate(masks):
            own = np.flatnonzero(used == u)
            for some in np.array_split(own, max(1, math.ceil(len(own) * len(m) / BLOCK_VARIANTS))):
                made = (values[some] & low)[:, None] ^ m[None, :]
                if cut:
                    row, col = np.nonzero((made >> np.uint64(rest - cut)) == np.uint64(piece))
                    variants.append(made[row, col])
                    source.append(some[row])
                else:
                    variants.append(made.ravel())
                    source.append(np.repeat(some, len(m)))
        variants, source = np.concatenate(variants), np.concatenate(source)
        if len(variants) < 2:
            continue
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            continue
        at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
        hit = shared[at] == variants
        group, member = at[hit], values[source[hit]]
        smallest = np.full(len(shared), np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(smallest, group, member)
        pairs = np.unique(np.stack([member, smallest[group]], axis=1), axis=0)
        apart = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1])
        found.append(pairs[(apart > 0) & (apart <= distance)])
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    pairs = np.unique(np.concatenate(found), axis=0)
    return pairs[:, 0].copy(), pairs[:, 1].copy()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest document id reachable over links.
    Missing and blank texts have fingerprint 0 and are linked like any other.
    Null ids are ignored as component ids unless a component has no other. An
    empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    hashed = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct, seen = materialize_counted(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = components(fingerprint_links(distinct.select("fingerprint"), seen["rows"], distance))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    in_groups = rooted.where(F.col("root").isNotNull())
    smallest = in_groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = (rooted.join(smallest, "root", "left")
             .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return (hashed.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
