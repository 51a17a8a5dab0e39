"""Documents that share most of their word shingles, by a prefix join over groups.

Shingles have one order for the whole corpus, rare ones first. Two sets as
similar as asked for must share a shingle among the first few of both, so only
these prefixes are indexed. Sets of equal size and equal prefix are one group;
sizes and positions rule out most pairs of groups. What is left is expanded to
its members, checked on small bitmaps that only rule out pairs too far apart,
and then compared in full.

Only connections matter to the result, not pairs. So every set is first compared
with one promising partner: of the sets that share a prefix shingle, the one in
which it stands earliest has the fewest rare shingles of its own and is close to
the others. Afterwards only pairs whose sides are still unconnected are
compared. A crowd of thousands of near copies costs about one comparison each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.llm.components import components
from sponsornet.llm.shingle_sets import Shingles, mix, set_name
from sponsornet.operators.common import broadcast_if_small
from sponsornet.session import materialize, materialize_counted

# Every set gives one in SAMPLED of its shingles to the estimate of which are frequent. The estimate sets
# the order of shingles, and so the length of the lists to join; any order gives the same result.
SAMPLED = 16
FREQUENT_SAMPLES = 4
# The most frequent shingles that tasks know, 9 bytes each.
FREQUENT = 1_000_000
# Index entries that one task sorts in memory, 24 bytes each.
BLOCK_ENTRIES = 500_000
# Index entries that a task gathers before it deals them out to the blocks.
DEALT_ENTRIES = 150_000
# Marks an entry that names a member of a group instead of a place in a prefix.
MEMBER = -1


def prefix_length(size, percent: int):
    """How many leading shingles a set of ``size`` must show to every set it may be linked to."""
    return size - -(-percent * size // 100) + 1


def overlap_needed(a: F.Column, b: F.Column, percent: int) -> F.Column:
    """Shared shingles that sets of sizes ``a`` and ``b`` need to be linked."""
    return F.ceil(percent * (a + b) / (100 + percent))


def bitmap(items: np.ndarray) -> bytes:
    """For at least as many cells as there are ``items``, whether an odd number of them falls into each.

    Two sets' bitmaps differ in at most as many cells as the sets have items
    that are not shared.
    """
    cells = 1 << max(6, len(items).bit_length())
    counts = np.bincount((items & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of items that the sets with bitmaps ``a`` and ``b`` surely do not share."""
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if len(a) > len(b):
        a, b = b, a
    folded = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return int(np.bitwise_count(a ^ folded).sum())


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sized(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every row's id, number of shingles, set name, bitmap, and a sample of its shingles."""
    def measure(batches):
        shingles = Shingles(shingle_words)
        for batch in batches:
            sizes, names, bits, samples = [], [], [], []
            for text in batch.column(1):
                items = shingles(text.as_py())
                bits.append(bitmap(items))
                name = set_name(items)
                sizes.append(len(items))
                names.append(name)
                samples.append(items[mix(items ^ np.uint64(name)) % np.uint64(SAMPLED) == 0])
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in samples])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), _long(np.array(names, dtype=np.uint64)),
                 pa.array(bits, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), _long(np.concatenate([*samples, np.empty(0, np.uint64)])))],
                names=["doc_id", "size", "name", "bits", "sampled"])

    return docs.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, size int, name long, "
                                    "bits binary, sampled array<long>")


def _frequent(sized: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, and the binary magnitude of each one's frequency."""
    counted = (sized.select(F.explode("sampled").alias("item")).groupBy("item").count()
               .where(F.col("count") >= FREQUENT_SAMPLES).orderBy(F.desc("count"), "item").limit(FREQUENT))
    table = counted.select("item", F.floor(F.log2("count")).cast("byte").alias("level")).toArrow()
    items = table["item"].to_numpy().view(np.uint64)
    order = np.argsort(items)
    return items[order], table["level"].to_numpy()[order]


def rare_first(items: np.ndarray, frequent: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """``items`` (ascending) in the corpus order: rare ones, then frequent ones by magnitude; by hash within each."""
    if not len(frequent):
        return items
    at = np.minimum(np.searchsorted(frequent, items), len(frequent) - 1)
    level = np.where(frequent[at] == items, levels[at], 0)
    return items[np.argsort(level, kind="stable")] if level.any() else items


def _prefix_lists(docs: DataFrame, shingle_words: int, percent: int, frequent, levels, blocks: int) -> DataFrame:
    """The lists of groups that share a prefix shingle, and the members of every group.

    Columns ``item``, ``owner``, ``size`` and ``place``: the group ``owner`` has
    shingle ``item`` at ``place`` of its prefix; or, with place ``MEMBER``, set
    ``owner`` belongs to group ``item``. Lists of one group, and groups without
    another of comparable size in the list, are left out.
    """
    def index(batches):
        shingles = Shingles(shingle_words)
        seen: set[int] = set()
        found, waiting = [], 0
        for batch in batches:
            for text in batch.column(0):
                items = shingles(text.as_py())
                name = set_name(items)
                if not len(items) or name in seen:
                    continue
                seen.add(name)
                prefix = rare_first(items, frequent, levels)[:prefix_length(len(items), percent)].copy()
                found.append((prefix, set_name(np.append(prefix, np.uint64(len(items)))), name, len(items)))
                waiting += len(prefix) + 1
                if waiting >= DEALT_ENTRIES:
                    yield deal(*zip(*found))
                    found, waiting = [], 0
            if len(seen) > 1_000_000:
                seen.clear()
        if found:
            yield deal(*zip(*found))

    def deal(prefixes, groups, names, sizes):
        groups, names, sizes = np.array(groups, np.uint64), np.array(names, np.uint64), np.array(sizes, np.int32)
        lengths = np.array([len(p) for p in prefixes])
        item = np.concatenate([*prefixes, groups])
        owner = np.concatenate([np.repeat(groups, lengths), names])
        size = np.concatenate([np.repeat(sizes, lengths), sizes])
        place = np.concatenate([*[np.arange(n, dtype=np.int32) for n in lengths],
                                np.full(len(names), MEMBER, dtype=np.int32)])
        block = ((item >> np.uint64(20)) % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        present, first = np.unique(block[order], return_index=True)
        cuts = np.split(order, first[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(present), *[pa.array([column[cut].tobytes() for cut in cuts], pa.binary())
                                  for column in (item, owner, size, place)]],
            names=["block", "item", "owner", "size", "place"])

    def gather(batches):
        parts = [[], [], [], []]
        for batch in batches:
            for column, kept, dtype in zip(batch.columns[1:], parts, (np.uint64, np.uint64, np.int32, np.int32)):
                kept.extend(np.frombuffer(v.as_py(), dtype=dtype) for v in column)
        if not parts[0]:
            return
        item, owner, size, place = (np.concatenate(p) for p in parts)
        del parts
        order = np.argsort(item)
        same = item[order[1:]] == item[order[:-1]]
        repeated = np.zeros(len(order), dtype=bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        order = order[repeated | (place[order] == MEMBER)]
        order = order[np.lexsort((owner[order], size[order], item[order]))]
        item, owner, size, place = item[order], owner[order], size[order], place[order]
        new = np.ones(len(item), dtype=bool)  # tasks that read copies of a set name it once each
        new[1:] = (item[1:] != item[:-1]) | (owner[1:] != owner[:-1])
        item, owner, size, place = item[new], owner[new], size[new], place[new]
        near = (item[1:] == item[:-1]) & (100 * size[:-1].astype(np.int64) >= percent * size[1:].astype(np.int64))
        kept = place == MEMBER
        kept[1:] |= near
        kept[:-1] |= near
        for at in range(0, len(item), 200_000):
            some = np.flatnonzero(kept[at:at + 200_000]) + at
            yield pa.RecordBatch.from_arrays([_long(item[some]), _long(owner[some]), pa.array(size[some]),
                                              pa.array(place[some])], names=["item", "owner", "size", "place"])

    return (docs.select("text").mapInArrow(index, "block int, item binary, owner binary, size binary, place binary")
            .repartitionById(blocks, "block").mapInArrow(gather, "item long, owner long, size int, place int"))


def _may_link(percent: int) -> F.Column:
    """Whether a shared prefix shingle leaves groups ``a`` and ``b`` enough shingles behind it to be linked."""
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return rest >= overlap_needed(F.col("a.size"), F.col("b.size"), percent)


def _partners(entries: DataFrame, percent: int) -> DataFrame:
    """Each group's most promising partner: of the first groups of its lists, the one it shares most lists with."""
    first = entries.groupBy("item").agg(F.min_by(F.struct("owner", "size", "place"), F.struct("place", "owner")).alias("f"))
    pairs = (entries.alias("a").join(first.select("item", "f.*").alias("b"), "item")
             .where((F.col("a.owner") != F.col("b.owner")) & _may_link(percent))
             .groupBy(F.col("a.owner").alias("group"), F.col("b.owner").alias("partner")).count())
    return pairs.groupBy("group").agg(F.max_by("partner", F.struct("count", "partner")).alias("partner"))


def _open_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups ``(a, a_root, b, b_root)`` that may be linked and lie in different components.

    ``entries`` has each group once per component (``root``) of its members. In
    each list only groups outside the list's largest component are joined to
    the rest, so a list that one component fills costs nothing.
    """
    roots = entries.groupBy("item", "root").count()
    largest = (roots.groupBy("item").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    divided = entries.join(largest, "item")
    a, b = divided.where("root != main").alias("a"), divided.alias("b")
    first = F.struct("a.owner", "a.root") < F.struct("b.owner", "b.root")
    # Both sides of a pair may lie outside the largest component; it is then met from one of them.
    once = first | (F.col("b.root") == F.col("b.main"))
    left, right = F.struct("a.owner", "a.root"), F.struct("b.owner", "b.root")
    return (a.join(b, "item").where((F.col("a.root") != F.col("b.root")) & once & _may_link(percent))
            .select(F.when(first, left).otherwise(right).alias("l"), F.when(first, right).otherwise(left).alias("r")).distinct()
            .select(F.col("l.owner").alias("a"), F.col("l.root").alias("a_root"),
                    F.col("r.owner").alias("b"), F.col("r.root").alias("b_root")))


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """The shingles of the ``wanted`` sets (``doc_id``, ``name``), read again from one document each."""
    def read(batches):
        shingles = Shingles(shingle_words)
        for batch in batches:
            rows = [(name.as_py(), shingles(text.as_py())) for text, name in zip(*batch.columns)]
            # Another text under the same id is not the one asked for.
            rows = [(name, items) for name, items in rows if set_name(items) == name % (1 << 64)]
            yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in rows], pa.int64()),
                                              pa.array([items.tobytes() for _, items in rows], pa.binary())],
                                             names=["name", "items"])

    w = broadcast_if_small(wanted.withColumnRenamed("doc_id", "wanted_id"))
    texts = docs.join(w, docs["doc_id"].eqNullSafe(w["wanted_id"])).select("text", "name")
    return texts.mapInArrow(read, "name long, items binary")


def _both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` of names with ``column`` of each side, as ``a_value`` and ``b_value``."""
    return (pairs.join(values.select(F.col("name").alias("a"), F.col(column).alias("a_value")), "a")
            .join(values.select(F.col("name").alias("b"), F.col(column).alias("b_value")), "b")
            .select("a", "b", "a_value", "b_value"))


def _keeping(pairs: DataFrame, similar) -> DataFrame:
    """The ``(a, b)`` for which ``similar`` holds of both values."""
    def compare(batches):
        for batch in batches:
            keep = [similar(a.as_py(), b.as_py()) for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(compare, "a long, b long")


def _linked(pairs: DataFrame, known: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` of set names whose sets are similar enough; ``known`` has each set's bitmap and one document."""
    def close(a, b):
        (a_size, a_bits), (b_size, b_bits) = a.values(), b.values()
        needed = -(-percent * (a_size + b_size) // (100 + percent))
        return least_difference(a_bits, b_bits) <= a_size + b_size - 2 * needed

    def alike(a, b):
        both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]), kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= percent * (len(both) - shared)

    sketches = known.select("name", F.struct("size", "bits").alias("sketch"))
    left = materialize(_keeping(_both(pairs, sketches, "sketch"), close))
    names = left.select(F.col("a").alias("name")).union(left.select("b")).distinct()
    sets = materialize(_full_sets(docs, known.select("doc_id", "name").join(names, "name"), shingle_words))
    return materialize(_keeping(_both(left, sets, "items"), alike))


def jaccard_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of ``shingle_words``-word shingles
    share at least ``percent`` of a hundred of their union; ``component_id`` is
    the smallest id reachable over links, the document's own included. Missing
    and blank texts have no shingles and are linked with nothing. Null ids count
    only where a component has no other; repeated rows share a component. An
    empty table gives an empty result; other columns are ignored. Shingles and
    sets are known by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    entries_of = F.sum(F.floor(F.col("size") * (100 - percent) / 100) + 2)
    sized, seen = materialize_counted(_sized(rows, shingle_words), entries=F.coalesce(entries_of, F.lit(0)))
    frequent, levels = _frequent(sized)
    blocks = max(1, math.ceil(seen["entries"] / BLOCK_ENTRIES))
    lists = materialize(_prefix_lists(rows, shingle_words, percent, frequent, levels, blocks))
    members = lists.where(F.col("place") == MEMBER).select(F.col("item").alias("group"), F.col("owner").alias("name"), "size")
    heads = members.groupBy("group").agg(F.min("name").alias("head"), F.max("size").alias("size"), F.count("*").alias("n"))
    # The members of a group share their whole prefix: a list of its own.
    entries = lists.where(F.col("place") != MEMBER).unionByName(
        heads.where("n > 1").select(F.col("group").alias("item"), F.col("group").alias("owner"), "size", F.lit(0).alias("place")))

    touched = entries.select(F.col("owner").alias("group")).distinct()
    members = materialize(members.join(touched, "group", "left_semi"))
    known = materialize(sized.join(members.select("name").distinct(), "name", "left_semi")
                        .groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
                                             F.first("bits").alias("bits")))

    head = heads.select("group", "head")
    between = (_partners(entries, percent).join(head, "group")
               .join(head.select(F.col("group").alias("partner"), F.col("head").alias("b")), "partner")
               .select(F.col("head").alias("a"), "b"))
    within = members.join(head, "group").where("name != head").select(F.col("name").alias("a"), F.col("head").alias("b"))
    links = _linked(between.union(within), known, rows, shingle_words, percent)

    rooted = materialize(members.join(components(links).withColumnRenamed("node", "name"), "name", "left")
                         .select("group", "name", F.coalesce("root", "name").alias("root")))
    spread = materialize(entries.join(rooted.select(F.col("group").alias("owner"), "root").distinct(), "owner"))
    side = {s: rooted.select(F.col("group").alias(s), F.col("root").alias(f"{s}_root"), F.col("name").alias(f"{s}_name"))
            for s in "ab"}
    expanded = (materialize(_open_pairs(spread, percent)).join(side["a"], ["a", "a_root"]).join(side["b"], ["b", "b_root"])
                .select(F.col("a_name").alias("a"), F.col("b_name").alias("b")).distinct())
    linked = components(links.union(_linked(expanded, known, rows, shingle_words, percent)))

    smallest = sized.where("size > 0").groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    named = smallest.join(linked.withColumnRenamed("node", "name"), "name", "left")
    first = (named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id")))
    of_set = named.join(first, "root", "left").select("name", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (sized.join(of_set, "name", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
