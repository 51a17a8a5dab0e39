"""Deduplication, quality rules and packing on small tables made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sponsornet.llm import exact, packing, quality, simhash
from sponsornet.llm.components import components
from sponsornet.llm.queries import tokenizer_file
from sponsornet.llm.select import drop_exact_copies, drop_near_copies, drop_poor_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up texts with odd cases: missing, empty, blank, repeated, long, other scripts and white space.
ODD = [None, "", " ", "a", "A", "é", "É", "Straße  und\tmehr\n\n", "one two three four", "ONE two three FOUR",
       "<|endoftext|> x", "漢字 と かな", "a\x0bb\x0cc\r\nd", "x" * 5000, "it's   what\n \nwe'll  ", "\n\n\n", "word " * 3000]


def docs(spark, texts, **kw):
    return spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def fold(text):
    return (text or "").encode().lower().decode()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_match_a_plain_grouping(spark, keep):
    texts = ODD + ["same text"] * 300 + [f"text {i % 40}" for i in range(200)] + ["SAME TEXT"] * 50
    got = by_id(exact.exact_copies(docs(spark, texts).repartition(7), keep=keep))
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(fold(t), []).append(i)
    for t, ids in groups.items():
        stays = min(ids) if keep == "smallest" else max(ids)
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (stays, len(ids), i == stays)
            assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_a_text_spread_over_many_ranges_is_one_group(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact.exact_copies(docs(spark, ["hot"] * 900 + [f"t{i}" for i in range(300)])).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    hot = [r for r in got if r["group_size"] > 1]
    assert len(got) == 1200 and len(hot) == 900
    assert {(r["keep_id"], r["group_size"]) for r in hot} == {(0, 900)} and sum(r["kept"] for r in hot) == 1


def test_repeated_rows_and_extra_columns_survive_selection(spark):
    frame = docs(spark, ["a", "a", "b"]).withColumn("kept", F.lit("mine")).withColumn("keep_id", F.lit(1))
    twice = frame.union(frame.where("doc_id = 2"))
    left = drop_exact_copies(twice)
    assert left.columns == frame.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2]


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    if not words:
        return 0
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ODD + ["a b c d e f g h i j", "Once more, with Äpfel and other words in it"]:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


def smallest_reachable(values, distance):
    ids = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if (values[i] ^ values[j]).bit_count() <= distance and ids[i] != ids[j]:
                    ids[i] = ids[j] = min(ids[i], ids[j])
                    changed = True
    return ids


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    values = {0, 1, 15, 31, 2**64 - 1}
    for seed in seeds:
        for _ in range(12):
            flipped = seed
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                flipped ^= 1 << bit
            values.add(flipped)
    values = sorted(values)
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    for claimed in (len(values), 5_000_000):  # few large blocks, and many small ones
        found = components(simhash.fingerprint_links(frame, claimed, 4))
        root = {int(np.int64(r["node"]).view(np.uint64)): int(np.int64(r["root"]).view(np.uint64)) for r in found.collect()}
        got = [root.get(v, v) for v in values]
        wanted = smallest_reachable(values, 4)
        same = lambda labels: {tuple(i for i, x in enumerate(labels) if x == y) for y in labels}
        assert same(got) == same(wanted)


def test_a_crowded_block_is_expanded_in_slices(monkeypatch):
    rng = np.random.default_rng(1)
    values = np.unique(np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 40, 60).astype(np.uint64)))
    masks = [np.array(simhash.flips(40, 2 - u), dtype=np.uint64) for u in range(3)]
    used = np.zeros(len(values), dtype=int)
    whole = simhash._links_in_block(values, used, masks, 40, 4)
    monkeypatch.setattr(simhash, "BLOCK_VARIANTS", 5000)
    sliced = simhash._links_in_block(values, used, masks, 40, 4)
    assert len(whole[0]) and all((a == b).all() for a, b in zip(whole, sliced))


def test_near_duplicates_group_copies_and_blank_texts(spark):
    rng = random.Random(2)
    long = [f"w{rng.randrange(500)}" for _ in range(400)]
    near = long[:]
    near[17] = "changed"
    texts = [" ".join(long), None, "other words here entirely", " ".join(near).upper(), "  ", " ".join(long)]
    got = by_id(simhash.near_duplicates(docs(spark, texts)))
    apart = (plain_fingerprint(texts[0]) ^ plain_fingerprint(texts[3])).bit_count()
    assert got[5]["component_id"] == 0 and got[3]["component_id"] == (0 if apart <= 4 else 3)
    assert (got[1]["component_id"], got[4]["component_id"], got[1]["fingerprint"]) == (1, 1, "0" * 16)
    assert got[2]["fingerprint"] == f"{plain_fingerprint(texts[2]):016x}"
    assert drop_near_copies(docs(spark, texts)).count() == len({r["component_id"] for r in got.values()})


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components(chain).collect()} == {(i, 0) for i in range(200)}


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated))


def test_statistics_match_plain_counting(spark):
    texts = ODD[:-1] + ["a b c a b c a b c x y", "l one\nl one\n \n \nl two\nl one", "# * $ a|b <c> d & 5%", "𝒳 b 𝒳 b 𝒳 b"]
    got = by_id(quality.quality_verdicts(docs(spark, texts)))
    for i, text in enumerate(texts):
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == plain_statistics(text), text
        assert row["base_failed"] == (row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"])


def test_outliers_are_rejected_and_usual_documents_kept(spark):
    rng = random.Random(3)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))

    clean = [prose(rng.randint(60, 400)) for _ in range(300)]
    junk = ["### ".join(prose(80).split()) for _ in range(40)] + [prose(90).upper() for _ in range(30)]
    got = by_id(quality.quality_verdicts(docs(spark, clean + junk)))
    assert all(got[i]["kept"] for i in range(300))
    assert not any(got[i]["kept"] for i in range(300, 370))
    assert drop_poor_quality(docs(spark, clean + junk)).count() == 300


def test_labelled_junk_goes_and_good_documents_stay(spark, data_dir):
    stored = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    judged = quality.quality_verdicts(stored).where(~F.col("base_failed")).join(labels, "doc_id")
    kept = {(r["quality"], r["kept"]): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert kept.get((0, True), 0) == 0 < kept[0, False]
    assert kept.get((1, False), 0) <= kept[1, True] / 1000


def test_a_source_with_much_junk_loses_all_of_it(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 300)))
             for _ in range(300)]
    # Made-up junk: four in ten texts have a symbol after every word or look like a menu.
    texts = [t if i % 5 > 1 else ("### " if i % 5 else " | ").join(t.split()) for i, t in enumerate(texts)]
    got = by_id(quality.quality_verdicts(docs(spark, texts)))
    assert [got[i]["kept"] for i in range(300)] == [i % 5 > 1 for i in range(300)]


def test_small_sources_and_languages_are_judged_too(spark):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(120)) for _ in range(240)]
    # Made-up junk: every fourth text has a symbol after every word.
    texts = [t if i % 4 else "### ".join(t.split()) for i, t in enumerate(texts)]
    place = F.when(F.col("doc_id") < 20, "rare").otherwise("en")
    frame = docs(spark, texts).withColumn("lang", place).withColumn(
        "source", F.when(F.col("doc_id") < 40, "small").otherwise("large"))
    for part in (frame, frame.where("doc_id < 20")):
        got = part.count(), by_id(quality.quality_verdicts(part))
        assert got[0] == len(got[1])
        assert all(r["kept"] == (i % 4 > 0) and r["distance_sq"] is not None for i, r in got[1].items())


def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    texts = ODD + ["some more text, again"] * 40
    rows = packing.pack(docs(spark, texts), path, size=64).collect()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        wanted = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4").tobytes()
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in own) == wanted, text
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own[:-1]]).tolist()
        assert {r["doc_tokens"] for r in own} == {len(wanted) // 4}
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64


def test_best_fit_takes_the_tightest_open_sequence():
    rng = random.Random(4)
    lengths = [rng.randint(1, 100) for _ in range(400)]
    sequence, offset, opened = packing.best_fit(lengths, 100)
    room = []
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(100 - lengths[i])
    assert opened == len(room)
    assert sorted(room) == sorted(100 - sum(n for n, s in zip(lengths, sequence) if s == k) for k in range(opened))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact.exact_copies(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert quality.quality_verdicts(none).count() == 0
    assert packing.pack(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert drop_exact_copies(none).columns == none.columns
