"""Filter audit, periodic runs and similar documents against brute force, on small texts made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sponsornet.llm import filter_audit, jaccard, periodic_runs, text_tries
from sponsornet.llm.suffix_tree import CommonExtensions

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "a", "A", "é", "Straße  und\tmehr\n\n", "one two three four", "ONE two three FOUR", "漢字 と かな",
       "a\x0bb\x0cc\r\nd", "x" * 5000, "word " * 3000, "a b " * 20, "###", "A B C | D"]


def docs(spark, texts, langs=("en",)):
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "s", None) for i, t in enumerate(texts)], SCHEMA)


def clashing(frame):
    """Extra columns named like those the operators use inside."""
    for name in ("name", "size", "part", "failed", "n", "item", "runs", "place", "group"):
        frame = frame.withColumn(name, F.lit("mine"))
    return frame


# -- tries -----------------------------------------------------------------------

def test_trie_gives_back_every_text_with_its_terminal():
    rng = random.Random(2)
    texts = {bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(400)} | {b"a" * 3000, b"a" * 2999}
    trie = text_tries.TextTrie()
    for number, text in enumerate(sorted(texts, key=lambda t: rng.random())):
        node = trie.end_of(text)
        assert node.terminal is None
        node.terminal = (number, text)
    found = dict(trie.terminals())
    assert found.keys() == texts and all(t == terminal[1] for t, terminal in found.items())


def test_separators_are_short_and_keep_equal_texts_together():
    texts = sorted([b"same start " * 50 + bytes([65 + i % 26, 65 + i // 26]) for i in range(100)] + [b"b", b"b", b"c"])
    cuts = list(text_tries.shortest_separators(iter(texts), 10))
    assert cuts == sorted(cuts) and len(cuts) == 10
    ranges = Counter(text_tries.range_of(t, cuts) for t in texts)
    assert len(ranges) == 11 and max(ranges.values()) <= 11


# -- filter audit ------------------------------------------------------------------

def failures(text, copy):
    words = WORD.findall(text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}


@pytest.mark.parametrize("trie_bytes", [text_tries.TRIE_BYTES, 2_000])
def test_filter_effects_match_running_every_order(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Capital", "LOUD"]
    texts = [(" ".join(rng.choice(words[:rng.choice([40, 400])]) for _ in range(rng.choice([50, 250])))
              + rng.choice(["", "", " #", " LOUD" * 60])) for _ in range(60)]
    texts = [*ODD, *texts, *rng.choices(texts, k=60), *[texts[0]] * 40]
    langs = ("en", None, "de")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 3)]
    marks = spark.createDataFrame([*labels, labels[0], (None, 1, 1)], "doc_id long, quality int, toxic int")
    frame = clashing(docs(spark, texts, langs)).repartition(5)
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.filter_effects(frame, marks).collect()}
    assert len(got) == 3 * 120 * 5
    first, fails = {}, {}
    for i, t in enumerate(texts):
        fails[i] = failures(t or "", first.setdefault(t or "", i) < i)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    removed_by = Counter()
    for part in ("en", "", "de"):
        everyone = [i for i in fails if (langs[i % 3] or "") == part]
        for order in permutations("ABCDE"):
            left = everyone
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                stay = [i for i in left if not fails[i][name]]
                failing = [i for i in everyone if fails[i][name]]
                row = got[part, "".join(order), step]
                assert (row["kept"], row["removed"], row["redundant"]) == (len(stay), len(gone), len(failing) - len(gone))
                assert row["unique_fails"] == sum(sum(fails[i].values()) == 1 for i in failing)
                assert (row["good_lost"], row["toxic_lost"]) == (len(good & set(gone)), len(toxic & set(gone)))
                removed_by[part, name] += len(gone)
                left = stay
    assert all(r["shapley"] == removed_by[part, order[step - 1]] for (part, order, step), r in got.items())


def test_copies_without_ids_or_with_repeated_ids_are_no_copies(spark):
    frame = spark.createDataFrame([(None, "t", "en"), (None, "t", "en"), (3, "t", "en"), (3, "t", "en"), (4, "t", "en")],
                                  "doc_id long, text string, lang string")
    got = filter_audit.failed_filters(frame).groupBy("doc_id", F.col("failed").bitwiseAND(filter_audit.COPY).alias("copy")).agg(
        F.sum("n").alias("n")).collect()
    assert {tuple(r) for r in got} == {(None, 0, 2), (3, 0, 2), (4, filter_audit.COPY, 1)}


# -- periodic runs -------------------------------------------------------------------

def brute_runs(words):
    n, out = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q):
                run = words[i:i + length]
                if not any(run[:-r] == run[r:] for r in range(1, q)):
                    out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_common_extensions_match_comparing():
    rng = random.Random(1)
    for _ in range(50):
        items = [rng.randrange(2) for _ in range(rng.randint(2, 40))] + [9]
        tree = CommonExtensions(items)
        suffixes = sorted(range(len(items)), key=lambda i: items[i:])
        assert [int(r) for r in np.argsort(tree.rank)] == suffixes
        a, b = np.array([(i, j) for i in range(len(items)) for j in range(len(items)) if i != j]).T
        for i, j, length in zip(a, b, tree.lengths(a, b)):
            same = next(k for k in range(len(items)) if items[i + k] != items[j + k])
            assert length == same


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_comparing_every_period(seed):
    rng = random.Random(seed)
    for _ in range(500):
        n = rng.randint(0, 70)
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(n)]
        if n > 10 and rng.random() < 0.7:
            start, period = rng.randrange(n), rng.randint(1, 9)
            words = [words[i if i < start else min(n - 1, start + (i - start) % period)] for i in range(n)]
        numbers = {}
        coded = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
        assert [tuple(r) for r in periodic_runs.find_runs(coded).tolist()] == brute_runs(words)


def test_run_report_on_odd_rows(spark):
    frame = clashing(docs(spark, [*ODD, "start x y x y x y x y end", "x y x y x y x y"]))
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(frame.union(frame)).collect()}
    report = {r["doc_id"]: r for r in periodic_runs.run_report(frame).collect()}
    for i, t in enumerate([*ODD, "start x y x y x y x y end", "x y x y x y x y"]):
        words = WORD.findall(t or "")
        if len(words) < 200:
            assert [tuple(r) for r in got[i]["runs"]] == brute_runs(words)
    assert got[len(ODD)]["collapsed"] == "start x y end" and got[12]["collapsed"] == "word"
    row = report[len(ODD)]
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 1, 8, 2, 4000)
    assert (report[0]["n_runs"], report[0]["start"], report[0]["exponent_milli"]) == (0, None, None)


# -- similar documents -------------------------------------------------------------------

def brute_components(texts, k=5, percent=80):
    sets = []
    for t in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        sets.append({tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    return " ".join(words)


@pytest.mark.parametrize("seed,frequent", [(1, jaccard.FREQUENT_SAMPLES), (2, 1), (3, 10_000)])
def test_components_match_comparing_all_pairs(spark, monkeypatch, seed, frequent):
    monkeypatch.setattr(jaccard, "FREQUENT_SAMPLES", frequent)
    monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", 2_000)
    rng = random.Random(seed)
    base = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 8, 60, 150]))) for _ in range(25)]
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [*ODD, *base, *[edited(rng, base[0] + " " + passage, rng.randrange(9)) for _ in range(90)]]
    texts += [edited(rng, rng.choice(base), rng.randrange(6)) for _ in range(120)]
    texts += [f"{passage} {' '.join(f'q{rng.randrange(3000)}' for _ in range(rng.choice([5, 9, 12, 60])))}" for _ in range(60)]
    texts += rng.choices(texts, k=30)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           jaccard.jaccard_components(clashing(docs(spark, texts)).repartition(4)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts)


def test_sets_with_one_prefix_are_one_group_and_still_compared(spark, monkeypatch):
    """Sets of equal size that differ only behind their prefixes: the order is turned so that the changes come last."""
    rng = random.Random(8)
    common = [f"c{i}" for i in range(100)]
    texts = [" ".join([*common, f"tail{rng.randrange(10**6)}"]) for _ in range(40)]
    monkeypatch.setattr(jaccard, "rare_first", lambda items, frequent, levels: items)
    got = {r["component_id"] for r in jaccard.jaccard_components(docs(spark, texts)).collect()}
    assert got == {0}


def test_bitmaps_never_overstate_a_difference():
    rng = np.random.default_rng(4)
    for _ in range(200):
        shared = rng.integers(0, 1 << 63, rng.integers(0, 400), dtype=np.uint64)
        a, b = (np.unique(np.append(shared, rng.integers(0, 1 << 63, rng.integers(1, 300), dtype=np.uint64))) for _ in "ab")
        assert jaccard.least_difference(jaccard.bitmap(a), jaccard.bitmap(b)) <= len(np.setxor1d(a, b))


def test_rows_without_ids_and_repeated_ids_with_other_texts(spark):
    long = " ".join(f"w{i}" for i in range(50))
    frame = spark.createDataFrame([(None, long), (7, long + " more"), (7, "other text"), (9, long), (None, "")],
                                  "doc_id long, text string")
    got = sorted(((r["doc_id"] or 0), r["n_shingles"], r["component_id"]) for r in jaccard.jaccard_components(frame).collect())
    assert got == [(0, 0, None), (0, 46, 7), (7, 1, 7), (7, 47, 7), (9, 46, 7)]


def test_empty_tables(spark):
    empty = docs(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_effects(empty, labels).isEmpty()
    assert periodic_runs.run_report(empty).isEmpty()
    assert jaccard.jaccard_components(empty).isEmpty()
