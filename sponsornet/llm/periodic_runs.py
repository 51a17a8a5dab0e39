"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch of words with a period: words that far apart are equal, and
no word beside it continues the pattern. Only runs of at least four periods (and
six words) count. Every such run is the extension of a Lyndon word, the
smallest rotation of its period, in one of the two orders of the vocabulary. So
each position gives two candidates, the longest Lyndon words that start there,
and suffix trees of the words and of their reversal tell how far each extends.

A word of a run occurs at least four times in it. Rarer words therefore cut the
text into pieces without cutting a run, and only the pieces left need trees.
Most prose leaves none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.llm.suffix_tree import CommonExtensions

PERIODS = 4
MIN_WORDS = 6
# Rounds of cutting; more would only make the pieces smaller.
CUTS = 12


def recurring(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may lie in a run, and the number of the piece each is in."""
    at = np.flatnonzero(np.bincount(words)[words] >= PERIODS)
    piece = np.zeros(len(at), dtype=np.int64)
    for _ in range(CUTS):
        if len(at) < MIN_WORDS:
            return at[:0], piece[:0]
        breaks = np.empty(len(at), dtype=bool)
        breaks[0] = False
        breaks[1:] = (np.diff(at) != 1) | (np.diff(piece) != 0)
        piece = np.cumsum(breaks)
        long_enough = np.bincount(piece)[piece] >= MIN_WORDS
        at, piece = at[long_enough], piece[long_enough]
        _, same, count = np.unique(piece * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        often = count[same] >= PERIODS
        if often.all():
            break
        at, piece = at[often], piece[often]
    return at, piece


def next_beyond(rank: list[int]) -> tuple[list[int], list[int]]:
    """For each position the next one of smaller rank and the next one of greater rank, or the end."""
    n = len(rank)
    smaller, greater = [n] * n, [n] * n
    falling, rising = [], []
    for i, r in enumerate(rank):
        while rising and rank[rising[-1]] > r:
            smaller[rising.pop()] = i
        rising.append(i)
        while falling and rank[falling[-1]] < r:
            greater[falling.pop()] = i
        falling.append(i)
    return smaller, greater


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of ``words`` (numbers from 0) as rows ``start, length, period``, ordered by start, then period."""
    none = np.empty((0, 3), dtype=np.int64)
    if len(words) < MIN_WORDS:
        return none
    at, piece = recurring(words)
    if not len(at):
        return none
    # The pieces in a row, each closed by an item of its own.
    closes = np.flatnonzero(np.append(np.diff(piece) != 0, True)) + 1
    top = int(words.max()) + 1
    joined = np.insert(words[at], closes, top + np.arange(len(closes)))
    source = np.insert(at, closes, -1)
    n = len(joined)
    ahead = CommonExtensions(joined.tolist())
    back = CommonExtensions([*joined[::-1].tolist(), top + len(closes)])
    found = []
    begin = np.arange(n)
    for after in next_beyond(ahead.rank.tolist()):
        after = np.array(after)
        inside = after < n
        i, j = begin[inside], after[inside]
        period = j - i
        right = ahead.lengths(i, j)
        left = np.zeros(len(i), dtype=np.int64)
        more = i > 0
        left[more] = back.lengths(n - i[more], n - j[more])
        length = left + period + right
        keep = length >= np.maximum(MIN_WORDS, PERIODS * period)
        found.append(np.stack([source[(i - left)[keep]], length[keep], period[keep]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(count: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``count`` words stay when each run keeps only its first period."""
    change = np.zeros(count + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` lists each run's ``start`` (the number of its first word, from 0),
    ``length`` and ``period`` in words, by start, then period. ``collapsed`` is
    the text with only the first period of each run, its words joined by one
    space. Words are separated by ASCII white space; a missing or blank text has
    no runs and an empty ``collapsed``. Rows are independent, so repeated rows
    and ids are kept; an empty table gives an empty result and other columns
    are ignored. Memory grows with a text's longest pieces of recurring words,
    at several hundred bytes a word.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches):
        for batch in batches:
            offsets, parts, texts = [0], [], []
            for value in batch.column(1):
                words = (value.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                coded = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
                runs = find_runs(coded)
                if len(runs):
                    parts.append(runs)
                    words = [words[i] for i in np.flatnonzero(without_repeats(len(words), runs))]
                offsets.append(offsets[-1] + len(runs))
                texts.append(b" ".join(words).decode())
            rows = np.concatenate(parts) if parts else np.empty((0, 3), dtype=np.int64)
            fields = pa.StructArray.from_arrays([pa.array(rows[:, k].copy()) for k in range(3)], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields),
                 pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(collapse, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                     "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run has the smallest start, then period, among equally long
    ones; without runs its four columns are null. ``exponent_milli`` is a
    thousand times its length in periods, rounded down. ``runs_sha256`` covers
    one line ``start,length,period`` for each run.
    """
    runs = periodic_runs(docs, id_col, text_col)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    top = runs.select("*", longest.alias("top"))
    length, start, period = F.col("top.length"), -F.col("top.col2"), -F.col("top.col3")
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
