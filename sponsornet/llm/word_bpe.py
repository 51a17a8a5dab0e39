"""Encoding and decoding with BPE vocabularies that mark word ends, by speculation.

For each word the longest vocabulary pieces are taken greedily from the left.
That proposal is the exact encoding if every two neighbouring pieces stay
apart when merged on their own; all neighbours of a batch of words are checked
together against a table of pairs already decided. Only words that fail are
merged exactly.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.llm.byte_tokens import byte_letters
from sponsornet.llm.merging import merge

# Words remembered per worker process. Common words come early, so a full table keeps what it has.
REMEMBERED_WORDS = 500_000
# Control characters that Python splits at but the vocabulary's word pattern does not.
_NOT_BLANK = re.compile("[\x1c-\x1f]")


def _joined(parts) -> tuple[bytes, str]:
    parts = list(parts)
    return b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts])


class WordBpe:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        kinds = [n["type"] for n in (described["normalizer"] or {}).get("normalizers", [])]
        if kinds != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"] or described["decoder"]:
            raise ValueError("expected a lower-casing vocabulary with word ends and no decoder")
        self._end = model["end_of_word_suffix"]
        self._split = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._ids = model["vocab"]
        self._pieces = {i: p for p, i in self._ids.items()}
        self._ranks = {tuple(m if isinstance(m, list) else m.split(" ")): float(r) for r, m in enumerate(model["merges"])}
        self._letters = {b: c for c, b in byte_letters().items()}
        self._longest: dict[str, int] = {}  # of the pieces that start with two given letters
        for piece in self._ids:
            self._longest[piece[:2]] = max(len(piece), self._longest.get(piece[:2], 0))
        self._special = {t.content: i for i, t in Tokenizer.from_file(path).get_added_tokens_decoder().items()}
        self._pieces |= {i: p for p, i in self._special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._decided: dict[int, bool] = {}
        self._words: dict[str, tuple[bytes, str]] = {}
        self._chunks: dict[str, tuple[bytes, str]] = {}

    def _symbols(self, piece: str) -> list[str]:
        """The single letters of a piece or word, the last with the word end if it has one."""
        if piece.endswith(self._end) and len(piece) > len(self._end):
            letters = list(piece[:-len(self._end)])
            letters[-1] += self._end
            return letters
        return list(piece)

    def _propose(self, word: str) -> list[int] | None:
        """Greedy longest pieces of a word of letters, or None where no piece fits."""
        ids, found, at, n = self._ids, [], 0, len(word)
        while at < n:
            if (i := ids.get(word[at:] + self._end)) is None:
                for to in range(min(n - 1, at + self._longest.get(word[at:at + 2], 1)), at, -1):
                    if (i := ids.get(word[at:to])) is not None:
                        break
                else:
                    return None
                at = to
            else:
                at = n
            found.append(i)
        return found

    def _stay_apart(self, keys: np.ndarray) -> np.ndarray:
        """For each pair of ids, packed in one number, whether exact merging leaves the two pieces as they are."""
        distinct, where = np.unique(keys, return_inverse=True)
        decided = self._decided
        verdicts = np.empty(len(distinct), dtype=bool)
        for n, key in enumerate(distinct.tolist()):
            verdict = decided.get(key)
            if verdict is None:
                pair = [self._pieces[i] for i in (key >> 32, key & 0xFFFFFFFF) if i != 0xFFFFFFFF]
                verdict = decided[key] = merge([s for p in pair for s in self._symbols(p)], self._ranks) == pair
            verdicts[n] = verdict
        return verdicts[where]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, a non-empty string of byte letters."""
        proposed = [self._propose(w) for w in words]
        sizes = np.array([len(p) if p else 0 for p in proposed], dtype=np.int64)
        flat = np.array([i for p in proposed if p for i in p], dtype=np.int64)
        following = np.append(flat[1:], 0)
        word_of = np.repeat(np.arange(len(words)), sizes)
        last = np.append(word_of[1:] != word_of[:-1], True)
        alone = last & (np.repeat(sizes, sizes) == 1)  # a word of one piece: the piece itself must be reachable
        keys = flat << 32 | np.where(alone, 0xFFFFFFFF, following)
        checked = alone | ~last
        failed = set(word_of[checked][~self._stay_apart(keys[checked])].tolist()) if len(flat) else set()
        return [self._merged(w) if p is None or n in failed else p for n, (w, p) in enumerate(zip(words, proposed))]

    def _merged(self, word: str) -> list[int]:
        left = merge(self._symbols(word + self._end), self._ranks)
        return [self._ids[s] for s in left if s in self._ids]

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids and decoded text of chunks, encoding each word in them once."""
        letters, known = self._letters, self._words
        words = list(map(self._split.findall, chunks))
        new = list(set().union(*words).difference(known))
        encoded = self.encode_words(["".join(map(letters.__getitem__, w.encode())) for w in new])
        known.update((w, (np.array(ids, dtype="<u4").tobytes(), self.decode(ids))) for w, ids in zip(new, encoded))
        for chunk, own in zip(chunks, words):
            self._chunks[chunk] = known[own[0]] if len(own) == 1 else _joined(map(known.__getitem__, own))
        if len(known) > REMEMBERED_WORDS:
            for word in new:
                del known[word]

    def decode(self, ids) -> str:
        """The pieces of ``ids``, special ones included, with a space between them."""
        return " ".join(self._pieces[i] for i in ids)

    def _cut_up(self, text: str) -> list[str]:
        """The white-space-free chunks of a text after normalising it; special strings are chunks of their own."""
        chunks = []
        for n, part in enumerate(self._cut.split(text)):
            if n % 2:
                chunks.append(part)
                continue
            # Lower-casing goes letter by letter, without the special form of a final sigma.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            chunks += self._split.findall(part) if _NOT_BLANK.search(part) else part.split()
        return chunks

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its ids (little-endian unsigned 32-bit) and what they decode to."""
        cut = [self._cut_up(t) for t in texts]
        known = self._chunks
        if not known:
            known.update({s: (np.array([i], dtype="<u4").tobytes(), s) for s, i in self._special.items()})
        new = list(set().union(*cut).difference(known))
        self._learn(new)
        found = [_joined(map(known.__getitem__, chunks)) for chunks in cut]
        if len(known) > REMEMBERED_WORDS:
            for chunk in new:
                del known[chunk]
        return found


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` of every row of ``docs``.

    Special strings in a text give their special ids. A missing text is empty
    and has no ids. An empty table gives an empty result; other columns are
    ignored.
    """
    def coded(batches):
        tokenizer = word_bpe(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                found = tokenizer.encode([t or "" for t in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(coded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
