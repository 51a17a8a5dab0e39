"""Token counts for SentencePiece BPE vocabularies, by merging without producing ids.

A text's count is its symbols minus the merges they allow, plus the extra
bytes of characters that the vocabulary lacks. No piece continues past a space
or a line break, so words are merged on their own and each worker remembers
the counts of the words it has seen.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.llm.merging import merge

SPACE = "▁"  # how the vocabulary writes a space
# Words remembered per worker process. Common words come early, so a full table keeps what it has.
REMEMBERED_WORDS = 1_000_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceCounter:
    def __init__(self, path: str):
        import sentencepiece

        self._library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        scores = {library.id_to_piece(i): library.get_score(i) for i in ids
                  if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        if not any(library.is_byte(i) for i in ids):
            raise ValueError("the vocabulary has no bytes for characters it lacks")
        if any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", piece) for piece in scores):
            raise ValueError("the vocabulary has pieces that continue past a space or line break")
        self._known = scores
        self._ranks = {(p[:i], p[i:]): -score for p, score in scores.items() for i in range(1, len(p))}
        self._counts: dict[str, int] = {}

    def word(self, word: str) -> int:
        left = merge(list(word), self._ranks)
        return len(left) + sum(len(s.encode()) - 1 for s in left if len(s) == 1 and s not in self._known)

    def count(self, text: str) -> int:
        """The number of tokens of ``text``, without marks for its start and end."""
        counts, total = self._counts, 0
        for word in _WORDS.findall(self._library.normalize(text)):
            n = counts.get(word)
            if n is None:
                n = self.word(word)
                if len(counts) < REMEMBERED_WORDS:
                    counts[word] = n
            total += n
        return total


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    A missing text is empty and has no tokens. An empty table gives an empty
    result; other columns are ignored.
    """
    def counted(batches):
        counter = piece_counter(model_path)
        for batch in batches:
            tokens = [counter.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(counted, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                     "n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
