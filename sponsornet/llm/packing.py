"""Packing tokenised documents into training sequences of one length, best fit first.

A document longer than a sequence is first cut into full sequences. What is
left of every document goes, longest first, into the open sequence with the
least room that still holds it; a segment tree over the remaining room finds
that sequence. Each task packs its documents in blocks of bounded size, so no
shuffle is needed and memory does not grow with the input; only the last
sequences of a block keep some padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.llm.byte_tokens import byte_tokenizer

# Tokens that one task packs together: 4 bytes each.
BLOCK_TOKENS = 6_000_000
# Sequences are numbered within a task; a task's numbers start at its partition number times this.
TASK_SEQUENCES = 1 << 33


class OpenRoom:
    """Counts of open sequences by remaining room, as a segment tree over the room."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)

    def change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def tightest(self, needed: int) -> int | None:
        """The least remaining room of at least ``needed`` that some open sequence has."""
        count, node = self._count, needed + self._leaves
        if count[node]:
            return needed
        while node > 1:
            if not node & 1 and count[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node if count[2 * node] else 2 * node + 1
                return node - self._leaves
            node >>= 1
        return None


def best_fit(lengths, size: int) -> tuple[list[int], list[int], int]:
    """The sequence and the offset in it of each piece, and the number of sequences.

    Pieces are taken longest first, equal ones in their given order; each
    length is between 1 and ``size``.
    """
    room, holding = OpenRoom(size), [[] for _ in range(size + 1)]
    sequence, offset, opened = [0] * len(lengths), [0] * len(lengths), 0
    for piece in np.argsort(-np.asarray(lengths, dtype=np.int64), kind="stable").tolist():
        length = int(lengths[piece])
        left = room.tightest(length)
        if left is None:
            chosen, left, opened = opened, size, opened + 1
        else:
            chosen = holding[left].pop()
            room.change(left, -1)
        sequence[piece], offset[piece] = chosen, size - left
        if left > length:
            holding[left - length].append(chosen)
            room.change(left - length, 1)
    return sequence, offset, opened


def pack(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """The pieces of all documents and where each lies in the packed sequences.

    A document's tokens are the ids of its text followed by ``end_id``; a
    missing text counts as empty and so has that one id. Columns: ``doc_id``,
    ``start`` (tokens of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Repeated documents are packed as often as they
    come; an empty table gives no pieces; other columns are ignored.
    """
    def packed(batches):
        numbered = TaskContext.get().partitionId() * TASK_SEQUENCES
        block, held = [], 0
        for doc_id, ids in _tokenised(batches, tokenizer_path, end_id):
            block.append((doc_id, ids))
            held += len(ids) // 4
            if held >= BLOCK_TOKENS:
                opened = yield from _packed_block(block, size, numbered, id_type)
                numbered, block, held = numbered + opened, [], 0
        if block:
            yield from _packed_block(block, size, numbered, id_type)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(packed, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                   f"sequence_id long, offset long")


def _tokenised(batches, tokenizer_path: str, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()
    tokenizer = byte_tokenizer(tokenizer_path)
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            yield doc_id.as_py(), tokenizer.encode(text.as_py() or "") + end


def _packed_block(block, size: int, numbered: int, id_type: str):
    """Record batches of a block's pieces; returns the number of sequences used."""
    pieces, rest, full = [], [], 0
    for doc_id, ids in block:
        total = len(ids) // 4
        for start in range(0, total - size + 1, size):
            pieces.append((doc_id, start, size, ids[4 * start:4 * (start + size)], total, numbered + full, 0))
            full += 1
        if total % size:
            rest.append((doc_id, total - total % size, total % size, ids[4 * (total - total % size):], total))
    sequence, offset, opened = best_fit([r[2] for r in rest], size)
    pieces += [(*r, numbered + full + s, o) for r, s, o in zip(rest, sequence, offset)]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [_ARROW_IDS.get(id_type), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    for at in range(0, len(pieces), 4096):
        columns = zip(*pieces[at:at + 4096])
        yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=names)
    return full + opened


_ARROW_IDS = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
