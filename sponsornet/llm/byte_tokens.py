"""Token ids of whole texts for byte-level BPE vocabularies in the tokenizers library's JSON format.

The vocabulary is read with the tokenizers library. Byte-level vocabularies
number their pieces in merge order, which is all that tiktoken needs, and
tiktoken encodes the same ids several times faster.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# How byte-level vocabularies split a text into words before merging.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others get the letters from
    U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


class ByteTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, special strings in them included."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, piece)): i
                 for piece, i in library.get_vocab(with_added_tokens=False).items()}
        special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        for piece in special:
            ranks.pop(piece.encode(), None)
        self._encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=4)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)
