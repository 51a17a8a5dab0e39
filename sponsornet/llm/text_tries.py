"""Finding rows whose text occurred under a smaller id, with compressed tries of whole texts.

Every task inserts the texts it reads into a trie whose terminals hold the
smallest id seen. That settles all copies inside the task, so a text with very
many copies leaves each task once. What is left is dealt into ranges of the
text order, told apart by prefixes as long as the texts need, and each range
builds its own trie of the remaining texts. Rows arrive there sorted, so a trie
that has grown large can be read out and dropped before the next text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

# Bytes of text and bookkeeping that one trie holds before it is read out.
TRIE_BYTES = 48_000_000
# Rough cost of a terminal beside its text.
TERMINAL_BYTES = 600


def shared_prefix(a: bytes, b: bytes) -> int:
    """The number of leading bytes that ``a`` and ``b`` have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """The text from the parent to here, what follows, and the terminal if a text ends here."""

    __slots__ = ("label", "children", "terminal")

    def __init__(self, label: bytes, terminal=None):
        self.label = label
        self.children: dict[int, Node] = {}
        self.terminal = terminal


class TextTrie:
    """A compressed trie of whole texts; ``size`` estimates its memory in bytes."""

    def __init__(self):
        self.root = Node(b"")
        self.size = 0

    def end_of(self, text: bytes) -> Node:
        """The node at which ``text`` ends, inserted if need be."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                leaf = node.children[text[at]] = Node(text[at:])
                self.size += len(text) - at + TERMINAL_BYTES
                return leaf
            if text.startswith(child.label, at):
                node, at = child, at + len(child.label)
                continue
            kept = shared_prefix(child.label, text[at:at + len(child.label)])
            fork = node.children[text[at]] = Node(child.label[:kept])
            child.label = child.label[kept:]
            fork.children[child.label[0]] = child
            self.size += TERMINAL_BYTES
            node, at = fork, at + kept
        return node

    def terminals(self) -> Iterator[tuple[bytes, object]]:
        """Every text with its terminal."""
        ahead = [(b"", self.root)]
        while ahead:
            before, node = ahead.pop()
            text = before + node.label
            if node.terminal is not None:
                yield text, node.terminal
            ahead.extend((text, child) for child in node.children.values())


def shortest_separators(texts: Iterator[bytes], every: int) -> Iterator[bytes]:
    """Prefixes that cut sorted ``texts`` after each ``every`` different ones.

    Each is the shortest prefix that sorts after all texts before the cut.
    """
    previous, different = None, 0
    for text in texts:
        if text == previous:
            continue
        different += 1
        if previous is not None and different % every == 0:
            yield text[:shared_prefix(previous, text) + 1]
        previous = text


def range_of(text: bytes, separators: list[bytes]) -> int:
    """The number of the range, between ``separators``, in which ``text`` lies."""
    return bisect_right(separators, text)
