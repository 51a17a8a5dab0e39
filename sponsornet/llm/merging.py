"""Exact byte-pair merging of one word with a heap over a linked list of symbols."""

from __future__ import annotations

from heapq import heapify, heappop, heappush


def merge(symbols: list[str], ranks: dict[tuple[str, str], float]) -> list[str]:
    """The symbols left after merging: always the adjacent pair of lowest rank, the leftmost of equal ones.

    ``ranks`` has every pair that may merge. Each merge costs the logarithm of
    the word's length, so long words are no problem.
    """
    rank = ranks.get
    heap = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
    if not heap:
        return symbols
    heapify(heap)
    symbols = [*symbols, None]
    end = len(symbols) - 1
    after, before = list(range(1, end + 2)), list(range(-1, end))
    while heap:
        _, left, pair = heappop(heap)
        right = after[left]
        if right > end or symbols[left] != pair[0] or symbols[right] != pair[1]:
            continue  # one of the two has been merged since
        joined = symbols[left] = pair[0] + pair[1]
        symbols[right] = None
        following = after[left] = after[right]
        if following < end:
            before[following] = left
            if (r := rank((joined, symbols[following]))) is not None:
                heappush(heap, (r, left, (joined, symbols[following])))
        previous = before[left]
        if previous >= 0 and (r := rank((symbols[previous], joined))) is not None:
            heappush(heap, (r, previous, (symbols[previous], joined)))
    return [s for s in symbols if s is not None]
