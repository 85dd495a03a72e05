"""A run-length index of a collection of short texts.

The Burrows-Wheeler transform of repetitive texts has few runs. The index keeps
one sample for each run: where in the text it begins, which suffix precedes it
in sorted order, and how long the two match. From these samples follow, for any
place in the text, its neighbour in sorted order and the length of their match
(matching statistics), so repeats are found in a stream over the text.
"""

from __future__ import annotations

import numpy as np

# Symbols that fit into one sort key: bytes and a separator.
PACKED = 7


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order, by doubling the compared length."""
    size = len(text)
    padded = np.append(text, np.zeros(PACKED, text.dtype)).astype(np.int64)
    key = np.zeros(size, np.int64)
    for i in range(PACKED):
        key = key * 257 + padded[i:size + i]
    length = PACKED
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new)
        if new.all() or length >= size:
            return order
        following = np.zeros(size, np.int64)
        following[:size - length] = rank[length:]
        key = rank * (size + 1) + following
        length *= 2


class RunIndex:
    """Samples at the borders of the runs, ordered by their place in the text."""

    def __init__(self, text: np.ndarray):
        order = sorted_suffixes(text)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(text))
        before = text[order - 1]
        heads = np.append(True, before[1:] != before[:-1]) | (order == 0) | (np.roll(order, 1) == 0)
        # Within a run, a suffix and its neighbour both grow by the run's symbol and stay
        # neighbours. That ends at the symbols where runs begin.
        at = np.sort((order[heads] - 1) % len(text))
        above = order[rank[at] - 1]
        match = np.zeros(len(at), np.int64)
        active = np.flatnonzero(rank[at])  # the first suffix of all has none above it
        while len(active):
            a, b = at[active] + match[active], above[active] + match[active]
            inside = np.maximum(a, b) < len(text)
            active, a, b = active[inside], a[inside], b[inside]
            active = active[text[a] == text[b]]
            match[active] += 1
        self.at, self.above, self.match = at, above, match

    def neighbours(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix above each place in sorted order, and the length of their match.

        Inside a run neighbours move along together, so the next sample tells both.
        """
        sample = np.searchsorted(self.at, places)
        ahead = self.at[sample] - places
        return self.above[sample] - ahead, self.match[sample] + ahead


def repeated_windows(pieces: list[bytes], window: int) -> list[np.ndarray]:
    """For each piece, which of its windows (by start) also begin earlier.

    Earlier means in an earlier piece, or further left in the same one.
    """
    sizes = np.array([len(p) for p in pieces], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(pieces), np.int16)
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    text[:] = symbols.astype(np.int16) + 1
    text[starts + sizes] = 0
    counts = np.maximum(sizes - window + 1, 0)
    firsts = np.cumsum(counts) - counts
    places = np.arange(int(counts.sum())) + np.repeat(starts - firsts, counts)
    above, match = RunIndex(text).neighbours(places) if len(places) else (places, places)
    # Windows that are equal form a chain upwards in sorted order. The earliest of
    # each chain is found by jumps of doubling length, in both directions.
    number = np.full(len(text), -1, np.int64)
    number[places] = np.arange(len(places))
    own = np.arange(len(places))
    up = np.where(match >= window, number[np.where(match >= window, above, 0)], own)
    down = own.copy()
    down[up[up != own]] = own[up != own]
    earliest = own.copy()
    for link in (up, down):
        best = own.copy()
        while True:
            best = np.minimum(best, best[link])
            further = link[link]
            if (further == link).all():
                break
            link = further
        earliest = np.minimum(earliest, best)
    return np.split(earliest < own, np.cumsum(counts)[:-1]) if pieces else []
