"""Suffix arrays and the repeats they show, for sequences that fit in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


#: Symbols of 9 bits that one number holds.
PACKED = 7


def packed(symbols: np.ndarray) -> np.ndarray:
    """For each place its symbol and the six after it as one number of the same order; past the end they are 0."""
    codes = np.zeros(len(symbols), np.int64)
    for step in range(min(PACKED, len(symbols))):
        codes[:len(symbols) - step] |= symbols[step:] << (9 * (PACKED - 1 - step))
    return codes


def suffix_order(symbols: np.ndarray, upto: int | None = None, ranks: list[np.ndarray] | None = None, size: int = 1) -> np.ndarray:
    """The suffix array of a sequence, by prefix doubling.

    With ``upto``, suffixes are only compared over that many symbols at least.
    ``symbols`` may hold more than the symbol of each place: the first ``size`` ones, as a number.
    ``ranks`` gets the rank of every place by its first 1, 2, 4, ... times ``size`` symbols.
    """
    n = len(symbols)
    order = np.argsort(symbols)
    starts = np.append(True, symbols[order[1:]] != symbols[order[:-1]])
    # A rank is the place in the order where the suffixes equal so far begin.
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    while True:
        if ranks is not None:
            ranks.append(rank.astype(np.int32))
        # Only suffixes that still equal a neighbour are sorted again.
        tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(tied) or size >= min(n, upto or n):
            return order
        places = order[tied]
        after = places + size
        both = rank[places] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        resorted = np.argsort(both)
        places, both = places[resorted], both[resorted]
        order[tied] = places
        starts[tied] = np.append(True, both[1:] != both[:-1])
        rank[places] = np.maximum.accumulate(np.where(starts[tied], tied, 0))
        size *= 2


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray], codes: np.ndarray, least: int = 0) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in the order; 0 for the first.

    ``codes`` are the ``packed`` symbols that the order was made from. The sequence counts as followed by zeros.
    Numbers below ``least`` may be given as 0.
    """
    n = len(order)
    at, shared = np.arange(1, n), np.zeros(n, np.int64)
    telling = [rank for level, rank in enumerate(ranks) if PACKED << level <= least]
    if telling:
        # Suffixes that share so many symbols have equal ranks by fewer ones.
        rank = telling[-1][order]
        at = np.flatnonzero(rank[1:] == rank[:-1]) + 1
    one, two, common = order[at], order[at - 1], np.zeros(len(at), np.int64)
    for level in reversed(range(len(ranks))):
        rank, size = np.append(ranks[level], np.int32(-1)), PACKED << level
        a, b = np.minimum(one, n), np.minimum(two, n)
        # Equal ranks mean equal symbols only where both suffixes are that long.
        same = (rank[a] == rank[b]) & (np.maximum(a, b) + size <= n)
        step = same * size
        one, two = one + step, two + step
        common += step
    codes = np.append(codes, 0)
    differ = codes[np.minimum(one, n)] ^ codes[np.minimum(two, n)]
    for bits in range(9, 9 * PACKED + 1, 9):
        common += differ < 1 << (9 * PACKED - bits)
    shared[at] = common
    return shared


def maximal_repeats(parts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all places of each maximal repeat of at least ``least`` bytes in several texts.

    Places count bytes of the texts joined by one separator. A repeat is maximal
    if it can be lengthened neither to the right nor to the left at all of its
    places. Repeats are intervals of the suffix array; a scan with a stack finds
    them, and the bytes to the left of their places show whether they differ.
    """
    sizes = np.array([len(x) for x in parts], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    symbols = np.zeros(int((sizes + 1).sum()), np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64) + 1
    ranks: list[np.ndarray] = []
    codes = packed(symbols)
    order = suffix_order(codes, int(sizes.max(initial=0)) + 1, ranks, PACKED)
    left = ends[np.searchsorted(ends, order)] - order
    shared = np.minimum(common_prefixes(order, ranks, codes, least), left)
    # A place at the start of a text can't be lengthened to the left: it differs from every other.
    before = np.where(order > 0, symbols[order - 1], 0)
    differs = np.append(False, (before[1:] != before[:-1]) | (before[1:] == 0))
    changes = np.cumsum(differs)
    long = np.flatnonzero(shared >= least)
    if not len(long):
        return
    # Only stretches of neighbours that share enough can hold an interval.
    for stretch in np.split(long, np.flatnonzero(np.diff(long) > 1) + 1):
        first, last = int(stretch[0]) - 1, int(stretch[-1])
        if changes[last] == changes[first]:
            continue
        stack: list[tuple[int, int]] = []
        for at, height in zip(range(first + 1, last + 2), [*shared[first + 1:last + 1].tolist(), 0]):
            start = at - 1
            while stack and stack[-1][0] > height:
                length, start = stack.pop()
                if changes[at - 1] > changes[start]:
                    yield length, order[start:at]
            if height >= least and (not stack or stack[-1][0] < height):
                stack.append((height, start))
