"""Suffix order by a difference cover, for finding strings that repeat."""

from __future__ import annotations

import numpy as np

#: Most values that one call sorts: three of their ranks fit one 64-bit key.
MOST_VALUES = (1 << 21) - 8


def suffix_order(values: np.ndarray, depth: int) -> np.ndarray:
    """Places of `values` (positive integers below MOST_VALUES) in the order of the `depth` values that start there.

    Suffixes at places 1 and 2 modulo 3 are the sample.  Their triples are sorted
    and named by rank; if names repeat, the string of names is ordered in the
    same way, to a third of the depth.  The other suffixes are ordered by their
    first value and the rank of the rest, which is in the sample, and merged in.
    Places that agree for `depth` values stand together, in any order.
    """
    size = len(values)
    padded = np.concatenate([values, np.zeros(3, np.int64)]).astype(np.int64)
    # The last triple of the first class must reach the end, so that no name after it counts.
    sample = np.concatenate([np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)])
    base = int(padded.max()) + 1
    names, name = np.unique((padded[sample] * base + padded[sample + 1]) * base + padded[sample + 2], return_inverse=True)
    ordered = np.argsort(name, kind="stable") if depth <= 3 or len(names) == len(sample) else suffix_order(name + 1, -(-depth // 3))
    rank = np.zeros(size + 3, np.int64)
    rank[sample[ordered]] = np.arange(1, len(sample) + 1)
    ordered = sample[ordered]
    ordered = ordered[ordered < size]

    def by_one(place: np.ndarray) -> np.ndarray:
        return padded[place] * (size + 1) + rank[place + 1]

    def by_two(place: np.ndarray) -> np.ndarray:
        return (padded[place] * base + padded[place + 1]) * (size + 1) + rank[place + 2]

    rest = np.arange(0, size, 3)
    rest = rest[np.argsort(by_one(rest), kind="stable")]
    smaller = np.searchsorted(np.sort(by_one(ordered[ordered % 3 == 1])), by_one(rest))
    smaller += np.searchsorted(np.sort(by_two(ordered[ordered % 3 == 2])), by_two(rest))
    slots = np.maximum.accumulate(smaller) + np.arange(len(rest))
    merged, free = np.empty(size, np.int64), np.ones(size, bool)
    merged[slots], free[slots] = rest, False
    merged[free] = ordered
    return merged


def earlier_owner(text: np.ndarray, owner: np.ndarray, wanted: np.ndarray, window: int) -> np.ndarray:
    """Which of the `wanted` places start a string of `window` bytes that a smaller owner has at a wanted place too.

    Neighbours in suffix order are compared byte by byte.
    """
    found = np.zeros(len(text), bool)
    order = suffix_order(text.astype(np.int64) + 1, window)
    order = order[wanted[order]]
    if len(order):
        same = np.ones(len(order) - 1, bool)
        for step in range(window):
            unit = text[order + step]
            same &= unit[1:] == unit[:-1]
        first = np.flatnonzero(np.append(True, ~same))
        least = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(order))))
        found[order] = owner[order] > least
    return found
