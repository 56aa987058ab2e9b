"""Suffix arrays by doubling the length of the prefixes that are in order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sorted_suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``text``, and which of its suffixes start with the same string as the one before.

    ``text`` holds numbers from 0 to below ``2 ** 31``, and the strings compared are the first
    ``length`` symbols.  Suffixes that are in order by some symbols are put in order by twice as
    many: the rank of the suffix that far behind each tells the rest.  Only suffixes whose rank is
    not theirs alone are sorted again.
    """
    size, known = len(text), 1
    ranks = np.append(text, -1).astype(np.int64)  # the last is the empty suffix, before all others
    order, slots, waiting = np.arange(size), np.arange(size), np.arange(size)
    while len(waiting):
        if known <= length:
            part, names = known, ranks.copy()
        keys = (ranks[waiting] << 32) + ranks[np.minimum(waiting + known, size)] + 1
        by_key = np.argsort(keys)
        keys, waiting = keys[by_key], waiting[by_key]
        order[slots] = waiting
        first = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        many = np.diff(first, append=len(keys))
        ranks[waiting] = np.repeat(slots[first], many)
        shared = np.flatnonzero(np.repeat(many > 1, many))
        slots, waiting, known = slots[shared], waiting[shared], 2 * known
    if known <= length:
        part, names = known, ranks
    # Two parts of known rank, which may overlap, make up the whole string.
    same = np.zeros(size, bool)
    ends = np.minimum(order + length - part, size)
    same[1:] = (names[order[1:]] == names[order[:-1]]) & (names[ends[1:]] == names[ends[:-1]])
    return order, same


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order."""
    return sorted_suffixes(np.unique(text, return_inverse=True)[1], 1)[0].tolist()
