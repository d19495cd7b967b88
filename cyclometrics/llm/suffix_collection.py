"""Repeated substrings of a collection of strings, by column-wise suffix sorting.

All strings grow at the same time, from their last symbol to their first. Each
round puts one more symbol in front of every string's suffix, finds the new
suffixes' places among all suffixes so far from the collection's
Burrows-Wheeler transform, and inserts them there, together with the lengths
of the prefixes that neighbours share. Transform and lengths live in scratch
files that every round reads and writes from front to back.
"""

from __future__ import annotations

import tempfile

import numpy as np


class _Column:
    """A growing array that each insertion copies from one scratch file to another."""

    def __init__(self, capacity: int, first: np.ndarray):
        self.files = [np.memmap(tempfile.TemporaryFile(), first.dtype, "w+", shape=(capacity,)) for _ in range(2)]
        self.files[0][: len(first)] = first
        self.size = len(first)

    @property
    def values(self) -> np.ndarray:
        return self.files[0][: self.size]

    def insert(self, stays: np.ndarray, at: np.ndarray, new: np.ndarray) -> None:
        """``stays`` marks the places of the present values among all, ``at`` lists those of the new ones."""
        grown = self.files[1][: len(stays)]
        grown[stays] = self.values
        grown[at] = new
        self.files.reverse()
        self.size = len(stays)


def repeated_starts(symbols: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where substrings of ``width`` symbols start that also start elsewhere in the collection.

    ``symbols`` holds all strings one after the other, as small unsigned
    integers below the largest of their type. Returns the number of the string
    and the position in it for each such start.
    """
    count, ends = len(sizes), np.cumsum(sizes)
    none = np.iinfo(symbols.dtype).max

    def symbol_before(who: np.ndarray, length: int) -> np.ndarray:
        found = np.full(len(who), none, symbols.dtype)
        more = sizes[who] > length
        found[more] = symbols[ends[who[more]] - length - 1]
        return found

    # Empty suffixes come first, in the order of the strings, and share nothing.
    who = np.arange(count)
    before = _Column(int(sizes.sum()) + count, symbol_before(who, 0))
    shared = _Column(int(sizes.sum()) + count, np.zeros(count, np.int32))
    places = who
    for length in range(1, int(sizes.max(initial=0)) + 1):
        bwt, lengths = before.values, shared.values
        alive = sizes[who] >= length
        who, places = who[alive], places[alive]
        # A stable sort of the transform lists the suffixes that have a symbol in front, by that symbol and then by themselves.
        order = np.argsort(bwt, kind="stable")
        growing = np.full(len(bwt), -1)
        growing[places] = who
        growing = growing[order]
        new = np.flatnonzero(growing >= 0)
        who = growing[new]
        # New suffixes and those right after them have a new neighbour.
        total = before.size + len(new) - count
        touched = np.zeros(total + 1, bool)
        touched[new] = touched[new + 1] = True
        touched = np.flatnonzero(touched[:total])[::-1]
        own, previous = order[touched], order[touched - 1]
        alike = (touched > 0) & (bwt[own] == bwt[previous])
        common = alike.astype(np.int32)
        # The least length between two suffixes counts; mostly it is zero, which the place of the last zero tells.
        last_zero = np.maximum.accumulate(np.where(lengths == 0, np.arange(len(lengths)), -1))
        deeper = alike & (last_zero[own] <= previous)
        if deeper.any():
            bounds = np.stack([previous[deeper] + 1, own[deeper] + 1], axis=1).ravel()
            common[deeper] = np.minimum(np.minimum.reduceat(np.append(lengths, 0), bounds)[::2] + 1, width)
        places = count + new
        stays = np.ones(count + total, bool)
        stays[places] = False
        before.insert(stays, places, symbol_before(who, length))
        shared.insert(stays, places, np.zeros(len(new), np.int32))
        shared.values[count + touched] = common

    repeated = np.append(shared.values >= width, False)
    repeated = repeated[:-1] | repeated[1:]
    longer = np.empty(before.size, np.int64)
    longer[np.argsort(before.values, kind="stable")] = count + np.arange(before.size)
    found, who = [(np.zeros(0, np.int64),) * 2], np.arange(count)
    places = who
    for length in range(1, int(sizes.max(initial=0)) + 1):
        alive = sizes[who] >= length
        who, places = who[alive], longer[places[alive]]
        hit = who[repeated[places]]
        found.append((hit, sizes[hit] - length))
    return tuple(np.concatenate(x) for x in zip(*found))
