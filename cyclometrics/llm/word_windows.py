"""Words of many texts at once, and hashes of every run of consecutive words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomials over 64-bit wrap-around
arithmetic, so a prefix sum gives the hash of any run in constant time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i for i < size, modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(size, base, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(16, int(size).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHash:
    """One hash function for runs of 64-bit values; different seeds are independent."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.letters = rng.integers(0, 1 << 64, 256, np.uint64, endpoint=False)
        self.base = int(rng.integers(0, 1 << 61)) * 8 + 5

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = powers(self.base, len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * down[starts])

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.runs(self.letters[data], starts, ends)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (plus the end)."""
    blank = SPACES[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[: len(data)]
    previous = np.empty(len(data), bool)
    previous[:1] = True
    previous[1:] = blank[:-1]
    starts = np.flatnonzero(~blank & (previous | first))
    following = np.ones(len(data), bool)
    following[:-1] = blank[1:] | first[1:]
    ends = np.flatnonzero(~blank & following) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def window_starts(first_word: np.ndarray, width: int) -> np.ndarray:
    """Index of every word at which a window of ``width`` words fits into its text."""
    total = int(first_word[-1])
    left = np.repeat(first_word[1:], np.diff(first_word)) - np.arange(total)
    return np.flatnonzero(left >= width)


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs values[start : start + length] one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)]


def distinct_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of one run for each distinct content, and for every run which of those it equals."""
    letters = values.astype(np.uint64) + np.uint64(1)
    for seed in range(3, 1 << 30):
        hashes = RunHash(seed).runs(mixed(letters), starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        alike = first[which]
        lengths = ends - starts
        if np.array_equal(lengths, lengths[alike]) and np.array_equal(gathered(values, starts, lengths), gathered(values, starts[alike], lengths)):
            return first, which
    raise AssertionError("no hash function tells these runs apart")


def least_from(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values
