from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cyclometrics.llm.suffix_collection import repeated_starts


def found(strings, width):
    symbols = np.frombuffer(b"".join(strings), np.uint8)
    who, starts = repeated_starts(symbols, np.array([len(s) for s in strings], np.int64), width)
    return [sorted(starts[who == i].tolist()) for i in range(len(strings))]


def brute_force(strings, width):
    seen = Counter(s[i : i + width] for s in strings for i in range(len(s) - width + 1))
    return [[i for i in range(len(s) - width + 1) if seen[s[i : i + width]] > 1] for s in strings]


@pytest.mark.parametrize("seed", range(25))
def test_equals_brute_force(seed):
    rng = random.Random(seed)
    strings = [bytes(rng.choice(b"ab\x00\xc3") for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(1, 12))]
    strings += [b"", b"aaaaaaaa", strings[0], strings[0][3:]]
    width = rng.randint(1, 9)
    assert found(strings, width) == brute_force(strings, width)


def test_no_strings():
    assert found([], 4) == []
    assert found([b"", b""], 4) == [[], []]
