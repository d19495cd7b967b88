"""Arrays of numbers packed into binary cells, to shuffle many small facts as few rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Facts that a task gathers before it deals them out.
GATHERED = 4_000_000


def squeeze(values: np.ndarray) -> bytes:
    """Differences of neighbours, one byte plane after the other, compressed."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, values.dtype.itemsize).T).tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(planes, codec="zstd", asbytes=True) if planes else b"")


def unsqueeze(cell: bytes, kind: type) -> np.ndarray:
    count, size = int.from_bytes(cell[:8], "little"), np.dtype(kind).itemsize
    if not count:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(cell[8:], count * size, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel(), dtype=kind)


def unsqueeze_all(cells: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unsqueeze(c.as_py(), kind) for c in cells)])


class Gatherer:
    """Arrays of equal length, collected until there are enough of them to send."""

    def __init__(self, width: int):
        self.width, self.held, self.size = width, [], 0

    def add(self, *arrays: np.ndarray) -> None:
        self.held.append(arrays)
        self.size += len(arrays[0])

    def take(self) -> list[np.ndarray]:
        out = [np.concatenate(x) for x in zip(*self.held)] if self.held else [np.zeros(0, np.int64)] * self.width
        self.held, self.size = [], 0
        return out


def parts_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Deal unsigned hashes into ``parts`` equal ranges, in their order."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def dealt(part: np.ndarray, parts: int, *arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The arrays' rows of part 0, of part 1 and so on, each in the given order."""
    order = np.argsort(part.astype(np.uint32), kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield tuple(x[order[a:b]] for x in arrays)
