"""A tree of documents that share their most frequent terms, searched by branch and bound.

Documents are vectors of terms, the most frequent term first, so that
documents with equal beginnings share a path, as in an FP-tree. Each node
knows the largest count of every term and the smallest length norm below it.
Both only raise a score, so the score of a document made of them bounds those
of all documents below.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np

#: Documents below a node that are scored together instead of being divided further.
SCORED_TOGETHER = 64


def term_scores(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term with weight 1 adds to a document's score; it grows with the count and falls with the norm."""
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 12 * norms, 1)


class Best:
    """The best documents of one item so far, as (-score, id); equal scores go by id."""

    def __init__(self, size: int):
        self.size, self.found = size, []

    @property
    def least(self) -> int:
        """A score under this one changes nothing."""
        return -self.found[-1][0] if len(self.found) == self.size else 1

    def add(self, score: int, doc_id: int) -> None:
        insort(self.found, (-score, doc_id))
        del self.found[self.size :]


class DocumentTree:
    """``documents`` are (terms, counts, norm, id), with terms as ascending numbers under ``n_terms``, the most frequent first."""

    def __init__(self, documents: list[tuple[tuple[int, ...], list[int], int, int]], n_terms: int):
        documents = sorted(documents, key=lambda d: d[0])
        paths, sizes = [d[0] for d in documents], [len(d[0]) for d in documents]
        self.ids = [d[3] for d in documents]
        self.ranges, self.children = [(0, len(paths))], [[]]
        for node, (start, end) in enumerate(self.ranges):
            first, last = paths[start], paths[end - 1]
            if end - start <= SCORED_TOGETHER or first == last:
                continue
            shared = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
            while start < end:
                branch = paths[start][shared : shared + 1]
                stop = bisect_right(paths, branch, start, end, key=lambda path: path[shared : shared + 1])
                self.children[node].append(len(self.ranges))
                self.ranges.append((start, stop))
                self.children.append([])
                start = stop

        norms = np.array([d[2] for d in documents], np.int64)
        place = np.concatenate([np.array(p, np.int64) for p in paths]), np.repeat(np.arange(len(paths)), sizes)
        found = np.concatenate([np.array(d[1], np.int64) for d in documents])
        counts = np.zeros((n_terms, len(paths)), np.int32)
        counts[place] = found
        self.scores = np.zeros((n_terms, len(paths)), np.int32)
        self.scores[place] = term_scores(found, norms[place[1]])
        # Nodes without children follow each other in the order of documents and cover all of them.
        ends = sorted((n for n, below in enumerate(self.children) if not below), key=lambda n: self.ranges[n])
        starts = [self.ranges[n][0] for n in ends]
        most = np.zeros((n_terms, len(self.ranges)), np.int64)
        least = np.zeros(len(self.ranges), np.int64)
        most[:, ends], least[ends] = np.maximum.reduceat(counts, starts, axis=1), np.minimum.reduceat(norms, starts)
        for node in reversed(range(len(self.ranges))):
            if below := self.children[node]:
                most[:, node], least[node] = most[:, below].max(axis=1), least[below].min()
        self.bounds = term_scores(most, least)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add all documents that belong to the best ones of an item, given its terms and their weights."""
        bounds = (weights @ self.bounds[terms]).tolist()
        path = [0]
        while path:
            node = path.pop()
            if bounds[node] < best.least:
                continue
            if self.children[node]:
                path.extend(sorted(self.children[node], key=bounds.__getitem__))
                continue
            start, end = self.ranges[node]
            scores = weights @ self.scores[terms, start:end]
            for i in np.flatnonzero(scores >= best.least).tolist():
                best.add(int(scores[i]), self.ids[start + i])
