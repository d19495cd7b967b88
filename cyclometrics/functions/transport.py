"""Minimum-cost transport between places with a surplus and places with a shortage."""

from __future__ import annotations

import numpy as np

#: Savings below this are none: sums of costs are no more exact.
LEAST_SAVING = 1e-9


class _Plan:
    """A tree of ways between rows and columns that carries all amounts (the network simplex method).

    Rows are nodes 0 to n_rows - 1 and columns follow. ``amount[x]`` is what the
    way between x and its parent carries; ways in the tree cost exactly the
    price of their row plus that of their column.
    """

    def __init__(self, supply: list[int], demand: list[int], cost: np.ndarray):
        """Let each row in turn fill the columns that are cheapest for it; the last row takes what is left."""
        self.n_rows, self.cost = len(supply), cost
        nodes = self.n_rows + len(demand)
        self.parent, self.depth, self.amount, self.price = [-1] * nodes, [0] * nodes, [0] * nodes, [0.0] * nodes
        self.children: list[set[int]] = [set() for _ in range(nodes)]
        ways: list[list[tuple[int, int]]] = [[] for _ in range(nodes)]
        is_open = np.ones(len(demand), bool)
        for row, left in enumerate(supply):
            for column in np.where(is_open, cost[row], np.inf).argsort(kind="stable")[: is_open.sum()].tolist():
                sent = min(left, demand[column])
                left, demand[column] = left - sent, demand[column] - sent
                ways[row].append((self.n_rows + column, sent))
                ways[self.n_rows + column].append((row, sent))
                if not left and row < self.n_rows - 1:
                    break
                is_open[column] = False
        todo = [self.n_rows - 1]
        while todo:
            node = todo.pop()
            for other, sent in ways[node]:
                if other != self.parent[node]:
                    self.parent[other], self.depth[other], self.amount[other] = node, self.depth[node] + 1, sent
                    self.price[other] = float(cost[min(node, other), max(node, other) - self.n_rows]) - self.price[node]
                    self.children[node].add(other)
                    todo.append(other)

    def savings(self) -> list[tuple[int, int]]:
        """For each row that could save by another way, the way that saves most; greatest savings first."""
        price = np.array(self.price)
        extra = self.cost - price[: self.n_rows, None] - price[self.n_rows :]
        best = extra.argmin(axis=1)
        least = extra[np.arange(self.n_rows), best]
        rows = least.argsort(kind="stable")
        return [(int(row), int(best[row])) for row in rows[least[rows] < -LEAST_SAVING]]

    def use(self, row: int, column: int) -> None:
        """Send as much as possible from ``row`` to ``column`` instead of around, if that still saves."""
        parent, depth, amount, n_rows = self.parent, self.depth, self.amount, self.n_rows
        a, b = n_rows + column, row
        extra = float(self.cost[row, column]) - self.price[a] - self.price[b]
        if extra >= -LEAST_SAVING:
            return
        sides: tuple[list[int], list[int]] = ([], [])
        while a != b:
            if depth[a] >= depth[b]:
                sides[0].append(a)
                a = parent[a]
            else:
                sides[1].append(b)
                b = parent[b]
        # Every other way around carries less, beginning at both ends.
        side, given_up = min(((s, x) for s in (0, 1) for x in sides[s][::2]), key=lambda e: amount[e[1]])
        sent = amount[given_up]
        for nodes in sides:
            for x in nodes[::2]:
                amount[x] -= sent
            for x in nodes[1::2]:
                amount[x] += sent
        # The part of the tree that hung on the way given up now hangs on the new one.
        top, below = (row, n_rows + column) if side == 0 else (n_rows + column, row)
        node, above, carried = below, top, sent
        while True:
            former = parent[node]
            self.children[former].discard(node)
            self.children[above].add(node)
            parent[node], amount[node], carried = above, carried, amount[node]
            if node == given_up:
                break
            node, above = former, node
        as_below = below < n_rows
        todo = [below]
        while todo:
            node = todo.pop()
            depth[node] = depth[parent[node]] + 1
            self.price[node] += extra if (node < n_rows) == as_below else -extra
            todo.extend(self.children[node])


def cheapest_moves(surplus: np.ndarray, shortage: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much each surplus (row) gives to each shortage (column) so that the total cost is the least possible.

    As much is moved as the smaller of both totals. A first plan is improved way
    by way until no other way saves anything; the work depends on the number of
    places, hardly on the amounts. One more row, which costs nothing, fills the
    shortages that no surplus is left for.
    """
    if surplus.sum() > shortage.sum():
        return cheapest_moves(shortage, surplus, cost.T).T
    n_rows, n_columns = cost.shape
    if not n_rows or not n_columns:
        return np.zeros(cost.shape, np.int64)
    # Amounts are scaled up and each row gets one unit more, so that every way carries something and each step saves.
    scale = 2 * (n_rows + 2)
    supply = [int(x) * scale + 1 for x in [*surplus, shortage.sum() - surplus.sum()]]
    demand = [int(x) * scale for x in shortage]
    demand[-1] += n_rows + 1
    plan = _Plan(supply, demand, np.vstack([cost, np.zeros(n_columns)]))
    while ways := plan.savings():
        for row, column in ways:
            plan.use(row, column)
    moved = np.zeros((n_rows + 1, n_columns), np.int64)
    for node, other in enumerate(plan.parent):
        if other >= 0:
            moved[min(node, other), max(node, other) - n_rows - 1] = (plan.amount[node] + scale // 2) // scale
    return moved[:n_rows]
