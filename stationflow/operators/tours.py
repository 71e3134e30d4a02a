"""Per-group tour kernels (NumPy), run inside Spark tasks.

Costs are integer keys that order routes by duration, then distance (both
in tenths): ``key = duration * 2**32 + distance``. Sums of keys compare
exactly like the pair (total duration, total distance).

``exact_path`` is Held and Karp's (1962) dynamic programme over subsets,
evaluated one subset size at a time with NumPy. It stores the optimal
cost-to-go of every (visited set, node), so the route can be rebuilt forward
choosing, at each step, the smallest stop id that still completes an
optimal route: the lexicographically smallest optimal sequence.
``pruned_path`` gives the same route for larger groups. ``heuristic_path``
(farthest insertion or nearest neighbour, then relocation moves) is its bound,
and a fast near-optimal method of its own.
"""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np

KEY_SHIFT = 32
INF = np.int64(1) << np.int64(60)

# Largest number of free stops for which all subsets are laid out: 2**15 subsets x 16 nodes.
EXACT_MAX_FREE = 15

# Up to this many free stops, all visiting orders are scored at once.
ENUMERATE_MAX_FREE = 7


@lru_cache(maxsize=None)
def _orders(k: int) -> np.ndarray:
    """All orders of k stops, in lexicographic order (k! x k)."""
    return np.array(list(itertools.permutations(range(k))), dtype=np.int64).reshape(-1, k)


@lru_cache(maxsize=None)
def _layers(k: int) -> list[np.ndarray]:
    """Subset masks of k bits grouped by size (size 1 to k)."""
    masks = np.arange(1 << k, dtype=np.int64)
    counts = np.array([bin(m).count("1") for m in range(1 << k)], dtype=np.int64)
    return [masks[counts == p] for p in range(1, k + 1)]


def _enumerate_path(cost: np.ndarray, start: int, end: int, free: list[int]) -> tuple[list[int], int]:
    """Score every visiting order at once; the first cheapest in lexicographic
    order is the smallest id sequence among the optimal ones."""
    nodes = np.array(free, dtype=np.int64)[_orders(len(free))]
    total = np.minimum(cost[start, nodes[:, 0]], INF)
    for j in range(1, nodes.shape[1]):
        total = np.minimum(total + cost[nodes[:, j - 1], nodes[:, j]], INF)
    total = np.minimum(total + cost[nodes[:, -1], end], INF)
    best = int(np.argmin(total))
    if total[best] >= INF:
        return [], int(INF)
    return [int(x) for x in nodes[best]], int(total[best])


def cost_key(duration_tenths: np.ndarray, distance_tenths: np.ndarray) -> np.ndarray:
    return (duration_tenths.astype(np.int64) << np.int64(KEY_SHIFT)) + distance_tenths.astype(np.int64)


def exact_path(cost: np.ndarray, start: int, end: int, free: list[int],
               enumerate_max: int = ENUMERATE_MAX_FREE) -> tuple[list[int], int]:
    """Cheapest route from ``start`` through every node of ``free`` to ``end``.

    ``cost`` is a square matrix of keys (``INF`` = no leg); ``free`` lists
    node indices in tie-break order (ascending station id). ``end`` may equal
    ``start`` for a round trip. Returns the visiting order of ``free`` and
    the total key, or ([], INF) if no route exists. Up to ``enumerate_max``
    free stops every order is scored at once; above that the dynamic
    programme runs.
    """
    k = len(free)
    if k > EXACT_MAX_FREE:
        raise ValueError(f"{k} free stops exceed the exact limit of {EXACT_MAX_FREE}")
    if 0 < k <= enumerate_max:
        return _enumerate_path(cost, start, end, free)
    nodes = np.array(free + [start], dtype=np.int64)
    # to_free[c, j]: cost from node c (free nodes, then start) to free[j]
    to_free = cost[np.ix_(nodes, np.array(free, dtype=np.int64))] if k else np.zeros((1, 0), dtype=np.int64)
    to_end = cost[nodes, end]
    size = 1 << k
    g = np.full((size, k + 1), INF, dtype=np.int64)
    g[0, :] = to_end
    if k:
        for layer in _layers(k):
            best = np.full((layer.size, k + 1), INF, dtype=np.int64)
            for j in range(k):
                bit = np.int64(1) << np.int64(j)
                sel = layer[(layer & bit) != 0]
                if sel.size == 0:
                    continue
                rest = g[sel ^ bit, j]
                cand = np.minimum(to_free[:, j][None, :] + rest[:, None], INF)
                idx = np.searchsorted(layer, sel)
                best[idx] = np.minimum(best[idx], cand)
            g[layer] = best
    total = int(g[size - 1, k])
    if total >= INF:
        return [], int(INF)
    order: list[int] = []
    c, mask, remaining = k, size - 1, total
    while mask:
        for j in range(k):
            bit = 1 << j
            if mask & bit and int(to_free[c, j]) + int(g[mask ^ bit, j]) == remaining:
                order.append(free[j])
                remaining -= int(to_free[c, j])
                c, mask = j, mask ^ bit
                break
        else:
            raise RuntimeError("route reconstruction failed")
    return order, total


def pruned_path(cost: np.ndarray, start: int, end: int, free: list[int]) -> tuple[list[int], int]:
    """The same route as :func:`exact_path`, for any number of stops.

    The programme runs over sets of visited stops from the end backwards and
    drops a set once its cost and a lower bound of the rest exceed a known
    route. The bound takes the cheapest leg out of every other stop, plus what
    the cheapest leg into it costs beyond that. Nothing that an optimal route
    needs is dropped.
    """
    k = len(free)
    nodes = np.array(free, dtype=np.int64)
    among = cost[np.ix_(nodes, nodes)].copy()
    np.fill_diagonal(among, INF)
    out = among.min(axis=1)
    leave = int(cost[start, nodes].min())
    into = np.minimum((among - out[:, None]).min(axis=0), cost[start, nodes] - leave)
    least, enter = [int(x) for x in out + into], [int(x) for x in into]
    known = path_cost(cost, start, heuristic_path(cost, start, end, free)[0], end)
    legs, full = among.tolist(), (1 << k) - 1
    # Cost from stop j through the set's other stops to the end, by (set, j).
    layer = {(1 << j, j): int(cost[free[j], end]) for j in range(k)}
    layers, rest = [layer], {1 << j: sum(least) - least[j] for j in range(k)}
    for _ in range(k - 1):
        wider: dict[tuple[int, int], int] = {}
        wider_rest: dict[int, int] = {}
        for (visited, j), so_far in layer.items():
            room = known - leave - so_far
            for i in range(k):
                if visited >> i & 1:
                    continue
                outside = rest[visited] - least[i]
                if legs[i][j] + outside + enter[i] > room:
                    continue
                key = (visited | 1 << i, i)
                total = so_far + legs[i][j]
                if total < wider.get(key, INF):
                    wider[key] = total
                    wider_rest[key[0]] = outside
        layer, rest = wider, wider_rest
        layers.append(layer)
    totals = {j: int(cost[start, free[j]]) + c for (_, j), c in layer.items()}
    best = min(totals.values())
    j = min(j for j, c in totals.items() if c == best)
    order, visited = [free[j]], full
    for smaller in reversed(layers[:-1]):
        left = layers[len(order) * -1][visited, j]
        visited ^= 1 << j
        j = next(i for i in range(k) if (visited, i) in smaller and legs[j][i] + smaller[visited, i] == left)
        order.append(free[j])
    return order, best


def path_cost(cost: np.ndarray, start: int, order: list[int], end: int) -> int:
    seq = [start, *order, end]
    return int(sum(int(cost[a, b]) for a, b in zip(seq[:-1], seq[1:])))


def nearest_path(cost: np.ndarray, start: int, free: list[int]) -> list[int]:
    """The order that always goes on to the free stop of least duration; ties go to the first in ``free``."""
    left, order = list(free), []
    while left:
        order.append(left.pop(int(np.argmin(cost[order[-1] if order else start, left] >> KEY_SHIFT))))
    return order


def heuristic_path(cost: np.ndarray, start: int, end: int, free: list[int], max_passes: int = 50) -> tuple[list[int], int]:
    """Near-optimal route: the cheaper of farthest insertion and nearest neighbour, improved by relocating single stops.

    Works on asymmetric costs in O(n^2) per insertion sweep and per
    improvement pass: each candidate's distance to the route is updated as
    stops are inserted, and a relocation is scored from the legs it changes.
    Every accepted move lowers the exact key sum, so the result never costs
    more than either route.
    """
    if not free:
        return [], path_cost(cost, start, [], end)
    c = np.asarray(cost, dtype=np.int64)
    nodes = np.array(free, dtype=np.int64)
    placed = np.zeros(nodes.size, dtype=bool)
    # cheapest leg, either way, between each stop and the route so far
    near = np.minimum(np.minimum(c[start, nodes], c[nodes, start]), np.minimum(c[end, nodes], c[nodes, end]))
    route = [start, end]
    lowest = np.iinfo(np.int64).min
    for _ in range(nodes.size):
        k = int(np.argmax(np.where(placed, lowest, near)))
        pick = int(nodes[k])
        placed[k] = True
        a = np.array(route[:-1], dtype=np.int64)
        b = np.array(route[1:], dtype=np.int64)
        pos = int(np.argmin(c[a, pick] + c[pick, b] - c[a, b])) + 1
        route.insert(pos, pick)
        near = np.minimum(near, np.minimum(c[pick, nodes], c[nodes, pick]))
    seq = min(route, [start, *nearest_path(c, start, free), end], key=lambda r: path_cost(c, start, r[1:-1], end))
    highest = np.iinfo(np.int64).max
    for _ in range(max_passes):
        improved = False
        i = 1
        while i < len(seq) - 1:
            node, p, q = seq[i], seq[i - 1], seq[i + 1]
            saved = c[p, node] + c[node, q] - c[p, q]
            rest = seq[:i] + seq[i + 1 :]
            a = np.array(rest[:-1], dtype=np.int64)
            b = np.array(rest[1:], dtype=np.int64)
            added = c[a, node] + c[node, b] - c[a, b]
            added[i - 1] = highest
            j = int(np.argmin(added))
            if added[j] < saved:
                seq = rest[: j + 1] + [node] + rest[j + 1 :]
                improved = True
            i += 1
        if not improved:
            break
    order = [int(x) for x in seq[1:-1]]
    return order, path_cost(cost, start, order, end)


def solve(cost: np.ndarray, start: int, end: int, free: list[int], exact_max: int = EXACT_MAX_FREE):
    """The cheapest route; above ``exact_max`` stops, sets that no optimal route needs are dropped on the way.

    Returns (order, total key, is_exact).
    """
    order, total = (exact_path if len(free) <= exact_max else pruned_path)(cost, start, end, free)
    return order, total, True
