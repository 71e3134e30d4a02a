"""The tour kernels against brute force over all visiting orders."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from stationflow.operators import tours


def brute(cost, start, end, free):
    best = None
    for perm in itertools.permutations(free):
        total = tours.path_cost(cost, start, list(perm), end)
        cand = (total, list(perm))
        if best is None or cand < best:
            best = cand
    return best[1], best[0]


def random_keys(rng, n, symmetric=False, small=False):
    hi = 4 if small else 5000
    dur = rng.integers(1, hi, size=(n, n))
    dist = rng.integers(1, hi, size=(n, n))
    if symmetric:
        dur = np.triu(dur) + np.triu(dur, 1).T
        dist = np.triu(dist) + np.triu(dist, 1).T
    key = tours.cost_key(dur, dist)
    np.fill_diagonal(key, 0)
    return key


@pytest.mark.parametrize("n_free", [0, 1, 2, 3, 5, 7])
@pytest.mark.parametrize("closed", [False, True])
@pytest.mark.parametrize("symmetric", [False, True])
@pytest.mark.parametrize("enumerate_max", [0, tours.ENUMERATE_MAX_FREE])
def test_exact_equals_brute_force(n_free, closed, symmetric, enumerate_max):
    rng = np.random.default_rng(n_free * 10 + closed * 3 + symmetric)
    for trial in range(5):
        size = n_free + 2
        key = random_keys(rng, size, symmetric=symmetric, small=trial % 2 == 0)
        end = 0 if closed else size - 1
        free = [i for i in range(1, size) if i != end]
        order, total = tours.exact_path(key, 0, end, free, enumerate_max=enumerate_max)
        b_order, b_total = brute(key, 0, end, free)
        assert total == b_total
        assert order == b_order


@pytest.mark.parametrize("enumerate_max", [0, tours.ENUMERATE_MAX_FREE])
def test_round_trip_tie_takes_smallest_sequence(enumerate_max):
    # symmetric costs: every round trip ties with its reverse
    key = random_keys(np.random.default_rng(7), 6, symmetric=True)
    order, _ = tours.exact_path(key, 0, 0, [1, 2, 3, 4, 5], enumerate_max=enumerate_max)
    assert order < order[::-1]


def test_dynamic_programme_equals_enumeration_on_larger_groups():
    rng = np.random.default_rng(11)
    for _ in range(3):
        key = random_keys(rng, 9, small=True)
        free = list(range(1, 8))
        assert tours.exact_path(key, 0, 8, free, enumerate_max=0) == tours.exact_path(key, 0, 8, free)


@pytest.mark.parametrize("enumerate_max", [0, tours.ENUMERATE_MAX_FREE])
def test_missing_leg_is_avoided_or_reported(enumerate_max):
    key = random_keys(np.random.default_rng(3), 4)
    key[0, 1] = tours.INF
    order, total = tours.exact_path(key, 0, 3, [1, 2], enumerate_max=enumerate_max)
    assert order == [2, 1]
    key[2, 1] = tours.INF
    order, total = tours.exact_path(key, 0, 3, [1, 2], enumerate_max=enumerate_max)
    assert order == [] and total == tours.INF


@pytest.mark.parametrize("n_free", [3, 6, 8])
def test_heuristic_is_a_valid_route_no_better_than_optimum(n_free):
    rng = np.random.default_rng(n_free)
    key = random_keys(rng, n_free + 2)
    end = n_free + 1
    free = list(range(1, end))
    order, total = tours.heuristic_path(key, 0, end, free)
    assert sorted(order) == free
    assert total == tours.path_cost(key, 0, order, end)
    _, best = tours.exact_path(key, 0, end, free)
    assert total >= best


def test_solve_is_exact_on_both_sides_of_the_limit():
    key = random_keys(np.random.default_rng(1), 6)
    above = tours.solve(key, 0, 5, [1, 2, 3, 4], exact_max=3)
    assert above == tours.solve(key, 0, 5, [1, 2, 3, 4]) and above[2]


@pytest.mark.parametrize("closed", [False, True])
def test_heuristic_handles_hundreds_of_stops(closed):
    import time

    rng = np.random.default_rng(5)
    n = 300
    xy = rng.uniform(0, 10000, size=(n + 2, 2))
    dist = np.rint(np.hypot(*(xy[:, None, :] - xy[None, :, :]).transpose(2, 0, 1))).astype(np.int64)
    key = tours.cost_key(dist, dist)
    end = 0 if closed else n + 1
    free = [i for i in range(1, n + 2) if i != end]
    began = time.perf_counter()
    order, total = tours.heuristic_path(key, 0, end, free)
    assert time.perf_counter() - began < 30
    assert sorted(order) == free
    assert total == tours.path_cost(key, 0, order, end)
    # far shorter than visiting the random points in index order
    assert total < 0.5 * tours.path_cost(key, 0, free, end)


def test_routes_above_the_subset_table_are_exact():
    rng = np.random.default_rng(4)
    for k, step in ((6, 1), (11, 2000), (13, 1)):
        place = rng.uniform(0, 5000, (k + 2, 2))
        far = np.sqrt(((place[:, None] - place[None]) ** 2).sum(axis=-1)) * rng.uniform(1, 1.3, (k + 2, k + 2))
        cost = tours.cost_key((far // step * step).astype(int), far.astype(int))
        free = list(range(2, k + 2))
        assert tours.pruned_path(cost, 0, 1, free) == tours.exact_path(cost, 0, 1, free)
    # Stops on a line: the best route visits them in order, however many there are.
    line = np.abs(np.subtract.outer(np.arange(20), np.arange(20))) * 100
    order, _, exact = tours.solve(tours.cost_key(line, line), 0, 19, list(range(1, 19)))
    assert exact and order == list(range(1, 19))
