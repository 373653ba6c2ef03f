"""The search for packings beats plain best-fit. All sizes are made up."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import best_fit, crossover, evolve, refill

CAPACITY = 2048


def _check(sizes, bins, capacity):
    assert sorted(item for members in bins for item in members) == list(range(len(sizes)))
    assert all(members and sum(sizes[i] for i in members) <= capacity for members in bins)


def _largest_first(sizes):
    return best_fit(sizes, sorted(range(len(sizes)), key=lambda i: -sizes[i]), [], CAPACITY)


def test_search_reaches_the_least_number_of_sequences_where_best_fit_does_not():
    won = 0
    for seed in range(10):
        rng = random.Random(seed)
        sizes = [min(CAPACITY - 1, int(rng.lognormvariate(6, 0.6)) + 60) for _ in range(300)]
        found, plain = evolve(sizes, [], CAPACITY, 24, seed=1), _largest_first(sizes)
        _check(sizes, found, CAPACITY)
        assert len(found) <= len(plain)
        won += len(found) == -(-sum(sizes) // CAPACITY) < len(plain)
    assert won >= 3


def test_search_saves_sequences_when_there_are_no_small_documents():
    rng = random.Random(2)
    sizes = [rng.randint(200, 1000) for _ in range(3000)]
    found = evolve(sizes, [], CAPACITY, 24, seed=1)
    _check(sizes, found, CAPACITY)
    assert len(found) < len(_largest_first(sizes))


def test_free_documents_take_the_places_of_smaller_ones():
    sizes = [5, 4, 7, 3]
    assert sorted(map(sorted, refill(sizes, [2, 3], [[0], [1]], 10))) == [[0, 1], [2, 3]]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_children_hold_every_document_once(sizes, seed):
    rng = random.Random(seed)
    parents = [best_fit(sizes, rng.sample(range(len(sizes)), len(sizes)), [], 20) for _ in range(2)]
    _check(sizes, crossover(sizes, *parents, rng.random(), 20, rng), 20)
    _check(sizes, evolve(sizes, parents[:1], 20, 5, seed), 20)
