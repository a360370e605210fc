"""Packing against the optimum found by trying every way to share out a few pieces."""

import random
from collections import Counter

from storefold.llm import packing


def fewest(lengths, capacity):
    """The smallest number of sequences, by putting each piece into every sequence with room."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if lengths[i] <= room:
                left = list(rooms)
                left.remove(room)
                place(i + 1, [*left, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def packed(lengths, capacity):
    layout = packing.improve_layout(packing.best_layout(Counter(lengths), capacity), capacity)
    held = Counter()
    for times, filling in layout:
        assert sum(size * copies for size, copies in filling) <= capacity
        held.update({size: times * copies for size, copies in filling})
    assert held == Counter(lengths)
    return sum(times for times, _ in layout)


def test_pieces_that_a_greedy_filling_misplaces():
    assert packed([50, 45, 43, 30, 12, 11, 9], 100) == 2


def test_few_pieces_take_the_fewest_sequences():
    rng = random.Random(1)
    for _ in range(1500):
        lengths = [rng.randrange(3, rng.choice([30, 60, 100])) for _ in range(rng.randrange(11))]
        assert packed(lengths, 100) == fewest(lengths, 100), lengths


def test_many_pieces_end_with_the_steps():
    rng = random.Random(2)
    lengths = [rng.randrange(700, 2049) for _ in range(30_000)]
    assert packing.least_sequences(Counter(lengths), 2048) <= packed(lengths, 2048) <= 30_000
