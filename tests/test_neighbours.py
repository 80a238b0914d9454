"""The nearest items of every item against a comparison of all pairs."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from keelson.operators.neighbours import counted_pairs


def all_pairs(cells, top_n):
    held, baskets = {}, {}
    for basket, item in cells:
        held.setdefault(item, set()).add(basket)
        baskets.setdefault(basket, set()).add(item)
    found = set()
    for a in held:
        near = {b for basket in held[a] for b in baskets[basket]} - {a}
        scored = [(-round(len(held[a] & held[b]) / math.sqrt(len(held[a]) * len(held[b])), 12), b) for b in near]
        found |= {(a, b, -score) for score, b in sorted(scored)[:top_n]}
    return found


def shops(seed, items, baskets, kinds):
    """Baskets of mostly one kind of item, and one that holds every item."""
    rng = random.Random(seed)
    cells = {(0, item) for item in range(items)}
    for basket in range(1, baskets):
        own = [i for i in range(items) if i % kinds == basket % kinds]
        chosen = rng.sample(own, min(len(own), rng.randint(1, 6))) + rng.sample(range(items), min(items, rng.choice([0, 1, 1, 12])))
        cells |= {(basket, item) for item in chosen}
    return sorted(cells)


def test_a_basket_of_everything_adds_no_pairs(spark):
    rng = random.Random(5)
    everything = [(0, item) for item in range(120)]
    kinds = {n: [n % 12 + 12 * i for i in rng.sample(range(10), 6)] for n in range(1, 400)}
    cells = everything + [(basket, item) for basket, items in kinds.items() for item in items]
    _, _, pairs = counted_pairs(spark.createDataFrame(cells, "customer long, product long"), "customer", "product", 5)
    assert {(r.a, r.b) for r in pairs.collect()} == {pair for items in kinds.values() for pair in combinations(sorted(items), 2)}
