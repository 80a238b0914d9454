"""Benchmark leaks against a comparison of every window with every item."""

import re
from collections import Counter

import numpy as np

from keelson.llm import benchmark_leaks as leaks


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def plainly(docs, items):
    found = set()
    for i, text in docs:
        have = shingles(text)
        for k, item in items:
            want = shingles(item)
            for start in range(max(1, len(have) - len(want) + 1) if want else 0):
                a, b = Counter(have[start : start + len(want)]), Counter(want)
                if sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                    found.add((i, k))
    return found


def made():
    """Made-up items, whole, changed and cut in documents."""
    rng = np.random.default_rng(6)
    say = lambda n: [f"w{x}" for x in rng.integers(0, 400, n)]
    items = [(i, " ".join(say(n))) for i, n in enumerate([5, 6, 12, 30, 45, 60, 30])]
    items += [(7, "too short"), (8, None), (9, items[3][1]), (10, "again and " * 12), (None, "item without an id of its own " * 3)]
    docs = [(1, None), (2, ""), (3, " ".join(say(300))), (4, "short")]
    for i, (_, item) in enumerate(items):
        words = (item or "").split()
        changed = words[:-3] + ["other"] * 3
        for k, passage in enumerate((words, changed, words[: len(words) // 2], [w.upper() + "," for w in words], [*words[:20], "new", *words[20:]])):
            docs.append((100 + 10 * i + k, " ".join([*say(k * 9), *passage, *say(20 * (k % 2))])))
    return [*docs, (3, items[4][1]), (None, items[5][1]), (None, "a clean text that has no id either")], items


def test_leaks_equal_a_comparison_of_all_windows(spark):
    docs, items = made()
    frame = spark.createDataFrame([(*x, 1, 2) for x in docs], "doc_id long, text string, item_id int, shingle int")
    benchmark = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, doc_id int")
    found = leaks.find_leaks(frame, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == plainly(docs, items)
    clean = leaks.without_leaks(frame, benchmark)
    assert clean.columns == frame.columns
    kept = {(r.doc_id, r.text) for r in clean.collect()}
    assert kept == {row for row in docs if not plainly([row], items)} and {i for i, _ in kept} >= {3, None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text of more than five words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.without_leaks(docs, none).count() == 1
    assert leaks.find_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_near_fingerprints_share_a_stored_block_value():
    near, rng = set(leaks._near_values()), np.random.default_rng(2)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in rng.choice(64, leaks.RADIUS, replace=False))
        assert any((flipped >> (8 * i)) & 255 in near for i in range(leaks.BLOCKS))
