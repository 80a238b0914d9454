"""Repeated passages against a dictionary of all windows of the corpus."""

from collections import Counter

import numpy as np
import pytest

from keelson.llm import repeated_passages as repeats


def plainly(texts, length):
    data = [(x or "").encode() for x in texts]
    seen = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    found = []
    for x in data:
        gone = np.zeros(len(x) + 1, bool)
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        found.append((len(x), int(gone.sum()), spans, bytes(b for b, g in zip(x, gone, strict=False) if not g)))
    return found


def made_texts(rng, count):
    """Made-up texts put together from shared passages, own letters, and repeated signs."""
    say = lambda n: "".join(rng.choice(list("abcdeé "), n))
    shared = [say(n) for n in (8, 19, 20, 21, 35, 60, 150)]
    texts = [None, "", "ab", "a" * 70, "a" * 19, "ab" * 40, shared[5], shared[5], shared[6] * 2]
    for _ in range(count):
        texts.append("".join(shared[rng.integers(7)] if rng.random() < 0.5 else say(rng.integers(1, 50)) for _ in range(rng.integers(1, 7))))
    return texts


@pytest.mark.parametrize("block", [20_000, 7])
def test_removed_bytes_equal_those_of_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_STRETCHES", block)
    monkeypatch.setattr(repeats, "BUCKET_STRETCHES", 50)
    texts = made_texts(np.random.default_rng(block), 150)
    rows = [(i if i % 9 else None, x, "extra") for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string").repartition(4)
    found = repeats.remove_repeats(docs, length=20, gram=6).collect()
    want = [(r[0], *x) for r, x in zip(rows, plainly(texts, 20), strict=True)]
    assert sorted((tuple(r) for r in found), key=str) == sorted(((*x[:4], bytearray(x[4])) for x in want), key=str)


def test_nothing_repeats(spark):
    docs = spark.createDataFrame([(1, "abc" * 10), (2, None)], "doc_id long, text string")
    assert sorted(tuple(r)[:4] for r in repeats.remove_repeats(docs).collect()) == [(1, 30, 0, 0), (2, 0, 0, 0)]
    assert repeats.remove_repeats(docs.limit(0)).collect() == []
