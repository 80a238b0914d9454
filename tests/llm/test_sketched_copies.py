"""Near copies against a comparison of all pairs, and sketches against exact similarity."""

import re

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm import sketched_copies as copies
from keelson.llm.textscan import passages


def shingles(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plainly(rows):
    sets, n = [shingles(x) for _, x in rows], len(rows)
    found = []
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            a = sets[todo.pop()]
            todo += [j for j in range(n) if j not in seen and a & sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and not seen.add(j)]
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        found.append((rows[i][0], len(sets[i]), least, rows[i][0] == least))
    return sorted(found, key=str)


def made_rows():
    """Made-up texts: copies, chains of ever more changes, short and empty ones, and words with accents."""
    rng = np.random.default_rng(3)
    texts = [None, None, "", " \n", "one", "One", "two words", "two  words", "two words more", "É a b", "é a b", "a b a b a b a b"]
    for size in (20, 60, 200, 900):
        words = [f"w{x}" for x in rng.integers(0, 4000, size)]
        texts += [" ".join(words)] * 3 + [" ".join(words).upper()]
        for _ in range(14):
            words = words.copy()
            words[rng.integers(0, size)] = f"new{rng.integers(0, 10**6)}"
            texts.append("\t".join(words))
        texts.append(" ".join(words[: size * 6 // 7]))
    rows = [(int(i), x) for i, x in zip(rng.permutation(len(texts)), texts, strict=True)]
    return [*rows, (None, "no id here at all"), (None, "no id here at all"), (None, texts[-1]), (5, "twice the same id")]


@pytest.mark.parametrize("block", [copies.BLOCK_TEXTS, 4])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(copies, "BLOCK_TEXTS", block)
    monkeypatch.setattr(copies, "_TOGETHER", 9 * block)
    rows = made_rows()
    docs = spark.createDataFrame([(*r, b"x", 1) for r in rows], "doc_id long, text string, content binary, size int").repartition(3)
    assert sorted((tuple(r) for r in copies.near_copies(docs).collect()), key=str) == plainly(rows)


def test_empty_table(spark):
    assert copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("similarity, possible", [(0.3, False), (0.5, False), (0.85, True), (0.95, True)])
def test_likelihood_tells_similar_sets(similarity, possible):
    rng, size = np.random.default_rng(1), 3000
    rows = []
    for _ in range(40):
        common = round(2 * size * similarity / (1 + similarity))
        shared = rng.integers(0, 1 << 63, common, np.uint64)
        rows += [np.concatenate([shared, rng.integers(0, 1 << 63, size - common, np.uint64)]) for _ in range(2)]
    sketch = copies.registers(np.repeat(np.arange(80), size), np.concatenate(rows))
    sizes = np.full(40, size)
    assert (copies.may_be_linked(sketch[::2], sketch[1::2], sizes, sizes) == possible).all()


def test_sketch_of_a_union_is_the_greater_of_both():
    one, two = np.random.default_rng(2).integers(0, 1 << 63, (2, 500), np.uint64)
    sketch = lambda x: copies.registers(np.zeros(len(x), np.int64), x)
    assert (sketch(np.concatenate([one, two])) == np.maximum(sketch(one), sketch(two))).all()


def test_long_texts_are_scanned_in_parts():
    # A made-up text with one very long word.
    text = " ".join([*(f"word{i % 700}" for i in range(3000)), "x" * 5000, "the", "end "])
    parts = [p[0].as_py() for p in passages(text, 3, 400)]
    assert len(parts) > 20 and max(map(len, parts)) < 8000
    assert set().union(*map(shingles, parts)) == shingles(text)
    assert list(passages("", 3)) == [pa.array([""], pa.large_string())]
