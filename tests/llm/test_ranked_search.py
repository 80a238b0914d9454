"""Ranked search against scores worked out for every document."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm import ranked_search as search

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def plain_terms(text):
    return Counter(re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plainly(docs, queries, best):
    counted = [(i, plain_terms(t)) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    count, total = len(counted), sum(n for *_, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for t, n in held.items()}
    rows = []
    for name, text in queries:
        scored = []
        for i, c, n in counted:
            m = 25 + 75 * n * count // total
            score = sum(k * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, k in plain_terms(text).items() if t in c)
            if score:
                scored.append((-score, i))
        rows += [(name, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


def made_docs():
    """Made-up documents over a few hundred words of unequal frequency; some equal, one long, one with a long word."""
    rng = np.random.default_rng(12)
    texts = [" ".join(f"Wé{x}" for x in rng.zipf(1.3, rng.integers(1, 120)) % 900) for _ in range(1500)]
    texts += texts[:40] + [None, "", " -! ", "x" * 3000, "É é 7seven_seven Wé1", " ".join(f"wé{x}" for x in rng.zipf(1.2, 30_000) % 2000)]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)) + 7, texts, strict=True)]


@pytest.mark.parametrize("small", [False, True])
def test_best_documents_equal_a_full_scan(spark, monkeypatch, small):
    if small:
        for name, value in {"BLOCK": 4, "SHARD_DOCS": 100, "LOT_BYTES": 300, "_FIRST_WINDOW": 16, "SLICE_BYTES": 2000}.items():
            monkeypatch.setattr(search, name, value)
    docs = made_docs()
    queries = [(i, docs[i * 31][1]) for i in range(40) if docs[i * 31][1]] + [(90, "wé1 wé1 wé2, wé899"), (91, "unknown"), (92, ""), (93, "seven É")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, term string, shard int").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0], (95, None)], "item_id long, text string")
    found = search.search(search.build_index(frame), asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plainly(docs, queries, 10)


def test_few_blocks_are_unpacked():
    norms, shard = np.full(4000, 100), search._Shard()
    texts = ["common rare" if i in (5, 3000) else "common" for i in range(4000)]
    shard.add(pa.array(range(4000)), pa.array(texts, pa.large_string()))
    rows = {r["term"]: r for batch in shard.rows(0) for r in batch.to_pylist()}
    lists = {t: search._List(r["heads"], r["entries"], r["counts"], r["n_docs"], norms, lambda n: 100 + 0 * n) for t, r in rows.items() if t}
    top, _ = search.best_of_shard([(1, lists["common"]), (1000, lists["rare"])], 4000, np.arange(4000), 1)
    assert top.tolist() == [5] and lists["common"].packed.sum() > 20


def test_empty_tables(spark):
    docs, asked = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(search.build_index(docs), asked).collect() == []
    some = search.build_index(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    assert search.search(some, asked.limit(0)).collect() == []
