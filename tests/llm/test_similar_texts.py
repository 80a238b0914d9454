"""Similar texts against a comparison of all pairs."""

import numpy as np

from keelson.llm import similar_texts as near
from keelson.llm.components import connected_components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plainly(rows):
    """Links and classes by comparing every two rows."""
    sets, n = [shingles(x) for _, x in rows], len(rows)
    link = lambda i, j: (rows[i][1] or "") == (rows[j][1] or "") or bool(sets[i]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9
    links = [[j for j in range(n) if j != i and link(i, j)] for i in range(n)]
    found = {}
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        found[i] = (rows[i][0], min((rows[j][0] for j in seen if rows[j][0] is not None), default=None), len(links[i]))
    return sorted(found.values(), key=str)


def made_rows():
    """Made-up texts: copies, texts with some words changed, short ones, and chains of ever more changes."""
    rng = np.random.default_rng(8)
    texts = [None, "", "", " ", "one", "One", "two words", "two  words", "a b c d", "a b c d e", "solo text that stands alone here"]
    for size in (30, 60, 200, 700):
        words = [f"w{x}" for x in rng.integers(0, 5000, size)]
        texts += [" ".join(words)] * 3 + [" ".join(words).upper()]
        for _ in range(12):  # each changes one more word of the last
            words = words.copy()
            words[rng.integers(0, size)] = f"new{rng.integers(0, 10**6)}"
            texts.append(" ".join(words))
    return [(int(i), x) for i, x in zip(rng.permutation(len(texts)), texts, strict=True)] + [(None, "no id here at all now"), (None, texts[-1]), (5, "twice")]


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, content string, lead int").repartition(3)
    assert sorted((tuple(r) for r in near.similar_texts(docs).collect()), key=str) == plainly(rows)
    return docs


def test_links_and_classes_equal_a_comparison_of_all_pairs(spark):
    rows = made_rows()
    docs = check(spark, rows)
    kept = near.one_of_each(docs)
    assert kept.columns == docs.columns
    classes = {c for _, c, _ in plainly(rows)}
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(classes, key=str)


def test_groups_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_TEXTS", 5)
    check(spark, made_rows())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near.similar_texts(docs).collect() == [] and near.one_of_each(docs).collect() == []


def test_prefix_is_as_long_as_the_target_allows():
    k = near.prefix_length()
    found = lambda length: 1 - (1 - near.THRESHOLD**length) ** near.TREES
    assert found(k) >= near.TARGET_RECALL > found(k + 1)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(50, 50), (60, 61), (61, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}, 60: 60, 61: 60}
