"""Spelling variants against a comparison of all words with each other."""

import re
from collections import Counter

import numpy as np
import pytest

from keelson.llm import spelling


def near(a, b):
    """One edit apart, by trying every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plainly(texts):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), x) for text in texts for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: c for w, c in Counter(runs).items() if c >= 2 and len(w) >= 7}
    form, rows = {}, {}
    for w in n:
        others = sorted((-n[v], v) for v in n if near(w, v))
        if others and -others[0][0] >= 10 * n[w]:
            form[w] = others[0][1]
        rows[w] = len(others)
    found = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        found.append((w, form.get(w), root, n[w], rows[w], n.get(form.get(w))))
    return sorted(found)


def made_texts():
    """Made-up words over few letters, with slips, capitals, accents and chains of ever rarer forms."""
    rng = np.random.default_rng(5)
    words = []
    for size in (7, 7, 8, 9, 12, 20):
        for turn in range(12):
            word = "".join(rng.choice(list("abÉé"), size))
            times, slower = (1500, 10) if turn == 0 else (60, 3)
            while times >= 2:
                words += [word] * int(times)
                at, kind = rng.integers(0, len(word)), rng.integers(0, 3)
                word = word[:at] + ("", "b", word[at] + "a")[kind] + word[at + 1 :]
                times /= rng.integers(slower, 13)
    words += ["aaaaaaa"] * 30 + ["aaaaaaaa"] * 3 + ["ABABABA", "abababa", "short", "short", "einmalig"] + ["z" * 5000] * 2 + ["z" * 5001] * 40
    words = [words[i] for i in rng.permutation(len(words))]
    return [" ".join(words[:900]), None, "", "1-2, 3!", "\n".join(words[900:2000]), *(f"{w}." for w in words[2000:])]


@pytest.mark.parametrize("most", [spelling.RANGE_WORDS, 3])
def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "RANGE_WORDS", most)
    monkeypatch.setattr(spelling, "_PIECE_CHARS", 100)
    texts = made_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = sorted(tuple(r) for r in spelling.spelling_forms(docs).collect())
    expected = plainly(texts)
    assert found == expected
    assert len({r[2] for r in expected if r[1] and r[1] != r[2]}) > 3  # some forms have forms of their own


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_forms(docs).collect() == []
