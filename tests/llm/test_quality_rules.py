"""Quality measures against a plain word-by-word version, and the ledger's policies."""

import re
from collections import Counter

import numpy as np

from keelson.llm import quality_rules as rules


def plainly(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    in_repeat = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(in_repeat))


def texts():
    rng = np.random.default_rng(3)
    vocabulary = ["a", "b", "é", "zwölf", "#x", "<b>", "A|B", "word,"]
    gaps = [" ", " ", " ", "\n", "\n", "\t", "  ", "\r\n", "\x0b"]
    made = ["".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(n)) for n in (1, 7, 8, 9, 40, 90, 300)]
    return [None, "", " \n ", "one", "\n\na\na\n", *made, made[3], "a b c d e f g h " * 5, "   x", "x" * 5000]


def test_measures_equal_a_plain_version(spark):
    rows = [(i, x, "other", 1) for i, x in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ledger string, Ledger_ int")
    judged, name = rules.add_ledger(docs)
    assert judged.columns == [*docs.columns, name]
    for r in judged.collect():
        assert tuple(r[name])[:5] == plainly(r.text), r.doc_id


def test_good_text_stays_and_junk_goes(spark):
    good = " ".join(f"word{i} and" for i in range(30))
    docs = spark.createDataFrame(
        [(1, good), (2, "too short"), (3, "the same eight words come here again now " * 9), (4, None), (5, good.replace(" ", "$$ ")),
         (1, good), (6, good.upper())], "doc_id long, text string")
    assert sorted(r.doc_id for r in rules.keep_good(docs).collect()) == [1, 1]
    assert sorted(r.doc_id for r in rules.keep_good(docs, "base").collect()) == [1, 1, 5, 6]
    assert rules.keep_good(docs.limit(0)).collect() == []


def test_ablation_counts_what_only_one_rule_rejects(spark):
    docs = spark.createDataFrame([(1, "$$ $$"), (2, "short"), (3, " ".join(map(str, range(100, 130))))], "doc_id long, text string")
    judged, name = rules.add_ledger(docs)
    found = {r.rule: (r.failed, r.rejected_only_by_it) for r in rules.ablation(judged, name).collect()}
    assert found["too_few_words"] == (2, 1)
    assert found["many_symbols"] == (1, 0)
    assert found["repeated_lines"] == (0, 0)
