"""Language and quality: accuracy on documents held out from learning, and defined results for odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from keelson.llm import language, site_quality
from keelson.llm.frames import documents


def test_languages_of_held_out_documents(spark, sf01):
    found = language.document_languages(spark, sf01).join(documents(spark, sf01), "doc_id")
    r = found.where("held_out and length(text) > 40").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert r[0] > 0.97 and 0 <= r[1] <= r[2] <= 1


def test_odd_texts_and_no_training(spark):
    rows = [(1, "der hund und die katze", "de"), (2, "the dog and the cat", "en"), (3, "le chien et le chat", "fr"), (4, None, "fr"),
            (5, "12 !?", "en"), (6, "", None), (None, "the dog", None), (2, "the dog and the cat", "en"), (7, "x", None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, lang string, score string")
    found = {(r.doc_id, r.lang_pred) for r in language.identify(docs, language.train(docs)).collect()}
    assert found - {(7, "de"), (7, "en"), (7, "fr")} == {(1, "de"), (2, "en"), (3, "fr"), (4, "und"), (5, "und"), (6, "und"), (None, "en")}
    nothing = language.identify(docs, language.train(docs.limit(0))).collect()
    assert len(nothing) == len(rows) and {r.lang_pred for r in nothing} == {"und"}


def test_quality_of_held_out_documents(spark, sf01):
    docs = documents(spark, os.path.join(os.path.dirname(sf01), "sf0.1"))
    labels = documents(spark, os.path.join(os.path.dirname(sf01), "sf0.1"), "labels").withColumn("good", F.expr("quality = 1 and toxic = 0"))
    held_out = F.col("doc_id") % 4 == 0
    found = site_quality.judge(docs, labels.where(~held_out), host="source", path="lang").join(labels.where(held_out), "doc_id")
    kept, dropped = found.where("good").agg(F.avg(F.col("keep").cast("int"))).first()[0], found.where("not good").agg(F.avg((~F.col("keep")).cast("int"))).first()[0]
    assert kept > 0.97 and dropped > 0.85, (kept, dropped)


def test_sparse_sites_follow_the_corpus(spark):
    """Made-up sites: one good, one bad, and one with a single document of neutral text."""
    rng = np.random.default_rng(2)
    say = lambda: " ".join(f"{x}" for x in rng.choice(list("abcdefgh"), 30))
    rows = [(i, say() + (" awful" if i % 2 else " fine"), f"site{i % 2}", "p", bool(i % 2 == 0)) for i in range(200)]
    rows += [(500, say(), "site0", "p", None), (501, say(), "site1", "p", None), (502, say(), "new", None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, good boolean")
    found = {r.doc_id: r for r in site_quality.judge(docs, docs.select("doc_id", "good")).collect()}
    assert len(found) == len(rows)
    assert found[500].quality > 0.9 and found[501].quality < 0.1 and 0.3 < found[502].quality < 0.7
    assert site_quality.judge(docs.limit(0), docs.limit(0)).collect() == []
    assert site_quality.judge(docs, docs.limit(0)).count() == len(rows)
