"""The corpus pipeline over made-up documents."""

import os

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    plain = lambda k: " ".join(f"word{k}n{i} and" for i in range(60))
    item = " ".join(f"question{i}" for i in range(20))
    rows = [(1, plain(1)), (2, plain(1)), (3, plain(2)), (4, plain(3) + " " + item), (5, "junk"), (6, None),
            (7, plain(4) + ' token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" end')]  # an invented token
    docs = spark.createDataFrame([(*r, "en", "a", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.where("start = 0").collect()) == [1, 3, 7]
    stage = docs
    for name, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, str(tmp_path))
        assert stage.columns == docs.columns, name
    assert "0a1b2c3d" not in "".join(r.text for r in stage.collect())
