"""Stages of the corpus pipeline.  All texts are made up."""

import corpus_pipeline


def test_one_row_of_each_group_of_copies_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0] + " more"), (None, texts[1]), (None, texts[1]),
            (None, texts[1] + " more"), (None, texts[2]), (7, texts[2]), (8, texts[3]), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert len(got) == 6 and {(1, texts[0]), (7, texts[2]), (8, texts[3]), (9, None), (None, "")} < set(got)
    assert sum((t or "").startswith("b0") for _, t in got) == 1


def test_a_document_with_a_whole_short_benchmark_item_goes(spark, tmp_dir):
    items = [("a", "which river flows through the old town of Haven"), ("b", "the town")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    rows = [(1, f"They asked: {items[0][1]}? Nobody knew."), (2, "We like the town and its old river.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, tmp_dir).collect()] == [2]


def test_all_stages_keep_columns_whose_names_they_use(spark, tmp_dir):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcdefgh"]
    rows = [(i, t, "s", "mine", "own", 7, "c", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, score string, _key string, n_removed int, "
                          "copies string, `a b` long").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([("a", "not in any text at all")], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    got = corpus_pipeline.run(spark, tmp_dir)
    assert got.columns == ["doc_id", "text", "source", "score", "_key", "n_removed", "a b", "copies"]
    assert {(r.doc_id, r.score, r._key, r.n_removed, r["a b"]) for r in got.collect()} <= {(i, "mine", "own", 7, i) for i in range(8)}
    assert got.count() == 8
