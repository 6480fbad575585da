"""Stages of the corpus pipeline on documents made up for the tests."""

import random

import corpus_pipeline


def test_one_of_each_keeps_unique_texts_whatever_their_ids(spark):
    draw = random.Random(7)
    a, b, c, d, e = (" ".join(str(draw.random()) for _ in range(60)) for _ in range(5))
    rows = [(5, a), (3, a), (None, a), (3, b), (None, c), (None, d), (None, d), (9, e), (9, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, a), (3, b), (None, c), (None, d), (9, e)], key=str)


def test_good_text_keeps_all_documents_if_labels_are_too_few(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(30)], "doc_id bigint, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.good_text(spark, docs, str(tmp_path)).count() == 40
