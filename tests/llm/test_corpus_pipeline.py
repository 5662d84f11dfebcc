"""The stages in order over small tables of the test data, and over rows made up for the tests."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from cairn.session import shared_dir


def test_stages_drop_and_keep(spark, data_dir):
    base = os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, base), "stage-test")
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    assert docs.select("text").distinct().count() == left
    assert corpus_pipeline.STAGES[-1][1](spark, docs, base).where("exact").count() == left


def test_stages_of_no_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, base)
        assert made.count() == 0


def test_rows_that_share_an_id_are_judged_one_by_one(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    shared, unique, twice = ("a text that two documents have, word for word " * 2, "nobody else has written this sentence about rivers", "one row that was delivered two times in full")
    rows = [(0, shared), (1, shared), (1, unique), (2, twice), (2, twice), (None, "a document without a number"), (None, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents):
        assert sorted(r["text"] for r in stage(spark, docs, base).collect()) == sorted({t for _, t in rows})
    leak = spark.read.parquet(f"{base}/benchmark.parquet").first()["text"]
    docs = spark.createDataFrame([(1, f"before {leak} after"), (1, unique)], "doc_id long, text string")
    assert [r["text"] for r in corpus_pipeline.without_benchmarks(spark, docs, base).collect()] == [unique]


def test_documents_in_files_are_numbered_without_a_copy(spark, tmp_base):
    spark.range(0, 500, 1, 3).selectExpr("id % 7 as doc_id", "concat('text ', id) as text").write.parquet(f"{tmp_base}/docs")
    docs = spark.read.parquet(f"{tmp_base}/docs")
    copies = lambda: set(os.listdir(folder)) if os.path.isdir(folder := f"{shared_dir(spark).removeprefix('file:')}/numbered-documents") else set()
    before = copies()
    rows = corpus_pipeline._numbered(docs)
    found = {r["text"]: r[corpus_pipeline.ROW] for r in rows.collect()}
    assert len(set(found.values())) == len(found) == 500 and copies() == before
    assert {r["text"]: r[corpus_pipeline.ROW] for r in rows.repartition(5).collect()} == found
    # Parts or repeats of the files have no such places.
    for other in (docs.limit(100), docs.where("doc_id = 3"), docs.withColumn("twice", F.explode(F.array(F.lit(1), F.lit(2))))):
        rows = corpus_pipeline._numbered(other)
        assert rows.select(corpus_pipeline.ROW).distinct().count() == other.count()
    assert len(copies()) == len(before) + 3
