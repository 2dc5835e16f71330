"""The stages of the corpus pipeline, with their results written and read again in between."""

from __future__ import annotations

import corpus_pipeline
from clickwell.llm import mixing


def test_token_ids_keep_the_training_order(spark, tmp_path):
    rows = [(i, f"text {i} " + "word " * (i % 50), "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r["doc_id"] for r in mixing.mix(docs, mixing.rotating_schedules(docs)).collect()]
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    # Several tasks write, each several files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed.write.option("maxRecordsPerFile", 40).parquet(f"{tmp_path}/mixed")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    names = [f.rsplit("/", 1)[1] for f in stored.inputFiles()]
    assert len(names) > len({n[:10] for n in names}) > 1
    encoded = corpus_pipeline.encode_texts(spark, stored, "")
    encoded.write.parquet(f"{tmp_path}/ids")
    got = spark.read.parquet(f"{tmp_path}/ids").collect()
    assert len({r["position"] for r in got}) == len(order)
    assert [r["doc_id"] for r in sorted(got, key=lambda r: r["position"])] == order
    assert [r["doc_id"] for r in got] != order


def test_documents_without_files_are_placed_as_they_are_read(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    got = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert [r["doc_id"] for r in sorted(got, key=lambda r: r["position"])] == list(range(50))


def test_texts_stay_if_no_language_is_named(spark):
    rows = [(0, "Some words.", None), (1, "größer", None), (2, "12 - 3", None), (3, "", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert corpus_pipeline.identify_language(spark, docs, "").collect() == docs.where("doc_id < 2").collect()
