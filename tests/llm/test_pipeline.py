"""Tests for the corpus pipeline, using sample documents and synthetic test cases."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from claimlake.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import collect_sorted_rows, collect_sorted_values


def test_each_stage_removes_expected_documents(spark, small_data):
    benchmark_text = pq.read_table(f"{small_data}/benchmark.parquet")["text"][0].as_py()
    rows = [
        (n, f"{generate_text(n, 1500)}\nSubscribe to our newsletter") for n in range(12)
    ]
    rows += [
        (
            20,
            f"{generate_text(20, 40)} you stupid idiot {generate_text(21, 40)} worthless scum, pathetic loser",
        ),
        (21, f"{generate_text(0, 1500)} again"),
        (22, f"{generate_text(22, 100)}\n{benchmark_text}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = documents(spark, rows)
    expected_dtypes, removed_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, small_data))
        assert docs_df.dtypes == expected_dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids.append(collect_sorted_values(removed_df, "doc_id"))
    assert removed_ids == [[20], [], [21, 9002, 9003, 9007], [22]]
    assert collect_sorted_rows(docs_df.filter("doc_id = 3"), "text") == [
        (generate_text(3, 1500),)
    ]
    packed_df = corpus_pipeline.pack(spark, docs_df, small_data)
    assert collect_sorted_values(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_values(docs_df, "doc_id")


def test_each_stage_handles_empty_input(spark, tiny_data):
    docs_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, tiny_data))
        assert docs_df.count() == 0


def test_packs_most_sample_documents_into_full_sequences(spark, tiny_data):
    packed_df = corpus_pipeline.run(spark, tiny_data)
    assert 130 < packed_df.select("doc_id").distinct().count() < 190
    sequence_lengths = collect_sorted_values(
        packed_df.groupBy("sequence_id").agg(F.sum("length").alias("size")), "size"
    )
    assert set(sequence_lengths[1:]) == {2048}


def test_cli_writes_padded_sequences(spark, tiny_data, target, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([tiny_data, target])
    assert set(map(len, collect_sorted_values(spark.read.parquet(target), "ids"))) == {
        4 * 2048
    }
