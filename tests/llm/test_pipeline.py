"""Tests that the output shards reflect every stage of the corpus pipeline."""

from pathlib import Path

import pytest

import corpus_pipeline
from courtledger.llm.corpus import attach_documents, document_key
from courtledger.operators.joins import BROADCAST_BYTES_KEY
from courtledger.workspace import scratch_table, shared_folder
from tests.compare import to_multiset, physical_plan, rows
from tests.feed import create_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_document,
    create_documents_df,
    generate_text,
)


def _write_corpus(spark, corpus_dir: Path, docs: list[tuple]) -> str:
    create_documents_df(spark, docs).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, generate_text(9000, 30))]
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_drops_bad_documents_then_mixes_and_shards(spark, tmp_path):
    # The small source has the highest weight, so each of its remaining documents is sampled twice.
    small_docs = [
        make_document(i, generate_text(i, 200), source="a small one") for i in range(60)
    ]
    large_docs = [
        make_document(i, generate_text(i, 3000), source="big") for i in range(100, 200)
    ]
    bad_texts = [
        generate_text(900, 200).upper(),
        "too short",
        generate_text(3, 200),
        generate_text(100, 3000) + " end",
        f"{generate_text(901, 100)} {generate_text(9000, 30)}",
    ]
    bad_docs = [
        make_document(900 + i, text, source="a small one")
        for i, text in enumerate(bad_texts)
    ]
    corpus_dir = _write_corpus(
        spark, tmp_path, small_docs + large_docs + bad_docs + EDGE_CASE_DOCUMENTS
    )

    scratch_dir = Path(shared_folder(spark))
    existing_paths = set(scratch_dir.glob("courtledger-*"))
    shards = corpus_pipeline.run(spark, corpus_dir).toArrow()
    assert len(set(scratch_dir.glob("courtledger-*")) - existing_paths) == 1

    doc_counts = rows(shards, "doc_id")
    assert {doc_counts[row[:1]] for row in small_docs} == {2}
    assert {doc_counts[row[:1]] for row in large_docs} == {1, 2}
    assert {doc_counts[row[:1]] for row in bad_docs} == {0}
    assert (doc_counts[1008,], doc_counts[1009,]) == (2, 0)
    shard_slots = rows(shards, "shard", "slot")
    assert len(shard_slots) == len(shards) and {
        shard for shard, _ in shard_slots
    } == set(range(40))
    assert_conflicting_columns_preserved(shards, "shard", "slot")


def test_empty_corpus_preserves_columns(spark, tmp_path):
    corpus_dir = _write_corpus(spark, tmp_path, [])
    shards_df = corpus_pipeline.run(spark, corpus_dir)
    assert not rows(shards_df) and sorted(shards_df.columns) == sorted(
        create_documents_df(spark, []).columns
    )


def test_attach_documents_shuffles_each_side_once(spark, settings):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    results_df = scratch_table(docs_df.select(document_key(docs_df)))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            physical_plan(attach_documents(docs_df, results_df)).count("Exchange") == 2
        )


def test_attach_documents_skips_broadcast_when_shuffle_is_required(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    joined_df = attach_documents(
        docs_df, scratch_table(docs_df.select(document_key(docs_df)))
    )
    assert len(joined_df.collect()) == len(EDGE_CASE_DOCUMENTS)
    assert "Broadcast" not in physical_plan(joined_df)


@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [("1000000", 0), ("0", 2)])
def test_attach_documents_skips_aggregation_without_duplicates(
    spark, settings, broadcast_bytes, shuffles
):
    distinct_docs = list(dict.fromkeys(EDGE_CASE_DOCUMENTS))
    docs_df = create_documents_df(spark, distinct_docs)
    results_df = scratch_table(docs_df.select(document_key(docs_df), "n_chars"))
    conf = {
        BROADCAST_BYTES_KEY: broadcast_bytes,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(conf):
        joined_df = attach_documents(docs_df, results_df)
        plan = physical_plan(joined_df)
        actual = rows(joined_df.select("document.doc_id", "n_chars"))
    assert actual == to_multiset(
        *((doc_id, n_chars) for doc_id, *_, n_chars in distinct_docs)
    )
    assert (
        "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == shuffles
    )
