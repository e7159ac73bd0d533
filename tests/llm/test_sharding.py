"""Tests that shards are balanced, complete and clustered despite skew, ties and nulls."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from courtledger.llm import queries
from courtledger.llm.sharding import assign_shards, shard_documents, write_shards
from tests.compare import to_multiset, rows
from tests.llm.samples import (
    CRAWLS,
    EDGE_CASE_DOCUMENTS,
    assert_multisets_equal,
    assert_conflicting_columns_preserved,
    create_crawls_df,
    make_document,
    create_documents_df,
)


def _bytes_by_shard(manifest) -> Counter:
    """Return the total bytes per shard, asserting that each shard's slots are contiguous."""
    sizes, slots = Counter(), defaultdict(list)
    for shard, slot, size in rows(manifest, "shard", "slot", "size").elements():
        sizes[shard] += size
        slots[shard].append(slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_nodes_split_at_weighted_median_of_widest_dimension(spark):
    # Including overhead, each language's longest text is as large as the other three combined.
    lengths = [83, 84, 85, 284]
    docs = [
        make_document(10 * lang_index + i, lang[0] * length, lang)
        for lang_index, lang in enumerate(["de", "en"])
        for i, length in enumerate(lengths)
    ]
    manifest_df = assign_shards(create_documents_df(spark, docs), target_bytes=300)
    assert rows(manifest_df.select("doc_key.doc_id", "shard", "slot")) == to_multiset(
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 0),
        (10, 2, 0),
        (11, 2, 1),
        (12, 2, 2),
        (13, 3, 0),
    )


def test_skewed_input_is_balanced_and_small_duplicate_groups_are_colocated(spark):
    rng = random.Random(0)
    texts = [f"{i} " * rng.randrange(5, 30) for i in range(500)] * 2 + [
        "flood " * 12
    ] * 500
    docs = [
        make_document(i, text, source=rng.choice(["hot", "hot", "hot", "other", None]))
        for i, text in enumerate(texts)
    ]
    manifest = (
        assign_shards(create_documents_df(spark, docs), 5)
        .select("doc_key.doc_id", "*")
        .toArrow()
    )
    sizes = _bytes_by_shard(manifest)
    assert sizes == pytest.approx(dict.fromkeys(range(5), sizes.total() / 5), rel=0.02)
    shard_by_doc_id = dict(list(rows(manifest, "doc_id", "shard")))
    assert all(shard_by_doc_id[i] == shard_by_doc_id[i + 500] for i in range(500))

    rerun_df = assign_shards(create_documents_df(spark, docs[::-1]).repartition(3), 5)
    assert_multisets_equal(
        rows(rerun_df, "doc_key", "shard", "slot"),
        rows(manifest, "doc_key", "shard", "slot"),
    )


def test_edge_case_rows_are_written_once_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    write_shards(shard_documents(docs_df, 3), str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards")
    assert_multisets_equal(
        rows(written, *docs_df.columns[:5]), to_multiset(*EDGE_CASE_DOCUMENTS)
    )
    assert_conflicting_columns_preserved(written, "shard", "slot")
    for shard in range(3):
        slots = pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist()
        assert slots == list(range(len(slots)))


def test_duplicate_documents_preserve_extra_columns(spark):
    sharded = shard_documents(create_crawls_df(spark, CRAWLS), 2).toArrow()
    assert_multisets_equal(rows(sharded, "doc_id", "crawl"), to_multiset(*CRAWLS))
    assert len(rows(sharded, "shard", "slot")) == len(CRAWLS)


def test_large_duplicate_group_is_preserved_and_spread_across_partitions(
    spark, crowded
):
    sharded_df = shard_documents(create_crawls_df(spark, [(1, 1)] * 8000), 1)
    actual = sharded_df.selectExpr("slot", "spark_partition_id() AS task").toArrow()
    assert sorted(actual["slot"].to_pylist()) == list(range(8000))
    assert len(rows(actual, "task")) > 1


def test_rows_differing_only_in_null_position_remain_distinct(spark):
    docs = [make_document(1, "same", "en", None), make_document(1, "same", None, "en")]
    sharded_df = shard_documents(create_documents_df(spark, docs), 1)
    assert rows(sharded_df, "lang", "source") == to_multiset(("en", None), (None, "en"))


@pytest.mark.parametrize("given", [[], [make_document(1, None)]])
def test_fewer_rows_than_shards(spark, given):
    assert _bytes_by_shard(
        assign_shards(create_documents_df(spark, given), 2)
    ).total() == 16 * len(given)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(create_documents_df(spark, []), 0)


def test_sharding_job_produces_forty_balanced_shards(spark, sample_archive):
    actual = queries.sharding(spark, sample_archive).toArrow()
    texts = rows(
        spark.read.parquet(f"{sample_archive}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_multisets_equal(
        rows(actual, "doc_id", "size", "text_crc32"), to_multiset(*expected)
    )
    sizes = _bytes_by_shard(actual)
    max_doc_size = max(size for _, size, _ in expected)
    assert sizes == pytest.approx(
        dict.fromkeys(range(40), sizes.total() / 40), abs=max_doc_size
    )
