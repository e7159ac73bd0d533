"""Tests that SimHash fingerprints and connected components match a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64

import corpus_pipeline
from courtledger.llm import queries, simhash
from courtledger.llm.multi_index import find_spanning_edges
from courtledger.llm.simhash import drop_near_duplicates, group_near_duplicates
from courtledger.operators.joins import BROADCAST_BYTES_KEY
from tests.compare import to_multiset, physical_plan, rows
from tests.feed import create_df
from tests.llm.samples import (
    CRAWLS,
    EDGE_CASE_DOCUMENTS,
    assert_multisets_equal,
    assert_conflicting_columns_preserved,
    create_crawls_df,
    make_document,
    create_documents_df,
    generate_text,
)


def _reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = zip(
        *(
            f"{xxh64(shingle.encode(), seed=42).intdigest():064b}"
            for shingle in shingles
        )
    )
    return sum(
        (2 * column.count("1") > len(shingles)) << 63 - i
        for i, column in enumerate(bits)
    )


def _reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def _is_within_hamming_distance(left: int, right: int, max_distance: int = 3) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(3, 1024), (3, 16), (1, 16), (4, 1024)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, distance, bucket_limit
):
    rng = random.Random(0)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    # Clusters vary in any bit, in one half only, or in so few that buckets overflow at every level.
    for bits in [range(64)] * 12 + [range(32), range(40, 64), range(7), range(28, 37)]:
        centre = rng.getrandbits(64)
        for _ in range(60):
            flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = rows(find_spanning_edges(fingerprints_df, distance, bucket_limit))
    pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if _is_within_hamming_distance(*pair, distance)
    ]
    assert _reference_connected_components(
        fingerprints, edges
    ) == _reference_connected_components(fingerprints, pairs)


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    # Each of these fingerprints is within Hamming distance 3 of 298 others.
    edges_df = find_spanning_edges(spark.range(4096).toDF("fingerprint"), 3)
    assert edges_df.count() < 4096 * 298 / 10


def test_probes_and_fingerprints_are_not_broadcast(spark):
    edges_df = find_spanning_edges(spark.range(100).toDF("fingerprint"), 3)
    assert not re.search("BroadcastHashJoin.*Inner", physical_plan(edges_df))
    docs_df = create_documents_df(
        spark, [make_document(i, generate_text(i % 3, 30)) for i in range(6)]
    )
    assert "Broadcast" not in physical_plan(group_near_duplicates(docs_df))


def test_dedup_stage_does_not_broadcast_probes(spark, monkeypatch):
    plans = []
    original_scratch_table = simhash.scratch_table
    monkeypatch.setattr(
        simhash,
        "scratch_table",
        lambda df: plans.append(physical_plan(df)) or original_scratch_table(df),
    )
    docs_df = create_documents_df(
        spark, [make_document(i, generate_text(i % 3, 30)) for i in range(6)]
    )
    assert rows(
        corpus_pipeline.deduplicate(spark, docs_df, ""), "doc_id"
    ) == to_multiset((0,), (1,), (2,))
    (search_plan,) = [plan for plan in plans if "MapInArrow" in plan]
    assert not re.search("BroadcastHashJoin.*Inner", search_plan)


def test_dedup_stage_shuffles_dropped_keys_above_broadcast_threshold(spark, settings):
    docs_df = create_documents_df(
        spark, [make_document(i, generate_text(i % 3, 30)) for i in range(103)]
    )
    # The keys of the 100 duplicates occupy over 11,000 bytes in a hash table.
    with settings({BROADCAST_BYTES_KEY: "10000"}):
        deduped_df = corpus_pipeline.deduplicate(spark, docs_df, "")
        assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2]
        assert "Broadcast" not in physical_plan(deduped_df)


def test_edge_case_rows_are_grouped_and_deduplicated_by_component(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        make_document(
            7, generate_text(1012, 50).replace("ba", "BA").replace(" ", "\n")
        ),
    ]
    grouped_df = group_near_duplicates(create_documents_df(spark, docs))
    component_ids = {
        _reference_simhash(None): 1001,
        _reference_simhash(generate_text(1008, 60)): 1008,
    }
    component_ids[_reference_simhash(generate_text(1012, 50))] = 7
    fingerprints = [(doc_id, _reference_simhash(text)) for doc_id, text, *_ in docs]
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in grouped_df.collect()
    ]
    assert_multisets_equal(
        to_multiset(*unsigned_rows),
        to_multiset(
            *(
                (doc_id, value, component_ids.get(value, doc_id))
                for doc_id, value in fingerprints
            )
        ),
    )

    deduped = drop_near_duplicates(create_documents_df(spark, docs)).toArrow()
    expected_ids = [-(2**62), 7, 1001, 1004, 1005, 1006, 1007, 1008, 1010, 1010]
    assert sorted(deduped["doc_id"].to_pylist()) == expected_ids
    assert_conflicting_columns_preserved(deduped)


def test_deduplication_is_independent_of_row_order(spark):
    forward_result, reversed_result = (
        rows(drop_near_duplicates(create_crawls_df(spark, crawls)), "doc_id", "crawl")
        for crawls in (CRAWLS, CRAWLS[::-1])
    )
    assert forward_result == reversed_result and forward_result.total() == 3


@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [("1000000", 0), ("0", 2)])
def test_documents_with_unique_keys_are_not_aggregated(
    spark, settings, broadcast_bytes, shuffles
):
    docs_df = create_documents_df(
        spark, [make_document(i, generate_text(i % 3, 30)) for i in range(6)]
    )
    conf = {
        BROADCAST_BYTES_KEY: broadcast_bytes,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(conf):
        deduped_df = drop_near_duplicates(docs_df)
        plan = physical_plan(deduped_df)
        assert rows(deduped_df, "doc_id") == to_multiset((0,), (1,), (2,))
    assert (
        "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == shuffles
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows(drop_near_duplicates(create_documents_df(spark, [])))


def test_simhash_dedup_job_matches_brute_force(spark, sample_archive):
    texts = rows(
        spark.read.parquet(f"{sample_archive}/documents.parquet"), "doc_id", "text"
    )
    fingerprints = {doc_id: _reference_simhash(text) for doc_id, text in texts}
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if _is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    component_ids = _reference_connected_components(fingerprints, pairs)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, value in fingerprints.items()
    ]
    assert_multisets_equal(
        rows(queries.simhash_dedup(spark, sample_archive)), to_multiset(*expected)
    )
