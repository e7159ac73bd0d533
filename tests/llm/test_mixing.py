"""Tests that source mixing meets per-source targets with full, evenly interleaved blocks."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from courtledger.llm import queries
from courtledger.llm.mixing import mix_sources, weights_by_name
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

WEIGHTS = {"books": 5, "code": 2, None: 1, "unwanted": 0}


def _compute_expected_targets(
    sizes: Counter, weights: dict, budget: float, epochs: int
) -> dict:
    targets, remaining = {}, dict(weights)
    while remaining:
        scale = (budget - sum(targets.values())) / sum(remaining.values())
        capped = [
            name
            for name, weight in remaining.items()
            if weight * scale > epochs * sizes[name]
        ]
        for name in capped or list(remaining):
            targets[name] = min(remaining.pop(name) * scale, epochs * sizes[name])
    return targets


def _assert_meets_targets(usage) -> None:
    sizes, sampled = Counter(), Counter()
    for source, size, word_count in rows(usage, "source", "size", "taken").elements():
        assert 0 <= word_count <= 2 * size
        sizes[source] += size
        sampled[source] += word_count
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = _compute_expected_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert dict(list(rows(usage, "source", "source_size"))) == sizes
    assert dict(list(rows(usage, "source", "target"))) == pytest.approx(targets)
    assert sampled == pytest.approx(targets, abs=0.5001)


@pytest.fixture(scope="module")
def library() -> list[tuple]:
    rng = random.Random(0)
    return [
        make_document(i, "word " * rng.randrange(60), source=rng.choice(list(WEIGHTS)))
        for i in range(400)
    ]


def _collect_mix_pieces(docs_df, seed=0) -> list:
    mix = mix_sources(
        docs_df, weights_by_name(WEIGHTS), max_epochs=3, block_tokens=16, seed=seed
    )
    return mix.pieces.drop("row_id").orderBy("slot", "offset").collect()


@pytest.fixture(scope="module")
def pieces(spark, library) -> list:
    return _collect_mix_pieces(create_documents_df(spark, library))


def test_slots_follow_van_der_corput_sequence_over_cumulative_weights(pieces):
    slots = list(
        dict.fromkeys((piece.slot, piece.source, piece.block) for piece in pieces)
    )
    block_counts = Counter(source for _, source, _ in slots)
    assert block_counts == pytest.approx(
        {name: len(slots) * WEIGHTS[name] / 8 for name in block_counts}, abs=2
    )

    block_sources = [name for name in WEIGHTS for _ in range(block_counts[name])]
    points = [int(f"{index:012b}"[::-1], 2) for index in range(2**12)]
    expected, assigned = [], Counter()
    for slot, source in enumerate(
        block_sources[point] for point in points if point < len(block_sources)
    ):
        expected.append((slot, source, assigned[source]))
        assigned[source] += 1
        assert (
            abs(
                assigned[source]
                - (slot + 1) * block_counts[source] / len(block_sources)
            )
            < 5
        )
    assert slots == expected


def test_blocks_are_full_and_tokens_are_used_once_per_epoch(pieces):
    for source in ("books", "code", None):
        source_pieces, tokens_packed = [
            piece for piece in pieces if piece.source == source
        ], 0
        doc_groups = [
            list(group)
            for _, group in groupby(
                source_pieces, lambda piece: (piece.epoch, piece.doc_key)
            )
        ]
        assert len(doc_groups) == len(
            {(piece.epoch, piece.doc_key) for piece in source_pieces}
        )
        for doc_pieces in doc_groups:
            tokens_read = 0
            for piece in doc_pieces:
                assert (piece.block, piece.offset, piece.first_token) == (
                    *divmod(tokens_packed, 16),
                    tokens_read,
                )
                tokens_packed = tokens_packed + piece.tokens
                tokens_read = tokens_read + piece.tokens
            assert tokens_read == doc_pieces[0].size or doc_pieces is doc_groups[-1]


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, library, pieces):
    assert (
        _collect_mix_pieces(create_documents_df(spark, library[::-1]).repartition(5))
        == pieces
    )
    assert _collect_mix_pieces(create_documents_df(spark, library), seed=1) != pieces


def test_edge_case_rows_and_sources_meet_targets(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        make_document(1, "", source="Wordless"),
        make_document(2, "a b", source="é"),
    ]
    usage = (
        queries.build_training_mix(create_documents_df(spark, docs)).usage().toArrow()
    )
    assert len(usage) == len(docs)
    _assert_meets_targets(usage)


def test_budget_above_capacity_includes_every_document_in_every_epoch(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    mix = mix_sources(
        docs_df, F.lit(1), budget_share=9, max_epochs=2, size=F.col("n_chars")
    )
    mixed = mix.whole_documents(docs_df).toArrow()
    assert_multisets_equal(
        rows(mixed, *docs_df.columns[:5]),
        to_multiset(*2 * [row for row in EDGE_CASE_DOCUMENTS if row[4]]),
    )
    assert_conflicting_columns_preserved(mixed)


def test_duplicate_documents_preserve_extra_columns(spark):
    crawls_df = create_crawls_df(spark, CRAWLS)
    mixed_df = mix_sources(
        crawls_df, F.lit(1), budget_share=2, max_epochs=2
    ).whole_documents(crawls_df)
    assert_multisets_equal(rows(mixed_df, "doc_id", "crawl"), to_multiset(*2 * CRAWLS))


def test_empty_input_returns_no_rows(spark):
    assert not rows(queries.build_training_mix(create_documents_df(spark, [])).usage())


def test_source_mixing_job_meets_targets(spark, sample_archive):
    _assert_meets_targets(queries.source_mixing(spark, sample_archive).toArrow())
