"""Find candidate duplicate passages in a corpus, along with the likely origin of each.

Each window of words is represented by its anchor: the n-gram with the lowest hash in that window
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, and adjacent
windows usually share one, so only anchors need to be shuffled and no duplicate is missed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from courtledger.functions.expressions import let
from courtledger.llm.corpus import words
from courtledger.llm.workers import map_texts, make_window_hasher
from courtledger.operators.joins import broadcast_if_small
from courtledger.operators.skew import split_skewed_groups
from courtledger.workspace import scratch_scope, scratch_table

POSITION_COLUMNS = ("doc", "digest", "start")

# Long texts are split into blocks of this many windows to bound the size of passages and origins.
WINDOWS_PER_BLOCK = 1 << 15

_ANCHORS_TYPE = (
    "struct<fingerprint: array<bigint>, first: array<int>, windows: array<int>>"
)


def find_candidate_passages(
    passages: DataFrame, window_words: int, anchor_words: int, seed: int
) -> DataFrame:
    """Return the segments of ``passages`` whose windows have anchors that occur more than once.

    Input and output both have ``POSITION_COLUMNS`` and ``text``, where ``start`` is the offset of
    the text's first word in the document. The output adds ``n_words``, ``origin`` (the block where
    the segment's anchors first occur) and ``is_reference`` (whether the segment is in that block).
    """
    with scratch_scope() as materialize:
        anchors_df = scratch_table(
            _extract_anchors(passages, window_words, anchor_words, seed)
        )
        repeated_df = split_skewed_groups(anchors_df, ["fingerprint"]).apply(
            _with_first_block
        )
        run = F.struct(
            "first",
            (F.col("first") + F.col("windows")).alias("end"),
            F.xxhash64("first_block").alias("origin"),
            (F.col("first_block") == _block_key()).alias("is_reference"),
            _block_key()["number"].alias("block"),
        )
        grouped_df = repeated_df.groupBy(*POSITION_COLUMNS).agg(
            F.sort_array(F.collect_set(run)).alias("runs")
        )
        runs_df = broadcast_if_small(
            grouped_df.withColumn("runs", merge_spans("runs", _is_contiguous)),
            materialize,
        )

    def build_candidate(text_words: Column, run: Column) -> Column:
        n_words = run["end"] - run["first"] + window_words - 1
        return F.struct(
            (F.col("start") + run["first"]).alias("start"),
            F.array_join(F.slice(text_words, run["first"] + 1, n_words), " ").alias(
                "text"
            ),
            n_words.alias("n_words"),
            run["origin"].alias("origin"),
            run["is_reference"].alias("is_reference"),
        )

    candidates = let(
        words(F.col("text")),
        lambda text_words: F.transform(
            "runs", lambda run: build_candidate(text_words, run)
        ),
    )
    return passages.join(runs_df, list(POSITION_COLUMNS)).select(
        "doc", "digest", F.inline(candidates)
    )


def merge_spans(
    column: str, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge adjacent spans that satisfy ``should_merge`` in a sorted array of structs with ``end``."""
    spans = F.col(column)

    def is_boundary(before: Column, after: Column) -> Column:
        return before.isNull() | after.isNull() | ~should_merge(before, after)

    first_spans = F.filter(
        spans, lambda span, i: is_boundary(F.get(spans, i - 1), span)
    )
    last_spans = F.filter(spans, lambda span, i: is_boundary(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _is_contiguous(before: Column, after: Column) -> Column:
    same_route = (before["origin"] == after["origin"]) & (
        before["block"] == after["block"]
    )
    return same_route & (before["end"] == after["first"])


def _block_key() -> Column:
    return F.expr(
        f"struct(doc, digest, (start + first) div {WINDOWS_PER_BLOCK} AS number)"
    )


def _with_first_block(anchors_df: DataFrame, crowded: bool) -> DataFrame:
    if crowded:
        first_blocks_df = anchors_df.groupBy("fingerprint").agg(
            F.min(_block_key()).alias("first_block")
        )
        return anchors_df.join(broadcast_if_small(first_blocks_df), "fingerprint")
    window_spec = Window.partitionBy("fingerprint")
    columns = {
        "first_block": F.min(_block_key()).over(window_spec),
        "uses": F.count("*").over(window_spec),
    }
    return (
        anchors_df.repartition("fingerprint")
        .withColumns(columns)
        .filter("uses > 1")
        .drop("uses")
    )


def _extract_anchors(
    passages: DataFrame, window_words: int, anchor_words: int, seed: int
) -> DataFrame:
    """Return each anchor's ``fingerprint``, ``first`` window and number of ``windows`` covered."""
    winnow = partial(
        _winnow, make_window_hasher(anchor_words, seed), window_words - anchor_words + 1
    )
    anchors_df = passages.select(
        *POSITION_COLUMNS, map_texts(F.col("text"), _ANCHORS_TYPE, winnow).alias("its")
    )
    return anchors_df.selectExpr(
        *POSITION_COLUMNS, "inline(arrays_zip(its.fingerprint, its.first, its.windows))"
    )


def _winnow(hash_ngrams: Callable, choices: int, text: bytes) -> tuple | None:
    hashes = hash_ngrams(
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64).view(np.int64)
    )
    if len(hashes) < choices:
        return None
    anchor_indices = sliding_window_view(hashes, choices).argmin(axis=1)
    anchor_indices += np.arange(len(anchor_indices))
    change_points = np.flatnonzero(anchor_indices[1:] != anchor_indices[:-1]) + 1
    boundaries = np.concatenate(
        ([0], change_points, [len(anchor_indices)]), dtype=np.int32
    )
    return (
        hashes[anchor_indices[boundaries[:-1]]],
        boundaries[:-1],
        boundaries[1:] - boundaries[:-1],
    )
