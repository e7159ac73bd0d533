"""Exact Hamming distance search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints that differ in at most d bits differ in at most d/2 bits of one of their halves.
Each fingerprint is therefore indexed by both halves and probes the Hamming ball of radius d/2 around
each. The resulting candidates are verified against the full distance.

Oversized buckets are split rather than scanned. Their fingerprints share one half, so the other half
is indexed recursively until every bucket is small. This bounds the work per fingerprint.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.joins import (
    apply_join_hint,
    estimate_size_bytes,
    shuffled,
    prepare_for_skew_join,
)
from courtledger.workspace import checkpoint, measured, scratch_table

# Bit width split in half at each level. A last-level bucket holds at most 16 fingerprints.
_LEVEL_BITS = (64, 32, 16, 8)
_MIN_BUCKET_LIMIT = 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 1024
) -> DataFrame:
    """Return bidirectional (``node``, ``neighbour``) edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` bits. The
    number of pairs can be very large, so each task emits only a spanning forest of those it finds.
    """
    entries = probes = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest"
    )
    candidate_dfs = []
    for bits in _LEVEL_BITS:
        entries = _assign_buckets(entries, bits, 0)
        probes = _assign_buckets(probes, bits, max_distance // 2)
        bucket_sizes = entries.groupBy("bucket").count()
        oversized = bucket_sizes.filter(
            F.col("count") > max(bucket_limit, _MIN_BUCKET_LIMIT)
        ).select("bucket")
        oversized, metrics = measured(
            checkpoint, oversized, size=estimate_size_bytes(oversized)
        )
        oversized = apply_join_hint(oversized, metrics["size"])

        small_bucket_entries = shuffled(entries).join(oversized, "bucket", "left_anti")
        index = small_bucket_entries.groupBy("bucket").agg(
            F.collect_list("fingerprint").alias("held")
        )
        candidates = shuffled(probes).join(prepare_for_skew_join(index), "bucket")
        candidate_dfs.append(candidates.select("fingerprint", "held"))
        if not metrics["size"]:
            break
        entries = scratch_table(
            shuffled(entries).join(oversized, "bucket", "left_semi")
        )
        probes = scratch_table(shuffled(probes).join(oversized, "bucket", "left_semi"))

    within_distance = f"bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance}"
    verified = reduce(lambda acc, df: acc.union(df), candidate_dfs).selectExpr(
        "fingerprint", f"filter(held, other -> {within_distance}) AS near"
    )
    return verified.filter("size(near) > 0").mapInArrow(
        _build_spanning_forests, "node bigint, neighbour bigint"
    )


def _assign_buckets(df: DataFrame, bits: int, radius: int) -> DataFrame:
    """Explode each row into the buckets within Hamming ``radius`` of either half of ``rest``."""
    half_bits = bits // 2
    low = f"rest & {(1 << half_bits) - 1}L"
    high = f"shiftrightunsigned(rest, {half_bits})"
    halves_expr = f"stack(2, 0, {low}, {high}, 1, {high}, {low}) AS (side, own, rest)"
    masks = ", ".join(f"{mask}L" for mask in _hamming_ball_masks(half_bits, radius))
    halves = df.selectExpr("fingerprint", "bucket", halves_expr)
    exploded = halves.selectExpr("*", f"explode(array({masks})) AS flip")
    if bits == _LEVEL_BITS[0]:
        # First-level lookups are symmetric, so only the larger half value of a pair needs to probe.
        exploded = exploded.filter("(own ^ flip) <= own")
    bucket_expr = f"shiftleft(bucket * 2 + side, {half_bits}) | (own ^ flip)"
    return exploded.selectExpr("fingerprint", f"{bucket_expr} AS bucket", "rest")


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    combos_by_distance = (
        combinations(range(bits), distance) for distance in range(radius + 1)
    )
    return [
        sum(1 << bit for bit in positions)
        for combos in combos_by_distance
        for positions in combos
    ]


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours = batch["near"]
        src_nodes = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            [src_nodes, neighbours.flatten().to_numpy()], return_inverse=True
        )
        roots = _find_roots(len(nodes), edges.reshape(2, -1))
        is_leaf = roots != np.arange(len(nodes))
        leaves = nodes[is_leaf]
        parents = nodes[roots[is_leaf]]
        yield pa.record_batch(
            {"node": np.r_[leaves, parents], "neighbour": np.r_[parents, leaves]}
        )


def _find_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given ``edges`` of shape (2, n)."""
    roots = np.arange(n_nodes)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
