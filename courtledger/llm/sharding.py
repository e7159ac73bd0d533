"""Partition documents into size-balanced shards, clustered by a k-d tree over their metadata.

Each leaf is a shard, so readers that filter by language, source or length can skip most shards. The
tree is built level by level and only shuffles metadata. A level's exact weighted medians are computed
together with a running sum over range partitions, so even the root is spread across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.corpus import attach_documents, document_key, text_or_empty
from courtledger.operators.joins import broadcast_if_small
from courtledger.operators.timeline import PrecedingAggregate, OrderedWindow
from courtledger.workspace import measured, scratch_scope, scratch_table

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_BYTES = 256 << 20
ROW_OVERHEAD_BYTES = 16

# Duplicate texts are co-located if their total size is at most this fraction of a shard, or twice
# the largest document. A split misses its target by at most half the size of an indivisible unit.
_MAX_UNIT_FRACTION = 0.05


def assign_shards(
    documents: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Build a manifest of each row's ``doc_key``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A row's size is its text's UTF-8 byte length (0 if null) plus ``ROW_OVERHEAD_BYTES``. Nodes are
    split until they hold about ``target_bytes``, or ``1 / n_shards`` of all bytes if that is given.
    Each node splits on the dimension where it holds the largest fraction of the distinct values.

    Null metadata sorts first and ties at a median are broken by hash, so a dominant source is split
    like any other. Identical texts are placed in one shard, by their minimum metadata, unless that
    would unbalance the shards. Slots are zero-based and ordered by id. Duplicate rows share a shard
    but get separate slots. A shard is empty only if there are fewer texts than shards.
    """
    if min(target_bytes, 1 if n_shards is None else n_shards) < 1 or not dimensions:
        raise ValueError(
            "Sharding needs a positive size or number of shards, and a dimension."
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    metadata = documents.select(
        document_key(documents),
        (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.struct(
            *(F.col(name).alias(axis) for name, axis in zip(dimensions, axes))
        ).alias("point"),
    )
    with scratch_scope() as retain:
        rows, metrics = measured(
            scratch_table, metadata, total=F.sum("size"), most=F.max("size")
        )
        total_bytes = metrics["total"] or 1
        max_row_bytes = metrics["most"] or 1
        n_shards = n_shards or -(-total_bytes // target_bytes)
        rows = _assign_placement_units(
            rows, max(2 * max_row_bytes, _MAX_UNIT_FRACTION * total_bytes / n_shards)
        )

        units = rows.groupBy("unit").agg(
            F.sum("size").alias("weight"), F.min("point").alias("at")
        )
        unit_shards = _assign_leaf_shards(
            units.select("unit", "weight", "at.*"), axes, n_shards
        )
        assigned = rows.join(unit_shards, "unit").select(
            "doc_key", "size", "text_crc32", "shard"
        )
        ranked = OrderedWindow(["shard"], ["doc_key"], crowded=True).look_back(assigned)
        return retain(ranked.selectExpr(*assigned.columns, "position - 1 AS slot"))


def shard_documents(
    documents: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns to ``documents``, replacing them if they already exist."""
    manifest = assign_shards(documents, n_shards, target_bytes, dimensions)
    joined = attach_documents(
        documents.drop("shard", "slot"), manifest.select("doc_key", "shard", "slot")
    )
    return joined.select("document.*", "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``shard_documents`` output to a new directory, partitioned by shard, sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _assign_placement_units(df: DataFrame, max_unit_bytes: float) -> DataFrame:
    """Add the placement key ``unit``: one per text, or per document above ``max_unit_bytes``."""
    bytes_per_text = df.groupBy("text_hash").agg(F.sum("size").alias("too_heavy"))
    oversized = broadcast_if_small(
        bytes_per_text.filter(F.col("too_heavy") > max_unit_bytes)
    )
    salt = F.when(F.col("too_heavy").isNotNull(), F.col("doc_key"))
    return df.join(oversized, "text_hash", "left").withColumn(
        "unit", F.xxhash64("text_hash", salt)
    )


def _assign_leaf_shards(
    units: DataFrame, axes: Sequence[str], n_shards: int
) -> DataFrame:
    """Assign each unit a ``shard``. A node is identified by its first shard and its leaf count."""
    units = units.withColumns({"shard": F.lit(0), "leaves": F.lit(n_shards)})
    units, cardinalities = measured(
        scratch_table, units, **{axis: _approx_cardinality(axis) for axis in axes}
    )
    axis_spreads = F.array(
        *(
            (_approx_cardinality(axis) - 1) / max(cardinalities[axis] - 1, 1)
            for axis in axes
        )
    )
    for _ in range((n_shards - 1).bit_length()):
        units = _split_nodes(units, axes, axis_spreads)
    return units.select("unit", "shard")


def _approx_cardinality(axis: str) -> Column:
    return F.approx_count_distinct(F.xxhash64(axis), rsd=0.1)


def _split_nodes(
    units: DataFrame, axes: Sequence[str], axis_spreads: Column
) -> DataFrame:
    """Split each node's weight between two children in proportion to their leaf counts."""
    node_stats = units.groupBy("shard").agg(
        F.sum("weight").alias("node_weight"),
        F.count("*").alias("node_units"),
        F.array_position(axis_spreads, F.array_max(axis_spreads)).alias("widest"),
    )
    split_keys = [
        F.when(F.col("widest") == index, F.col(axis))
        for index, axis in enumerate(axes, 1)
    ]
    window = OrderedWindow(["shard"], [*split_keys, *axes, "unit"], crowded=True)
    ranked = window.look_back(
        units.join(broadcast_if_small(node_stats), "shard"),
        before=PrecedingAggregate("sum", "weight"),
    )
    # Each child gets at least one unit per leaf, regardless of weights.
    is_right_child = """CASE
        WHEN leaves = 1 OR position <= left_leaves THEN false
        WHEN node_units - position < leaves - left_leaves THEN true
        ELSE nvl(before, 0) + weight / 2 > node_weight / leaves * left_leaves END"""
    assigned = ranked.selectExpr("*", "int(leaves div 2) AS left_leaves").selectExpr(
        "*", f"{is_right_child} AS goes_right"
    )
    return assigned.selectExpr(
        "unit",
        "weight",
        *axes,
        "if(goes_right, shard + left_leaves, shard) AS shard",
        "if(goes_right, leaves - left_leaves, greatest(left_leaves, 1)) AS leaves",
    )
