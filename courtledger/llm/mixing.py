"""Mix sources by target weight, interleaved so that any contiguous range has similar proportions.

Each source's documents are reshuffled per epoch, concatenated and split into fixed-size token
blocks. Each slot in the mix is assigned a van der Corput point, which maps to a source through the
cumulative weights. The n-th slot of a source is then joined with its n-th block.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.corpus import attach_documents, document_key, text_or_empty, words
from courtledger.operators.joins import (
    apply_join_hint,
    estimate_size_bytes,
    join_null_safe,
)
from courtledger.operators.timeline import PrecedingAggregate, OrderedWindow
from courtledger.workspace import checkpoint, measured, scratch_table


class Mix(NamedTuple):
    """A source mix and the metadata of its input rows.

    ``rows`` has each input row's ``row_id``, ``doc_key``, ``size`` and ``source``, with that
    source's ``source_size`` and ``target``. ``pieces`` holds the mix, whose order is given by
    ``slot`` and ``offset``. Each piece is a span of one row in one ``epoch``, starting at
    ``first_token`` with length ``tokens``.
    """

    rows: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``rows`` with ``taken``, the tokens sampled from each row across all epochs."""
        sampled_tokens = self.pieces.groupBy("row_id").agg(
            F.sum("tokens").alias("taken")
        )
        return self.rows.join(sampled_tokens, "row_id", "left").fillna({"taken": 0})

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return each document once per epoch in which at least half of its tokens are sampled."""
        by_row_epoch = self.pieces.repartition("row_id").groupBy(
            "row_id", "size", "epoch"
        )
        sampled = by_row_epoch.agg(F.sum("tokens").alias("taken")).filter(
            "2 * taken >= size"
        )
        with_counts = self.rows.join(
            sampled.groupBy("row_id").count(), "row_id", "left"
        )
        repeat_counts = scratch_table(with_counts.select("doc_key", "count", "row_id"))
        copies = attach_documents(documents, repeat_counts).selectExpr(
            "document", "explode(sequence(1, count))"
        )
        return copies.select("document.*")


def weights_by_name(weights: Mapping[str | None, float], default: float = 0) -> Column:
    """Build a ``weight`` column for ``mix_sources`` from a mapping of source name to weight."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(x))
        for name, x in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 2048,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Sample ``budget_share`` times the corpus's token count, in proportion to source weights.

    ``weight`` may reference ``source``, ``source_size`` and ``source_rank`` (zero-based, ordered by
    name). Null is treated as its own source and ranks last. Each source is capped at ``max_epochs``
    times its size, and any shortfall is redistributed by weight among the others. Targets are met
    to the nearest token, so a source's last block may be partial.

    ``size`` is a document's token count and defaults to its word count. Null and empty texts have
    no tokens and are never sampled, and duplicate rows are counted separately. The result is
    deterministic for the same rows and ``seed``, regardless of row order or partitioning.
    """
    if budget_share < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "The budget must not be negative, and epochs and blocks must be positive."
        )
    size = F.size(words(text_or_empty())) if size is None else size
    rows = scratch_table(
        documents.select(
            F.monotonically_increasing_id().alias("row_id"),
            document_key(documents),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            "source",
        )
    )
    sources = _allocate_quotas(
        _compute_source_targets(rows, weight, budget_share, max_epochs), block_tokens
    )
    sources, metrics = measured(
        checkpoint,
        sources,
        sources=F.count("*"),
        slots=F.max("end_point"),
        size=estimate_size_bytes(sources),
    )
    # Double the size estimate, as the scheduling join uses up to two rows per source.
    sources = apply_join_hint(sources, 2 * metrics["size"])
    rows = join_null_safe(rows, sources, ["source"])
    schedule = _schedule_blocks(sources, metrics["sources"], metrics["slots"] or 0)
    pieces = _split_into_blocks(rows, block_tokens, seed).join(
        schedule, ["source_rank", "block"]
    )
    return Mix(
        rows.select("row_id", "doc_key", "size", "source", "source_size", "target"),
        pieces.drop("source_rank"),
    )


def _compute_source_targets(
    df: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its ``target`` token count, computed by water-filling.

    Sources are exhausted in order of capacity per unit of weight. Each prefix of exhausted sources
    implies a level (tokens per unit of weight) for the rest, and the maximum level is the solution.
    """
    source_sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = source_sizes.selectExpr(
        "*",
        "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_rank",
        f"{budget_share}D * sum(source_size) OVER () AS budget",
        f"{max_epochs} * source_size AS room",
    ).withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    order_asc = "ORDER BY try_divide(room, weight) NULLS LAST, source_rank"
    order_desc = "ORDER BY try_divide(room, weight) DESC NULLS FIRST, source_rank DESC"
    used_capacity = f"(sum(room) OVER ({order_asc}) - room)"
    remaining_weight = f"sum(weight) OVER ({order_desc})"
    levels = ranked.selectExpr(
        "*", f"try_divide(budget - {used_capacity}, {remaining_weight}) AS level"
    )
    target_expr = "least(room, weight * nvl(max(level) OVER (), 0))"
    return levels.selectExpr(
        "source", "source_rank", "source_size", f"{target_expr} AS target"
    )


def _allocate_quotas(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's token ``quota`` and cumulative block range ``[first_point, end_point)``."""
    n_blocks_expr = f"(quota + {block_tokens - 1}) div {block_tokens}"
    return (
        targets.selectExpr("*", "bigint(round(target)) AS quota")
        .selectExpr(
            "*", f"sum({n_blocks_expr}) OVER (ORDER BY source_rank) AS end_point"
        )
        .selectExpr("*", f"end_point - {n_blocks_expr} AS first_point")
    )


def _schedule_blocks(sources: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """Map each ``slot`` to a ``source_rank`` and a ``block`` index within that source.

    Scaled to integers, the van der Corput sequence visits each point below ``n_slots`` once, in
    bit-reversed order. Every source therefore gets exactly its allocated blocks, and in any prefix
    of the mix it deviates from its share by at most ``n_slots.bit_length()`` blocks.
    """

    def count_preceding_points(limit: str) -> str:
        # An earlier point has a 0 at some bit where this one has a 1, and matches on all lower bits.
        numerator = f"{limit} - point % shiftleft(1L, bit) + shiftleft(2L, bit) - 1"
        count_for_bit = f"bit_get(point, bit) * shiftright({numerator}, bit + 1)"
        return f"aggregate(sequence(0, {n_slots.bit_length()}), 0L, (seen, bit) -> seen + {count_for_bit})"

    # Binning turns the range join between points and sources into an equi-join.
    bin_width = 1 + n_slots // max(n_sources, 1)
    source_bins = sources.filter("quota > 0").selectExpr(
        "*",
        f"explode(sequence(first_point div {bin_width}, (end_point - 1) div {bin_width})) AS stretch",
    )
    points = sources.sparkSession.range(n_slots).toDF("point")
    candidates = points.selectExpr("*", f"point div {bin_width} AS stretch").join(
        source_bins, "stretch"
    )
    return candidates.filter("first_point <= point AND point < end_point").selectExpr(
        f"{count_preceding_points(f'{n_slots}L')} AS slot",
        "source_rank",
        f"{count_preceding_points('end_point')} - {count_preceding_points('first_point')} AS block",
    )


def _split_into_blocks(df: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    base_cols = ["row_id", "doc_key", "size", "source", "source_rank"]
    epochs = df.filter("size > 0 AND quota > 0").selectExpr(
        *base_cols,
        "source_size",
        "quota",
        "explode(sequence(0L, (quota - 1) div source_size)) AS epoch",
    )
    sort_keys = [F.xxhash64(F.lit(seed), "epoch", "doc_key"), "doc_key", "row_id"]
    window = OrderedWindow(["source_rank", "epoch"], sort_keys, crowded=True)
    blocks_expr = f"sequence(start div {block_tokens}, (stop - 1) div {block_tokens})"
    return (
        window.look_back(epochs, before=PrecedingAggregate("sum", "size"))
        .selectExpr(
            *base_cols,
            "epoch",
            "quota",
            "epoch * source_size + nvl(before, 0) AS start",
        )
        .selectExpr("*", "least(start + size, quota) AS stop")
        .filter("start < stop")
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .selectExpr("*", f"greatest(start, block * {block_tokens}) AS cut")
        .selectExpr(
            *base_cols,
            "epoch",
            "block",
            f"cut % {block_tokens} AS offset",
            "cut - start AS first_token",
            f"least(stop, (block + 1) * {block_tokens}) - cut AS tokens",
        )
    )
