"""Detect benchmark contamination in documents, even when numbers, names or units were changed.

Benchmark items and documents are split into token windows, in both verbatim and template form.
Equal windows are joined on their hash, and those at the same offset are grouped into one match. A
template match counts only if its slots are consistent: each value in the item must map to a single
value in the document.

A size-bounded Bloom filter of the benchmark windows drops nearly all corpus windows map-side, so
the text is never shuffled. The windows a document shares with the benchmark form its hit signature
(the ``trace`` column), and each distinct signature is matched once. This avoids a many-to-many join
when a passage is common to many documents and many items.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from courtledger.llm.corpus import document_key, exclude_documents
from courtledger.llm.templates import NAME, TokenEncoder, build_template, strip_flags
from courtledger.llm.workers import map_slices, make_window_hasher
from courtledger.operators.joins import (
    apply_join_hint,
    estimate_size_bytes,
    prepare_for_skew_join,
)
from courtledger.workspace import checkpoint, measured, scratch_table

# One 64-bit cell per window, capped at 32 MiB. Four slices of each hash select bits in its cell.
_MAX_BLOOM_CELLS = 1 << 22
_BIT_SHIFTS = (40, 46, 52, 58)

_WINDOW_FIELDS = "hash: bigint, start: int, width: int, slots: array<bigint>"
_WINDOWS_TYPE = f"array<struct<{_WINDOW_FIELDS}>>"
_POSITIONED_WINDOWS_TYPE = f"array<struct<{_WINDOW_FIELDS}, slot_places: array<int>>>"
_FORMS_TYPE = f"array<struct<form: binary, verbatim: boolean, item_tokens: int, windows: {_POSITIONED_WINDOWS_TYPE}>>"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a benchmark item in a document.

    Windows of ``window`` tokens must cover ``min_tokens`` of the item, or all of a shorter item. An
    item shorter than one window must appear verbatim and in full. Verbatim and template forms with
    fewer than ``shortest_item`` tokens are ignored. A full template match may have any number of
    slots. A partial match needs half a window of literal tokens, or any list of numbers would match.

    Consistency is 1 if each value in the item maps to a single value in the document and no two
    names map to the same one. Each additional pair of values lowers the score.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5
    min_consistency: float = 1.0


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document containing ``benchmark`` items, with their count in ``n_items``.

    Each row has the ``doc_key`` and describes the best match: its ``item_id``, whether it is a
    ``verbatim`` or template match, the fraction of the item ``covered``, and its slot
    ``consistency``. Case, punctuation and whitespace are ignored. Items with the same wording or
    template are deduplicated to the smallest id. Null or empty text, or an empty benchmark,
    produces no matches.
    """
    index = _build_benchmark_windows(benchmark, rules)
    index, metrics = measured(
        checkpoint,
        index,
        windows=F.count("*"),
        widths=F.collect_set(F.when(F.col("verbatim"), F.col("width"))),
        template_widths=F.collect_set(F.when(~F.col("verbatim"), F.col("width"))),
        size=estimate_size_bytes(index),
    )
    sc = documents.sparkSession.sparkContext
    bloom_filter = sc.broadcast(_build_bloom_filter(index, metrics["windows"]))
    widths = list(metrics["widths"]), list(metrics["template_widths"])

    extractor = _WindowExtractor(rules)
    windows = _explode_tokenized_text(
        lambda tokens: extractor.suspects(tokens, *widths, bloom_filter.value),
        _WINDOWS_TYPE,
    )
    candidates = documents.select(document_key(documents), "text").select(
        "doc_key", windows
    )
    index = apply_join_hint(index, metrics["size"])
    signatures = scratch_table(
        _build_hit_signatures(candidates.join(index, "hash", "left_semi"))
    )
    signature_windows = signatures.dropDuplicates(["trace"]).select(
        "trace", F.inline("windows")
    )

    is_long_enough = F.col("tokens") >= F.least("item_tokens", F.lit(rules.min_tokens))
    is_specific = (F.col("tokens") == F.col("item_tokens")) | (
        2 * F.col("literals") >= rules.window
    )
    is_consistent = F.col("consistency") >= rules.min_consistency
    matches = _align_matches(signature_windows.join(index, "hash")).filter(
        is_long_enough & is_specific & is_consistent
    )
    sort_key = "struct(-covered, NOT verbatim, item_id, verbatim, covered, consistency)"
    best_matches = matches.groupBy("trace").agg(
        F.expr(f"min({sort_key}) AS best"),
        F.expr("count(DISTINCT struct(item_id)) AS n_items"),
    )
    match_columns = [
        f"best.{name}" for name in ("item_id", "verbatim", "covered", "consistency")
    ]
    return signatures.join(prepare_for_skew_join(best_matches), "trace").select(
        "doc_key", "n_items", *match_columns
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return a ``contaminated`` flag for each row of ``documents``, including duplicates.

    ``n_items``, ``item_id`` and ``covered`` come from ``find_contamination``. A document is
    ``reparameterised`` if a template match has higher coverage than every verbatim match.
    """
    keys = documents.select(document_key(documents))
    return keys.join(
        find_contamination(documents, benchmark, rules), "doc_key", "left"
    ).selectExpr(
        "doc_key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "item_id",
        "nvl(covered, 0) AS covered",
        "nvl(NOT verbatim, false) AS reparameterised",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows of ``documents`` that contain a ``benchmark`` item, preserving all columns."""
    return exclude_documents(documents, find_contamination(documents, benchmark, rules))


class _WindowExtractor:
    """Extracts ``_WINDOWS_TYPE`` rows from tokenized text on the executors."""

    def __init__(self, rules: MatchRules):
        self._rules = rules
        self._hash_wording = {
            n: make_window_hasher(n, seed=0) for n in range(1, rules.window + 1)
        }
        self._hash_template = {
            n: make_window_hasher(n, seed=1) for n in range(1, rules.window + 1)
        }

    def forms(self, tokens: np.ndarray) -> Iterator[tuple]:
        """Yield an item's verbatim and template forms, each with its digest and windows."""
        window_size = self._rules.window
        min_item_tokens = max(self._rules.shortest_item, 1)
        if len(tokens) < min_item_tokens:
            return
        verbatim_codes, width = strip_flags(tokens), min(len(tokens), window_size)
        hashes = self._hash_wording[width](verbatim_codes).tolist()
        windows = [
            (window_hash, start, width, [], [])
            for start, window_hash in enumerate(hashes)
        ]
        yield xxh3_128_digest(verbatim_codes.tobytes()), True, len(
            verbatim_codes
        ), windows

        template_codes, slot_values = build_template(tokens)
        if len(tokens) < window_size or len(template_codes) < min_item_tokens:
            return
        width, windows = min(len(template_codes), window_size), []
        hashes = self._hash_template[width](template_codes)
        for start in range(len(hashes)):
            slot_positions = [
                pos for pos in range(start, start + width) if slot_values[pos]
            ]
            windows.append(
                (*_build_window_row(hashes, slot_values, start, width), slot_positions)
            )
        _, first_indices, inverse = np.unique(
            slot_values, return_index=True, return_inverse=True
        )
        digest = xxh3_128_digest(
            template_codes.tobytes() + first_indices[inverse].tobytes()
        )
        yield digest, False, len(template_codes), windows

    def suspects(
        self,
        tokens: np.ndarray,
        widths: list[int],
        template_widths: list[int],
        cells: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield a document's candidate windows: those that pass the Bloom filter ``cells``."""
        for width in widths:
            hashes = self._hash_wording[width](strip_flags(tokens))
            for start in _probe_bloom_filter(hashes, cells):
                yield int(hashes[start]), start, width, []
        template_codes, slot_values = build_template(tokens)
        for width in template_widths:
            hashes = self._hash_template[width](template_codes)
            for start in _probe_bloom_filter(hashes, cells):
                yield _build_window_row(hashes, slot_values, start, width)


def _build_window_row(
    hashes: np.ndarray, slot_values: np.ndarray, start: int, width: int
) -> tuple:
    window_values = slot_values[start : start + width].tolist()
    return int(hashes[start]), start, width, [value for value in window_values if value]


def _explode_tokenized_text(
    extract_rows: Callable[[np.ndarray], Iterator[tuple]], return_type: str
) -> Column:
    """Tokenize each text and explode the rows that ``extract_rows`` yields from its token codes."""

    def make_mapper() -> Callable:
        encoder = TokenEncoder()
        return lambda texts: [list(extract_rows(tokens)) for tokens in encoder(texts)]

    return F.inline(map_slices(F.col("text"), return_type, make_mapper))


def _build_benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    forms = benchmark.select(
        "item_id", _explode_tokenized_text(_WindowExtractor(rules).forms, _FORMS_TYPE)
    )
    first_item = F.min(F.struct(F.isnull("item_id"), "item_id", "windows")).alias(
        "first"
    )
    distinct_forms = forms.groupBy("form", "verbatim", "item_tokens").agg(first_item)
    windows = distinct_forms.select(
        "*", "first.item_id", F.inline("first.windows")
    ).drop("first")
    return windows.withColumnsRenamed({"start": "item_start", "slots": "item_slots"})


def _build_bloom_filter(index: DataFrame, n_windows: int) -> np.ndarray:
    cells = np.zeros(min(1 << n_windows.bit_length(), _MAX_BLOOM_CELLS), np.int64)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_index = F.expr(f"shiftright(hash, 8) & {len(cells) - 1}").alias("cell")
    cell_masks = (
        index.groupBy(cell_index).agg(F.bit_or(F.expr(bitmask)).alias("bits")).toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _probe_bloom_filter(hashes: np.ndarray, cells: np.ndarray) -> list[int]:
    bit_positions = (hashes >> np.array(_BIT_SHIFTS)[:, None]) & 63
    shifted_cells = cells[(hashes >> 8) & (len(cells) - 1)] >> bit_positions
    return np.flatnonzero(np.bitwise_and.reduce(shifted_cells) & 1).tolist()


def _build_hit_signatures(hits: DataFrame) -> DataFrame:
    """Collect each document's ``windows``, offset from its first hit, and hash them as ``trace``."""
    sorted_hits = F.sort_array(F.collect_set(F.struct("start", "hash", "slots"))).alias(
        "hits"
    )
    relative_hits = "transform(hits, at -> struct(at.start - hits[0].start AS start, at.hash, at.slots))"
    doc_windows = (
        hits.groupBy("doc_key")
        .agg(sorted_hits)
        .selectExpr("doc_key", f"{relative_hits} AS windows")
    )
    return doc_windows.withColumn("trace", F.xxhash64("windows"))


def _align_matches(pairs: DataFrame) -> DataFrame:
    """Group equal signature and item windows by offset; a match never exceeds its item's length."""
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    matches = pairs.groupBy(
        "trace", "form", "item_id", "verbatim", "item_tokens", offset
    ).agg(
        F.size(
            _collect_array_union(F.expr("sequence(item_start, item_start + width - 1)"))
        ).alias("tokens"),
        F.size(_collect_array_union(F.col("slot_places"))).alias("n_slots"),
        _collect_array_union(F.arrays_zip("item_slots", "slots")).alias("bindings"),
    )
    # Different numbers or units may map to the same value, so only names must map one-to-one.
    doc_value_expr = f"if((pair.slots & 3) = {NAME}, pair.slots, xxhash64(pair))"
    slot_exprs = "bindings.item_slots", f"transform(bindings, pair -> {doc_value_expr})"
    distinct_counts = [F.expr(f"size(array_distinct({expr}))") for expr in slot_exprs]
    consistency = F.coalesce(
        F.try_divide(F.least(*distinct_counts), F.size("bindings")), F.lit(1.0)
    )
    coverage = F.col("tokens") / F.col("item_tokens")
    n_literals = F.col("tokens") - F.col("n_slots")
    return matches.withColumns(
        {"covered": coverage, "literals": n_literals, "consistency": consistency}
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
