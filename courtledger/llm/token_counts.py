"""Compute exact token counts, using lookups to avoid most tokenizer calls.

A tokenizer never merges across the boundary between two pre-tokens (roughly, words), so a text's
token count is the sum of its pre-tokens' counts. These come from two tiers: a broadcast lookup
table of the most frequent pre-tokens, and a per-worker cache in front of the actual encoder.
Texts are never shuffled; building the table only shuffles a bounded frequency summary per partition.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.llm.corpus import text_or_empty
from courtledger.llm.pre_tokens import load_pre_tokenizer
from courtledger.llm.workers import (
    MAX_CACHE_KEY_LENGTH,
    BoundedCache,
    map_slices,
    iter_slices,
)

_FREQUENCY_SCHEMA = pa.schema({"pre_token": pa.binary(), "uses": pa.int64()})
# A summary is least accurate for its rarest pre-tokens, so it tracks more than the table needs.
_COUNTERS_PER_ENTRY = 2


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    table_entries: int = 1 << 16,
    cache_entries: int = 1 << 18,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, replacing columns with those names.

    ``tokenizer_file`` is a local SentencePiece ``.model`` or a tokenizers ``.json``. BOS, EOS and
    padding tokens are not counted, and null or empty texts have zero tokens. Rows are counted
    independently, so duplicates are preserved and empty input produces empty output.

    The lookup table holds the ``table_entries`` most frequent short pre-tokens, estimated in one
    pass over all documents. Like ``cache_entries``, it bounds memory and never affects the counts.
    """
    path = Path(tokenizer_file)
    tokenizer = (path.suffix, path.read_bytes())
    table = _build_length_lookup(documents, tokenizer, table_entries)
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer, "table": table}
    )

    def get_count_func() -> Callable[[pa.BinaryArray], list[int]]:
        # Workers reuse broadcast values across tasks, so a cache stored here is reused too.
        worker_state = broadcast_state.value
        if "counter" not in worker_state:
            worker_state["counter"] = _TokenCounter(
                worker_state["tokenizer"], worker_state["table"], cache_entries
            )
        return worker_state["counter"].count

    return documents.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("bigint"),
            "n_tokens": map_slices(F.col("text"), "bigint", get_count_func),
        }
    )


class _TokenCounter:
    """Counts tokens by hash lookup in the pre-token table, falling back to the worker's cache."""

    def __init__(
        self, tokenizer: tuple[str, bytes], table: pa.RecordBatch, cache_entries: int
    ):
        self._splitter = load_pre_tokenizer(*tokenizer)
        self._table = table
        self._cache = BoundedCache(self._splitter.length, cache_entries)

    def count(self, texts: pa.BinaryArray) -> list[int]:
        """Return the total token count of each text."""
        split_texts = self._splitter.split(texts)
        pre_tokens = split_texts.flatten()
        table_lengths = self._table["length"].take(
            pc.index_in(pre_tokens, self._table["pre_token"])
        )
        fallback_lengths = self._cache.look_up(
            pre_tokens.filter(table_lengths.is_null()), pa.int64()
        )
        lengths = pc.replace_with_mask(
            table_lengths.cast(pa.int64()), table_lengths.is_null(), fallback_lengths
        )

        counts = np.diff(
            np.r_[0, np.cumsum(lengths.to_numpy())][split_texts.offsets.to_numpy()]
        ).tolist()
        for unsplit_index in pc.indices_nonzero(split_texts.is_null()).to_pylist():
            counts[unsplit_index] = self._splitter.count(texts[unsplit_index].as_py())
        return counts


def _build_length_lookup(
    documents: DataFrame, tokenizer: tuple[str, bytes], max_entries: int
) -> pa.RecordBatch:
    """Build the lookup table: a contiguous ``pre_token`` column and a one-byte ``length`` column."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter = load_pre_tokenizer(*tokenizer)
        summary = _FREQUENCY_SCHEMA.empty_table()
        for texts in iter_slices(batch["text"] for batch in batches):
            pre_tokens = splitter.split(texts).flatten()
            batch_counts = pa.table(
                pre_tokens.value_counts().flatten(), _FREQUENCY_SCHEMA.names
            )
            is_short = pc.less_equal(
                pc.binary_length(batch_counts["pre_token"]), MAX_CACHE_KEY_LENGTH
            )
            summary = _merge_frequency_summaries(
                summary,
                batch_counts.filter(is_short),
                _COUNTERS_PER_ENTRY * max_entries,
            )
        yield from summary.to_batches()

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = load_pre_tokenizer(*tokenizer)
        for batch in batches:
            lengths = pa.array(
                map(splitter.length, batch["pre_token"].to_pylist()), pa.int8()
            )
            yield pa.record_batch({"pre_token": batch["pre_token"], "length": lengths})

    texts_df = documents.select(text_or_empty().cast("binary").alias("text"))
    summaries_df = texts_df.mapInArrow(
        summarise_partition, "pre_token binary, uses bigint"
    )
    totals_df = summaries_df.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    frequent_df = totals_df.orderBy(F.desc("uses"), "pre_token").limit(max_entries)
    table = frequent_df.mapInArrow(
        compute_lengths, "pre_token binary, length tinyint"
    ).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _merge_frequency_summaries(
    summary: pa.Table, batch_counts: pa.Table, max_counters: int
) -> pa.Table:
    """Merge two ``_FREQUENCY_SCHEMA`` tables into at most ``max_counters`` rows.

    All counts are decremented equally to free up counters (Misra and Gries, 1982), so a frequent
    pre-token is retained even if it first appears late in the stream.
    """
    combined = pa.concat_tables([summary, batch_counts.cast(_FREQUENCY_SCHEMA)])
    totals = combined.group_by("pre_token", use_threads=False).aggregate(
        [("uses", "sum")]
    )
    counts = totals["uses_sum"].to_numpy()
    if len(counts) > max_counters:
        counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
    return pa.table([totals["pre_token"], counts], schema=_FREQUENCY_SCHEMA).filter(
        counts > 0
    )
