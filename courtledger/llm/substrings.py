"""Exact substring deduplication: remove long passages that occur earlier in the corpus.

The first occurrences of all candidate passages are partitioned into reference shards of bounded
size, and a suffix automaton is built per shard. Documents are streamed through the automata to
compute matching statistics, and each maximal span that is long enough and occurs earlier is removed.

Anchors (see ``suspect_passages``) route each passage to the shard it must be matched against, so
the work does not grow with the number of shards. Anchors never decide what is removed: the automata
compare the actual words. Automata for the most duplicated passages are broadcast, so their
duplicates are matched without a shuffle. The number of remaining shards grows with the corpus, so
they are co-located with their documents by a shuffle.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtledger.functions.expressions import let
from courtledger.llm.corpus import WHITESPACE_CHARS, document_key
from courtledger.llm.suffix_automaton import SuffixAutomaton
from courtledger.llm.suspect_passages import (
    POSITION_COLUMNS,
    merge_spans,
    find_candidate_passages,
)
from courtledger.operators.joins import broadcast_if_small
from courtledger.workspace import checkpoint, measured, scratch_scope, scratch_table

# Rows with null text are spans to remove. Rows with text are unresolved and need another pass.
_MATCH_RESULT_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "digest": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class ShardSizes:
    """The number of ``words`` each shard indexes and streams, and of shards to ``broadcast``.

    An automaton uses about 400 bytes of worker memory per indexed word.
    """

    words: int = 150_000
    broadcast: int = 2


def deduplicate_substrings(
    documents: DataFrame, min_words: int = 20, shard_sizes: ShardSizes = ShardSizes()
) -> DataFrame:
    """Remove duplicate substrings from ``text`` and list their word spans in ``removed``.

    A word is removed if it is in a window of ``min_words`` words that also starts earlier in the
    input: in a document with a smaller id, or earlier in the same document. Words are delimited by
    ASCII whitespace, which is preserved for the remaining words. Each span has zero-based ``start``
    and ``end`` word offsets.

    All rows and other columns are preserved. Null, empty and short texts are unchanged. Null ids
    sort first, and ties on id are broken by digest. Duplicate rows are treated as one document, so
    they are not deduplicated against each other.
    """
    key = document_key(documents)
    keyed_df = documents.drop("removed").select(
        F.coalesce(key["doc_id"], F.lit(-(1 << 63))).alias("doc"),
        key["digest"].alias("digest"),
        F.struct("*").alias("document"),
    )
    with scratch_scope() as materialize:
        texts_df = keyed_df.selectExpr("doc", "digest", "0 AS start", "document.text")
        spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        spans_df = (
            _find_duplicate_spans(texts_df, min_words, shard_sizes)
            .groupBy("doc", "digest")
            .agg(spans)
        )
        merged_spans = merge_spans(
            "spans", lambda before, after: after["start"] <= before["end"]
        )
        spans_df = broadcast_if_small(
            spans_df.withColumn("spans", merged_spans), materialize
        )

    annotated_df = keyed_df.join(spans_df, ["doc", "digest"], "left").selectExpr(
        "document.*", "nvl(spans, array()) AS removed"
    )
    text, removed = F.col("text"), F.col("removed")
    cleaned_text = F.when(F.size(removed) > 0, _remove_spans(text, removed)).otherwise(
        text
    )
    return annotated_df.withColumn("text", cleaned_text)


def _find_duplicate_spans(
    passages: DataFrame, min_words: int, shard_sizes: ShardSizes
) -> DataFrame:
    """Find duplicate spans, running matching passes until every passage is resolved.

    A window can share an anchor with its origin without matching it. Such windows can only be
    duplicates of each other, so they go through a second pass that uses the whole window as the
    anchor. A third pass is only needed after a hash collision.
    """
    span_dfs = []
    for seed in count():
        with scratch_scope() as materialize:
            anchor_words = min_words if seed else (min_words + 1) // 2
            candidates_df = scratch_table(
                find_candidate_passages(passages, min_words, anchor_words, seed)
            )
            matches_df = _match_candidates(candidates_df, min_words, shard_sizes)
            matches_df, metrics = measured(
                materialize, matches_df, open=F.count("text")
            )
        span_dfs.append(matches_df.where("text IS NULL"))
        if not metrics["open"]:
            return reduce(lambda acc, df: acc.union(df), span_dfs)
        passages = matches_df.where("text IS NOT NULL").drop("end")


def _match_candidates(
    candidates_df: DataFrame, min_words: int, shard_sizes: ShardSizes
) -> DataFrame:
    origin_stats_df = candidates_df.groupBy("origin").agg(
        F.sum(F.when(F.col("is_reference"), F.col("n_words"))).alias("held"),
        F.sum("n_words").alias("streamed"),
    )
    origin_stats_df, metrics = measured(
        checkpoint, origin_stats_df, words=F.sum("streamed")
    )
    routes_df = broadcast_if_small(
        _plan_skew_routes(origin_stats_df, min_words, shard_sizes)
    )
    routed_df = candidates_df.join(routes_df, "origin", "left").withColumn(
        "text", F.expr("binary(text)")
    )
    n_shuffled_shards = 1 + (metrics["words"] or 0) // shard_sizes.words
    return _match_broadcast(routed_df.where("shard IS NOT NULL"), min_words).union(
        _match_shuffled(routed_df.where("shard IS NULL"), min_words, n_shuffled_shards)
    )


def _plan_skew_routes(
    origin_stats_df: DataFrame, min_words: int, shard_sizes: ShardSizes
) -> DataFrame:
    """Return the origins that get a broadcast ``shard`` or need salting into ``lanes`` buckets."""
    broadcast_capacity = shard_sizes.broadcast * shard_sizes.words
    reuse_order = [(F.col("streamed") / F.col("held")).desc(), "origin"]
    # Each origin contains at least one window, which bounds how many can fit.
    top_origins_df = origin_stats_df.orderBy(*reuse_order).limit(
        broadcast_capacity // min_words
    )
    cumulative_df = top_origins_df.withColumn(
        "filled", F.sum("held").over(Window.orderBy(*reuse_order))
    )
    broadcast_origins_df = cumulative_df.where(
        F.col("filled") <= broadcast_capacity
    ).selectExpr("origin", f"(filled - 1) div {shard_sizes.words} AS shard")
    routes_df = origin_stats_df.join(
        F.broadcast(broadcast_origins_df), "origin", "left"
    ).selectExpr(
        "origin", "shard", f"int(ceil(streamed / {shard_sizes.words})) AS lanes"
    )
    return routes_df.where("shard IS NOT NULL OR lanes > 1")


def _match_broadcast(routed_df: DataFrame, min_words: int) -> DataFrame:
    def build_shard(reference: pa.Table) -> pa.Table:
        serialized = pickle.dumps(tuple(_build_automaton(reference)))
        return pa.table({"shard": reference["shard"][:1], "automaton": [serialized]})

    references_by_shard = routed_df.where("is_reference").groupBy("shard")
    automaton_rows = references_by_shard.applyInArrow(
        build_shard, "shard bigint, automaton binary"
    ).collect()
    broadcast_automata = routed_df.sparkSession.sparkContext.broadcast(
        dict(automaton_rows)
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_automaton = cache(
            lambda shard: SuffixAutomaton(
                *pickle.loads(broadcast_automata.value[shard])
            )
        )
        for batch in batches:
            yield _match_batch(batch, load_automaton, min_words)

    return routed_df.mapInArrow(
        match_partition, from_arrow_schema(_MATCH_RESULT_SCHEMA)
    )


def _match_shuffled(routed_df: DataFrame, min_words: int, n_shards: int) -> DataFrame:
    def match_shard(passages: pa.Table) -> pa.Table:
        automaton = _build_automaton(passages.filter(passages["is_reference"]))
        return pa.table(_match_batch(passages, lambda _: automaton, min_words))

    # Replicate an origin's reference passages to all its salt buckets; hash other passages to one.
    n_salts = F.coalesce("lanes", F.lit(1))
    salts = F.when(F.col("is_reference"), F.sequence(F.lit(0), n_salts - 1)).otherwise(
        F.array(F.pmod(F.hash(*POSITION_COLUMNS), n_salts))
    )
    salted_df = routed_df.withColumn("lane", F.explode(salts))
    salted_df = salted_df.withColumn(
        "shard", F.pmod(F.xxhash64("origin", "lane"), F.lit(n_shards))
    )
    passages_by_shard = salted_df.select(
        "shard", *POSITION_COLUMNS, "text", "is_reference"
    ).groupBy("shard")
    return passages_by_shard.applyInArrow(
        match_shard, from_arrow_schema(_MATCH_RESULT_SCHEMA)
    )


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    word_lists = (text.as_py().split() for text in reference["text"])
    return SuffixAutomaton.of(dict(zip(_iter_positions(reference), word_lists)))


def _iter_positions(passages: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(passages[name].to_pylist() for name in POSITION_COLUMNS))


def _match_batch(
    passages: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
) -> pa.RecordBatch:
    rows = []
    routes = zip(passages["shard"].to_pylist(), passages["is_reference"].to_pylist())
    for position, text, (shard, is_reference) in zip(
        _iter_positions(passages), passages["text"], routes
    ):
        (*doc_key, start), words, run_start = position, text.as_py().split(), 0
        match_lengths = list(get_automaton(shard).matching_statistics(position, words))
        for is_duplicate, run in groupby(
            length >= min_words for length in match_lengths[min_words - 1 :]
        ):
            next_run_start = run_start + len(list(run))
            end = next_run_start + min_words - 1
            if is_duplicate or not is_reference:
                unresolved_text = (
                    None if is_duplicate else b" ".join(words[run_start:end])
                )
                rows.append((*doc_key, start + run_start, start + end, unresolved_text))
            run_start = next_run_start
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(list(_MATCH_RESULT_SCHEMA)))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(words)))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "")

    word_pattern = (
        rf"(?:\A[{WHITESPACE_CHARS}]+)?[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"
    )
    return let(F.regexp_extract_all(text, F.lit(word_pattern), 0), join_remaining_words)
