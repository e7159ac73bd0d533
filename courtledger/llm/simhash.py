"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtledger.llm.corpus import document_key, deduplicate_by_key
from courtledger.llm.multi_index import find_spanning_edges
from courtledger.llm.workers import map_texts
from courtledger.operators.graphs import connected_components
from courtledger.operators.joins import shuffled, prepare_for_skew_join
from courtledger.workspace import scratch_scope, scratch_table

_SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a full text as a signed 64-bit integer.

    The text is lowercased (A to Z only) and split on ASCII whitespace. Each shingle of
    ``shingle_words`` words is joined by spaces and hashed with XXH64; a shorter text is a single
    shingle. A bit is set if it is set in more than half of the hashes, so a null or blank text has
    fingerprint 0.
    """
    return map_texts(text, "bigint", partial(_compute_fingerprint, shingle_words))


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``kept``.

    Fingerprints within Hamming distance ``max_distance`` are grouped into connected components. A
    component's id is its smallest ``doc_id``, and is null only if all its ids are null. That
    canonical document is marked ``kept``, with ties broken by digest. Duplicate rows all get the
    same result. Fingerprints are deduplicated before the search, so exact duplicates add no pairs.
    """
    with scratch_scope() as retain:
        fingerprint_col = simhash(F.col("text"), shingle_words).alias("fingerprint")
        fingerprints = retain(
            documents.select(document_key(documents), fingerprint_col)
        )
        sort_key = F.struct(F.isnull("doc_key.doc_id").alias("unnamed"), "doc_key")
        distinct = scratch_table(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
        )

        edges = scratch_table(find_spanning_edges(distinct, max_distance))
        components = connected_components(edges, []).withColumnRenamed(
            "node", "fingerprint"
        )
        members = scratch_table(shuffled(distinct).join(components, "fingerprint"))
        canonical = members.groupBy("component").agg(F.min("own").alias("eldest"))
        with_canonical = shuffled(members).join(
            prepare_for_skew_join(canonical), "component"
        )
        labels = shuffled(distinct).join(
            with_canonical["fingerprint", "eldest"], "fingerprint", "left"
        )
        labels = retain(
            labels.selectExpr("fingerprint", "nvl(eldest, own).doc_key AS first")
        )
    return fingerprints.join(shuffled(labels), "fingerprint").selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_key = first AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``documents`` to exactly one row per component, preserving all columns."""
    return deduplicate_by_key(
        documents, group_near_duplicates(documents, shingle_words, max_distance)
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )
