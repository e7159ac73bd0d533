"""Jobs with the signature ``(spark, corpus)`` that run the operators with production parameters.

``corpus`` is a directory of Parquet tables. Each job scans its full table and reports on every row.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.llm.chat import format_conversations
from courtledger.llm.corpus import read_corpus, text_or_empty, words
from courtledger.llm.decontamination import flag_contaminated
from courtledger.llm.licenses import scan_licenses
from courtledger.llm.mixing import Mix, mix_sources
from courtledger.llm.quality import evaluate_quality
from courtledger.llm.sharding import assign_shards
from courtledger.llm.simhash import group_near_duplicates
from courtledger.llm.substrings import deduplicate_substrings
from courtledger.llm.token_counts import count_tokens
from courtledger.llm.url_filters import (
    SiteRule,
    classify_urls,
    match_site_rule,
    mine_rules,
)

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_REPEAT_WORDS = 20
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 40
SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def token_counts(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the model's context length.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(
        read_corpus(spark, corpus, "documents"), tokenizer_file
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def benchmark_decontamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents contaminated with benchmark data and report the matching items."""
    return flag_contaminated(
        *(read_corpus(spark, corpus, name) for name in ("documents", "benchmark"))
    )


def license_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's base phrases and licences; ``score`` is the top licence confidence."""

    def format_labels(labels_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({labels_expr})), ',')"

    return scan_licenses(read_corpus(spark, corpus, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "bigint(array_min(mentions.first_word)) AS first_word",
        "bigint(array_max(mentions.first_word)) AS last_word",
        f"{format_labels('mentions.label')} AS base_labels",
        f"{format_labels('concat(mentions.label, licenses.label)')} AS labels",
        "nvl(array_max(licenses.confidence), 0) AS score",
    )


def url_filter(spark: SparkSession, corpus: str) -> DataFrame:
    """Classify each page's URL.

    Rules are mined from the labelled pages. A page is marked ``bad`` if ``SITE_RULES`` blocks it
    or, when no site rule matches, if it is labelled toxic or low quality.
    """
    pages = read_corpus(spark, corpus, "pages").select("page_id", "url")
    labels = read_corpus(spark, corpus, "labels").selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS unwanted"
    )
    is_blocked = match_site_rule(F.col("url"), SITE_RULES)["verdict"] == "block"
    examples = pages.join(labels, "page_id").withColumn(
        "bad", F.coalesce(is_blocked, "unwanted")
    )
    return classify_urls(pages, mine_rules(examples), SITE_RULES).drop("url")


def chat_examples(spark: SparkSession, corpus: str) -> DataFrame:
    """Format each conversation as a training example, with its loss mask and a validity flag."""
    return format_conversations(read_corpus(spark, corpus, "conversations"))


def quality_rules(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rules and outlier check."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = evaluate_quality(read_corpus(spark, corpus, "documents"))
    return results.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def sharding(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size.

    Changing the shard count produces a different tree, so ``grown_shard`` is always null.
    """
    return assign_shards(
        read_corpus(spark, corpus, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_key.doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many words deduplication removes from each document, and a hash of the rest."""
    deduplicated = deduplicate_substrings(
        read_corpus(spark, corpus, "documents"), MIN_REPEAT_WORDS
    )
    n_removed = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    return deduplicated.select(
        "doc_id", "removed", words(text_or_empty()).alias("kept")
    ).selectExpr(
        "doc_id",
        f"size(kept) + {n_removed} AS n_words",
        f"{n_removed} AS n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def simhash_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read_corpus(spark, corpus, "documents")
    return group_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "kept",
    )


def source_mixing(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many words the training mix samples from each document."""
    usage = build_training_mix(read_corpus(spark, corpus, "documents")).usage()
    return usage.select(
        "doc_key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def build_training_mix(documents: DataFrame) -> Mix:
    """Build the training mix, assigning ``SOURCE_WEIGHTS`` round-robin to sources in name order."""
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("source_rank") % len(SOURCE_WEIGHTS)]
    return mix_sources(documents, weight, BUDGET_SHARE, MAX_EPOCHS)
