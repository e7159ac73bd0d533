"""Rejecting documents that are unlike the others of their language and source.

Two fixed rules come first: a document needs enough words, and must not mostly repeat itself. Each
of the others becomes a vector of transformed statistics, and is rejected if that lies too far from
the robust centre of its language and source. Everything runs in built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.llm.corpus import document_key, text_or_empty, exclude_documents
from courtledger.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    with_squared_distance,
)
from courtledger.llm.text_statistics import text_statistics
from courtledger.operators.joins import broadcast_if_small
from courtledger.workspace import scratch_scope, scratch_table

# Each coordinate, with the difference in it that is unremarkable however uniform a source is.
FEATURE_FLOORS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "log1p(n_distinct_words) / log1p(n_words)": 0.04,
    "n_dup_lines / n_lines": 0.1,
    "n_repeat_words / n_words": 0.1,
}

# Coordinates are multiples of 1/512, so their sums are exact in any order and medians are cheap.
_STEPS_PER_UNIT = 512

# A language and source, the language as a whole, and the corpus as a whole.
_STRATUM_ROLLUP_EXPR = (
    "explode(array(stratum, slice(stratum, 1, 1), slice(stratum, 1, 0))) AS stratum"
)


@dataclass(frozen=True)
class QualityRules:
    """The fixed rules, and how outliers are told.

    An estimate rests on the most typical share ``support`` of the distinct texts, and the cut-off
    would keep the share ``coverage`` of normally distributed ones. A language and source with fewer
    than ``min_texts`` is judged by its language, and a language with fewer by the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    coverage: float = 0.9999
    min_texts: int = 50


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each row, its ``doc_key``, ``doc_id``, ``text_statistics`` and verdict.

    ``base_failed`` says that a fixed rule is broken, as it is by a null or empty text. Otherwise
    ``distance`` is the Mahalanobis distance, and ``kept`` says whether that is within the cut-off.
    A corpus too small for any estimate has no distances and no outliers. A null language or source
    is a value like any other. Copies and repeated rows all get a row, but count once in estimates.
    """
    counted = documents.select(
        document_key(documents),
        F.array(F.col("lang").cast("string"), F.col("source").cast("string")).alias(
            "stratum"
        ),
        F.xxhash64("text").alias("text_hash"),
        text_statistics(text_or_empty()).alias("counts"),
    )
    too_short = f"n_words < {max(rules.min_words, 1)}"
    repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    steps = ", ".join(
        f"rint(({x}) * {_STEPS_PER_UNIT}) / {_STEPS_PER_UNIT}" for x in FEATURE_FLOORS
    )
    points = (
        scratch_table(counted)
        .select("doc_key", "doc_key.doc_id", "counts.*", "stratum", "text_hash")
        .selectExpr("*", f"{too_short} OR {repetitive} AS base_failed")
        .selectExpr("*", f"if(base_failed, NULL, array({steps})) AS vector")
    )

    estimates = _resolve_stratum_estimates(points.filter("NOT base_failed"), rules)
    placed = with_squared_distance(points, estimates, len(FEATURE_FLOORS), "left")
    cut_off = chi_square_quantile(rules.coverage, len(FEATURE_FLOORS))
    return placed.selectExpr(
        *points.drop("stratum", "text_hash", "vector").columns,
        "sqrt(abs(squared_distance)) AS distance",
        f"NOT base_failed AND nvl(squared_distance, 0) <= {cut_off}D AS kept",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of ``documents``, with all their columns, that ``judge_quality`` keeps."""
    return exclude_documents(
        documents, evaluate_quality(documents, rules).filter("NOT kept")
    )


def _resolve_stratum_estimates(points: DataFrame, rules: QualityRules) -> DataFrame:
    """For each language and source, the estimate of the narrowest stratum that has enough texts."""
    with scratch_scope() as keep:
        texts = points.select("stratum", "text_hash", "vector").distinct()
        texts = scratch_table(texts.drop("text_hash"))
        floors = list(FEATURE_FLOORS.values())
        estimates = fit_estimates(
            texts.selectExpr("vector", _STRATUM_ROLLUP_EXPR),
            floors,
            rules.support,
            rules.min_texts,
        )
        choices = (
            texts.select("stratum")
            .distinct()
            .selectExpr("stratum AS own", _STRATUM_ROLLUP_EXPR)
        )
        estimate = F.struct("centre", "precision", "log_determinant")
        narrowest = F.max_by(estimate, F.size("stratum")).alias("estimate")
        chosen = choices.join(estimates, "stratum").groupBy("own").agg(narrowest)
        return broadcast_if_small(
            chosen.selectExpr("own AS stratum", "estimate.*"), keep
        )
