"""Tests for quality statistics against SQL, robust estimates and per-source outlier detection."""

import random

import numpy as np
import pytest

from courtledger.llm import crosscheck_sql, queries
from courtledger.llm.quality import drop_low_quality, evaluate_quality
from courtledger.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    with_squared_distance,
)
from tests.compare import to_multiset, physical_plan, rows
from tests.feed import create_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_agrees_with_sql,
    assert_no_python_udfs,
    assert_multisets_equal,
    assert_conflicting_columns_preserved,
    make_document,
    create_documents_df,
    make_numbered_documents,
    generate_text,
)


def test_counts_match_sql_and_small_corpus_has_no_outliers(spark):
    rng = random.Random(0)
    texts = [row[1] for row in EDGE_CASE_DOCUMENTS] + [
        "a " * length for length in (7, 8, 9, 30)
    ]
    texts += [
        generate_text(1, 19),
        generate_text(1, 20),
        "a#b\n \na#b\n \na#b\r\n<*$%&|>\n",
    ]
    texts += [
        f"{generate_text(2, 15)} {generate_text(3, length)} {generate_text(2, 15)}"
        for length in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n"], k=rng.randrange(80))) for _ in range(30)
    ]
    docs_df = create_documents_df(spark, make_numbered_documents(texts))
    evaluated_df = evaluate_quality(docs_df)
    assert_no_python_udfs(evaluated_df)
    actual = evaluated_df.toArrow()
    assert_agrees_with_sql(
        actual, crosscheck_sql.FIXED_QUALITY_RULES_SQL, documents=docs_df
    )
    outcomes = set(rows(actual, "base_failed", "kept", "distance"))
    assert outcomes == {(True, False, None), (False, True, None)}


def test_estimates_are_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 0.25]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 6000)
    outliers = rng.normal([4, -1, 3], 0.1, (2000, 3))
    strata = {
        "clean": inliers,
        "soiled": np.vstack([inliers, outliers]),
        "few": inliers[:9],
    }
    points = [
        (name, vector.tolist())
        for name, vectors in strata.items()
        for vector in vectors
    ]
    points_df = create_df(spark, "stratum string, vector array<double>", points)

    estimates = {
        row.stratum: row
        for row in fit_estimates(points_df, [0.01] * 3, 0.6, 10).collect()
    }
    assert estimates.keys() == {"clean", "soiled"}
    assert np.linalg.inv(estimates["clean"].precision) == pytest.approx(
        covariance, abs=0.15
    )
    for estimate in estimates.values():
        assert estimate.centre == pytest.approx([1, 2, 3], abs=0.1)
        assert estimate.log_determinant == pytest.approx(
            -np.log(np.linalg.det(estimate.precision))
        )
    offsets = outliers - estimates["soiled"].centre
    squared_distances = np.einsum(
        "ni,ij,nj->n", offsets, estimates["soiled"].precision, offsets
    )
    assert squared_distances.min() > chi_square_quantile(0.9999, 3)


def test_skewed_stratum_uses_skew_join_when_broadcast_is_disabled(spark, settings):
    points_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id < 100, id, 0) AS stratum", "array(id) AS vector"
    )
    estimates_df = spark.range(100).selectExpr(
        "id AS stratum",
        "array(0) centre",
        "array(array(1)) precision",
        "0 log_determinant",
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(conf):
        sums_df = (
            with_squared_distance(points_df, estimates_df, 1).groupBy("stratum").sum()
        )
        assert len(sums_df.collect()) == 100 and "skew=true" in physical_plan(sums_df)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_outliers_are_detected_per_source(spark):
    def generate_table_text(seed):
        return " | ".join(generate_text(seed, 100).split())

    inliers = [make_document(i, generate_text(i, 60 + i)) for i in range(120)]
    inliers += [
        make_document(i, generate_table_text(i), source="tables")
        for i in range(200, 255)
    ]
    inliers += [make_document(300, generate_text(300, 80), source="rare")]
    inliers += [make_document(301, generate_text(301, 80), lang=None, source=None)]
    # Synthetic low-quality documents; the duplicates outnumber all other rows in their source.
    outliers = [
        make_document(400, generate_table_text(400)),
        make_document(401, generate_text(401, 80).upper(), source="rare"),
    ]
    outliers += [
        make_document(i, generate_text(402, 80).replace(" ", "$$$ "))
        for i in range(500, 800)
    ]
    valid_edge_cases = [
        row for row in EDGE_CASE_DOCUMENTS if len((row[1] or "").split()) >= 20
    ]

    docs_df = create_documents_df(spark, inliers + outliers + EDGE_CASE_DOCUMENTS)
    filtered = drop_low_quality(docs_df).toArrow()
    assert_multisets_equal(
        rows(filtered, "doc_id"),
        to_multiset(*(row[:1] for row in inliers + valid_edge_cases)),
    )
    assert filtered.column_names == docs_df.columns
    assert_conflicting_columns_preserved(filtered)


def test_empty_input_returns_no_rows(spark):
    assert not rows(evaluate_quality(create_documents_df(spark, [])))


def test_quality_job_matches_sql_and_held_out_labels(spark, sample_archive):
    actual_df = queries.quality_rules(spark, sample_archive)
    assert_agrees_with_sql(
        actual_df, crosscheck_sql.FIXED_QUALITY_RULES_SQL, documents=sample_archive
    )
    labels_df = spark.read.parquet(f"{sample_archive}/labels.parquet")
    confusion_matrix = rows(
        actual_df.filter("NOT base_failed").join(labels_df, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]
