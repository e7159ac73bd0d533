"""Tests for license detection, precedence of overlapping rules, and base phrase matching."""

import re

import pytest

from courtledger.llm import crosscheck_sql, queries
from courtledger.llm.license_rules import RULES, Evidence, Rule
from courtledger.llm.licenses import scan_licenses
from tests.compare import to_multiset, physical_plan, rows
from tests.feed import create_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    SCHEMA,
    assert_agrees_with_sql,
    assert_no_python_udfs,
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_numbered_documents,
    generate_text,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": [("apache-2.0", 0.95)],
    "Is the Apache Licence any good?": [("apache", 0.5)],
    "SPDX-License-Identifier: GPL-2.0-or-later": [("gpl-2.0-or-later", 0.75)],
    "See the GNU Lesser General Public License v2.1": [("lgpl-2.1", 0.75)],
    "CC BY-NC-SA 4.0": [("cc-by-nc-sa", 0.75)],
    "https://creativecommons.org/licenses/by-nd/4.0/": [("cc-by-nd", 0.9)],
    "Not licensed under the MIT License. All rights reserved.": [
        ("all-rights-reserved", 0.6)
    ],
    "GPLv3 or the MIT license, or the MIT license": [("gpl-3.0", 0.75), ("mit", 0.75)],
    "The origin of this software must\n * not be misrepresented;": [("zlib", 1.0)],
    "Tous droits réservés.": [("all-rights-reserved", 0.6)],
    "Submit licenses to the Apache tribe, général public, by cc.": [],
}


def _scan_licenses(spark, texts, rules=RULES) -> list[dict]:
    scanned_df = scan_licenses(
        create_documents_df(spark, make_numbered_documents(texts)), rules
    )
    return scanned_df.toArrow().sort_by("doc_id").to_pylist()


def test_notices_get_their_most_specific_label(spark):
    licenses_per_doc = [row["licenses"] for row in _scan_licenses(spark, NOTICES)]
    labels = [
        [(match["label"], match["confidence"]) for match in licenses]
        for licenses in licenses_per_doc
    ]
    assert dict(zip(NOTICES, labels)) == NOTICES


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {
        "inner": "b",
        "first": "c d",
        "twin": "c d",
        "left": "a b c",
        "right": "d e",
    }
    rules = [
        Rule(label, pattern, Evidence.NOTICE) for label, pattern in patterns.items()
    ]
    results = _scan_licenses(spark, ["a b c", "x a b c d e", "b, d-e; c d"], rules)
    assert [
        [tuple(match.values())[:3] for match in row["licenses"]] for row in results
    ] == [
        [("left", 0, 2)],
        [("first", 3, 4)],
        [("inner", 0, 0), ("right", 1, 2), ("first", 3, 4)],
    ]


def test_minimal_text_of_each_rule_passes_keyword_filter_and_gets_its_label(spark):
    def build_minimal_text(pattern: str) -> str:
        pattern = re.sub(r"\[(\w)[^]]*]", r"\1", pattern).replace(r"\w+", "word")
        pattern = re.sub(r"\([^()]*\)(\?|\{0,\d})|\w\?", "", pattern)
        return re.sub(r"\(([^|()]*)[^()]*\)", r"\1", pattern)

    results = _scan_licenses(
        spark, [build_minimal_text(rule.pattern) for rule in RULES]
    )
    labels = [[match["label"] for match in row["licenses"]] for row in results]
    assert len(RULES) > 200
    assert [
        (rule, actual) for rule, actual in zip(RULES, labels) if actual != [rule.label]
    ] == []


def test_rejects_rule_without_keyword(spark):
    with pytest.raises(ValueError, match="no word"):
        _scan_licenses(spark, [], [Rule("either", "(this|that)", Evidence.NOTICE)])


def test_preserves_edge_case_rows_without_python_udfs_or_shuffle(spark):
    scanned_df = scan_licenses(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    assert_no_python_udfs(scanned_df)
    assert "Exchange" not in physical_plan(scanned_df)
    result = scanned_df.toArrow()
    assert rows(result, "doc_id", "licenses") == to_multiset(
        *((row[0], ()) for row in EDGE_CASE_DOCUMENTS)
    )
    assert_conflicting_columns_preserved(result, "n_words", "mentions", "licenses")
    assert _scan_licenses(spark, []) == []


def test_base_phrases_agree_with_sql(spark, sample_archive, tmp_path):
    texts = [*NOTICES, None, "", "cc cc by by cc_BY", "mit licenseé", "MİT license"]
    texts += [
        "cc by " * 20_000,
        f"{generate_text(1, 50_000)} gnu general\npublic license",
    ]
    documents_df = create_df(spark, SCHEMA, make_numbered_documents(texts))
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    for corpus_path, table in (
        (str(tmp_path), documents_df),
        (sample_archive, sample_archive),
    ):
        result = queries.license_scan(spark, corpus_path).toArrow()
        assert_agrees_with_sql(
            result, crosscheck_sql.BASE_LICENSE_SCAN_SQL, documents=table
        )
        for base_labels, labels, score in rows(
            result, "base_labels", "labels", "score"
        ):
            assert (
                set(base_labels.split(",")) - {""} <= set(labels.split(","))
                and 0 <= score <= 1
            )
