"""Tests that mined rules match brute force, generalize, and are overridden by site rules."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from courtledger.llm import crosscheck_sql, queries
from courtledger.llm.url_filters import (
    RULE_SCHEMA,
    MiningConfig,
    classify_urls,
    mine_rules,
)
from tests.compare import to_multiset, rows
from tests.feed import create_df
from tests.llm.samples import (
    assert_agrees_with_sql,
    assert_multisets_equal,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "url string, bad boolean"


def _generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic URLs, labelling one entire site and one section of another as bad."""
    rng, examples = random.Random(seed), []
    for i in range(count):
        site = rng.choice(["casino", "free", "news", "shop"])
        section = rng.choice(["prizes", "books", "maps"])
        is_bad = site == "casino" or (site, section) == ("free", "prizes")
        examples.append((f"https://{site}.example/{section}/{seed}-{i}", is_bad))
    return examples


@pytest.fixture(scope="module")
def noisy_examples() -> list[tuple[str, bool]]:
    return [
        (url, is_bad != (i % 40 == 0))
        for i, (url, is_bad) in enumerate(_generate_labelled_urls(1, 1200))
    ]


@pytest.fixture(scope="module")
def mined(spark, noisy_examples):
    edge_cases = [
        (None, True),
        ("https://news.example/maps", None),
        *[noisy_examples[0]] * 500,
    ]
    return mine_rules(
        with_conflicting_columns(
            create_df(spark, EXAMPLE_SCHEMA, noisy_examples + edge_cases)
        )
    )


def _compute_expected_rules(examples: list[tuple[str, bool]]) -> Counter:
    url_counts, bad_counts = Counter(), Counter()
    for url, is_bad in examples:
        site, domain, *sections = re.findall("[a-z]+", url)[1:]
        tokens = sorted(
            {f"host:{site}", f"host:{domain}", *(f"path:{name}" for name in sections)}
        )
        sizes = range(1, len(tokens) + 1)
        for itemset in (
            subset for size in sizes for subset in combinations(tokens, size)
        ):
            url_counts[itemset] += 1
            bad_counts[itemset] += is_bad
    confidences = {
        rule: (support + 1) / (url_counts[rule] + 2)
        for rule, support in bad_counts.items()
        if support >= 10
    }
    strong_rules = {
        rule: confidence
        for rule, confidence in confidences.items()
        if confidence >= 0.9
    }
    expected = [
        (rule, bad_counts[rule])
        for rule in strong_rules
        if not any(
            set(other) < set(rule) and strong_rules[other] >= strong_rules[rule]
            for other in strong_rules
        )
    ]
    return to_multiset(*expected)


def test_mined_rules_match_brute_force(mined, noisy_examples):
    assert_multisets_equal(
        rows(mined, "combination", "support"), _compute_expected_rules(noisy_examples)
    )


@pytest.mark.parametrize("long_urls", [5, 6])
def test_finds_rule_with_support_split_across_long_and_short_urls(spark, long_urls):
    # Synthetic URLs: three sections are bad only together, each less predictive than the padding.
    padding = "/".join("abcdefghijkl")
    bad_paths = [f"win/cash/now/{padding * (i < long_urls)}" for i in range(10)] + [
        padding
    ] * 10
    good_paths = ["win/cash", "win/now", "cash/now"] * 30 + [padding] * 3
    paths = enumerate(bad_paths + good_paths)
    examples = [
        (f"http://x.example/{path}/{i}", i < len(bad_paths)) for i, path in paths
    ]
    actual = rows(
        mine_rules(create_df(spark, EXAMPLE_SCHEMA, examples)), "combination", "support"
    )
    assert (("path:cash", "path:now", "path:win"), 10) in actual
    assert_multisets_equal(actual, _compute_expected_rules(examples))


@pytest.mark.parametrize("tree_tokens", [0, 10])
def test_rule_length_is_not_capped(spark, tree_tokens):
    # Synthetic URLs: a URL is bad only if it contains all five sections.
    sections = ("big", "cash", "free", "now", "win")
    paths = enumerate([sections] * 20 + [*combinations(sections, 4)] * 10)
    examples = [
        (f"http://x.example/{'/'.join(path)}/{i}", path == sections)
        for i, path in paths
    ]
    examples_df = create_df(spark, EXAMPLE_SCHEMA, examples)
    rules_df = mine_rules(examples_df, MiningConfig(tree_tokens=tree_tokens))
    tokens = tuple(f"path:{section}" for section in sections)
    assert rows(rules_df, "combination", "support") == to_multiset((tokens, 20))
    confusion_matrix = rows(classify_urls(examples_df, rules_df), "bad", "verdict")
    assert confusion_matrix == {(True, "block"): 20, (False, "allow"): 50}


def test_held_out_urls_are_classified_correctly(spark, mined):
    classified_df = classify_urls(
        create_df(spark, EXAMPLE_SCHEMA, _generate_labelled_urls(2, 300)), mined
    )
    assert set(rows(classified_df, "bad", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


@pytest.mark.parametrize("tree_tokens", [0, 7, 11, 20])
def test_rules_are_independent_of_tree_token_limit(spark, tree_tokens):
    rng, examples = random.Random(3), []
    for i in range(400):
        sections = rng.sample("abcdefghij", round(rng.triangular(0, 10)))
        is_bad = any(set(bad_itemset) <= set(sections) for bad_itemset in ("ab", "cde"))
        examples.append((f"http://x.example/{'/'.join(sections)}/{i}", is_bad))
    rules_df = mine_rules(
        create_df(spark, EXAMPLE_SCHEMA, examples),
        MiningConfig(tree_tokens=tree_tokens),
    )
    assert_multisets_equal(
        rows(rules_df, "combination", "support"), _compute_expected_rules(examples)
    )


@pytest.mark.parametrize("good_urls", [0, 1])
def test_long_urls_with_identical_tokens_avoid_combinatorial_explosion(
    spark, good_urls
):
    sections = [first + second for first in "abcdefgh" for second in "abcdefgh"]
    examples = [
        (f"http://x/{'/'.join(sections)}/{i}", i >= good_urls) for i in range(50)
    ]
    rules_df = mine_rules(create_df(spark, EXAMPLE_SCHEMA, examples))
    tokens = ["host:x", *(f"path:{section}" for section in sections)]
    assert_multisets_equal(
        rows(rules_df, "combination"), to_multiset(*(((token,),) for token in tokens))
    )


def test_longest_matching_site_rule_overrides_mined_rules(spark):
    long_path = "/" + "a" * 100_000
    expected = [
        (
            "http://M.Example.NET/en/x?a=/de/",
            "m.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("ftp://net/#/en/", "net", "/", "net/", "block"),
        ("http://example.net?x=/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://É.org/fr/x", "É.org", "/fr/x", "org/fr/", "allow"),
        ("http://a.org/x/http://b.net/", "a.org", "/x/http://b.net/", None, "block"),
        (f"http://a.com{long_path}", "a.com", long_path, None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, "url string", [row[:1] for row in expected])
    )
    rules_df = create_df(spark, RULE_SCHEMA, [("path:x", ["path:x"], 10, 0.9)])
    classified = classify_urls(pages_df, rules_df, queries.SITE_RULES).toArrow()
    assert_multisets_equal(
        rows(classified, "url", "host", "path", "rule", "verdict"),
        to_multiset(*expected),
    )
    assert_conflicting_columns_preserved(classified, "host", "rule", "verdict")


@pytest.mark.parametrize(
    "examples", [[], [(f"no address {i}", True) for i in range(20)]]
)
def test_examples_without_tokens_produce_no_rules(spark, examples):
    rules_df = mine_rules(create_df(spark, EXAMPLE_SCHEMA, examples))
    assert not rows(rules_df) and not rows(
        classify_urls(create_df(spark, EXAMPLE_SCHEMA, []), rules_df)
    )


def test_url_filter_job_matches_sql(spark, sample_archive):
    actual = queries.url_filter(spark, sample_archive).toArrow()
    assert_agrees_with_sql(actual, crosscheck_sql.SITE_RULES_SQL, pages=sample_archive)
    site_verdicts = {
        (site.host + site.path, site.verdict) for site in queries.SITE_RULES
    }
    assert set(rows(actual, "rule", "verdict")) - site_verdicts <= {
        (None, "allow"),
        (None, "block"),
    }
