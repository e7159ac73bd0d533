"""Allow or block URLs using a site list and association rules mined from labelled examples.

FP-growth finds frequent itemsets of URL tokens in the bad examples. Those with enough support and
confidence become rules. An inverted index keys each rule by its rarest token, so a URL is only
compared with the rules indexed under one of its own tokens.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.expressions import let
from courtledger.llm.corpus import ascii_lower
from courtledger.operators.joins import broadcast_if_small, prepare_for_skew_join
from courtledger.workspace import measured, scratch_scope, scratch_table

RULE_SCHEMA = "key string, combination array<string>, support bigint, confidence double"

_PARTS = ("host", "path", "query")
_URL = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for turning a token itemset of any length into a rule.

    An itemset must occur in at least ``min_examples`` bad URLs and a ``min_support`` fraction of
    them, and a ``min_confidence`` fraction of all URLs containing it must be bad. FP-growth would
    enumerate every subset of a long URL, so URLs with more than ``tree_tokens`` frequent tokens are
    mined level-wise instead. That limit bounds the work and never changes the rules.
    """

    min_support: float = 0.01
    min_examples: int = 10
    min_confidence: float = 0.9
    tree_tokens: int = 10


def url_part(url: Column, part: Literal["host", "path", "query"]) -> Column:
    """Extract ``part`` after the first ``://``, or an empty string. Hosts are ASCII-lowercased."""
    value = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1 + _PARTS.index(part))
    return ascii_lower(value) if part == "host" else value


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, lowercased and prefixed with their URL part."""

    def tokenize_part(part: str) -> Column:
        tokens = F.regexp_extract_all(F.lower(url_part(url, part)), F.lit(r"\p{L}+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    return F.array_distinct(F.concat(*map(tokenize_part, _PARTS)))


def match_site_rule(url: Column, sites: Sequence[SiteRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest match in ``sites``, or null if none match.

    Ties go to the rule listed first.
    """

    def match_site(parts: Column, site: SiteRule) -> Column:
        is_match = parts[0].endswith(f".{site.host}") & parts[1].startswith(site.path)
        rule_name = F.lit(site.host + site.path).alias("rule")
        return F.when(
            is_match, F.struct(rule_name, F.lit(site.verdict).alias("verdict"))
        )

    longest_first = sorted(sites, key=lambda site: -len(site.host + site.path))
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return let(
        F.array(F.concat(F.lit("."), url_part(url, "host")), url_part(url, "path")),
        lambda parts: F.coalesce(
            *(match_site(parts, site) for site in longest_first), no_match
        ),
    )


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine blocking rules (``RULE_SCHEMA``) from examples with a ``url`` and a boolean ``bad``.

    Examples with nulls are dropped and duplicates count once. A rule is pruned if a proper subset
    of its tokens is a rule with equal or higher confidence. Too few examples produce no rules.
    """
    with scratch_scope() as materialize:
        labelled_df = examples.select("url", "bad").dropna().distinct()
        baskets_df = labelled_df.withColumn("tokens", url_tokens(F.col("url")))
        baskets_df, metrics = measured(scratch_table, baskets_df, bad=F.count_if("bad"))
        min_count = max(
            config.min_examples, math.ceil(config.min_support * metrics["bad"]), 1
        )
        if metrics["bad"] < min_count:
            return examples.sparkSession.createDataFrame([], RULE_SCHEMA)

        candidates_df = _build_candidate_index(baskets_df, min_count, config)
        scored_df = (
            _match_itemsets(baskets_df, candidates_df)
            .groupBy("key", "combination")
            .agg(
                F.count_if("bad").alias("support"),
                _smoothed_confidence().alias("confidence"),
            )
        )
        meets_thresholds = (F.col("support") >= min_count) & (
            F.col("confidence") >= config.min_confidence
        )
        rules = scratch_table(scored_df.filter(meets_thresholds))
        return materialize(
            rules.join(_find_redundant_rules(rules), "combination", "left_anti")[
                rules.columns
            ]
        )


def classify_urls(
    pages: DataFrame, rules: DataFrame, sites: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add a ``verdict`` for each row's ``url``, along with its ``host``, ``path`` and matched rules.

    A match from ``match_site_rule`` takes precedence and is reported in ``rule``. Any other URL is
    blocked if it contains all tokens of one of the mined ``rules``. The highest-confidence match is
    reported in ``mined_rule``, with its ``confidence``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows
    are preserved, and the new columns replace existing ones with the same names.
    """
    url = F.col("url")
    best_rule = F.max(
        F.struct("confidence", F.array_join("combination", " ").alias("name"))
    )
    matches_df = _match_itemsets(
        pages.select(url, url_tokens(url).alias("tokens")), rules
    )
    blocked_df = matches_df.groupBy(url).agg(best_rule.alias("mined"))
    return (
        pages.drop("host", "path", "rule", "verdict", "mined_rule", "confidence")
        .select(url, F.struct("*").alias("page"))
        .join(prepare_for_skew_join(blocked_df), "url", "left")
        .withColumn("listed", match_site_rule(url, sites))
        .select(
            "page.*",
            url_part(url, "host").alias("host"),
            url_part(url, "path").alias("path"),
            "listed.rule",
            F.expr(
                "nvl(listed.verdict, if(mined IS NULL, 'allow', 'block')) AS verdict"
            ),
            F.col("mined.name").alias("mined_rule"),
            "mined.confidence",
        )
    )


def _smoothed_confidence() -> Column:
    """Return Laplace-smoothed confidence, which discounts small samples that are all bad."""
    return (F.count_if("bad") + 1) / (F.count("*") + 2)


def _build_candidate_index(
    baskets_df: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Build an inverted index of all candidate itemsets, each keyed by its rarest token."""
    tokens_df = baskets_df.select("url", "bad", F.explode("tokens").alias("token"))
    counts_df = tokens_df.groupBy("token").agg(
        F.count("*").alias("urls"), F.count_if("bad").alias("support")
    )
    frequent_df = broadcast_if_small(counts_df.filter(F.col("support") >= min_count))

    # A token found only in bad URLs has at least as much confidence alone as in any larger itemset.
    ambiguous_df = tokens_df.join(frequent_df.filter("support < urls"), "token")
    items_df = ambiguous_df.groupBy("url", "bad").agg(
        F.sort_array(F.collect_list("token")).alias("items")
    )
    itemset_dfs = _mine_frequent_itemsets(items_df.drop("url"), min_count, config)
    candidates_df = reduce(
        DataFrame.union,
        itemset_dfs,
        frequent_df.selectExpr("array(token) AS combination"),
    )

    exploded_df = candidates_df.selectExpr(
        "combination", "explode(combination) AS token"
    )
    rarest_token = F.min(F.struct("urls", "token"))["token"].alias("key")
    return (
        exploded_df.join(frequent_df, "token").groupBy("combination").agg(rarest_token)
    )


def _mine_frequent_itemsets(
    baskets_df: DataFrame, min_count: int, config: MiningConfig
) -> Iterator[DataFrame]:
    """Yield candidate itemsets of ``items`` for rules supported by ``min_count`` bad baskets.

    Short and long baskets are mined separately (Savasere, Omiecinski and Navathe, 1995). Nothing is
    missed: a frequent itemset that occurs in at most ``slack`` long baskets must get the rest of
    its support from short ones.
    """
    is_long = F.col("bad") & (F.size("items") > config.tree_tokens)
    is_short = F.col("bad") & ~is_long
    baskets_df, metrics = measured(
        scratch_table, baskets_df, long=F.count_if(is_long), short=F.count_if(is_short)
    )
    slack = min(metrics["long"], min_count // 2)
    if metrics["short"] >= min_count - slack:
        fp_growth = FPGrowth(
            minSupport=(min_count - slack - 0.5) / metrics["short"],
            numPartitions=int(
                baskets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            ),
        )
        itemsets_df = fp_growth.fit(baskets_df.filter(is_short)).freqItemsets
        yield itemsets_df.selectExpr("array_sort(items) AS combination")
    if metrics["long"] > slack:
        yield from _mine_levelwise(
            baskets_df.withColumn("long", is_long), min_count, slack + 1
        )


def _mine_levelwise(
    baskets_df: DataFrame, min_count: int, min_long_count: int
) -> Iterator[DataFrame]:
    """Yield frequent itemsets by increasing length, extending those that can still produce a rule.

    A rule must have higher confidence than all its proper subsets. Each token must therefore exclude
    a good URL that the others match, and each subset needs enough support for an extension to beat
    that subset's ``best`` confidence.
    """
    conditions = {"long": F.col("long"), "support": F.col("bad"), "good": ~F.col("bad")}
    expanded_df = baskets_df.groupBy("items").agg(
        *(F.count_if(conditions[name]).alias(name) for name in conditions)
    )
    expanded_df = scratch_table(
        expanded_df.selectExpr("*", "slice(items, 1, 0) AS combination")
    )
    sums = [F.sum(name).alias(name) for name in conditions]
    frontier_df = (
        expanded_df.groupBy("combination").agg(*sums).withColumn("best", F.lit(0.0))
    )
    while True:
        expanded_df = expanded_df.selectExpr("*", "posexplode(items)").selectExpr(
            "slice(items, pos + 2, size(items)) AS items",
            *conditions,
            "array_append(combination, col) AS combination",
        )
        counts_df = expanded_df.groupBy("combination").agg(*sums)
        frequent_df = counts_df.filter(
            (F.col("support") >= min_count) & (F.col("long") >= min_long_count)
        )
        level_df = broadcast_if_small(
            _prune_candidates(frequent_df, frontier_df), scratch_table
        )
        yield level_df.select("combination")
        frontier_df = level_df.filter("(support + 1) / (support + 2) > best")
        if frontier_df.isEmpty():
            return
        expanded_df = scratch_table(
            expanded_df.join(frontier_df, "combination", "left_semi")
        )


def _prune_candidates(
    candidates_df: DataFrame, previous_level_df: DataFrame
) -> DataFrame:
    """Keep k-itemsets whose (k-1)-subsets are all in the previous level and match more good URLs.

    ``best`` is the highest confidence among an itemset and all of its subsets.
    """
    subsets_expr = "transform(combination, token -> array_remove(combination, token))"
    subsets_df = previous_level_df.selectExpr(
        "combination AS part", "good AS part_good", "best"
    )
    best_confidence = F.expr(
        "greatest(max(best), (support + 1) / (support + good + 2)) AS best"
    )
    return (
        candidates_df.selectExpr("*", f"explode({subsets_expr}) AS part")
        .join(subsets_df, "part")
        .filter("good < part_good")
        .groupBy("combination", "support", "good")
        .agg(best_confidence, F.count("*").alias("parts"))
        .filter("parts = size(combination)")
        .drop("parts")
    )


def _find_redundant_rules(rules: DataFrame) -> DataFrame:
    """Return each ``combination`` with a proper subset in ``rules`` of equal or higher confidence."""
    masks_expr = "sequence(1, shiftleft(1, size(combination)) - 2)"
    subsets_expr = f"transform({masks_expr}, mask -> filter(combination, (token, at) -> bit_get(mask, at) = 1))"
    exploded_df = rules.filter("size(combination) > 1").selectExpr(
        "*", f"explode({subsets_expr}) AS part"
    )
    subsets_df = rules.selectExpr(
        "combination AS part", "confidence AS part_confidence"
    )
    return (
        exploded_df.join(subsets_df, "part")
        .filter("part_confidence >= confidence")
        .select("combination")
    )


def _match_itemsets(df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Join each row to every ``combination`` in ``index_df`` that is a subset of its ``tokens``."""
    candidates_df = df.withColumn("key", F.explode("tokens")).join(
        broadcast_if_small(index_df), "key"
    )
    return candidates_df.filter(
        "forall(combination, token -> array_contains(tokens, token))"
    )
