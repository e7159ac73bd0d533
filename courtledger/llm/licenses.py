"""Finding the licences that texts name or quote, in built-in functions only.

A text is reduced to its words: runs of digits, letters and anything beyond ASCII, with A to Z in
lower case. Only the rules whose keywords are all among them are tried, so most texts meet no
regular expression. For those that are, each word is followed by its index, and every match thereby
tells which words it covers. Texts are not shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.expressions import array_literal, let
from courtledger.llm.corpus import ascii_lower, text_or_empty
from courtledger.llm.license_rules import (
    NEGATION_PATTERN,
    GRANT_PATTERN,
    GRANTED_CONFIDENCE,
    RULES,
    Evidence,
    Rule,
)

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KEYWORDS_PER_RULE = 3

_COMPILED_RULES_TYPE = (
    "array<struct<label: string, keywords: array<string>, pattern: string, priority: int,"
    " confidence: double, is_base: boolean, is_name: boolean>>"
)
_DETECTION_TYPE = (
    "struct<first_word: int, reach: int, priority: int, last_word: int, label: string,"
    " confidence: double, is_base: boolean>"
)


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``mentions`` and ``licenses``, replacing columns of those names.

    ``mentions`` has the ``label`` and ``first_word``, from 0, of every place of a base phrase.
    ``licenses`` has what is left of all detections once their overlaps are resolved: one that lies
    inside another goes, and of two that cross or coincide, that of the earlier rule stays. A name
    that is denied ("not licensed under") hides what it covers and is not listed. Each ``label`` and
    ``confidence`` is listed once, with the ``first_word`` and ``last_word`` of its first place.

    Every row is scanned on its own and to its end. A null or empty text has no words and no finds.
    """
    compiled = [_compile_rule(rule, priority) for priority, rule in enumerate(rules)]
    keywords = sorted({"licence"}.union(*(rule["keywords"] for rule in compiled)))

    def passes(present: Column, rule: Column) -> Column:
        return F.forall(
            rule["keywords"], lambda keyword: F.array_contains(present, keyword)
        )

    def scan(words: Column) -> Column:
        present = F.transform(
            F.array_intersect(words, array_literal(keywords, "array<string>")),
            lambda keyword: F.when(keyword == "licence", "license").otherwise(keyword),
        )
        table = array_literal(compiled, _COMPILED_RULES_TYPE)
        tried = let(
            present, lambda found: F.filter(table, lambda rule: passes(found, rule))
        )
        detections = let(tried, lambda chosen: _match_rules(words, chosen))
        return let(detections, lambda found: _summarize_detections(words, found))

    findings = let(
        F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD), 0), scan
    )
    others = documents.drop("n_words", "mentions", "licenses")
    return others.select("*", F.inline(F.array(findings)))


def _extract_keywords(rule: Rule) -> list[str]:
    """The longest of the words that every match of ``rule`` must have."""
    outside = re.sub(r"\((?= )", " (", re.sub(r"(?<= )\)\??", ") ", rule.pattern))
    for _ in range(outside.count("(")):
        outside = re.sub(r"\([^()]*\)", "?", outside)
    plain = dict.fromkeys(word for word in outside.split() if word.isalnum())
    if not plain or "|" in outside:
        raise ValueError(
            f"The rule {rule.pattern!r} has no word that every match must have."
        )
    return sorted(plain, key=len, reverse=True)[:_KEYWORDS_PER_RULE]


def _compile_rule(rule: Rule, priority: int) -> dict:
    is_base = rule.evidence is Evidence.BASE
    is_name = rule.evidence in (Evidence.NAME, Evidence.FAMILY)
    pattern = (
        rule.pattern if is_base else re.sub(r"\blicense\b", "licen[cs]e", rule.pattern)
    )
    lead_in = f"(({NEGATION_PATTERN} )?{GRANT_PATTERN} )?" if is_name else ""
    return {
        "label": rule.label,
        "keywords": _extract_keywords(rule),
        "pattern": rf" {_add_position_pattern(lead_in + pattern)}:\d+",
        "priority": priority,
        "confidence": rule.evidence.value,
        "is_base": is_base,
        "is_name": is_name,
    }


def _add_position_pattern(pattern: str) -> str:
    return pattern.replace(" ", r":\d+ ")


def _match_rules(words: Column, rules: Column) -> Column:
    """All matches of ``rules``, by first word, then longest first, then by priority."""

    def detection(rule: Column, match: Column) -> Column:
        last_word = F.substring_index(match, ":", -1).cast("int")
        confidence = (
            F.when(~rule["is_name"], rule["confidence"])
            .when(match.rlike(f"^ {_add_position_pattern(NEGATION_PATTERN)}:"), 0.0)
            .when(
                match.rlike(f"^ {_add_position_pattern(GRANT_PATTERN)}:"),
                GRANTED_CONFIDENCE,
            )
            .otherwise(rule["confidence"])
        )
        first_word = F.regexp_extract(match, r":(\d+)", 1).cast("int")
        fields = [
            first_word,
            -last_word,
            rule["priority"],
            last_word,
            rule["label"],
            confidence,
        ]
        return F.struct(*fields, rule["is_base"]).cast(_DETECTION_TYPE)

    def search(text: Column, rule: Column) -> Column:
        matches = F.regexp_extract_all(text, rule["pattern"], 0)
        return F.transform(matches, lambda match: detection(rule, match))

    indexed = F.transform(
        words, lambda word, at: F.concat(F.lit(" "), word, F.lit(":"), at)
    )
    found = let(
        F.array_join(indexed, ""),
        lambda text: F.transform(rules, lambda rule: search(text, rule)),
    )
    return F.when(F.size(rules) > 0, F.sort_array(F.flatten(found))).otherwise(
        F.array()
    )


def _summarize_detections(words: Column, detections: Column) -> Column:
    def only(found: Column, *names: str) -> Column:
        return F.transform(
            found, lambda one: F.struct(*(one[name].alias(name) for name in names))
        )

    mentions = F.filter(detections, lambda detection: detection["is_base"])
    licenses = only(
        _resolve_overlaps(detections), "label", "first_word", "last_word", "confidence"
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        only(mentions, "label", "first_word").alias("mentions"),
        licenses.alias("licenses"),
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Sweep the ordered ``detections``, holding the last until the next cannot displace it."""

    def state(held: Column, settled: Column) -> Column:
        return F.struct(held.alias("held"), settled.alias("settled"))

    def with_held(sweep: Column) -> Column:
        held, settled = sweep["held"], sweep["settled"]
        is_listed = F.exists(
            settled,
            lambda one: (one["label"] == held["label"])
            & (one["confidence"] == held["confidence"]),
        )
        is_news = (held["confidence"] > 0) & ~is_listed
        return F.when(is_news, F.concat(settled, F.array(held))).otherwise(settled)

    def advance(sweep: Column, next_one: Column) -> Column:
        held = sweep["held"]
        crosses = next_one["first_word"] <= held["last_word"]
        return (
            F.when(next_one["last_word"] <= held["last_word"], sweep)
            .when(crosses & (held["priority"] <= next_one["priority"]), sweep)
            .when(crosses, state(next_one, sweep["settled"]))
            .otherwise(state(next_one, with_held(sweep)))
        )

    start = state(
        F.lit(None).cast(_DETECTION_TYPE), F.array().cast(f"array<{_DETECTION_TYPE}>")
    )
    return F.aggregate(detections, start, advance, with_held)
