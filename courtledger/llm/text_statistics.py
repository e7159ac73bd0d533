"""Counts that describe a whole text, in built-in functions only."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtledger.functions.expressions import let
from courtledger.llm.corpus import WHITESPACE_CHARS, words

# Windows are hashed by doubling their width, from one word to eight.
_DOUBLED_WIDTHS = (1, 2, 4)
_WINDOW_WORDS = 2 * _DOUBLED_WIDTHS[-1]


def text_statistics(text: Column) -> Column:
    """A struct of counts, all of which are 0 for an empty ``text``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those of ``#*$%&|<>``.
    ``n_lines`` counts the lines that have a word, and ``n_dup_lines`` those of them that equal an
    earlier one. ``n_repeat_words`` counts the words that lie in any run of eight that the text has
    more than once.
    """

    def counts(found: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(found),
            "n_distinct_words": F.size(F.array_distinct(found)),
            "word_chars": F.length(F.array_join(found, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(
                text, F.lit(rf"[^{WHITESPACE_CHARS}\p{{L}}\p{{M}}]")
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_hash_windows(found), _count_repeated_words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    worded_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(words(text), lambda found: let(worded_lines, partial(counts, found)))


def _hash_windows(found: Column) -> Column:
    hashes = F.transform(found, lambda word: F.xxhash64(word))
    for width in _DOUBLED_WIDTHS:
        hashes = let(hashes, partial(_double_window_hashes, width))
    return hashes


def _double_window_hashes(width: int, hashes: Column) -> Column:
    return F.zip_with(
        *_offset_slices(hashes, width), lambda left, right: F.xxhash64(left, right)
    )


def _offset_slices(items: Column, distance: int) -> tuple[Column, Column]:
    """Two arrays that pair each item with the one ``distance`` places later."""
    pairs = F.greatest(F.size(items) - distance, F.lit(0))
    return F.slice(items, 1, pairs), F.slice(items, 1 + distance, pairs)


def _count_repeated_words(windows: Column) -> Column:
    def starts_if_equal(one: Column, other: Column) -> Column:
        return F.when(
            one["hash"] == other["hash"], F.array(one["start"], other["start"])
        )

    def covered(starts: Column) -> Column:
        steps = F.zip_with(
            *_offset_slices(starts, 1),
            lambda a, b: F.least(b - a, F.lit(_WINDOW_WORDS)),
        )
        return F.aggregate(
            steps, F.lit(_WINDOW_WORDS), lambda total, step: total + step
        )

    placed = F.transform(
        windows, lambda code, at: F.struct(code.alias("hash"), at.alias("start"))
    )
    twins = let(
        F.sort_array(placed),
        lambda tidy: F.zip_with(*_offset_slices(tidy, 1), starts_if_equal),
    )
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(
        let(F.sort_array(F.flatten(F.array_compact(twins))), covered)
    )
