"""Builders for small test corpora. All texts, sources and addresses in the tests are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import physical_plan, rows
from tests.feed import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = """doc_key document digest doc start end first words size weight count kept shard slot
    position fingerprint hash item_id stratum vector n_words n_tokens removed spans licenses
    mentions row_id target epoch unit point host rule verdict tokens key state segments
    a.b""".split()

_SYLLABLES = "ba de ki lo mu ná pe ri so tü va we".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts with different seeds share no passage."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        words.append(word.title() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    """Build a document row matching ``SCHEMA``."""
    return doc_id, text, lang, source, None if text is None else len(text)


def make_numbered_documents(texts: Iterable[str | None]) -> list[tuple]:
    """Build one document row per text, with sequential ids starting at 0."""
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


EDGE_CASE_DOCUMENTS = [
    make_document(1001, None),
    make_document(1002, ""),
    make_document(1003, " \t\r\n\x0b\x0c "),
    make_document(1004, "one"),
    make_document(1005, "Two\x00 WORDS\N{NO-BREAK SPACE}É\N{GRINNING FACE}", lang=None),
    make_document(1006, generate_text(1006, 70_000), source=None),
    make_document(1007, "x" * 100_000),
    *[make_document(1008, generate_text(1008, 60))] * 2,
    make_document(1009, generate_text(1008, 60), source="mirror"),
    make_document(1010, generate_text(1010, 40)),
    make_document(1010, generate_text(1011, 40)),
    make_document(None, generate_text(1012, 50)),
    make_document(-(2**62), generate_text(1013, 30)),
    (None, None, None, None, None),
]

CRAWLS = [(1, 1), (1, 2), (1, 2), (1, None), (2, 1), (3, 1), *[(3, 2)] * 2500, (3, 3)]


def create_documents_df(spark: SparkSession, documents: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``SCHEMA`` rows and add the conflicting columns."""
    return with_conflicting_columns(create_df(spark, SCHEMA, documents))


def create_crawls_df(
    spark: SparkSession, crawls: list[tuple[int, int | None]]
) -> DataFrame:
    """Create one row per ``(doc_id, crawl)``. Rows sharing an id differ only in extra columns."""
    documents = [
        (*make_document(doc_id, generate_text(doc_id, 30)), crawl)
        for doc_id, crawl in crawls
    ]
    df = create_df(spark, f"{SCHEMA}, crawl int", documents)
    return with_conflicting_columns(
        df.selectExpr("*", "map('crawl', crawl) AS headers")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` to ``df``, each holding its own name as a literal."""
    new_columns = [
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *new_columns)


def assert_conflicting_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert that the conflicting columns are unchanged, except for those in ``overwritten``."""
    names = [name for name in CONFLICTING_COLUMNS if name not in overwritten]
    assert set(rows(result, *names)) == {tuple(names)}


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan of ``df`` has no Python, pandas or Arrow operators."""
    assert not any(name in physical_plan(df) for name in ("Python", "Pandas", "Arrow"))


def assert_agrees_with_sql(
    result: DataFrame, sql: str, **tables: str | DataFrame
) -> None:
    """Assert that ``result`` matches DuckDB's result for ``sql`` on the columns the query returns.

    Each of ``tables`` is either a DataFrame or the path of a corpus folder.
    """
    with duckdb.connect() as connection:
        for name, source in tables.items():
            if isinstance(source, str):
                connection.read_parquet(
                    str(Path(source, f"{name}.parquet"))
                ).create_view(name)
            else:
                connection.register(name, source.drop(*CONFLICTING_COLUMNS).toArrow())
        expected = pa.table(connection.sql(sql))
    assert_multisets_equal(rows(result, *expected.column_names), rows(expected))


def assert_multisets_equal(actual: Counter, expected: Counter) -> None:
    """Assert that two multisets are equal, reporting only a few differing rows on failure."""
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not extra and not missing, f"extra: {extra}, missing: {missing}"
