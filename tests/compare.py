"""Helpers for comparing results as multisets of rows, against each other or against DuckDB."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from courtledger.sources.archive import TABLE_SCHEMAS, table_path


def rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect ``result`` as a multiset of row tuples, restricted to ``columns`` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return Counter(tuple(map(_normalize_value, row)) for row in zip(*column_values))


def to_multiset(*expected: tuple) -> Counter:
    """Return the expected rows as a multiset for order-insensitive comparison."""
    return Counter(expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_duckdb(sql: str, archive: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the archive's tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(archive, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, archive: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = df.toArrow()
    expected = run_duckdb(sql, archive)
    assert _column_names_and_types(actual) == _column_names_and_types(expected)
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def _column_names_and_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dict):
        return tuple(value.items())
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    return value
