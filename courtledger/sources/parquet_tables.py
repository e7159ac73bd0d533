"""Parquet tables that are fully overwritten on every run."""

from pyspark.sql import DataFrame

from courtledger.sources.filesystem import create_overwrite_writer


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads the written table."""
    create_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
