"""Readers and writers for landed JSON: array files and JSON Lines files."""

from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtledger.functions import json_text
from courtledger.sources.filesystem import create_overwrite_writer

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Layout(str, Enum):
    """The record layout of the JSON files in a directory."""

    LINES = "lines"
    """One object per line (JSON Lines). The jobs land this format, and it is the most splittable."""

    ARRAYS = "arrays"
    """One array of objects per line, usually a single line per file."""

    INDENTED = "indented"
    """One array of objects per file, possibly spanning multiple lines."""

    MIXED = "mixed"
    """An object or an array of objects per line, for directories of unknown origin."""


def read_json(
    spark: SparkSession, path: str, schema: StructType, layout: Layout = Layout.LINES
) -> DataFrame:
    """Read the JSON files in ``path`` as one row per record, skipping malformed arrays."""
    if layout == Layout.LINES:
        return spark.read.schema(schema).options(**_TIMESTAMP_OPTIONS).json(path)
    raw_df = spark.read.text(path, wholetext=layout == Layout.INDENTED)
    json_array = F.col("value")
    if layout == Layout.MIXED:
        json_array = F.expr(
            "if(startswith(ltrim(value), '{'), '[' || value || ']', value)"
        )
    return raw_df.select(F.inline(json_text.items(json_array, schema)))


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read saved response pages as one row per file, with the file contents in ``body``."""
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))


def as_json_line(*columns: str) -> Column:
    """Serialize ``columns`` as a JSON object that round-trips losslessly through ``read_json``."""
    return F.to_json(F.struct(*columns), _TIMESTAMP_OPTIONS)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``rows`` in JSON Lines format."""
    create_overwrite_writer(rows, path).options(**_TIMESTAMP_OPTIONS).json(path)


def write_json_texts(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the JSON strings in the single column of ``df``, one per line.

    Line breaks are replaced with tabs. JSON allows both in exactly the same places, so this changes
    neither a document's value nor its validity.
    """
    (column,) = df.columns
    single_line = F.replace(
        F.replace(column, F.lit("\r"), F.lit("\t")), F.lit("\n"), F.lit("\t")
    )
    create_overwrite_writer(df.dropna().select(single_line), path).text(path)
