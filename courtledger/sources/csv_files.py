"""Read and write CSV with a header, using options that round-trip names losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtledger.sources.filesystem import Folder, create_overwrite_writer

SEPARATOR = ";"
SINGLE_FILE_NAME = "final.csv"

# Escape quotes by doubling them (RFC 4180), preserving backslashes. Whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame, path: str, separator: str = SEPARATOR, single_file: bool = False
) -> None:
    """Overwrite the directory ``path`` with ``rows`` as CSV; empty input writes only the header.

    Each task writes its own part file. With ``single_file``, rows are still computed in parallel,
    but one task writes them all to ``final.csv``, so use it only for small results.
    """
    output_df = rows.repartition(1) if single_file else rows
    create_overwrite_writer(output_df, path, SINGLE_FILE_NAME).options(
        sep=separator, **_CSV_OPTIONS
    ).csv(path)
    if single_file:
        output_dir = Folder(rows.sparkSession, path)
        (part_file,) = (name for name in output_dir.names() if name.startswith("part-"))
        output_dir.rename(part_file, SINGLE_FILE_NAME)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Read CSV files written by ``write_csv``; empty strings are read as null.

    The header must match ``schema``. Without a schema, types are inferred in an extra pass.
    """
    reader = spark.read.options(
        sep=separator, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, enforceSchema=False)
