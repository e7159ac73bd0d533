"""Readers for the feed archive, which stores each table as a ``<table>.parquet`` file or folder."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.sources import schemas
from courtledger.sources.filesystem import Folder

PAGE_TABLES = ("team_pages", "game_pages", "stat_pages")
FILE_TABLES = ("game_files", "stat_files")

TABLE_SCHEMAS = {
    "teams": schemas.TEAM,
    "games": schemas.FETCHED_GAME,
    "stat_lines": schemas.FETCHED_STAT_LINE,
    **dict.fromkeys(PAGE_TABLES, schemas.FETCHED_PAGE),
    **dict.fromkeys(FILE_TABLES, schemas.LANDED_FILE),
}

# Spark's minimum file split size is 4 MB by default. When every row is parsed or written, a much
# smaller amount of compressed input justifies a separate task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def table_path(archive: str, name: str) -> str:
    """Return the path of table ``name`` in ``archive``."""
    return f"{archive}/{name}.parquet"


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table without transforming it."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(archive, name))


def read_tables(
    spark: SparkSession, archive: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple archive tables, in the order of ``table_names``."""
    return [read_table(spark, archive, name) for name in table_names]


def read_repartitioned(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read a table and repartition it if needed, for jobs with a high per-row cost."""
    return spread(read_table(spark, archive, name), archive, name)


def spread(rows: DataFrame, archive: str, name: str) -> DataFrame:
    """Increase the parallelism of ``rows``, which must be read directly from table ``name``.

    A table too small to provide one split per core is repartitioned by file path and row index, so
    duplicate IDs are also distributed. Larger tables keep their existing partitioning.
    """
    num_tasks = useful_tasks(rows.sparkSession, archive, name)
    if (
        num_tasks == 1
        or _get_table_size(rows.sparkSession, archive, name)
        >= num_tasks * _MIN_SPLIT_BYTES
    ):
        return rows
    return rows.repartition(num_tasks, "_metadata.file_path", "_metadata.row_index")


def useful_tasks(spark: SparkSession, archive: str, name: str) -> int:
    """Return a task count based on table size, capped at the default parallelism."""
    tasks_by_size = 1 + _get_table_size(spark, archive, name) // _MIN_BYTES_PER_TASK
    return min(tasks_by_size, spark.sparkContext.defaultParallelism)


def read_pages(spark: SparkSession, archive: str) -> list[DataFrame]:
    """Read the team, game and stat page tables, partitioned for parsing."""
    return [read_repartitioned(spark, archive, name) for name in PAGE_TABLES]


def read_unioned(
    spark: SparkSession, archive: str, table_names: Sequence[str]
) -> DataFrame:
    """Read and union page or file tables, adding a ``source`` column with each row's table name."""
    tables = [
        read_repartitioned(spark, archive, name).withColumn("source", F.lit(name))
        for name in table_names
    ]
    return reduce(DataFrame.unionByName, tables)


def split_loads(rows: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those fetched before ``cutoff`` and those fetched at or after it."""
    is_before_cutoff = F.col("fetched_at") < F.lit(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def _get_table_size(spark: SparkSession, archive: str, name: str) -> int:
    full_parallelism_bytes = spark.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES
    return Folder(spark, table_path(archive, name)).size(enough=full_parallelism_bytes)
