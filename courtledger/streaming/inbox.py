"""Streaming sources for the feed tables, read from a Parquet inbox directory or the archive."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from courtledger.sources.archive import (
    TABLE_SCHEMAS,
    read_repartitioned,
    read_table,
    table_path,
    useful_tasks,
)
from courtledger.workspace import scratch_folder

FILES_PER_BATCH = 4096
REPLAY_BATCHES = 3


def read_inbox(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``table`` from files arriving in ``path``, splitting a backlog into micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def replay(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """Replay an archive table as a stream of about three micro-batches, or more if it is large.

    Micro-batches consist of whole files, so a table with too few files is first copied into
    smaller ones.
    """
    df = read_table(spark, archive, table)
    path = table_path(archive, table)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        path = scratch_folder(spark, f"replay-{table}")
        rows_per_file = ceil(
            df.count() / REPLAY_BATCHES / useful_tasks(spark, archive, table)
        )
        writer = read_repartitioned(spark, archive, table).write
        writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = ceil(len(df.inputFiles()) / REPLAY_BATCHES)
    return read_inbox(spark, path, table, min(files_per_batch, FILES_PER_BATCH))
