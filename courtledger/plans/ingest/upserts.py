"""Upsert into stored tables that hold the latest version of each game or stat line."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtledger.defaults import SECOND_LOAD_START
from courtledger.operators.records import flat_games, flat_lines, get_latest_records
from courtledger.sources.archive import read_table, split_loads
from courtledger.stored_tables import StoredTable
from courtledger.workspace import new_folder_path, scratch_scope


def upsert(
    table: StoredTable, batch: DataFrame, order_by: tuple[str, ...] = ("fetched_at",)
) -> None:
    """Insert the batch's new keys, and update rows for which it has a later version by ``order_by``.

    The upsert is idempotent and order-independent: the result depends only on the set of rows
    applied, so batches may be replayed or arrive out of order.
    """
    with scratch_scope():
        table.update(
            batch,
            lambda df: get_latest_records(df, *table.placed_key, by=order_by),
            versions_by=order_by,
        )


def upsert_games(batch: DataFrame, table_folder: str) -> StoredTable:
    """Upsert fetched games into the table of latest games, creating it if needed."""
    flattened = flat_games(batch, "season", "game_date", "fetched_at")
    updates = flattened.selectExpr("* EXCEPT (fetched_at)", "fetched_at")
    table = StoredTable(batch.sparkSession, table_folder, updates.schema, "game_id")
    upsert(table, updates)
    return table


def upsert_stat_lines(batch: DataFrame, table_folder: str) -> StoredTable:
    """Upsert fetched stat lines into the table of latest stat lines, creating it if needed."""
    updates = flat_lines(batch, "fetched_at")
    table = StoredTable(batch.sparkSession, table_folder, updates.schema, "stat_id")
    upsert(table, updates)
    return table


def games_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the archive's games in two batches and return the resulting table."""
    return _apply_loads(read_table(spark, archive, "games"), upsert_games)


def stat_lines_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the archive's stat lines in two batches and return the resulting table."""
    return _apply_loads(read_table(spark, archive, "stat_lines"), upsert_stat_lines)


def _apply_loads(
    df: DataFrame, upsert_batch: Callable[[DataFrame, str], StoredTable]
) -> DataFrame:
    folder = new_folder_path(df.sparkSession, "current")
    first_batch, second_batch = split_loads(df, SECOND_LOAD_START)
    upsert_batch(first_batch, folder)
    return upsert_batch(second_batch, folder).read()
