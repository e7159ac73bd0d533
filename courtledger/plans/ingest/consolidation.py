"""Consolidate the feed's three sources into one archive of the latest games and stat lines.

The typed records, the response pages and the landed files each cover games that the others lack.
Records are deduplicated by id, keeping the latest. Ties are broken by source priority (typed
record, then page, then file), then by the highest page or run id, then by the highest item index.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions import json_text
from courtledger.functions.metrics import metric_sums
from courtledger.functions.text import date_from_text
from courtledger.operators.records import (
    flat_games,
    flat_lines,
    get_latest_by_key_range,
)
from courtledger.sources import schemas
from courtledger.sources.archive import (
    TABLE_SCHEMAS,
    read_repartitioned,
    read_table,
    table_path,
)
from courtledger.sources.parquet_tables import replace_table
from courtledger.workspace import new_folder_path, scratch_scope, scratch_table

# Maps each typed table to the page table and file table with the same records, and their schema.
_RAW_SOURCES = {
    "games": ("game_pages", "game_files", schemas.DATED_GAME),
    "stat_lines": ("stat_pages", "stat_files", schemas.STAT_LINE),
}
_TIE_BREAK_COLUMNS = ("trust", "document_id", "item_index")


def deduplicate_across_sources(
    table: str, typed: DataFrame, pages: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one record per id, with the columns of ``table`` and the name of its ``source`` table."""
    page_table, file_table, schema = _RAW_SOURCES[table]

    def explode_items(documents: DataFrame, items_field: str | None) -> DataFrame:
        item = F.posexplode(json_text.items(F.col("body"), schema, items_field))
        exploded = documents.select(
            "document_id", "fetched_at", item.alias("item_index", "item")
        )
        items = exploded.select("*", "item.*").drop("item")
        if "date" in schema.names:
            items = items.withColumn("game_date", date_from_text(F.col("date"))).drop(
                "date"
            )
        return items

    def source_columns(source: str, priority: int) -> dict[str, Column]:
        return {"source": F.lit(source), "trust": F.lit(priority)}

    pages = pages.withColumnRenamed("page_id", "document_id")
    files = files.withColumnsRenamed(
        {"run_id": "document_id", "landed_at": "fetched_at"}
    )
    parsed = scratch_table(
        explode_items(files, None)
        .withColumns(source_columns(file_table, 0))
        .unionByName(
            explode_items(pages, schemas.PAGE_ITEMS_FIELD).withColumns(
                source_columns(page_table, 1)
            )
        )
    )
    records = parsed.unionByName(
        typed.withColumns(source_columns(table, 2)), allowMissingColumns=True
    )
    latest = get_latest_by_key_range(
        records.filter("id IS NOT NULL"), "id", by=("fetched_at", *_TIE_BREAK_COLUMNS)
    )
    return latest.select(*TABLE_SCHEMAS[table].names, "source")


def consolidate_feed(spark: SparkSession, archive: str, folder: str) -> DataFrame:
    """Overwrite ``games`` and ``stat_lines`` in ``folder`` with the deduplicated records.

    Jobs that read only those two tables can use ``folder`` as their archive. Stat lines without a
    matching game are stored too. Returns each stored game, flattened, with its stat line count and
    metric totals.
    """

    def consolidate_table(table: str) -> DataFrame:
        raw_dfs = (
            read_repartitioned(spark, archive, name) for name in _RAW_SOURCES[table][:2]
        )
        with scratch_scope():
            deduplicated = deduplicate_across_sources(
                table, read_table(spark, archive, table), *raw_dfs
            )
            return replace_table(deduplicated, table_path(folder, table))

    games = flat_games(
        consolidate_table("games"), "source", "fetched_at", "season", "game_date"
    )
    by_game = flat_lines(consolidate_table("stat_lines")).groupBy("game_id")
    game_totals = by_game.agg(F.count("*").alias("lines"), *metric_sums())
    return games.join(game_totals, "game_id", "left").fillna({"lines": 0})


def feed_consolidation(spark: SparkSession, archive: str) -> DataFrame:
    """Merge records, pages and files into one stored archive, and return its games."""
    return consolidate_feed(spark, archive, new_folder_path(spark, "consolidated"))
