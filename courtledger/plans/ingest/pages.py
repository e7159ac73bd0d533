"""Load items from response pages, and report the pagination progress of each listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions import json_text
from courtledger.functions.text import date_from_text
from courtledger.operators.graphs import find_reachable_nodes
from courtledger.operators.records import (
    flat_games,
    flat_lines,
    get_latest_records,
    explode_page_items,
    move_columns_first,
)
from courtledger.sources import schemas
from courtledger.sources.archive import PAGE_TABLES, read_repartitioned, read_unioned
from courtledger.sources.json_files import read_json, write_json_lines
from courtledger.sources.parquet_tables import replace_table
from courtledger.workspace import checkpoint, new_folder_path

FIRST_CURSOR = 0

_PROVENANCE_COLUMNS = ("page_id", "item_index")
_LISTING_KEYS = ["source", "listing_id"]


def load_game_pages(pages: DataFrame, table_folder: str) -> DataFrame:
    """Overwrite a table with the pages' games, flattened and tagged with page id and item index."""
    items = explode_page_items(pages, schemas.DATED_GAME, "page_id")
    game_date = date_from_text(F.col("date")).alias("game_date")
    games = flat_games(items, *_PROVENANCE_COLUMNS, "season", game_date)
    return replace_table(move_columns_first(games, *_PROVENANCE_COLUMNS), table_folder)


def land_stat_pages(pages: DataFrame, json_folder: str) -> DataFrame:
    """Overwrite a folder with the pages' stat lines as nested JSON lines, and read them back flattened."""
    items = explode_page_items(pages, schemas.STAT_LINE, "page_id")
    write_json_lines(items, json_folder)
    landed = read_json(pages.sparkSession, json_folder, items.schema)
    return move_columns_first(
        flat_lines(landed, *_PROVENANCE_COLUMNS), *_PROVENANCE_COLUMNS
    )


def listing_progress(pages: DataFrame) -> DataFrame:
    """Follow the pagination cursors of each ``source`` and listing from its first page.

    A listing is ``complete`` if the traversal reaches a page without a next cursor, ``stopped`` at
    ``resume_cursor`` if that cursor has no parseable page, and a ``loop`` otherwise.
    """
    body = F.col("body")
    parsed = checkpoint(
        pages.select(
            *_LISTING_KEYS,
            "page_id",
            "fetched_at",
            F.col("page_cursor").alias("node"),
            json_text.parse(body, schemas.PAGE_META)["meta"]["next_cursor"].alias(
                "target"
            ),
            json_text.item_count(body, schemas.PAGE_ITEMS_FIELD).alias("items"),
        )
    )
    valid_pages = parsed.filter("items IS NOT NULL")
    latest_pages = get_latest_records(
        valid_pages, *_LISTING_KEYS, "node", by=("fetched_at", "page_id")
    )
    start_nodes = parsed.select(
        *_LISTING_KEYS, F.lit(FIRST_CURSOR).cast("bigint").alias("node")
    )
    visited_nodes = start_nodes.unionByName(
        find_reachable_nodes(latest_pages, _LISTING_KEYS, FIRST_CURSOR)
    ).distinct()

    resume_cursor = F.max(F.when(F.col("page_id").isNull(), F.col("node")))
    reached_last_page = F.bool_or(
        F.col("page_id").isNotNull() & F.col("target").isNull()
    )
    status = F.when(reached_last_page, "complete").when(
        resume_cursor.isNotNull(), "stopped"
    )
    page_chains = visited_nodes.join(latest_pages, [*_LISTING_KEYS, "node"], "left")
    return page_chains.groupBy(*_LISTING_KEYS).agg(
        status.otherwise("loop").alias("status"),
        F.count("page_id").alias("pages"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
        resume_cursor.alias("resume_cursor"),
    )


def game_pages_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the games from all response pages into a flat table."""
    return load_game_pages(
        read_repartitioned(spark, archive, "game_pages"),
        new_folder_path(spark, "games"),
    )


def stat_pages_load(spark: SparkSession, archive: str) -> DataFrame:
    """Write the stat lines from all response pages as JSON lines."""
    return land_stat_pages(
        read_repartitioned(spark, archive, "stat_pages"),
        new_folder_path(spark, "stats"),
    )


def page_chain_resume_points(spark: SparkSession, archive: str) -> DataFrame:
    """Report whether each listing was fully fetched, or which cursor to resume from."""
    return listing_progress(read_unioned(spark, archive, PAGE_TABLES))
