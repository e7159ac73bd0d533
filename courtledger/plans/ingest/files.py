"""Load the JSON array files from earlier extractions, and recover records from corrupt ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from courtledger.functions import json_text
from courtledger.functions.json_salvage import intact_objects
from courtledger.operators.records import flat_games, flat_lines, move_columns_first
from courtledger.sources import schemas
from courtledger.sources.archive import read_repartitioned, read_table
from courtledger.sources.json_files import (
    Layout,
    as_json_line,
    read_json,
    write_json_texts,
)
from courtledger.workspace import new_folder_path, scratch_folder

_PROVENANCE_SCHEMA = (
    StructType().add("run_id", LongType()).add("item_index", IntegerType())
)

# Maps each file table to its item schema and flattening function.
_ITEM_FORMATS = {
    "game_files": (schemas.GAME, flat_games),
    "stat_files": (schemas.STAT_LINE, flat_lines),
}


def restore_files(spark: SparkSession, archive: str, table: str) -> str:
    """Write an archive table's file bodies to a scratch folder, and return its path.

    Many bodies share a file, and readers strip a byte-order mark only at the start of a file. Each
    body therefore gets a leading space, so that it parses the same regardless of its position.
    """
    folder = scratch_folder(spark, table)
    write_json_texts(
        read_table(spark, archive, table).selectExpr("' ' || body AS body"), folder
    )
    return folder


def salvage_files(files: DataFrame, table: str, json_folder: str) -> DataFrame:
    """Overwrite a folder with the intact items of a table's corrupt files, and read them back flattened.

    Each item is written with all of its fields plus ``run_id`` and ``item_index``, so the report
    can read the folder like any other games or stats in JSON lines.
    """
    body = F.col("body")
    corrupt_files = files.filter(body.startswith("[") & ~json_text.is_valid(body))
    items = corrupt_files.select(
        "run_id", F.posexplode(intact_objects(body)).alias("item_index", "json")
    )
    json_with_provenance = json_text.merge_objects(
        F.col("json"), as_json_line(*_PROVENANCE_SCHEMA.names)
    )
    write_json_texts(items.select(json_with_provenance.alias("json")), json_folder)

    schema, flatten = _ITEM_FORMATS[table]
    recovered = read_json(
        files.sparkSession, json_folder, StructType([*schema, *_PROVENANCE_SCHEMA])
    )
    return move_columns_first(
        flatten(recovered, *_PROVENANCE_SCHEMA.names), *_PROVENANCE_SCHEMA.names
    )


def game_files_flatten(spark: SparkSession, archive: str) -> DataFrame:
    """Return the flattened games from all parseable landed files."""
    return _read_flat_items(spark, archive, "game_files")


def stat_files_flatten(spark: SparkSession, archive: str) -> DataFrame:
    """Return the flattened stat lines from all parseable landed files."""
    return _read_flat_items(spark, archive, "stat_files")


def salvage_game_files(spark: SparkSession, archive: str) -> DataFrame:
    """Recover games from landed files corrupted by a stray comma or truncation."""
    files = read_repartitioned(spark, archive, "game_files")
    return salvage_files(files, "game_files", new_folder_path(spark, "salvaged-games"))


def salvage_stat_files(spark: SparkSession, archive: str) -> DataFrame:
    """Recover stat lines from landed files corrupted by a stray comma or truncation."""
    files = read_repartitioned(spark, archive, "stat_files")
    return salvage_files(files, "stat_files", new_folder_path(spark, "salvaged-stats"))


def _read_flat_items(spark: SparkSession, archive: str, table: str) -> DataFrame:
    schema, flatten = _ITEM_FORMATS[table]
    return flatten(
        read_json(spark, restore_files(spark, archive, table), schema, Layout.ARRAYS)
    )
