"""Backfill the whole archive as JSON lines, so that reports can be rerun one season at a time.

The layout is ``feed_season=<year>/feed=games`` and ``feed_season=<year>/feed=stats``. All rows of a
game and all of its stat lines are partitioned by the season of its latest version. Rows without a
season go to Spark's null partition, so nothing is lost. The files are compressed with gzip, which
Spark's readers decompress automatically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.joins import broadcast_if_small, shuffled
from courtledger.operators.records import get_latest_games
from courtledger.operators.skew import repartition_groups
from courtledger.sources.archive import read_tables
from courtledger.sources.filesystem import create_overwrite_writer
from courtledger.sources.json_files import as_json_line
from courtledger.workspace import new_folder_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Gzip files are not splittable, so each is kept small enough for one task to read.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}


def season_folder(folder: str, season: int | None) -> str:
    """Return the path of a season's partition under ``folder``."""
    return f"{folder}/feed_season={_NULL_PARTITION if season is None else season}"


def backfill_seasons(
    games: DataFrame,
    lines: DataFrame,
    folder: str,
    seasons: Sequence[int | None] | None = None,
) -> None:
    """Overwrite ``folder`` with all seasons or, given ``seasons``, overwrite only those partitions."""
    season_lookup = broadcast_if_small(
        get_latest_games(games).selectExpr(
            "game_id AS feed_game_id", "season AS feed_season"
        )
    )

    def with_season(df: DataFrame, _: bool) -> DataFrame:
        return shuffled(df).join(season_lookup, "feed_game_id", "left")

    def to_feed_records(
        df: DataFrame, feed_name: str, game_id_column: str
    ) -> DataFrame:
        # The writer sorts each task's JSON by season, which spills unless partition size is bounded.
        keyed = df.withColumn("feed_game_id", F.col(game_id_column))
        repartitioned = repartition_groups(keyed, ["feed_game_id"]).apply(with_season)
        json_line = as_json_line(*df.columns).alias("json")
        return repartitioned.select(
            "feed_season", F.lit(feed_name).alias("feed"), json_line
        )

    records = to_feed_records(games, "games", "id").unionByName(
        to_feed_records(lines, "stats", "game.id")
    )
    if seasons is None:
        writer = create_overwrite_writer(records, folder).options(**_GZIP_WRITE_OPTIONS)
        writer.partitionBy("feed_season", "feed").text(folder)
    for season in seasons or ():
        season_df = records.filter(F.col("feed_season").eqNullSafe(F.lit(season))).drop(
            "feed_season"
        )
        path = season_folder(folder, season)
        create_overwrite_writer(season_df, path).options(
            **_GZIP_WRITE_OPTIONS
        ).partitionBy("feed").text(path)


def summarise_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals per season from the landed JSON."""
    landed = spark.read.schema("id bigint, pts int, feed_season int, feed string").json(
        folder
    )
    is_game = F.col("feed") == "games"
    return landed.groupBy(F.col("feed_season").alias("season")).agg(
        F.count_if(is_game).alias("game_rows"),
        F.count_distinct(F.when(is_game, F.col("id"))).alias("game_ids"),
        F.count_if(~is_game).alias("stat_rows"),
        F.coalesce(F.sum("pts"), F.lit(0)).alias("pts"),
    )


def season_feed_backfill(spark: SparkSession, archive: str) -> DataFrame:
    """Write every season as JSON and return the control totals per season."""
    folder = new_folder_path(spark, "seasons")
    backfill_seasons(*read_tables(spark, archive, "games", "stat_lines"), folder)
    return summarise_seasons(spark, folder)
