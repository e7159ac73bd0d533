"""Flatten the feed's nested records and deduplicate them to their latest versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtledger.functions import json_text
from courtledger.functions.metrics import METRICS
from courtledger.functions.text import integer_from_text
from courtledger.operators.joins import prepare_for_skew_join
from courtledger.operators.skew import SplitRows, repartition_groups
from courtledger.sources.schemas import PAGE_ITEMS_FIELD

VENUES = ("home", "visitor")

_IDS_PER_RANGE = 256


def explode_page_items(pages: DataFrame, schema: StructType, *keep: str) -> DataFrame:
    """Explode parseable pages to one row per item, with ``keep``, ``item_index`` and its fields."""
    items = json_text.items(F.col("body"), schema, PAGE_ITEMS_FIELD)
    exploded = pages.select(*keep, F.posexplode(items).alias("item_index", "item"))
    return exploded.select(*keep, "item_index", "item.*")


def explode_page_item_json(pages: DataFrame, schema: StructType) -> DataFrame:
    """Explode parseable pages to one row per item, with its full ``json`` and ``schema`` fields."""
    json_items = json_text.extract_item_json(F.col("body"), PAGE_ITEMS_FIELD)
    # The generator ensures the JSON is parsed once, however many downstream filters use its fields.
    fields = F.inline(F.array(json_text.parse("json", schema)))
    return pages.select(F.explode(json_items).alias("json")).select("json", fields)


def side_team_id(venue: str) -> Column:
    """Parse a nested game's home or visitor team id as an integer; null if missing or invalid."""
    return integer_from_text(F.col(f"{venue}_team.id"))


def flat_games(games: DataFrame, *keep: Column | str) -> DataFrame:
    """Flatten games to ``game_id``, ``keep``, and each side's team id, name and raw score."""
    side_columns = [
        column
        for venue in VENUES
        for column in (
            side_team_id(venue).alias(f"{venue}_team_id"),
            F.col(f"{venue}_team.full_name").alias(f"{venue}_team_name"),
            f"{venue}_team_score",
        )
    ]
    return games.select(F.col("id").alias("game_id"), *keep, *side_columns)


def flat_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Flatten stat lines to their four ids, the player's names, the metrics and ``keep``."""
    return lines.selectExpr(
        "id AS stat_id",
        "game.id AS game_id",
        "team.id AS team_id",
        "player.id AS player_id",
        "player.last_name AS player_last_name",
        "player.first_name AS player_first_name",
        *METRICS,
        *keep,
    )


def move_columns_first(rows: DataFrame, *columns: str) -> DataFrame:
    """Return ``rows`` with ``columns`` moved to the front."""
    return rows.select(
        *columns, *(name for name in rows.columns if name not in columns)
    )


def get_latest_records(
    rows: DataFrame, *keys: str, by: tuple[str, ...] = ("fetched_at",)
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts highest on the ``by`` columns.

    Spark also applies this limit before the shuffle, so each task emits one version per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, by))
    ranked = rows.withColumn("_age", F.row_number().over(window))
    return ranked.filter("_age = 1").drop("_age")


def get_latest_by_key_range(
    rows: DataFrame, key: str, by: tuple[str, ...] = ("fetched_at",)
) -> DataFrame:
    """Like ``get_latest_records``, but co-locate integer key ranges in bounded-size partitions."""
    bucketed = rows.withColumn("_run", F.expr(f"{key} div {_IDS_PER_RANGE}"))
    latest = repartition_groups(bucketed, ["_run"]).apply(
        lambda df, _: get_latest_records(df, key, "_run", by=by)
    )
    return latest.drop("_run")


def get_latest_games(games: DataFrame) -> DataFrame:
    """Return the latest version of each fetched game, flattened, with its season and date."""
    return get_latest_records(
        flat_games(games, "season", "game_date", "fetched_at"), "game_id"
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest version of each stat line, flattened, for jobs that reshuffle every line."""
    return get_latest_records(flat_lines(lines, "fetched_at"), "stat_id").drop(
        "fetched_at"
    )


def get_latest_lines_clustered(lines: DataFrame) -> DataFrame:
    """Return the same rows as ``get_latest_lines``, clustered for downstream aggregation.

    A game's stat lines have adjacent ids. Shuffling by id range keeps them co-located, so partial
    aggregation by game, team or player reduces the data before the next shuffle.
    """
    return get_latest_by_key_range(flat_lines(lines, "fetched_at"), "stat_id").drop(
        "fetched_at"
    )


def repartition_lines(rows: DataFrame, key: str, lines: DataFrame) -> SplitRows:
    """Drop null keys and apply ``repartition_groups`` to ``rows`` derived from nested ``lines``."""
    has_key = F.col(key).isNotNull()
    return repartition_groups(
        rows.filter(has_key), [key], sized_by=flat_lines(lines).filter(has_key)
    )


def join_game_attributes(
    rows: DataFrame, games: DataFrame, *attributes: str
) -> DataFrame:
    """Join each game's latest ``attributes``, dropping rows with no match or a null attribute."""
    game_lookup = get_latest_games(games).select("game_id", *attributes).dropna()
    return rows.join(prepare_for_skew_join(game_lookup), "game_id")


def join_game_attributes_bounded(
    rows: DataFrame, games: DataFrame, lines: DataFrame, *attributes: str
) -> SplitRows:
    """Run ``join_game_attributes`` in bounded-size partitions on ``rows`` derived from ``lines``."""
    by_game = repartition_lines(rows, "game_id", lines)
    return by_game.map(lambda df, _: join_game_attributes(df, games, *attributes))
