"""Extract one season of games and their stat lines for teams selected by name."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from courtledger.defaults import FEATURED_SEASON, FEATURED_TEAM_NAMES
from courtledger.operators.records import (
    flat_games,
    flat_lines,
    explode_page_item_json,
    explode_page_items,
)
from courtledger.operators.selection import (
    get_distinct_game_ids,
    filter_games_by_teams,
    of_games,
    get_team_ids_by_name,
)
from courtledger.sources import schemas
from courtledger.sources.archive import (
    read_pages,
    read_repartitioned,
    read_table,
    read_tables,
)
from courtledger.sources.filesystem import Folder
from courtledger.sources.json_files import read_json, write_json_lines, write_json_texts
from courtledger.workspace import new_folder_path

_TEAM_ID_SCHEMA = StructType().add("team_id", LongType())
_STATUS_FILE = "_extraction.json"


@dataclass(frozen=True)
class LandedFeed:
    """An extraction's output folder: games, stat lines and resolved team ids, as JSON lines."""

    folder: str

    @property
    def teams_folder(self) -> str:
        return f"{self.folder}/teams"

    @property
    def games_folder(self) -> str:
        return f"{self.folder}/games"

    @property
    def stats_folder(self) -> str:
        return f"{self.folder}/stats"

    def is_complete(self, spark: SparkSession) -> bool:
        """Return whether the last extraction into the folder completed."""
        status = Folder(spark, self.folder).read_note(_STATUS_FILE)
        return status is not None and status["complete"]

    def team_ids(self, spark: SparkSession) -> DataFrame:
        """Read the ``team_id`` of each selected team."""
        return read_json(spark, self.teams_folder, _TEAM_ID_SCHEMA)

    def games(self, spark: SparkSession) -> DataFrame:
        """Read the landed games with their nested schema."""
        return read_json(spark, self.games_folder, schemas.GAME)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the landed stat lines with their nested schema."""
        return read_json(spark, self.stats_folder, schemas.STAT_LINE)


def extract_feed(
    team_pages: DataFrame,
    game_pages: DataFrame,
    stat_pages: DataFrame,
    feed: LandedFeed,
    team_names: Sequence[str] = FEATURED_TEAM_NAMES,
    season: int = FEATURED_SEASON,
) -> None:
    """Overwrite ``feed`` with the named teams' games in ``season`` and all stat lines of those games.

    Items keep all of their source fields and are not deduplicated. An unparseable page yields no
    items and does not affect the others.
    """
    spark = team_pages.sparkSession
    folder = Folder(spark, feed.folder)
    request = {"teams": list(team_names), "season": season}
    folder.write_note(_STATUS_FILE, request | {"complete": False})

    teams = explode_page_items(team_pages, schemas.TEAM)
    write_json_lines(get_team_ids_by_name(teams, team_names), feed.teams_folder)

    games = flat_games(
        explode_page_item_json(game_pages, schemas.DATED_GAME), "season", "json"
    )
    selected_games = filter_games_by_teams(games, feed.team_ids(spark), season)
    write_json_texts(selected_games.select("json"), feed.games_folder)

    items = explode_page_item_json(stat_pages, schemas.GAME_OF_LINE)
    lines = items.selectExpr("game.id AS game_id", "json")
    selected_lines = of_games(
        lines, get_distinct_game_ids(flat_games(feed.games(spark)))
    )
    write_json_texts(selected_lines.select("json"), feed.stats_folder)
    folder.write_note(_STATUS_FILE, request | {"complete": True})


def select_season_games(
    teams: DataFrame,
    games: DataFrame,
    team_names: Sequence[str] = FEATURED_TEAM_NAMES,
    season: int = FEATURED_SEASON,
) -> DataFrame:
    """Select every fetched version of the named teams' games in ``season`` from typed tables, flattened."""
    team_ids = get_team_ids_by_name(teams, team_names)
    return filter_games_by_teams(flat_games(games, "season"), team_ids, season).drop(
        "season"
    )


def extract_season_feed(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the featured teams' season from raw pages, and list the items that were written."""
    feed = LandedFeed(new_folder_path(spark, "feed"))
    extract_feed(*read_pages(spark, archive), feed)
    games = feed.games(spark).selectExpr(
        "'game' AS kind", "id AS item_id", "id AS game_id"
    )
    lines = feed.lines(spark).selectExpr(
        "'stat' AS kind", "id AS item_id", "game.id AS game_id"
    )
    return games.unionByName(lines)


def featured_team_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Return the id of every team in the team pages that has a featured name."""
    teams = explode_page_items(
        read_repartitioned(spark, archive, "team_pages"), schemas.TEAM
    )
    return get_team_ids_by_name(teams, FEATURED_TEAM_NAMES)


def season_games_of_teams(spark: SparkSession, archive: str) -> DataFrame:
    """Return the featured teams' home and away games in the featured season."""
    return select_season_games(*read_tables(spark, archive, "teams", "games"))


def stat_lines_of_selected_games(spark: SparkSession, archive: str) -> DataFrame:
    """Return all stat lines of the featured teams' season, including their opponents' lines."""
    lines = flat_lines(read_table(spark, archive, "stat_lines"))
    return of_games(lines, get_distinct_game_ids(season_games_of_teams(spark, archive)))
