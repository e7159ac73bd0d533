"""Streaming aggregates in which a correction retracts the previous version's contribution."""

from pyspark.sql import DataFrame, SparkSession

from courtledger.functions.metrics import METRICS, TOTAL_COLUMNS
from courtledger.operators.leaders import drop_null_keys
from courtledger.operators.records import flat_games, flat_lines, move_columns_first
from courtledger.operators.sides import SIDE_KEYS, get_team_results
from courtledger.stored_tables import StoredTable
from courtledger.streaming.job import StreamJob
from courtledger.streaming.state import RunningSums, merge_versions


class LiveTeamTotals(StreamJob):
    """Maintains team totals per game from the latest version of each stat line."""

    tables = ("stat_lines",)

    # Also count non-null values, to distinguish a zero total from a metric with no values left.
    _AMOUNTS = {
        "lines": "sign",
        **{metric: f"sign * bigint({metric})" for metric in METRICS},
        **{f"{metric}_values": f"if({metric} IS NULL, 0, sign)" for metric in METRICS},
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        key_schema = "game_id bigint, team_id bigint"
        self._totals = RunningSums(spark, f"{path}/totals", key_schema, self._AMOUNTS)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return flat_lines(lines, "fetched_at").select(
            "stat_id", *SIDE_KEYS, *METRICS, "fetched_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state = StoredTable(
            self._spark, f"{self._folder}/current", batch.schema, "stat_id"
        )
        merge_versions(
            state,
            batch,
            lambda changes: self._totals.add(drop_null_keys(changes), batch_id),
        )

    def result(self) -> DataFrame:
        totals = [
            f"if({metric}_values > 0, {metric}, NULL) AS {total}"
            for metric, total in TOTAL_COLUMNS.items()
        ]
        return self._totals.read().selectExpr(*SIDE_KEYS, "lines", *totals)


class LiveStandings(StreamJob):
    """Maintains team wins, losses and points per season from the latest version of each game."""

    tables = ("games",)

    _AMOUNTS = {
        "wins": "if(won, sign, 0)",
        "losses": "if(won, 0, sign)",
        "points_for": "sign * points_for",
        "points_against": "sign * points_against",
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        key_schema = "team_id bigint, season int"
        self._standings = RunningSums(
            spark, f"{path}/standings", key_schema, self._AMOUNTS
        )

    def prepare(self, games: DataFrame) -> DataFrame:
        return flat_games(games, "season", "fetched_at").drop(
            "home_team_name", "visitor_team_name"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def update_standings(changes: DataFrame) -> None:
            team_results = get_team_results(
                changes.filter("season IS NOT NULL"), "season", "sign"
            )
            self._standings.add(team_results, batch_id)

        state = StoredTable(
            self._spark, f"{self._folder}/current", batch.schema, "game_id"
        )
        merge_versions(state, batch, update_standings)

    def result(self) -> DataFrame:
        return move_columns_first(self._standings.read(), "season")


def stream_team_game_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Replay all archived stat lines and return the team totals per game."""
    return LiveTeamTotals.over_archive(spark, archive)


def stream_season_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Replay all archived games and return the season standings."""
    return LiveStandings.over_archive(spark, archive)
