"""Streaming leaders and match report. As in the batch report, every fetched row is included.

A stat line that has been overtaken can never lead again, so both jobs store only the leading lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.defaults import FEATURED_TEAM_IDS
from courtledger.functions.metrics import METRICS, TOTAL_COLUMNS
from courtledger.operators import leaders
from courtledger.operators.records import flat_games, flat_lines
from courtledger.operators.selection import filter_by_team_ids
from courtledger.operators.sides import SIDE_COLUMNS, SIDE_KEYS, unpivot_sides
from courtledger.plans.report.tables import REPORT_SCHEMA, join_report
from courtledger.stored_tables import StoredTable
from courtledger.streaming.job import StreamJob
from courtledger.workspace import checkpoint

_LEADING_SCHEMA = ", ".join(
    [
        "game_id bigint, team_id bigint",
        "player_id bigint, player_last_name string, player_first_name string",
        *(f"{metric} int" for metric in METRICS),
        *(f"{flag} boolean" for flag in leaders.LEAD_FLAGS),
    ]
)
_STATE_SCHEMA = ", ".join(
    [
        "kind string, team_name string, team_score string",
        _LEADING_SCHEMA,
        *(f"{total} bigint" for total in TOTAL_COLUMNS.values()),
    ]
)


class LiveLeaders(StreamJob):
    """Maintains the leading players per game, team and metric."""

    tables = ("stat_lines",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._leading = StoredTable(
            spark, f"{path}/leaders", _LEADING_SCHEMA, "game_id"
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return leaders.drop_null_keys(flat_lines(lines)).drop("stat_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._leading.update(
            batch, lambda stored: _filter_leading_lines(_union_by_name(stored, batch))
        )

    def result(self) -> DataFrame:
        df = leaders.leaders_by_metric(self._leading.read())
        return df.select(
            *SIDE_KEYS, "metric", "player_id", "leader", "metric_value"
        ).distinct()


class LiveMatchReport(StreamJob):
    """Maintains the match report for selected teams from the game and stat line streams.

    Both streams are merged into one state table, so a side and its stat lines can be joined however
    far apart they arrive. Per game and team, the state has one row of ``kind`` ``side`` for each
    distinct side, one ``line`` row for each leading line, and one ``totals`` row. Each micro-batch
    recomputes the report only for the games it contains.
    """

    tables = ("games", "stat_lines")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        team_ids: Sequence[int] | None = FEATURED_TEAM_IDS,
    ):
        super().__init__(spark, path)
        self._team_ids = team_ids
        self._digest = StoredTable(spark, f"{path}/digest", _STATE_SCHEMA, "game_id")
        self._report = StoredTable(spark, f"{path}/report", REPORT_SCHEMA, "game_id")

    def prepare(self, games: DataFrame, lines: DataFrame) -> DataFrame:
        side_rows = unpivot_sides(flat_games(games)).selectExpr(
            *SIDE_COLUMNS, "'side' AS kind"
        )
        line_rows = leaders.drop_null_keys(flat_lines(lines)).selectExpr(
            "* EXCEPT (stat_id)",
            "'line' AS kind",
            *(
                f"bigint({metric}) AS {total}"
                for metric, total in TOTAL_COLUMNS.items()
            ),
        )
        return filter_by_team_ids(_union_by_name(side_rows, line_rows), self._team_ids)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint(batch)
        state = self._digest.update(
            batch, lambda old: _merge_into_state(old, batch), batch_id
        )
        side_rows = state.filter("kind = 'side'").select(*SIDE_COLUMNS)
        leaderboards = leaders.split_leaderboard_skew(
            state.filter("kind <> 'side'")
        ).map(leaders.board)
        # Side rows are never evicted from state, so every game with report rows to replace has one.
        self._report.update(side_rows, lambda _: join_report(side_rows, leaderboards))

    def result(self) -> DataFrame:
        return self._report.read()


def stream_game_leaders(spark: SparkSession, archive: str) -> DataFrame:
    """Replay all archived stat lines and return the leaderboard."""
    return LiveLeaders.over_archive(spark, archive)


def stream_match_report(spark: SparkSession, archive: str) -> DataFrame:
    """Replay all archived games and stat lines and return the featured teams' match report."""
    return LiveMatchReport.over_archive(spark, archive)


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _filter_leading_lines(lines: DataFrame) -> DataFrame:
    return leaders.get_leader_lines(lines).drop(*TOTAL_COLUMNS.values()).distinct()


def _merge_into_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    df = _union_by_name(state, batch)
    kind = F.expr("if(kind = 'side', 'side', 'totals') AS kind")
    sums = [F.sum(total).alias(total) for total in TOTAL_COLUMNS.values()]
    leader_rows = _filter_leading_lines(df.filter("kind = 'line'")).withColumn(
        "kind", F.lit("line")
    )
    return _union_by_name(df.groupBy(kind, *SIDE_COLUMNS).agg(*sums), leader_rows)
