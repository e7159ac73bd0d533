"""Incrementally refresh a stored match report for games with new or late-arriving rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.defaults import SECOND_LOAD_START
from courtledger.operators.records import flat_games, flat_lines
from courtledger.operators.selection import (
    around_games,
    get_distinct_game_ids,
    of_games,
)
from courtledger.plans.report.tables import REPORT_SCHEMA, build_report
from courtledger.sources.archive import read_tables, split_loads
from courtledger.stored_tables import StoredTable
from courtledger.workspace import (
    checkpoint,
    new_folder_path,
    scratch_scope,
    scratch_table,
)


class StoredReport:
    """The materialized all-teams report; ``refreshed`` flags games recomputed since the build.

    ``build`` and ``refresh`` take nested games and stat lines, and are safe to retry if interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(
            spark, folder, f"{REPORT_SCHEMA}, refreshed boolean", "game_id"
        )

    def build(self, games: DataFrame, lines: DataFrame) -> None:
        """Overwrite the table with the report for an initial load."""
        with scratch_scope():
            report = build_report(flat_games(games), flat_lines(lines)).report
            self._table.replace(report.withColumn("refreshed", F.lit(False)))

    def refresh(
        self,
        games: DataFrame,
        lines: DataFrame,
        new_games: DataFrame,
        new_lines: DataFrame,
    ) -> None:
        """Recompute the games affected by a new load from the full history, including that load."""
        with scratch_scope():
            affected_ids = get_distinct_game_ids(
                flat_games(new_games), flat_lines(new_lines)
            )
            recomputed = checkpoint(_build_report_for_games(games, lines, affected_ids))
            # The recomputed rows indicate the update size; the ids cover games left with no rows.
            update_keys = recomputed.select("game_id").union(affected_ids)
            self._table.update(
                update_keys, lambda _: recomputed.withColumn("refreshed", F.lit(True))
            )

    def read(self) -> DataFrame:
        """Read the stored report."""
        return self._table.read()


def report_changes(
    games: DataFrame, lines: DataFrame, new_games: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return the report delta from adding a new load to the earlier nested ``games`` and ``lines``.

    ``change`` is the number of copies of a row inserted (positive) or deleted (negative), so
    consumers can sync the report without a full reload.
    """
    new_inputs = flat_games(new_games), flat_lines(new_lines)
    # All new rows are needed. For old rows, shuffle only the ids to find the games in both loads.
    affected_ids = get_distinct_game_ids(*new_inputs)
    old_ids = (
        flat_games(games).select("game_id").union(flat_lines(lines).select("game_id"))
    )
    overlapping_ids = get_distinct_game_ids(
        of_games(
            old_ids.filter(_in_game_id_range(affected_ids)).distinct(), affected_ids
        )
    )
    old_inputs = [
        scratch_table(df) for df in _filter_feed_by_games(games, lines, overlapping_ids)
    ]
    before = build_report(*old_inputs).report
    after = build_report(
        *(old.unionByName(new) for old, new in zip(old_inputs, new_inputs))
    ).report
    signed = after.withColumn("sign", F.lit(1)).unionByName(
        before.withColumn("sign", F.lit(-1))
    )
    return (
        signed.groupBy(*after.columns)
        .agg(F.sum("sign").alias("change"))
        .filter("change <> 0")
    )


def match_report_incremental_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Build the stored report from the archive's first load and refresh it with the second."""
    games, lines = read_tables(spark, archive, "games", "stat_lines")
    initial_games, new_games = split_loads(games, SECOND_LOAD_START)
    initial_lines, new_lines = split_loads(lines, SECOND_LOAD_START)
    stored_report = StoredReport(spark, new_folder_path(spark, "stored-report"))
    stored_report.build(initial_games, initial_lines)
    stored_report.refresh(games, lines, new_games, new_lines)
    return stored_report.read()


def match_report_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the all-teams report rows inserted or deleted by the archive's second load."""
    games, lines = read_tables(spark, archive, "games", "stat_lines")
    initial_games, new_games = split_loads(games, SECOND_LOAD_START)
    initial_lines, new_lines = split_loads(lines, SECOND_LOAD_START)
    return report_changes(initial_games, initial_lines, new_games, new_lines)


def _build_report_for_games(
    games: DataFrame, lines: DataFrame, ids: DataFrame
) -> DataFrame:
    # Lines with no matching side produce no report rows, so only games need an exact filter.
    return build_report(
        *_filter_feed_by_games(games, lines, ids, choose_lines=around_games)
    ).report


def _filter_feed_by_games(
    games: DataFrame,
    lines: DataFrame,
    ids: DataFrame,
    choose_lines: Callable[[DataFrame, DataFrame], DataFrame] = of_games,
) -> list[DataFrame]:
    in_range = _in_game_id_range(ids)
    games = flat_games(games).filter(in_range)
    lines = flat_lines(lines).filter(in_range)
    return [of_games(games, ids), choose_lines(lines, ids)]


def _in_game_id_range(ids: DataFrame) -> Column:
    # This predicate is pushed down to the scans, which skip row groups outside the id range.
    return F.col("game_id").between(
        *ids.agg(F.min("game_id"), F.max("game_id")).first()
    )
