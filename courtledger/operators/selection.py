"""Filter the feed to selected teams, their games, and the stat lines of those games."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.joins import (
    broadcast_if_small,
    estimate_size_bytes,
    join_null_safe,
    can_broadcast,
)
from courtledger.operators.records import VENUES

# Candidate block widths: a block groups the game ids that differ only in this many low-order bits.
_BLOCK_BITS = (2, 4, 8, 16, 32)


def filter_by_team_ids(rows: DataFrame, team_ids: Sequence[int] | None) -> DataFrame:
    """Keep rows whose ``team_id`` is in ``team_ids``, or is non-null if ``team_ids`` is None."""
    team_id = F.col("team_id")
    return rows.filter(
        team_id.isNotNull() if team_ids is None else team_id.isin(list(team_ids))
    )


def filter_by_team_table(rows: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``team_ids`` on ``team_id``, preserving duplicates in ``rows``."""
    return rows.join(team_ids, "team_id", "left_semi").select(*rows.columns)


def get_team_ids_by_name(teams: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each ``team_id`` with an exact match in ``names``; a name can have several ids."""
    matched = teams.filter(
        F.col("full_name").isin(list(names)) & F.col("id").isNotNull()
    )
    return matched.select(F.col("id").alias("team_id")).distinct()


def filter_games_by_teams(
    games: DataFrame, team_ids: DataFrame, season: int
) -> DataFrame:
    """Keep flattened games in ``season`` involving any of ``team_ids``, which must be distinct.

    Each side has its own equi-join, because an OR condition would force a nested loop join.
    """
    team_ids = broadcast_if_small(team_ids)
    flagged = games.filter(F.col("season") == season)
    for venue in VENUES:
        team_flags = team_ids.selectExpr(
            f"team_id AS {venue}_team_id", f"true AS {venue}_chosen"
        )
        flagged = flagged.join(team_flags, f"{venue}_team_id", "left")
    return flagged.filter("home_chosen OR visitor_chosen").select(*games.columns)


def get_distinct_game_ids(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null ``game_id`` values, materialized and hinted for ``of_games``."""
    ids = reduce(DataFrame.union, (df.select("game_id") for df in dfs))
    return broadcast_if_small(ids.dropna().distinct())


def of_games(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to the ``ids`` from ``get_distinct_game_ids``, preserving duplicates."""
    # The ids are never null, but a null-safe join stops later stages from reusing this join's
    # partitioning, which lets adaptive execution split the partitions of a skewed game.
    return join_null_safe(rows, ids, ["game_id"], "left_semi")


def around_games(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Like ``of_games``, but may also return all rows of some games with nearby ids.

    If ``ids`` is too large to broadcast, it is bucketed into progressively wider blocks until those
    fit, so that ``rows`` can be filtered without a shuffle.
    """
    if not _fits_broadcast(ids):
        for bits in _BLOCK_BITS:
            block = F.shiftright("game_id", bits)
            blocks = ids.select(block.alias("_block")).distinct()
            if _fits_broadcast(blocks):
                return rows.join(
                    F.broadcast(blocks), block == F.col("_block"), "left_semi"
                )
    return of_games(rows, ids)


def _fits_broadcast(rows: DataFrame) -> bool:
    return can_broadcast(
        rows.sparkSession, rows.agg(estimate_size_bytes(rows)).first()[0]
    )
