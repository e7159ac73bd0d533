"""Validate fetched rows against named rules and split them into clean and quarantine tables.

Each job overwrites its folder with ``outcome=clean`` and ``outcome=quarantine`` partitions in one
pass. Every input row is written unchanged to exactly one of them, along with its ``broken_rules``.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.metrics import METRICS
from courtledger.functions.text import score_from_text
from courtledger.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prepare_for_skew_join,
)
from courtledger.operators.records import VENUES, flat_games, side_team_id
from courtledger.operators.sides import SIDE_KEYS, unpivot_sides
from courtledger.sources.archive import read_repartitioned, read_tables
from courtledger.sources.parquet_tables import replace_table
from courtledger.workspace import new_folder_path


def _on_either_side(condition: str) -> str:
    return " OR ".join(f"({condition.format(side=venue)})" for venue in VENUES)


# Map each rule name to a SQL predicate that is true when a row violates the rule.
GAME_RULES = {
    "bad_team_id": _on_either_side("{side}_id IS NULL"),
    "unknown_team": _on_either_side("{side}_id IS NOT NULL AND {side}_listed IS NULL"),
    "same_team": "home_id = visitor_id",
    "bad_score": _on_either_side("{side}_points IS NULL OR {side}_points < 0"),
    "no_team_name": _on_either_side("trim(nvl({side}_team.full_name, '')) = ''"),
    "no_season": "season IS NULL",
    "no_date": "game_date IS NULL",
}
LINE_RULES = {
    "no_game_id": "game_id IS NULL",
    "no_team_id": "team_id IS NULL",
    "no_player_id": "player.id IS NULL",
    "negative_metric": " OR ".join(f"{metric} < 0" for metric in METRICS),
}
LINK_RULES = {
    "unknown_game": "game_id IS NOT NULL AND game_listed IS NULL",
    "unknown_team": "team_id IS NOT NULL AND team_listed IS NULL",
    "team_not_in_game": "game_listed AND team_id IS NOT NULL AND side_listed IS NULL",
}


class ValidationResult(NamedTuple):
    """The clean and quarantined rows, read back from their output partitions."""

    clean: DataFrame
    quarantine: DataFrame

    def breaches(self, id_alias: str) -> DataFrame:
        """Count violating rows per id and rule."""
        violations = self.quarantine.selectExpr(
            f"id AS {id_alias}", "explode(broken_rules) AS rule"
        )
        return violations.groupBy(id_alias, "rule").agg(F.count("*").alias("bad_rows"))


def validate_games(games: DataFrame, teams: DataFrame, folder: str) -> ValidationResult:
    """Validate every fetched game against ``GAME_RULES``."""
    enriched = games
    for venue in VENUES:
        parsed_columns = {
            f"{venue}_id": side_team_id(venue),
            f"{venue}_points": score_from_text(F.col(f"{venue}_team_score")),
        }
        known_teams = teams.selectExpr(f"id AS {venue}_id", f"true AS {venue}_listed")
        enriched = enriched.withColumns(parsed_columns).join(
            known_teams, f"{venue}_id", "left"
        )
    return _write_clean_and_quarantine(
        enriched.select(*games.columns, _evaluate_rules(GAME_RULES)), folder
    )


def validate_stat_lines(
    lines: DataFrame, games: DataFrame, teams: DataFrame, folder: str
) -> ValidationResult:
    """Validate every fetched stat line against ``LINE_RULES`` and ``LINK_RULES``.

    Referential integrity is checked once per distinct (game, team) pair, and only the violations
    are joined back to the lines.
    """
    keyed = lines.selectExpr("*", "game.id AS game_id", "team.id AS team_id")
    invalid_refs = _check_referential_integrity(
        keyed.select(*SIDE_KEYS).distinct(), flat_games(games), teams
    )
    enriched = join_null_safe(
        keyed, broadcast_if_small(invalid_refs), SIDE_KEYS, "left"
    )
    violations = F.concat(
        _evaluate_rules(LINE_RULES), F.coalesce("broken_rules", F.array())
    )
    return _write_clean_and_quarantine(
        enriched.select(*lines.columns, violations.alias("broken_rules")), folder
    )


def games_validation(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine games with invalid teams, scores or dates, and count the violations."""
    tables = read_tables(spark, archive, "games", "teams")
    return validate_games(*tables, new_folder_path(spark, "checked-games")).breaches(
        "game_id"
    )


def stat_lines_validation(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine lines with null keys, invalid references or negative metrics, and count them."""
    lines = read_repartitioned(spark, archive, "stat_lines")
    games, teams = read_tables(spark, archive, "games", "teams")
    validated = validate_stat_lines(
        lines, games, teams, new_folder_path(spark, "checked-lines")
    )
    return validated.breaches("stat_id")


def _evaluate_rules(rules: Mapping[str, str]) -> Column:
    rule_exprs = [
        f"if({condition}, array('{name}'), array())"
        for name, condition in rules.items()
    ]
    return F.expr(f"concat({', '.join(rule_exprs)}) AS broken_rules")


def _check_referential_integrity(
    pairs: DataFrame, games: DataFrame, teams: DataFrame
) -> DataFrame:
    known_sides = (
        unpivot_sides(games).selectExpr(*SIDE_KEYS, "true AS side_listed").distinct()
    )
    known_games = games.selectExpr("game_id", "true AS game_listed").distinct()
    enriched = (
        pairs.join(known_sides, SIDE_KEYS, "left")
        .join(prepare_for_skew_join(known_games), "game_id", "left")
        .join(
            teams.selectExpr("id AS team_id", "true AS team_listed"), "team_id", "left"
        )
    )
    return enriched.select(*SIDE_KEYS, _evaluate_rules(LINK_RULES)).filter(
        "size(broken_rules) > 0"
    )


def _write_clean_and_quarantine(validated: DataFrame, folder: str) -> ValidationResult:
    outcome = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantine")
    written = replace_table(validated.withColumn("outcome", outcome), folder, "outcome")
    return ValidationResult(
        clean=written.filter("outcome = 'clean'").drop("outcome", "broken_rules"),
        quarantine=written.filter("outcome = 'quarantine'").drop("outcome"),
    )
