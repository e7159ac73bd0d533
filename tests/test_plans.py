"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from courtledger.operators import skew
from courtledger.plans.ingest import extraction
from courtledger.plans.players import totals
from courtledger.plans.report import sql_views, tables
from tests.compare import physical_plan


@pytest.fixture
def plan_of(spark, settings, sample_archive):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""

    def get_plan(job) -> str:
        no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with settings(
            no_auto_broadcast | {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            return physical_plan(job(spark, sample_archive))

    return get_plan


@pytest.mark.parametrize(
    ("job", "tables_read"),
    [
        (tables.game_sides, 1),
        (tables.team_game_totals, 1),
        (tables.player_game_ranks, 1),
        (tables.game_leaders, 1),
        (tables.leader_board, 1),
        (tables.match_report, 2),
        (sql_views.sql_match_report, 2),
    ],
)
def test_stat_lines_are_scanned_and_shuffled_once(plan_of, job, tables_read):
    plan = plan_of(job)
    assert plan.count("FileScan") == tables_read
    # The report shuffles game sides twice: once to deduplicate and once to join with the totals.
    assert plan.count("Exchange hashpartitioning") == 2 * tables_read - 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        tables.corrected_match_report,
        totals.player_leader_counts,
        sql_views.sql_match_report,
    ],
)
def test_skew_detection_runs_once_per_job(plan_of, monkeypatch, job):
    calls, original_checkpoint = [], skew.checkpoint
    monkeypatch.setattr(
        skew, "checkpoint", lambda df: calls.append(df) or original_checkpoint(df)
    )
    assert "ExistingRDD" not in plan_of(job) and len(calls) == 1


def test_team_filter_is_pushed_down_to_scan(plan_of):
    assert "In(team.id, [1,14,17,24])" in plan_of(tables.match_report)


def test_totals_scan_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(tables.team_game_totals))
    assert "player" not in read_schema and "fetched_at" not in read_schema


def test_home_or_visitor_lookup_avoids_nested_loop_join(plan_of):
    plan = plan_of(extraction.season_games_of_teams)
    assert "EqualTo(season,2023)" in plan
    assert "NestedLoop" not in plan and "hashpartitioning" not in plan


def test_window_group_limits_apply_before_shuffle(plan_of):
    partial_limit_pattern = (
        r"Exchange hashpartitioning\((\w+)#.*\n.*WindowGroupLimit .*, (\d+), Partial"
    )
    limits = re.findall(partial_limit_pattern, plan_of(totals.season_top_players))
    assert sorted(limits) == [("game_id", "1"), ("season", "10")]
