"""Scalability tests for partition sizes, data collected to the driver and disk usage."""

import gzip
import json
import re

import pytest
from pyspark.sql import DataFrameWriter

from courtledger.operators import linear_systems
from courtledger.operators.joins import BROADCAST_BYTES_KEY
from courtledger.operators.skew import ROWS_PER_TASK_KEY
from courtledger.plans.ingest import backfill, consolidation, upserts
from courtledger.plans.models import identities
from courtledger.plans.players import history, totals
from courtledger.plans.quality import consistency
from courtledger.plans.report import refresh
from courtledger.plans.teams import strength
from courtledger.streaming import state
from courtledger.streaming.live_totals import LiveTeamTotals
from tests.compare import to_multiset, physical_plan, rows
from tests.feed import game, line, table, write_archive


@pytest.fixture
def league(tmp_path, settings):
    """Yield an archive of 30 games x 2 same-player stat lines x 2 versions (12 tasks of 10 rows)."""
    lines = [
        line(i * 300, i // 2, player=i // 2 % 10, hour=hour, pts=hour)
        for i in range(60)
        for hour in (1, 2)
    ]
    with settings(
        {ROWS_PER_TASK_KEY: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield write_archive(
            tmp_path / "in", games=list(map(game, range(30))), stat_lines=lines
        )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet during the test."""
    dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: dfs.append(self._df) or original_parquet(self, path),
    )
    return dfs


def _shuffle_partition_counts(key: str, df) -> set[int]:
    matches = re.findall(
        rf"hashpartitioning\({key}#\w+, (\d+)\), REPART", physical_plan(df)
    )
    return set(map(int, matches))


def test_rating_iterations_share_broadcast_budget(spark, settings, monkeypatch):
    plans = []
    original_measured = linear_systems.measured

    def capture_plan(compute, state, **metrics):
        plans.append(physical_plan(state))
        return original_measured(compute, state, **metrics)

    monkeypatch.setattr(linear_systems, "measured", capture_plan)
    games_df = table(
        spark, "games", [game(i, i, i + 1, (90 + i**2, 80)) for i in range(5)]
    )
    # The six teams are estimated at 336 bytes per iteration.
    with settings({BROADCAST_BYTES_KEY: "700"}):
        assert strength.strength_ratings(games_df).count() == 6
    assert len(plans) > 4 and sum("BroadcastExchange" in plan for plan in plans) == 2


def test_duplicate_detection_scales_partitions_with_row_count(spark, league):
    result_df = consistency.duplicate_player_lines(spark, league)
    assert (
        _shuffle_partition_counts("_run", result_df)
        == _shuffle_partition_counts("game_id", result_df)
        == {12}
    )
    assert rows(result_df, "game_id", "lines", "extra_pts") == to_multiset(
        *((i, 2, 2) for i in range(30))
    )


@pytest.mark.parametrize(
    ("job", "count"),
    [(history.player_recent_form, 30), (history.player_team_spells, 10)],
)
def test_player_history_scales_partitions_with_row_count(spark, league, job, count):
    result_df = job(spark, league)
    assert (
        _shuffle_partition_counts("game_id", result_df)
        == _shuffle_partition_counts("player_id", result_df)
        == {12}
    )
    assert rows(result_df).total() == count


def test_backfill_compresses_json_output(spark, tmp_path):
    lines_df = table(spark, "stat_lines", [line(i) for i in range(2000)])
    backfill.backfill_seasons(table(spark, "games", [game(1)]), lines_df, str(tmp_path))
    compressed = b"".join(
        part.read_bytes() for part in tmp_path.glob("*/feed=stats/part-*")
    )
    decompressed = gzip.decompress(compressed)
    assert sorted(
        json.loads(record)["id"] for record in decompressed.splitlines()
    ) == list(range(2000))
    assert len(compressed) < len(decompressed) / 4


def test_season_totals_scale_partitions_with_row_count(spark, league):
    result_df = totals.player_season_totals(spark, league)
    assert (
        _shuffle_partition_counts("game_id", result_df)
        == _shuffle_partition_counts("player_id", result_df)
        == {12}
    )
    assert rows(result_df, "player_id", "games", "pts") == to_multiset(
        *((i, 3, 12) for i in range(10))
    )


def test_top_players_scale_partitions_with_row_count(spark, league):
    result_df = totals.season_top_players(spark, league)
    assert (
        _shuffle_partition_counts("game_id", result_df)
        == _shuffle_partition_counts("player_id", result_df)
        == {12}
    )
    assert rows(result_df.filter("metric = 'pts'"), "total", "place") == to_multiset(
        *[(12, 1)] * 10
    )


def test_identity_resolution_shuffles_names_once_and_partitions_careers_by_player(
    spark, league, written
):
    result_df = identities.player_identity_resolution(spark, league)
    assert rows(result_df, "player_id") == to_multiset(*((i,) for i in range(10)))
    names_df, careers_df = written[:2]
    assert (
        "last_name" in names_df.columns
        and physical_plan(names_df).count("Exchange") == 1
    )
    assert _shuffle_partition_counts("player_id", careers_df) == {
        max(6, spark.sparkContext.defaultParallelism)
    }


def test_consolidation_sorts_id_ranges_in_bounded_partitions(spark, league, written):
    result_df = consolidation.feed_consolidation(spark, league)
    assert _shuffle_partition_counts("_run", written[-1]) == {12}
    assert rows(result_df, "lines", "pts") == to_multiset(*[(2, 4)] * 30)


def test_report_changes_avoid_redundant_semi_joins(spark, settings):
    old_dfs = table(spark, "games", [game(1), game(2)]), table(
        spark, "stat_lines", [line(1, pts=4)]
    )
    new_dfs = table(spark, "games", []), table(
        spark, "stat_lines", [line(2, pts=5), line(3, 2, pts=6)]
    )
    with settings(
        {BROADCAST_BYTES_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df = refresh.report_changes(*old_dfs, *new_dfs)
        assert "LeftSemi" not in physical_plan(result_df)
        # The two players in game 1 tie on three metrics, giving eight leader combinations.
        assert rows(result_df, "game_id", "pts_tot", "change") == to_multiset(
            (1, 4, -1), (1, 9, 8), (2, 6, 1)
        )


def test_corrections_scale_partitions_with_row_count(spark, league):
    result_df = consistency.stat_line_corrections(spark, league)
    assert _shuffle_partition_counts("stat_id", result_df) == {12}
    assert rows(result_df, "metric", "old_value", "new_value") == to_multiset(
        *[("pts", 1, 2)] * 60
    )


def test_upsert_shuffles_once_with_few_key_ranges_per_partition(
    spark, small_ranges, tmp_path, written
):
    for hour in (1, 2):
        batch = [line(i, hour=hour, pts=hour) for i in range(0, 640, hour)]
        target_table = upserts.upsert_stat_lines(
            table(spark, "stat_lines", batch), str(tmp_path)
        )
        plan = physical_plan(written[-1])
        assert plan.count("Exchange") == 1 and "Join" not in plan
    parallelism = spark.sparkContext.defaultParallelism
    assert _shuffle_partition_counts("range", written[0]) == {
        max(10, min(40, parallelism))
    }
    assert rows(target_table.read(), "pts") == to_multiset(*[(1,), (2,)] * 320)


@pytest.mark.parametrize(("repeated", "versions"), [(1, 50), (200, 4)])
def test_upsert_deduplicates_versions_before_shuffle(
    spark, small_ranges, tmp_path, written, repeated, versions
):
    old_versions = [
        line(i, hour=-age) for i in range(repeated) for age in range(1, versions)
    ]
    batch_df = table(
        spark, "stat_lines", [*old_versions, *(line(i, pts=7) for i in range(200))]
    )
    target_table = upserts.upsert_stat_lines(batch_df, str(tmp_path))
    partial_dedup_pattern = (
        r"Exchange hashpartitioning\(stat_id#.*\n.*WindowGroupLimit .*, 1, Partial"
    )
    assert re.search(partial_dedup_pattern, physical_plan(written[-1]))
    assert rows(target_table.read(), "stat_id", "pts") == to_multiset(
        *((i, 7) for i in range(200))
    )


def test_live_totals_shuffle_stat_lines_once(
    spark, small_ranges, tmp_path, monkeypatch, written
):
    plans, original_checkpoint = [], state.checkpoint
    monkeypatch.setattr(
        state,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or original_checkpoint(df),
    )
    job = LiveTeamTotals(spark, str(tmp_path))
    for hour in (1, 2):
        batch = [line(i, i // 160, hour=hour, pts=hour) for i in range(0, 320, hour)]
        job.apply(job.prepare(table(spark, "stat_lines", batch)), hour)
        merge_plan = [plan for plan in plans if "Window" in plan][-1]
        assert (
            merge_plan.count("Exchange") == merge_plan.count("Sort [") == 1
            and "Join" not in merge_plan
        )
        assert "Exchange" not in physical_plan(written[-1])
    assert {
        len(list(copy_dir.glob("*.parquet")))
        for copy_dir in tmp_path.glob("current/*/copy=*")
    } == {1}
    assert rows(job.result(), "game_id", "lines", "pts_tot") == to_multiset(
        (0, 160, 240), (1, 160, 240)
    )


# Each ID or ID block is estimated at 40 bytes, and the incremental load affects 20 games.
@pytest.mark.parametrize(
    ("limit", "shuffles"), [("800", 1), ("400", 1), ("120", 1), ("0", 2)]
)
def test_large_refresh_shuffles_stat_lines_once_unless_broadcast_is_disabled(
    spark, settings, tmp_path, monkeypatch, limit, shuffles
):
    plans = []
    original_checkpoint = refresh.checkpoint
    monkeypatch.setattr(
        refresh,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or original_checkpoint(df),
    )
    game_ids = range(-20, 20)
    games_df = table(spark, "games", [game(None), *map(game, game_ids), game(2)])
    old_lines = [line(i, i, player=1, pts=1) for i in game_ids]
    new_lines = [
        *old_lines[::2],
        line(98, game_id=None),
        line(99, game_id=2, team=None),
    ]
    old_df, all_df, new_df = (
        table(spark, "stat_lines", batch)
        for batch in (old_lines, old_lines + new_lines, new_lines)
    )
    report = refresh.StoredReport(spark, str(tmp_path))
    report.build(games_df, old_df)
    with settings(
        {BROADCAST_BYTES_KEY: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        report.refresh(games_df, all_df, games_df.limit(0), new_df)
    _, lines_plan = plans[0].rsplit("Window", 1)
    assert 1 + lines_plan.count("SortMergeJoin") == shuffles
    expected = [(i, 1, False) if i % 2 else (i, 2, True) for i in game_ids]
    assert rows(report.read(), "game_id", "pts_tot", "refreshed") == to_multiset(
        *expected
    )
