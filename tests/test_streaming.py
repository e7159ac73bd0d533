"""Test that streaming jobs recover from failures without losing or duplicating input."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from courtledger.sources.filesystem import Folder
from courtledger.streaming import crosscheck_sql
from courtledger.streaming.inbox import read_inbox, replay
from courtledger.streaming.live_health import HourlyFeedHealth
from courtledger.streaming.live_pages import StatPageIngest
from courtledger.streaming.live_report import LiveLeaders, LiveMatchReport
from courtledger.streaming.live_totals import LiveStandings, LiveTeamTotals
from courtledger.workspace import shared_folder
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, to_multiset, rows
from tests.feed import (
    game,
    item,
    line,
    date_on_day,
    make_page,
    table,
    write_archive,
    write_parquet_file,
)

SQL_BY_JOB = {
    StatPageIngest: crosscheck_sql.NEWEST_PAGE_LINES,
    LiveTeamTotals: crosscheck_sql.LIVE_TEAM_TOTALS,
    LiveStandings: crosscheck_sql.LIVE_STANDINGS,
    LiveLeaders: crosscheck_sql.LIVE_LEADERS,
    LiveMatchReport: crosscheck_sql.LIVE_REPORT,
    HourlyFeedHealth: crosscheck_sql.HOURLY_HEALTH,
}


def _apply_batch(spark, job, batch_id, *table_records):
    batch_df = job.prepare(
        *(
            table(spark, name, records)
            for name, records in zip(job.tables, table_records)
        )
    )
    job.apply(batch_df, batch_id)


def _apply_batch_with_commit_failure(table_name, monkeypatch, *args):
    original_write_note = Folder.write_note

    def fail_on_target_table(folder, name, content):
        if folder.path.endswith(f"/{table_name}"):
            raise InterruptedError
        original_write_note(folder, name, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_note", fail_on_target_table)
        _apply_batch(*args)


@pytest.mark.parametrize("job_type", SQL_BY_JOB)
def test_interrupted_job_resumes_from_checkpoint(
    spark, small_ranges, tmp_path, job_type
):
    class FailBeforeCheckpointJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

    records = generate_edge_case_tables(seed=3)
    archive = write_archive(tmp_path / "archive", **records)

    def stream_chunks(*chunk_ids):
        for name in job_type.tables:
            for chunk_id in chunk_ids:
                write_parquet_file(
                    tmp_path / name / f"{chunk_id}.parquet",
                    name,
                    records[name][chunk_id::3],
                )
        return [
            read_inbox(spark, str(tmp_path / name), name, 1) for name in job_type.tables
        ]

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        FailBeforeCheckpointJob(spark, str(tmp_path / "job")).catch_up(
            *stream_chunks(0, 1)
        )
    actual = job_type(spark, str(tmp_path / "job")).catch_up(*stream_chunks(2))
    assert_matches_sql(actual, SQL_BY_JOB[job_type], archive)


def test_correction_reassigns_line_and_stale_version_is_ignored(spark, tmp_path):
    job = LiveTeamTotals(spark, str(tmp_path))
    _apply_batch(spark, job, 0, [line(1, pts=5, hour=1)])
    _apply_batch(spark, job, 1, [line(1, game_id=2, team=14, pts=None, hour=2)])
    _apply_batch(spark, job, 2, [line(1, pts=99, hour=-5000)])
    assert rows(job.result()) == to_multiset((2, 14, 1, None, 0, 0, 0))


def test_totals_handle_null_ids_null_timestamps_duplicates_and_empty_batches(
    spark, tmp_path
):
    null_timestamp = {"fetched_at": None}
    first_batch = [
        line(None, 1, hour=5, pts=1),
        line(2, 2, pts=1) | null_timestamp,
        *[line(3, 3, pts=1)] * 2,
        line(4, 4, pts=1),
        line(5, 5, pts=1),
    ]
    second_batch = [
        *[line(None, 1, pts=10)] * 2,
        line(2, 2, pts=10),
        line(3, 3, pts=10),
        line(4, 4, pts=10) | null_timestamp,
        line(5, None, hour=1, pts=10),
    ]
    job = LiveTeamTotals(spark, str(tmp_path))
    for batch_id, batch in enumerate([first_batch, [], second_batch]):
        _apply_batch(spark, job, batch_id, batch)
    # A line with a null ID never updates another line. A version is replaced only when both
    # timestamps are non-null and the new one is strictly later.
    assert rows(job.result(), "game_id", "lines", "pts_tot") == to_multiset(
        (1, 2, 11), (2, 1, 1), (3, 1, 1), (4, 1, 1)
    )


def test_newer_score_reverses_or_retracts_result(spark, tmp_path):
    job = LiveStandings(spark, str(tmp_path))
    _apply_batch(spark, job, 0, [game(1), game(2, home=17, visitor=24)])
    _apply_batch(
        spark,
        job,
        1,
        [game(1, scores=(70, 80), hour=1), game(2, 17, 24, (0, 0), hour=1)],
    )
    assert rows(job.result()) == to_multiset(
        (2023, 1, 0, 1, 70, 80), (2023, 14, 1, 0, 80, 70)
    )


def test_buffered_lines_join_late_game_after_failure_between_table_commits(
    spark, tmp_path, monkeypatch
):
    job = LiveMatchReport(spark, str(tmp_path))
    _apply_batch(spark, job, 0, [], [line(1, pts=5)])
    _apply_batch_with_commit_failure(
        "report", monkeypatch, spark, job, 1, [game(1)], [line(1, pts=5)]
    )
    assert not rows(job.result())
    _apply_batch(spark, job, 1, [game(1)], [line(1, pts=5)])
    assert rows(job.result(), "team_id", "pts_tot", "best_at_pts") == to_multiset(
        (1, 10, "Ada Berg")
    )


@pytest.mark.parametrize(
    ("job_type", "tables", "expected"),
    [
        (LiveTeamTotals, ["totals", "current"], [(1, 1, 2, 10, 0, 0, 0)]),
        (
            HourlyFeedHealth,
            ["hours", "seen"],
            [(date_on_day(0), 12, 3, 1, 0, 0), (date_on_day(0), 13, 1, 0, 0, 0)],
        ),
    ],
)
def test_batch_applies_exactly_once_despite_aggregate_and_state_commit_failures(
    spark, tmp_path, monkeypatch, job_type, tables, expected
):
    job = job_type(spark, str(tmp_path))
    batch = [line(1, pts=5), line(1, pts=7, hour=1), line(2, pts=3)]
    _apply_batch(spark, job, 0, batch[:1])
    for name in tables:
        _apply_batch_with_commit_failure(name, monkeypatch, spark, job, 1, batch)
    for _ in range(2):
        _apply_batch(spark, job, 1, batch)
    assert rows(job.result()) == to_multiset(*expected)


@pytest.mark.parametrize("job_type", [LiveTeamTotals, HourlyFeedHealth])
def test_files_and_temp_dirs_do_not_accumulate_across_batches(
    spark, tmp_path, job_type
):
    shared_dir = Path(shared_folder(spark))
    counts = []

    class FileCountingJob(job_type):
        def apply(self, batch, batch_id):
            temp_dirs = [*shared_dir.glob("courtledger-*"), *shared_dir.glob("*/rdd-*")]
            counts.append(
                (len(list(tmp_path.glob("job/**/*.parquet"))), len(temp_dirs))
            )
            super().apply(batch, batch_id)

    for hour in range(7):
        write_parquet_file(
            tmp_path / f"inbox/{hour}.parquet",
            "stat_lines",
            [line(hour % 2, hour=hour)],
        )
    stream_df = read_inbox(spark, f"{tmp_path}/inbox", "stat_lines", 1)
    FileCountingJob(spark, f"{tmp_path}/job").catch_up(stream_df)
    assert len(counts) == 7 and len(set(counts[2:])) == 1


def test_leaders_update_on_higher_or_tied_values_but_ignore_downward_corrections(
    spark, tmp_path
):
    job = LiveLeaders(spark, str(tmp_path))
    _apply_batch(
        spark,
        job,
        0,
        [line(1, pts=9, reb=4, ast=3, blk=None), line(9, game_id=None, pts=50)],
    )
    new_player_line = line(2, name=("Zoe", "Berg"), pts=10, reb=4, blk=None)
    _apply_batch(spark, job, 1, [new_player_line, line(1, ast=1, blk=None, hour=1)])
    assert rows(
        job.result(), "metric", "player_id", "leader", "metric_value"
    ) == to_multiset(
        ("pts", 2, "Zoe Berg", 10),
        ("reb", 1, "Ada Berg", 4),
        ("reb", 2, "Zoe Berg", 4),
        ("ast", 1, "Ada Berg", 3),
        ("blk", 1, "Ada Berg", None),
        ("blk", 2, "Zoe Berg", None),
    )


def test_feed_health_groups_by_utc_hour_and_detects_duplicates_across_batches(
    spark, tmp_path
):
    job = HourlyFeedHealth(spark, str(tmp_path))
    null_stats_line = line(2, hour=11.99, pts=None, reb=None, ast=None, blk=None)
    _apply_batch(
        spark,
        job,
        0,
        [line(1, hour=11), null_stats_line, line(3, hour=12) | {"player": None}],
    )
    _apply_batch(spark, job, 1, [null_stats_line, line(1, hour=11.5, team=None)])
    assert rows(job.result()) == to_multiset(
        (date_on_day(0), 23, 4, 1, 1, 2), (date_on_day(1), 0, 1, 0, 1, 0)
    )


def test_malformed_page_is_quarantined_once(spark, tmp_path):
    job = StatPageIngest(spark, str(tmp_path))
    # The second page simulates an error response from the feed.
    pages = [
        make_page(1, [item(line(1))]),
        make_page(2, body="Slow down."),
        make_page(3),
    ]
    for _ in range(2):
        _apply_batch(spark, job, 0, pages)
    quarantined = rows(job.quarantine(), "page_id", "status", "body")
    assert quarantined == to_multiset((2, "invalid_json", "Slow down."))


def test_replay_emits_all_rows_across_multiple_batches(spark, sample_archive, tmp_path):
    writer = replay(spark, sample_archive, "stat_lines").writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes)
        == spark.read.parquet(f"{sample_archive}/stat_lines.parquet").count()
    )
