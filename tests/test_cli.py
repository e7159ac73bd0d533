"""End-to-end tests for each CLI subcommand, from argument parsing to output files."""

import json
import shlex
from pathlib import Path

import pytest

from courtledger import cli
from tests.compare import to_multiset, rows
from tests.feed import (
    game,
    item,
    make_landed_file,
    line,
    make_page,
    write_archive,
    write_parquet_file,
)

TEAMS = [{"id": 1, "full_name": "Owls"}, {"id": 14, "full_name": "Elks"}]
GAMES = [game(1), game(2, season=2022)]
LINES = [line(1, pts=5), line(2, team=14, pts=6), line(3, game_id=2, pts=7)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a directory under ``tmp_path``."""
    write_archive(
        tmp_path / "archive",
        teams=TEAMS,
        games=GAMES,
        stat_lines=LINES,
        team_pages=[make_page(1, TEAMS)],
        game_pages=[make_page(1, map(item, GAMES))],
        stat_pages=[make_page(1, map(item, LINES))],
        # This file is intentionally truncated.
        stat_files=[make_landed_file(1, json.dumps(list(map(item, LINES)))[:-9])],
    )

    def run_command(command: str) -> None:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])

    return run_command


def _extract_points(report_dir: Path, separator: str = ";") -> list[str]:
    records = [
        row
        for part in report_dir.glob("*.csv")
        for row in part.read_text().splitlines()[1:]
    ]
    return sorted(record.split(separator)[3] for record in records)


def test_extract_then_report(run, tmp_path):
    run("extract --archive @archive --teams Owls --out @feed")
    run("feed-report --feed @feed --out @own")
    assert _extract_points(tmp_path / "own") == ["5"]
    run(
        "report --games @feed/games --stats @feed/stats --sql --quiet --all-teams --out @all"
    )
    assert _extract_points(tmp_path / "all") == ["5", "6"]


def test_extract_from_saved_responses(run, tmp_path):
    for name, records in {
        "team_pages": TEAMS,
        "game_pages": GAMES,
        "stat_pages": LINES,
    }.items():
        (tmp_path / "saved" / name).mkdir(parents=True)
        for index, record in enumerate(records):
            response = json.dumps({"data": [item(record)]}, indent=2)
            (tmp_path / "saved" / name / f"{index}.json").write_text(response)
    run("extract --archive @saved --saved-responses --teams Elks --out @feed")
    run("feed-report --feed @feed --out @out")
    assert _extract_points(tmp_path / "out") == ["6"]


def test_sql(run, tmp_path):
    run(
        "sql 'SELECT * FROM team_report WHERE pts_tot > 5' --archive @archive --out @out"
    )
    assert _extract_points(tmp_path / "out") == ["6", "7"]


def test_season_report(run, tmp_path):
    run("season-report --archive @archive --teams Owls Elks --season 2022 --out @out")
    assert _extract_points(tmp_path / "out" / "report") == ["7"]


def test_archive_report(run, tmp_path):
    run(
        "archive-report --archive @archive --team-ids 1 --separator , --single-file --out @out"
    )
    assert (tmp_path / "out" / "final.csv").exists()
    assert _extract_points(tmp_path / "out", ",") == ["5", "7"]


def test_store_and_refresh_report(spark, run, tmp_path):
    write_archive(tmp_path / "load", stat_lines=LINES[2:])
    run("store-report --archive @archive --out @stored")
    run(
        "store-report --archive @archive --new-load @load --out @stored --snapshot @rows"
    )
    snapshot_df = spark.read.parquet(str(tmp_path / "rows"))
    assert rows(snapshot_df, "pts_tot", "refreshed") == to_multiset(
        (5, False), (6, False), (7, True)
    )


@pytest.mark.parametrize(
    ("job", "points"), [("team-totals", [5, 6, 7]), ("report --team-ids 1", [5, 7])]
)
def test_stream(spark, run, tmp_path, job, points):
    write_parquet_file(tmp_path / "inbox" / "games" / "first.parquet", "games", GAMES)
    write_parquet_file(
        tmp_path / "inbox" / "stat_lines" / "first.parquet", "stat_lines", LINES
    )
    run(f"stream {job} --inbox @inbox --out @live --snapshot @rows")
    assert rows(spark.read.parquet(str(tmp_path / "rows")), "pts_tot") == to_multiset(
        *zip(points)
    )


@pytest.mark.parametrize(
    ("command", "written", "file_format", "row_count"),
    [
        ("backfill --seasons 2023", "out/feed_season=2023", "json", 3),
        ("upsert games --snapshot @rows", "rows", "parquet", 2),
        ("load-pages game_pages", "out", "parquet", 2),
        ("load-pages stat_pages", "out", "json", 3),
        ("salvage stat_files", "out", "json", 2),
        ("audit", "out/quarantine", "parquet", 1),
        ("validate games", "out/outcome=clean", "parquet", 2),
        ("validate stat_lines", "out/outcome=clean", "parquet", 3),
        ("table season_standings", "out", "parquet", 4),
    ],
)
def test_archive_jobs_write_expected_row_counts(
    spark, run, tmp_path, command, written, file_format, row_count
):
    run(f"{command} --archive @archive --out @out")
    assert spark.read.load(str(tmp_path / written), file_format).count() == row_count
