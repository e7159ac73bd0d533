"""Tests for ingest job outputs and rerun behaviour."""

import json
import random
from pathlib import Path

import pytest

from courtledger.plans.ingest import (
    backfill,
    consolidation,
    crosscheck_sql,
    files,
    pages,
    upserts,
)
from courtledger.plans.ingest.extraction import LandedFeed, extract_feed
from courtledger.plans.quality.documents import raw_document_audit
from courtledger.sources import schemas
from courtledger.sources.archive import read_tables
from courtledger.sources.json_files import read_json
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, to_multiset, rows
from tests.feed import (
    timestamp_at_hour,
    game,
    item,
    make_landed_file,
    line,
    date_on_day,
    make_page,
    table,
    write_archive,
)


def _read_json_records(directory: Path | str) -> list[dict]:
    json_lines = [
        text
        for part in Path(directory).rglob("part-*")
        for text in part.read_text().split("\n")
    ]
    return sorted(
        (json.loads(text) for text in json_lines if text),
        key=lambda record: record["id"],
    )


def test_extraction_preserves_all_fields_and_overwrites_on_rerun(spark, tmp_path):
    teams = [{"id": 1, "full_name": "Owls"}, {"id": 2, "full_name": "Owls"}]
    teams += [{"id": 3, "full_name": "owls"}]
    games = [
        item(game(1, home=1, visitor=2), postseason=True),
        item(game(2, home=3, visitor=4)),
    ]
    games += [item(game(3, home=1, season=2022))]
    lines = [
        item(line(1, team=9, name=("][", 'a"\n')), min="31:07", plus={"minus": [-2.5]})
    ]
    lines += [item(line(2, game_id=2)), item(line(3, game_id=3))]
    # Page 2 is intentionally empty and page 3 is intentionally truncated.
    stat_pages = [
        make_page(1, lines),
        make_page(2),
        make_page(3, body='{"data": [{"id"'),
        make_page(4, lines[:1]),
    ]
    input_dfs = [
        table(spark, "team_pages", [make_page(1, teams)]),
        table(spark, "game_pages", [make_page(1, games)]),
        table(spark, "stat_pages", stat_pages),
    ]
    feed = LandedFeed(str(tmp_path))

    extract_feed(*input_dfs, feed, ["Owls"], 2023)
    assert (
        _read_json_records(feed.games_folder),
        _read_json_records(feed.stats_folder),
    ) == (games[:1], lines[:1] * 2)
    extract_feed(*input_dfs, feed, ["Owls"], 2022)
    assert (
        _read_json_records(feed.games_folder),
        _read_json_records(feed.stats_folder),
    ) == (games[2:], lines[2:])


def test_ingest_preserves_numeric_literals_and_types(spark, tmp_path):
    numbers = (
        '[0.12345678901234567890123,1e400,-0,1.50,-2E-7,12345678901234567890123,"1.50"]'
    )
    text = f'{{"id":1,"season":2023,"home_team":{{"id":1}},"home_team_score":1e2,"x":{numbers}}}'
    team_pages_df = table(
        spark, "team_pages", [make_page(1, [{"id": 1, "full_name": "Owls"}])]
    )
    game_pages_df = table(
        spark, "game_pages", [make_page(1, body=f'{{"data": [{text}], "took": 0.10}}')]
    )
    feed = LandedFeed(f"{tmp_path}/feed")
    extract_feed(
        team_pages_df,
        game_pages_df,
        table(spark, "stat_pages", []),
        feed,
        ["Owls"],
        2023,
    )
    assert (
        "".join(part.read_text() for part in tmp_path.glob("feed/games/part-*"))
        == f"{text}\n"
    )
    for loaded_df in (
        feed.games(spark),
        pages.load_game_pages(game_pages_df, f"{tmp_path}/table"),
    ):
        assert rows(loaded_df, "home_team_score") == to_multiset(("1e2",))


def test_negative_zero_keeps_sign_in_string_column(spark, tmp_path):
    text = '{"id": 1, "season": -0, "home_team_score": -0, "visitor_team_score": 0}'
    game_pages_df = table(
        spark, "game_pages", [make_page(1, body=f'{{"data": [{text}]}}')]
    )
    loaded_df = pages.load_game_pages(game_pages_df, f"{tmp_path}/table")
    assert rows(
        loaded_df, "season", "home_team_score", "visitor_team_score"
    ) == to_multiset((0, "-0", "0"))


@pytest.mark.parametrize("order", [1, -1])
def test_body_with_byte_order_mark_is_invalid_regardless_of_row_order(result_of, order):
    # The first body is intentionally prefixed with a byte order mark.
    bodies = [
        "\N{BYTE ORDER MARK}" + json.dumps([item(line(1))]),
        json.dumps([item(line(2))]),
    ]
    landed_files = [make_landed_file(*pair) for pair in enumerate(bodies)][::order]
    assert [
        row[0] for row in result_of(files.stat_files_flatten, stat_files=landed_files)
    ] == [2]
    statuses = result_of(raw_document_audit, stat_files=landed_files)
    assert sum("invalid_json" in row for row in statuses) == 1


def test_consolidation_deduplicates_by_id_and_overwrites_on_rerun(spark, tmp_path):
    def make_games(*id_score_pairs):
        return [
            item(game(game_id, scores=(score, 0))) for game_id, score in id_score_pairs
        ]

    malformed_game = item(game(6), date="2023-02-30", home_team={"id": " 7"})
    malformed_game |= {"home_team_score": 5, "season": "x"}
    archive = write_archive(
        tmp_path / "archive",
        games=[game(1, hour=1), game(2, hour=1)],
        game_pages=[
            make_page(
                9, make_games((1, 11), (3, 12), (4, 13), (4, 14), (None, 15)), hour=1
            ),
            make_page(8, make_games((3, 16), (4, 17)), hour=1),
        ],
        game_files=[
            make_landed_file(1, json.dumps([*make_games((3, 18)), malformed_game])),
            make_landed_file(2, json.dumps(make_games((2, 19)))),
            make_landed_file(3, json.dumps(make_games((1, 20)))[:-1]),
        ],
        stat_lines=[line(1, pts=5), line(2, pts=6), line(3, game_id=99)],
        stat_pages=[make_page(1, [item(line(2, game_id=2, pts=None))], hour=1)],
        stat_files=[
            make_landed_file(
                0, json.dumps([item(line(1, pts=50)), item(line(4, team=9, pts=1))])
            )
        ],
    )
    for _ in range(2):
        result_df = consolidation.consolidate_feed(spark, archive, f"{tmp_path}/out")
    columns = (
        "game_id",
        "source",
        "season",
        "game_date",
        "home_team_id",
        "home_team_score",
    )
    assert rows(result_df, *columns, "lines", "pts") == to_multiset(
        (1, "games", 2023, date_on_day(0), 1, "90", 2, 6),
        (2, "game_files", 2023, date_on_day(0), 1, "19", 1, None),
        (3, "game_pages", 2023, date_on_day(0), 1, "12", 0, None),
        (4, "game_pages", 2023, date_on_day(0), 1, "14", 0, None),
        (6, "game_files", None, None, 7, "5", 0, None),
    )
    noon, one_pm = (timestamp_at_hour(hour).replace(tzinfo=None) for hour in (0, 1))
    stored_df = spark.read.parquet(f"{tmp_path}/out/stat_lines.parquet")
    assert rows(stored_df, "id", "source", "fetched_at") == to_multiset(
        (1, "stat_lines", noon),
        (2, "stat_pages", one_pm),
        (3, "stat_lines", noon),
        (4, "stat_files", noon),
    )


@pytest.mark.parametrize(
    ("load", "name", "record"),
    [
        (pages.load_game_pages, "game_pages", game),
        (pages.land_stat_pages, "stat_pages", line),
    ],
)
def test_page_load_overwrites_on_rerun(spark, tmp_path, load, name, record):
    load(table(spark, name, [make_page(1, [item(record(1))])]), str(tmp_path))
    loaded_df = load(
        table(spark, name, [make_page(2, [item(record(2))] * 2)]), str(tmp_path)
    )
    assert rows(loaded_df, "page_id", "item_index") == to_multiset((2, 0), (2, 1))


def test_salvage_recovers_stat_lines_before_corruption(spark, tmp_path):
    first = json.dumps(
        item(line(1, name=("},{", '][\\"é'), pts=3), run_id="the feed's own")
    )
    second = json.dumps(item(line(2), pts="7"), indent=1)
    # Every file except the first is intentionally malformed.
    bodies = [
        f"[{first}]",
        f"[,{first},, \n{second},]",
        f"[{first},{second[:-1]}",
        f"[{{}} 5,{first}]",
        f" [{first},",
        f"[{first}][{second}]",
        '[{"id": 1, "pts": NaN},',
        None,
    ]
    archive = write_archive(
        tmp_path, stat_files=[make_landed_file(*pair) for pair in enumerate(bodies)]
    )
    result_df = files.salvage_stat_files(spark, archive)
    first_values = (1, "},{", '][\\"é', 3)
    columns = (
        "run_id",
        "item_index",
        "stat_id",
        "player_first_name",
        "player_last_name",
        "pts",
    )
    assert rows(result_df, *columns) == to_multiset(
        *((run_id, 0, *first_values) for run_id in (1, 2, 5)),
        (1, 1, 2, "Ada", "Berg", None),
        (3, 0, None, None, None, None),
    )


def test_salvage_recovers_complete_games_from_truncated_files(spark, tmp_path):
    edge_case_team = {"id": " 14", "full_name": 'a}]"'}
    json_records = [
        json.dumps(item(record))
        for record in (game(1, home_team=edge_case_team), game(2**40))
    ]
    body = f"[{','.join(json_records)}]"
    # Create one file per possible truncation offset.
    truncated_files = [
        make_landed_file(length, body[:length]) for length in range(len(body))
    ]
    result_df = files.salvage_game_files(
        spark, write_archive(tmp_path, game_files=truncated_files)
    )
    expected = [
        (length, item_index, *ids)
        for item_index, ids in enumerate([(1, 14), (2**40, 1)])
        for length in range(len(body))
        if json_records[item_index] in body[:length]
    ]
    assert rows(
        result_df, "run_id", "item_index", "game_id", "home_team_id"
    ) == to_multiset(*expected)


def test_backfill_is_lossless_and_idempotent(spark, awkward_archive, tmp_path):
    games_df, lines_df = read_tables(spark, awkward_archive, "games", "stat_lines")
    for _ in range(2):
        backfill.backfill_seasons(games_df, lines_df, str(tmp_path))
    assert rows(
        read_json(spark, f"{tmp_path}/*/feed=games", schemas.FETCHED_GAME)
    ) == rows(games_df)
    landed_lines_df = read_json(
        spark, f"{tmp_path}/*/feed=stats", schemas.FETCHED_STAT_LINE
    )
    assert rows(landed_lines_df) == rows(lines_df)


def test_backfill_overwrites_only_selected_season_partitions(spark, tmp_path):
    def run_backfill(games, lines, seasons=None):
        input_dfs = table(spark, "games", games), table(spark, "stat_lines", lines)
        backfill.backfill_seasons(*input_dfs, str(tmp_path), seasons)

    run_backfill(
        [game(1, season=2022), game(2)],
        [line(1, pts=4), line(2, 2, pts=5), line(3, 9, pts=6)],
    )
    run_backfill([game(3), game(4)], [line(4, None, pts=7)], seasons=[2023, None])
    assert rows(backfill.summarise_seasons(spark, str(tmp_path))) == to_multiset(
        (2022, 1, 1, 1, 4), (2023, 2, 2, 0, 0), (None, 0, 0, 1, 7)
    )


@pytest.mark.parametrize(
    ("upsert", "name", "statement"),
    [
        (upserts.upsert_games, "games", crosscheck_sql.CURRENT_GAMES),
        (upserts.upsert_stat_lines, "stat_lines", crosscheck_sql.CURRENT_STAT_LINES),
    ],
    ids=["games", "stat_lines"],
)
def test_upserts_are_order_independent_and_idempotent(
    spark, small_ranges, tmp_path, upsert, name, statement
):
    records = generate_edge_case_tables(seed=2)[name]
    archive = write_archive(tmp_path / "archive", **{name: records})
    random.Random(0).shuffle(records)
    for batch in (records[100:], [], records[:5], records[100:], records[5:100]):
        target_table = upsert(table(spark, name, batch), str(tmp_path / "current"))
    assert_matches_sql(target_table.read(), statement, archive)
