"""Test which records the audits quarantine. Audit results are covered by the cross-checks."""

import pytest

from courtledger.plans.quality import documents, validation
from courtledger.sources.archive import (
    FILE_TABLES,
    PAGE_TABLES,
    read_unioned,
    read_tables,
)
from tests.compare import to_multiset, rows
from tests.feed import game, make_landed_file, make_page, table, write_archive


@pytest.mark.parametrize(
    ("validate", "names"),
    [
        (validation.validate_games, ["games", "teams"]),
        (validation.validate_stat_lines, ["stat_lines", "games", "teams"]),
    ],
)
def test_every_row_is_either_clean_or_quarantined(
    spark, awkward_archive, tmp_path, validate, names
):
    input_dfs = read_tables(spark, awkward_archive, *names)
    validated = validate(*input_dfs, str(tmp_path))
    clean = rows(validated.clean)
    quarantined = rows(validated.quarantine.drop("broken_rules"))
    assert clean and quarantined and not clean & quarantined
    assert clean + quarantined == rows(input_dfs[0])


def test_quarantined_game_lists_all_violated_rules(spark, tmp_path):
    teams_df = table(spark, "teams", [{"id": 1}, {"id": 14}])
    games_df = table(
        spark, "games", [game(1), game(2, 7, 7, scores=(-1, "TBD"), season=None)]
    )
    validated = validation.validate_games(games_df, teams_df, str(tmp_path))
    assert rows(validated.clean, "id") == to_multiset((1,))
    assert rows(validated.quarantine, "id", "broken_rules") == to_multiset(
        (2, ("unknown_team", "same_team", "bad_score", "no_season"))
    )


def test_malformed_documents_are_quarantined_unchanged(spark, tmp_path):
    # These bodies are intentionally malformed.
    malformed = [
        ("missing", " \n"),
        ("invalid_json", '{"data": [{},]}'),
        ("wrong_shape", "[{}]"),
    ]
    pages = [make_page(i, body=body) for i, (_, body) in enumerate(malformed)]
    archive = write_archive(
        tmp_path / "archive",
        game_pages=[*pages, make_page(8), make_page(9, [{}])],
        stat_files=[make_landed_file(1, None), make_landed_file(2, "[{}]")],
    )
    raw_dfs = (
        read_unioned(spark, archive, names) for names in (PAGE_TABLES, FILE_TABLES)
    )
    documents.audit_documents(*raw_dfs, str(tmp_path / "quarantine"))
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == to_multiset(
        *(("game_pages", i, *document) for i, document in enumerate(malformed)),
        ("stat_files", 1, "missing", None),
    )
