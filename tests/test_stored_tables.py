"""Test that stored tables rewrite only the key ranges a batch affects and commit atomically."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtledger.operators.joins import BROADCAST_BYTES_KEY
from courtledger.plans.ingest.upserts import upsert_stat_lines
from courtledger.plans.report.refresh import StoredReport
from courtledger.sources.filesystem import Folder
from courtledger.stored_tables import ROWS_PER_RANGE, StoredTable
from tests.compare import to_multiset, rows
from tests.feed import create_df, game, line, table

SCHEMA = "id bigint, value int"
INITIAL_ROWS = [(1, 1), (2, 2), (11, 3), (-25, 4)]


@pytest.fixture
def stored(spark, tmp_path) -> StoredTable:
    """Return a table with two key ranges: ``id < 2`` and ``id >= 2``."""
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, "id", rows_per_range=3)
    stored_table.replace(create_df(spark, SCHEMA, INITIAL_ROWS))
    return stored_table


def _append(spark, stored_table, new_rows, batch_id=None):
    batch_df = create_df(spark, SCHEMA, new_rows)
    return stored_table.update(
        batch_df, lambda existing_df: existing_df.union(batch_df), batch_id
    )


def _list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def _count_rows_written(folder: Path, write_fn) -> int:
    files_before = _list_parquet_files(folder)
    write_fn()
    return sum(
        pq.read_metadata(path).num_rows
        for path in _list_parquet_files(folder) - files_before
    )


def _replicate_record(spark, table_name, record, count):
    """Return ``count`` copies of a game or stat line with widely spaced IDs."""
    ids = F.explode(F.sequence(F.lit(0), F.lit((count - 1) << 40), F.lit(1 << 40)))
    return (
        table(spark, table_name, [record])
        .withColumn("id", ids)
        .withColumn("game", F.struct("id"))
    )


def test_update_rewrites_only_affected_range(spark, stored, tmp_path):
    files_before = _list_parquet_files(tmp_path)
    assert rows(_append(spark, stored, [(11, 5)])) == to_multiset((11, 3), (11, 5))
    assert {
        path.parts[-3] for path in _list_parquet_files(tmp_path) ^ files_before
    } == {"range=2"}
    assert rows(StoredTable.open(spark, str(tmp_path)).read()) == to_multiset(
        *INITIAL_ROWS, (11, 5)
    )


def test_growing_table_splits_into_single_file_ranges(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, "id", rows_per_range=20)
    ids = [-(2**63), 2**63 - 1, *range(198)]
    for start in range(4):
        _append(spark, stored_table, [(key, 0) for key in ids[start::4]])
    rows_per_file = rows(stored_table.read().select(F.input_file_name()))
    assert rows_per_file.total() == 200 and max(rows_per_file.values()) <= 20
    assert len({Path(name).parts[-3] for (name,) in rows_per_file}) == len(
        rows_per_file
    )


@pytest.mark.parametrize("size", [3 * ROWS_PER_RANGE, 9 * ROWS_PER_RANGE])
def test_single_row_update_has_bounded_write_amplification(spark, tmp_path, size):
    games_df = _replicate_record(spark, "games", game(0), size)
    lines_df = _replicate_record(spark, "stat_lines", line(0), size)
    key = (size // 2) << 40
    correction_df = table(spark, "stat_lines", [line(key, key, hour=1, pts=7)])
    lines_table = upsert_stat_lines(lines_df, f"{tmp_path}/lines")
    report = StoredReport(spark, f"{tmp_path}/report")
    report.build(games_df, lines_df)

    for write_fn in (
        lambda: upsert_stat_lines(correction_df, f"{tmp_path}/lines"),
        lambda: report.refresh(
            games_df, lines_df.union(correction_df), games_df.limit(0), correction_df
        ),
    ):
        assert 0 < _count_rows_written(tmp_path, write_fn) <= ROWS_PER_RANGE
    assert rows(lines_table.read().groupBy("pts").count()) == to_multiset(
        (0, size - 1), (7, 1)
    )
    # The two versions of the line tie on the other three metrics, producing 2**3 report rows.
    assert rows(report.read().groupBy("pts_tot").count()) == to_multiset(
        (0, size - 1), (7, 2**3)
    )


def test_rows_deleted_from_emptied_range_do_not_reappear(spark, stored):
    stored.update(spark.range(2, 12), lambda existing_df: existing_df.limit(0))
    assert rows(stored.read()) == to_multiset((1, 1), (-25, 4))
    _append(spark, stored, [(3, 9)])
    assert rows(stored.read()) == to_multiset((1, 1), (-25, 4), (3, 9))


def test_replace_drops_ranges_with_no_new_rows(spark, stored):
    stored.replace(create_df(spark, SCHEMA, [(5, 0)]))
    assert rows(stored.read()) == to_multiset((5, 0))


def test_update_with_batch_id_is_idempotent(spark, stored):
    for batch_id in (0, 0, 1, 0):
        _append(spark, stored, [(3, batch_id)], batch_id)
    assert rows(stored.read()) == to_multiset(*INITIAL_ROWS, (3, 0), (3, 1))


def test_failed_write_leaves_table_unchanged(spark, stored):
    failing_expr = F.when(F.col("id") == 2, F.raise_error("stopped")).otherwise(0)
    with pytest.raises(PySparkException):
        stored.update(
            spark.range(20),
            lambda existing_df: existing_df.withColumn("value", failing_expr),
        )
    assert rows(stored.read()) == to_multiset(*INITIAL_ROWS)


def test_interrupted_commit_leaves_table_unchanged(spark, stored, monkeypatch):
    def write_truncated_metadata(folder, name, content):
        Path(folder.path, name).write_text('{"version": 9')
        raise InterruptedError

    _append(spark, stored, [(3, 0)], batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_note", write_truncated_metadata)
        _append(spark, stored, [(3, 1)], batch_id=1)
    assert rows(stored.read()) == to_multiset(*INITIAL_ROWS, (3, 0))
    _append(spark, stored, [(3, 1)], batch_id=1)
    assert rows(stored.read()) == to_multiset(*INITIAL_ROWS, (3, 0), (3, 1))


def test_rejects_rows_outside_affected_ranges(spark, stored):
    with pytest.raises(ValueError, match="not touched"):
        stored.update(
            spark.range(2),
            lambda existing_df: existing_df.withColumn("id", F.col("id") + 10),
        )
    assert rows(stored.read()) == to_multiset(*INITIAL_ROWS)


def test_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="in use"):
        StoredTable(spark, str(tmp_path), SCHEMA, "id")
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, str(tmp_path))


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_update_receives_only_matching_rows_with_or_without_broadcast(
    spark, stored, settings, broadcast_bytes
):
    def update_values(existing_df):
        assert rows(existing_df) == to_multiset((2, 2))
        return existing_df.withColumn("value", F.lit(5))

    with settings({BROADCAST_BYTES_KEY: broadcast_bytes}):
        assert rows(stored.update(spark.range(2, 9), update_values)) == to_multiset(
            (2, 5)
        )
    assert rows(stored.read()) == to_multiset((1, 1), (2, 5), (11, 3), (-25, 4))


def test_upsert_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    null_timestamp = {"fetched_at": None}
    first_batch = [
        line(None, pts=1),
        line(1, pts=1),
        line(1, pts=1),
        line(2) | null_timestamp,
        line(3, pts=3),
    ]
    second_batch = [
        line(None, hour=1, pts=2),
        line(1, hour=1, pts=None) | {"player": None},
        line(2, pts=2),
        line(3) | null_timestamp,
    ]
    for batch in ([], first_batch, [], second_batch, first_batch):
        lines_table = upsert_stat_lines(
            table(spark, "stat_lines", batch), str(tmp_path)
        )
    assert rows(
        lines_table.read(), "stat_id", "player_last_name", "pts"
    ) == to_multiset((None, "Berg", 2), (1, None, None), (2, "Berg", 2), (3, "Berg", 3))
