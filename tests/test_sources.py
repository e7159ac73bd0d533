"""Test that arbitrary strings survive a write/read round trip, using random synthetic data."""

import random

import pytest
from pyspark.sql import functions as F

from courtledger.sources import archive
from courtledger.sources.csv_files import read_csv, write_csv
from courtledger.sources.json_files import read_json, write_json_lines
from courtledger.sources.parquet_tables import replace_table
from tests.compare import to_multiset, rows
from tests.feed import create_df, line, write_archive

_TEXT_FRAGMENTS = [
    *";,\"\\'# \t\r\n\x00\x1f\x85\u2028\ufeff",
    "\r\n",
    '""',
    "null",
    "\\N",
    "][",
    "é",
    "𠀀",
]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(11)

    def generate_text() -> str | None:
        length = rng.randrange(-1, 4)
        return None if length < 0 else "".join(rng.choices(_TEXT_FRAGMENTS, k=length))

    return [
        (-1, "n" * 100_000, None),
        *((row_id, generate_text(), generate_text()) for row_id in range(5000)),
    ]


@pytest.mark.parametrize("separator", [";", ","])
def test_csv_round_trip_is_lossless_except_for_empty_strings(
    spark, texts, tmp_path, separator
):
    input_df = create_df(spark, "id bigint, first string, last string", texts)
    write_csv(input_df, str(tmp_path), separator)
    actual = rows(read_csv(spark, str(tmp_path), input_df.schema, separator))
    expected = to_multiset(
        *((row_id, first or None, last or None) for row_id, first, last in texts)
    )
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def test_json_lines_round_trip_is_lossless(spark, texts, tmp_path):
    input_df = create_df(spark, "id bigint, first string, last string", texts)
    write_json_lines(input_df, str(tmp_path))
    assert rows(read_json(spark, str(tmp_path), input_df.schema)) == to_multiset(*texts)


@pytest.mark.parametrize("write", [write_csv, write_json_lines, replace_table])
@pytest.mark.parametrize("name", ["games.parquet", "_layout.json", ".profile"])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, write, name):
    (tmp_path / name).write_text("keep me")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match=name):
            write(spark.range(1), str(target))
    assert (tmp_path / name).read_text() == "keep me"


def test_overwrites_output_of_interrupted_job(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path), single_file=True)
    (tmp_path / "_temporary").mkdir()
    write_csv(spark.range(1), str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), "id bigint")) == to_multiset((0,))


def test_small_table_with_single_id_is_repartitioned_evenly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "useful_tasks", lambda *_: 4)
    archive_path = write_archive(tmp_path, stat_lines=[line(1)] * 1000)
    repartitioned_df = archive.read_repartitioned(spark, archive_path, "stat_lines")
    assert repartitioned_df.schema == archive.TABLE_SCHEMAS["stat_lines"]
    partition_sizes = rows(repartitioned_df.select(F.spark_partition_id())).values()
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 350
