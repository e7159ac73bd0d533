"""Publish the match report as CSV from landed JSON, raw pages or the archive.

CSV cannot distinguish an empty label from a null one, so callers get the report DataFrame rather
than the files. To reuse it without recomputation, pass ``keep=workspace.checkpoint``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtledger.defaults import FEATURED_SEASON, FEATURED_TEAM_IDS, FEATURED_TEAM_NAMES
from courtledger.operators.joins import broadcast_if_small
from courtledger.operators.records import flat_games, flat_lines
from courtledger.operators.selection import filter_by_team_table, filter_by_team_ids
from courtledger.plans.ingest.extraction import LandedFeed, extract_feed
from courtledger.plans.ingest.files import restore_files
from courtledger.plans.report.sql_views import register_views
from courtledger.plans.report.tables import (
    PersistFn,
    build_report,
    keep_lazy,
    match_report,
    read_flat_feed,
)
from courtledger.sources import schemas
from courtledger.sources.archive import read_pages
from courtledger.sources.csv_files import SEPARATOR, read_csv, write_csv
from courtledger.sources.json_files import Layout, read_json
from courtledger.workspace import checkpoint, new_folder_path

PREVIEW_ROWS = 20


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns for deterministic output."""
    return df.orderBy(*df.columns).limit(num_rows)


def publish_from_json(
    spark: SparkSession,
    games_folder: str,
    stats_folder: str,
    output_folder: str,
    team_ids: Sequence[int] | None = FEATURED_TEAM_IDS,
    *,
    layout: Layout = Layout.ARRAYS,
    through_sql: bool = False,
    show_previews: bool = True,
    separator: str = SEPARATOR,
    single_file: bool = False,
    keep: PersistFn = keep_lazy,
) -> DataFrame:
    """Build the report from landed JSON, overwrite ``output_folder`` with it, and return it.

    The JSON is parsed once; the sides, leaderboard and report previews reuse checkpointed results.
    """
    games = flat_games(read_json(spark, games_folder, schemas.GAME, layout))
    lines = flat_lines(read_json(spark, stats_folder, schemas.STAT_LINE, layout))
    build_tables = register_views if through_sql else build_report
    if show_previews:
        tables = build_tables(games, lines, team_ids, checkpoint)
        keep = keep_lazy
        for table in tables:
            preview(table).show(PREVIEW_ROWS)
    else:
        tables = build_tables(
            games, checkpoint(filter_by_team_ids(lines, team_ids)), team_ids
        )
    return _publish_report(keep(tables.report), output_folder, separator, single_file)


def publish_from_feed(
    spark: SparkSession,
    feed: LandedFeed,
    output_folder: str,
    *,
    separator: str = SEPARATOR,
    single_file: bool = False,
    keep: PersistFn = keep_lazy,
) -> DataFrame:
    """Publish the report for the teams ``feed`` was extracted for, using only its JSON files."""
    if not feed.is_complete(spark):
        raise ValueError(
            f"{feed.folder} holds no finished extraction; run that again first."
        )
    team_ids = broadcast_if_small(feed.team_ids(spark))
    lines = checkpoint(filter_by_team_table(flat_lines(feed.lines(spark)), team_ids))
    report = build_report(flat_games(feed.games(spark)), lines).report
    return _publish_report(keep(report), output_folder, separator, single_file)


def publish_from_pages(
    spark: SparkSession,
    archive: str,
    output_folder: str,
    team_names: Sequence[str] = FEATURED_TEAM_NAMES,
    season: int = FEATURED_SEASON,
    *,
    separator: str = SEPARATOR,
    single_file: bool = False,
    keep: PersistFn = keep_lazy,
) -> DataFrame:
    """Extract a season into ``output_folder``/feed and publish it to ``output_folder``/report."""
    feed = LandedFeed(f"{output_folder}/feed")
    extract_feed(*read_pages(spark, archive), feed, team_names, season)
    options = {"separator": separator, "single_file": single_file, "keep": keep}
    return publish_from_feed(spark, feed, f"{output_folder}/report", **options)


def publish_from_archive(
    spark: SparkSession,
    archive: str,
    output_folder: str,
    team_ids: Sequence[int] | None = None,
    *,
    separator: str = SEPARATOR,
    single_file: bool = False,
    keep: PersistFn = keep_lazy,
) -> DataFrame:
    """Publish the report from the archive's typed tables; ``team_ids=None`` includes all teams."""
    report = build_report(*read_flat_feed(spark, archive), team_ids).report
    return _publish_report(keep(report), output_folder, separator, single_file)


def match_report_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the featured teams' report from the archive's landed JSON files."""
    return publish_from_json(
        spark, *_restore_feed_files(spark, archive), new_folder_path(spark, "report")
    )


def match_report_sql_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the featured teams' report from the landed JSON files, using the SQL views."""
    folders = *_restore_feed_files(spark, archive), new_folder_path(spark, "report")
    return publish_from_json(spark, *folders, through_sql=True)


def pages_to_match_report(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the featured teams' season from raw pages and publish its report."""
    return publish_from_pages(
        spark, archive, new_folder_path(spark, "season"), keep=checkpoint
    )


def all_teams_match_report(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the report for all teams and seasons."""
    return publish_from_archive(
        spark, archive, new_folder_path(spark, "report"), keep=checkpoint
    )


def match_report_csv_read_back(
    spark: SparkSession, archive: str, separator: str = SEPARATOR
) -> DataFrame:
    """Round-trip the featured teams' report through CSV, returning what a consumer would read."""
    report = match_report(spark, archive)
    folder = new_folder_path(spark, "report")
    write_csv(report, folder, separator)
    return read_csv(spark, folder, report.schema, separator)


def match_report_preview(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first 20 rows of the all-teams report for review before publishing."""
    return preview(build_report(*read_flat_feed(spark, archive)).report)


def _publish_report(
    report: DataFrame, folder: str, separator: str, single_file: bool
) -> DataFrame:
    write_csv(report, folder, separator, single_file)
    return report


def _restore_feed_files(spark: SparkSession, archive: str) -> tuple[str, str]:
    return restore_files(spark, archive, "game_files"), restore_files(
        spark, archive, "stat_files"
    )
