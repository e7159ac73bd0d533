"""CLI with one subcommand per job. Master and resources come from the Spark configuration."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtledger.defaults import FEATURED_SEASON, FEATURED_TEAM_IDS, FEATURED_TEAM_NAMES
from courtledger.plans.ingest import (
    backfill,
    consolidation,
    extraction,
    files,
    pages,
    upserts,
)
from courtledger.plans.models import (
    anomalies,
    home_win,
    identities,
    points_forecast,
    styles,
)
from courtledger.plans.players import directory, distributions, history, totals
from courtledger.plans.quality import (
    consistency,
    deliveries,
    documents,
    report_audits,
    validation,
)
from courtledger.plans.report import publish, refresh, sql_views, tables
from courtledger.plans.teams import elo, schedule, standings, strength, summaries
from courtledger.sources.archive import (
    FILE_TABLES,
    PAGE_TABLES,
    read_unioned,
    read_table,
    read_tables,
)
from courtledger.sources.csv_files import SEPARATOR, write_csv
from courtledger.sources.json_files import Layout, read_responses
from courtledger.sources.parquet_tables import replace_table
from courtledger.streaming import live_health, live_pages, live_report, live_totals
from courtledger.streaming.inbox import FILES_PER_BATCH, read_inbox

Arguments = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]

# Jobs that produce a single table, available through ``courtledger table``.
TABLE_JOBS = {
    job.__name__: job
    for job in (
        tables.match_report,
        tables.corrected_match_report,
        tables.game_sides,
        tables.team_game_totals,
        tables.player_game_ranks,
        tables.game_leaders,
        tables.leader_board,
        refresh.match_report_changes,
        extraction.featured_team_ids,
        extraction.season_games_of_teams,
        extraction.stat_lines_of_selected_games,
        files.game_files_flatten,
        files.stat_files_flatten,
        pages.page_chain_resume_points,
        documents.page_field_inventory,
        report_audits.report_coverage_gaps,
        report_audits.report_fanout_audit,
        report_audits.report_overcount,
        report_audits.leader_label_differences,
        consistency.score_reconciliation,
        consistency.stat_line_corrections,
        consistency.duplicate_player_lines,
        deliveries.game_settling_delays,
        deliveries.game_result_changes,
        deliveries.landed_run_coverage,
        standings.season_standings,
        standings.head_to_head_records,
        standings.home_away_splits,
        standings.team_streaks,
        summaries.team_name_history,
        summaries.game_matchup_sheet,
        summaries.team_season_report,
        schedule.schedule_groups,
        elo.team_elo_ratings,
        strength.team_strength_ratings,
        directory.player_directory,
        totals.player_season_totals,
        totals.season_top_players,
        totals.player_leader_counts,
        history.player_recent_form,
        history.player_team_spells,
        distributions.approx_distinct_players,
        distributions.approx_metric_quantiles,
        home_win.home_win_model,
        points_forecast.player_points_forecast,
        styles.player_style_clusters,
        anomalies.stat_line_anomaly_model,
        identities.player_identity_resolution,
    )
}

STREAM_JOBS = {
    "stat-pages": live_pages.StatPageIngest,
    "team-totals": live_totals.LiveTeamTotals,
    "standings": live_totals.LiveStandings,
    "leaders": live_report.LiveLeaders,
    "report": live_report.LiveMatchReport,
    "health": live_health.HourlyFeedHealth,
}


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract one season for the selected teams from raw pages and write it as JSON Lines."""
    if args.saved_responses:
        page_dfs = [
            read_responses(spark, f"{args.archive}/{name}") for name in PAGE_TABLES
        ]
    else:
        page_dfs = read_tables(spark, args.archive, *PAGE_TABLES)
    extraction.extract_feed(
        *page_dfs, extraction.LandedFeed(args.out), args.teams, args.season
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Publish the match report from directories of games and stats JSON."""
    publish.publish_from_json(
        spark,
        args.games,
        args.stats,
        args.out,
        _get_team_ids(args),
        layout=Layout(args.layout),
        through_sql=args.sql,
        show_previews=not args.quiet,
        **_get_csv_options(args),
    )


def _feed_report(spark: SparkSession, args: Arguments) -> None:
    """Publish the match report using only the JSON output of a previous extraction."""
    feed = extraction.LandedFeed(args.feed)
    publish.publish_from_feed(spark, feed, args.out, **_get_csv_options(args))


def _season_report(spark: SparkSession, args: Arguments) -> None:
    """Extract one season for the selected teams and publish its match report."""
    publish.publish_from_pages(
        spark, args.archive, args.out, args.teams, args.season, **_get_csv_options(args)
    )


def _archive_report(spark: SparkSession, args: Arguments) -> None:
    """Publish the match report from the archive's typed tables, for all teams by default."""
    publish.publish_from_archive(
        spark, args.archive, args.out, args.team_ids, **_get_csv_options(args)
    )


def _store_report(spark: SparkSession, args: Arguments) -> None:
    """Build the stored match report, or refresh it from an incremental load."""
    report = refresh.StoredReport(spark, args.out)
    archive_dfs = read_tables(spark, args.archive, "games", "stat_lines")
    if args.new_load:
        report.refresh(
            *archive_dfs, *read_tables(spark, args.new_load, "games", "stat_lines")
        )
    else:
        report.build(*archive_dfs)
    _write_snapshot(report.read(), args)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the archive's games and stat lines as JSON Lines, partitioned by season."""
    archive_dfs = read_tables(spark, args.archive, "games", "stat_lines")
    backfill.backfill_seasons(*archive_dfs, args.out, args.seasons)


def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Merge typed records, pages and landed files into an archive of the latest games and stats."""
    consolidation.consolidate_feed(spark, args.archive, args.out)


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of games or stat lines into the stored table of latest versions."""
    upsert = (
        upserts.upsert_games if args.table == "games" else upserts.upsert_stat_lines
    )
    _write_snapshot(
        upsert(read_table(spark, args.archive, args.table), args.out).read(), args
    )


def _load_pages(spark: SparkSession, args: Arguments) -> None:
    """Load game pages into a flat table, or write stat pages as JSON Lines."""
    load_pages = (
        pages.load_game_pages if args.table == "game_pages" else pages.land_stat_pages
    )
    load_pages(read_table(spark, args.archive, args.table), args.out)


def _salvage(spark: SparkSession, args: Arguments) -> None:
    """Recover intact games or stat lines from corrupt files and write them as JSON Lines."""
    files.salvage_files(
        read_table(spark, args.archive, args.table), args.table, args.out
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Assign a status to every raw page and file, and quarantine the unparseable ones."""
    raw_dfs = (
        read_unioned(spark, args.archive, names) for names in (PAGE_TABLES, FILE_TABLES)
    )
    status_df = documents.audit_documents(*raw_dfs, f"{args.out}/quarantine")
    replace_table(status_df, f"{args.out}/statuses")


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Validate games or stat lines and split them into clean and quarantine tables."""
    games_df, teams_df = read_tables(spark, args.archive, "games", "teams")
    if args.table == "games":
        validation.validate_games(games_df, teams_df, args.out)
    else:
        stat_lines_df = read_table(spark, args.archive, "stat_lines")
        validation.validate_stat_lines(stat_lines_df, games_df, teams_df, args.out)


def _table(spark: SparkSession, args: Arguments) -> None:
    """Run a report, audit, statistics or model job and write its output as Parquet."""
    replace_table(TABLE_JOBS[args.job](spark, args.archive), args.out)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Query the report's SQL views, such as player_ranks, and write the result as CSV."""
    sql_views.register_views(*tables.read_flat_feed(spark, args.archive), args.team_ids)
    write_csv(spark.sql(args.query), args.out, **_get_csv_options(args))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Update a live table by streaming the Parquet files that arrive in INBOX/<table>."""
    if args.job == "report":
        job = live_report.LiveMatchReport(spark, args.out, _get_team_ids(args))
    else:
        job = STREAM_JOBS[args.job](spark, args.out)
    streams = [
        read_inbox(spark, f"{args.inbox}/{table}", table, args.files_per_batch)
        for table in job.tables
    ]
    job.start(*streams, interval=args.every).awaitTermination()
    _write_snapshot(job.result(), args)


def _write_snapshot(df: DataFrame, args: Arguments) -> None:
    if args.snapshot:
        replace_table(df, args.snapshot)


def _get_team_ids(args: Arguments) -> Sequence[int] | None:
    return None if args.all_teams else args.team_ids


def _get_csv_options(args: Arguments) -> dict:
    return {"separator": args.separator, "single_file": args.single_file}


def _option(name: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


_ARCHIVE_OPTION = _option(
    "--archive", "folder with the feed's <table>.parquet tables", required=True
)
_TEAM_IDS_OPTION = _option(
    "--team-ids", "teams to cover, by default all", type=int, nargs="+"
)
_FEATURED_TEAM_OPTIONS = (
    _option(
        "--team-ids",
        "teams in the report",
        type=int,
        nargs="+",
        default=FEATURED_TEAM_IDS,
    ),
    _option("--all-teams", "report on every team instead", action="store_true"),
)
_SNAPSHOT_OPTION = _option(
    "--snapshot", "folder that gets the resulting rows as a plain Parquet table"
)
_SELECTION_OPTIONS = (
    _option("--teams", "exact team names", nargs="+", default=FEATURED_TEAM_NAMES),
    _option(
        "--season", "year in which the season began", type=int, default=FEATURED_SEASON
    ),
)
_CSV_OPTIONS = (
    _option("--separator", "CSV field separator", default=SEPARATOR),
    _option(
        "--single-file", "write one final.csv instead of parts", action="store_true"
    ),
)

_COMMANDS = {
    "extract": (
        _extract,
        [
            _ARCHIVE_OPTION,
            _option(
                "--saved-responses",
                "read JSON files in ARCHIVE/<table>",
                action="store_true",
            ),
            *_SELECTION_OPTIONS,
        ],
    ),
    "report": (
        _report,
        [
            _option("--games", "folder of games JSON", required=True),
            _option("--stats", "folder of stats JSON", required=True),
            _option(
                "--layout",
                "how the files hold their items",
                choices=[layout.value for layout in Layout],
                default=Layout.MIXED.value,
            ),
            *_FEATURED_TEAM_OPTIONS,
            _option(
                "--sql", "compute the report through the SQL views", action="store_true"
            ),
            _option("--quiet", "print no previews", action="store_true"),
            *_CSV_OPTIONS,
        ],
    ),
    "feed-report": (
        _feed_report,
        [_option("--feed", "output of extract", required=True), *_CSV_OPTIONS],
    ),
    "season-report": (
        _season_report,
        [_ARCHIVE_OPTION, *_SELECTION_OPTIONS, *_CSV_OPTIONS],
    ),
    "archive-report": (
        _archive_report,
        [_ARCHIVE_OPTION, _TEAM_IDS_OPTION, *_CSV_OPTIONS],
    ),
    "store-report": (
        _store_report,
        [
            _ARCHIVE_OPTION,
            _option("--new-load", "folder with just the archive's newest rows"),
            _SNAPSHOT_OPTION,
        ],
    ),
    "backfill": (
        _backfill,
        [
            _ARCHIVE_OPTION,
            _option("--seasons", "replace only these seasons", type=int, nargs="+"),
        ],
    ),
    "consolidate": (_consolidate, [_ARCHIVE_OPTION]),
    "upsert": (
        _upsert,
        [
            _option("table", "what to merge", choices=["games", "stat_lines"]),
            _ARCHIVE_OPTION,
            _SNAPSHOT_OPTION,
        ],
    ),
    "load-pages": (
        _load_pages,
        [
            _option("table", "what to load", choices=["game_pages", "stat_pages"]),
            _ARCHIVE_OPTION,
        ],
    ),
    "salvage": (
        _salvage,
        [_option("table", "what to rescue", choices=FILE_TABLES), _ARCHIVE_OPTION],
    ),
    "audit": (_audit, [_ARCHIVE_OPTION]),
    "validate": (
        _validate,
        [
            _option("table", "what to check", choices=["games", "stat_lines"]),
            _ARCHIVE_OPTION,
        ],
    ),
    "table": (
        _table,
        [
            _option("job", "one of: %(choices)s", choices=TABLE_JOBS, metavar="JOB"),
            _ARCHIVE_OPTION,
        ],
    ),
    "sql": (
        _sql,
        [
            _option("query", "a SELECT statement"),
            _ARCHIVE_OPTION,
            _TEAM_IDS_OPTION,
            *_CSV_OPTIONS,
        ],
    ),
    "stream": (
        _stream,
        [
            _option("job", "the live table to keep", choices=STREAM_JOBS),
            _option(
                "--inbox", "folder with one subfolder per feed table", required=True
            ),
            _option("--every", "keep running and look this often, such as '1 minute'"),
            _option(
                "--files-per-batch", "largest batch", type=int, default=FILES_PER_BATCH
            ),
            *_FEATURED_TEAM_OPTIONS,
            _SNAPSHOT_OPTION,
        ],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser; each subcommand stores its handler in ``run``."""
    parser = argparse.ArgumentParser(prog="courtledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_option in options:
            add_option(subparser)
        subparser.add_argument("--out", required=True, help="the job's output folder")
        subparser.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("courtledger").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or _create_spark_session(args), args)


def _create_spark_session(args: Arguments) -> SparkSession:
    return (
        SparkSession.builder.appName(f"courtledger {args.command}")
        .config("spark.ui.enabled", args.spark_ui)
        # Let Spark clean up this run's checkpoints once they are no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
