"""DuckDB reference queries for the streaming jobs' results after a full archive replay."""

from courtledger.plans.report.crosscheck_sql import FEATURED_REPORT, LEADERS
from courtledger.plans.teams.crosscheck_sql import SEASON_RECORDS
from courtledger.sources.crosscheck_sql import (
    LINE_COLUMNS,
    TOTALS,
    WITH_DOCUMENTS,
    WITH_RECORDS,
)

NEWEST_PAGE_LINES = f"""{WITH_DOCUMENTS}
    SELECT DISTINCT ON (stat_id) {LINE_COLUMNS}, page_id FROM page_lines WHERE stat_id IS NOT NULL
    ORDER BY stat_id, fetched_at DESC, page_id DESC, item_index DESC
"""

LIVE_TEAM_TOTALS = f"""{WITH_RECORDS}
    SELECT game_id, team_id, count(*) AS lines, {TOTALS}
    FROM current_lines WHERE game_id IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL
"""

LIVE_LEADERS = f"""{WITH_RECORDS}
    SELECT DISTINCT game_id, team_id, metric, player_id, leader, metric_value
    FROM {LEADERS} WHERE game_id IS NOT NULL
"""

LIVE_REPORT = FEATURED_REPORT

LIVE_STANDINGS = f"{WITH_RECORDS} SELECT * FROM {SEASON_RECORDS}"

HOURLY_HEALTH = f"""{WITH_RECORDS}
    SELECT utc::DATE AS fetch_date, hour(utc)::INT AS fetch_hour, count(*) AS received,
        count(*) - count(DISTINCT (stat_id, utc)) AS repeated,
        count(*) FILTER (game_id IS NULL OR team_id IS NULL OR player_id IS NULL) AS without_key,
        count(*) FILTER (coalesce(pts, reb, ast, blk) IS NULL) AS without_metrics
    FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS utc FROM all_lines) GROUP BY 1, 2
"""
