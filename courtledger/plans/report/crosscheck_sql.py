"""DuckDB reference queries for cross-checking the report jobs."""

from courtledger.sources.crosscheck_sql import (
    IS_FEATURED_ID,
    TOTALS,
    WITH_DOCUMENTS,
    WITH_RECORDS,
    render_per_metric,
    ranked_lines_sql,
    game_sides_sql,
)

LABEL = "concat_ws(' ', player_first_name, player_last_name)"
_STRICT_LABEL = "player_first_name || ' ' || player_last_name"
_IS_SECOND_LOAD = "fetched_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'"


def _distinct_ranked(lines_table: str) -> str:
    return f"""(
        SELECT DISTINCT game_id, team_id, player_id, player_last_name, player_first_name,
            pts, reb, ast, blk, pts_rank, reb_rank, ast_rank, blk_rank
        FROM {ranked_lines_sql(lines_table)}
    )"""


def _leader_board_sql(lines_table: str, label: str = LABEL) -> str:
    joins = render_per_metric(
        f"""JOIN (
            SELECT game_id, team_id, {label} AS best_at_{{m}}
            FROM {_distinct_ranked(lines_table)} WHERE {{m}}_rank = 1
        ) USING (game_id, team_id)""",
        " ",
    )
    return f"(SELECT * FROM (SELECT game_id, team_id, {TOTALS} FROM {lines_table} GROUP BY ALL) {joins})"


def report(
    games_table: str, lines_table: str, condition: str = "true", label: str = LABEL
) -> str:
    """Build the match report subquery over flattened game and stat line tables."""
    return f"""(
        SELECT * EXCLUDE (team_score)
        FROM (SELECT DISTINCT game_id, team_id, team_name, team_score FROM {game_sides_sql(games_table)})
        JOIN {_leader_board_sql(lines_table, label)} USING (game_id, team_id)
        WHERE {condition}
    )"""


LEADERS = "({})".format(
    render_per_metric(
        f"""SELECT *, '{{m}}' AS metric, {LABEL} AS leader, {{m}} AS metric_value
            FROM {_distinct_ranked("all_lines")} WHERE {{m}}_rank = 1""",
        " UNION ALL ",
    )
)

GAME_SIDES = f"""{WITH_RECORDS}
    SELECT DISTINCT game_id, team_id, team_name, team_score FROM {game_sides_sql("all_games")}
"""

TEAM_GAME_TOTALS = f"""{WITH_RECORDS}
    SELECT game_id, team_id, {TOTALS} FROM all_lines WHERE team_id IS NOT NULL GROUP BY ALL
"""

PLAYER_GAME_RANKS = f"{WITH_RECORDS} SELECT * FROM {_distinct_ranked('all_lines')}"

GAME_LEADERS = f"""{WITH_RECORDS}
    SELECT game_id, team_id, metric, player_id, leader, metric_value FROM {LEADERS}
"""

LEADER_BOARD = f"{WITH_RECORDS} SELECT * FROM {_leader_board_sql('all_lines')}"

ALL_TEAMS_REPORT = f"{WITH_RECORDS} SELECT * FROM {report('all_games', 'all_lines')}"

ALL_TEAMS_REPORT_WITH_STRICT_LABELS = f"""{WITH_RECORDS}
    SELECT * FROM {report("all_games", "all_lines", label=_STRICT_LABEL)}
"""

REPORT_PREVIEW = f"{ALL_TEAMS_REPORT} ORDER BY ALL NULLS FIRST LIMIT 20"

FEATURED_REPORT = (
    f"{WITH_RECORDS} SELECT * FROM {report('all_games', 'all_lines', IS_FEATURED_ID)}"
)

FEATURED_REPORT_READ_BACK = f"""{WITH_RECORDS}
    SELECT * REPLACE (
        nullif(team_name, '') AS team_name, {render_per_metric("nullif(best_at_{m}, '') AS best_at_{m}")}
    )
    FROM {report("all_games", "all_lines", IS_FEATURED_ID)}
"""

REPORT_FROM_FILES = f"""{WITH_DOCUMENTS}
    SELECT * FROM {report("file_games", "file_lines", IS_FEATURED_ID)}
"""

REPORT_FROM_FILES_WITH_STRICT_LABELS = f"""{WITH_DOCUMENTS}
    SELECT * FROM {report("file_games", "file_lines", IS_FEATURED_ID, _STRICT_LABEL)}
"""

REPORT_FROM_PAGES = f"""{WITH_DOCUMENTS},
    season_games AS (SELECT * FROM page_games WHERE season = 2023)
    SELECT * FROM {report("season_games", "page_lines", "team_id IN (FROM named_teams)")}
"""

REFRESHED_REPORT = f"""{WITH_RECORDS},
    touched AS (
        SELECT game_id FROM all_games WHERE {_IS_SECOND_LOAD}
        UNION SELECT game_id FROM all_lines WHERE {_IS_SECOND_LOAD} AND game_id IS NOT NULL
    )
    SELECT *, game_id IN (FROM touched) AS refreshed FROM {report("all_games", "all_lines")}
"""

REPORT_CHANGES = f"""{WITH_RECORDS},
    first_games AS (FROM all_games WHERE NOT {_IS_SECOND_LOAD}),
    first_lines AS (FROM all_lines WHERE NOT {_IS_SECOND_LOAD}),
    earlier AS {report("first_games", "first_lines")},
    later AS {report("all_games", "all_lines")}
    SELECT *, count(*) AS change FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
    UNION ALL
    SELECT *, -count(*) FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
"""

_LISTED_LEADERS = render_per_metric(
    f"list_sort(list(DISTINCT {LABEL}) FILTER ({{m}}_rank = 1)) AS best_at_{{m}}"
)

CORRECTED_REPORT = f"""{WITH_RECORDS},
    names AS (
        SELECT DISTINCT ON (game_id, team_id) game_id, team_id, team_name
        FROM {game_sides_sql("current_games")} ORDER BY game_id, team_id, venue
    )
    SELECT game_id, team_id, team_name, {TOTALS}, {_LISTED_LEADERS}
    FROM names JOIN {ranked_lines_sql("current_lines")} USING (game_id, team_id)
    GROUP BY game_id, team_id, team_name
"""
