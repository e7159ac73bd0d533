"""DuckDB reference queries for cross-checking the player jobs."""

from courtledger.sources.crosscheck_sql import (
    WITH_RECORDS,
    render_per_metric,
    ranked_lines_sql,
)

DIRECTORY = f"""{WITH_RECORDS},
    spelled AS (
        SELECT player_id, player_first_name AS first_name, player_last_name AS last_name,
            count(*) AS uses, count(*) OVER (PARTITION BY player_id) AS spellings
        FROM current_lines WHERE player_first_name IS NOT NULL OR player_last_name IS NOT NULL
        GROUP BY 1, 2, 3
    ),
    agreed AS (
        SELECT DISTINCT ON (player_id) * FROM spelled
        ORDER BY player_id, uses DESC, last_name NULLS LAST, first_name NULLS LAST
    )
    SELECT player_id, first_name, last_name, coalesce(spellings, 0) AS spellings,
        count(*) AS lines, count(DISTINCT team_id) AS teams
    FROM current_lines LEFT JOIN agreed USING (player_id)
    WHERE player_id IS NOT NULL GROUP BY ALL
"""

SEASON_TOTALS = f"""{WITH_RECORDS},
    appearances AS (
        SELECT season, player_id, game_id,
            {render_per_metric("sum(coalesce({m}, 0))::BIGINT AS game_{m}")},
            {render_per_metric("(game_{m} >= 10)::INT", " + ")} AS doubles
        FROM placed_lines
        WHERE season IS NOT NULL AND player_id IS NOT NULL
            AND coalesce(pts, reb, ast, blk) IS NOT NULL
        GROUP BY season, player_id, game_id
    )
    SELECT season, player_id, count(*) AS games, {render_per_metric("sum(game_{m})::BIGINT AS {m}")},
        avg(game_pts) AS pts_per_game, max(game_pts) AS best_pts,
        count(*) FILTER (doubles >= 2) AS double_doubles,
        count(*) FILTER (doubles >= 3) AS triple_doubles
    FROM appearances GROUP BY season, player_id
"""

_SEASON_SUMS = render_per_metric(
    """SELECT season, '{m}' AS metric, player_id, sum({m})::BIGINT AS total FROM placed_lines
    WHERE season IS NOT NULL AND player_id IS NOT NULL AND {m} IS NOT NULL GROUP BY ALL""",
    " UNION ALL ",
)

TOP_PLAYERS = f"""{WITH_RECORDS}
    SELECT *, (rank() OVER (PARTITION BY season, metric ORDER BY total DESC))::INT AS place
    FROM ({_SEASON_SUMS}) QUALIFY place <= 10
"""

LEADER_COUNTS = f"""{WITH_RECORDS},
    appearances AS (
        SELECT game_id, team_id, player_id, sum(coalesce(pts, 0)) AS own_pts,
            {render_per_metric("min({m}_rank) AS best_{m}")}
        FROM {ranked_lines_sql("current_lines")} WHERE player_id IS NOT NULL GROUP BY ALL
    ),
    team_points AS (
        SELECT game_id, team_id, sum(coalesce(pts, 0)) AS team_pts FROM current_lines GROUP BY ALL
    )
    SELECT team_id, player_id, count(*) AS games,
        {render_per_metric("count(*) FILTER (best_{m} = 1) AS led_{m}")},
        sum(own_pts) / nullif(sum(team_pts), 0) AS pts_share
    FROM appearances JOIN team_points USING (game_id, team_id) GROUP BY team_id, player_id
"""

RECENT_FORM = f"""{WITH_RECORDS},
    appearances AS (
        SELECT player_id, game_id, game_date, sum(pts)::BIGINT AS pts FROM placed_lines
        WHERE player_id IS NOT NULL AND pts IS NOT NULL AND game_date IS NOT NULL GROUP BY ALL
    )
    SELECT *, avg(pts) OVER (career ROWS 4 PRECEDING) AS form_pts,
        (game_date - lag(game_date) OVER career)::INT AS rest_days,
        coalesce(
            pts > max(pts) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true
        ) AS career_high
    FROM appearances WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id)
"""

TEAM_SPELLS = f"""{WITH_RECORDS},
    numbered AS (
        SELECT *,
            row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id)
                AS overall,
            row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date, game_id)
                AS in_team
        FROM (SELECT DISTINCT player_id, team_id, game_id, game_date FROM placed_lines)
        WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND game_date IS NOT NULL
    ),
    spells AS (
        SELECT player_id, team_id, min(overall) AS opening, min(game_date) AS first_date,
            max(game_date) AS last_date, count(*) AS games
        FROM numbered GROUP BY player_id, team_id, overall - in_team
    )
    SELECT player_id, (row_number() OVER career)::INT AS spell, team_id, first_date, last_date,
        games, lead(team_id) OVER career AS next_team_id
    FROM spells WINDOW career AS (PARTITION BY player_id ORDER BY opening)
"""

# The job estimates ``players``; the tests compare its estimates with these exact counts.
EXACT_DISTINCT_PLAYERS = f"""{WITH_RECORDS}
    SELECT season, team_id, count(*) AS line_rows, count(DISTINCT player_id) AS players
    FROM all_lines JOIN current_games USING (game_id)
    WHERE season IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
    GROUP BY CUBE (season, team_id) HAVING count(*) > 0
"""

_METRIC_VALUES = render_per_metric(
    "SELECT team_id, '{m}' AS metric, {m} AS value FROM all_lines", " UNION ALL "
)

METRIC_QUANTILES = f"""{WITH_RECORDS},
    sorted AS (
        SELECT team_id, metric, count(*) AS n, list(value ORDER BY value) AS in_order
        FROM ({_METRIC_VALUES}) WHERE team_id IS NOT NULL AND value IS NOT NULL
        GROUP BY metric, ROLLUP (team_id)
    )
    SELECT team_id, metric, n AS value_count, in_order[1] AS lowest,
        in_order[(50 * n + 99) // 100] AS p50, in_order[(90 * n + 99) // 100] AS p90,
        in_order[(99 * n + 99) // 100] AS p99, in_order[n] AS highest
    FROM sorted
"""
