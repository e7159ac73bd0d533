"""DuckDB reference queries for cross-checking the team jobs."""

from courtledger.sources.crosscheck_sql import (
    TOTALS,
    WITH_RECORDS,
    render_per_metric,
    game_sides_sql,
)

SEASON_RECORDS = """(
    SELECT season, team_id,
        count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses,
        sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against
    FROM results WHERE season IS NOT NULL GROUP BY season, team_id
)"""

STANDINGS = f"""{WITH_RECORDS}
    SELECT *, wins / (wins + losses) AS win_share, (rank() OVER (
        PARTITION BY season ORDER BY wins / (wins + losses) DESC, points_for - points_against DESC
    ))::INT AS place
    FROM {SEASON_RECORDS}
"""

HEAD_TO_HEAD = f"""{WITH_RECORDS}
    SELECT team_id AS team_a, opponent_id AS team_b,
        count(*) FILTER (own > other) AS a_wins, count(*) FILTER (own < other) AS b_wins,
        sum(own - other)::BIGINT AS point_diff,
        last(game_id ORDER BY game_date NULLS FIRST, game_id) AS last_game_id,
        last(if(own > other, team_id, opponent_id) ORDER BY game_date NULLS FIRST, game_id)
            AS last_winner_id
    FROM results WHERE team_id < opponent_id GROUP BY 1, 2
"""

VENUE_SPLITS = f"""{WITH_RECORDS}
    SELECT season, team_id, venue, count(*) AS games, count(*) FILTER (own > other) AS wins,
        avg(own) AS mean_points, avg(own - other) AS mean_margin
    FROM results WHERE season IS NOT NULL GROUP BY venue, ROLLUP (season, team_id)
"""

STREAKS = f"""{WITH_RECORDS},
    numbered AS (
        SELECT *, if(own > other, 'win', 'loss') AS outcome,
            row_number() OVER (PARTITION BY season, team_id ORDER BY game_date, game_id) AS overall,
            row_number() OVER (
                PARTITION BY season, team_id, own > other ORDER BY game_date, game_id
            ) AS of_its_kind
        FROM results WHERE season IS NOT NULL AND game_date IS NOT NULL
    )
    SELECT season, team_id, arg_min(game_id, overall) AS first_game_id,
        arg_max(game_id, overall) AS last_game_id, outcome, count(*) AS games
    FROM numbered GROUP BY season, team_id, outcome, overall - of_its_kind
"""

NAME_HISTORY = f"""{WITH_RECORDS}
    SELECT team_id, team_name, count(DISTINCT game_id) AS games,
        min(game_date) AS first_date, max(game_date) AS last_date,
        bool_or(teams.id IS NOT NULL) AS is_current
    FROM {game_sides_sql("all_games")} LEFT JOIN teams ON teams.id = team_id AND full_name = team_name
    WHERE team_name IS NOT NULL GROUP BY team_id, team_name
"""

MATCHUP_SHEET = f"""{WITH_RECORDS},
    totals AS (
        SELECT game_id, team_id, count(*) AS lines, {render_per_metric("sum({m})::BIGINT AS {m}")}
        FROM current_lines GROUP BY ALL
    )
    SELECT g.game_id, season, home_team_id, visitor_team_id,
        coalesce(h.lines, 0) AS home_lines, coalesce(v.lines, 0) AS visitor_lines,
        {render_per_metric("h.{m} - v.{m} AS {m}_diff")}
    FROM current_games g
    LEFT JOIN totals h ON h.game_id = g.game_id AND h.team_id = home_team_id
    LEFT JOIN totals v ON v.game_id = g.game_id AND v.team_id = visitor_team_id
    WHERE home_team_id <> visitor_team_id
"""

_SEASON_LEADERS = render_per_metric(
    """first(player_id ORDER BY {m} DESC NULLS LAST, last_name NULLS FIRST, player_id)
        AS {m}_leader_id"""
)

SEASON_REPORT = f"""{WITH_RECORDS},
    counted AS (FROM placed_lines WHERE season IS NOT NULL AND team_id IS NOT NULL),
    players AS (
        SELECT season, team_id, player_id, min(player_last_name) AS last_name,
            {render_per_metric("sum({m}) AS {m}")}
        FROM counted WHERE player_id IS NOT NULL GROUP BY ALL
    )
    SELECT *
    FROM (
        SELECT season, team_id, count(DISTINCT game_id) AS games, {TOTALS} FROM counted GROUP BY ALL
    )
    LEFT JOIN (SELECT season, team_id, {_SEASON_LEADERS} FROM players GROUP BY season, team_id)
        USING (season, team_id)
"""

SCHEDULE_GROUPS = f"""{WITH_RECORDS},
    links AS MATERIALIZED (
        SELECT DISTINCT season, team_id,
            if(venue = 'home', visitor_team_id, home_team_id) AS opponent_id
        FROM {game_sides_sql("current_games")}
        WHERE season IS NOT NULL AND home_team_id <> visitor_team_id
    ),
    reached AS (
        SELECT season, team_id AS origin, team_id FROM links
        UNION
        SELECT season, origin, opponent_id FROM reached JOIN links USING (season, team_id)
        WHERE opponent_id > origin
    )
    SELECT season, team_id, group_id, count(*) OVER (PARTITION BY season, group_id) AS group_size,
        opponents
    FROM (SELECT season, team_id, min(origin) AS group_id FROM reached GROUP BY ALL)
    JOIN (SELECT season, team_id, count(*) AS opponents FROM links GROUP BY ALL)
        USING (season, team_id)
"""

ELO_RATINGS = f"""{WITH_RECORDS},
    dated AS MATERIALIZED (
        SELECT *, date_trunc('month', game_date)::DATE AS month_start,
            dense_rank() OVER (ORDER BY date_trunc('month', game_date)) AS step
        FROM results WHERE game_date IS NOT NULL
    ),
    lists AS (
        SELECT DISTINCT 0::BIGINT AS step, team_id, NULL::DATE AS month_start, 0::BIGINT AS games,
            1500::DOUBLE AS rating
        FROM dated
        UNION ALL
        SELECT us.step + 1, us.team_id, min(d.month_start), count(d.game_id),
            us.rating + coalesce(64 * avg(
                (d.own > d.other)::INT - 1 / (1 + pow(10, (them.rating - us.rating) / 400))
            ), 0)
        FROM lists us
        LEFT JOIN dated d ON d.team_id = us.team_id AND d.step = us.step + 1
        LEFT JOIN lists them ON them.team_id = d.opponent_id
        WHERE us.step < (SELECT max(step) FROM dated)
        GROUP BY us.step, us.team_id, us.rating
    )
    SELECT team_id, month_start, games, rating FROM lists WHERE games > 0
"""
