"""DuckDB reference queries for cross-checking the data quality audits."""

from courtledger.plans.report.crosscheck_sql import LEADERS
from courtledger.sources.crosscheck_sql import (
    WITH_DOCUMENTS,
    WITH_RECORDS,
    render_per_metric,
    game_sides_sql,
)

DOCUMENT_STATUSES = rf"""{WITH_DOCUMENTS},
    every_document AS (
        SELECT source, page_id AS document_id, body, document, objects FROM read_pages
        UNION ALL SELECT source, run_id, body, document, objects FROM read_game_files
        UNION ALL SELECT source, run_id, body, document, objects FROM read_stat_files
    )
    SELECT source, document_id,
        CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'missing'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN objects IS NULL THEN 'wrong_shape'
            WHEN len(objects) = 0 THEN 'empty' ELSE 'ok' END AS status,
        coalesce(len(objects), 0) AS items
    FROM every_document
"""

FIELD_INVENTORY = f"""{WITH_DOCUMENTS},
    own AS (
        SELECT source, page_id, item_index, fetched_at, member.key AS field, member.value,
            member.type
        FROM (
            FROM team_pages_items UNION ALL FROM game_pages_items UNION ALL FROM stat_pages_items
        ), json_each(item) AS member
    ),
    own_and_inner AS (
        SELECT source, page_id, item_index, fetched_at, field, type FROM own
        UNION ALL
        SELECT source, page_id, item_index, fetched_at, field || '.' || member.key, member.type
        FROM (FROM own WHERE type = 'OBJECT') AS outer_field, json_each(outer_field.value) AS member
    )
    SELECT source, field,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type)
        END AS json_type,
        count(DISTINCT (page_id, item_index)) AS items,
        make_timestamp(epoch_us(min(fetched_at)))::DATE AS first_seen,
        make_timestamp(epoch_us(max(fetched_at)))::DATE AS last_seen
    FROM own_and_inner GROUP BY 1, 2, 3
"""

GAME_RULE_VIOLATIONS = f"""{WITH_RECORDS},
    checked AS (
        SELECT game_id, unnest([
            CASE WHEN home_team_id IS NULL OR visitor_team_id IS NULL THEN 'bad_team_id' END,
            CASE WHEN (home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT id FROM teams))
                OR (visitor_team_id IS NOT NULL AND visitor_team_id NOT IN (SELECT id FROM teams))
                THEN 'unknown_team' END,
            CASE WHEN home_team_id = visitor_team_id THEN 'same_team' END,
            CASE WHEN (home_points >= 0 AND visitor_points >= 0) IS NOT TRUE THEN 'bad_score' END,
            CASE WHEN (regexp_matches(home_team_name, '[^ ]')
                AND regexp_matches(visitor_team_name, '[^ ]')) IS NOT TRUE THEN 'no_team_name' END,
            CASE WHEN season IS NULL THEN 'no_season' END,
            CASE WHEN game_date IS NULL THEN 'no_date' END
        ]) AS rule
        FROM all_games
    )
    SELECT game_id, rule, count(*) AS bad_rows FROM checked WHERE rule IS NOT NULL GROUP BY ALL
"""

LINE_RULE_VIOLATIONS = f"""{WITH_RECORDS},
    played AS (SELECT game_id, team_id FROM {game_sides_sql("all_games")}),
    checked AS (
        SELECT stat_id, unnest([
            CASE WHEN game_id IS NULL THEN 'no_game_id' END,
            CASE WHEN team_id IS NULL THEN 'no_team_id' END,
            CASE WHEN player_id IS NULL THEN 'no_player_id' END,
            CASE WHEN least(pts, reb, ast, blk) < 0 THEN 'negative_metric' END,
            CASE WHEN game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games)
                THEN 'unknown_game' END,
            CASE WHEN team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams)
                THEN 'unknown_team' END,
            CASE WHEN game_id IN (SELECT id FROM games) AND team_id IS NOT NULL AND NOT EXISTS (
                FROM played p WHERE p.game_id = l.game_id AND p.team_id = l.team_id
            ) THEN 'team_not_in_game' END
        ]) AS rule
        FROM all_lines l
    )
    SELECT stat_id, rule, count(*) AS bad_rows FROM checked WHERE rule IS NOT NULL GROUP BY ALL
"""

COVERAGE_GAPS = f"""{WITH_RECORDS},
    played AS (SELECT DISTINCT game_id, team_id FROM {game_sides_sql("all_games")}),
    listed AS (
        SELECT game_id, team_id, count(*) AS line_rows, sum(pts)::BIGINT AS lost_pts
        FROM all_lines WHERE team_id IS NOT NULL GROUP BY ALL
    )
    SELECT game_id, team_id,
        CASE WHEN game_id IS NULL THEN 'no_game_id'
            WHEN game_id IN (SELECT id FROM games) THEN 'team_not_in_game'
            ELSE 'unknown_game' END AS reason,
        line_rows, lost_pts
    FROM listed ANTI JOIN played USING (game_id, team_id)
    UNION ALL
    SELECT game_id, team_id, 'no_lines', 0, NULL
    FROM played ANTI JOIN listed USING (game_id, team_id)
"""

REPORT_FANOUT = f"""{WITH_RECORDS},
    side_counts AS (
        SELECT game_id, team_id, count(DISTINCT (team_name, team_score)) AS sides
        FROM {game_sides_sql("all_games")} GROUP BY ALL
    ),
    leader_counts AS (
        SELECT game_id, team_id, {render_per_metric("count(*) FILTER (metric = '{m}') AS {m}_leaders")}
        FROM {LEADERS} GROUP BY game_id, team_id
    )
    SELECT *, sides * {render_per_metric("{m}_leaders", " * ")} AS report_rows
    FROM side_counts JOIN leader_counts USING (game_id, team_id)
    WHERE report_rows > 1
"""

LABEL_DIFFERENCES = f"""{WITH_RECORDS}
    SELECT DISTINCT game_id, team_id, metric, player_id, leader AS label
    FROM {LEADERS}
    WHERE game_id IS NOT NULL
        AND leader IS DISTINCT FROM player_first_name || ' ' || player_last_name
"""

SCORE_RECONCILIATION = f"""{WITH_RECORDS},
    scores AS (
        SELECT game_id, venue, team_id,
            if(venue = 'home', home_points, visitor_points) AS team_score
        FROM {game_sides_sql("current_games")}
    ),
    points AS (
        SELECT game_id, team_id, sum(pts)::BIGINT AS line_points FROM current_lines GROUP BY ALL
    )
    SELECT *, team_score - line_points AS difference,
        CASE WHEN team_score IS NULL THEN 'no_score' WHEN line_points IS NULL THEN 'no_points'
            WHEN team_score = line_points THEN 'match' ELSE 'mismatch' END AS status
    FROM scores LEFT JOIN points USING (game_id, team_id)
"""

_CHANGED_METRICS = render_per_metric(
    """SELECT later.stat_id, later.version, '{m}' AS metric, earlier.{m} AS old_value,
        later.{m} AS new_value, later.seconds_later
    FROM versions later
    JOIN versions earlier ON earlier.stat_id = later.stat_id AND earlier.version = later.version - 1
    WHERE earlier.{m} IS DISTINCT FROM later.{m}""",
    " UNION ALL ",
)

METRIC_REVISIONS = f"""
    WITH versions AS (
        SELECT *, (row_number() OVER in_time)::INT AS version,
            (micros - first_value(micros) OVER in_time) // 1000000 AS seconds_later
        FROM (
            SELECT DISTINCT id AS stat_id, epoch_us(fetched_at) AS micros, pts, reb, ast, blk
            FROM stat_lines
        )
        WINDOW in_time AS (PARTITION BY stat_id ORDER BY micros)
    )
    {_CHANGED_METRICS}
"""

DUPLICATE_ENTRIES = f"""{WITH_RECORDS},
    entries AS (
        SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY stat_id) AS entry
        FROM current_lines WHERE game_id IS NOT NULL AND player_id IS NOT NULL
    )
    SELECT game_id, player_id, count(*) AS lines, min(stat_id) AS first_stat_id,
        coalesce(sum(pts) FILTER (entry > 1), 0)::BIGINT AS extra_pts,
        count(DISTINCT (pts, reb, ast, blk)) = 1 AS same_metrics
    FROM entries GROUP BY game_id, player_id HAVING count(*) > 1
"""

REPORT_OVERCOUNT = f"""{WITH_RECORDS},
    aged AS (
        SELECT *, row_number() OVER (PARTITION BY stat_id ORDER BY fetched_at DESC) > 1 AS is_stale
        FROM all_lines
    )
    SELECT game_id, team_id, count(*) FILTER (NOT is_stale) AS current_lines,
        count(*) FILTER (is_stale) AS stale_rows,
        {render_per_metric("coalesce(sum({m}) FILTER (is_stale), 0)::BIGINT AS excess_{m}")}
    FROM aged WHERE game_id IS NOT NULL AND team_id IS NOT NULL
    GROUP BY game_id, team_id HAVING bool_or(is_stale)
"""

SETTLING_DELAYS = f"""{WITH_RECORDS},
    delayed AS (
        SELECT season, (make_timestamp(epoch_us(fetched_at))::DATE - game_date)::INT AS days_later
        FROM current_games WHERE season IS NOT NULL AND game_date IS NOT NULL
    )
    SELECT DISTINCT season, days_later, count(*) OVER (PARTITION BY season, days_later) AS games,
        cume_dist() OVER (PARTITION BY season ORDER BY days_later) AS settled_share
    FROM delayed
"""

RESULT_CHANGES = f"""{WITH_RECORDS},
    versions AS (
        SELECT DISTINCT game_id, epoch_us(fetched_at) AS micros,
            (dense_rank() OVER (PARTITION BY game_id ORDER BY fetched_at))::INT AS version,
            CASE WHEN (home_team_id <> visitor_team_id) IS NOT TRUE THEN NULL
                WHEN home_points > visitor_points AND visitor_points >= 0 THEN home_team_id
                WHEN visitor_points > home_points AND home_points >= 0 THEN visitor_team_id
            END AS winner_id
        FROM all_games
    )
    SELECT later.game_id, later.version, earlier.winner_id AS old_winner_id,
        later.winner_id AS new_winner_id,
        (later.micros - earlier.micros) // 1000000 AS seconds_later
    FROM versions later JOIN versions earlier USING (game_id)
    WHERE earlier.version = later.version - 1 AND earlier.winner_id IS NOT NULL
        AND earlier.winner_id IS DISTINCT FROM later.winner_id
"""

RUN_COVERAGE = f"""{WITH_DOCUMENTS},
    lone_games AS (SELECT run_id FROM file_games ANTI JOIN file_lines USING (run_id, game_id)),
    lone_lines AS (SELECT run_id FROM file_lines ANTI JOIN file_games USING (run_id, game_id))
    SELECT run_id,
        (SELECT count(*) FROM file_games WHERE run_id = runs.run_id) AS game_items,
        (SELECT count(*) FROM file_lines WHERE run_id = runs.run_id) AS stat_items,
        (SELECT count(*) FROM lone_games WHERE run_id = runs.run_id) AS games_without_lines,
        (SELECT count(*) FROM lone_lines WHERE run_id = runs.run_id) AS lines_without_game
    FROM (SELECT run_id FROM game_files UNION SELECT run_id FROM stat_files) AS runs
"""
