"""Shared DuckDB CTEs and SQL helpers that read the feed for the jobs' ``crosscheck_sql`` modules.

Those modules define each job's expected output on an independent engine, favouring simple SQL over
scalability. Tests run them against views named after the archive tables and compare the results.
"""

METRICS = ("pts", "reb", "ast", "blk")

TOTALS = """
    sum(pts)::BIGINT AS pts_tot, sum(reb)::BIGINT AS pts_reb,
    sum(ast)::BIGINT AS pts_ast, sum(blk)::BIGINT AS pts_blk
"""
GAME_SIDE_COLUMNS = """
    home_team_id, home_team_name, home_team_score,
    visitor_team_id, visitor_team_name, visitor_team_score
"""
LINE_COLUMNS = """
    stat_id, game_id, team_id, player_id, player_last_name, player_first_name, pts, reb, ast, blk
"""
IS_FEATURED_NAME = """
    full_name IN ('Avrenholt Herons', 'Korrowmere Lanterns', 'Tessaquil Otters', 'Pellundra Kites')
"""
IS_FEATURED_ID = "team_id IN (1, 14, 17, 24)"


def render_per_metric(template: str, separator: str = ", ") -> str:
    """Render ``template`` with each metric name as ``{m}`` and join the results."""
    return separator.join(template.format(m=metric) for metric in METRICS)


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that parses the string expression ``expr`` as an integer, or null if invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast(trim({expr}) AS {sql_type}) END"


def _json_integer(path: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type(item, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({_json_text(path)} AS {sql_type}) END"


def _json_text(path: str) -> str:
    return f"json_extract_string(item, '$.{path}')"


# DuckDB also accepts trailing commas, NaN and Infinity, which standard JSON does not.
_STANDARD_JSON = r"""
    CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) THEN body END
"""


def _documents_sql(table: str, array_path: str) -> str:
    return f"""
        read_{table} AS (
            SELECT *, CASE WHEN json_type(document, '{array_path}') = 'ARRAY' THEN list_filter(
                json_extract(document, '{array_path}[*]'), lambda x: json_type(x) = 'OBJECT'
            ) END AS objects
            FROM (SELECT *, '{table}' AS source, {_STANDARD_JSON} AS document FROM {table})
        ),
        {table}_items AS (
            SELECT * EXCLUDE (body, document, objects), unnest(objects) AS item,
                (generate_subscripts(objects, 1) - 1)::INT AS item_index
            FROM read_{table}
        )"""


def _game_items_sql(table: str) -> str:
    side_cols = ", ".join(
        f"""{parse_integer_sql(_json_text(f"{venue}_team.id"))} AS {venue}_team_id,
            {_json_text(f"{venue}_team.full_name")} AS {venue}_team_name,
            {_json_text(f"{venue}_team_score")} AS {venue}_team_score"""
        for venue in ("home", "visitor")
    )
    return f"""
        SELECT *, {_json_integer("id")} AS game_id, {_json_integer("season", "INT")} AS season,
            {_json_text("date")} AS date_text, {side_cols}
        FROM {table}_items"""


def _stat_items_sql(table: str) -> str:
    metric_cols = ", ".join(
        f"{_json_integer(metric, 'INT')} AS {metric}" for metric in METRICS
    )
    return f"""
        SELECT *, {_json_integer("id")} AS stat_id, {_json_integer("game.id")} AS game_id,
            {_json_integer("team.id")} AS team_id, {_json_integer("player.id")} AS player_id,
            {_json_text("player.last_name")} AS player_last_name,
            {_json_text("player.first_name")} AS player_first_name, {metric_cols}
        FROM {table}_items"""


def game_sides_sql(games: str) -> str:
    """Build a subquery that unpivots flattened ``games`` into sides with a non-null team ID."""
    union_sql = " UNION ALL ".join(
        f"""SELECT *, '{venue}' AS venue, {venue}_team_id AS team_id,
                {venue}_team_name AS team_name, {venue}_team_score AS team_score
            FROM {games} WHERE {venue}_team_id IS NOT NULL"""
        for venue in ("home", "visitor")
    )
    return f"({union_sql})"


def ranked_lines_sql(lines: str) -> str:
    """Build a subquery that ranks flattened ``lines`` with a non-null team ID on each metric."""
    rank_cols = render_per_metric(
        """(rank() OVER (PARTITION BY game_id, team_id
            ORDER BY {m} DESC NULLS LAST, player_last_name ASC NULLS FIRST))::INT AS {m}_rank"""
    )
    return f"(SELECT *, {rank_cols} FROM {lines} WHERE team_id IS NOT NULL)"


WITH_RECORDS = f"""
    WITH RECURSIVE all_games AS (
        SELECT id AS game_id, season, game_date, fetched_at,
            {parse_integer_sql("home_team.id")} AS home_team_id,
            home_team.full_name AS home_team_name, home_team_score,
            {parse_integer_sql("visitor_team.id")} AS visitor_team_id,
            visitor_team.full_name AS visitor_team_name, visitor_team_score,
            {parse_integer_sql("home_team_score", "INT")} AS home_points,
            {parse_integer_sql("visitor_team_score", "INT")} AS visitor_points
        FROM games
    ),
    all_lines AS (
        SELECT id AS stat_id, game.id AS game_id, team.id AS team_id, player.id AS player_id,
            player.last_name AS player_last_name, player.first_name AS player_first_name,
            pts, reb, ast, blk, fetched_at
        FROM stat_lines
    ),
    current_games AS (
        SELECT DISTINCT ON (game_id) * FROM all_games ORDER BY game_id, fetched_at DESC
    ),
    current_lines AS (
        SELECT DISTINCT ON (stat_id) * FROM all_lines ORDER BY stat_id, fetched_at DESC
    ),
    placed_lines AS (
        SELECT l.*, g.season, g.game_date FROM current_lines l JOIN current_games g USING (game_id)
    ),
    results AS (
        SELECT game_id, season, game_date, venue, team_id,
            if(venue = 'home', visitor_team_id, home_team_id) AS opponent_id,
            if(venue = 'home', home_points, visitor_points)::BIGINT AS own,
            if(venue = 'home', visitor_points, home_points)::BIGINT AS other
        FROM {game_sides_sql("current_games")}
        WHERE home_team_id <> visitor_team_id AND home_points <> visitor_points
            AND home_points >= 0 AND visitor_points >= 0
    )
"""

WITH_DOCUMENTS = f"""
    WITH RECURSIVE {_documents_sql("team_pages", "$.data")},
    {_documents_sql("game_pages", "$.data")},
    {_documents_sql("stat_pages", "$.data")},
    {_documents_sql("game_files", "$")},
    {_documents_sql("stat_files", "$")},
    read_pages AS (
        FROM read_team_pages UNION ALL FROM read_game_pages UNION ALL FROM read_stat_pages
    ),
    page_games AS ({_game_items_sql("game_pages")}),
    file_games AS ({_game_items_sql("game_files")}),
    page_lines AS ({_stat_items_sql("stat_pages")}),
    file_lines AS ({_stat_items_sql("stat_files")}),
    named_teams AS (
        SELECT DISTINCT team_id
        FROM (
            SELECT {_json_integer("id")} AS team_id, {_json_text("full_name")} AS full_name
            FROM team_pages_items
        )
        WHERE team_id IS NOT NULL AND {IS_FEATURED_NAME}
    )
"""
