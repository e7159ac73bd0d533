"""DuckDB reference queries for cross-checking the output of the ingest jobs."""

from courtledger.sources.crosscheck_sql import (
    GAME_SIDE_COLUMNS,
    IS_FEATURED_NAME,
    LINE_COLUMNS,
    WITH_DOCUMENTS,
    WITH_RECORDS,
    render_per_metric,
)

_IS_SELECTED_GAME = """
    season = 2023 AND (home_team_id IN (FROM named_teams) OR visitor_team_id IN (FROM named_teams))
"""

_WITH_SELECTED_GAMES = f"""{WITH_RECORDS},
    named_teams AS (SELECT id FROM teams WHERE {IS_FEATURED_NAME}),
    chosen AS (SELECT * FROM all_games WHERE {_IS_SELECTED_GAME})
"""

FEATURED_TEAM_IDS = f"{WITH_DOCUMENTS} SELECT team_id FROM named_teams"

EXTRACTED_ITEMS = f"""{WITH_DOCUMENTS},
    chosen AS (SELECT game_id FROM page_games WHERE {_IS_SELECTED_GAME})
    SELECT 'game' AS kind, game_id AS item_id, game_id FROM chosen
    UNION ALL
    SELECT 'stat', stat_id, game_id FROM page_lines WHERE game_id IN (FROM chosen)
"""

SEASON_GAMES = f"{_WITH_SELECTED_GAMES} SELECT game_id, {GAME_SIDE_COLUMNS} FROM chosen"

SEASON_STAT_LINES = f"""{_WITH_SELECTED_GAMES}
    SELECT {LINE_COLUMNS} FROM all_lines WHERE game_id IN (SELECT game_id FROM chosen)
"""

_ITEM_DATE = r"""
    CASE WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d') AND date_text >= '0001'
        THEN try_cast(date_text AS DATE) END
"""

PAGE_GAMES = f"""{WITH_DOCUMENTS}
    SELECT page_id, item_index, game_id, season, {_ITEM_DATE} AS game_date, {GAME_SIDE_COLUMNS}
    FROM page_games
"""

PAGE_STAT_LINES = (
    f"{WITH_DOCUMENTS} SELECT page_id, item_index, {LINE_COLUMNS} FROM page_lines"
)

FILE_GAMES = f"{WITH_DOCUMENTS} SELECT game_id, {GAME_SIDE_COLUMNS} FROM file_games"

FILE_STAT_LINES = f"{WITH_DOCUMENTS} SELECT {LINE_COLUMNS} FROM file_lines"

CURRENT_GAMES = f"""{WITH_RECORDS}
    SELECT game_id, season, game_date, {GAME_SIDE_COLUMNS},
        make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM current_games
"""

CURRENT_STAT_LINES = f"""{WITH_RECORDS}
    SELECT {LINE_COLUMNS}, make_timestamp(epoch_us(fetched_at)) AS fetched_at FROM current_lines
"""

SEASON_CONTROL_TOTALS = f"""{WITH_RECORDS},
    landed AS (
        SELECT game_id, true AS is_game, 0 AS pts FROM all_games
        UNION ALL SELECT game_id, false, coalesce(pts, 0) FROM all_lines
    )
    SELECT season, count(*) FILTER (is_game) AS game_rows,
        count(DISTINCT game_id) FILTER (is_game) AS game_ids,
        count(*) FILTER (NOT is_game) AS stat_rows, sum(pts)::BIGINT AS pts
    FROM landed LEFT JOIN current_games USING (game_id)
    GROUP BY season
"""

LISTING_PROGRESS = f"""{WITH_DOCUMENTS},
    usable AS MATERIALIZED (
        SELECT DISTINCT ON (source, listing_id, page_cursor)
            source, listing_id, page_cursor, len(objects) AS items,
            CASE WHEN json_type(document, '$.meta.next_cursor') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.meta.next_cursor' AS BIGINT) END AS next_cursor
        FROM read_pages WHERE objects IS NOT NULL
        ORDER BY source, listing_id, page_cursor, fetched_at DESC, page_id DESC
    ),
    asked AS (
        SELECT source, listing_id, 0::BIGINT AS page_cursor FROM read_pages
        UNION
        SELECT source, listing_id, next_cursor
        FROM asked JOIN usable USING (source, listing_id, page_cursor)
        WHERE next_cursor IS NOT NULL
    )
    SELECT source, listing_id,
        CASE WHEN bool_or(usable.items IS NULL) THEN 'stopped'
            WHEN bool_or(next_cursor IS NULL) THEN 'complete' ELSE 'loop' END AS status,
        count(usable.items) AS pages, coalesce(sum(usable.items), 0)::BIGINT AS items,
        max(page_cursor) FILTER (usable.items IS NULL) AS resume_cursor
    FROM asked LEFT JOIN usable USING (source, listing_id, page_cursor)
    GROUP BY source, listing_id
"""


def _deduplicate_sources_sql(table: str, entity: str, key: str) -> str:
    return f"""
        SELECT DISTINCT ON ({key}) * FROM (
            SELECT *, '{table}' AS source, 2 AS trust FROM ({WITH_RECORDS} FROM all_{entity})
            UNION ALL BY NAME SELECT *, 1 AS trust FROM page_{entity}
            UNION ALL BY NAME SELECT *, 0 AS trust, landed_at AS fetched_at FROM file_{entity}
        )
        WHERE {key} IS NOT NULL
        ORDER BY {key}, fetched_at DESC, trust DESC, page_id DESC, run_id DESC, item_index DESC"""


CONSOLIDATED_GAMES = f"""{WITH_DOCUMENTS},
    sums AS (
        SELECT game_id, count(*) AS lines, {render_per_metric("sum({m})::BIGINT AS {m}")}
        FROM ({_deduplicate_sources_sql("stat_lines", "lines", "stat_id")}) GROUP BY game_id
    )
    SELECT game_id, source, make_timestamp(epoch_us(fetched_at)) AS fetched_at, season,
        coalesce(game_date, {_ITEM_DATE}) AS game_date, {GAME_SIDE_COLUMNS},
        coalesce(lines, 0) AS lines, pts, reb, ast, blk
    FROM ({_deduplicate_sources_sql("games", "games", "game_id")}) LEFT JOIN sums USING (game_id)
"""
