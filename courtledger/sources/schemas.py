"""Explicit schemas for the feed. Nothing is inferred, and unlisted fields are ignored."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from courtledger.functions.metrics import METRICS

_ID = LongType()
_NUMBER = IntegerType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _build_struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


# In game records, team ids and scores arrive as numbers or strings, so both are read as strings.
_SIDE = _build_struct(id=_TEXT, full_name=_TEXT)

TEAM = _build_struct(id=_ID, full_name=_TEXT)
GAME = _build_struct(
    id=_ID,
    home_team=_SIDE,
    home_team_score=_TEXT,
    visitor_team=_SIDE,
    visitor_team_score=_TEXT,
)
DATED_GAME = _build_struct(*GAME, season=_NUMBER, date=_TEXT)
STAT_LINE = _build_struct(
    id=_ID,
    game=_build_struct(id=_ID),
    team=_build_struct(id=_ID),
    player=_build_struct(id=_ID, last_name=_TEXT, first_name=_TEXT),
    **dict.fromkeys(METRICS, _NUMBER),
)
GAME_OF_LINE = _build_struct(STAT_LINE["game"])

# A response page holds its items in this field and the next page's cursor in ``meta``.
PAGE_ITEMS_FIELD = "data"
PAGE_META = _build_struct(meta=_build_struct(next_cursor=_ID))

# Archive table schemas: one row per record version, received response or landed file.
FETCHED_GAME = _build_struct(
    *GAME, season=_NUMBER, game_date=DateType(), fetched_at=_INSTANT
)
FETCHED_STAT_LINE = _build_struct(*STAT_LINE, fetched_at=_INSTANT)
FETCHED_PAGE = _build_struct(
    page_id=_ID, listing_id=_ID, page_cursor=_ID, fetched_at=_INSTANT, body=_TEXT
)
LANDED_FILE = _build_struct(run_id=_ID, landed_at=_INSTANT, body=_TEXT)
