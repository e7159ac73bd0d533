"""Builders for small test feeds. All teams, players and documents built here are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtledger.sources.archive import TABLE_SCHEMAS

OPENING_DAY = date(2023, 10, 20)
_FIRST_FETCH_TIME = datetime(2023, 10, 20, 12, tzinfo=timezone.utc)


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after noon UTC on opening day."""
    return _FIRST_FETCH_TIME + timedelta(hours=hours)


def date_on_day(day: int) -> date:
    """Return the date ``day`` days after opening day."""
    return OPENING_DAY + timedelta(days=day)


def game(
    game_id,
    home=1,
    visitor=14,
    scores=(90, 80),
    season=2023,
    day=0,
    hour=0,
    **overrides,
):
    """Build a fetched game record."""
    row = {
        "id": game_id,
        "home_team": {"id": str(home), "full_name": f"Team {home}"},
        "home_team_score": str(scores[0]),
        "visitor_team": {"id": str(visitor), "full_name": f"Team {visitor}"},
        "visitor_team_score": str(scores[1]),
        "season": season,
        "game_date": date_on_day(day),
        "fetched_at": timestamp_at_hour(hour),
    }
    return row | overrides


def line(
    line_id, game_id=1, team=1, player=None, name=("Ada", "Berg"), hour=0, **metrics
):
    """Build a fetched stat line. The player id defaults to ``line_id`` and all metrics to zero."""
    player_id = line_id if player is None else player
    row = {
        "id": line_id,
        "game": {"id": game_id},
        "team": {"id": team},
        "player": {"id": player_id, "last_name": name[1], "first_name": name[0]},
        "fetched_at": timestamp_at_hour(hour),
    }
    return row | {"pts": 0, "reb": 0, "ast": 0, "blk": 0} | metrics


def item(row: dict, **extra) -> dict:
    """Convert a game or stat line record to the feed's payload format."""
    payload = {
        name: value
        for name, value in row.items()
        if name not in ("fetched_at", "game_date")
    }
    if row.get("game_date"):
        payload["date"] = row["game_date"].isoformat()
    return payload | extra


def make_page(
    page_id, items=(), next_cursor=None, listing=1, cursor=0, hour=0, **overrides
):
    """Build a response page record with ``items`` in its JSON body."""
    body = json.dumps({"data": list(items), "meta": {"next_cursor": next_cursor}})
    row = {"page_id": page_id, "listing_id": listing, "page_cursor": cursor}
    return row | {"fetched_at": timestamp_at_hour(hour), "body": body} | overrides


def make_landed_file(run_id: int, body: str | None) -> dict:
    """Build a landed file record."""
    return {"run_id": run_id, "landed_at": timestamp_at_hour(run_id), "body": body}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the archive table ``name``."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, via Arrow so that no Python worker is needed to read it."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet_file(path: Path, name: str, rows: list[dict]) -> None:
    """Write ``rows`` of the archive table ``name`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write an archive and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
