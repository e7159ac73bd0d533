"""Streaming ingestion of stat pages into a table of the latest stat lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions import json_text
from courtledger.operators.records import flat_lines
from courtledger.plans.ingest.upserts import upsert
from courtledger.plans.quality.documents import document_status
from courtledger.sources import schemas
from courtledger.stored_tables import StoredTable
from courtledger.streaming.job import StreamJob
from courtledger.workspace import checkpoint, measured

# Among items with the same id, the latest is the one that sorts highest on these columns.
_RECENCY_COLUMNS = ("fetched_at", "page_id", "item_index")

_LINES_SCHEMA = """
    stat_id bigint, game_id bigint, team_id bigint, player_id bigint, player_last_name string,
    player_first_name string, pts int, reb int, ast int, blk int,
    fetched_at timestamp, page_id bigint, item_index int
"""
_QUARANTINE_SCHEMA = """
    page_id bigint, listing_id bigint, page_cursor bigint, fetched_at timestamp, body string,
    status string
"""
_PAGES_PER_RANGE = 1024


class StatPageIngest(StreamJob):
    """Upserts the latest version of each stat line and quarantines unparseable pages."""

    tables = ("stat_pages",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._lines = StoredTable(spark, f"{path}/lines", _LINES_SCHEMA, "stat_id")
        self._quarantine = StoredTable(
            spark, f"{path}/quarantine", _QUARANTINE_SCHEMA, "page_id", _PAGES_PER_RANGE
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        items = json_text.items(
            F.col("body"), schemas.STAT_LINE, schemas.PAGE_ITEMS_FIELD
        )
        body_if_invalid = F.when(F.col("items").isNull(), F.col("body"))
        return pages.withColumn("items", items).withColumn("body", body_if_invalid)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_invalid = F.col("items").isNull()
        pages, stats = measured(checkpoint, batch, unreadable=F.count_if(is_invalid))
        if stats["unreadable"]:
            status = document_status(F.col("body"), F.array_size("items"))
            invalid_pages = pages.filter(is_invalid).withColumn("status", status)
            upsert(self._quarantine, invalid_pages.drop("items"))
        item = F.posexplode("items").alias("item_index", "item")
        items = pages.select("fetched_at", "page_id", item).select(
            *_RECENCY_COLUMNS, "item.*"
        )
        upsert(
            self._lines,
            flat_lines(items, *_RECENCY_COLUMNS).filter("stat_id IS NOT NULL"),
            _RECENCY_COLUMNS,
        )

    def result(self) -> DataFrame:
        return self._lines.read().drop("fetched_at", "item_index")

    def quarantine(self) -> DataFrame:
        """Return all quarantined pages with their raw body and ``status``."""
        return self._quarantine.read()


def stream_stat_pages_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Replay all archived stat pages and return the latest version of each stat line."""
    return StatPageIngest.over_archive(spark, archive)
