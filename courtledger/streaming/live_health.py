"""Hourly monitoring of the stat feed for volume, duplicates, and missing keys or metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.clock import epoch_hour_to_date, epoch_hour, hour_of_day
from courtledger.functions.metrics import METRICS
from courtledger.stored_tables import StoredTable
from courtledger.streaming.job import StreamJob
from courtledger.streaming.state import RunningSums
from courtledger.workspace import checkpoint

_VERSION_KEYS = ["id", "fetched_at"]


class HourlyFeedHealth(StreamJob):
    """Maintains health counts per UTC fetch hour. Duplicates are detected by id and fetch time."""

    tables = ("stat_lines",)

    _AMOUNTS = {
        "received": "copies",
        "repeated": "if(seen_before, copies, copies - 1)",
        "without_key": "without_key",
        "without_metrics": "without_metrics",
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._seen = StoredTable(
            spark, f"{path}/seen", "id bigint, fetched_at timestamp", "id"
        )
        self._hours = RunningSums(spark, f"{path}/hours", "hour bigint", self._AMOUNTS)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            *_VERSION_KEYS,
            "game.id IS NULL OR team.id IS NULL OR player.id IS NULL AS lacks_key",
            f"coalesce({', '.join(METRICS)}) IS NULL AS lacks_metrics",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the hourly counts first, so a retried batch never counts its own rows as seen.
        def update_counts_and_merge(seen: DataFrame) -> DataFrame:
            versions = checkpoint(_aggregate_versions(batch, seen))
            incoming = versions.filter("copies > 0").withColumn(
                "hour", epoch_hour("fetched_at")
            )
            self._hours.add(incoming, batch_id)
            return versions

        self._seen.update(batch, update_counts_and_merge)

    def result(self) -> DataFrame:
        hour = F.col("hour")
        return self._hours.read().select(
            epoch_hour_to_date(hour).alias("fetch_date"),
            hour_of_day(hour).alias("fetch_hour"),
            *self._AMOUNTS,
        )


def stream_hourly_feed_health(spark: SparkSession, archive: str) -> DataFrame:
    """Replay all archived stat lines and return the hourly health metrics."""
    return HourlyFeedHealth.over_archive(spark, archive)


def _aggregate_versions(batch: DataFrame, seen: DataFrame) -> DataFrame:
    new = batch.withColumn("is_new", F.lit(True))
    stored = seen.withColumn("is_new", F.lit(False))
    by_version = new.unionByName(stored, allowMissingColumns=True).groupBy(
        *_VERSION_KEYS
    )
    return by_version.agg(
        F.count_if("is_new").alias("copies"),
        F.bool_or(~F.col("is_new")).alias("seen_before"),
        F.count_if("lacks_key").alias("without_key"),
        F.count_if("lacks_metrics").alias("without_metrics"),
    )
