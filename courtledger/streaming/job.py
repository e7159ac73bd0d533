"""Base class for streaming jobs with a working directory, checkpointing and idempotent batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtledger.streaming.inbox import replay
from courtledger.workspace import new_folder_path, scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and all of its tables under ``path``.

    When restarted with the same path, it resumes from the checkpoint. Spark then replays the
    unfinished micro-batch, so ``apply`` must be idempotent.
    """

    tables: tuple[str, ...]
    """The feed tables that the job reads, in the same order as its input streams."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the inputs into one stream for ``apply``, using stateless transformations."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its stored table, as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every ``interval``, or uses ``availableNow`` if omitted."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(*streams).writeStream.foreachBatch(process_batch)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self._folder}/progress"
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @classmethod
    def over_archive(cls, spark: SparkSession, archive: str) -> DataFrame:
        """Replay the entire archive through a new job and return the result."""
        job = cls(spark, new_folder_path(spark, cls.__name__))
        with scratch_scope():
            return job.catch_up(
                *(replay(spark, archive, table) for table in cls.tables)
            )
