"""Manage intermediate results, stored in the cluster's shared folder to survive executor loss.

They are deleted when the enclosing ``scratch_scope`` exits, or at process exit if there is none.
Only folders created by this module are ever deleted.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALISE_INTERVAL = 7

_log = logging.getLogger(__name__)

_process_scope = ExitStack()
_scope = ContextVar("scratch_scope", default=_process_scope)
atexit.register(_process_scope.close)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="courtledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    folder = f"{shared_folder(spark)}/courtledger-{purpose}-{uuid.uuid4().hex}"
    _log.info("Writing to %s", folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path like ``new_folder_path``, but delete it when the current scope exits."""
    folder = f"{shared_folder(spark)}/courtledger-{purpose}-{uuid.uuid4().hex}"
    _register_cleanup(spark, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_cleanup(
        df.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


def scratch_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``df`` as temporary Parquet, so that reads can prune columns and partitions."""
    folder = scratch_folder(df.sparkSession, "scratch")
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate results created inside this block on exit.

    Yields a ``scratch_table`` bound to the enclosing scope, for data that must outlive the block.
    """
    outer_scratch_table = partial(copy_context().run, scratch_table)
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield outer_scratch_table


def get_lineage_truncator(iteration: int) -> Callable[[DataFrame], DataFrame]:
    """Return the function that truncates a loop state's lineage after ``iteration`` (zero-based).

    A checkpoint is faster, but inherits the size estimate of its plan. Every join multiplies these
    estimates, so in a loop they soon have millions of digits and query planning stalls. Every few
    iterations the state is therefore written as a table, whose size Spark takes from its files.
    """
    return scratch_table if (iteration + 1) % _MATERIALISE_INTERVAL == 0 else checkpoint


def measured[T](
    action: Callable[[DataFrame], T], df: DataFrame, /, **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Run ``action(df)`` and return its result with the ``metrics`` observed in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return action(df.observe(observation, *metric_columns)), observation.get


def _register_cleanup(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())

    def delete_folder() -> None:
        try:
            fs.delete(path, True)
        except (Py4JError, OSError):
            _log.warning("Could not remove %s", folder)

    _scope.get().callback(delete_folder)
