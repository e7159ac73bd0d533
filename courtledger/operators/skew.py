"""Detect and isolate skewed keys to avoid straggler tasks.

A window is the cheapest way to compute across a group's rows, but it sends the whole group to one
task. The operators therefore detect skewed groups first, use windows for the non-skewed ones, and
distribute only the skewed ones across tasks. Both paths return the same rows.
"""

import logging
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.joins import (
    apply_join_hint,
    estimate_size_bytes,
    join_null_safe,
)
from courtledger.workspace import checkpoint, measured

SKEW_THRESHOLD_KEY = "spark.courtledger.crowdedGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 100_000
ROWS_PER_TASK_KEY = "spark.courtledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Expected sample size for a group at the threshold, which gives estimates accurate to about 10%.
_GROUP_SAMPLE_SIZE = 100
# Value frequency limits are low, so they have to use a smaller sample and a coarser estimate.
_VALUE_SAMPLE_SIZE = 6

_log = logging.getLogger(__name__)

Step = Callable[[DataFrame, bool], DataFrame]


class ValueFrequencyLimit(NamedTuple):
    """A ``limit`` on the number of rows in a group that share a value in ``column``."""

    column: str
    limit: int


class SplitRows(NamedTuple):
    """Rows split into non-skewed groups (``ordinary``) and skewed groups (``crowded``), if any."""

    ordinary: DataFrame
    crowded: DataFrame | None

    def map(self, transform: Step) -> "SplitRows":
        """Return ``transform(ordinary, False)`` and ``transform(crowded, True)`` as a new split."""
        unskewed = transform(self.ordinary, False)
        return SplitRows(
            unskewed, None if self.crowded is None else transform(self.crowded, True)
        )

    def together(self) -> DataFrame:
        """Return the union of the non-skewed and skewed rows."""
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )

    def apply(self, transform: Step) -> DataFrame:
        """Return the union of ``transform(ordinary, False)`` and ``transform(crowded, True)``."""
        return self.map(transform).together()


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is considered skewed."""
    return int(spark.conf.get(SKEW_THRESHOLD_KEY, str(DEFAULT_SKEW_THRESHOLD_ROWS)))


def split_skewed_groups(
    rows: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    limit: int | None = None,
    alike: ValueFrequencyLimit | None = None,
) -> SplitRows:
    """Split off groups estimated to exceed ``limit`` rows, by default ``get_skew_threshold``.

    Sizes are estimated eagerly by sampling the key columns, with minimal shuffle. The estimate only
    selects a group's execution path; every row ends up in exactly one of the two parts. If ``rows``
    is expensive to compute, pass a cheaper DataFrame with at least as many rows per key as
    ``sized_by``. A group that exceeds the ``alike`` frequency limit is skewed regardless of size.
    """
    limit = limit or get_skew_threshold(rows.sparkSession)
    detected_keys = _find_skewed_keys(
        rows if sized_by is None else sized_by, keys, limit, alike
    )
    skewed_keys, stats = measured(
        checkpoint, detected_keys, size=estimate_size_bytes(detected_keys)
    )
    if not stats["size"]:
        return SplitRows(rows, None)
    _log.info(
        "Spreading the groups of %s that have more than about %d rows", keys, limit
    )
    if sized_by is not None:
        rows = checkpoint(rows)
    skewed_keys = apply_join_hint(skewed_keys, stats["size"])
    return SplitRows(
        ordinary=join_null_safe(rows, skewed_keys, keys, "left_anti"),
        crowded=join_null_safe(rows, skewed_keys, keys, "left_semi"),
    )


def repartition_groups(
    rows: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> SplitRows:
    """Split off skewed groups and repartition the rest by ``keys`` into bounded-size partitions.

    Later aggregations, windows and joins on ``keys`` reuse this shuffle. Spark sizes its tasks by
    compressed bytes, a poor proxy for sort or hash table memory, and never exceeds the shuffle
    partition count. Here the partition count is derived from the row count and ``ROWS_PER_TASK_KEY``.
    """
    spark = rows.sparkSession
    split = split_skewed_groups(rows, keys, sized_by)
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    num_partitions = math.ceil(
        (rows if sized_by is None else sized_by).count() / rows_per_task
    )
    if num_partitions <= 1:
        return split._replace(ordinary=split.ordinary.repartition(*keys))
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    return split._replace(ordinary=split.ordinary.repartition(num_partitions, *keys))


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], limit: int, alike: ValueFrequencyLimit | None
) -> DataFrame:
    """Detect skewed keys from disjoint group size and value frequency samples, drawn in one pass."""
    group_sample_size = min(limit, _GROUP_SAMPLE_SIZE)
    fraction = group_sample_size / limit
    sample_expr = f"array({group_sample_size}, NULL)"
    if alike is not None:
        value_sample_size = min(alike.limit, _VALUE_SAMPLE_SIZE)
        sample_expr = f"if(_draw < {fraction}D, {sample_expr}, array({value_sample_size}, hash(`{alike.column}`)))"
        fraction += value_sample_size / alike.limit
    sampled = rows.withColumn("_draw", F.rand(seed=0)).filter(F.col("_draw") < fraction)
    tagged = sampled.selectExpr(
        *keys, f"{sample_expr}[0] AS _expected", f"{sample_expr}[1] AS _likes"
    )
    return (
        tagged.groupBy(*tagged.columns)
        .count()
        .filter("count > _expected")
        .select(*keys)
    )
