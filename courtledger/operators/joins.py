"""Size-aware join helpers that broadcast a DataFrame only after measuring it."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from courtledger.workspace import checkpoint, measured

BROADCAST_BYTES_KEY = "spark.courtledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_BYTES_PER_ROW, _BYTES_PER_COLUMN = 32, 8
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``rows`` in a join's hash table."""
    # A struct is stored as a nested row, which is much larger than its string representation.
    structs = [
        field.dataType
        for field in rows.schema
        if isinstance(field.dataType, StructType)
    ]
    fixed_width = sum(
        _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(schema)
        for schema in (rows.schema, *structs)
    )
    variable_widths = [
        f"octet_length(string(`{field.name}`))"
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return F.expr(
        " + ".join(f"nvl(sum({width}), 0)" for width in (fixed_width, *variable_widths))
    )


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a size from ``estimate_size_bytes`` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def apply_join_hint(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the limit, otherwise a sort-merge join."""
    return (
        F.broadcast(rows)
        if can_broadcast(rows.sparkSession, size_bytes)
        else shuffled(rows)
    )


def broadcast_if_small(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the measured size is within the limit.

    Larger inputs use a sort-merge join, where adaptive execution splits skewed partitions.
    """
    rows, stats = measured(materialize, rows, size=estimate_size_bytes(rows))
    return apply_join_hint(rows, stats["size"])


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``rows``; a broadcast hint on the other side takes precedence.

    Spark auto-broadcasts a side that it estimates to be small. That estimate is based on compressed
    file sizes and ignores rows added by generators, so it can be a hundred times too low.
    """
    return rows.hint("merge")


def prepare_for_skew_join(dimension: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame for a join whose other side may be skewed.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, and a
    DataFrame that was just grouped by the join key would otherwise skip that shuffle.
    """
    return dimension.hint("rebalance")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
