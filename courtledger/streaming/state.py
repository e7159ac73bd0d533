"""Incremental sums over versioned records: compute each batch's changes and apply them exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtledger.operators.records import get_latest_records
from courtledger.stored_tables import StoredTable
from courtledger.workspace import checkpoint


def merge_versions(
    table: StoredTable, batch: DataFrame, on_change: Callable[[DataFrame], None]
) -> None:
    """Upsert a batch of record versions into ``table``, first passing the changes to ``on_change``.

    A new latest version has ``sign`` 1, and the version it supersedes has ``sign`` -1. Duplicates
    and stale, late-arriving versions produce no change rows. The table is committed last, so after
    a restart ``on_change`` either receives the same rows again or has already processed them.
    """

    def merge(versions: DataFrame) -> DataFrame:
        # Both windows share one sort, which puts each key's stored version last.
        record = F.struct(*batch.columns)
        order_by = ("is_new", "fetched_at")
        window = Window.partitionBy(*table.placed_key).orderBy(*map(F.desc, order_by))
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        stored_record = F.when(~F.col("is_new") & F.col(table.key).isNotNull(), record)
        with_stored = versions.withColumn(
            "old", F.last(stored_record).over(full_window)
        )
        candidates = with_stored.filter(
            "NOT is_new OR old IS NULL OR fetched_at > old.fetched_at"
        )
        latest = checkpoint(
            get_latest_records(candidates, *table.placed_key, by=order_by)
        )

        changed = latest.filter("is_new").select(record.alias("new"), "old")
        changelog = changed.selectExpr("stack(2, 1, new, -1, old) AS (sign, version)")
        on_change(changelog.filter("version IS NOT NULL").select("sign", "version.*"))
        return latest

    table.update(batch, merge, versions_by=("fetched_at",))


class RunningSums:
    """A stored table of counters per key.

    ``keys`` is a DDL schema whose first column is the integer key used for range partitioning.
    ``amounts`` maps each counter to a SQL expression for its increment per input row.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: str, amounts: Mapping[str, str]
    ):
        schema = ", ".join([keys, *(f"{name} bigint" for name in amounts)])
        self._keys = StructType.fromDDL(keys).names
        self._amounts = amounts
        self._table = StoredTable(spark, path, schema, self._keys[0])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the increments from ``rows`` to the counters, unless the batch was already applied."""
        increments = [f"{expr} AS {name}" for name, expr in self._amounts.items()]
        deltas = checkpoint(self._summed(rows.selectExpr(*self._keys, *increments)))
        self._table.update(
            deltas, lambda old: self._summed(old.unionByName(deltas)), batch_id
        )

    def read(self) -> DataFrame:
        """Return all counters for each key that has at least one non-zero counter."""
        return self._table.read()

    def _summed(self, rows: DataFrame) -> DataFrame:
        sums = [F.expr(f"nvl(sum({name}), 0) AS {name}") for name in self._amounts]
        any_nonzero = " OR ".join(f"{name} <> 0" for name in self._amounts)
        return rows.groupBy(*self._keys).agg(*sums).filter(any_nonzero)
