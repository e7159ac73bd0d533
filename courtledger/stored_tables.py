"""Parquet tables that are updated incrementally and persist between runs.

A table is range-partitioned on a non-null integer key, and a range is split when it exceeds its row
limit. A batch reads and writes only the ranges that contain its keys, so its cost does not depend
on the size or age of the table. Concurrent writers to the same table are not supported.
"""

import logging
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Collection
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtledger.functions.expressions import array_literal
from courtledger.operators.joins import (
    apply_join_hint,
    estimate_size_bytes,
    join_null_safe,
)
from courtledger.operators.records import get_latest_records
from courtledger.sources.filesystem import Folder
from courtledger.workspace import checkpoint, measured, scratch_scope

RANGE_SETTING = "spark.courtledger.rowsPerRange"
ROWS_PER_RANGE = 32_768

# Above this many ranges, the row limit per range is raised to keep the commit file small.
_MAX_RANGES = 32_768
# Number of keys sampled per full range to estimate range sizes and choose split points.
_SAMPLED_KEYS = 64
_LOWEST_KEY = -(1 << 63)
_RANGES_PER_TASK = 4
# Above this many versions per key, deduplicating first is worth the extra shuffle.
_MANY_VERSIONS = 2

_LAYOUT_FILE = "_layout.json"
_COMMIT_FILES = ("_commit-even.json", "_commit-odd.json")

_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    """A table snapshot. ``copies`` maps each range's lower bound to its active copy."""

    version: int
    batch_id: int
    largest_load: int
    copies: dict[int, int]


class _RangePlan(NamedTuple):
    """The split points for a write, and the hot keys that exceed the row limit on their own."""

    cuts: set[int]
    crowded_keys: list[int]


class StoredTable:
    """A range-partitioned Parquet table with atomic updates.

    Each range has two subdirectories, ``copy=0`` and ``copy=1``. An update writes the inactive one,
    then a commit file that lists the new active copies. The two commit files also alternate, so no
    file in the current snapshot is ever overwritten. Because the directory also contains the
    inactive copies, the table must be read through this class.

    A range holds up to about ``rows_per_range`` rows (by default the ``RANGE_SETTING`` config
    value), but the rows of a single key are never split across ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        rows_per_range: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._limit = rows_per_range or int(
            spark.conf.get(RANGE_SETTING, str(ROWS_PER_RANGE))
        )
        self.key = key
        self.placed_key = ["range", "copy", key]
        if self._folder.read_note(_LAYOUT_FILE) is None:
            if self._folder.names() not in ([], [_LAYOUT_FILE]):
                raise ValueError(
                    f"{path} is in use but has no readable {_LAYOUT_FILE}."
                )
            self._folder.write_note(
                _LAYOUT_FILE, {"key": key, "schema": self._schema.jsonValue()}
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at ``path``."""
        layout = Folder(spark, path).read_note(_LAYOUT_FILE)
        if layout is None:
            raise FileNotFoundError(f"{path} holds no stored table.")
        return cls(spark, path, StructType.fromJson(layout["schema"]), layout["key"])

    def read(self) -> DataFrame:
        """Read the latest snapshot. The DataFrame remains valid through one more update."""
        commit = self._last_commit()
        return self._read(commit, commit.copies)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        commit = self._last_commit()
        with scratch_scope():
            df, stats = measured(checkpoint, df, rows=F.count("*"))
            splits = self._forecast(commit, self._once_each(df), stats["rows"]).cuts
            output = self._placed(commit, splits, df)
            self._rewrite(commit, commit.copies, output, stats["rows"], commit.batch_id)

    def update(
        self,
        updates: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        versions_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Replace the rows for the keys in ``updates`` and return those keys' committed rows.

        ``merge`` receives the existing rows for those keys and returns their replacements. Pass
        ``batch_id`` to make the update idempotent: it is skipped if that batch or a later one has
        already been committed.

        With ``versions_by``, ``updates`` contains full rows, and only the latest row per key by
        those columns matters. ``merge`` then receives these rows, flagged ``is_new``, plus all
        existing rows in their ranges, already partitioned for the write. It must return the full
        new contents of those ranges, including the ``placed_key`` columns. A window partitioned by
        those columns needs no additional shuffle.
        """
        commit = self._last_commit()
        counts = (
            self._once_each(updates)
            if versions_by
            else updates.groupBy(self.key).count()
        )
        key_weights, stats = measured(
            self._sampled if versions_by else checkpoint,
            counts,
            rows=F.expr("nvl(sum(count), 0)"),
            keys=F.approx_count_distinct(self.key),
            ranges=F.collect_set(self._range(commit.copies)),
            size=estimate_size_bytes(counts.select(self.key)),
        )
        all_keys = counts if versions_by else key_weights
        update_keys = apply_join_hint(all_keys.select(self.key), stats["size"])
        affected = set(stats["ranges"])
        unaffected = commit.copies.keys() - affected

        def join_on_key(df: DataFrame, how: str) -> DataFrame:
            return join_null_safe(df, update_keys, [self.key], how)

        if batch_id is None or batch_id > commit.batch_id:
            stored = self._read(commit, affected)
            key_weights = key_weights.union(self._once_each(stored))
            splits, hot_keys = self._forecast(commit, key_weights, stats["rows"])
            if versions_by:
                deduplicate_all = stats["rows"] > _MANY_VERSIONS * stats["keys"]
                new = self._thinned(updates, versions_by, hot_keys, deduplicate_all)
                old = stored.withColumn("is_new", F.lit(False))
                df = old.unionByName(new.withColumn("is_new", F.lit(True)))
                output = merge(
                    self._placed(
                        commit, splits, df, self._tasks(len(affected | splits))
                    )
                )
            else:
                merged = merge(join_on_key(stored, "left_semi")).select(
                    *self._schema.names
                )
                output = self._placed(
                    commit, splits, merged.union(join_on_key(stored, "left_anti"))
                )
            last_batch_id = commit.batch_id if batch_id is None else batch_id
            commit = self._rewrite(
                commit, affected, output, stats["rows"], last_batch_id
            )
        return join_on_key(
            self._read(commit, commit.copies.keys() - unaffected), "left_semi"
        )

    def _thinned(
        self,
        df: DataFrame,
        order_by: tuple[str, ...],
        hot_keys: list[int],
        deduplicate_all: bool,
    ) -> DataFrame:
        """Keep only the latest version of each hot key, or of every key if ``deduplicate_all``."""
        if deduplicate_all:
            return get_latest_records(df, self.key, by=order_by)
        if not hot_keys:
            return df
        is_hot_key = F.col(self.key).isin(hot_keys).eqNullSafe(True)
        latest = get_latest_records(df.filter(is_hot_key), self.key, by=order_by)
        return df.filter(~is_hot_key).union(latest)

    def _tasks(self, num_ranges: int) -> int:
        """Return the task count: one per range if cores allow, otherwise a few ranges per task."""
        cores = self._spark.sparkContext.defaultParallelism
        return max(1, min(num_ranges, cores), math.ceil(num_ranges / _RANGES_PER_TASK))

    def _placed(
        self,
        previous: _Commit,
        splits: Collection[int],
        df: DataFrame,
        num_tasks: int | None = None,
    ) -> DataFrame:
        """Assign each row its ``range`` and target ``copy``, and repartition by range."""
        starts = {_LOWEST_KEY, *previous.copies, *splits}
        df = df.withColumn("range", self._range(starts))
        df = (
            df.repartition(num_tasks, "range")
            if num_tasks
            else df.hint("rebalance", "range")
        )
        # List both cases explicitly: Spark's writer adds another sort if ``copy`` is a constant.
        on_copy_0 = {start for start, copy in previous.copies.items() if copy == 0}
        range_col = F.col("range")
        inactive = F.when(range_col.isin(on_copy_0), 1).when(
            range_col.isin(starts - on_copy_0), 0
        )
        return df.withColumn("copy", inactive)

    def _rewrite(
        self,
        previous: _Commit,
        affected_ranges: Collection[int],
        df: DataFrame,
        num_rows: int,
        batch_id: int,
    ) -> _Commit:
        """Replace ``affected_ranges`` with the already partitioned ``df`` and commit."""
        copies = previous.copies
        largest_load = max(previous.largest_load, num_rows)
        df = df.select(*self._schema.names, "range", "copy")
        _, stats = measured(self._write, df, ranges=F.collect_set("range"))

        retained = {
            start: copy
            for start, copy in copies.items()
            if start not in affected_ranges
        }
        written = {start: int(copies.get(start) == 0) for start in stats["ranges"]}
        if written.keys() & retained.keys():
            raise ValueError(
                "The revised rows have keys in ranges that were not touched."
            )
        commit = _Commit(
            previous.version + 1, batch_id, largest_load, retained | written
        )
        self._folder.write_note(_COMMIT_FILES[commit.version % 2], commit._asdict())
        _log.info(
            "%s: wrote %d ranges and kept %d",
            self._folder.path,
            len(written),
            len(retained),
        )
        return commit

    def _once_each(self, df: DataFrame) -> DataFrame:
        return df.select(self.key, F.lit(1).alias("count"))

    def _sampled(self, keys: DataFrame) -> DataFrame:
        """Sample ``keys`` for range size estimation, with the sampling weight in ``count``."""
        weight = max(1, self._limit // _SAMPLED_KEYS)
        return checkpoint(
            keys.sample(1 / weight, seed=1).withColumn("count", F.lit(weight))
        )

    def _forecast(
        self, previous: _Commit, weights: DataFrame, num_rows: int
    ) -> _RangePlan:
        """Use the key ``weights`` to find hot keys and split oversized ranges into half-full ones."""
        starts = sorted(previous.copies)
        largest_load = max(previous.largest_load, num_rows)
        limit = max(
            self._limit * (1 + len(starts) // _MAX_RANGES), largest_load // _MAX_RANGES
        )
        cap = min(limit, _SAMPLED_KEYS)
        sample_df = weights.filter(F.rand(seed=0) * limit < F.col("count") * cap)
        step = -(-cap // 2)
        sample = sorted(key for key, _ in sample_df.collect() if key is not None)
        splits = set()
        for _, keys in groupby(sample, lambda key: bisect_right(starts, key)):
            if len(range_keys := list(keys)) > cap:
                splits.update(range_keys[step::step])
        return _RangePlan(
            splits, [key for key, count in Counter(sample).items() if count > cap]
        )

    def _range(self, starts: Collection[int]) -> Column:
        """Binary search ``starts`` for the largest value less than or equal to each row's key."""
        bounds = array_literal(sorted({_LOWEST_KEY, *starts}), "array<bigint>")
        steps = F.lit([1 << bit for bit in range(len(starts).bit_length(), -1, -1)])

        def advance(idx: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, idx + step) <= F.col(self.key), idx + step
            ).otherwise(idx)

        return bounds[F.aggregate(steps, F.lit(0), advance)]

    def _write(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("range", "copy").parquet(self._folder.path)

    def _read(self, commit: _Commit, starts: Collection[int]) -> DataFrame:
        active = sorted(commit.copies.keys() & starts)
        if not active:
            return self._spark.createDataFrame([], self._schema).limit(0)
        paths = [
            f"{self._folder.path}/range={start}/copy={commit.copies[start]}"
            for start in active
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _last_commit(self) -> _Commit:
        commits = [
            commit for commit in map(self._folder.read_note, _COMMIT_FILES) if commit
        ]
        if not commits:
            return _Commit(version=0, batch_id=-1, largest_load=0, copies={})
        latest = max(commits, key=lambda commit: commit["version"])
        return _Commit(
            **latest | {"copies": {int(k): v for k, v in latest["copies"].items()}}
        )
