"""Skew-tolerant window functions over the preceding rows of each key.

Non-skewed keys use a regular window. Rows of skewed keys are range-partitioned into slices instead.
The window then runs within each slice, and its result is combined with one carry-over row that
summarises the preceding slices: their row count, aggregates and trailing rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtledger.operators.joins import broadcast_if_small, join_null_safe
from courtledger.workspace import scratch_table

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda left, right: F.coalesce(left + right, left, right),
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class Lag:
    """The value of ``column`` in the row ``distance`` rows earlier; null if there is none."""

    column: str
    distance: int = 1


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate of ``column`` over all preceding rows; null if they have no non-null value."""

    aggregate: Literal["sum", "min", "max"]
    column: str


@dataclass(frozen=True)
class OrderedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, which must be unique within a key."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    crowded: bool

    def look_back(
        self, rows: DataFrame, **specs: Lag | PrecedingAggregate
    ) -> DataFrame:
        """Add each row's 1-based ``position`` within its key and the columns defined by ``specs``."""
        if not self.crowded:
            return _with_window_columns(
                rows, Window.partitionBy(*self.keys).orderBy(*self.order), specs
            )
        sliced = self._sliced(rows)
        slice_keys = [*self.keys, "_slice"]
        windowed = _with_window_columns(
            sliced, Window.partitionBy(*slice_keys).orderBy("_sequence"), specs
        )
        joined = join_null_safe(
            windowed, broadcast_if_small(self._carried(sliced, specs)), slice_keys
        )
        return joined.select(
            *(name for name in rows.columns if name != "position"),
            (F.col("position") + F.col("_rows_before")).alias("position"),
            *(
                _lag_across_slices(name, spec).alias(name)
                for name, spec in specs.items()
            ),
        )

    def number_runs(self, rows: DataFrame, column: str) -> DataFrame:
        """Add ``position`` and ``run``, which starts at 1 and increments when ``column`` changes."""
        lagged = self.look_back(rows, _before=Lag(column))
        is_start = (F.col("position") == 1) | ~F.col("_before").eqNullSafe(
            F.col(column)
        )
        flagged = lagged.withColumn("_start", is_start.cast("int")).drop("_before")
        counted = self.look_back(flagged, _starts=PrecedingAggregate("sum", "_start"))
        run = F.coalesce("_starts", F.lit(0)) + F.col("_start")
        return counted.withColumn("run", run).drop("_start", "_starts")

    def _sliced(self, rows: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so write the slices out to keep them stable across reads.
        sort_cols = [*self.keys, *self.order]
        sorted_rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        id_cols = {
            "_slice": F.spark_partition_id(),
            "_sequence": F.monotonically_increasing_id(),
        }
        return scratch_table(sorted_rows.withColumns(id_cols))

    def _carried(
        self, sliced: DataFrame, specs: dict[str, Lag | PrecedingAggregate]
    ) -> DataFrame:
        """Compute the carry-over values from preceding slices for each key and slice."""
        agg_specs = {
            name: spec
            for name, spec in specs.items()
            if isinstance(spec, PrecedingAggregate)
        }
        lag_specs = [spec for spec in specs.values() if isinstance(spec, Lag)]
        slice_keys = [*self.keys, "_slice"]
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)

        summary_cols = [F.count("*").alias("_rows")]
        carry_cols = [
            F.coalesce(F.sum("_rows").over(preceding), F.lit(0)).alias("_rows_before")
        ]
        for name, spec in agg_specs.items():
            agg_func = _AGGREGATES[spec.aggregate]
            summary_cols.append(agg_func(spec.column).alias(name))
            carry_cols.append(agg_func(name).over(preceding).alias(f"_carried_{name}"))
        summaries = sliced.groupBy(*slice_keys).agg(*summary_cols)
        if lag_specs:
            max_lag = max(spec.distance for spec in lag_specs)
            tails = _collect_slice_tails(
                sliced, slice_keys, {spec.column for spec in lag_specs}, max_lag
            )
            summaries = join_null_safe(summaries, tails, slice_keys)
            preceding_tails = F.collect_list("_tail").over(
                window.rowsBetween(-max_lag, -1)
            )
            carry_cols.append(F.flatten(preceding_tails).alias("_tail"))
        return summaries.select(*slice_keys, *carry_cols)


def rank_levels(
    rows: DataFrame, window: OrderedWindow, sort_cols: Sequence[str]
) -> DataFrame:
    """Return the ``rank`` per key and sort value: 1 plus the number of strictly preceding rows.

    ``sort_cols`` lists the columns that ``window`` orders by. Tied rows are aggregated to a count
    before sorting, so a large tie costs no more than a single row.
    """
    keys = [*window.keys, *sort_cols]
    running_counts = window.look_back(
        rows.groupBy(*keys).count(), _ahead=PrecedingAggregate("sum", "count")
    )
    return broadcast_if_small(
        running_counts.selectExpr(*keys, "int(coalesce(_ahead, 0) + 1) AS rank")
    )


def _with_window_columns(
    rows: DataFrame, window: WindowSpec, specs: dict[str, Lag | PrecedingAggregate]
) -> DataFrame:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {"position": F.row_number().over(window).cast("bigint")}
    for name, spec in specs.items():
        if isinstance(spec, Lag):
            columns[name] = F.lag(spec.column, spec.distance).over(window)
        else:
            columns[name] = _AGGREGATES[spec.aggregate](spec.column).over(preceding)
    return rows.withColumns(columns)


def _collect_slice_tails(
    sliced: DataFrame, slice_keys: list[str], columns: set[str], max_lag: int
) -> DataFrame:
    reverse_position = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(F.desc("_sequence"))
    )
    tail_rows = sliced.withColumn("_from_end", reverse_position).filter(
        F.col("_from_end") <= max_lag
    )
    row = F.struct("_sequence", *sorted(columns))
    return tail_rows.groupBy(*slice_keys).agg(
        F.sort_array(F.collect_list(row)).alias("_tail")
    )


def _lag_across_slices(name: str, spec: Lag | PrecedingAggregate) -> Column:
    if isinstance(spec, PrecedingAggregate):
        return _MERGE_FUNCTIONS[spec.aggregate](F.col(name), F.col(f"_carried_{name}"))
    tail_index = (F.col("position") - spec.distance - 1).cast("int")
    tail_value = F.try_element_at("_tail", tail_index)[spec.column]
    return F.when(tail_index < 0, tail_value).otherwise(F.col(name))
