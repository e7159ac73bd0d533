"""Totals and stat leaders for each team in each game.

A stat line leads a metric if no line for the same game and team has a higher value, or the same
value and an earlier last name. Null values rank lowest and null names sort first, so every group
has a leader. Lines that tie on both value and name share the lead.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.metrics import (
    LEADER_COLUMNS,
    METRICS,
    TOTAL_COLUMNS,
    metric_totals,
    unpivot_metrics,
)
from courtledger.functions.text import player_label
from courtledger.operators.joins import broadcast_if_small, join_null_safe
from courtledger.operators.sides import SIDE_KEYS
from courtledger.operators.skew import (
    ValueFrequencyLimit,
    SplitRows,
    get_skew_threshold,
    split_skewed_groups,
)
from courtledger.workspace import checkpoint, measured

# Within a game and team, leaders are deduplicated on these columns, regardless of stat line id.
LINE_COLUMNS = ["player_id", "player_last_name", "player_first_name", *METRICS]
LEAD_FLAGS = [f"leads_{metric}" for metric in METRICS]

_MARKED_COLUMNS = [*SIDE_KEYS, *LINE_COLUMNS, *TOTAL_COLUMNS.values(), *LEAD_FLAGS]

Label = Callable[[str, str], Column]


def drop_null_keys(lines: DataFrame) -> DataFrame:
    """Drop flattened stat lines with a null ``game_id`` or ``team_id``."""
    return lines.filter("game_id IS NOT NULL AND team_id IS NOT NULL")


def compute_side_totals(lines: DataFrame) -> DataFrame:
    """Aggregate flattened stat lines into the four metric totals per game and team."""
    return _aggregate_by_side(lines, metric_totals())


def mark_leaders(lines: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Add the four group totals and the ``leads_<metric>`` flags to each flattened stat line."""

    def add_flags(rows: DataFrame, crowded: bool) -> DataFrame:
        return (
            _mark_skewed_leaders(rows) if crowded else _break_ties(_mark_highest(rows))
        )

    return _split_skewed_sides(lines, sized_by).apply(add_flags)


def get_leader_lines(lines: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Like ``mark_leaders``, but return only lines that lead a metric; duplicates may remain."""
    return _split_skewed_sides(lines, sized_by).apply(leading_in_groups)


def leading_in_groups(lines: DataFrame, crowded: bool) -> DataFrame:
    """Like ``get_leader_lines``, for groups known to be all skewed or all non-skewed."""
    leads_any = " OR ".join(LEAD_FLAGS)
    if crowded:
        return _mark_skewed_leaders(lines).filter(leads_any).distinct()
    has_any_max = " OR ".join(f"highest_{metric}" for metric in METRICS)
    return _break_ties(_mark_highest(lines).filter(has_any_max)).filter(leads_any)


def leaders_by_metric(leaders: DataFrame) -> DataFrame:
    """Unpivot ``get_leader_lines`` output to one row per ``metric`` led, with a ``leader`` label."""
    by_metric = unpivot_metrics(metric_value="{}", leads="leads_{}")
    rows = (
        leaders.select(*SIDE_KEYS, *LINE_COLUMNS, by_metric)
        .filter("leads")
        .drop("leads")
    )
    return rows.withColumn(
        "leader", player_label("player_first_name", "player_last_name")
    )


def totals_with_leaders(lines: DataFrame) -> DataFrame:
    """Return totals per game and team, with a row for each combination of one leader per metric.

    For non-skewed groups, the totals, leaders and combinations share a single shuffle.
    """
    return build_leaderboards(lines).together()


def build_leaderboards(lines: DataFrame) -> SplitRows:
    """Like ``totals_with_leaders``, but return skewed and non-skewed groups separately."""
    return (
        split_leaderboard_skew(drop_null_keys(lines)).map(leading_in_groups).map(board)
    )


def split_leaderboard_skew(lines: DataFrame) -> SplitRows:
    """Split off groups with too many stat lines or too many potential leader combinations.

    Lines tie only if they share a last name; n lines tied on every metric give n**4 combinations.
    """
    max_per_name = math.ceil(
        get_skew_threshold(lines.sparkSession) ** (1 / len(METRICS))
    )
    return split_skewed_groups(
        lines, SIDE_KEYS, alike=ValueFrequencyLimit("player_last_name", max_per_name)
    )


def board(leaders: DataFrame, crowded: bool, label: Label = player_label) -> DataFrame:
    """Build ``totals_with_leaders`` rows from leader lines, which must be distinct if skewed.

    Ties in a skewed group are unbounded, so they are collected into arrays only if the number of
    combinations is small. ``label`` builds a leader's label from the first and last name columns.
    """
    if crowded:
        count_exprs = {flag: F.count_if(flag) for flag in LEAD_FLAGS}
        leaders, leader_counts = measured(checkpoint, leaders, **count_exprs)
        if math.prod(leader_counts.values()) > get_skew_threshold(leaders.sparkSession):
            return _combine_leaders_by_joins(leaders, label)
    return _combine_leaders_in_row(leaders, label)


def when_leading(metric: str, value: Column) -> Column:
    """Return ``value`` for lines flagged as leading ``metric``, otherwise null."""
    return F.when(F.col(f"leads_{metric}"), value)


def passthrough_totals() -> list[Column]:
    """Return aggregates that pass through the totals, which are constant within a group."""
    return [F.max(total).alias(total) for total in TOTAL_COLUMNS.values()]


def _split_skewed_sides(lines: DataFrame, sized_by: DataFrame | None) -> SplitRows:
    return split_skewed_groups(
        lines.select(*SIDE_KEYS, *LINE_COLUMNS), SIDE_KEYS, sized_by
    )


def _aggregate_by_side(lines: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    return lines.groupBy(*SIDE_KEYS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _with_side_aggregates(
    lines: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*SIDE_KEYS)
    return lines.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def _mark_highest(lines: DataFrame) -> DataFrame:
    max_values = {f"highest_{metric}": F.max(metric) for metric in METRICS}
    return _with_side_aggregates(lines, metric_totals() | max_values).withColumns(
        {
            f"highest_{metric}": F.expr(f"{metric} <=> highest_{metric}")
            for metric in METRICS
        }
    )


def _break_ties(lines: DataFrame) -> DataFrame:
    # ``min`` ignores nulls, so map null names to "" and prefix all other names to sort after it.
    with_sort_key = lines.withColumn(
        "name_order", F.expr("coalesce('>' || player_last_name, '')")
    )
    min_names = {
        f"earliest_{metric}": F.expr(f"min(if(highest_{metric}, name_order, NULL))")
        for metric in METRICS
    }
    flags = {
        f"leads_{metric}": F.expr(
            f"highest_{metric} AND name_order = earliest_{metric}"
        )
        for metric in METRICS
    }
    return (
        _with_side_aggregates(with_sort_key, min_names)
        .withColumns(flags)
        .select(*_MARKED_COLUMNS)
    )


def _mark_skewed_leaders(lines: DataFrame) -> DataFrame:
    """Flag leaders by joining per-group aggregates, broadcast if small to avoid shuffling lines."""

    def sort_key(metric: str) -> Column:
        return F.expr(f"struct({metric} IS NULL, -bigint({metric}), player_last_name)")

    min_sort_keys = {f"best_{metric}": F.min(sort_key(metric)) for metric in METRICS}
    groups = broadcast_if_small(
        _aggregate_by_side(lines, metric_totals() | min_sort_keys)
    )
    flags = {
        f"leads_{metric}": sort_key(metric) == F.col(f"best_{metric}")
        for metric in METRICS
    }
    return (
        join_null_safe(lines, groups, SIDE_KEYS)
        .withColumns(flags)
        .select(*_MARKED_COLUMNS)
    )


def _combine_leaders_in_row(leaders: DataFrame, label: Label) -> DataFrame:
    line = F.struct(*LINE_COLUMNS)
    leader_sets = [
        F.collect_set(when_leading(metric, line)).alias(metric) for metric in METRICS
    ]
    combinations = leaders.groupBy(*SIDE_KEYS).agg(*passthrough_totals(), *leader_sets)
    for metric in METRICS:
        combinations = combinations.withColumn(metric, F.explode(metric))
    labels = [
        label(f"{metric}.player_first_name", f"{metric}.player_last_name").alias(name)
        for metric, name in LEADER_COLUMNS.items()
    ]
    return combinations.select(*SIDE_KEYS, *TOTAL_COLUMNS.values(), *labels)


def _combine_leaders_by_joins(leaders: DataFrame, label: Label) -> DataFrame:
    """Join each metric's leaders, repartitioning both sides to spread the fan-out across tasks."""
    num_partitions = int(leaders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    combinations = leaders.groupBy(*SIDE_KEYS).agg(*passthrough_totals())
    leader_label = label("player_first_name", "player_last_name")
    for metric, name in LEADER_COLUMNS.items():
        metric_leaders = leaders.filter(f"leads_{metric}").select(
            *SIDE_KEYS, leader_label.alias(name)
        )
        combinations, metric_leaders = (
            broadcast_if_small(df.repartition(num_partitions))
            for df in (combinations, metric_leaders)
        )
        combinations = combinations.join(metric_leaders, SIDE_KEYS)
    return combinations
