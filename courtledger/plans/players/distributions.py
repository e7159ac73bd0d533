"""Profile all fetched stat lines using mergeable summaries that avoid shuffling the raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.metrics import METRICS
from courtledger.operators.joins import join_null_safe, prepare_for_skew_join
from courtledger.operators.records import flat_lines, join_game_attributes
from courtledger.operators.skew import split_skewed_groups
from courtledger.operators.timeline import PrecedingAggregate, OrderedWindow
from courtledger.sources.archive import read_table, read_tables
from courtledger.workspace import checkpoint

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14
PERCENTILES = (50, 90, 99)


def estimate_distinct_players(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the distinct player count per season and team, including all subtotals.

    One sketch is built per season and team; the subtotals are unions of those.
    """
    line_keys = flat_lines(lines).select("game_id", "team_id", "player_id").dropna()
    by_team = join_game_attributes(line_keys, games, "season").groupBy(
        "season", "team_id"
    )
    sketches = by_team.agg(
        F.count("*").alias("line_rows"),
        F.hll_sketch_agg("player_id", SKETCH_BITS).alias("sketch"),
    )
    return sketches.cube("season", "team_id").agg(
        F.sum("line_rows").alias("line_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )


def metric_quantiles(lines: DataFrame) -> DataFrame:
    """Compute each metric's min, max and percentiles per team and overall (null team id).

    Metrics are low-cardinality counts, so a histogram is as small as a quantile sketch, merges by
    addition and is exact. Cumulative counts for large histograms are computed in chunks.
    """
    team_lines = flat_lines(lines).filter("team_id IS NOT NULL")
    values = team_lines.unpivot("team_id", list(METRICS), "metric", "value").filter(
        "value IS NOT NULL"
    )
    per_team = values.groupBy("team_id", "metric", "value").count()
    grouping_sets = [["team_id", "metric", "value"], ["metric", "value"]]
    histogram = per_team.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("count").alias("count")
    )

    def accumulate_counts(bins: DataFrame, is_skewed: bool) -> DataFrame:
        running_totals = OrderedWindow(group_keys, ["value"], is_skewed).look_back(
            bins, below=PrecedingAggregate("sum", "count")
        )
        return running_totals.selectExpr(
            *group_keys, "value", "nvl(below, 0) + count AS up_to_here"
        )

    group_keys = ["team_id", "metric"]
    histogram = checkpoint(histogram)
    totals = prepare_for_skew_join(
        histogram.groupBy(*group_keys).agg(F.sum("count").alias("value_count"))
    )
    cumulative = join_null_safe(
        split_skewed_groups(histogram, group_keys).apply(accumulate_counts),
        totals,
        group_keys,
    )
    percentiles = [
        F.expr(
            f"min(value) FILTER (WHERE 100 * up_to_here >= {pct} * value_count) AS p{pct}"
        )
        for pct in PERCENTILES
    ]
    return cumulative.groupBy("team_id", "metric", "value_count").agg(
        F.min("value").alias("lowest"), *percentiles, F.max("value").alias("highest")
    )


def approx_distinct_players(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each team's distinct player count, per season and overall."""
    return estimate_distinct_players(
        *read_tables(spark, archive, "games", "stat_lines")
    )


def approx_metric_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Return the median and upper percentiles of each metric, per team and overall."""
    return metric_quantiles(read_table(spark, archive, "stat_lines"))
