"""Match report audits: missing rows, join fan-out, overcounting and SQL label mismatches.

Like the report, these audits take flattened games and lines and count every fetched row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.metrics import METRICS
from courtledger.operators import leaders
from courtledger.operators.joins import prepare_for_skew_join
from courtledger.operators.records import get_latest_lines_clustered, flat_lines
from courtledger.operators.sides import SIDE_KEYS, get_distinct_sides, unpivot_sides
from courtledger.plans.report.tables import read_flat_feed
from courtledger.sources.archive import read_table


def coverage_gaps(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the (game, team) pairs found in only one of the two inputs, with the reason."""
    from_games = unpivot_sides(games).selectExpr(
        *SIDE_KEYS, "false AS is_line", "int(NULL) AS pts"
    )
    from_lines = lines.filter("team_id IS NOT NULL").selectExpr(
        *SIDE_KEYS, "true AS is_line", "pts"
    )
    combined = from_games.unionByName(from_lines)
    pairs = combined.groupBy(*SIDE_KEYS).agg(
        F.count_if("is_line").alias("line_rows"),
        F.bool_and("is_line").alias("only_lines"),
        F.sum("pts").alias("lost_pts"),
    )
    known_games = prepare_for_skew_join(
        games.selectExpr("game_id", "true AS known").distinct()
    )
    gaps = pairs.filter("line_rows = 0 OR only_lines").join(
        known_games, "game_id", "left"
    )
    reason = (
        F.when(F.col("line_rows") == 0, "no_lines")
        .when(F.col("game_id").isNull(), "no_game_id")
        .when(F.col("known"), "team_not_in_game")
        .otherwise("unknown_game")
    )
    return gaps.select(*SIDE_KEYS, reason.alias("reason"), "line_rows", "lost_pts")


def fanout(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Return (game, team) pairs that fan out, with the side and leader counts that cause it."""
    side_counts = (
        get_distinct_sides(games).groupBy(*SIDE_KEYS).agg(F.count("*").alias("sides"))
    )
    count_exprs = {
        f"{metric}_leaders": F.count_if(f"leads_{metric}") for metric in METRICS
    }
    leader_lines = leaders.get_leader_lines(leaders.drop_null_keys(lines)).distinct()
    leader_counts = leader_lines.groupBy(*SIDE_KEYS).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    row_count = F.expr(" * ".join(["sides", *count_exprs]))
    pairs = side_counts.join(leader_counts, SIDE_KEYS)
    return pairs.withColumn("report_rows", row_count).filter("report_rows > 1")


def label_differences(lines: DataFrame) -> DataFrame:
    """Return leaders with a null first or last name, whose label is null only in the SQL views."""
    metric_leaders = leaders.leaders_by_metric(
        leaders.get_leader_lines(leaders.drop_null_keys(lines))
    )
    incomplete = metric_leaders.filter(
        "player_first_name IS NULL OR player_last_name IS NULL"
    )
    return incomplete.selectExpr(
        *SIDE_KEYS, "metric", "player_id", "leader AS label"
    ).distinct()


def overcount(lines: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Measure how much duplicates and older versions inflate totals relative to ``latest_lines``.

    Returns one row per (game, team) pair, omitting pairs with no ``stale_rows``.
    """
    signed = lines.withColumn("sign", F.lit(1)).unionByName(
        latest_lines.withColumn("sign", F.lit(-1))
    )
    by_side = leaders.drop_null_keys(signed).groupBy(*SIDE_KEYS)
    pairs = by_side.agg(
        F.expr("count_if(sign < 0) AS current_lines"),
        F.sum("sign").alias("stale_rows"),
        *(
            F.expr(f"sum(sign * nvl({metric}, 0L)) AS excess_{metric}")
            for metric in METRICS
        ),
    )
    return pairs.filter("stale_rows > 0")


def report_coverage_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Return the (game, team) pairs that the report drops because only one input has them."""
    return coverage_gaps(*read_flat_feed(spark, archive))


def report_fanout_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Return the (game, team) pairs with multiple report rows, and the cause of the fan-out."""
    return fanout(*read_flat_feed(spark, archive))


def report_overcount(spark: SparkSession, archive: str) -> DataFrame:
    """Measure how much duplicates and older versions inflate the report's totals."""
    lines = read_table(spark, archive, "stat_lines")
    return overcount(flat_lines(lines), get_latest_lines_clustered(lines))


def leader_label_differences(spark: SparkSession, archive: str) -> DataFrame:
    """Return the leaders whose labels differ between the DataFrame report and the SQL views."""
    return label_differences(flat_lines(read_table(spark, archive, "stat_lines")))
