"""Build a player dimension table; the feed only provides players nested in stat lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.records import get_latest_lines_clustered
from courtledger.sources.archive import read_table
from courtledger.workspace import checkpoint

SPELLING_KEYS = ["player_id", "first_name", "last_name"]


def get_player_lines(lines: DataFrame) -> DataFrame:
    """Return the latest flat lines that have a player id, with ``first_name`` and ``last_name``."""
    player_lines = get_latest_lines_clustered(lines).filter("player_id IS NOT NULL")
    return player_lines.withColumnsRenamed(
        {f"player_{name}": name for name in ("first_name", "last_name")}
    )


def select_canonical_names(line_counts: DataFrame) -> DataFrame:
    """Return each id's most frequent name spelling, with its spelling and line counts.

    Expects ``SPELLING_KEYS`` and a ``lines`` count. Ties are broken by last name, then first name,
    in ascending order with nulls last.
    """
    first = F.col("first_name")
    last = F.col("last_name")
    has_name = first.isNotNull() | last.isNotNull()
    sort_key = F.struct(-F.col("lines"), last.isNull(), last, first.isNull(), first)
    canonical = F.min(F.when(has_name, sort_key))
    spellings = line_counts.groupBy(*SPELLING_KEYS).agg(F.sum("lines").alias("lines"))
    return spellings.groupBy("player_id").agg(
        canonical["first_name"].alias("first_name"),
        canonical["last_name"].alias("last_name"),
        F.count_if(has_name).alias("spellings"),
        F.sum("lines").alias("lines"),
    )


def build_player_directory(lines: DataFrame) -> DataFrame:
    """Return each player id with its canonical name and its spelling, line and team counts."""
    by_spelling = get_player_lines(lines).groupBy(*SPELLING_KEYS, "team_id")
    line_counts = checkpoint(by_spelling.agg(F.count("*").alias("lines")))
    team_counts = line_counts.groupBy("player_id").agg(
        F.count_distinct("team_id").alias("teams")
    )
    return select_canonical_names(line_counts).join(team_counts, "player_id")


def player_directory(spark: SparkSession, archive: str) -> DataFrame:
    """Return one canonical name per player id."""
    return build_player_directory(read_table(spark, archive, "stat_lines"))
