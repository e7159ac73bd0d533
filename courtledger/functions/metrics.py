"""The four box-score metrics and the report columns derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("pts", "reb", "ast", "blk")

# Column names in the published report for each metric's team total and leading player.
TOTAL_COLUMNS = {"pts": "pts_tot", "reb": "pts_reb", "ast": "pts_ast", "blk": "pts_blk"}
LEADER_COLUMNS = {metric: f"best_at_{metric}" for metric in METRICS}


def metric_totals() -> dict[str, Column]:
    """Return each metric's sum, keyed by report column name; an all-null metric sums to null."""
    return {total_col: F.sum(metric) for metric, total_col in TOTAL_COLUMNS.items()}


def metric_sums() -> list[Column]:
    """Return each metric's sum, aliased to the metric name."""
    return [F.sum(metric).alias(metric) for metric in METRICS]


def unpivot_metrics(**patterns: str) -> Column:
    """Unpivot to one row per metric, with a ``metric`` column and one column per pattern.

    ``unpivot_metrics(value="{}", leads="leads_{}")`` yields ``("pts", pts, leads_pts)`` and so on.
    """
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            *(
                F.col(pattern.format(metric)).alias(name)
                for name, pattern in patterns.items()
            ),
        )
        for metric in METRICS
    ]
    return F.inline(F.array(*metric_structs))
