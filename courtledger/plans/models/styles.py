"""Cluster players into playing styles by their average stat lines."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.metrics import METRICS
from courtledger.operators.records import get_latest_lines_clustered
from courtledger.plans.models.features import assemble_features
from courtledger.sources.archive import read_table
from courtledger.workspace import checkpoint, measured

NUM_STYLES = 5
MIN_LINES = 10

_MEAN_COLUMNS = [f"mean_{metric}" for metric in METRICS]
_SEEDS = (1, 2)
_MAX_ITERATIONS = 60
# In standard deviations: k-means stops once no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 0.01

_log = logging.getLogger(__name__)


def cluster_styles(
    lines: DataFrame, num_styles: int = NUM_STYLES, min_lines: int = MIN_LINES
) -> DataFrame:
    """Return four metric means and a ``style`` cluster for each player with enough complete lines.

    The means are standardised so that blocks carry as much weight as points. K-means can converge
    to a poor local optimum, so it runs with multiple seeds and the lowest-cost model is used.
    """
    complete_lines = (
        get_latest_lines_clustered(lines).select("player_id", *METRICS).dropna()
    )
    means = complete_lines.groupBy("player_id").agg(
        F.count("*").alias("lines"),
        *(F.avg(m).alias(name) for m, name in zip(METRICS, _MEAN_COLUMNS)),
    )
    players, stats = measured(
        checkpoint,
        means.filter(F.col("lines") >= min_lines).drop("lines"),
        **{f"centre_{name}": F.avg(name) for name in _MEAN_COLUMNS},
        **{f"spread_{name}": F.stddev_pop(name) for name in _MEAN_COLUMNS},
    )
    if not any(stats[f"spread_{name}"] for name in _MEAN_COLUMNS):
        return players.withColumn("style", F.lit(0))

    def standardise(name: str) -> Column:
        return (F.col(name) - stats[f"centre_{name}"]) / (
            stats[f"spread_{name}"] or 1.0
        )

    features = players.withColumn(
        "features", assemble_features([standardise(name) for name in _MEAN_COLUMNS])
    )
    k_means = KMeans(
        k=num_styles,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="style",
    )
    models = [k_means.setSeed(seed).fit(features) for seed in _SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        _log.warning("The styles were still moving after %d passes", _MAX_ITERATIONS)
    return best_model.transform(features).drop("features")


def player_style_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster players into five styles by average points, rebounds, assists and blocks."""
    return cluster_styles(read_table(spark, archive, "stat_lines"))
