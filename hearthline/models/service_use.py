"""Cluster shelter clients by the frequency and duration of their stays."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    count,
    datediff,
    expr,
    lit,
    log1p,
)

from hearthline.defaults import EXTRACT_DATE
from hearthline.functions.enrollment import last_day_observed
from hearthline.plans.common import distinct_stays
from hearthline.sources.folders import materialize
from hearthline.sources.tables import InputTables

# k-means can converge to a poor local optimum, such as a cluster for one placeholder client, so keep the best run.
SEEDS = (1, 2, 3)

_MEASURES = ("stays", "total_days")


def aggregate_client_usage(stays: DataFrame, horizon: date) -> DataFrame:
    """Return each client's stay count and total days as of `horizon`."""
    return (
        stays.filter(F.col("start_date") <= horizon)
        .groupBy("case_number")
        .agg(
            count("*").alias("stays"),
            F.sum(datediff(last_day_observed(horizon), "start_date")).alias(
                "total_days"
            ),
        )
    )


def with_usage_cluster(usage: DataFrame, k: int) -> DataFrame:
    """Add a `cluster_id` from k-means on standardized log features, numbered by ascending mean days.

    Clients with identical measures are aggregated into one weighted point, so the training data barely
    grows with the number of clients.
    """
    usage = materialize(usage, "use")
    # Sort the points, because seeded centroid initialization depends on row order.
    points = materialize(
        usage.groupBy(*_MEASURES).agg(count("*").alias("clients")).orderBy(*_MEASURES),
        "points",
    )
    if points.isEmpty():
        return usage.withColumn("cluster_id", lit(0))
    features = _standardize_features(points)
    points = points.withColumn("features", features)
    candidates = [
        KMeans(k=k, seed=seed, weightCol="clients", maxIter=100, tol=1e-3).fit(points)
        for seed in SEEDS
    ]
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    mean_days = expr("sum(double(total_days) * clients) / sum(clients) AS mean_days")
    cluster_means = (
        model.transform(points).groupBy("prediction").agg(mean_days).collect()
    )
    sorted_clusters = [
        cluster
        for cluster, _ in sorted(
            cluster_means, key=lambda row: (row.mean_days, row.prediction)
        )
    ]
    cluster_id = (array_position(lit(sorted_clusters), F.col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(usage.withColumn("features", features)).select(
        *usage.columns, cluster_id.alias("cluster_id")
    )


def service_use_clusters(
    spark: SparkSession, data_dir: str, horizon: date = EXTRACT_DATE, patterns: int = 3
) -> DataFrame:
    """Cluster shelter clients into usage patterns by stay frequency and duration."""
    return with_usage_cluster(
        aggregate_client_usage(
            distinct_stays(InputTables(spark, data_dir).shelter), horizon
        ),
        patterns,
    )


def _standardize_features(points: DataFrame) -> Column:
    """Return the feature vector of ln(1 + measure), scaled to zero mean and unit variance across clients."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("clients")) / F.sum("clients")

    log_cols = [log1p(measure) for measure in _MEASURES]
    moments = points.agg(
        *(array(weighted_mean(col), weighted_mean(col * col)) for col in log_cols)
    ).first()
    scaled = [
        (col - mean) / max(mean_sq - mean**2, 1e-12) ** 0.5
        for col, (mean, mean_sq) in zip(log_cols, moments)
    ]
    return array_to_vector(array(*scaled))
