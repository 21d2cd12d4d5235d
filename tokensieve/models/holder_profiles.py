"""Cluster tokens into launch profiles by their initial supply distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt

from tokensieve.models.moments import compute_moments
from tokensieve.operators.holders import (
    DEVELOPER_SHARE,
    INSIDER_SHARE,
    REPORT_ORDER,
    SNIPERS,
    TOP_HOLDER_SHARE,
)
from tokensieve.operators.picks import first_per_key
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table

FEATURE_COLUMNS = (TOP_HOLDER_SHARE, INSIDER_SHARE, DEVELOPER_SHARE, SNIPERS)


def holder_profile_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    clusters: int = 5,
    restarts: int = 4
) -> DataFrame:
    """Run k-means on each pool's first complete holder report and return its cluster and distance to the centroid.

    Cluster sizes and unscaled feature means are written to the ``holder_profiles`` table.
    """
    complete_reports = (
        read_table(spark, source, "holder_reports")
        .select("address", *REPORT_ORDER, *FEATURE_COLUMNS)
        .dropna()
    )
    profiles = materialize(first_per_key(complete_reports, ["address"], REPORT_ORDER))
    count, means, covariance = compute_moments(profiles, FEATURE_COLUMNS)
    z_scores = [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            FEATURE_COLUMNS, means, covariance.diagonal() ** 0.5, strict=True
        )
    ]
    points = profiles.withColumn("point", array(*z_scores))
    assignments = materialize(
        _run_kmeans(points, clusters, restarts)
        if count
        else points.withColumn("cluster", lit(0))
    )

    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("pools"),
        *(avg(feature).alias(feature) for feature in FEATURE_COLUMNS),
        array(*(avg(col("point")[axis]) for axis in range(len(FEATURE_COLUMNS)))).alias(
            "centre"
        ),
    )
    store = Store(spark, output)
    with store.transaction():
        centroids = store.replace("holder_profiles", cluster_stats).select(
            "cluster", "centre"
        )
    distance = sqrt(
        sum(
            (col("point")[axis] - col("centre")[axis]) ** 2
            for axis in range(len(FEATURE_COLUMNS))
        )
    )
    with_centroids = assignments.join(broadcast(centroids), "cluster")
    return with_centroids.select(
        "address", "report_id", "cluster", distance.alias("distance")
    )


def _run_kmeans(points: DataFrame, clusters: int, restarts: int) -> DataFrame:
    """Assign clusters using the lowest-cost model across restarts, as k-means can converge to a poor local optimum."""
    vectors = points.withColumn("features", array_to_vector(col("point")))
    models = (
        KMeans(k=clusters, seed=seed, predictionCol="cluster").fit(vectors)
        for seed in range(restarts)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
