"""Cluster vehicles into usage profiles based on their daily status."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.vehicles import in_groups
from fleetloom.mart.days import read_vehicle_days
from fleetloom.sources.scratch import checkpoint

SHARES = {
    "active_share": "Active Fleet",
    "available_share": "Available Fleet",
    "maintenance_share": "In Maintenance",
}


def vehicle_usage_clusters(
    spark: SparkSession, data_dir: str, profiles: int = 4, attempts: int = 2
) -> DataFrame:
    """Cluster vehicles with k-means on their shares of active, available and maintenance days.

    Centroids are fitted to the distinct unrounded shares, weighted by vehicle count. K-means can
    converge to a poor local optimum, so the lowest-cost model out of ``attempts`` runs is used.
    """
    group_flags = [
        in_groups(group).cast("int").alias(name) for name, group in SHARES.items()
    ]
    shares_df = checkpoint(
        read_vehicle_days(spark, data_dir, *group_flags)
        .groupBy("vehicle_id")
        .agg(*(F.avg(name).alias(name) for name in SHARES))
    )
    weighted_df = checkpoint(shares_df.groupBy(*SHARES).count())
    # Spark's k-means fails on a single point, so assign one cluster if all vehicles are identical.
    if weighted_df.count() < 2:
        return shares_df.withColumn("cluster_id", F.lit(0).cast("long"))
    assemble_features = VectorAssembler(
        inputCols=list(SHARES), outputCol="features"
    ).transform
    # The tolerance is a distance: fitting would stop immediately if all points were within it.
    estimators = [
        KMeans(k=profiles, weightCol="count", tol=0.0, seed=n) for n in range(attempts)
    ]
    models = [estimator.fit(assemble_features(weighted_df)) for estimator in estimators]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_id = F.col("prediction").cast("long").alias("cluster_id")
    return best_model.transform(assemble_features(shares_df)).select(
        *shares_df.columns, cluster_id
    )
