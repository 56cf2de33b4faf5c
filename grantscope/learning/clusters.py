"""Cluster roles by the distribution of their database privileges."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.model import ENFORCED_PRIVILEGES, ROLE_ID
from grantscope.operators.joins import null_safe_join
from grantscope.session import run_in_parallel, materialize

PROFILE_PRIVILEGES = ENFORCED_PRIVILEGES["database"]


def role_profiles(roles: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Build a feature profile for each role that has database grants.

    A profile has `database_count` and, for each of `PROFILE_PRIVILEGES`, the fraction of those databases it is granted on.
    """
    per_database = role_grants.filter("database_id IS NOT NULL").groupBy(
        *ROLE_ID, "database_id"
    )
    per_database = per_database.agg(
        *(F.max(F.col("privilege") == name).alias(name) for name in PROFILE_PRIVILEGES)
    )
    profiles = per_database.groupBy(*ROLE_ID).agg(
        F.count("*").alias("database_count"),
        *((F.count_if(name) / F.count("*")).alias(name) for name in PROFILE_PRIVILEGES),
    )
    return null_safe_join(profiles, roles.select(*ROLE_ID), ROLE_ID, "left_semi")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, num_restarts: int, seed: int
) -> DataFrame:
    """Add each profile's `cluster_id` and its Euclidean `distance` from the cluster centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_restarts` runs is used.
    """
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector(F.array(*PROFILE_PRIVILEGES))
    )
    if features_df.isEmpty():
        clustered = features_df.withColumn("cluster_id", F.lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(k=num_clusters, solver="row", predictionCol="cluster_id")
        fit_tasks = [
            partial(kmeans.fit, features_df, {kmeans.seed: seed + i})
            for i in range(num_restarts)
        ]
        models = run_in_parallel(features_df.sparkSession, fit_tasks)
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            features_df
        )

    # The model's centers lag one iteration behind the final assignment, so recompute them (one row per cluster).
    centroids = clustered.groupBy("cluster_id").agg(
        F.struct(*(F.avg(name).alias(name) for name in PROFILE_PRIVILEGES)).alias(
            "mean"
        )
    )
    distance = F.sqrt(
        F.expr(
            " + ".join(f"pow({name} - mean.{name}, 2)" for name in PROFILE_PRIVILEGES)
        )
    ).alias("distance")
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        *profiles.columns, "cluster_id", distance
    )
