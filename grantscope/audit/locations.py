"""Audit database storage locations and find overlapping paths. These checks run across organizations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.text import path_prefixes
from grantscope.model import ORG, WAREHOUSE
from grantscope.operators.joins import fan_out, null_safe_join


def audit_locations(
    databases: DataFrame, warehouses: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each database with its warehouse's `bucket` and a `status` showing whether it is safely stored there."""
    profiles = profiles.filter("bucket IS NOT NULL").select(
        ORG, "storage_profile_id", "bucket"
    )
    bucket_sharing = profiles.groupBy("bucket").agg(
        (F.min(ORG) != F.max(ORG)).alias("shared")
    )
    warehouse_buckets = null_safe_join(
        warehouses,
        null_safe_join(profiles, bucket_sharing, ["bucket"]),
        [ORG, "storage_profile_id"],
    )
    status_expr = """CASE WHEN location IS NULL THEN 'no_location'
                     WHEN bucket IS NULL THEN 'no_bucket'
                     WHEN NOT startswith(location || '/', 's3://' || bucket || '/') THEN 'outside_bucket'
                     WHEN shared THEN 'shared_bucket'
                     ELSE 'ok' END"""
    database_buckets = null_safe_join(
        databases,
        warehouse_buckets.select(*WAREHOUSE, "bucket", "shared"),
        WAREHOUSE,
        "left",
    )
    return database_buckets.selectExpr(
        ORG, "database_id", "location", "bucket", f"{status_expr} AS status"
    )


def with_normalized_path(databases: DataFrame) -> DataFrame:
    """Add `path`, the location without trailing slashes, and drop databases where it is null or empty."""
    return databases.withColumn("path", F.rtrim("location", F.lit("/"))).filter(
        "path != ''"
    )


def overlapping_locations(databases: DataFrame) -> DataFrame:
    """Find pairs of databases whose paths are the `same` or `nested`.

    Each path is equi-joined on its few prefixes, so only overlapping pairs are generated.
    """
    paths = with_normalized_path(databases)
    outer = paths.selectExpr(
        "path", "database_id AS outer_database_id", f"{ORG} AS outer_organization"
    )
    inner = paths.selectExpr(
        "path AS inner_path", "database_id AS inner_database_id", ORG
    )
    inner = inner.withColumn("path", F.explode(path_prefixes("inner_path")))
    inner = inner.withColumn(
        "relation", F.expr("if(path = inner_path, 'same', 'nested')")
    ).drop("inner_path")
    return (
        fan_out(outer, inner, ["path"])
        .filter("relation = 'nested' OR outer_database_id < inner_database_id")
        .withColumn("same_organization", F.col("outer_organization") == F.col(ORG))
        .select(
            "outer_database_id", "inner_database_id", "relation", "same_organization"
        )
    )
