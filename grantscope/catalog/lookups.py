"""Resolve lookup requests in bulk. Each request produces exactly one row, with a `resolved` flag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.model import ORG, ROLE_NAME
from grantscope.operators.joins import null_safe_join, union_by_name
from grantscope.operators.ordering import first_per_key

REQUEST_KEY = ("request_id", ORG)


def filter_lookups_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the lookup requests of the given kind."""
    return requests.filter((F.col("verb") == "lookup") & (F.col("kind") == kind))


def resolve_warehouses(requests: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Look up warehouses by `ref_id`, or by `ref_name` when the id is null.

    Duplicate names resolve to the first listed warehouse, and an empty name never matches. An unmatched
    id doesn't fall back to the name. Both lookups share one index, so a single equi-join is enough.
    """
    first_per_name = first_per_key(
        warehouses.filter("warehouse_name != ''"), [ORG, "warehouse_name"], ["pos"]
    )
    index = union_by_name(
        warehouses.selectExpr("*", "true AS by_id", "warehouse_id AS handle"),
        first_per_name.selectExpr("*", "false AS by_id", "warehouse_name AS handle"),
    )
    lookup_keys = requests.selectExpr(
        *REQUEST_KEY,
        "ref_id IS NOT NULL AS by_id",
        "coalesce(ref_id, ref_name) AS handle"
    )
    output_columns = ("warehouse_id", "warehouse_name", "storage_profile_id", "region")
    joined = null_safe_join(lookup_keys, index, [ORG, "by_id", "handle"], "left")
    return joined.select(
        *REQUEST_KEY, *output_columns, F.isnotnull("warehouse_id").alias("resolved")
    )


def resolve_roles(requests: DataFrame, roles: DataFrame) -> DataFrame:
    """Look up the id of the role named `ref_name`."""
    lookup_keys = requests.selectExpr(*REQUEST_KEY, "ref_name AS role_name")
    joined = null_safe_join(
        lookup_keys, roles.select(*ROLE_NAME, "role_id"), ROLE_NAME, "left"
    )
    return joined.withColumn("resolved", F.isnotnull("role_id"))


def resolve_storage_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Look up the storage profile for the bucket `ref_name`. If several match, use the one with the smallest id."""
    join_key = [ORG, "bucket"]
    candidates = profiles.filter("bucket IS NOT NULL").select(
        *join_key,
        "storage_profile_id",
        "account_id",
        "region",
        "role_arn",
        "external_id"
    )
    lookup_keys = requests.selectExpr(*REQUEST_KEY, "ref_name AS bucket")
    joined = null_safe_join(
        lookup_keys,
        first_per_key(candidates, join_key, ["storage_profile_id"]),
        join_key,
        "left",
    )
    return joined.withColumn("resolved", F.isnotnull("storage_profile_id"))
