"""Migrate legacy rows, which reference databases and roles by name, to recorded rows, which reference them by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.findings import findings
from grantscope.functions.columns import is_on_side
from grantscope.model import ADDRESS, LEGACY, ORG, RECORDED, ROLE_NAME, WAREHOUSE
from grantscope.operators.joins import anti_join, null_safe_join


def backfill_database_ids(
    declared_objects: DataFrame, databases: DataFrame
) -> DataFrame:
    """Return the distinct legacy databases with `object_id` looked up by warehouse and name, and a `resolved` flag."""
    legacy = (
        declared_objects.filter(is_on_side(LEGACY))
        .filter("kind = 'database'")
        .drop("object_id")
        .distinct()
    )
    database_ids = databases.selectExpr(
        ORG,
        "warehouse_id AS parent_id",
        "database_name AS name",
        "database_id AS object_id",
    )
    return null_safe_join(
        legacy, database_ids, [ORG, "parent_id", "name"], "left"
    ).withColumn("resolved", F.isnotnull("object_id"))


def backfill_grant_ids(
    grant_sets: DataFrame, roles: DataFrame, databases: DataFrame
) -> DataFrame:
    """Return the distinct legacy grants with `role_id` and `database_id` looked up by name; `resolved` if both are found."""
    legacy = (
        grant_sets.filter(is_on_side(LEGACY))
        .filter("scope = 'database'")
        .drop("role_id", "database_id")
        .distinct()
    )
    database_name_key = [*WAREHOUSE, "database_name"]
    joined = null_safe_join(
        legacy, roles.select(*ROLE_NAME, "role_id"), ROLE_NAME, "left"
    )
    joined = null_safe_join(
        joined,
        databases.select(*database_name_key, "database_id"),
        database_name_key,
        "left",
    )
    return joined.withColumn(
        "resolved", F.isnotnull("role_id") & F.isnotnull("database_id")
    )


def upgraded_state(declared: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Return the recorded and legacy rows of a declared table, with resolved legacy rows converted to recorded ones.

    A legacy row is left unchanged if its address already has a recorded row, because the recorded row is newer.
    """
    state = declared.filter(is_on_side(RECORDED, LEGACY))
    upgrades = anti_join(
        backfilled.filter("resolved"), state.filter(is_on_side(RECORDED)), ADDRESS
    )
    cleared_columns = {
        name: F.lit(None).cast("string")
        for name in ("database_name", "role_name")
        if name in declared.columns
    }
    upgrades = upgrades.withColumns(
        {"side": F.lit(RECORDED), **cleared_columns}
    ).select(*declared.columns)
    return anti_join(state, upgrades, ADDRESS).distinct().union(upgrades)


def unresolved_database_findings(backfilled: DataFrame) -> DataFrame:
    """Return a finding for each legacy database that is missing from the catalog."""
    return findings(
        backfilled.filter("NOT resolved"),
        "unresolved_legacy",
        attribute="name",
        value="name",
    )


def unresolved_grant_findings(backfilled: DataFrame) -> DataFrame:
    """Return a finding for each role or database name in a legacy grant that is missing from the catalog."""
    unpivot_expr = "stack(2, 'role_name', role_name, role_id, 'database_name', database_name, database_id)"
    unresolved = backfilled.selectExpr(
        *ADDRESS, f"{unpivot_expr} AS (attribute, name, id)"
    ).filter("id IS NULL")
    return findings(
        unresolved,
        "unresolved_legacy",
        kind="database_grants",
        attribute=F.col("attribute"),
        value="name",
    )
