"""Count the principals that can read, write, drop and administer each database.

A database's access group is a union of audiences. An audience is either the holders of one role or all
principals placed in the group by warehouse-level grants. A warehouse audience is shared by all databases
in the warehouse, which avoids copying those grants to each database.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.audit.access import assignments, held_roles
from grantscope.audit.hierarchy import AcyclicHierarchy
from grantscope.model import GRANT_TARGET, ORG, PRINCIPAL, ROLE_ID, WAREHOUSE
from grantscope.operators.joins import (
    CELL,
    JoinGrouping,
    fan_out,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.sets import compute_union_sizes
from grantscope.operators.skew import find_hot_join_keys
from grantscope.session import materialize, materialize_all

# Maps each group to its qualifying privilege at (database scope, warehouse scope).
ACCESS_GROUPS = {
    "readers": ("FUTURE_SELECT", "FUTURE_SELECT"),
    "writers": ("FUTURE_UPDATE", "FUTURE_UPDATE"),
    "droppers": ("FUTURE_DROP_TABLE", "FUTURE_DROP_TABLE"),
    "administrators": ("MODIFY_DATABASE", "FUTURE_MODIFY_DATABASE"),
}


def database_review(
    databases: DataFrame,
    roles: DataFrame,
    credentials: DataFrame,
    role_grants: DataFrame,
) -> DataFrame:
    """Return the exact number of principals in each of the `ACCESS_GROUPS` for every database."""
    hierarchy = AcyclicHierarchy.of(roles)
    assigned = hierarchy.merged_in_place(
        materialize(assignments(roles, credentials).drop("role_name"))
    )
    role_holders = materialize(held_roles(assigned, hierarchy.lineage))
    databases = databases.select(*GRANT_TARGET)
    grants = hierarchy.merged_in_place(_grants_by_access_group(role_grants))
    database_grants = null_safe_join(grants, databases, GRANT_TARGET, "left_semi")
    warehouse_grants, warehouse_holders = (
        materialize(
            grants.filter("database_id IS NULL").drop("database_id").distinct()
        ),
        role_holders,
    )

    # For a hot role (very many holders and warehouses), attaching it to each database is cheaper than
    # copying its holders to each warehouse.
    hot_roles = find_hot_join_keys(warehouse_grants, role_holders, ROLE_ID)
    if hot_roles is not None:
        database_grants = union_by_name(
            database_grants,
            fan_out(
                null_safe_join(warehouse_grants, hot_roles, ROLE_ID, "left_semi"),
                databases,
                WAREHOUSE,
            ),
        )
        warehouse_grants, warehouse_holders = (
            null_safe_join(df, hot_roles, ROLE_ID, "left_anti")
            for df in (warehouse_grants, role_holders)
        )

    warehouse_audiences = fan_out(
        warehouse_grants,
        warehouse_holders,
        ROLE_ID,
        JoinGrouping(["warehouse_id", "group"], PRINCIPAL),
    )
    warehouse_audiences, group_audiences = materialize_all(
        warehouse_audiences.select(CELL, *PRINCIPAL, _warehouse_audience_key())
        .distinct()
        .drop(CELL),
        union_by_name(
            database_grants.withColumnRenamed("role_id", "audience"),
            databases.withColumn("group", F.explode(F.lit(list(ACCESS_GROUPS)))).select(
                "*", _warehouse_audience_key()
            ),
        ),
    )
    audience_members = union_by_name(
        role_holders.withColumnRenamed("role_id", "audience"), warehouse_audiences
    ).withColumn("bits", F.lit(1))
    group_sizes = compute_union_sizes(
        group_audiences,
        audience_members,
        [ORG, "audience"],
        [ORG, "database_id", "group"],
        {"size": 1},
    )
    counts = (
        F.sum(F.when(F.col("group") == name, F.col("size")).otherwise(0)).alias(name)
        for name in ACCESS_GROUPS
    )
    return (
        union_by_name(group_sizes, databases).groupBy(ORG, "database_id").agg(*counts)
    )


def _grants_by_access_group(role_grants: DataFrame) -> DataFrame:
    """Return the grants that qualify a role's holders for an access group, labeled with that `group`."""
    group_cases = (
        F.when(
            F.col("privilege")
            == F.nvl2(
                "database_id", F.lit(database_privilege), F.lit(warehouse_privilege)
            ),
            name,
        )
        for name, (database_privilege, warehouse_privilege) in ACCESS_GROUPS.items()
    )
    relevant_grants = role_grants.filter(
        F.col("privilege").isin(
            [name for names in ACCESS_GROUPS.values() for name in names]
        )
    )
    return relevant_grants.select(
        *GRANT_TARGET, "role_id", F.coalesce(*group_cases).alias("group")
    ).dropna(subset="group")


def _warehouse_audience_key() -> Column:
    return F.concat_ws("/", "warehouse_id", "group").alias("audience")
