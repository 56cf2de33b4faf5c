"""Find principals with indirect access to a database's files through another database at the same or a parent path.

To avoid a self-join on databases, access is aggregated per path, and each path is joined to its few prefixes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.audit.access import assignments, held_roles
from grantscope.audit.hierarchy import AcyclicHierarchy
from grantscope.audit.locations import with_normalized_path
from grantscope.functions.text import path_prefixes
from grantscope.model import GRANT_KEY, GRANT_TARGET, ORG, PRINCIPAL, ROLE_ID, WAREHOUSE
from grantscope.operators.joins import (
    fan_out,
    semi_join,
    anti_join,
    null_safe_join,
    union_by_name,
)
from grantscope.session import run_in_parallel, materialize, materialize_all

# Privileges for which the service grants access to a database's files.
FILE_PRIVILEGES = ("FUTURE_SELECT", "FUTURE_UPDATE")

_GRANTEE_COLUMNS = ("privilege", "principal_organization_id", *PRINCIPAL[1:])


def _find_covering_paths(database_paths: DataFrame) -> DataFrame:
    """Pair each `inner_path` and its database count (`residents`) with every prefix `path` used by another database."""
    path_counts = database_paths.groupBy("path").agg(F.count("*").alias("residents"))
    prefixes = path_counts.withColumnRenamed("path", "inner_path")
    prefixes = prefixes.withColumn("path", F.explode(path_prefixes("inner_path")))
    return null_safe_join(
        prefixes.filter("path != inner_path OR residents > 1"),
        path_counts,
        ["path"],
        "left_semi",
    )


def _join_file_grants(databases: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Join each database to the roles and file privileges granted on it or on its warehouse."""
    grants = role_grants.filter(F.col("privilege").isin(*FILE_PRIVILEGES)).select(
        *GRANT_KEY, "privilege"
    )
    warehouse_grants = (
        grants.filter("database_id IS NULL").drop("database_id").distinct()
    )
    return union_by_name(
        null_safe_join(grants, databases, GRANT_TARGET),
        fan_out(warehouse_grants, databases, WAREHOUSE),
    )


def storage_exposure(
    databases: DataFrame,
    roles: DataFrame,
    credentials: DataFrame,
    role_grants: DataFrame,
) -> DataFrame:
    """For each database, find the principals that lack a file privilege on it but have it on a covering database.

    `routes` counts the covering databases, and `via_database_id` is their smallest id. Those databases and the
    principal may belong to another organization. Access is computed only for databases with overlapping paths.
    """
    database_paths = with_normalized_path(databases).select(*GRANT_TARGET, "path")
    tasks = [
        lambda: materialize(_find_covering_paths(database_paths)),
        lambda: AcyclicHierarchy.of(roles),
    ]
    covering_paths, hierarchy = run_in_parallel(roles.sparkSession, tasks)
    overlapping = materialize(
        semi_join(
            database_paths,
            covering_paths.selectExpr("explode(array(path, inner_path)) AS path"),
            ["path"],
        )
    )
    grants, principal_roles = materialize_all(
        hierarchy.merged(_join_file_grants(overlapping, role_grants))
        .drop("warehouse_id")
        .distinct(),
        held_roles(
            materialize(hierarchy.merged(assignments(roles, credentials))),
            hierarchy.lineage,
        ).distinct(),
    )
    granted_access = fan_out(grants, principal_roles, ROLE_ID).withColumnRenamed(
        ORG, "principal_organization_id"
    )
    granted_access = materialize(granted_access.drop("role_id").distinct())

    access_by_path = granted_access.groupBy("path", *_GRANTEE_COLUMNS).agg(
        F.count("*").alias("routes"), F.min("database_id").alias("via")
    )
    prefix_access = fan_out(
        materialize(access_by_path), covering_paths, ["path"]
    ).groupBy("inner_path", *_GRANTEE_COLUMNS)
    prefix_access = prefix_access.agg(
        F.sum("routes").alias("routes"),
        F.min("via").alias("via_database_id"),
        F.expr("any(path = inner_path AND routes = residents) AS granted_on_all"),
    )
    prefix_access = materialize(
        prefix_access.filter("NOT granted_on_all").withColumnRenamed(
            "inner_path", "path"
        )
    )
    exposed = anti_join(
        fan_out(prefix_access, overlapping, ["path"]),
        granted_access,
        ["database_id", *_GRANTEE_COLUMNS],
    )
    return exposed.select(
        ORG, "database_id", *_GRANTEE_COLUMNS, "routes", "via_database_id"
    )
