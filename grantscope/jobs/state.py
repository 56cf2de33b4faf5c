"""Maintain the recorded state: refresh it, import existing objects, upgrade legacy rows and rename roles.

Each state output is named after its declared table and always contains that table's full recorded state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.catalog import imports, nesting, refresh, roles, upgrade
from grantscope.catalog.edges import edge_id, observed_edges
from grantscope.catalog.grants import PRIVILEGE_LISTS
from grantscope.catalog.lookups import REQUEST_KEY
from grantscope.catalog.memberships import MEMBER_LISTS, observed_memberships
from grantscope.catalog.objects import OBSERVED_ATTRIBUTES
from grantscope.findings import findings
from grantscope.functions.columns import as_set, grant_id, joined, join_or_null
from grantscope.jobs import inputs
from grantscope.jobs.publishing import (
    Outputs,
    open_version,
    publish,
    replace_state_rows,
)
from grantscope.model import ADDRESS, ROLE_ID, ROLE_NAME
from grantscope.operators.joins import null_safe_join
from grantscope.session import materialize
from grantscope.sources.tables import Source, Tables


def refresh_objects(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update recorded objects from the catalog, and write findings for those that are missing or have no location."""
    tables = Tables.of(spark, source, "declared_objects", *inputs.OBJECT_INPUTS)
    with open_version(tables, target, "refresh_objects") as version:
        refreshed = version.keep(
            "refreshed",
            refresh.refresh_objects(
                tables.declared_objects, inputs.load_observed_objects(tables)
            ),
        )
        retained_objects = refreshed.filter("status != 'dropped'")
        version.write(
            declared_objects=replace_state_rows(
                tables,
                "declared_objects",
                refresh.is_refreshed_object(),
                retained_objects,
            ),
            findings=findings(
                refreshed.filter("status NOT IN ('same', 'drifted')"),
                F.col("status"),
                value="object_id",
            ),
        )
    return retained_objects.select(
        *ADDRESS, "kind", "status", "object_id", *OBSERVED_ATTRIBUTES
    )


def refresh_grant_sets(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the privilege sets of each recorded grant from the catalog, and flag those that drifted."""
    tables = Tables.of(spark, source, "grant_sets", "role_grants")
    with open_version(tables, target, "refresh_grant_sets") as version:
        refreshed = version.keep(
            "refreshed",
            refresh.refresh_grant_sets(tables.grant_sets, tables.role_grants),
        )
        version.write(
            grant_sets=replace_state_rows(
                tables, "grant_sets", refresh.is_refreshed_grant_set(), refreshed
            )
        )
    privilege_cols = (joined(name).alias(name) for name in PRIVILEGE_LISTS.values())
    return refreshed.select(
        *ADDRESS, "scope", grant_id().alias("id"), *privilege_cols, "drifted"
    )


def refresh_membership_sets(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the email sets of each recorded membership from the catalog, and write findings for missing roles."""
    tables = Tables.of(spark, source, "membership_sets", "catalog_roles")
    refreshed = refresh.refresh_membership_sets(
        tables.membership_sets, tables.catalog_roles
    )
    is_missing = F.col("status") == "missing"
    with open_version(tables, target, "refresh_membership_sets") as version:
        refreshed = version.keep("refreshed", refreshed)
        version.write(
            membership_sets=refreshed.drop("status"),
            findings=findings(
                refreshed.filter(is_missing),
                "absent_role",
                kind="membership",
                value="role_name",
            ),
        )
    email_cols = (
        F.when(~is_missing, joined(name)).alias(name) for name in MEMBER_LISTS.values()
    )
    return refreshed.select(*ADDRESS, "role_name", *email_cols, "status")


def refresh_role_edges(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the recorded role edges that are missing from the catalog, and write them as findings."""
    tables = Tables.of(spark, source, "declared_objects", "catalog_roles")
    with open_version(tables, target, "refresh_role_edges") as version:
        missing_edges = version.keep(
            "missing",
            refresh.missing_role_edges(tables.declared_objects, tables.catalog_roles),
        )
        version.write(
            findings=findings(
                missing_edges, F.col("code"), kind="role_edge", value=edge_id()
            )
        )
    return missing_edges


def import_objects(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Resolve all import requests, writing imported objects as recorded rows and failures as findings.

    The rows are staged in `imported_<declared table>`, because the next plan would delete an object that
    is recorded before it has a desired row at the same address. `record_imports` merges them into the state.
    """
    tables = Tables.of(
        spark, source, "lookup_requests", "role_grants", *inputs.OBJECT_INPUTS
    )
    with open_version(tables, target, "import_objects") as version:
        import_results = version.keep(
            "adoptions",
            imports.resolve_import_requests(
                tables.lookup_requests, inputs.load_observed_objects(tables)
            ),
        )
        imported_tables = imports.imported_state(
            import_results, tables.catalog_roles, tables.role_grants
        )
        staged_tables = {f"imported_{name}": df for name, df in imported_tables.items()}
        version.write(
            findings=imports.import_failure_findings(import_results), **staged_tables
        )
    return import_results.select(*REQUEST_KEY, "kind", "status", "object_id")


def upgrade_legacy_databases(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Backfill the ids of databases recorded in the legacy schema, and write findings for unresolved ones."""
    tables = Tables.of(spark, source, "declared_objects", "catalog_databases")
    backfilled = upgrade.backfill_database_ids(
        tables.declared_objects, tables.catalog_databases
    )
    with open_version(tables, target, "upgrade_legacy_databases") as version:
        backfilled = version.keep("backfilled", backfilled)
        version.write(
            declared_objects=upgrade.upgraded_state(
                tables.load("declared_objects"), backfilled
            ),
            findings=upgrade.unresolved_database_findings(backfilled),
        )
    return backfilled.selectExpr(
        *ADDRESS,
        "parent_id AS warehouse_id",
        "name AS database_name",
        "object_id AS database_id",
        "location",
        "resolved",
    )


def upgrade_legacy_grants(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate legacy grant keys from role and database names to ids, and write findings for unknown names."""
    tables = Tables.of(
        spark, source, "grant_sets", "catalog_roles", "catalog_databases"
    )
    backfilled = upgrade.backfill_grant_ids(
        tables.grant_sets, tables.catalog_roles, tables.catalog_databases
    )
    with open_version(tables, target, "upgrade_legacy_grants") as version:
        backfilled = version.keep("backfilled", backfilled)
        version.write(
            grant_sets=upgrade.upgraded_state(tables.load("grant_sets"), backfilled),
            findings=upgrade.unresolved_grant_findings(backfilled),
        )
    privilege_cols = (
        join_or_null(as_set(name)).alias(name) for name in PRIVILEGE_LISTS.values()
    )
    id_col = F.when(F.col("resolved"), grant_id()).alias("id")
    return backfilled.select(
        *ADDRESS,
        "warehouse_id",
        "database_id",
        "role_id",
        id_col,
        *privilege_cols,
        "resolved",
    )


def rename_roles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the requested role renames, and return each role with its children under the new names.

    Writes the updated `catalog_roles`, its flattened `roles`, `role_edges` and `memberships` tables, and
    `findings` for rejected renames.
    """
    tables = Tables.of(spark, source, "declared_objects", "catalog_roles")

    def build_outputs() -> Outputs:
        validated_renames = roles.validate_renames(
            tables.catalog_roles, roles.requested_renames(tables.declared_objects)
        )
        original_roles = tables.catalog_roles.withColumn(
            "old_role_name", F.col("role_name")
        )
        updated_roles = materialize(
            nesting.with_renames(
                original_roles, validated_renames.filter("refusal IS NULL")
            )
        )
        memberships = observed_memberships(updated_roles).select(
            *ROLE_NAME, "member_id", "email", "with_admin"
        )
        return {
            "catalog_roles": updated_roles.drop("old_role_name"),
            "roles": updated_roles.select(*ROLE_ID, "old_role_name", "role_name"),
            "role_edges": observed_edges(updated_roles),
            "memberships": memberships.distinct(),
            "findings": roles.rejected_rename_findings(validated_renames),
        }

    version = publish(tables, target, "rename_roles", build_outputs)
    children = version.read("role_edges").withColumnRenamed(
        "parent_role_name", "role_name"
    )
    return null_safe_join(version.read("roles"), children, ROLE_NAME, "left")
