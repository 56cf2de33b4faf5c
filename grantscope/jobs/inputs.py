"""Views of the input tables shared by several jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.edges import observed_edges
from grantscope.catalog.memberships import member_directory, observed_memberships
from grantscope.catalog.objects import observed_objects
from grantscope.catalog.roles import roles_in_use
from grantscope.catalog.upgrade import backfill_grant_ids
from grantscope.model import EDGE, MEMBERSHIP
from grantscope.operators.changes import apply_changes
from grantscope.plans.edges import EdgePlan
from grantscope.plans.grants import GrantPlan
from grantscope.plans.memberships import MembershipPlan
from grantscope.plans.objects import block_roles_in_use, plan_objects
from grantscope.plans.plan import Plan
from grantscope.sources.schemas import DECLARED_TABLE_SCHEMAS
from grantscope.sources.tables import Tables

# Input tables required by the views below.
DECLARED_INPUTS = tuple(DECLARED_TABLE_SCHEMAS)
OBJECT_INPUTS = (
    "storage_profiles",
    "warehouses",
    "catalog_databases",
    "catalog_roles",
    "role_credentials",
)
ACCESS_INPUTS = ("catalog_roles", "role_credentials", "role_grants")
WAREHOUSE_GRANT_PLAN_INPUTS = ("grant_sets", "role_grants")
GRANT_PLAN_INPUTS = (*WAREHOUSE_GRANT_PLAN_INPUTS, "catalog_roles", "catalog_databases")
MEMBERSHIP_PLAN_INPUTS = ("membership_sets", "catalog_roles", "org_members")
EDGE_PLAN_INPUTS = ("declared_objects", "catalog_roles")
OBJECT_PLAN_INPUTS = ("declared_objects", "catalog_roles", "role_grants")


def load_declared_tables(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the declared objects, grant sets and membership sets."""
    return tables.declared_objects, tables.grant_sets, tables.membership_sets


def load_observed_objects(tables: Tables) -> DataFrame:
    """Return the observed objects of all kinds as one DataFrame."""
    return observed_objects(
        tables.storage_profiles,
        tables.warehouses,
        tables.catalog_databases,
        tables.catalog_roles,
        tables.role_credentials,
    )


def access(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the roles, credentials and grants, which together determine effective access."""
    return tables.catalog_roles, tables.role_credentials, tables.role_grants


def grant_plan(tables: Tables, scope: str | None = None) -> GrantPlan:
    """Build the grant plan for `scope`, or for both scopes if it is None."""
    grant_sets = tables.grant_sets
    role_grants = tables.role_grants
    if scope is not None:
        grant_sets = grant_sets.filter(F.col("scope") == scope)
        role_grants = role_grants.filter(
            "database_id IS NULL" if scope == "warehouse" else "database_id IS NOT NULL"
        )
    if scope == "warehouse":
        return GrantPlan(grant_sets, role_grants)
    legacy_grants = backfill_grant_ids(
        grant_sets, tables.catalog_roles, tables.catalog_databases
    )
    return GrantPlan(grant_sets, role_grants, legacy_grants)


def grant_changes(tables: Tables) -> DataFrame:
    """Return all planned grant changes, for jobs that don't need the rest of the plan."""
    return replace(grant_plan(tables), changes_only=True).changes


def membership_plan(tables: Tables, remove_admins: bool = False) -> Plan:
    """Build the plan for all memberships."""
    directory = member_directory(tables.org_members)
    return MembershipPlan(
        tables.membership_sets, tables.catalog_roles, directory, remove_admins
    )


def edge_plan(tables: Tables) -> Plan:
    """Build the plan for all role edges."""
    return EdgePlan(tables.declared_objects, tables.catalog_roles)


def object_plan(tables: Tables) -> DataFrame:
    """Build the plan for all objects, blocking the deletion of roles that are currently in use."""
    in_use_roles = roles_in_use(tables.catalog_roles, tables.role_grants)
    return block_roles_in_use(plan_objects(tables.declared_objects), in_use_roles)


def next_grants(tables: Tables) -> DataFrame:
    """Return the grants with the planned changes applied."""
    return replace(grant_plan(tables), changes_only=True).applied


def next_memberships(tables: Tables, remove_admins: bool = False) -> DataFrame:
    """Return the memberships with the planned changes applied."""
    changes = membership_plan(tables, remove_admins).changes
    return apply_changes(
        observed_memberships(tables.catalog_roles), changes, MEMBERSHIP
    ).drop("added")


def next_edges(tables: Tables) -> DataFrame:
    """Return the role edges with the planned changes applied; `added` flags the new edges."""
    return apply_changes(
        observed_edges(tables.catalog_roles), edge_plan(tables).changes, EDGE
    )
