"""Preview planned changes, batch them into requests, and merge them into the next version of a table."""

from pyspark.sql import DataFrame, SparkSession

from grantscope.catalog import nesting
from grantscope.functions.columns import grant_scope
from grantscope.jobs import inputs
from grantscope.jobs.publishing import (
    Outputs,
    partition_by_phase,
    open_version,
    publish,
)
from grantscope.model import GRANT, ORG
from grantscope.plans import edges, grants, memberships, objects, requests
from grantscope.sources.tables import Source, Tables


def diff_grants(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the grant changes from the recorded to the desired state, without reading the catalog."""
    changes = grants.diff_grants(Tables.of(spark, source).grant_sets)
    return changes.select(
        ORG, grant_scope().alias("scope"), *GRANT[1:], "action", "phase"
    )


def diff_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the membership changes from the recorded to the desired state, by email, without reading the catalog."""
    return memberships.diff_memberships(Tables.of(spark, source).membership_sets)


def diff_role_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the role edge changes from the recorded to the desired state, without reading the catalog."""
    return edges.diff_role_edges(Tables.of(spark, source).declared_objects)


def three_way_grant_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Distinguish pending grant changes from drift caused by manual changes."""
    tables = Tables.of(spark, source)
    return grants.compute_three_way_drift(tables.grant_sets, tables.role_grants)


def grant_change_batches(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    batch_size: int | None = None
) -> DataFrame:
    """Write the planned grant changes as JSON `requests`, one per target and action.

    Set `batch_size` to split larger request bodies into numbered batches.
    """
    tables = Tables.of(spark, source, *inputs.GRANT_PLAN_INPUTS)

    def build_outputs() -> Outputs:
        batches = requests.grant_requests(inputs.grant_changes(tables), batch_size)
        return {"requests": partition_by_phase(batches.drop("kind"))}

    return publish(
        tables, target, "grant_change_batches", build_outputs, batch_size=batch_size
    ).read("requests")


def member_change_batches(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    batch_size: int | None = None
) -> DataFrame:
    """Write the planned membership changes as JSON `requests`, one per role and action.

    Set `batch_size` to split larger request bodies into numbered batches.
    """
    tables = Tables.of(spark, source, *inputs.MEMBERSHIP_PLAN_INPUTS)

    def build_outputs() -> Outputs:
        batches = requests.member_requests(
            inputs.membership_plan(tables).changes, batch_size
        )
        return {"requests": partition_by_phase(batches.drop("kind"))}

    return publish(
        tables, target, "member_change_batches", build_outputs, batch_size=batch_size
    ).read("requests")


def edge_change_batches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the planned role edge changes as JSON `requests`, one per edge, targeting the parent role."""
    tables = Tables.of(spark, source, *inputs.EDGE_PLAN_INPUTS)
    with open_version(tables, target, "edge_change_batches") as version:
        version.write(
            requests=partition_by_phase(
                requests.edge_requests(inputs.edge_plan(tables).changes).drop("kind")
            )
        )
    return version.read("requests")


def apply_grant_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the planned revokes and grants into the grants table, and publish its next version."""
    tables = Tables.of(spark, source, *inputs.GRANT_PLAN_INPUTS)
    version = publish(
        tables,
        target,
        "apply_grant_changes",
        lambda: {"role_grants": inputs.next_grants(tables)},
    )
    return version.read("role_grants")


def apply_membership_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    remove_admins: bool = False
) -> DataFrame:
    """Merge the planned removals and additions into `memberships`, and publish the updated `catalog_roles`."""
    tables = Tables.of(spark, source, *inputs.MEMBERSHIP_PLAN_INPUTS)
    with open_version(
        tables, target, "apply_membership_changes", remove_admins=remove_admins
    ) as version:
        if not version.committed:
            next_memberships = version.keep(
                "memberships", inputs.next_memberships(tables, remove_admins)
            )
            version.write(
                catalog_roles=nesting.with_members(
                    tables.catalog_roles, next_memberships, tables.org_members
                )
            )
    return version.read("memberships")


def apply_role_edge_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the planned role edge changes into `role_edges`, and publish the updated `catalog_roles`."""
    tables = Tables.of(spark, source, *inputs.EDGE_PLAN_INPUTS)
    with open_version(tables, target, "apply_role_edge_changes") as version:
        next_edges = nesting.with_parent_ids(
            version.keep("role_edges", inputs.next_edges(tables)), tables.catalog_roles
        )
        version.write(
            catalog_roles=nesting.with_children(tables.catalog_roles, next_edges)
        )
    return version.read("role_edges")


def apply_object_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the planned object changes into the recorded state, and return the resulting objects.

    Writes `plan`, `declared_objects`, and `findings` for skipped changes: those that are invalid,
    are unsupported, or would delete a role that is still in use.
    """
    tables = Tables.of(spark, source, *inputs.OBJECT_PLAN_INPUTS)
    with open_version(tables, target, "apply_object_changes") as version:
        plan = version.keep("plan", inputs.object_plan(tables))
        next_state = objects.apply_object_changes(tables.load("declared_objects"), plan)
        version.write(
            declared_objects=next_state, findings=objects.skipped_change_findings(plan)
        )
    return objects.get_planned_objects(plan)
