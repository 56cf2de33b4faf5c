"""Plan the changes that bring the catalog to its desired state.

The reconcile jobs write `changes`, the API `requests` that apply them, `findings`, and the next recorded
state, which is named after its declared table. Requests for a target with more than `batch_size` changes
are split into numbered batches of roughly that size.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.catalog import validation
from grantscope.catalog.roles import role_dependencies
from grantscope.functions.columns import grants_kind, is_on_side, grant_scope
from grantscope.jobs import inputs
from grantscope.jobs.publishing import (
    partition_by_phase,
    open_version,
    replace_state_rows,
)
from grantscope.model import DESIRED, ORG, REMOVE
from grantscope.operators.joins import anti_join, union_by_name
from grantscope.plans import objects, requests
from grantscope.plans.cascade import plan_cascade
from grantscope.plans.plan import Plan
from grantscope.plans.teardown import plan_teardown, teardown_findings
from grantscope.session import run_in_parallel, materialize
from grantscope.sources.tables import Source, Tables
from grantscope.sources.versions import WriteLayout, Version


def _publish_plan(
    version: Version,
    planner: Callable[[Tables], Plan],
    to_requests: Callable[[DataFrame], DataFrame],
    tables: Tables,
    table_name: str,
    replace_where: Column,
) -> DataFrame:
    """Publish a plan for the rows of a declared table matching `replace_where`, and return the persisted changes."""

    def write_changes_and_requests() -> None:
        version.write(
            requests=partition_by_phase(to_requests(version.keep("changes", changes)))
        )

    def write_findings_and_state() -> None:
        version.write(
            findings=plan.findings,
            **{
                table_name: replace_state_rows(
                    tables, table_name, replace_where, plan.state
                )
            },
        )

    if not version.committed:
        with version:
            plan = planner(tables)
            changes = WriteLayout(plan.changes, ["phase"])
            run_in_parallel(
                tables.spark, [write_changes_and_requests, write_findings_and_state]
            )
    return version.read("changes")


def _reconcile_grants(
    tables: Tables, target: str | None, scope: str, batch_size: int
) -> DataFrame:
    version = open_version(
        tables, target, "reconcile_grants", scope=scope, batch_size=batch_size
    )
    planner = partial(inputs.grant_plan, scope=scope)
    to_requests = partial(requests.grant_requests, batch_size=batch_size)
    return _publish_plan(
        version, planner, to_requests, tables, "grant_sets", F.col("scope") == scope
    )


def reconcile_database_grants(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    batch_size: int = requests.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Plan the database grants to revoke and add."""
    return _reconcile_grants(
        Tables.of(spark, source, *inputs.GRANT_PLAN_INPUTS),
        target,
        "database",
        batch_size,
    )


def reconcile_warehouse_grants(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    batch_size: int = requests.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Plan the warehouse grants to revoke and add."""
    tables = Tables.of(spark, source, *inputs.WAREHOUSE_GRANT_PLAN_INPUTS)
    return _reconcile_grants(tables, target, "warehouse", batch_size).drop(
        "database_id"
    )


def reconcile_memberships(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    remove_admins: bool = False,
    batch_size: int = requests.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Plan the members to remove from and add to each managed role.

    With `remove_admins`, admins are also removed from roles whose membership is no longer declared.
    """
    tables = Tables.of(spark, source, *inputs.MEMBERSHIP_PLAN_INPUTS)
    version = open_version(
        tables,
        target,
        "reconcile_memberships",
        remove_admins=remove_admins,
        batch_size=batch_size,
    )
    planner = partial(inputs.membership_plan, remove_admins=remove_admins)
    to_requests = partial(requests.member_requests, batch_size=batch_size)
    return _publish_plan(
        version, planner, to_requests, tables, "membership_sets", F.lit(True)
    )


def reconcile_role_edges(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Plan the role edges to remove and add."""
    tables = Tables.of(spark, source, *inputs.EDGE_PLAN_INPUTS)
    version = open_version(tables, target, "reconcile_role_edges")
    is_role_edge = F.col("kind") == "role_edge"
    return _publish_plan(
        version,
        inputs.edge_plan,
        requests.edge_requests,
        tables,
        "declared_objects",
        is_role_edge,
    )


def plan_object_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Determine the required action for each declared profile, warehouse, database, role and credential.

    Writes the `plan`, with each row's old and desired attributes, and `findings` for changes that can't be applied.
    """
    tables = Tables.of(spark, source, "declared_objects")
    with open_version(tables, target, "plan_object_changes") as version:
        version.write(plan=objects.plan_objects(tables.declared_objects))
        version.write(findings=objects.skipped_change_findings(version.read("plan")))
    return version.read("plan").select(
        *objects.OBJECT_KEY, "action", "changed", "object_id"
    )


def reconcile_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    remove_admins: bool = False,
    batch_size: int = requests.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Validate, plan and record all ten kinds as one version, and count the changes by organization, kind and action.

    Writes the four plans, one `findings` table, `requests` partitioned by phase and kind, and the next recorded
    state of the three declared tables. Requests must be sent in `phase` and `step` order, which allows a role
    to be deleted when the same plan removes all of its dependencies. A restarted run reuses completed tables.
    """
    tables = Tables.of(
        spark,
        source,
        *inputs.GRANT_PLAN_INPUTS,
        *inputs.MEMBERSHIP_PLAN_INPUTS,
        *inputs.OBJECT_PLAN_INPUTS,
    )
    version = open_version(
        tables,
        target,
        "reconcile_catalog",
        remove_admins=remove_admins,
        batch_size=batch_size,
    )
    if not version.committed:
        with version:
            _write_catalog_plan(version, tables, remove_admins, batch_size)

    planned_changes = union_by_name(
        version.read("object_plan").filter("action != 'same'"),
        version.read("grant_changes").withColumn("kind", grants_kind(grant_scope())),
        version.read("member_changes").withColumn("kind", F.lit("membership")),
        version.read("edge_changes").withColumn("kind", F.lit("role_edge")),
    )
    return planned_changes.groupBy(ORG, "kind", "action").agg(
        F.count("*").alias("changes")
    )


def _write_catalog_plan(
    version: Version, tables: Tables, remove_admins: bool, batch_size: int
) -> None:
    """Write the four plans in parallel, then derive the remaining outputs from the persisted plans."""
    grant_plan = inputs.grant_plan(tables)
    edge_plan = inputs.edge_plan(tables)
    membership_plan = inputs.membership_plan(tables, remove_admins)

    def write_plan(plan: Plan, changes_table: str, *state_tables: str) -> DataFrame:
        state_outputs = {
            name: replace_state_rows(tables, name, F.lit(True), plan.state)
            for name in state_tables
        }
        version.write(**{changes_table: plan.changes}, **state_outputs)
        return plan.findings

    def write_object_plan() -> DataFrame:
        plan = version.keep(
            "object_plan", objects.plan_objects(tables.declared_objects)
        )
        roles_to_delete = plan.filter("kind = 'role' AND action = 'delete'").selectExpr(
            ORG, "old.name AS role_name"
        )
        return materialize(
            role_dependencies(roles_to_delete, tables.catalog_roles, tables.role_grants)
        )

    dependencies, *finding_dfs = run_in_parallel(
        tables.spark,
        [
            write_object_plan,
            lambda: write_plan(grant_plan, "grant_changes", "grant_sets"),
            lambda: write_plan(membership_plan, "member_changes", "membership_sets"),
            lambda: write_plan(edge_plan, "edge_changes"),
            lambda: _extra_validation_findings(tables),
        ],
    )
    access_changes = union_by_name(
        *map(version.read, ("grant_changes", "member_changes", "edge_changes"))
    )
    remaining_dependencies = anti_join(
        dependencies,
        access_changes.filter(F.col("action") == REMOVE),
        dependencies.drop("tied_role").columns,
    )
    in_use_roles = remaining_dependencies.selectExpr(ORG, "tied_role AS role_name")
    changed_objects = version.read("object_plan").filter("action != 'same'")
    object_changes = materialize(
        objects.block_roles_in_use(changed_objects, in_use_roles)
    )
    all_requests = union_by_name(
        requests.build_object_requests(object_changes),
        requests.grant_requests(version.read("grant_changes"), batch_size),
        requests.member_requests(version.read("member_changes"), batch_size),
        requests.edge_requests(version.read("edge_changes")),
    )
    non_edge_objects = tables.load("declared_objects").filter("kind != 'role_edge'")
    version.write(
        findings=union_by_name(
            *finding_dfs, objects.skipped_change_findings(object_changes)
        ),
        requests=partition_by_phase(requests.add_request_steps(all_requests), "kind"),
        declared_objects=objects.apply_object_changes(
            non_edge_objects, object_changes
        ).unionByName(edge_plan.state),
    )


def _extra_validation_findings(tables: Tables) -> DataFrame:
    """Return the desired-state validation errors that the individual plans don't report."""
    desired_objects = tables.declared_objects.filter(is_on_side(DESIRED)).filter(
        "kind != 'role_edge'"
    )
    conflicts = validation.membership_conflicts(
        tables.membership_sets.filter(is_on_side(DESIRED))
    )
    return union_by_name(
        validation.missing_attributes(desired_objects), conflicts
    ).distinct()


def destroy_managed_state(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Plan a four-phase teardown of all recorded resources, and flag the roles whose deletion would be rejected.

    Writes the `plan`, the `requests` partitioned by phase (excluding blocked roles), and `findings`.
    """
    tables = Tables.of(
        spark, source, *inputs.DECLARED_INPUTS, "catalog_roles", "role_grants"
    )
    with open_version(tables, target, "destroy_managed_state") as version:
        version.write(
            plan=plan_teardown(
                *inputs.load_declared_tables(tables),
                tables.catalog_roles,
                tables.role_grants,
            )
        )
        plan = version.read("plan")
        version.write(
            requests=partition_by_phase(
                plan.filter("NOT blocked")
                .drop("blocked")
                .withColumn("action", F.lit("delete"))
            ),
            findings=teardown_findings(plan, *inputs.load_declared_tables(tables)),
        )
    return plan.drop("body")


def plan_cascading_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Plan the ordered steps that propagate replaced databases and renamed or recreated roles to their dependents."""
    tables = Tables.of(spark, source)
    return plan_cascade(
        *inputs.load_declared_tables(tables),
        tables.catalog_roles,
        tables.catalog_databases,
        tables.role_grants,
    )
