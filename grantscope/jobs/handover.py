"""Sync state between runs: import existing resources and capture the service's changes for the next plan.

Outputs are published under the names of the input tables they replace, so downstream jobs can read them via `after`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.audit.confirmation import confirm_changes
from grantscope.catalog import imports, nesting, roles, unmanaged
from grantscope.catalog.binding import ASSIGNED_ATTRIBUTES, bind_objects
from grantscope.catalog.declarations import (
    to_declared_tables,
    union_declarations,
    recorded_identities,
)
from grantscope.catalog.edges import edge_id, observed_edges
from grantscope.catalog.memberships import observed_memberships
from grantscope.findings import findings
from grantscope.functions.columns import grant_id, grants_kind, grant_scope
from grantscope.jobs import inputs
from grantscope.jobs.publishing import (
    Outputs,
    partition_by_phase,
    open_version,
    publish,
    replace_state_rows,
)
from grantscope.model import DESIRED, GRANT, ORG, RECORDED, ROLE_ID
from grantscope.operators.joins import anti_join, union_by_name
from grantscope.plans import objects, requests
from grantscope.plans.departures import MemberDepartures
from grantscope.session import run_in_parallel, materialize
from grantscope.sources.schemas import align_to_table_schema
from grantscope.sources.tables import AMENDS_DESIRED, Source, Tables


def _recorded(tables: Tables) -> DataFrame:
    return recorded_identities(
        *inputs.load_declared_tables(tables),
        tables.catalog_roles,
        tables.catalog_databases,
    )


def declare_unmanaged_objects(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List the catalog resources missing from the recorded state, with an import id for each importable one.

    Writes proposed desired rows for review as `proposed_<declared table>`, import requests as
    `lookup_requests`, and `findings` for resources that can't be imported.
    """
    tables = Tables.of(
        spark, source, *inputs.DECLARED_INPUTS, *inputs.OBJECT_INPUTS, "role_grants"
    )

    def build_outputs() -> Outputs:
        observed = inputs.load_observed_objects(tables)
        snapshot = (tables.catalog_roles, tables.role_grants)
        resources = unmanaged.catalog_resources(observed, *snapshot)
        resources = materialize(
            unmanaged.find_unmanaged_resources(resources, _recorded(tables), observed)
        )
        proposed = materialize(
            unmanaged.find_undeclared_resources(
                resources, union_declarations(*inputs.load_declared_tables(tables))
            )
        )
        return {
            "unmanaged": resources.select(
                ORG, "kind", "object_id", "parent_role_name", "status", "import_id"
            ),
            **{
                f"proposed_{name}": df
                for name, df in to_declared_tables(proposed, DESIRED, *snapshot).items()
            },
            "lookup_requests": unmanaged.import_requests(resources),
            "findings": findings(
                resources.filter("status != 'importable'"),
                F.col("status"),
                subject="object_id",
            ),
        }

    return publish(tables, target, "declare_unmanaged_objects", build_outputs).read(
        "unmanaged"
    )


def record_imports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Record each imported object at its declared address, so that the next plan doesn't create it again.

    Writes the full recorded state of the three declared tables, leaving existing rows unchanged, and
    `findings` for rejected, unclaimed or ambiguous imports.
    """
    tables = Tables.of(
        spark,
        source,
        *inputs.DECLARED_INPUTS,
        *inputs.OBJECT_INPUTS,
        "role_grants",
        "lookup_requests",
    )

    def build_outputs() -> Outputs:
        resolved_requests = materialize(
            imports.resolve_import_requests(
                tables.lookup_requests, inputs.load_observed_objects(tables)
            )
        )
        declarations = union_declarations(*inputs.load_declared_tables(tables))
        assignments = materialize(
            imports.assign_import_addresses(
                imports.imported_resources(resolved_requests),
                declarations,
                _recorded(tables),
            )
        )
        imported_tables = to_declared_tables(
            assignments.filter("status = 'adopted'"),
            RECORDED,
            tables.catalog_roles,
            tables.role_grants,
        )
        unassigned_findings = findings(
            assignments.filter("status IN ('unclaimed', 'ambiguous')"),
            F.col("status"),
            subject="object_id",
        )
        return {
            "imports": assignments.select(
                ORG, "kind", "object_id", "requests", "status", "address"
            ),
            **{
                name: replace_state_rows(tables, name, F.lit(False), df)
                for name, df in imported_tables.items()
            },
            "findings": union_by_name(
                imports.import_failure_findings(resolved_requests), unassigned_findings
            ),
        }

    return publish(tables, target, "record_imports", build_outputs).read("imports")


def bind_created_objects(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Record the service-assigned ids of created objects by matching them against the observed tables.

    Run this after the job that wrote the state, once a newer export is available. Writes the full recorded
    state as `declared_objects`, and `findings` for objects that are still pending or are ambiguous.
    """
    tables = Tables.of(spark, source, *inputs.OBJECT_PLAN_INPUTS, *inputs.OBJECT_INPUTS)

    def build_outputs() -> Outputs:
        plan = materialize(inputs.object_plan(tables))
        bindings = materialize(
            bind_objects(
                objects.get_planned_objects(plan), inputs.load_observed_objects(tables)
            )
        )
        bound_df = align_to_table_schema(
            bindings.filter("status = 'bound'").withColumn("side", F.lit(RECORDED)),
            "declared_objects",
        )
        next_state = objects.apply_object_changes(tables.load("declared_objects"), plan)
        unbound_df = bindings.filter("status IN ('pending', 'ambiguous')")
        return {
            "bindings": bindings.select(
                *objects.OBJECT_KEY, "status", "candidates", *ASSIGNED_ATTRIBUTES
            ),
            "declared_objects": anti_join(
                next_state, bound_df, objects.OBJECT_KEY
            ).unionByName(bound_df),
            "findings": findings(
                unbound_df, F.col("status"), attribute="candidates", value="candidates"
            ),
        }

    return publish(tables, target, "bind_created_objects", build_outputs).read(
        "bindings"
    )


def apply_role_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    remove_admins: bool = False,
) -> DataFrame:
    """Merge the planned memberships, role edges and renames into the next `catalog_roles`, and return it flattened.

    An edge may reference its parent role by the new name from a pending rename. `findings` lists rejected
    renames, and edges that were skipped because no role matches the parent name.
    """
    tables = Tables.of(
        spark, source, *inputs.MEMBERSHIP_PLAN_INPUTS, *inputs.EDGE_PLAN_INPUTS
    )

    def build_outputs() -> Outputs:
        current_roles = tables.catalog_roles
        validated_renames = roles.validate_renames(
            current_roles, roles.requested_renames(tables.declared_objects)
        )
        accepted_renames = validated_renames.filter("refusal IS NULL")
        role_names = current_roles.select(*ROLE_ID, "role_name").union(
            accepted_renames.select(*ROLE_ID, "new_name")
        )
        edges = materialize(
            nesting.with_parent_ids(inputs.next_edges(tables), role_names)
        )
        roles_with_members = nesting.with_members(
            current_roles,
            inputs.next_memberships(tables, remove_admins),
            tables.org_members,
        )
        missing_parent_findings = findings(
            edges.filter("role_id IS NULL"),
            "parent_missing",
            kind="role_edge",
            subject=edge_id(),
        )
        return {
            "catalog_roles": nesting.with_renames(
                materialize(nesting.with_children(roles_with_members, edges)),
                accepted_renames,
            ),
            "findings": union_by_name(
                roles.rejected_rename_findings(validated_renames),
                missing_parent_findings,
            ),
        }

    next_roles = publish(
        tables, target, "apply_role_changes", build_outputs, remove_admins=remove_admins
    ).read("catalog_roles")
    records_by_type = {
        "role": next_roles,
        "edge": observed_edges(next_roles, "role_id", "role_name"),
        "membership": observed_memberships(next_roles),
    }
    flattened_df = union_by_name(
        *(df.withColumn("record", F.lit(name)) for name, df in records_by_type.items())
    )
    return flattened_df.select(
        *ROLE_ID,
        "role_name",
        "record",
        "child_role_name",
        "member_id",
        "email",
        "with_admin",
    )


def confirm_planned_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    remove_admins: bool = False,
) -> DataFrame:
    """Verify every planned grant, membership and role edge change against the polled API responses.

    The responses are assumed to be newer than the plan. Writes `findings` for changes that are still
    outstanding or were reverted.
    """
    tables = Tables.of(
        spark,
        source,
        *inputs.GRANT_PLAN_INPUTS,
        *inputs.MEMBERSHIP_PLAN_INPUTS,
        *inputs.EDGE_PLAN_INPUTS,
        "api_responses",
    )

    def build_outputs() -> Outputs:
        plans = (
            inputs.grant_plan(tables),
            inputs.membership_plan(tables, remove_admins),
            inputs.edge_plan(tables),
        )
        grant_changes, membership_changes, edge_changes = run_in_parallel(
            spark, [lambda plan=plan: plan.changes for plan in plans]
        )
        changes = union_by_name(
            grant_changes.withColumn("kind", grants_kind(grant_scope())),
            membership_changes.withColumn("kind", F.lit("membership")),
            edge_changes.withColumn("kind", F.lit("role_edge")).withColumnRenamed(
                "parent_role_name", "role_name"
            ),
        ).select(
            ORG,
            "kind",
            "action",
            *GRANT[1:],
            "role_name",
            "child_role_name",
            "member_id",
            "with_admin",
        )
        confirmations = materialize(confirm_changes(changes, tables.api_responses))
        unconfirmed_findings = findings(
            confirmations.filter("status IN ('outstanding', 'reverted')"),
            F.col("status"),
            subject=F.coalesce("role_name", grant_id()),
            attribute=F.col("action"),
            value=F.to_json(
                F.struct(
                    "privilege",
                    "with_grant",
                    "child_role_name",
                    "member_id",
                    "with_admin",
                )
            ),
        )
        return {"confirmations": confirmations, "findings": unconfirmed_findings}

    return publish(
        tables,
        target,
        "confirm_planned_changes",
        build_outputs,
        remove_admins=remove_admins,
    ).read("confirmations")


def offboard_departed_members(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    batch_size: int = requests.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Remove departed members from all roles and declared member lists, and flag roles left without an admin.

    Writes `removals`, the corresponding `requests`, `findings`, and the next `catalog_roles` and
    `membership_sets`. The latter includes the desired rows, which override those in a downstream job's source.
    """
    tables = Tables.of(spark, source, *inputs.MEMBERSHIP_PLAN_INPUTS)
    with open_version(
        tables, target, "offboard_departed_members", batch_size=batch_size
    ) as version:
        if not version.committed:
            plan = MemberDepartures(
                tables.catalog_roles, tables.org_members, tables.load("membership_sets")
            )
            version.notes[AMENDS_DESIRED] = ["membership_sets"]
            version.write(
                removals=plan.removals,
                requests=partition_by_phase(
                    requests.member_requests(plan.changes, batch_size)
                ),
                findings=plan.findings,
                catalog_roles=plan.next_roles,
                membership_sets=plan.next_membership_sets,
            )
    return version.read("removals")
