"""Role mining: propose a smaller, flat set of roles that exactly preserves every principal's access.

Finding the smallest such set is NP-hard (Vaidya et al., SACMAT 2007). This heuristic starts from the
existing roles and applies only access-preserving reductions, so the number of roles and assignments
never increases.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.audit import masks
from grantscope.audit.access import assignments
from grantscope.audit.hierarchy import AcyclicHierarchy
from grantscope.model import ORG, PRINCIPAL, ROLE_ID
from grantscope.operators.joins import (
    CELL,
    JoinGrouping,
    fan_out,
    semi_join,
    copartitioned_anti_join,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.sets import group_equal_sets
from grantscope.session import materialize, materialize_all


@dataclass(frozen=True)
class RoleProposal:
    """The `grants` and `assignments` of the proposed roles. Each role reuses the id of one that it replaces."""

    grants: DataFrame
    assignments: DataFrame


def mine_roles(
    roles: DataFrame, credentials: DataFrame, role_grants: DataFrame
) -> RoleProposal:
    """Flatten the role hierarchy and remove redundant roles and assignments.

    1. Drop roles that are unassigned or grant no access.
    2. Merge roles that grant identical access.
    3. Drop an assignment if another role of the same principal inherits from that role.
    4. Merge roles with identical principals, taking the union of their grants.
    """
    hierarchy = AcyclicHierarchy.of(roles)
    lineage = hierarchy.lineage
    role_assignments, direct_masks = materialize_all(
        hierarchy.merged(assignments(roles, credentials).drop("role_name")).distinct(),
        masks.pack_masks(hierarchy.merged(role_grants)).withColumnRenamed(
            "role_id", "ancestor_id"
        ),
    )
    grant_sources = semi_join(
        lineage.union(roles.selectExpr(*ROLE_ID, "role_id AS ancestor_id")),
        role_assignments,
        ROLE_ID,
    )
    effective_masks = materialize(
        _merge_linked_masks(
            direct_masks, materialize(grant_sources), "ancestor_id", "role_id"
        )
    )

    access_groups = _find_representatives(
        effective_masks, [*masks.MASK_TARGET_KEY, "bits"]
    )
    role_assignments = _remap_assignments(role_assignments, access_groups)

    # A descendant now grants strictly more than each of its ancestors, so no two assignments can imply each other.
    lineage = _remap_roles(
        _remap_roles(lineage, access_groups), access_groups, "ancestor_id"
    ).filter("role_id != ancestor_id")
    implied = fan_out(
        role_assignments, materialize(lineage.distinct()), ROLE_ID
    ).withColumn("role_id", F.col("ancestor_id"))
    role_assignments = materialize(
        copartitioned_anti_join(role_assignments, implied, [*PRINCIPAL, "role_id"])
    )

    principal_groups = _find_representatives(role_assignments, PRINCIPAL[1:])
    proposed_grants = masks.unpack_masks(
        _merge_linked_masks(effective_masks, principal_groups, "role_id", "leader"),
        ROLE_ID,
    )
    return RoleProposal(
        proposed_grants, _remap_assignments(role_assignments, principal_groups)
    )


def _merge_linked_masks(
    grant_masks: DataFrame, links: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """For each `dst_col` role in `links`, return the bitwise OR of the masks of its `src_col` roles.

    The destination role is returned as `role_id`. Masks replicated by the join aren't shuffled.
    """
    linked_masks = fan_out(
        grant_masks,
        links,
        [ORG, src_col],
        JoinGrouping(masks.MASK_TARGET_KEY, [dst_col]),
    )
    grouped = linked_masks.groupBy(
        CELL, ORG, F.col(dst_col).alias("role_id"), *masks.MASK_TARGET_KEY
    )
    return grouped.agg(F.bit_or("bits").alias("bits")).drop(CELL)


def _remap_assignments(
    role_assignments: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Replace each assigned role with its representative and deduplicate. Roles without one are dropped."""
    remapped = fan_out(
        representatives, role_assignments, ROLE_ID, JoinGrouping(["leader"], PRINCIPAL)
    )
    return materialize(
        remapped.selectExpr(CELL, *PRINCIPAL, "leader AS role_id").distinct().drop(CELL)
    )


def _find_representatives(df: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    return materialize(
        group_equal_sets(df, [ORG], "role_id", item_cols).select(*ROLE_ID, "leader")
    )


def _remap_roles(
    df: DataFrame, representatives: DataFrame, role_col: str = "role_id"
) -> DataFrame:
    """Replace each role with its group's representative, dropping rows whose role has none."""
    matched = null_safe_join(
        df, representatives.withColumnRenamed("role_id", role_col), [ORG, role_col]
    )
    return matched.withColumn(role_col, F.col("leader")).drop("leader")


def summarize_savings(
    proposal: RoleProposal, roles: DataFrame, credentials: DataFrame
) -> DataFrame:
    """Count the current and proposed roles and direct assignments per organization."""
    dfs_by_metric = {
        "roles_now": roles,
        "roles_proposed": proposal.assignments.select(*ROLE_ID).distinct(),
        "assignments_now": assignments(roles, credentials).distinct(),
        "assignments_proposed": proposal.assignments,
    }
    combined = union_by_name(
        *(df.select(ORG, F.lit(1).alias(name)) for name, df in dfs_by_metric.items())
    )
    return combined.groupBy(ORG).agg(
        *(F.count(name).alias(name) for name in dfs_by_metric)
    )
