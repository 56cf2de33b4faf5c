"""Compute how a plan would change each principal's effective access."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.audit import masks
from grantscope.audit.access import assignments
from grantscope.audit.hierarchy import AcyclicHierarchy, replace_with_representatives
from grantscope.catalog.edges import observed_edges
from grantscope.model import ADD, ORG, PERMISSION, PRINCIPAL, REMOVE, ROLE_ID
from grantscope.operators.joins import (
    CELL,
    JoinGrouping,
    fan_out,
    null_safe_join,
    bloom_semi_join,
    union_by_name,
    bloom_anti_join,
    flag_bloom_matches,
)
from grantscope.session import materialize, materialize_all


def access_impact(
    roles: DataFrame,
    credentials: DataFrame,
    role_grants: DataFrame,
    *,
    grant_changes: DataFrame,
    next_memberships: DataFrame,
    next_edges: DataFrame,
) -> DataFrame:
    """Return the `impact` of the grant changes and the planned memberships and edges on each principal's permissions.

    Access to a target can change only if the principal's roles or the target's grants change. Bloom filters
    select those pairs, plus a few false positives. The pairs are expanded once for both states and compared within
    the join's partitions. Roles that share a cycle in both states are treated as one role.
    """
    role_assignments = _union_current_and_planned(
        assignments(roles, credentials),
        assignments(roles, credentials, next_memberships),
    )
    hierarchy = AcyclicHierarchy.of(
        roles,
        _union_current_and_planned(observed_edges(roles), next_edges),
        ["planned"],
    )
    stable_representatives = materialize(
        _stable_cycle_representatives(hierarchy.leaders)
    )
    cycle_roles = hierarchy.leaders.selectExpr(
        ORG, "planned", "leader AS role_id", "role_id AS ancestor_id"
    )
    role_assignments, cycle_peers, grants = materialize_all(
        hierarchy.merged(role_assignments.drop("role_name")),
        replace_with_representatives(cycle_roles, stable_representatives, "ancestor_id")
        .filter("role_id != ancestor_id")
        .distinct(),
        _current_and_planned_masks(role_grants, grant_changes, stable_representatives),
    )
    grants = flag_bloom_matches(
        grants, grants.filter("now != next"), [ORG, *masks.MASK_TARGET_KEY], "regranted"
    )
    principal_roles = _current_and_planned_roles(
        role_assignments, hierarchy.lineage, cycle_peers
    )
    reassigned = bloom_semi_join(
        principal_roles, principal_roles.filter("holds_now != holds_next"), PRINCIPAL
    )
    candidates = union_by_name(
        principal_roles.withColumn("regranted", F.lit(True)),
        reassigned.withColumn("regranted", F.lit(False)),
    )

    # Join targets with changed grants to all of a role's holders, and other targets only to holders whose roles changed.
    join_key = F.struct("role_id", "regranted")
    join_inputs = (
        df.withColumn("share", join_key).drop("role_id", "regranted")
        for df in (candidates, grants)
    )
    changed_masks = (
        fan_out(
            *materialize_all(*join_inputs),
            [ORG, "share"],
            JoinGrouping(PRINCIPAL, masks.MASK_TARGET_KEY),
        )
        .groupBy(CELL, *PRINCIPAL, *masks.MASK_TARGET_KEY)
        .agg(
            F.expr("bit_or(if(holds_now, now, 0)) AS now"),
            F.expr("bit_or(if(holds_next, next, 0)) AS next"),
        )
        .filter("now != next")
    )
    impact_expr = """CASE WHEN before = 0 THEN 'gained' WHEN after = 0 THEN 'lost'
                     WHEN after > before THEN 'grant_option_gained' ELSE 'grant_option_lost' END"""
    return (
        masks.explode_slots(changed_masks)
        .withColumns(
            {
                "before": masks.privilege_level("now"),
                "after": masks.privilege_level("next"),
            }
        )
        .filter("before != after")
        .selectExpr(*PRINCIPAL, *PERMISSION, f"{impact_expr} AS impact")
    )


def _union_current_and_planned(current: DataFrame, planned: DataFrame) -> DataFrame:
    return union_by_name(
        current.withColumn("planned", F.lit(False)),
        planned.withColumn("planned", F.lit(True)),
    )


def _current_and_planned_roles(
    role_assignments: DataFrame, lineage: DataFrame, cycle_peers: DataFrame
) -> DataFrame:
    """Return each principal with every `role_id` it holds in either state, flagged by `holds_now` and `holds_next`.

    The role closure is computed first, so the principals are joined only once.
    """
    state_keys = [*ROLE_ID, "planned"]
    closure = materialize(
        union_by_name(
            lineage,
            role_assignments.select(*state_keys)
            .distinct()
            .withColumn("ancestor_id", F.col("role_id")),
        )
    )
    peers = cycle_peers.selectExpr(
        ORG, "planned", "role_id AS ancestor_id", "ancestor_id AS mate"
    )
    cycle_keys = [ORG, "ancestor_id", "planned"]
    peer_ancestors = fan_out(
        bloom_semi_join(closure, peers, cycle_keys), peers, cycle_keys
    ).selectExpr(*state_keys, "mate AS ancestor_id")
    closure = union_by_name(closure, materialize(peer_ancestors)).withColumnRenamed(
        "planned", "leads_next"
    )
    principal_roles = fan_out(
        closure, role_assignments, ROLE_ID, JoinGrouping(["ancestor_id"], PRINCIPAL)
    ).filter("planned = leads_next")
    principal_roles = principal_roles.groupBy(
        CELL, *PRINCIPAL, F.col("ancestor_id").alias("role_id")
    )
    principal_roles = principal_roles.agg(
        F.expr("NOT min(planned) AS holds_now"), F.expr("max(planned) AS holds_next")
    )
    return materialize(principal_roles.drop(CELL))


def _stable_cycle_representatives(representatives: DataFrame) -> DataFrame:
    """Map each role in a cycle in either state to the smallest role id sharing its cycle in both states, or to itself."""
    cycles = representatives.groupBy(*ROLE_ID).agg(
        F.expr("coalesce(min(if(planned, NULL, leader)), role_id) AS now"),
        F.expr("coalesce(min(if(planned, leader, NULL)), role_id) AS next"),
    )
    group_keys = [ORG, "now", "next"]
    return null_safe_join(
        cycles,
        cycles.groupBy(*group_keys).agg(F.min("role_id").alias("leader")),
        group_keys,
    ).select(*ROLE_ID, "leader")


def _current_and_planned_masks(
    role_grants: DataFrame, grant_changes: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return each role's `now` and `next` bitmasks per target. Changes are applied before merging by representative."""

    def aggregate_bits(action: str | None) -> Column:
        return F.bit_or(
            F.when(F.col("action").eqNullSafe(action), F.col("bit")).otherwise(0)
        )

    planned_bits = (
        aggregate_bits(None)
        .bitwiseAND(F.bitwise_not(aggregate_bits(REMOVE)))
        .bitwiseOR(aggregate_bits(ADD))
    )
    grants = (
        masks.with_privilege_bit(union_by_name(role_grants, grant_changes))
        .groupBy(*ROLE_ID, *masks.MASK_TARGET_KEY)
        .agg(
            masks.add_implied_held_bits(aggregate_bits(None)).alias("now"),
            masks.add_implied_held_bits(planned_bits).alias("next"),
        )
    )
    grants = materialize(grants)
    merged_masks = replace_with_representatives(
        bloom_semi_join(grants, representatives, ROLE_ID), representatives
    ).groupBy(*ROLE_ID, *masks.MASK_TARGET_KEY)
    merged_masks = merged_masks.agg(
        F.bit_or("now").alias("now"), F.bit_or("next").alias("next")
    )
    return union_by_name(
        bloom_anti_join(grants, representatives, ROLE_ID), merged_masks
    )
