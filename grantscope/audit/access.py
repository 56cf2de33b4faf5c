"""Effective access reports. A principal is a member or a credential; it holds its assigned roles and their ancestors.

Only `effective_access` expands every (principal, permission) pair, which is by far the largest table in the
catalog. The count-only reports avoid joining a large role's grants to all of its holders. All reports except
`role_paths` collapse each cycle into a single role.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.audit import masks
from grantscope.audit.grants import grants_by_role
from grantscope.audit.hierarchy import AcyclicHierarchy, shortest_ancestor_paths
from grantscope.catalog.grants import observed_grants
from grantscope.catalog.memberships import observed_memberships
from grantscope.functions.columns import as_set, flag
from grantscope.model import (
    GRANT_KEY,
    GRANT_TARGET,
    ORG,
    PERMISSION,
    PRINCIPAL,
    ROLE_ID,
    ROLE_NAME,
    WAREHOUSE,
)
from grantscope.operators.joins import (
    CELL,
    JoinGrouping,
    fan_out,
    colocate_by_key,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import first_per_key, top_n_per_key
from grantscope.operators.sets import compute_union_sizes
from grantscope.session import run_in_parallel, materialize, materialize_all

# 2^14 buckets give a standard error of 0.8%, in at most 16 kB.
_HLL_LG_CONFIG_K = 14


def assignments(
    roles: DataFrame, credentials: DataFrame, memberships: DataFrame | None = None
) -> DataFrame:
    """Return each principal with the id and name of every directly assigned catalog role. Duplicates are kept.

    If given, `memberships` (keyed by role name) overrides the observed memberships.
    """
    role_names = roles.select(*ROLE_ID, "role_name")
    members = (
        observed_memberships(roles)
        if memberships is None
        else null_safe_join(memberships, role_names, ROLE_NAME)
    )
    return union_by_name(
        members.selectExpr(
            ORG,
            "'member' AS principal_kind",
            "member_id AS principal_id",
            "role_id",
            "role_name",
        ),
        null_safe_join(credentials, role_names, ROLE_ID).selectExpr(
            ORG,
            "'credential' AS principal_kind",
            "credential_id AS principal_id",
            "role_id",
            "role_name",
        ),
    )


def propagate_to_ancestors(
    df: DataFrame, lineage: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each row plus a copy for every ancestor of its role. Both inputs are read more than once."""
    inherited = fan_out(df, lineage, [*ROLE_ID, *by]).withColumn(
        "role_id", F.col("ancestor_id")
    )
    return df.union(inherited.select(*df.columns))


def held_roles(role_assignments: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return each principal with every `role_id` it holds, directly or by inheritance, through its `assignments`.

    Direct assignments are kept as is. Inherited roles are deduplicated within the join's partitions, so
    multiple paths to the same role are never shuffled. Both inputs are read more than once.
    """
    direct = role_assignments.select(*PRINCIPAL, "role_id")
    inherited = fan_out(
        direct, lineage, ROLE_ID, JoinGrouping(PRINCIPAL, ["ancestor_id"])
    )
    return direct.union(
        inherited.select(CELL, *PRINCIPAL, "ancestor_id").distinct().drop(CELL)
    )


def effective_access(
    roles: DataFrame, credentials: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Return every principal's permissions. `with_grant` is true if any of its roles has the grant option."""
    hierarchy = AcyclicHierarchy.of(roles)
    inputs = hierarchy.merged(assignments(roles, credentials)), masks.pack_masks(
        hierarchy.merged(role_grants)
    )
    tasks = [lambda: hierarchy.lineage, lambda: materialize_all(*inputs)]
    lineage, (role_assignments, grant_masks) = run_in_parallel(
        roles.sparkSession, tasks
    )
    principal_roles = materialize(held_roles(role_assignments, lineage))
    joined = fan_out(
        principal_roles,
        grant_masks,
        ROLE_ID,
        JoinGrouping(PRINCIPAL, masks.MASK_TARGET_KEY),
    )
    principal_masks = joined.groupBy(CELL, *PRINCIPAL, *masks.MASK_TARGET_KEY).agg(
        F.bit_or("bits").alias("bits")
    )
    return masks.unpack_masks(principal_masks, PRINCIPAL)


def permission_counts(
    roles: DataFrame, credentials: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Count the `permissions` and `grantable` permissions of each principal that has any access."""
    count_masks = {"permissions": masks.HELD_BITS, "grantable": masks.GRANTABLE_BITS}
    hierarchy = AcyclicHierarchy.of(roles)

    def build_held_roles() -> DataFrame:
        role_assignments = hierarchy.merged_in_place(
            materialize(assignments(roles, credentials).drop("role_name"))
        )
        return materialize(held_roles(role_assignments, hierarchy.lineage))

    def build_grant_masks() -> DataFrame:
        # A warehouse's grants have few distinct ids, so colocating them improves compression in every later step.
        grants = colocate_by_key(
            hierarchy.merged_in_place(observed_grants(role_grants)),
            WAREHOUSE,
            GRANT_KEY,
        )
        return materialize(
            masks.pack_masks(grants, by=[CELL])
            .drop(CELL)
            .sortWithinPartitions(*GRANT_TARGET)
        )

    return compute_union_sizes(
        *run_in_parallel(roles.sparkSession, [build_held_roles, build_grant_masks]),
        ROLE_ID,
        PRINCIPAL,
        count_masks
    )


def top_principals(counts: DataFrame, count: int) -> DataFrame:
    """Return the top `count` principals in each organization, ranked by `permission_counts`."""
    order = [F.desc("permissions"), F.desc("grantable"), *PRINCIPAL[1:]]
    return top_n_per_key(counts, [ORG], order, count).select(
        ORG, "place", *PRINCIPAL[1:], "permissions", "grantable"
    )


def access_quantiles(counts: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of `permission_counts` per organization and overall (null organization)."""
    quantiles = counts.rollup(ORG).agg(
        F.count("*").alias("principals"),
        F.percentile_approx(
            "permissions", [percent / 100 for percent in percents]
        ).alias("permissions"),
    )
    exploded_percentiles = F.inline(
        F.arrays_zip(F.lit(list(percents)).alias("percent"), "permissions")
    )
    return quantiles.select(ORG, "principals", exploded_percentiles).select(
        ORG, "percent", "principals", "permissions"
    )


def estimate_warehouse_principals(
    roles: DataFrame, credentials: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Estimate the number of principals with any access, per warehouse and per organization (null warehouse).

    Each role's principals are aggregated into one HyperLogLog sketch, so later steps shuffle only sketches.
    """
    hierarchy = AcyclicHierarchy.of(roles)
    principal = F.concat_ws("/", *PRINCIPAL[1:])
    direct = hierarchy.merged(assignments(roles, credentials)).groupBy(*ROLE_ID)
    direct = materialize(
        direct.agg(F.hll_sketch_agg(principal, _HLL_LG_CONFIG_K).alias("hll"))
    )
    holder_sketches = (
        propagate_to_ancestors(direct, hierarchy.lineage)
        .groupBy(*ROLE_ID)
        .agg(F.hll_union_agg("hll").alias("hll"))
    )
    return (
        null_safe_join(
            hierarchy.merged(role_grants.select(*WAREHOUSE, "role_id").distinct()),
            holder_sketches,
            ROLE_ID,
        )
        .groupingSets([list(WAREHOUSE), [ORG]], *WAREHOUSE)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("hll")).alias("audience"))
    )


def blast_radius(roles: DataFrame, credentials: DataFrame) -> DataFrame:
    """Count each role's `descendants`, and the members and credentials that a grant to the role would affect."""
    hierarchy = AcyclicHierarchy.of(roles)
    merged_roles = hierarchy.merged(
        roles.selectExpr(*ROLE_ID, "role_id AS own_id", "role_name")
    )
    closure = hierarchy.lineage.union(
        merged_roles.filter("role_id = own_id").select(*ROLE_ID, "own_id")
    )
    role_assignments = hierarchy.merged(assignments(roles, credentials))
    entities = union_by_name(
        role_assignments.selectExpr(
            *ROLE_ID,
            "principal_id AS id",
            "if(principal_kind = 'member', 1, 2) AS bits"
        ),
        merged_roles.selectExpr(*ROLE_ID, "own_id AS id", "4 AS bits"),
    )
    count_masks = {"member_count": 1, "credential_count": 2, "role_count": 4}
    counts = compute_union_sizes(
        *materialize_all(closure, entities), ROLE_ID, [ORG, "ancestor_id"], count_masks
    )
    return null_safe_join(
        merged_roles, counts.withColumnRenamed("ancestor_id", "role_id"), ROLE_ID
    ).selectExpr(
        ORG,
        "own_id AS role_id",
        "role_name",
        "role_count - 1 AS descendants",
        "member_count",
        "credential_count",
        "member_count + credential_count = 0 AS unused",
    )


def offboarding_impact(
    roles: DataFrame, credentials: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Find members who are the sole holder of a permission or the sole admin of a role, with a count of each.

    A set has exactly one element if and only if its min equals its max. Two principals therefore summarize
    all holders of a role, and then of a permission, so effective access is never expanded. Grants are shuffled
    as bitmasks, and all roles without a sole member collapse into one mask per target.
    """
    min_max_aggs = (F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    hierarchy = AcyclicHierarchy.of(roles)
    principal = F.struct(*PRINCIPAL[1:])
    direct_bounds = assignments(roles, credentials).withColumns(
        {"least": principal, "greatest": principal}
    )
    direct_bounds = materialize(
        hierarchy.merged(direct_bounds).groupBy(*ROLE_ID).agg(*min_max_aggs)
    )
    holder_bounds = (
        propagate_to_ancestors(direct_bounds, hierarchy.lineage)
        .groupBy(*ROLE_ID)
        .agg(*min_max_aggs)
    )
    sole_member_expr = "if(least = greatest AND least.principal_kind = 'member', least.principal_id, NULL) AS member_id"
    grant_masks = hierarchy.merged(
        masks.pack_masks(grants_by_role(role_grants), by=[CELL])
    ).hint("merge")
    member_masks = null_safe_join(
        grant_masks, holder_bounds.selectExpr(*ROLE_ID, sole_member_expr), ROLE_ID
    )
    member_masks = materialize(
        member_masks.groupBy(ORG, *masks.MASK_TARGET_KEY, "member_id").agg(
            F.bit_or("bits").alias("bits")
        )
    )
    sole_holders = (
        masks.unpack_masks(
            colocate_by_key(member_masks, GRANT_TARGET, ["other_privilege"]),
            [CELL, ORG, "member_id"],
        )
        .groupBy(CELL, ORG, *PERMISSION)
        .agg(F.count("*").alias("holders"), F.min("member_id").alias("member_id"))
        .filter("holders = 1 AND member_id IS NOT NULL")
    )

    admins = as_set(
        F.filter("role_members", lambda member: flag(member["with_admin"]))["member_id"]
    )
    sole_admins = roles.withColumn("admins", admins).filter("size(admins) = 1")
    return (
        union_by_name(
            sole_holders.selectExpr(ORG, "member_id", "true AS permission"),
            sole_admins.selectExpr(ORG, "admins[0] AS member_id", "true AS role"),
        )
        .groupBy(ORG, "member_id")
        .agg(
            F.count("permission").alias("sole_permissions"),
            F.count("role").alias("sole_admin_roles"),
        )
    )


def role_paths(roles: DataFrame, credentials: DataFrame) -> DataFrame:
    """Return the shortest inheritance `chain` from each principal to every role it holds."""
    role_assignments = assignments(roles, credentials).selectExpr(
        *PRINCIPAL, "role_name AS start"
    )
    chains = fan_out(
        materialize(role_assignments.distinct()),
        shortest_ancestor_paths(roles),
        [ORG, "start"],
    )
    shortest = first_per_key(chains, [*PRINCIPAL, "role_name"], ["hops", "chain"])
    return shortest.select(
        *PRINCIPAL, "role_name", "hops", F.array_join("chain", " > ").alias("chain")
    )
