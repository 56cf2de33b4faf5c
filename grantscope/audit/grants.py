"""Grant hygiene: redundant grants, duplicate and similar roles, and summaries and samples for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.audit import masks
from grantscope.audit.hierarchy import AcyclicHierarchy
from grantscope.catalog.grants import observed_grants
from grantscope.functions.columns import grant_scope
from grantscope.model import GRANT, ORG, PERMISSION, ROLE_ID
from grantscope.operators.joins import (
    fan_out,
    colocate_by_key,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import top_n_per_key
from grantscope.operators.sets import group_equal_sets
from grantscope.operators.similarity import find_similar_sets
from grantscope.session import materialize


def grants_by_role(role_grants: DataFrame) -> DataFrame:
    """Colocate the observed grants by role. A role's grants on one target always share a `CELL`. Duplicates are kept."""
    return colocate_by_key(
        observed_grants(role_grants), ROLE_ID, ["warehouse_id", "database_id"]
    )


def redundant_grants(roles: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Find grants a role also inherits with at least the same grant option; `covered_by` is the first such ancestor by name."""
    hierarchy = AcyclicHierarchy.of(roles)
    grants = (
        masks.with_privilege_bit(role_grants)
        .groupBy(*ROLE_ID, *masks.MASK_TARGET_KEY)
        .agg(F.bit_or("bit").alias("bits"))
    )
    named_grants = null_safe_join(
        grants, roles.selectExpr(*ROLE_ID, "role_id AS own_id", "role_name"), ROLE_ID
    )
    grants = materialize(hierarchy.merged(named_grants))
    join_keys = [ORG, "ancestor_id", *masks.MASK_TARGET_KEY]
    ancestor_masks = grants.withColumns(
        {
            "ancestor_id": F.col("role_id"),
            "cover": masks.add_implied_held_bits(F.col("bits")),
        }
    )
    ancestor_masks = ancestor_masks.groupBy(*join_keys, "cover").agg(
        F.min("role_name").alias("covered_by")
    )
    joined = null_safe_join(
        fan_out(grants.drop("role_name"), hierarchy.lineage, ROLE_ID),
        ancestor_masks.hint("merge"),
        join_keys,
    )
    redundant = masks.explode_bits(
        joined.withColumn("bits", F.expr("bits & cover")).filter("bits != 0")
    )
    per_grant = redundant.groupBy(
        ORG, F.col("own_id").alias("role_id"), *PERMISSION, "with_grant"
    )
    return per_grant.agg(F.min("covered_by").alias("covered_by"))


def duplicate_roles(roles: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Find roles whose set of direct grants is identical to that of another role in the same organization."""
    grants = grants_by_role(role_grants).distinct()
    return (
        group_equal_sets(
            grants, [ORG], "role_id", [*PERMISSION, "with_grant"], among=roles
        )
        .filter("copies > 1")
        .selectExpr(
            *ROLE_ID,
            "leader AS group_role_id",
            "copies AS group_size",
            "size AS grant_count",
        )
    )


def similar_roles(
    roles: DataFrame, role_grants: DataFrame, threshold: float
) -> DataFrame:
    """Find all role pairs within an organization whose direct permissions have a similarity of at least `threshold`."""
    permissions = grants_by_role(role_grants).drop("with_grant").distinct()
    pairs = find_similar_sets(
        permissions, [ORG], "role_id", PERMISSION, threshold, among=roles
    )
    return pairs.withColumnsRenamed({"owner_a": "role_id_a", "owner_b": "role_id_b"})


def privilege_rollup(role_grants: DataFrame) -> DataFrame:
    """Count distinct grants, grantable grants and roles by organization, scope and privilege, with subtotals.

    Rolling up within each role first turns the distinct count of roles into a plain row count.
    """
    dimensions = [ORG, "scope", "privilege"]
    sum_aggs = (
        F.sum("grant_count").alias("grant_count"),
        F.sum("grantable").alias("grantable"),
    )
    subtotals = (
        observed_grants(role_grants)
        .distinct()
        .groupBy(*ROLE_ID, grant_scope().alias("scope"), "privilege")
        .agg(
            F.count("*").alias("grant_count"),
            F.count_if("with_grant").alias("grantable"),
        )
        .groupingSets(
            [["role_id", *dimensions[:level]] for level in (1, 2, 3)],
            "role_id",
            *dimensions,
        )
        .agg(*sum_aggs, (3 - F.bit_count(F.grouping_id())).alias("level"))
        .groupBy("level", *dimensions)
        .agg(*sum_aggs, F.count("*").alias("role_count"))
    )
    grand_total_exprs = (
        f"coalesce(sum({name}) FILTER (WHERE level = 1), 0) AS {name}"
        for name in subtotals.columns[-3:]
    )
    return union_by_name(
        subtotals, subtotals.selectExpr("0 AS level", *grand_total_exprs)
    )


def review_sample(role_grants: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Uniformly sample up to `per_stratum` distinct grants per organization and grant option, with their `weight`.

    Grants are ordered by a seeded hash of their content, so the sample doesn't depend on input order or partitioning.
    """
    stratum_keys = [ORG, "with_grant"]
    grants = observed_grants(role_grants).distinct()
    sampled = top_n_per_key(
        grants, stratum_keys, [F.xxhash64(F.lit(seed), *GRANT), *GRANT], per_stratum
    )
    weight = F.greatest(F.col("count") / per_stratum, F.lit(1.0)).alias("weight")
    return null_safe_join(
        sampled, grants.groupBy(*stratum_keys).count(), stratum_keys
    ).select(*GRANT, weight)
