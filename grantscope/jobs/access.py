"""Reports on effective access and the underlying grants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantscope.audit import access, grants, impact, review
from grantscope.catalog import grants as catalog_grants
from grantscope.jobs import inputs
from grantscope.sources.tables import Source, Tables


def effective_access(spark: SparkSession, source: Source) -> DataFrame:
    """List the direct and inherited permissions of each principal (user or credential)."""
    return access.effective_access(
        *inputs.access(Tables.of(spark, source, *inputs.ACCESS_INPUTS))
    )


def explain_role_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Show the shortest inheritance path from each principal to each role it holds."""
    tables = Tables.of(spark, source)
    return access.role_paths(tables.catalog_roles, tables.role_credentials)


def expand_future_grants(spark: SparkSession, source: Source) -> DataFrame:
    """Expand the future privileges granted on each warehouse to all of its databases."""
    tables = Tables.of(spark, source)
    return catalog_grants.expand_future_grants(
        tables.role_grants, tables.catalog_databases
    )


def plan_access_impact(
    spark: SparkSession, source: Source, *, remove_admins: bool = False
) -> DataFrame:
    """Show the access each principal would gain or lose from the planned grant, membership and role edge changes."""
    tables = Tables.of(spark, source)
    return impact.access_impact(
        *inputs.access(tables),
        grant_changes=inputs.grant_changes(tables),
        next_memberships=inputs.next_memberships(tables, remove_admins),
        next_edges=inputs.next_edges(tables),
    )


def database_access_review(spark: SparkSession, source: Source) -> DataFrame:
    """Count the principals that can read, write, drop and administer each database through any applicable grant."""
    tables = Tables.of(spark, source)
    return review.database_review(tables.catalog_databases, *inputs.access(tables))


def top_privileged_principals(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Rank the top `count` principals in each organization by number of permissions."""
    tables = Tables.of(spark, source)
    return access.top_principals(
        access.permission_counts(*inputs.access(tables)), count
    )


def offboarding_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Find users whose offboarding would leave a role without an admin or a permission without a holder."""
    return access.offboarding_impact(*inputs.access(Tables.of(spark, source)))


def approx_warehouse_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct principals with any access, per warehouse and per organization."""
    return access.estimate_warehouse_principals(
        *inputs.access(Tables.of(spark, source))
    )


def approx_access_quantiles(
    spark: SparkSession, source: Source, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the number of permissions per principal, by organization and overall."""
    tables = Tables.of(spark, source)
    return access.access_quantiles(
        access.permission_counts(*inputs.access(tables)), percents
    )


def redundant_grants(spark: SparkSession, source: Source) -> DataFrame:
    """Find direct grants that the role also inherits. All can be revoked together without losing access."""
    tables = Tables.of(spark, source)
    return grants.redundant_grants(tables.catalog_roles, tables.role_grants)


def privilege_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize grants by organization, scope and privilege, with subtotals and a grand total."""
    return grants.privilege_rollup(Tables.of(spark, source).role_grants)


def access_review_sample(
    spark: SparkSession, source: Source, *, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of grants, stratified by organization and grant option."""
    return grants.review_sample(Tables.of(spark, source).role_grants, per_stratum, seed)
