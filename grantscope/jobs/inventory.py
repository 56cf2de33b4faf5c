"""Resolve catalog lookups, reshape catalog data, and render bucket policies and compute configurations."""

from pyspark.sql import DataFrame, SparkSession

from grantscope.catalog import compute, grants, lookups, memberships, objects, policies
from grantscope.findings import findings
from grantscope.functions.columns import grant_id, joined, join_or_null, grant_scope
from grantscope.jobs import inputs
from grantscope.jobs.publishing import open_version
from grantscope.model import DESIRED, GRANT, GRANT_KEY, ORG, RECORDED
from grantscope.sources.tables import Source, Tables
from grantscope.sources.versions import WriteLayout


def resolve_warehouses(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve warehouse lookup requests by id, or otherwise by name."""
    tables = Tables.of(spark, source, "lookup_requests", "warehouses")
    return lookups.resolve_warehouses(
        lookups.filter_lookups_by_kind(tables.lookup_requests, "warehouse"),
        tables.warehouses,
    )


def resolve_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve role lookup requests by name."""
    tables = Tables.of(spark, source)
    return lookups.resolve_roles(
        lookups.filter_lookups_by_kind(tables.lookup_requests, "role"),
        tables.catalog_roles,
    )


def resolve_storage_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve storage profile lookup requests by bucket."""
    tables = Tables.of(spark, source)
    requests = lookups.filter_lookups_by_kind(tables.lookup_requests, "storage_profile")
    return lookups.resolve_storage_profiles(requests, tables.storage_profiles)


def member_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Build a lookup table with one member id per organization and email."""
    return memberships.member_directory(Tables.of(spark, source).org_members)


def resolve_members(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve every desired admin and member to a member id, and flag unknown emails."""
    tables = Tables.of(spark, source)
    desired_memberships = (
        memberships.declared_memberships(tables.membership_sets, DESIRED)
        .drop("side")
        .distinct()
    )
    return memberships.resolve_members(
        desired_memberships, memberships.member_directory(tables.org_members)
    )


def explode_grants(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the desired and recorded privilege sets into one row per grant."""
    grant_sets = grants.complete_grant_sets(
        Tables.of(spark, source).grant_sets, DESIRED, RECORDED
    )
    return (
        grants.explode_grants(grant_sets)
        .select(ORG, "side", "scope", *GRANT[1:])
        .distinct()
    )


def explode_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the desired and recorded email sets into one row per user, role and admin flag."""
    return memberships.declared_memberships(
        Tables.of(spark, source).membership_sets, DESIRED, RECORDED
    ).distinct()


def collect_grants(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the observed grants into two privilege sets per role and target."""
    privilege_cols = (
        join_or_null(name).alias(name) for name in grants.PRIVILEGE_LISTS.values()
    )
    grant_sets = grants.collect_grants(Tables.of(spark, source).role_grants)
    return grant_sets.select(
        ORG,
        grant_scope().alias("scope"),
        *GRANT_KEY[1:],
        grant_id().alias("id"),
        *privilege_cols,
    )


def collect_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each role's members into admin and member email sets."""
    membership_sets = memberships.collect_memberships(
        Tables.of(spark, source).catalog_roles
    )
    return membership_sets.withColumns(
        {name: joined(name) for name in memberships.MEMBER_LISTS.values()}
    )


def managed_grants(spark: SparkSession, source: Source) -> DataFrame:
    """List the observed grants whose keys are declared and therefore managed by reconciliation."""
    tables = Tables.of(spark, source)
    return grants.managed_grants(tables.role_grants, tables.grant_sets)


def unmanaged_grants(spark: SparkSession, source: Source) -> DataFrame:
    """List the observed grants whose keys are undeclared and therefore never modified by reconciliation."""
    tables = Tables.of(spark, source)
    return grants.unmanaged_grants(tables.role_grants, tables.grant_sets)


def management_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report the share of objects that are managed, by organization and kind."""
    tables = Tables.of(spark, source)
    return objects.management_coverage(
        inputs.load_observed_objects(tables), tables.declared_objects
    )


def render_bucket_policies(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    principal: str = policies.SERVICE_PRINCIPAL,
    signer: str = policies.SERVICE_SIGNER,
) -> DataFrame:
    """Write three policy `documents` for each existing or requested bucket, and return the actions they allow."""
    tables = Tables.of(spark, source, "lookup_requests", "storage_profiles")
    requested_buckets = lookups.filter_lookups_by_kind(
        tables.lookup_requests, "iam_policy"
    ).select(ORG, "ref_name")
    documents = policies.bucket_policies(
        tables.storage_profiles.select(ORG, "bucket").union(requested_buckets),
        principal,
        signer,
    )
    with open_version(
        tables, target, "render_bucket_policies", principal=principal, signer=signer
    ) as version:
        version.write(documents=WriteLayout(documents, format="json"))
    return policies.policy_actions(version.read("documents"))


def render_compute_configs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    uri_template: str = compute.URI_TEMPLATE,
) -> DataFrame:
    """Write the requested cluster configuration `documents`, and return their properties.

    Requests for a warehouse that doesn't exist are reported in `findings`.
    """
    tables = Tables.of(spark, source, "lookup_requests", "warehouses")
    requests = lookups.filter_lookups_by_kind(tables.lookup_requests, "compute_config")
    lookup_results = lookups.resolve_warehouses(requests, tables.warehouses)
    unresolved = lookup_results.filter("NOT resolved")
    with open_version(
        tables, target, "render_compute_configs", uri_template=uri_template
    ) as version:
        version.write(
            documents=WriteLayout(
                compute.build_compute_configs(lookup_results, uri_template),
                format="json",
            ),
            findings=findings(
                unresolved, "not_found", kind="compute_config", subject="request_id"
            ),
        )
    return compute.flatten_config_properties(version.read("documents"))
