"""Audit deployed bucket policies and database storage locations."""

from pyspark.sql import DataFrame, SparkSession

from grantscope.audit import exposure, locations, policies
from grantscope.catalog.policies import SERVICE_PRINCIPAL, SERVICE_SIGNER
from grantscope.jobs import inputs
from grantscope.sources.tables import Source, Tables


def policy_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the text of each deployed bucket policy with the expected read-write policy."""
    return policies.policy_drift(Tables.of(spark, source).storage_profiles)


def policy_action_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each deployed bucket policy allows each of the nine actions that the service requires."""
    return policies.action_coverage(Tables.of(spark, source).storage_profiles)


def trust_policy_audit(
    spark: SparkSession,
    source: Source,
    *,
    principal: str = SERVICE_PRINCIPAL,
    signer: str = SERVICE_SIGNER
) -> DataFrame:
    """Check that each storage role trusts only the service, with the expected external id and signer."""
    return policies.trust_findings(
        Tables.of(spark, source).storage_profiles, principal, signer
    )


def database_location_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each database is in its warehouse's bucket, and that no other organization uses that bucket."""
    tables = Tables.of(spark, source)
    return locations.audit_locations(
        tables.catalog_databases, tables.warehouses, tables.storage_profiles
    )


def overlapping_database_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Find the databases whose location equals or is nested under another database's location."""
    return locations.overlapping_locations(Tables.of(spark, source).catalog_databases)


def storage_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Find principals that can read or write a database's files without a grant on it, via overlapping locations."""
    tables = Tables.of(spark, source, "catalog_databases", *inputs.ACCESS_INPUTS)
    return exposure.storage_exposure(tables.catalog_databases, *inputs.access(tables))
