"""Validate the desired state and observed catalog. Invalid data yields findings; only a schema mismatch fails a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.catalog import integrity, memberships, validation
from grantscope.functions.columns import is_on_side
from grantscope.jobs import inputs
from grantscope.jobs.publishing import open_version
from grantscope.model import (
    ADDRESS,
    DESIRED,
    DOCUMENTED_PRIVILEGES,
    ENFORCED_PRIVILEGES,
    ORG,
)
from grantscope.plans import conflicts
from grantscope.plans.objects import plan_objects
from grantscope.sources.tables import Source, Tables


def _publish_findings(
    tables: Tables, target: str | None, job_name: str, findings: DataFrame
) -> DataFrame:
    with open_version(tables, target, job_name) as version:
        version.write(findings=findings)
    return version.read("findings")


def _rename_subject_to_address(findings: DataFrame) -> DataFrame:
    return findings.withColumnRenamed("subject", "address")


def _privilege_findings(tables: Tables, vocabulary: validation.Vocabulary) -> DataFrame:
    findings = validation.validate_privileges(
        tables.grant_sets.filter(is_on_side(DESIRED)), vocabulary
    ).distinct()
    scope = F.substring_index("kind", "_", 1).alias("scope")
    return _rename_subject_to_address(findings).select(
        *ADDRESS, scope, "attribute", "code", "value"
    )


def validate_desired_state(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write findings for missing attributes, invalid privileges, and users listed as both admin and member."""
    tables = Tables.of(spark, source, *inputs.DECLARED_INPUTS)
    findings = validation.validate_desired_state(*inputs.load_declared_tables(tables))
    return _rename_subject_to_address(
        _publish_findings(tables, target, "validate_desired_state", findings)
    )


def validate_required(spark: SparkSession, source: Source) -> DataFrame:
    """List the required attributes missing from desired rows, across all resource kinds."""
    desired_dfs = (
        table.filter(is_on_side(DESIRED))
        for table in inputs.load_declared_tables(Tables.of(spark, source))
    )
    return _rename_subject_to_address(
        validation.validate_required(*desired_dfs).distinct()
    )


def validate_privileges(spark: SparkSession, source: Source) -> DataFrame:
    """List the desired privileges that reconciliation would reject."""
    return _privilege_findings(Tables.of(spark, source), ENFORCED_PRIVILEGES)


def validate_documented_privileges(spark: SparkSession, source: Source) -> DataFrame:
    """List the desired privileges that the service doesn't document for their scope."""
    return _privilege_findings(Tables.of(spark, source), DOCUMENTED_PRIVILEGES)


def membership_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List the emails that appear as both admin and member in a desired membership."""
    desired_df = Tables.of(spark, source).membership_sets.filter(is_on_side(DESIRED))
    return (
        _rename_subject_to_address(validation.membership_conflicts(desired_df))
        .selectExpr(*ADDRESS, "value AS email")
        .distinct()
    )


def competing_declarations(spark: SparkSession, source: Source) -> DataFrame:
    """List the grant keys and roles declared at multiple addresses, and whether the declarations agree."""
    tables = Tables.of(spark, source)
    return conflicts.competing_declarations(tables.grant_sets, tables.membership_sets)


def suggest_member_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the most likely directory match for each unknown email in the desired state."""
    tables = Tables.of(spark, source)
    return memberships.suggest_emails(tables.membership_sets, tables.org_members)


def check_references(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write findings for dangling id and name references in the catalog, and for mismatched external ids."""
    tables = Tables.of(
        spark, source, *inputs.OBJECT_INPUTS, "org_members", "role_grants"
    )
    dangling_df = integrity.find_dangling_references(
        tables.storage_profiles,
        tables.warehouses,
        tables.catalog_databases,
        tables.org_members,
        tables.catalog_roles,
        tables.role_credentials,
        tables.role_grants,
    )
    findings = dangling_df.union(
        integrity.find_external_id_mismatches(tables.storage_profiles)
    )
    published_df = _publish_findings(tables, target, "check_references", findings)
    return published_df.withColumnsRenamed(
        {"kind": "source_table", "subject": "object_id"}
    )


def check_desired_references(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write findings for desired rows that reference a missing object or one that the plan destroys."""
    tables = Tables.of(
        spark, source, "declared_objects", "grant_sets", *inputs.OBJECT_INPUTS
    )
    findings = integrity.find_broken_desired_references(
        tables.declared_objects,
        tables.grant_sets,
        inputs.load_observed_objects(tables),
        plan_objects(tables.declared_objects),
    )
    published_df = _publish_findings(
        tables, target, "check_desired_references", findings
    )
    return _rename_subject_to_address(published_df).select(
        ORG, "kind", "address", "attribute", "value", "code"
    )
