"""Explicit schemas for the input tables and the service's response bodies. Schemas are never inferred."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

OBSERVED_TABLE_SCHEMAS = {
    "storage_profiles": """
        storage_profile_id string, organization_id string, account_id string, region string, bucket string,
        role_arn string, external_id string, access_policy string, trust_policy string""",
    "warehouses": """
        warehouse_id string, organization_id string, warehouse_name string, storage_profile_id string,
        region string, pos bigint""",
    "catalog_databases": """
        database_id string, organization_id string, warehouse_id string, database_name string, location string""",
    "org_members": "member_id string, organization_id string, email string, pos bigint",
    "catalog_roles": """
        role_id string, organization_id string, role_name string, children array<string>,
        role_members array<struct<member_id: string, email: string, with_admin: boolean>>""",
    "role_credentials": """
        credential_id string, organization_id string, kind string, name string, role_id string, aws_role_arn string""",
    "role_grants": """
        role_id string, organization_id string, warehouse_id string, database_id string, privilege string,
        with_grant boolean""",
}

DECLARED_TABLE_SCHEMAS = {
    "declared_objects": """
        address string, organization_id string, side string, kind string, object_id string, name string,
        parent_id string, region string, role_arn string, external_id string, location string,
        force_destroy boolean, child_name string""",
    "grant_sets": """
        address string, organization_id string, side string, scope string, warehouse_id string, database_id string,
        role_id string, database_name string, role_name string, privileges array<string>,
        privileges_with_grant array<string>""",
    "membership_sets": """
        address string, organization_id string, side string, role_name string, admin_members array<string>,
        members array<string>""",
}

TABLE_SCHEMAS = {
    **OBSERVED_TABLE_SCHEMAS,
    **DECLARED_TABLE_SCHEMAS,
    "lookup_requests": """
        request_id bigint, organization_id string, verb string, kind string, ref_id string, ref_name string""",
    "api_responses": """
        seq bigint, organization_id string, kind string, target string, warehouse_id string, fetched_at timestamp,
        status int, body string""",
}

# Only these fields are parsed from a body. The credential secret is omitted so that it never reaches any output.
CREDENTIAL_BODY_SCHEMA = (
    "struct<credential_id: string, name: string, role_id: string, aws_role_arn: string>"
)
BODY_SCHEMAS = {
    "warehouses": "array<struct<id: string, name: string, region: string, storage_profile_id: string>>",
    "members": "array<struct<id: string, email: string>>",
    "grants": "array<struct<role: struct<id: string, name: string>, privilege: string, withGrant: boolean>>",
    "database": "struct<warehouseId: string, namespace: array<string>, properties: struct<location: string>>",
    "role": """struct<
        id: string, name: string, children: array<struct<id: string, name: string>>,
        members: array<struct<id: string, email: string, withAdmin: boolean>>>""",
    "storage_profile": """struct<
        storage_profile_id: string, organization_id: string, account_id: string, region: string, bucket: string,
        role_arn: string, external_id: string>""",
    "service_account": CREDENTIAL_BODY_SCHEMA,
    "iam_role_mapping": CREDENTIAL_BODY_SCHEMA,
}
LISTING_KINDS = tuple(
    kind for kind, schema in BODY_SCHEMAS.items() if schema.startswith("array")
)


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has a column with an incompatible type."""


def get_table_schema(table_name: str) -> StructType:
    """Return the schema of an input table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table_name])


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, or raise `SchemaError`.

    Spark would otherwise read a missing column as nulls, and null privilege lists would produce a plan that
    revokes everything.
    """
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{table_name}: " + "; ".join(f"{name} is missing" for name in missing)
        )
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SchemaError(f"{table_name}: {error.getMessage()}") from error


def align_to_table_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Project `df` onto the columns of an input table, filling missing columns with typed nulls."""
    columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                field.name
                if field.name in columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in get_table_schema(table_name)
        )
    )
