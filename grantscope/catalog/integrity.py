"""Referential integrity checks for the observed catalog and the desired state.

All references are unioned into one table and all target objects into another, so one join checks every kind.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.grants import normalize_grant_keys
from grantscope.findings import findings
from grantscope.functions.columns import grants_kind, is_on_side, map_lookup
from grantscope.model import ADDRESS, DESIRED, GRANT_KEY, ORG, PARENT_KINDS
from grantscope.operators.changes import flag_key_presence
from grantscope.operators.joins import null_safe_join, union_by_name

_REFERENCE_COLUMNS = ("attribute", "points_at", "value")


def _grant_references_expr() -> str:
    return f"""stack(3,
        'role_id', 'role', role_id,
        'warehouse_id', 'warehouse', warehouse_id,
        'database_id', 'database', database_id) AS ({", ".join(_REFERENCE_COLUMNS)})"""


def find_dangling_references(
    profiles: DataFrame,
    warehouses: DataFrame,
    databases: DataFrame,
    members: DataFrame,
    roles: DataFrame,
    credentials: DataFrame,
    role_grants: DataFrame,
) -> DataFrame:
    """Return a `dangling` finding for each referenced id or name that has no match in its organization.

    The finding's kind is the referencing table. A grant's database must belong to the grant's warehouse.
    """

    def select_references(
        df: DataFrame,
        table: str,
        subject: str,
        attribute: str,
        target_kind: str,
        value_expr: str = "",
    ):
        literal_columns = (
            f"'{table}' AS kind",
            f"'{attribute}' AS attribute",
            f"'{target_kind}' AS points_at",
        )
        return df.selectExpr(
            ORG,
            *literal_columns,
            f"{subject} AS subject",
            f"{value_expr or attribute} AS value",
        )

    grant_references = (
        role_grants.select(*GRANT_KEY)
        .distinct()
        .selectExpr(
            ORG,
            "'role_grants' AS kind",
            "role_id AS subject",
            "warehouse_id",
            _grant_references_expr(),
        )
        .withColumn(
            "warehouse_id", F.expr("if(points_at = 'database', warehouse_id, NULL)")
        )
    )
    references = union_by_name(
        grant_references,
        select_references(
            warehouses,
            "warehouses",
            "warehouse_id",
            "storage_profile_id",
            "storage_profile",
        ),
        select_references(
            databases, "catalog_databases", "database_id", "warehouse_id", "warehouse"
        ),
        select_references(
            credentials, "role_credentials", "credential_id", "role_id", "role"
        ),
        select_references(
            roles,
            "catalog_roles",
            "role_id",
            "children",
            "role_name",
            "explode(children)",
        ),
        select_references(
            roles,
            "catalog_roles",
            "role_id",
            "role_members",
            "member",
            "explode(role_members.member_id)",
        ),
    )
    targets = union_by_name(
        profiles.selectExpr(
            ORG, "'storage_profile' AS points_at", "storage_profile_id AS value"
        ),
        warehouses.selectExpr(ORG, "'warehouse' AS points_at", "warehouse_id AS value"),
        databases.selectExpr(
            ORG, "'database' AS points_at", "database_id AS value", "warehouse_id"
        ),
        members.selectExpr(ORG, "'member' AS points_at", "member_id AS value"),
        roles.selectExpr(
            ORG,
            "stack(2, 'role', role_id, 'role_name', role_name) AS (points_at, value)",
        ),
    )
    join_key = [ORG, "points_at", "value", "warehouse_id"]
    dangling = null_safe_join(
        references.filter("value IS NOT NULL"), targets, join_key, "left_anti"
    )
    return findings(
        dangling,
        "dangling",
        subject="subject",
        attribute=F.col("attribute"),
        value="value",
    ).distinct()


def find_external_id_mismatches(profiles: DataFrame) -> DataFrame:
    """Return a finding for each storage profile whose external id differs from its organization's id."""
    return findings(
        profiles.filter(f"external_id IS DISTINCT FROM {ORG}"),
        "wrong_external_id",
        kind="storage_profiles",
        subject="storage_profile_id",
        attribute="external_id",
        value="external_id",
    )


def find_broken_desired_references(
    declared_objects: DataFrame,
    grant_sets: DataFrame,
    observed: DataFrame,
    object_plan: DataFrame,
) -> DataFrame:
    """Return a finding for each id in a desired row that is `not_found` in `observed` or `destroyed` by the plan."""
    object_references = declared_objects.filter(
        is_on_side(DESIRED) & F.col("kind").isin(*PARENT_KINDS)
    ).select(
        *ADDRESS,
        "kind",
        F.lit("parent_id").alias("attribute"),
        map_lookup("kind", PARENT_KINDS).alias("points_at"),
        F.col("parent_id").alias("value"),
    )
    grant_references = normalize_grant_keys(
        grant_sets.filter(is_on_side(DESIRED))
    ).select(*ADDRESS, grants_kind().alias("kind"), F.expr(_grant_references_expr()))

    def select_targets(objects: DataFrame) -> DataFrame:
        return objects.filter("object_id IS NOT NULL").selectExpr(
            ORG, "kind AS points_at", "object_id AS value"
        )

    join_key = [ORG, "points_at", "value"]
    target_flags = flag_key_presence(
        join_key,
        found=select_targets(observed),
        doomed=select_targets(object_plan.filter("action IN ('delete', 'replace')")),
    )
    joined = null_safe_join(
        union_by_name(object_references, grant_references).filter("value IS NOT NULL"),
        target_flags.filter("found"),
        join_key,
        "left",
    )
    code = F.when(F.isnull("found"), "not_found").otherwise("destroyed")
    broken = joined.filter("found IS NULL OR doomed")
    return findings(
        broken, code, attribute=F.col("attribute"), value="value"
    ).distinct()
