"""Union all observed objects into one table with the columns of declared_objects, so one join covers every kind."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.edges import observed_edges
from grantscope.functions.columns import is_on_side
from grantscope.model import ORG, RECORDED
from grantscope.operators.changes import flag_key_presence
from grantscope.operators.joins import union_by_name

# The attributes that the catalog reports for an object.
OBSERVED_ATTRIBUTES = (
    "name",
    "parent_id",
    "region",
    "role_arn",
    "external_id",
    "location",
)


def observed_objects(
    profiles: DataFrame,
    warehouses: DataFrame,
    databases: DataFrame,
    roles: DataFrame,
    credentials: DataFrame,
) -> DataFrame:
    """Return one row per object, with `kind`, `object_id`, `child_name` and the `OBSERVED_ATTRIBUTES`.

    Filtering on `kind` prunes the other source tables from the query plan.
    """
    return union_by_name(
        profiles.selectExpr(
            ORG,
            "'storage_profile' AS kind",
            "storage_profile_id AS object_id",
            "bucket AS name",
            "region",
            "role_arn",
            "external_id",
        ),
        warehouses.selectExpr(
            ORG,
            "'warehouse' AS kind",
            "warehouse_id AS object_id",
            "warehouse_name AS name",
            "storage_profile_id AS parent_id",
        ),
        databases.selectExpr(
            ORG,
            "'database' AS kind",
            "database_id AS object_id",
            "database_name AS name",
            "warehouse_id AS parent_id",
            "location",
        ),
        roles.selectExpr(
            ORG, "'role' AS kind", "role_id AS object_id", "role_name AS name"
        ),
        observed_edges(roles).selectExpr(
            ORG,
            "'role_edge' AS kind",
            "parent_role_name AS name",
            "child_role_name AS child_name",
        ),
        credentials.selectExpr(
            ORG,
            "kind",
            "credential_id AS object_id",
            "name",
            "role_id AS parent_id",
            "aws_role_arn AS role_arn",
        ),
    )


def management_coverage(observed: DataFrame, declared_objects: DataFrame) -> DataFrame:
    """Count the `observed` objects, and how many of them are `managed`, per organization and kind.

    Roles and edges are matched by name, and all other kinds by id.
    """

    def select_keys(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            ORG,
            "kind",
            "if(kind IN ('role', 'role_edge'), name, object_id) AS handle",
            "if(kind = 'role_edge', child_name, NULL) AS child_name",
        )

    observed_keys = select_keys(observed)
    recorded_keys = select_keys(declared_objects.filter(is_on_side(RECORDED)))
    return (
        flag_key_presence(
            observed_keys.columns, existing=observed_keys, recorded=recorded_keys
        )
        .filter("existing")
        .groupBy(ORG, "kind")
        .agg(F.count("*").alias("observed"), F.count_if("recorded").alias("managed"))
        .withColumn("share", F.expr("managed / observed"))
    )
