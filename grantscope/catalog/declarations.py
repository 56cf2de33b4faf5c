"""A common schema for all ten resource kinds, used to match declared rows to catalog resources.

A resource has a `kind`, the declared_objects columns, a membership's `role_name`, and the grant key columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.grants import PRIVILEGE_LISTS, collect_grants
from grantscope.catalog.memberships import collect_memberships
from grantscope.catalog.upgrade import backfill_database_ids, backfill_grant_ids
from grantscope.functions.columns import (
    grants_kind,
    null_if_empty,
    is_on_side,
    grant_scope,
)
from grantscope.model import GRANT_KEY, OBJECT_KINDS, ORG, RECORDED, ROLE_NAME
from grantscope.operators.joins import (
    null_safe_join,
    bloom_semi_join,
    repartition_by_keys,
    union_by_name,
)
from grantscope.sources.schemas import align_to_table_schema

HANDLE_KEY = (ORG, "kind", "handle")
IDENTITY_KEY = (ORG, "kind", "identity")

# The natural key of each kind, which identifies a declared resource before its id is known.
_HANDLE_COLUMNS_BY_KIND = {
    "storage_profile": ("name",),
    "warehouse": ("name",),
    "database": ("name", "parent_id"),
    "role": ("name",),
    "role_edge": ("name", "child_name"),
    "service_account": ("name", "parent_id"),
    "iam_role_mapping": ("parent_id", "role_arn"),
    "membership": ("role_name",),
    "database_grants": ("warehouse_id", "database_id", "role_id"),
    "warehouse_grants": ("warehouse_id", "role_id"),
}
_KINDS_RECORDED_BY_ID = (
    "storage_profile",
    "warehouse",
    "database",
    "service_account",
    "iam_role_mapping",
)


def with_handles(resources: DataFrame) -> DataFrame:
    """Add each resource's match keys: `handle` for desired rows and `identity` for recorded rows."""
    handle = F.coalesce(
        *(
            F.when(F.col("kind") == kind, F.array(*names))
            for kind, names in _HANDLE_COLUMNS_BY_KIND.items()
        )
    )
    identity = F.when(
        F.col("kind").isin(*_KINDS_RECORDED_BY_ID), F.array("object_id")
    ).otherwise(F.col("handle"))
    return resources.withColumn("handle", handle).withColumn("identity", identity)


def has_no_null_parts(key_column: str) -> Column:
    """Check that a handle or identity has no null elements. A key containing a null matches nothing."""
    return F.forall(key_column, lambda part: part.isNotNull())


def union_declarations(
    objects: DataFrame, grant_sets: DataFrame, membership_sets: DataFrame
) -> DataFrame:
    """Union the three declared tables, adding the source `table` name and the `with_handles` columns."""
    tables = {
        "declared_objects": objects,
        "grant_sets": grant_sets.withColumn("kind", grants_kind()),
        "membership_sets": membership_sets.withColumn("kind", F.lit("membership")),
    }
    return with_handles(
        union_by_name(
            *(df.withColumn("table", F.lit(name)) for name, df in tables.items())
        )
    )


def recorded_identities(
    objects: DataFrame,
    grant_sets: DataFrame,
    membership_sets: DataFrame,
    roles: DataFrame,
    databases: DataFrame,
) -> DataFrame:
    """Return the `IDENTITY_KEY` of every recorded resource, including legacy rows whose names can be resolved."""
    recorded = union_declarations(
        union_by_name(
            objects.filter(is_on_side(RECORDED)),
            backfill_database_ids(objects, databases),
        ),
        union_by_name(
            grant_sets.filter(is_on_side(RECORDED)),
            backfill_grant_ids(grant_sets, roles, databases),
        ),
        membership_sets.filter(is_on_side(RECORDED)),
    )
    return recorded.filter(has_no_null_parts("identity")).select(*IDENTITY_KEY)


def to_declared_tables(
    resources: DataFrame, side: str, roles: DataFrame, role_grants: DataFrame
) -> dict[str, DataFrame]:
    """Split resources with an `address` into the three declared tables, with their current members and privileges."""
    object_id = F.when(
        (F.col("kind") != "role_edge") & F.lit(side == RECORDED), F.col("object_id")
    )
    resources = resources.withColumns({"side": F.lit(side), "object_id": object_id})
    grant_keys = (
        resources.filter(F.col("kind").endswith("_grants"))
        .withColumn("scope", grant_scope())
        .drop("role_name")
    )
    grant_keys = align_to_table_schema(grant_keys, "grant_sets").drop(
        *PRIVILEGE_LISTS.values()
    )
    grant_keys = grant_keys.select(
        *GRANT_KEY, F.struct(*grant_keys.drop(*GRANT_KEY).columns).alias("thing")
    )
    candidate_grants = bloom_semi_join(role_grants, grant_keys, GRANT_KEY)
    # Union instead of joining, so a single shuffle both aggregates the grants and matches them to their resources.
    grants = collect_grants(
        repartition_by_keys(union_by_name(grant_keys, candidate_grants), *GRANT_KEY),
        F.collect_list("thing").alias("things"),
    )
    grants = grants.select("*", F.inline("things"))
    tables = {
        "declared_objects": resources.filter(F.col("kind").isin(*OBJECT_KINDS)),
        "grant_sets": grants.withColumns(
            {name: null_if_empty(name) for name in PRIVILEGE_LISTS.values()}
        ),
        "membership_sets": null_safe_join(
            resources.filter("kind = 'membership'"),
            collect_memberships(roles),
            ROLE_NAME,
        ),
    }
    return {name: align_to_table_schema(df, name) for name, df in tables.items()}
