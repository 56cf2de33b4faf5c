"""Incrementally update the observed tables from later poll responses.

The service is the source of truth for every polled object: its latest document replaces the object, and a
404 deletes it. Objects that weren't polled, or whose document lacks an id or a name, are left unchanged.
Deleting a database or role cascades to its grants, and child role renames propagate to unpolled parents.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.nesting import with_children_renamed
from grantscope.model import (
    CREDENTIAL_KINDS,
    GRANT_TARGET,
    ORG,
    POLL_ORDER,
    ROLE_ID,
    ROLE_NAME,
    WAREHOUSE,
)
from grantscope.operators.joins import (
    CELL,
    colocate_by_key,
    semi_join,
    anti_join,
    sparse_anti_join,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import first_per_key, in_sequence
from grantscope.operators.skew import find_hot_keys
from grantscope.session import materialize
from grantscope.sources import scans
from grantscope.sources.responses import latest, filter_by_kind
from grantscope.sources.schemas import align_to_table_schema


def apply_responses(
    observed: Mapping[str, DataFrame], documents: DataFrame, deletions: DataFrame
) -> dict[str, DataFrame]:
    """Return the seven observed tables after applying the latest `documents` and `deletions` (404 responses)."""

    def drop_deleted(table_name: str, key_column: str, *kinds: str) -> DataFrame:
        return sparse_anti_join(
            observed[table_name],
            filter_by_kind(deletions, *kinds).withColumnRenamed("target", key_column),
            [ORG, key_column],
        )

    profiles = drop_deleted("storage_profiles", "storage_profile_id", "storage_profile")
    databases = scans.databases(documents, *POLL_ORDER).dropna(
        subset=["warehouse_id", "database_name"]
    )
    polled_roles = scans.roles(documents, *POLL_ORDER).dropna(subset="role_id")
    roles = materialize(
        _upsert_latest(
            drop_deleted("catalog_roles", "role_name", "role"),
            polled_roles,
            [ROLE_NAME, ROLE_ID],
        )
    )
    deleted_role_names = filter_by_kind(deletions, "role").withColumnRenamed(
        "target", "role_name"
    )
    deleted_roles = anti_join(
        semi_join(observed["catalog_roles"], deleted_role_names, ROLE_NAME),
        roles,
        ROLE_ID,
    )
    deleted_roles = materialize(deleted_roles.select(*ROLE_ID))
    tables = {
        "storage_profiles": _upsert_profiles(profiles, documents),
        "warehouses": _upsert_from_listings(
            observed["warehouses"], scans.warehouses(documents), "warehouse_id"
        ),
        "org_members": _upsert_from_listings(
            observed["org_members"], scans.members(documents), "member_id"
        ),
        "catalog_databases": _upsert_latest(
            drop_deleted("catalog_databases", "database_id", "database"),
            databases,
            unique=[(ORG, "database_id"), (*WAREHOUSE, "database_name")],
        ),
        "catalog_roles": _propagate_child_renames(observed["catalog_roles"], roles),
        "role_credentials": _upsert_latest(
            drop_deleted("role_credentials", "credential_id", *CREDENTIAL_KINDS),
            scans.credentials(documents, *POLL_ORDER),
            unique=[(ORG, "credential_id")],
        ),
        "role_grants": _grants(
            sparse_anti_join(observed["role_grants"], deleted_roles, ROLE_ID),
            documents,
            deletions,
        ),
    }
    return {name: align_to_table_schema(df, name) for name, df in tables.items()}


def _upsert_latest(
    existing: DataFrame, polled: DataFrame, unique: Sequence[Sequence[str]]
) -> DataFrame:
    """Upsert `polled`, keeping the latest row for each `unique` key in turn so a renamed role's old row is dropped."""
    merged = union_by_name(existing, polled)
    for key in unique:
        merged = latest(merged, key)
    return merged


def _propagate_child_renames(before: DataFrame, after: DataFrame) -> DataFrame:
    """Update renamed children in unpolled parents. A polled parent's own list of children is authoritative."""
    renames = null_safe_join(
        before.select(*ROLE_ID, "role_name"),
        after.selectExpr(*ROLE_ID, "role_name AS new_name"),
        ROLE_ID,
    )
    unpolled = with_children_renamed(
        after.filter("seq IS NULL"), renames.filter("new_name != role_name")
    )
    return union_by_name(after.filter("seq IS NOT NULL"), unpolled)


def _upsert_profiles(existing: DataFrame, documents: DataFrame) -> DataFrame:
    """Upsert polled storage profiles, preserving their deployed policies because the service doesn't report them."""
    key = [ORG, "storage_profile_id"]
    polled = scans.storage_profiles(documents)
    policies = existing.select(*key, "access_policy", "trust_policy")
    return union_by_name(
        anti_join(existing, polled, key), null_safe_join(polled, policies, key, "left")
    )


def _upsert_from_listings(
    existing: DataFrame, listings: DataFrame, id_column: str
) -> DataFrame:
    """Upsert rows from paginated listings. Nothing is deleted, because an export may be missing pages.

    Existing objects keep their `pos`, and new ones are appended in page order.
    """
    key = [ORG, id_column]
    sort_columns = ["page_length", "page", "index"]
    updates = listings.dropna(subset=id_column).withColumnRenamed("pos", "index")
    updates = first_per_key(
        updates.withColumn("page_length", F.length("page")),
        key,
        [F.desc(name) for name in sort_columns],
    )
    updates = materialize(
        null_safe_join(updates, existing.select(*key, "pos"), key, "left")
    )

    inserts = updates.filter("pos IS NULL")
    inserts = in_sequence(
        inserts,
        [ORG],
        sort_columns,
        hot=find_hot_keys(inserts, [ORG]),
        stretch=F.struct(*sort_columns[:2]),
    )
    inserts = null_safe_join(
        inserts,
        existing.groupBy(ORG).agg(F.max("pos").alias("last_pos")),
        [ORG],
        "left",
    )
    inserts = inserts.withColumn("pos", F.expr("coalesce(last_pos, -1) + position"))
    return union_by_name(
        anti_join(existing, updates, key), updates.filter("pos IS NOT NULL"), inserts
    )


def _grants(
    existing: DataFrame, documents: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Overwrite all grants on each polled target, as its listing is complete, and drop grants on deleted databases."""
    polled_targets = scans.with_grant_target(
        filter_by_kind(union_by_name(documents, deletions), "grants")
    )
    grants = union_by_name(
        anti_join(existing, polled_targets, GRANT_TARGET),
        scans.grants(documents).dropna(subset="warehouse_id"),
    )
    deleted_databases = filter_by_kind(deletions, "database").withColumnRenamed(
        "target", "database_id"
    )
    return sparse_anti_join(
        materialize(grants), deleted_databases, [ORG, "database_id"]
    )


def count_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the distinct rows `kept`, `removed` and `added` per organization and table."""

    def hash_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
        def hash_rows(name: str, df: DataFrame) -> DataFrame:
            digest = F.unhex(F.md5(F.to_json(F.struct("*")))).alias("digest")
            return df.fillna(False).select(ORG, F.lit(name).alias("table_name"), digest)

        return union_by_name(*(hash_rows(name, df) for name, df in tables.items()))

    row_hashes = union_by_name(
        hash_tables(before).withColumn("new", F.lit(False)),
        hash_tables(after).withColumn("new", F.lit(True)),
    )
    row_hashes = colocate_by_key(row_hashes, [ORG, "table_name"], ["digest"]).groupBy(
        CELL, ORG, "table_name", "digest"
    )
    row_hashes = row_hashes.agg(
        F.expr("NOT min(new) AS before"), F.expr("max(new) AS after")
    )
    return row_hashes.groupBy(ORG, "table_name").agg(
        F.expr("count_if(before AND after) AS kept"),
        F.expr("count_if(NOT after) AS removed"),
        F.expr("count_if(NOT before) AS added"),
    )
