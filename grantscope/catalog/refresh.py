"""Refresh the recorded state from the observed catalog.

Each refresh function returns the distinct recorded rows with updated values, plus a column that reports drift.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.edges import declared_edges, observed_edges
from grantscope.catalog.grants import (
    PRIVILEGE_LISTS,
    collect_grants,
    has_complete_key,
    normalize_grant_keys,
)
from grantscope.catalog.memberships import MEMBER_LISTS, collect_memberships
from grantscope.catalog.objects import OBSERVED_ATTRIBUTES
from grantscope.functions.columns import (
    as_set,
    kind_has_attribute,
    null_if_empty,
    is_on_side,
)
from grantscope.model import CREDENTIAL_KINDS, EDGE, GRANT_KEY, ORG, RECORDED, ROLE_NAME
from grantscope.operators.joins import anti_join, flag_matches, null_safe_join

# Attributes overwritten even when the observed value is null, followed by those overwritten only when it is non-null.
_OVERWRITTEN_ATTRIBUTES = {
    "storage_profile": ("name", "region", "role_arn", "external_id"),
    "warehouse": ("parent_id",),
    "database": ("name",),
}
_OVERWRITTEN_IF_PRESENT = {
    "warehouse": ("name",),
    "database": ("location",),
    "service_account": ("name", "parent_id"),
    "iam_role_mapping": ("name", "parent_id"),
}


def _lookup_key_columns() -> dict[str, Column]:
    """Return the key the service looks objects up by: name for roles, warehouse and id for databases, otherwise id."""
    return {
        "family": F.when(F.col("kind").isin(*CREDENTIAL_KINDS), "credential").otherwise(
            F.col("kind")
        ),
        "handle": F.expr("if(kind = 'role', name, object_id)"),
        "container": F.expr("if(kind = 'database', parent_id, NULL)"),
    }


def is_refreshed_object() -> Column:
    """Return a predicate for the declared_objects rows that `refresh_objects` handles."""
    return is_on_side(RECORDED) & (F.col("kind") != "role_edge")


def refresh_objects(declared_objects: DataFrame, observed: DataFrame) -> DataFrame:
    """Overwrite recorded attributes with observed ones, and add a `status`.

    The status is same, drifted or no_location if the object still exists. A deleted database is marked dropped,
    so the next plan recreates it. Any other deleted object is marked missing and keeps its recorded values.
    """
    key_columns = _lookup_key_columns()
    join_key = [ORG, *key_columns]
    recorded = (
        declared_objects.filter(is_refreshed_object())
        .distinct()
        .withColumns(key_columns)
    )
    current = observed.filter("kind != 'role_edge'").withColumns(key_columns)
    joined = null_safe_join(
        recorded,
        current.select(*join_key, F.struct(*OBSERVED_ATTRIBUTES).alias("seen")),
        join_key,
        "left",
    )

    def refresh_attribute(name: str) -> Column:
        return (
            F.when(
                F.isnotnull("seen") & kind_has_attribute(name, _OVERWRITTEN_ATTRIBUTES),
                F.col(f"seen.{name}"),
            )
            .when(
                kind_has_attribute(name, _OVERWRITTEN_IF_PRESENT),
                F.coalesce(f"seen.{name}", name),
            )
            .otherwise(F.col(name))
        )

    status = F.expr(
        """CASE WHEN seen IS NULL THEN if(kind = 'database', 'dropped', 'missing')
                            WHEN kind = 'database' AND seen.location IS NULL THEN 'no_location'
                            WHEN before = after THEN 'same' ELSE 'drifted' END"""
    )
    return (
        joined.withColumn("before", F.struct(*OBSERVED_ATTRIBUTES))
        .withColumns({name: refresh_attribute(name) for name in OBSERVED_ATTRIBUTES})
        .withColumn("after", F.struct(*OBSERVED_ATTRIBUTES))
        .select(*declared_objects.columns, status.alias("status"))
    )


def _sets_differ(list_columns: list[str]) -> Column:
    return F.array(*(as_set(name) for name in list_columns)) != F.array(
        *(as_set(f"seen.{name}") for name in list_columns)
    )


def is_refreshed_grant_set() -> Column:
    """Return a predicate for the grant_sets rows that `refresh_grant_sets` handles."""
    return is_on_side(RECORDED) & has_complete_key()


def refresh_grant_sets(grant_sets: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Overwrite both privilege lists of recorded rows that have a complete key with observed grants, and add a `drifted` flag."""
    list_columns = list(PRIVILEGE_LISTS.values())
    recorded = normalize_grant_keys(
        grant_sets.filter(is_refreshed_grant_set())
    ).distinct()
    observed = collect_grants(role_grants).select(
        *GRANT_KEY, F.struct(*list_columns).alias("seen")
    )
    return (
        null_safe_join(recorded, observed, GRANT_KEY, "left")
        .withColumn("drifted", _sets_differ(list_columns))
        .withColumns({name: null_if_empty(f"seen.{name}") for name in list_columns})
        .drop("seen")
    )


def refresh_membership_sets(membership_sets: DataFrame, roles: DataFrame) -> DataFrame:
    """Overwrite both e-mail lists of each recorded row with the role's observed members, and add a `status`.

    The status is same, drifted, or missing if the role no longer exists, in which case the row is left unchanged.
    """
    list_columns = list(MEMBER_LISTS.values())
    observed = collect_memberships(roles).select(
        *ROLE_NAME, F.struct(*list_columns).alias("seen")
    )
    status = (
        F.when(F.isnull("seen"), "missing")
        .when(_sets_differ(list_columns), "drifted")
        .otherwise("same")
    )
    return (
        null_safe_join(
            membership_sets.filter(is_on_side(RECORDED)).distinct(),
            observed,
            ROLE_NAME,
            "left",
        )
        .withColumn("status", status)
        .withColumns({name: F.coalesce(f"seen.{name}", name) for name in list_columns})
        .drop("seen")
    )


def missing_role_edges(declared_objects: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the recorded edges that no longer exist as direct edges, with `code` parent_missing or edge_missing."""
    recorded = (
        declared_edges(declared_objects)
        .filter(is_on_side(RECORDED))
        .select(ORG, "address", *EDGE[1:])
        .distinct()
    )
    parents = roles.withColumnRenamed("role_name", "parent_role_name")
    missing = flag_matches(
        anti_join(recorded, observed_edges(roles), EDGE),
        parents,
        [ORG, "parent_role_name"],
        "has_parent",
    )
    return missing.withColumn(
        "code", F.expr("if(has_parent, 'edge_missing', 'parent_missing')")
    ).drop("has_parent")
