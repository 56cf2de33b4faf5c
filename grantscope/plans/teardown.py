"""Plan the deletion of all recorded resources in reverse dependency order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.edges import declared_edges, observed_edges
from grantscope.catalog.grants import complete_grant_sets, normalize_grant_keys
from grantscope.catalog.memberships import observed_memberships
from grantscope.catalog.roles import find_referenced_roles
from grantscope.findings import findings
from grantscope.functions.columns import flag, grants_kind, is_on_side, map_lookup
from grantscope.model import (
    ADDRESS,
    EDGE,
    GRANT_KEY,
    LEGACY,
    ORG,
    RECORDED,
    ROLE_NAME,
    TEARDOWN_PHASES,
)
from grantscope.operators.joins import anti_join, flag_matches, union_by_name


def _union_declared_tables(
    objects: DataFrame, grant_sets: DataFrame, membership_sets: DataFrame, side: str
) -> DataFrame:
    """Union the distinct rows of the three declared tables for `side`, with their attributes as a JSON `body`."""

    def serialize_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
        attributes = [
            name
            for name in df.columns
            if name not in (*ADDRESS, "side", "kind", "scope")
        ]
        body = F.to_json(F.struct(*attributes)).alias("body")
        return (
            df.filter(is_on_side(side))
            .distinct()
            .select(ORG, "kind", "address", body, *extra_columns)
        )

    return union_by_name(
        serialize_rows(objects, "name", "force_destroy"),
        serialize_rows(
            normalize_grant_keys(grant_sets).withColumn("kind", grants_kind())
        ),
        serialize_rows(membership_sets.withColumn("kind", F.lit("membership"))),
    )


def _find_roles_still_in_use(
    objects: DataFrame,
    grant_sets: DataFrame,
    membership_sets: DataFrame,
    roles: DataFrame,
    role_grants: DataFrame,
) -> DataFrame:
    """Find roles that still have a grant, edge or member after phase 1. Deleting a membership doesn't remove admins."""
    members = flag_matches(
        observed_memberships(roles),
        membership_sets.filter(is_on_side(RECORDED)),
        ROLE_NAME,
        "managed",
    )
    return find_referenced_roles(
        roles,
        memberships=members.filter("with_admin OR NOT managed"),
        edges=anti_join(
            observed_edges(roles),
            declared_edges(objects).filter(is_on_side(RECORDED)),
            EDGE,
        ),
        grants=anti_join(
            role_grants.select(*GRANT_KEY).distinct(),
            complete_grant_sets(grant_sets, RECORDED),
            GRANT_KEY,
        ),
    )


def plan_teardown(
    objects: DataFrame,
    grant_sets: DataFrame,
    membership_sets: DataFrame,
    roles: DataFrame,
    role_grants: DataFrame,
) -> DataFrame:
    """Plan one deletion per recorded row, with its `phase`, `body` and a `blocked` flag if the service would reject it."""
    df = _union_declared_tables(
        objects, grant_sets, membership_sets, RECORDED
    ).withColumnRenamed("name", "role_name")
    is_blockable = F.expr("kind = 'role' AND force_destroy IS NOT TRUE")
    roles_in_use = _find_roles_still_in_use(
        objects, grant_sets, membership_sets, roles, role_grants
    )
    df = union_by_name(
        flag_matches(df.filter(is_blockable), roles_in_use, ROLE_NAME, "blocked"),
        df.filter(~is_blockable),
    )
    phase = map_lookup("kind", TEARDOWN_PHASES).alias("phase")
    return df.select(
        ORG, "kind", "address", phase, flag("blocked").alias("blocked"), "body"
    )


def teardown_findings(
    teardown: DataFrame,
    objects: DataFrame,
    grant_sets: DataFrame,
    membership_sets: DataFrame,
) -> DataFrame:
    """Return a finding for each blocked role and each legacy row. Legacy rows must be upgraded before deletion."""
    legacy = _union_declared_tables(objects, grant_sets, membership_sets, LEGACY)
    return union_by_name(
        findings(teardown.filter("blocked"), "blocked"),
        findings(legacy, "needs_upgrade"),
    )
