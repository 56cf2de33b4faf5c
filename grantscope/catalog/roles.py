"""Find role dependencies and check whether roles can be deleted or renamed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.edges import explode_edge_endpoints, observed_edges
from grantscope.catalog.grants import observed_grants
from grantscope.catalog.memberships import observed_memberships
from grantscope.findings import findings
from grantscope.functions.columns import as_set, flag, is_on_side
from grantscope.model import (
    ADDRESS,
    DESIRED,
    MEMBERSHIP,
    ORG,
    RECORDED,
    ROLE_ID,
    ROLE_NAME,
)
from grantscope.operators.joins import (
    semi_join,
    flag_matches,
    null_safe_join,
    bloom_semi_join,
    union_by_name,
)
from grantscope.session import materialize


def role_delete_impact(
    roles: DataFrame, role_grants: DataFrame, declared_objects: DataFrame
) -> DataFrame:
    """Count each role's members, edges and grants. A role that has any is `blocked` unless recorded with force_destroy."""
    grant_counts = (
        observed_grants(role_grants)
        .distinct()
        .groupBy(*ROLE_ID)
        .agg(F.count("*").alias("grant_count"))
    )
    force_destroy_roles = declared_objects.filter(is_on_side(RECORDED)).filter(
        "kind = 'role' AND force_destroy"
    )
    stats_by_name = (
        union_by_name(
            explode_edge_endpoints(observed_edges(roles)),
            force_destroy_roles.selectExpr(ORG, "name AS role_name", "force_destroy"),
        )
        .groupBy(*ROLE_NAME)
        .agg(
            F.count_if(F.isnull("force_destroy")).alias("edge_count"),
            F.max("force_destroy").alias("force_destroy"),
        )
    )
    counts = roles.select(
        *ROLE_ID,
        "role_name",
        F.size(as_set("role_members.member_id")).alias("member_count"),
    )
    counts = null_safe_join(
        null_safe_join(counts, grant_counts, ROLE_ID, "left"),
        stats_by_name,
        ROLE_NAME,
        "left",
    ).select(
        *ROLE_ID,
        "role_name",
        *(
            F.expr(f"coalesce({name}, 0L)").alias(name)
            for name in ("member_count", "edge_count", "grant_count")
        ),
        flag("force_destroy").alias("force_destroy"),
    )
    return counts.withColumn(
        "blocked",
        F.expr("member_count + edge_count + grant_count > 0 AND NOT force_destroy"),
    )


def find_referenced_roles(
    roles: DataFrame, memberships: DataFrame, edges: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the names of the catalog roles referenced by any of the given memberships, edges or grants."""
    roles = roles.select(*ROLE_ID, "role_name")
    referenced_names = union_by_name(
        memberships.select(*ROLE_NAME), explode_edge_endpoints(edges)
    )
    return (
        semi_join(roles, referenced_names, ROLE_NAME)
        .union(semi_join(roles, grants, ROLE_ID))
        .select(*ROLE_NAME)
    )


def roles_in_use(roles: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Return the names of the catalog roles that currently have a member, an edge or a grant."""
    return find_referenced_roles(
        roles, observed_memberships(roles), observed_edges(roles), role_grants
    )


def role_dependencies(
    role_names: DataFrame, roles: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Return every membership, edge and grant of the named roles, using the columns of its change rows plus `tied_role`."""
    selected_roles = semi_join(roles, role_names, ROLE_NAME).withColumn(
        "tied_role", F.col("role_name")
    )
    edges = observed_edges(roles).withColumn(
        "tied_role", F.explode(F.array("parent_role_name", "child_role_name"))
    )
    grants = bloom_semi_join(observed_grants(role_grants), selected_roles, ROLE_ID)
    return union_by_name(
        observed_memberships(selected_roles).select(*MEMBERSHIP, "tied_role"),
        semi_join(edges, selected_roles, [ORG, "tied_role"]),
        null_safe_join(grants, selected_roles.select(*ROLE_ID, "tied_role"), ROLE_ID),
    )


def requested_renames(declared_objects: DataFrame) -> DataFrame:
    """Return distinct (`role_id`, `new_name`) pairs by joining recorded roles to desired roles on address."""
    declared = declared_objects.filter("kind = 'role'")
    recorded = declared.filter(is_on_side(RECORDED)).selectExpr(
        *ADDRESS, "object_id AS role_id"
    )
    desired = declared.filter(is_on_side(DESIRED)).selectExpr(
        *ADDRESS, "name AS new_name"
    )
    return (
        null_safe_join(recorded.distinct(), desired.distinct(), ADDRESS)
        .drop("address")
        .dropna()
        .distinct()
    )


def validate_renames(roles: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the renames that change a catalog role's `role_name`, with a `refusal` code that is null if valid.

    A rename is rejected if it could give two roles the same name, or one role two names.
    """
    current_names = roles.select(*ROLE_ID, "role_name")
    renames = materialize(
        null_safe_join(renames, current_names, ROLE_ID).filter("new_name != role_name")
    )

    def find_duplicates(column: str) -> DataFrame:
        return renames.groupBy(ORG, column).count().filter("count > 1")

    flagged = flag_matches(
        renames,
        current_names.withColumnRenamed("role_name", "new_name"),
        [ORG, "new_name"],
        "name_taken",
    )
    flagged = flag_matches(
        flagged, find_duplicates("role_id"), ROLE_ID, "renamed_twice"
    )
    flagged = flag_matches(
        flagged, find_duplicates("new_name"), [ORG, "new_name"], "name_contested"
    )
    rejection_code = F.coalesce(
        *(
            F.when(F.col(code), code)
            for code in ("name_taken", "renamed_twice", "name_contested")
        )
    )
    return materialize(
        flagged.select(*renames.columns, rejection_code.alias("refusal"))
    )


def rejected_rename_findings(validated_renames: DataFrame) -> DataFrame:
    """Return a finding for each rename that `validate_renames` rejected."""
    rejected = validated_renames.filter("refusal IS NOT NULL")
    return findings(
        rejected, F.col("refusal"), kind="role", subject="role_id", value="new_name"
    )
