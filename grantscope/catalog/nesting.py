"""Apply flat memberships, edges and renames to the nested catalog_roles table, whose arrays downstream jobs read.

Updates preserve every role and its id. Each aggregation collects only a single role's own list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.edges import observed_edges
from grantscope.catalog.memberships import observed_memberships
from grantscope.model import ORG, ROLE_ID, ROLE_NAME
from grantscope.operators.joins import null_safe_join


def _replace_list_column(
    roles: DataFrame, column: str, new_lists: DataFrame
) -> DataFrame:
    joined = null_safe_join(
        roles.drop(column), new_lists, new_lists.drop(column).columns, "left"
    )
    return joined.withColumn(
        column, F.coalesce(F.sort_array(column), F.array())
    ).select(*roles.columns)


def with_members(
    roles: DataFrame, memberships: DataFrame, members: DataFrame
) -> DataFrame:
    """Replace each role's members with the given memberships, which must be distinct.

    A member keeps the smallest e-mail the role already lists for them, falling back to the one in `members`.
    """
    member_key = [*ROLE_NAME, "member_id"]
    existing_emails = (
        observed_memberships(roles)
        .groupBy(*member_key)
        .agg(F.min("email").alias("listed"))
    )
    entries = null_safe_join(memberships, existing_emails, member_key, "left")
    entries = null_safe_join(
        entries, members.select(ORG, "member_id", "email"), [ORG, "member_id"], "left"
    )
    member_struct = F.struct(
        "member_id", F.coalesce("listed", "email").alias("email"), "with_admin"
    )
    member_lists = entries.groupBy(*ROLE_NAME).agg(
        F.collect_list(member_struct).alias("role_members")
    )
    return _replace_list_column(roles, "role_members", member_lists)


def with_parent_ids(edges: DataFrame, role_lookup: DataFrame) -> DataFrame:
    """Add the parent's `role_id` to each edge, looked up by `role_name` in `role_lookup`, or null if unmatched."""
    parents = role_lookup.selectExpr(*ROLE_ID, "role_name AS parent_role_name")
    return null_safe_join(edges, parents, [ORG, "parent_role_name"], "left")


def with_children(roles: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each role's children with those in `edges`, the output of `with_parent_ids`."""
    child_lists = (
        edges.filter("role_id IS NOT NULL")
        .groupBy(*ROLE_ID)
        .agg(F.collect_set("child_role_name").alias("children"))
    )
    return _replace_list_column(roles, "children", child_lists)


def with_children_renamed(roles: DataFrame, renames: DataFrame) -> DataFrame:
    """Replace each child that matches a `role_name` in `renames` with its `new_name`."""
    child_renames = renames.selectExpr(ORG, "role_name AS child_role_name", "new_name")
    renames_by_parent = null_safe_join(
        observed_edges(roles, "role_id"), child_renames, [ORG, "child_role_name"]
    ).groupBy(*ROLE_ID)
    renames_by_parent = renames_by_parent.agg(
        F.collect_set("child_role_name").alias("former"),
        F.collect_set("new_name").alias("present"),
    )
    updated_children = F.array_union(
        F.array_except("children", "former"), F.sort_array("present")
    )
    joined = null_safe_join(roles, renames_by_parent, ROLE_ID, "left")
    return joined.withColumn(
        "children", F.coalesce(updated_children, "children")
    ).select(*roles.columns)


def with_renames(roles: DataFrame, renames: DataFrame) -> DataFrame:
    """Rename each `role_id` in `renames` to its `new_name`, in both `role_name` and the `children` arrays."""
    joined = null_safe_join(
        with_children_renamed(roles, renames),
        renames.select(*ROLE_ID, "new_name"),
        ROLE_ID,
        "left",
    )
    return joined.withColumn("role_name", F.coalesce("new_name", "role_name")).select(
        *roles.columns
    )
