"""Observed and declared parent-child role edges. Both are keyed by role name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.model import ORG


def observed_edges(roles: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per role and distinct, non-null direct child, whether or not the child role exists."""
    children = F.explode(F.array_distinct("children")).alias("child_role_name")
    edges = roles.select(
        ORG, F.col("role_name").alias("parent_role_name"), children, *extra_columns
    )
    return edges.filter("child_role_name IS NOT NULL")


def declared_edges(declared_objects: DataFrame) -> DataFrame:
    """Return the role_edge rows of all sides, adding `parent_role_name` and `child_role_name` aliases."""
    edges = declared_objects.filter("kind = 'role_edge'")
    return edges.selectExpr(
        "*", "name AS parent_role_name", "child_name AS child_role_name"
    )


def has_both_endpoints() -> Column:
    """Check whether a declared edge has both a parent and a child role name."""
    return F.expr("parent_role_name IS NOT NULL AND child_role_name IS NOT NULL")


def edge_id() -> Column:
    """Format an edge as `parent/child`, the id format used by imports."""
    return F.concat_ws("/", "parent_role_name", "child_role_name")


def explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per edge and endpoint `role_name`. A self-loop produces a single row."""
    return edges.selectExpr(
        ORG,
        "explode(array_distinct(array(parent_role_name, child_role_name))) AS role_name",
    )
