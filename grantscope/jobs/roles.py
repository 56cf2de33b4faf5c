"""Reports on roles and their hierarchy. A child inherits from its parent unless a job specifies otherwise."""

from pyspark.sql import DataFrame, SparkSession

from grantscope.audit import access, grants, hierarchy
from grantscope.catalog import roles
from grantscope.jobs import inputs
from grantscope.sources.tables import Source, Tables


def role_closure(
    spark: SparkSession, source: Source, *, heir: str = "child"
) -> DataFrame:
    """Compute the transitive closure of role inheritance. `heir` is the inheriting end of an edge: child or parent."""
    return hierarchy.role_closure(Tables.of(spark, source).catalog_roles, heir)


def role_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find the groups of roles that form inheritance cycles."""
    return hierarchy.find_role_cycles(Tables.of(spark, source).catalog_roles)


def role_families(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of each organization's role graph, which can be migrated independently."""
    return hierarchy.find_role_components(Tables.of(spark, source).catalog_roles)


def redundant_role_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Find the role edges that are transitively implied by other edges."""
    return hierarchy.find_redundant_edges(Tables.of(spark, source).catalog_roles)


def planned_edge_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find the planned new role edges that would create a cycle."""
    return hierarchy.find_new_cycles(inputs.next_edges(Tables.of(spark, source)))


def role_blast_radius(spark: SparkSession, source: Source) -> DataFrame:
    """Count the roles, users and credentials that a grant to each role would affect."""
    tables = Tables.of(spark, source)
    return access.blast_radius(tables.catalog_roles, tables.role_credentials)


def role_delete_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count each role's dependencies, and flag whether the service would reject its deletion."""
    tables = Tables.of(spark, source)
    return roles.role_delete_impact(
        tables.catalog_roles, tables.role_grants, tables.declared_objects
    )


def duplicate_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Group the roles whose direct grants are identical."""
    tables = Tables.of(spark, source)
    return grants.duplicate_roles(tables.catalog_roles, tables.role_grants)


def similar_roles(
    spark: SparkSession, source: Source, *, threshold: float = 0.8
) -> DataFrame:
    """Find the pairs of roles whose direct permissions have a Jaccard similarity of at least `threshold`."""
    tables = Tables.of(spark, source)
    return grants.similar_roles(tables.catalog_roles, tables.role_grants, threshold)
