"""The role hierarchy as a graph (Sandhu et al., "Role-Based Access Control Models", 1996)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.edges import observed_edges
from grantscope.model import EDGE, ORG, ROLE_ID, ROLE_NAME
from grantscope.operators import graph
from grantscope.operators.components import (
    connected_components,
    cyclic_components,
    find_strongly_connected_components,
)
from grantscope.operators.joins import (
    null_safe_join,
    bloom_semi_join,
    union_by_name,
    bloom_anti_join,
)
from grantscope.session import materialize, materialize_table

_EDGE_TO_GRAPH_COLUMNS = {"parent_role_name": "source", "child_role_name": "target"}
_GRAPH_TO_EDGE_COLUMNS = {node: name for name, node in _EDGE_TO_GRAPH_COLUMNS.items()}


def _filter_edges_to_existing_roles(
    edges: DataFrame, endpoint: str, roles: DataFrame
) -> DataFrame:
    return null_safe_join(
        edges,
        roles.select(ORG, F.col("role_name").alias(endpoint)),
        [ORG, endpoint],
        "left_semi",
    )


def role_graph(roles: DataFrame) -> DataFrame:
    """Return the parent-to-child edges between catalog roles, keyed by role name."""
    return _filter_edges_to_existing_roles(
        observed_edges(roles).withColumnsRenamed(_EDGE_TO_GRAPH_COLUMNS),
        "target",
        roles,
    )


def role_closure(roles: DataFrame, heir: str) -> DataFrame:
    """Pair each `role_name` with itself and every `source_role_name` it inherits from, at the minimum `depth`.

    The service doesn't record which end of an edge inherits, so `heir` must specify it: "child" or "parent".
    """
    if heir not in ("child", "parent"):
        raise ValueError(f"heir must be 'child' or 'parent', not {heir!r}")
    edges = role_graph(roles)
    paths = graph.shortest_paths(
        edges if heir == "child" else graph.reverse_edges(edges)
    )
    self_paths = roles.selectExpr(
        *ROLE_NAME, "role_name AS source_role_name", "0 AS depth"
    )
    return self_paths.union(paths.select(ORG, "target", "source", "hops"))


def _build_role_id_graph(
    roles: DataFrame, edges: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    def with_role_id(df: DataFrame, endpoint: str) -> DataFrame:
        return null_safe_join(
            df,
            roles.selectExpr(
                ORG,
                f"role_name AS {endpoint}",
                f"role_id AS {_EDGE_TO_GRAPH_COLUMNS[endpoint]}",
            ),
            [ORG, endpoint],
        )

    if edges is None:
        edges_with_source = roles.selectExpr(
            ORG, "role_id AS source", "explode(children) AS child_role_name"
        )
    else:
        edges_with_source = with_role_id(edges, "parent_role_name")
    return with_role_id(edges_with_source, "child_role_name").select(
        ORG, *by, "source", "target"
    )


def replace_with_representatives(
    df: DataFrame, representatives: DataFrame, column: str = "role_id"
) -> DataFrame:
    """Replace each role in `column` with its representative (`leader`), if it has one."""
    representatives = representatives.withColumnRenamed("role_id", column)
    joined = null_safe_join(
        df, representatives, representatives.drop("leader").columns, "left"
    )
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


@dataclass(frozen=True)
class AcyclicHierarchy:
    """The role hierarchy with each cycle collapsed into its representative (`leader`), the role with the smallest id.

    Roles in a cycle have the same holders and grant the same access, so collapsing them is lossless and
    avoids enumerating the pairs within a cycle. `edges` holds the edges between the remaining roles.
    """

    leaders: DataFrame
    edges: DataFrame

    @classmethod
    def of(
        cls, roles: DataFrame, edges: DataFrame | None = None, by: Sequence[str] = ()
    ) -> "AcyclicHierarchy":
        """Build the hierarchy. `edges` overrides the observed edges; its extra `by` columns identify graph versions."""
        edges = materialize(_build_role_id_graph(roles, edges, by))
        cycles = find_strongly_connected_components(edges)
        representatives = materialize_table(
            cycles.selectExpr(ORG, *by, "node AS role_id", "component AS leader")
        )
        return cls(
            representatives,
            replace_with_representatives(
                replace_with_representatives(edges, representatives, "source"),
                representatives,
                "target",
            ),
        )

    @cached_property
    def lineage(self) -> DataFrame:
        """The transitive closure: each remaining `role_id` with the `ancestor_id` of every other role that reaches it."""
        paths = graph.shortest_paths(self.edges)
        return paths.selectExpr(
            *graph.get_graph_key(self.edges),
            "target AS role_id",
            "source AS ancestor_id",
        )

    def merged(self, df: DataFrame) -> DataFrame:
        """Replace each `role_id` that is in a cycle with the cycle's representative."""
        return replace_with_representatives(df, self.leaders)

    def merged_in_place(self, df: DataFrame) -> DataFrame:
        """Like `merged`, for a large table that is cheap to scan twice. Shuffles only rows that may be in a cycle."""
        merged_candidates = materialize(
            self.merged(bloom_semi_join(df, self.leaders, ROLE_ID))
        )
        return union_by_name(
            bloom_anti_join(df, self.leaders, ROLE_ID), merged_candidates
        )


def shortest_ancestor_paths(roles: DataFrame) -> DataFrame:
    """Return the shortest `chain` of names from each role (`start`) to itself and to each ancestor (`role_name`)."""
    paths = graph.shortest_paths(
        graph.reverse_edges(role_graph(roles)), with_route=True
    )
    self_paths = roles.selectExpr(
        ORG, "role_name AS start", "role_name", "0 AS hops", "array(role_name) AS chain"
    )
    return self_paths.union(
        paths.selectExpr(
            ORG, "source", "target", "hops", "array_prepend(route, source)"
        )
    )


def find_role_cycles(roles: DataFrame) -> DataFrame:
    """Return each role in a cycle with the smallest role name and the size of its strongly connected component."""
    components = cyclic_components(
        observed_edges(roles).withColumnsRenamed(_EDGE_TO_GRAPH_COLUMNS)
    )
    return components.selectExpr(
        ORG, "node AS role_name", "component AS cycle_name", "size AS cycle_size"
    )


def find_role_components(roles: DataFrame) -> DataFrame:
    """Return every role with the smallest role name and the size of its connected component."""
    components = connected_components(role_graph(roles)).withColumnRenamed(
        "node", "role_name"
    )
    return null_safe_join(
        roles.select(*ROLE_NAME), components, ROLE_NAME, "left"
    ).selectExpr(
        *ROLE_NAME,
        "coalesce(component, role_name) AS family_name",
        "coalesce(size, 1) AS family_size",
    )


def find_redundant_edges(roles: DataFrame) -> DataFrame:
    """Return the transitively implied edges, with the length of the shortest alternative path (`detour`)."""
    return graph.detours(role_graph(roles)).withColumnsRenamed(
        {**_GRAPH_TO_EDGE_COLUMNS, "hops": "detour"}
    )


def find_new_cycles(next_edges: DataFrame) -> DataFrame:
    """Return the `added` edges that lie on a cycle in `next_edges`, with the shortest such `cycle_length`."""
    edges = materialize(next_edges.withColumnsRenamed(_EDGE_TO_GRAPH_COLUMNS))
    cycles = materialize(cyclic_components(edges.drop("added")).drop("size"))
    cycle_edges = null_safe_join(
        edges, cycles.withColumnRenamed("node", "source"), [ORG, "source"]
    )
    cycle_edges = null_safe_join(
        cycle_edges,
        cycles.withColumnRenamed("node", "target"),
        [ORG, "target", "component"],
        "left_semi",
    )
    cycle_edges = materialize(cycle_edges.drop("component"))
    reversed_added_edges = graph.reverse_edges(
        cycle_edges.filter("added").drop("added")
    )
    closing_edges = graph.reverse_edges(
        graph.compute_shortest_distances(
            cycle_edges.drop("added"), reversed_added_edges
        )
    )
    return closing_edges.withColumnsRenamed(_GRAPH_TO_EDGE_COLUMNS).selectExpr(
        *EDGE, "hops + 1 AS cycle_length"
    )
