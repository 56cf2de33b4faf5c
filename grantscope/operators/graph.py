"""Path algorithms for directed graphs.

A graph is a DataFrame of edges from `source` to `target`. Any other columns, such as the organization,
form the graph key and identify independent graphs that are processed in the same iterations. Work is
partitioned by node, never by graph, and there is no depth limit.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.joins import (
    fan_out,
    semi_join,
    anti_join,
    flag_matches,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import first_per_key
from grantscope.session import materialize, materialize_with_counts


def get_graph_key(edges: DataFrame) -> list[str]:
    """Return the columns that identify which graph an edge belongs to."""
    return [name for name in edges.columns if name not in ("source", "target")]


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the `source` and `target` of every edge."""
    return edges.withColumns({"source": F.col("target"), "target": F.col("source")})


def shortest_paths(edges: DataFrame, *, with_route: bool = False) -> DataFrame:
    """Return the minimum `hops` for every pair of distinct nodes with a path from `source` to `target`.

    If `with_route` is set, `route` lists the nodes after the source, with ties broken lexicographically.
    The maximum path length doubles in each iteration. Any longer shortest path has a prefix of exactly the
    current maximum length, so only those paths are extended. They are counted while materializing the
    previous iteration.
    """
    graph_key = get_graph_key(edges)
    paths = (
        edges.filter("source != target")
        .distinct()
        .selectExpr(*graph_key, "source", "target", "1 AS hops")
    )
    suffix_cols = ["target", "hops"]
    agg_exprs = ["min(hops) AS hops"]
    extend_exprs = ["hops + rest.hops"]
    if with_route:
        paths = paths.selectExpr("*", "array(target) AS route")
        suffix_cols.append("route")
        agg_exprs.append("min_by(route, struct(hops, route)) AS route")
        extend_exprs.append("concat(route, rest.route)")

    for iteration in count():
        # Materializing the length check as a flag lets all iterations reuse generated code. Sorting improves compression.
        flagged = paths.selectExpr(
            "*", f"hops = {2**iteration} AS longest"
        ).sortWithinPartitions(*graph_key, "source")
        materialized, num_extendable = materialize_with_counts(
            flagged, "longest", number=iteration
        )
        paths = materialized.drop("longest")
        if not num_extendable:
            return paths
        suffixes = paths.selectExpr(
            *graph_key, "source AS target", f"struct({', '.join(suffix_cols)}) AS rest"
        )
        extended = fan_out(
            materialized.filter("longest"), suffixes, [*graph_key, "target"]
        ).filter("source != rest.target")
        candidates = paths.union(
            extended.selectExpr(*graph_key, "source", "rest.target", *extend_exprs)
        )
        paths = candidates.groupBy(*graph_key, "source", "target").agg(
            *map(F.expr, agg_exprs)
        )


def compute_shortest_distances(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the minimum `hops` for each of the distinct source-target `pairs`, omitting unreachable pairs.

    The search expands from each source until no shorter path to its targets is possible. It takes one
    iteration per branching node on the path, and each iteration materializes only the improved distances.
    """
    graph_key = get_graph_key(edges)
    source_key = [*graph_key, "source"]
    pair_key = [*graph_key, "source", "target"]
    pairs = materialize(pairs)
    shortcuts = _build_forward_shortcuts(edges.distinct(), pairs).selectExpr(
        *graph_key, "source AS target", "(target, hops) AS stride"
    )
    frontier = pairs.selectExpr(*source_key, "source AS target", "0 AS hops").distinct()
    visited = []
    for iteration in count():
        frontier, frontier_size = materialize_with_counts(
            frontier, "true", number=iteration
        )
        visited.append(frontier.withColumnRenamed("hops", "known"))
        distances = (
            null_safe_join(pairs, union_by_name(*visited), pair_key, "left")
            .groupBy(*pair_key)
            .agg(F.min("known").alias("hops"))
        )
        if not frontier_size:
            return distances.filter("hops IS NOT NULL")
        upper_bounds = distances.groupBy(*source_key).agg(
            F.expr("if(count(hops) = count(*), max(hops), NULL) AS enough")
        )
        expanded = fan_out(frontier, shortcuts, [*graph_key, "target"])
        expanded = expanded.selectExpr(
            *source_key, "stride.target", "hops + stride.hops AS hops"
        )
        min_hops = (
            union_by_name(expanded, *visited)
            .groupBy(*pair_key)
            .agg(F.min("hops").alias("hops"), F.min("known").alias("known"))
        )
        improved = null_safe_join(
            min_hops.filter("known IS NULL OR hops < known"), upper_bounds, source_key
        )
        frontier = improved.filter("enough IS NULL OR hops < enough").select(
            *pair_key, "hops"
        )


def _build_forward_shortcuts(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each edge by path doubling to the next branching node, sink or `target` of `pairs`, counting `hops`."""
    graph_key = get_graph_key(edges)
    target_key = [*graph_key, "target"]
    chain_nodes = (
        edges.groupBy(*graph_key, "source")
        .count()
        .filter("count = 1")
        .withColumnRenamed("source", "target")
    )
    shortcuts = flag_matches(
        edges, anti_join(chain_nodes, pairs, target_key), target_key, "goes_on"
    ).withColumn("hops", F.lit(1))
    shortcuts, num_edges, num_extendable = materialize_with_counts(
        shortcuts, "true", "goes_on"
    )
    # A shortcut with more hops than there are edges is stuck in a cycle with no stopping node.
    for iteration in range(num_edges.bit_length()):
        if not num_extendable:
            break
        suffixes = shortcuts.selectExpr(
            *graph_key, "source AS target", "(target, goes_on, hops) AS rest"
        )
        extended = null_safe_join(shortcuts.filter("goes_on"), suffixes, target_key)
        extended = extended.selectExpr(
            *graph_key,
            "source",
            "rest.target",
            "rest.goes_on",
            "hops + rest.hops AS hops",
        )
        shortcuts = shortcuts.filter("NOT goes_on").unionByName(extended)
        shortcuts, num_extendable = materialize_with_counts(
            shortcuts, "goes_on", number=iteration
        )
    return shortcuts.filter("NOT goes_on")


def detours(edges: DataFrame) -> DataFrame:
    """Return the edges that have an alternative path from source to target, with that path's minimum `hops`.

    The search runs backward from the target over its other incoming edges. It stops at a node whose
    shortest path from the source provably avoids the target, and adds that known distance. In an acyclic
    graph this holds for the first node; the search only continues if there is a cycle through the target.
    """
    graph_key = get_graph_key(edges)
    edge_key = [*graph_key, "source", "target"]
    paths = shortest_paths(edges)
    non_loop_edges = paths.filter("hops = 1").drop("hops")
    from_source = paths.selectExpr(
        *graph_key, "source", "target AS node", "hops AS from_source"
    )
    from_target = paths.selectExpr(
        *graph_key, "source AS target", "target AS node", "hops AS from_target"
    )
    shortcuts = _build_backward_shortcuts(non_loop_edges, paths)

    incoming_edges = non_loop_edges.selectExpr(
        *graph_key, "source AS node", "target", "1 AS walked"
    )
    frontier = semi_join(
        fan_out(from_source, incoming_edges, [*graph_key, "node"]),
        non_loop_edges,
        edge_key,
    )
    alternative_paths = edges.filter("source = target").selectExpr(
        *edge_key, "0 AS hops"
    )
    visited = []
    for iteration in count():
        frontier = null_safe_join(
            frontier, from_target, [*graph_key, "target", "node"], "left"
        )
        frontier, num_unresolved = materialize_with_counts(
            frontier, "from_target < from_source", number=iteration
        )
        resolved = frontier.filter("from_target IS NULL OR from_target >= from_source")
        alternative_paths = alternative_paths.union(
            resolved.selectExpr(*edge_key, "from_source + walked")
        )
        if not num_unresolved:
            return alternative_paths.groupBy(*edge_key).agg(F.min("hops").alias("hops"))

        unresolved = frontier.filter("from_target < from_source")
        visited.append(frontier.selectExpr(*edge_key, "node", "walked AS known"))
        predecessors = fan_out(unresolved, shortcuts, [*graph_key, "node"]).filter(
            "target NOT IN (junction, earlier)"
        )
        improved = (
            union_by_name(
                predecessors.selectExpr(
                    *edge_key, "earlier AS node", "walked + stride AS walked"
                ),
                *visited,
            )
            .groupBy(*edge_key, "node")
            .agg(F.min("walked").alias("walked"), F.min("known").alias("known"))
            .filter("known IS NULL OR walked < known")
        )
        frontier = null_safe_join(
            improved.drop("known"), from_source, [*graph_key, "source", "node"]
        )


def _build_backward_shortcuts(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Map each `node` to its nearest upstream `junction` (in-degree > 1) and each predecessor of that (`earlier`).

    There is only one backward path to the junction, so a search can skip a linear chain in one step of `stride` hops.
    """
    graph_key = get_graph_key(edges)
    junctions = (
        edges.groupBy(*graph_key, "target")
        .count()
        .filter("count > 1")
        .selectExpr(*graph_key, "target AS source")
    )
    junction_paths = null_safe_join(
        paths, junctions, [*graph_key, "source"], "left_semi"
    ).union(junctions.selectExpr("*", "source", "0"))
    nearest = first_per_key(junction_paths, [*graph_key, "target"], ["hops"])
    nearest = materialize(
        nearest.selectExpr(
            *graph_key, "target AS node", "source AS junction", "hops + 1 AS stride"
        )
    )
    return fan_out(
        nearest,
        edges.selectExpr(*graph_key, "target AS junction", "source AS earlier"),
        [*graph_key, "junction"],
    )
