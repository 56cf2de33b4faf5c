"""Connected and strongly connected components of the graphs described in `grantscope.operators.graph`.

Each public function returns one row per `node`, with its `component` (named after its smallest node) and that
component's `size`.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.graph import get_graph_key
from grantscope.operators.joins import null_safe_join, bloom_semi_join, union_by_name
from grantscope.session import materialize, materialize_with_counts, materialize_table

_HASH_DIGITS = 16
# Bit flags for the direction of a message: forward along an edge, backward along an edge, or from a node to itself.
_ALONG, _AGAINST, _OWN = 1, 2, 4
# Number of steps chained in one query plan before materializing. Neither value affects the results.
_PEELING_STEPS, _STEPS_PER_PASS = 8, 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components, ignoring edge direction.

    Each iteration contracts every node into a nearby node with a small id and keeps only the edges between
    different groups. The graph shrinks by a constant factor, so the total cost is about twice the first iteration.
    """
    graph_key = get_graph_key(edges)
    node_key = [*graph_key, "node"]
    edges = materialize(_add_hash_prefix(edges))
    label_maps = []
    for iteration in count():
        endpoints = edges.selectExpr(
            *graph_key,
            "explode(array(source, target)) AS node",
            "least(source, target) AS label",
        )
        min_labels = endpoints.groupBy(*node_key).agg(F.min("label").alias("label"))
        label_maps.append(materialize(_compose_labels(min_labels, min_labels)))
        for endpoint_col in ("source", "target"):
            labeled_edges = null_safe_join(
                edges,
                label_maps[-1].withColumnRenamed("node", endpoint_col),
                [*graph_key, endpoint_col],
            )
            edges = labeled_edges.withColumn(endpoint_col, F.col("label")).drop("label")
        edges, num_edges = materialize_with_counts(
            edges.filter("source != target").distinct(), "true", number=iteration
        )
        if not num_edges:
            return _assign_component_names(
                _strip_hash_prefix(
                    reduce(
                        lambda acc, labels: _compose_labels(labels, acc),
                        reversed(label_maps),
                    )
                )
            )


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components, plus a singleton component for every other node with a self-loop."""
    graph_key = get_graph_key(edges)
    self_loops = edges.filter("source = target").selectExpr(
        *graph_key, "source AS node", "source AS component", "1L AS size"
    )
    grouped = union_by_name(
        find_strongly_connected_components(edges), self_loops
    ).groupBy(*graph_key, "node")
    return grouped.agg(
        F.min("component").alias("component"), F.max("size").alias("size")
    )


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Find strongly connected components of two or more nodes. Each takes one row per node, regardless of its size.

    Nodes are assigned pseudorandom ids. All nodes in a component share the same minimum ancestor id (`above`)
    and minimum descendant id (`below`), and nodes for which the two are equal form a complete component.
    Each iteration removes those components and drops the edges whose endpoints have different labels.
    """
    graph_key, components = get_graph_key(edges), []
    for iteration in count():
        adjacency = materialize_table(
            _build_adjacency(edges).sortWithinPartitions(*graph_key, "node")
        )
        labels, num_unresolved = _propagate_labels(adjacency)
        components.append(
            labels.filter("above = below").selectExpr(
                *graph_key, "node", f"{iteration} AS turn", "above AS label"
            )
        )
        if not num_unresolved:
            return (
                _assign_component_names(union_by_name(*components))
                .filter("size > 1")
                .drop("turn")
            )
        unresolved = labels.filter("above != below").select(
            *graph_key, "node", "above", "below"
        )
        edges = null_safe_join(
            adjacency.filter(f"(way & {_ALONG}) != 0"), unresolved, [*graph_key, "node"]
        )
        edges = null_safe_join(
            edges,
            unresolved.withColumnRenamed("node", "listener"),
            [*graph_key, "listener", "above", "below"],
        )
        edges = edges.selectExpr(*graph_key, "node AS source", "listener AS target")


def _build_adjacency(edges: DataFrame) -> DataFrame:
    """Pair each `node` with its neighbors and itself as `listener`, with a bitmask of directions in `way`."""
    graph_key = get_graph_key(edges)
    stack_expr = f"""stack(4, source, target, {_ALONG}, target, source, {_AGAINST},
                        source, source, {_OWN}, target, target, {_OWN}) AS (node, listener, way)"""
    adjacency = edges.filter("source != target").selectExpr(*graph_key, stack_expr)
    return adjacency.groupBy(*graph_key, "node", "listener").agg(
        F.expr("bit_or(way) AS way")
    )


def _propagate_labels(adjacency: DataFrame) -> tuple[DataFrame, int]:
    """Return the `above` and `below` labels of nodes that may be on a cycle, and the number of nodes where they differ.

    Nodes without a predecessor or a successor are trimmed first, which removes most of a hierarchy. Labels
    then propagate to neighbors, and only nodes whose labels just changed send messages. Between iterations,
    each node also reads the labels of the nodes its own labels point to (pointer jumping), so long cycles
    converge quickly. After the first iteration, the adjacency rows of trimmed nodes are filtered out so that
    one long cycle doesn't cause them all to be shuffled repeatedly.
    """
    graph_key = adjacency.drop("node", "listener", "way").columns
    node_key = [*graph_key, "node"]
    listener_key = [*graph_key, F.expr("listener AS node")]

    def aggregate_min_labels(messages: DataFrame, already_changed: str) -> DataFrame:
        self_filter = f"FILTER (WHERE way = {_OWN})"
        min_above = f"min(above) FILTER (WHERE way != {_AGAINST})"
        min_below = f"min(below) FILTER (WHERE way != {_ALONG})"
        changed = f"{min_above} < min(above) {self_filter} OR {min_below} < min(below) {self_filter} OR max({already_changed}) {self_filter}"
        agg_exprs = (
            f"min(number) {self_filter} AS number",
            f"{min_above} AS above",
            f"{min_below} AS below",
            f"{changed} AS changed",
        )
        return (
            messages.groupBy(*listener_key)
            .agg(*map(F.expr, agg_exprs))
            .filter("number IS NOT NULL")
        )

    messages = adjacency
    for _ in range(_PEELING_STEPS):
        internal_nodes = (
            messages.groupBy(*listener_key)
            .agg(F.expr("bit_or(way) AS ways"))
            .filter(f"ways = {_ALONG | _AGAINST | _OWN}")
        )
        messages = null_safe_join(adjacency, internal_nodes, node_key)
    # xxhash64 is injective on longs, so every node gets a unique id.
    node_ids = internal_nodes.selectExpr(
        *node_key, "xxhash64(monotonically_increasing_id()) AS number"
    )
    labels, num_changed = materialize_with_counts(node_ids, "true")
    labels = labels.selectExpr(
        "*", "number AS above", "number AS below", "true AS changed"
    )
    num_unresolved = 0

    pointers_expr = (
        f"stack(3, above, {_ALONG}, below, {_AGAINST}, number, {_OWN}) AS (number, way)"
    )
    for iteration in count():
        if not num_changed:
            return labels, num_unresolved
        if iteration == 1:
            adjacency = materialize_table(bloom_semi_join(adjacency, labels, node_key))
        if iteration:
            labels = aggregate_min_labels(
                null_safe_join(
                    labels.selectExpr("node AS listener", pointers_expr),
                    labels,
                    ["number"],
                ),
                "changed",
            )
        for _ in range(_STEPS_PER_PASS):
            labels = aggregate_min_labels(
                null_safe_join(adjacency, labels, node_key).filter(
                    f"changed OR way = {_OWN}"
                ),
                "false",
            )
        labels, num_changed, num_unresolved = materialize_with_counts(
            labels, "changed", "above != below", number=iteration
        )


def _compose_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each label in `labels` with its own label in `mapping`, leaving unmatched labels unchanged."""
    lookup = mapping.withColumnsRenamed({"label": "onward"}).withColumnRenamed(
        "node", "label"
    )
    joined = null_safe_join(
        labels, lookup, [name for name in labels.columns if name != "node"], "left"
    )
    return joined.withColumn("label", F.coalesce("onward", "label")).drop("onward")


def _add_hash_prefix(edges: DataFrame) -> DataFrame:
    """Prefix each node with its hash to avoid the worst case of a long path whose node names are in sorted order."""
    endpoint_cols = ("source", "target")
    return edges.withColumns(
        {
            name: F.expr(f"lpad(hex(xxhash64({name})), {_HASH_DIGITS}, '0') || {name}")
            for name in endpoint_cols
        }
    )


def _strip_hash_prefix(labels: DataFrame) -> DataFrame:
    return labels.withColumn("node", F.expr(f"substr(node, {_HASH_DIGITS + 1})"))


def _assign_component_names(labels: DataFrame) -> DataFrame:
    component_key = [name for name in labels.columns if name != "node"]
    components = labels.groupBy(*component_key).agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return null_safe_join(labels, components, component_key).drop("label")
