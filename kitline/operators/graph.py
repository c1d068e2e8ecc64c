"""Directed graph traversals using one join per level.

A graph is a DataFrame of distinct edges ``(scope, parent, child)``; nodes in different scopes are unrelated.
Each level is aggregated per node and materialized before the next is joined, so the work scales with the number
of nodes reached rather than the number of paths, and a lost executor costs at most one level. Frontiers shrink
quickly, and small ones are broadcast to avoid reshuffling the edges. Traversals end when the frontier is
empty; there is no depth limit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from kitline.operators.frames import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
    measure_pass,
    union_all,
)
from kitline.operators.joins import skew_safe_join, semi_join
from kitline.session import broadcast_limit

NODE_KEYS = ["scope", "node"]
EDGE_KEYS = ["scope", "parent", "child"]

# Trimming continues while an iteration retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.9


def nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints of all edges."""
    return edges.selectExpr("scope", "explode(array(parent, child)) AS node").distinct()


def parents(edges: DataFrame) -> DataFrame:
    """Return the nodes with at least one outgoing edge."""
    return edges.selectExpr("scope", "parent AS node").distinct()


def roots(edges: DataFrame) -> DataFrame:
    """Return the nodes with outgoing edges but no incoming edges."""
    return _node_roles(edges).where("NOT is_child").select(NODE_KEYS)


def join_on_endpoint(
    edges: DataFrame, endpoint: str, rows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows keyed by node to the ``parent`` or ``child`` endpoint of the edges."""
    return skew_safe_join(
        edges, rows.withColumnRenamed("node", endpoint), ["scope", endpoint], how
    )


def move_to_children(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each row from its ``node`` to that node's children, adding the edge attributes."""
    return (
        join_on_endpoint(edges, "parent", rows)
        .drop("parent")
        .withColumnRenamed("child", "node")
    )


def move_to_parents(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate each row from its ``node`` to that node's parents, adding the edge attributes."""
    return (
        join_on_endpoint(edges, "child", rows)
        .drop("child")
        .withColumnRenamed("parent", "node")
    )


def non_leaf_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose child is not a leaf. Most edges end in a leaf, and traversals can process those last."""
    return materialize(join_on_endpoint(edges, "child", parents(edges), "left_semi"))


def recursive_union(
    seed: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union ``seed``, ``step(seed)``, ``step(step(seed))`` and so on, until a step returns no rows."""
    frontiers = [materialize_with_stats(seed)]
    while frontiers[-1].count:
        frontiers.append(materialize_with_stats(step(frontiers[-1].for_join())))
    return union_all(frontier.rows for frontier in frontiers)


def path_totals(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Aggregate all paths from each start node through an acyclic graph whose edges have a ``weight``.

    Returns ``scope``, ``start`` and ``node`` with ``total``, the sum over paths of the product of their
    weights, and the ``min_depth`` and ``max_depth`` of those paths.
    """
    path_aggs = [
        F.sum(col("total") * col("weight")).alias("total"),
        (F.min("min_depth") + 1).alias("min_depth"),
        (F.max("max_depth") + 1).alias("max_depth"),
    ]

    def extend_paths(paths: DataFrame, next_edges: DataFrame) -> DataFrame:
        return (
            move_to_children(paths, next_edges)
            .groupBy(*NODE_KEYS, "start")
            .agg(*path_aggs)
        )

    internal_edges = non_leaf_edges(edges)
    seed = start_nodes.selectExpr(
        *NODE_KEYS, "node AS start", "1D AS total", "0 AS min_depth", "0 AS max_depth"
    )
    return extend_paths(
        recursive_union(seed, lambda paths: extend_paths(paths, internal_edges)), edges
    )


def parent_levels(edges: DataFrame) -> DataFrame:
    """Compute each parent's ``level`` in an acyclic graph: the length of the longest path ending at it."""
    internal_edges = non_leaf_edges(edges.select(EDGE_KEYS))
    visited = recursive_union(
        parents(edges).withColumn("level", lit(0)),
        lambda frontier: move_to_children(frontier, internal_edges)
        .selectExpr(*NODE_KEYS, "level + 1 AS level")
        .distinct(),
    )
    return visited.groupBy(NODE_KEYS).agg(F.max("level").alias("level"))


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest ``target`` and its distance in ``hops`` for each node that can reach one.

    Ties go to the smallest target, and targets are 0 hops from themselves. The graph may have cycles. Once the
    visited set is too large to broadcast, each hop semi-joins it to the candidates to avoid shuffling all of it.
    """
    nearest_aggs = [(F.min("hops") + 1).alias("hops"), F.min("target").alias("target")]
    frontier = materialize_with_stats(
        targets.selectExpr(*NODE_KEYS, "0 AS hops", "node AS target")
    )
    visited = frontier.rows
    visited_size = frontier.size
    while frontier.count:
        candidates = (
            move_to_parents(frontier.for_join(), edges)
            .groupBy(NODE_KEYS)
            .agg(*nearest_aggs)
        )
        if visited_size <= broadcast_limit(edges.sparkSession):
            excluded = broadcast(visited)
        else:
            materialized = materialize_with_stats(candidates)
            candidates = materialized.rows
            excluded = materialized.for_join(
                semi_join(visited, materialized, NODE_KEYS)
            )
        frontier = materialize_with_stats(
            candidates.join(excluded, NODE_KEYS, "left_anti")
        )
        visited = visited.unionByName(frontier.rows)
        visited_size = visited_size + frontier.size
    return visited


def find_cycles(edges: DataFrame) -> DataFrame:
    """Find the strongly connected components of two or more nodes.

    Returns ``scope``, ``node``, ``loop`` (the component's smallest node) and ``size``.
    """
    components = _label_strong_components(materialize_with_stats(edges))
    sizes = (
        components.groupBy("scope", "loop")
        .agg(count("*").alias("size"))
        .where("size > 1")
    )
    return skew_safe_join(components, sizes, ["scope", "loop"], "inner")


def remove_cycle_edges(edges: DataFrame) -> DataFrame:
    """Drop every edge that is part of a cycle, leaving an acyclic graph."""
    materialized = materialize_with_stats(edges)
    components = materialized.for_join(_label_strong_components(materialized))
    labelled_edges = join_on_endpoint(materialized.rows, "parent", components, "left")
    child_components = components.withColumnRenamed("node", "child")
    return materialize(
        skew_safe_join(
            labelled_edges, child_components, ["scope", "child", "loop"], "left_anti"
        ).drop("loop")
    )


def _label_strong_components(edges: MaterializedFrame) -> DataFrame:
    """Label every node on a cycle, and some singletons, with the smallest node of its strongly connected component.

    Nodes in a component share the same smallest ancestor and smallest descendant. When the two are equal, they
    identify the component; edges between nodes that differ in either cannot be on a cycle. Resolved components
    and those edges are removed, and the search repeats on the remainder. The transitive closure is never built,
    so a cycle spanning much of the graph takes no more space than its edges.
    """
    components = [
        edges.rows.selectExpr("scope", "parent AS node", "parent AS loop").limit(0)
    ]
    while (edges := _trim_roots_and_leaves(edges)).count:
        labels = _propagate_min_labels(edges)
        components.append(
            labels.rows.where("ancestor = descendant").selectExpr(
                *NODE_KEYS, "ancestor AS loop"
            )
        )
        unresolved = (
            labels.for_join()
            .where("ancestor != descendant")
            .select(*NODE_KEYS, "ancestor", "descendant")
        )
        same_label_edges = skew_safe_join(
            join_on_endpoint(edges.rows, "parent", unresolved),
            unresolved.withColumnRenamed("node", "child"),
            ["scope", "child", "ancestor", "descendant"],
            "left_semi",
        )
        edges = measure_pass(same_label_edges.select(EDGE_KEYS))
    return union_all(components)


def _node_roles(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "scope", "stack(2, parent, true, child, false) AS (node, leaves)"
    )
    return endpoints.groupBy(NODE_KEYS).agg(
        expr("bool_or(leaves) AS is_parent"), expr("bool_or(NOT leaves) AS is_child")
    )


def _trim_roots_and_leaves(edges: MaterializedFrame) -> MaterializedFrame:
    """Remove edges that start at a root or end in a leaf, repeating while the graph shrinks quickly."""
    while previous_count := edges.count:
        internal_nodes = edges.for_join(
            _node_roles(edges.rows).where("is_parent AND is_child").select(NODE_KEYS)
        )
        non_root_edges = join_on_endpoint(
            edges.rows.select(EDGE_KEYS), "parent", internal_nodes, "left_semi"
        )
        edges = materialize_with_stats(
            join_on_endpoint(non_root_edges, "child", internal_nodes, "left_semi")
        )
        if edges.count > previous_count * _TRIM_RATIO_THRESHOLD:
            break
    return edges


def _propagate_min_labels(edges: MaterializedFrame) -> MaterializedFrame:
    """Label each node with its smallest ``ancestor`` and smallest ``descendant``, counting itself as both.

    Only labels changed in the previous iteration propagate along edges. Each node also adopts its ancestor's ancestor
    and its descendant's descendant (pointer jumping), so the propagation distance doubles with each iteration.
    """
    min_aggs = [
        F.min(name).alias(name) for name in ("ancestor", "descendant", "before")
    ]
    has_changed = expr("before IS DISTINCT FROM struct(ancestor, descendant)")
    neighbours = edges.rows.selectExpr(
        "scope",
        "stack(2, parent, child, true, child, parent, false) AS (node, neighbour, is_below)",
    )
    changed = current = nodes(edges.rows).selectExpr(
        *NODE_KEYS, "node AS ancestor", "node AS descendant"
    )
    labels = edges

    def build_messages(adjacency: DataFrame, senders: DataFrame) -> DataFrame:
        return skew_safe_join(
            adjacency, labels.for_join(senders), NODE_KEYS, "inner"
        ).selectExpr(
            "scope",
            "neighbour",
            "if(is_below, ancestor, NULL)",
            "if(is_below, NULL, descendant)",
            "NULL",
        )

    while True:
        pointers = current.selectExpr(
            "scope",
            "stack(2, ancestor, node, true, descendant, node, false) AS (relative, neighbour, is_below)",
        )
        jump_messages = build_messages(
            pointers.where("relative != neighbour").withColumnRenamed(
                "relative", "node"
            ),
            current,
        )
        own_labels = current.selectExpr(
            *NODE_KEYS,
            "ancestor",
            "descendant",
            "struct(ancestor, descendant) AS before",
        )
        candidates = own_labels.union(build_messages(neighbours, changed)).union(
            jump_messages
        )
        labels = measure_pass(candidates.groupBy(NODE_KEYS).agg(*min_aggs), has_changed)
        if not labels.count:
            return labels
        current = labels.rows
        changed = labels.rows.where(has_changed)
