"""Reachability, build stages and cycle detection for directed graphs, implemented as iterative joins.

A graph is a DataFrame of distinct ``(source, target)`` edges without self-loops, ideally materialized since
it is scanned more than once. Every algorithm runs to convergence, so there is no depth limit, and
checkpoints its intermediate state to shared storage.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tarnworks.operators.frames import union_all
from tarnworks.operators.joins import HotKeys, find_hot_keys, lookup_join, salted_join
from tarnworks.operators.sizing import fits_broadcast
from tarnworks.storage import ScratchSpace, materialize

# Hops chained into one Spark query before the state is materialized and tested for convergence.
HOPS_PER_PASS = 5


def _build_message_edges(edges: DataFrame) -> DataFrame:
    """Build one-step message edges in both directions, plus zero-step self-loops so each node keeps its own value."""

    def edge_structs(forward: bool, start: str, end: str) -> list[Column]:
        return [
            expr(
                f"struct({forward} AS forward, {src} AS node, {dst} AS next, {int(src != dst)} AS step)"
            )
            for src, dst in [(start, end), (start, start), (end, end)]
        ]

    forward_edges = edge_structs(True, "source", "target")
    reverse_edges = edge_structs(False, "target", "source")
    return materialize(
        edges.select(inline(array(*forward_edges, *reverse_edges))).distinct(), "moves"
    )


def _propagate(
    message_edges: DataFrame,
    state: DataFrame,
    agg_expr: Column,
    is_active: Callable[[int], Column],
) -> tuple[DataFrame, int]:
    """Propagate each node's ``value`` along the message edges until convergence; return the state and hop count.

    ``agg_expr`` aggregates a node's incoming messages, and ``is_active(hops)`` selects nodes that need more
    hops. Nodes with a high out-degree are salted; those with a high in-degree are aggregated map-side.
    """
    keys = ["forward", "node"]
    if fits_broadcast(message_edges):
        send = partial(broadcast(message_edges).join, on=keys)
    else:
        send = partial(
            salted_join,
            message_edges,
            keys=keys,
            how="inner",
            hot=find_hot_keys(message_edges, keys),
        )
    dst_node = col("next").alias("node")
    agg_value = agg_expr.alias("value")
    hops = 0
    scratch = ScratchSpace(message_edges.sparkSession)
    while True:
        for _ in range(HOPS_PER_PASS):
            state = send(state).groupBy("forward", dst_node).agg(agg_value)
        hops += HOPS_PER_PASS
        state = scratch.replace(state, "graph-state")
        if state.filter(is_active(hops)).isEmpty():
            return state, hops


def _with_node_value(edges: DataFrame, values: DataFrame, endpoint: str) -> DataFrame:
    """Inner join edges to ``(node, value)`` on ``endpoint``, adding the value as ``<endpoint>_value``."""
    lookup = values.select(
        col("node").alias(endpoint), col("value").alias(f"{endpoint}_value")
    )
    return lookup_join(edges, lookup, [endpoint], "inner")


def with_end_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Inner join edges to ``(node, value)`` on both endpoints, adding ``source_value`` and ``target_value``."""
    return _with_node_value(_with_node_value(edges, values, "source"), values, "target")


def _breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(node, distance, via)`` for the start nodes and every node reachable from them.

    Each hop expands only the frontier (nodes first reached by the previous hop), and each pass materializes only
    newly visited nodes. Nodes with a high out-degree are salted.
    """
    keys = ["node", "on_frontier"]
    out_edges = edges.selectExpr("source AS node", "true AS on_frontier", "target")
    hot = HotKeys()
    if fits_broadcast(out_edges):
        out_edges = broadcast(out_edges)
    else:
        hot = find_hot_keys(out_edges, keys)
    current_path = "struct(origin AS node, way)"
    extended_path = "struct(target AS node, struct(way.distance + 1 AS distance, origin AS via) AS way)"
    candidates_sql = f"inline(if(target IS NULL, array({current_path}), array({current_path}, {extended_path})))"

    visited = frontier = start_nodes.selectExpr(
        "node", "struct(0 AS distance, node AS via) AS way"
    )
    distance = 0
    while not frontier.isEmpty():
        paths = frontier
        for _ in range(HOPS_PER_PASS):
            flagged = paths.selectExpr(
                "node",
                f"way.distance = {distance} AS on_frontier",
                "node AS origin",
                "way",
            )
            candidates = salted_join(out_edges, flagged, keys, "right", hot).selectExpr(
                candidates_sql
            )
            paths = candidates.groupBy("node").agg(F.min("way").alias("way"))
            distance = distance + 1
        paths = materialize(paths.join(visited, "node", "left_anti"), "reached-nodes")
        visited = visited.unionByName(paths)
        frontier = paths.filter(f"way.distance = {distance}")
    return visited.select("node", "way.*")


def distances_from(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(node, distance)``, the minimum hop count, for the distinct start nodes and all reachable nodes."""
    return _breadth_first_search(edges, start_nodes).drop("via")


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Return ``(node, distance, via)`` for every other node reachable from ``start``.

    ``via`` is the node's predecessor on a shortest path; ties go to the smallest predecessor.
    """
    start_nodes = edges.sparkSession.range(1, numPartitions=1).select(
        lit(start).alias("node")
    )
    return _breadth_first_search(edges, start_nodes).filter("distance > 0")


def all_pairs_distances(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, distance)`` for each node and every other node reachable from it.

    Each pass doubles the distance covered: a shortest path longer than ``span`` starts with a shortest path
    of exactly ``span`` edges, so only those are extended, and only newly discovered pairs are materialized.
    """
    distances = new_pairs = edges.select("source", "target", lit(1).alias("distance"))
    span = 1
    while not (frontier := new_pairs.filter(col("distance") == span)).isEmpty():
        prefixes = frontier.select(
            col("source").alias("origin"), col("target").alias("source")
        )
        # Avoid a lookup join: the prefixes ending at a single node may not fit in one task's memory.
        hot = (
            HotKeys()
            if fits_broadcast(prefixes)
            else find_hot_keys(distances, ["source"])
        )
        extended = (
            salted_join(distances, prefixes, ["source"], "inner", hot)
            .filter(col("origin") != col("target"))
            .select(
                col("origin").alias("source"),
                "target",
                (col("distance") + span).alias("distance"),
            )
        )
        shortest = (
            distances.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        new_pairs = materialize(shortest.filter(col("distance") > span), "distances")
        distances = distances.unionByName(new_pairs)
        span *= 2
    return distances


def nodes_on_cycles(edges: DataFrame) -> DataFrame:
    """Return ``(node)`` for each node on a cycle, using space linear in the size of the graph.

    Each node is coloured by the lowest-ranked node that reaches it and the lowest-ranked one it reaches.
    An edge between different colours is not on a cycle. If both parts of a colour are the same node, that colour
    is a strongly connected component and all its edges are on cycles. The remaining edges are recoloured.
    """
    value = col("value")
    initial_label = struct(
        xxhash64("node").alias("rank"), col("node").alias("owner"), lit(0).alias("hops")
    )
    min_label = F.min(value.withField("hops", value["hops"] + col("step")))
    colour = struct(
        F.max(when(col("forward"), value["owner"])).alias("above"),
        F.max(when(~col("forward"), value["owner"])).alias("below"),
    )
    cycle_edges = [edges.limit(0)]
    while not edges.isEmpty():
        message_edges = _build_message_edges(edges)
        initial_state = message_edges.filter(col("step") == 0).select(
            "forward", "node", initial_label.alias("value")
        )
        labels, _ = _propagate(
            message_edges, initial_state, min_label, lambda hops: value["hops"] == hops
        )
        same_colour_edges = (
            with_end_values(edges, labels.groupBy("node").agg(colour.alias("value")))
            .filter(col("source_value") == col("target_value"))
            .select(
                "source",
                "target",
                expr("source_value.above = source_value.below").alias("on_cycle"),
            )
        )
        classified_edges = materialize(same_colour_edges, "coloured-edges")
        cycle_edges.append(classified_edges.filter("on_cycle").drop("on_cycle"))
        edges = classified_edges.filter("NOT on_cycle").drop("on_cycle")
    return union_all(cycle_edges).select(col("source").alias("node")).distinct()


def dependency_stages(edges: DataFrame) -> DataFrame:
    """Return ``(node, stage, on_cycle)`` for each node with an edge.

    ``stage`` is the number of edges on the longest path into the node; it is null for nodes on or downstream
    of a cycle, where path length is unbounded.
    """
    value = col("value")
    message_edges = _build_message_edges(edges)
    state = message_edges.filter(col("step") == 0).select(
        "forward", "node", lit(0).alias("value")
    )
    # Finite path lengths are contiguous. Once no node has length hops - 1, those still growing are unbounded.
    depths, max_hops = _propagate(
        message_edges, state, F.max(value + col("step")), lambda hops: value == hops - 1
    )

    # Only a node with unbounded paths in both directions can be on a cycle, which leaves few edges to search.
    candidates = (
        depths.groupBy("node")
        .agg(F.min(value).alias("value"))
        .filter(value == max_hops)
    )
    candidate_edges = materialize(
        with_end_values(edges, candidates).select("source", "target"), "suspect-edges"
    )
    cycle_nodes = nodes_on_cycles(candidate_edges).withColumn("on_cycle", lit(True))
    stages = depths.filter("forward").select(
        "node", when(value < max_hops, value).alias("stage")
    )
    return stages.join(cycle_nodes, "node", "left").fillna({"on_cycle": False})
