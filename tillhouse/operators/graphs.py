"""Graph traversal operators that handle arbitrary depth and cycles.

Every operator works within `scope`, the grouping columns that edges never cross. There is no iteration
limit. Each iteration is materialized to the shared directory, which truncates lineage and survives executor
loss. Intermediate results are deleted once the operator's final result is written.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_as_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.shapes import empty_frame, union_by_name
from tillhouse.storage.scratch import MaterializationScope, materialize

PASSES_PER_MERGE = 8


def _node_join_keys(scope: Sequence[str], column: str) -> dict[str, str]:
    """Return the join keys for looking up the node referenced by `column`."""
    return {"node": column, **{name: name for name in scope}}


def find_roots(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow (node, parent) edges, one per node, to their root. Returns node, root and depth.

    Root and depth are null for a node that is in or leads into a cycle.
    """
    return _aggregate_to_roots(
        edges.withColumn("depth", F.lit(1).cast("long")),
        scope,
        {"depth": _sum_with_next("depth")},
    )


def _sum_with_next(name: str) -> Column:
    return F.col(name) + null_as_zero(f"next_{name}")


def _aggregate_to_roots(
    edges: DataFrame, scope: Sequence[str], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Find each node's root by pointer jumping, aggregating edge measures along the path.

    An aggregation combines a path segment's measure with `next_<measure>` of the next segment, which is null
    at the root. Each iteration doubles the distance covered, so a chain of n edges takes about log2(n)
    iterations. Depths are contiguous, so once an iteration resolves no new node, only nodes that are in or
    lead into a cycle remain.
    """
    with MaterializationScope(edges.sparkSession) as scratch:
        initial = edges.select(
            *scope,
            "node",
            F.col("parent").alias("root"),
            *aggregations,
            F.lit(False).alias("found"),
        )
        pending, pending_count = scratch.write_and_count(initial)
        resolved = []
        while pending_count:
            renames = {
                name: f"next_{name}" for name in ("root", *aggregations, "found")
            }
            jumped = lookup(
                pending,
                union_by_name(pending, *resolved).withColumnsRenamed(renames),
                _node_join_keys(scope, "root"),
            )
            jumped = jumped.select(
                *scope,
                "node",
                F.coalesce("next_root", "root").alias("root"),
                *(
                    aggregation.alias(name)
                    for name, aggregation in aggregations.items()
                ),
                F.coalesce("next_found", F.lit(True)).alias("found"),
            )
            jumped, new_pending_count = scratch.write_and_count(jumped, ~F.col("found"))
            resolved.append(jumped.filter("found"))
            pending = jumped.filter(~F.col("found"))
            if new_pending_count == pending_count:
                break
            pending_count = new_pending_count
        unresolved = pending.withColumns(
            {
                name: F.when(F.col("found"), F.col(name))
                for name in ("root", *aggregations)
            }
        )
        return materialize(union_by_name(unresolved, *resolved).drop("found"))


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each node with the smallest node in its component, given undirected (node, other) edges.

    Returns node and component, omitting the smallest node of each component. Each iteration hooks every
    node to the minimum of its smaller neighbours and contracts the resulting trees to their roots, which
    at least halves a component every two iterations. Neighbours are only aggregated, never collected.
    """
    levels = []
    with MaterializationScope(edges.sparkSession) as scratch:
        while True:
            ordered = edges.select(
                *scope,
                F.greatest("node", "other").alias("node"),
                F.least("node", "other").alias("other"),
            )
            edges, edge_count = scratch.write_and_count(
                ordered.filter(F.col("node") != F.col("other")).distinct()
            )
            if not edge_count:
                break
            parents = edges.groupBy("node", *scope).agg(F.min("other").alias("parent"))
            roots = _aggregate_to_roots(parents, scope, {})
            levels.append(roots)
            edges = _relabel(
                _relabel(edges, "node", roots, scope), "other", roots, scope
            )
    labels = (
        levels[0]
        if levels
        else empty_frame(
            edges.sparkSession, edges.withColumnRenamed("other", "root").schema
        )
    )
    for roots in levels[1:]:
        labels = union_by_name(_relabel(labels, "root", roots, scope), roots)
    return labels.withColumnRenamed("root", "component")


def _relabel(
    df: DataFrame, column: str, roots: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace each node in `column` with its root, if it has one."""
    labelled = lookup(
        df, roots.withColumnRenamed("root", "_root"), _node_join_keys(scope, column)
    )
    return labelled.withColumn(column, F.coalesce("_root", column)).drop("_root")


def summarize_reachability(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Summarize the nodes reachable from each root (in-degree 0) along directed (parent, node) edges.

    Returns root, reached (distinct nodes), depth (the longest shortest path) and ends (nodes without an
    outgoing edge). A node with a single predecessor can only be reached through it, so such nodes are
    first contracted into the tree of the nearest upstream root or junction (in-degree > 1). Chains of trees
    with one outgoing edge are then compressed by pointer jumping. Only branches and cycles are searched.
    """
    with MaterializationScope(edges.sparkSession) as scratch:
        edges = scratch.write(edges.select(*scope, "parent", "node").distinct())
        members = _tree_members(edges, scope, scratch)
        hops = scratch.write(_hops_between_trees(edges, members, scope))
        outgoing = hops.groupBy(F.col("head").alias("node"), *scope).agg(
            F.count("*").alias("exits"),
            F.max("node").alias("parent"),
            F.max("length").alias("length"),
        )
        trees = members.groupBy(F.col("head").alias("node"), *scope).agg(
            F.count("*").alias("size"),
            F.max("offset").alias("height"),
            F.count_if("is_end").alias("ends"),
            F.bool_or(F.col("entries") == 0).alias("is_root"),
        )
        trees = scratch.write(lookup(trees, outgoing, ["node", *scope]))
        roots = scratch.write(_compress_root_chains(trees, hops, scope, scratch))
        start_nodes = (
            roots.filter(F.isnotnull("start")).select(*scope, "start").distinct()
        )
        junctions = trees.filter(~F.col("is_root"))
        downstream_stats = (
            lookup(
                _shortest_path_lengths(start_nodes, hops, scope, scratch),
                junctions,
                ["node", *scope],
                how="inner",
            )
            .groupBy("start", *scope)
            .agg(
                F.sum("size").alias("next_size"),
                F.max(F.col("distance") + F.col("height")).alias("next_height"),
                F.sum("ends").alias("next_ends"),
            )
        )
        totals = lookup(
            roots, downstream_stats, ["start", *scope], spread=["node"]
        ).withColumns(_tree_aggregations())
        return materialize(
            totals.select(*scope, "node", F.col("size") - 1, "height", "ends").toDF(
                *scope, "root", "reached", "depth", "ends"
            )
        )


def _tree_aggregations() -> dict[str, Column]:
    """Return expressions that combine a tree chain's statistics with those `length` edges past its first head."""
    height = F.greatest("height", F.col("length") + F.col("next_height"))
    return {
        "size": _sum_with_next("size"),
        "ends": _sum_with_next("ends"),
        "height": height,
    }


def _compress_root_chains(
    trees: DataFrame,
    hops: DataFrame,
    scope: Sequence[str],
    scratch: MaterializationScope,
) -> DataFrame:
    """Merge each root with its non-branching chain of trees, and add the `start` node for the remaining search."""
    has_single_exit = F.col("exits") == 1
    aggregations = _tree_aggregations() | {"length": _sum_with_next("length")}
    chained = trees.filter(has_single_exit & ~F.col("is_root"))
    # A tree on a cycle would be reached again by the search, so it can't be compressed.
    chain_ends = _aggregate_to_roots(chained, scope, {}).withColumnRenamed(
        "root", "start"
    )
    branch_nodes = trees.filter(F.col("exits") > 1).select(
        *scope, F.col("node").alias("start")
    )
    reachable = _shortest_path_lengths(
        branch_nodes.join(chain_ends, ["start", *scope], "left_semi"),
        hops,
        scope,
        scratch,
    )
    non_terminating = chained.join(
        chain_ends.filter(F.isnull("start")), ["node", *scope], "left_semi"
    )
    cycle_nodes = union_by_name(
        chain_ends.join(reachable, ["start", "node", *scope], "left_semi"),
        _find_cycle_links(non_terminating, scope, scratch),
    )
    compressed = _aggregate_to_roots(
        chained.join(cycle_nodes, ["node", *scope], "left_anti"), scope, aggregations
    )

    downstream = compressed.withColumnsRenamed(
        {name: f"next_{name}" for name in ("root", *aggregations)}
    )
    roots = trees.filter("is_root").withColumns(
        {
            "start": F.when(has_single_exit, F.col("parent")).when(
                F.col("exits") > 1, F.col("node")
            ),
            "length": F.when(has_single_exit, F.col("length")).otherwise(0),
        }
    )
    joined = lookup(roots, downstream, _node_join_keys(scope, "start"), spread=["node"])
    return joined.withColumns(
        aggregations | {"start": F.coalesce("next_root", "start")}
    ).select(*scope, "node", "start", *aggregations)


def _find_cycle_links(
    edges: DataFrame, scope: Sequence[str], scratch: MaterializationScope
) -> DataFrame:
    """Find the cycle nodes of non-terminating (node, parent) chains: those that remain targets as the jumps double."""
    jumps, remaining_count = scratch.write_and_count(
        edges.select(*scope, "node", "parent")
    )
    previous_count = 0
    while remaining_count != previous_count:
        targets = jumps.join(
            jumps.select(*scope, F.col("parent").alias("node")),
            ["node", *scope],
            "left_semi",
        )
        doubled = lookup(
            targets,
            jumps.withColumnRenamed("parent", "further"),
            _node_join_keys(scope, "parent"),
        )
        previous_count = remaining_count
        jumps, remaining_count = scratch.write_and_count(
            doubled.select(*scope, "node", F.col("further").alias("parent"))
        )
    return jumps


def _tree_members(
    edges: DataFrame, scope: Sequence[str], scratch: MaterializationScope
) -> DataFrame:
    """Return each node with its tree's head and its offset from it. Cycles with no incoming edge are excluded."""
    endpoints = union_by_name(
        edges, edges.select(*scope, F.col("parent").alias("node"))
    )
    nodes = scratch.write(
        endpoints.groupBy("node", *scope).agg(
            F.count("parent").alias("entries"),
            F.max("parent").alias("parent"),
            F.bool_and(F.isnotnull("parent")).alias("is_end"),
        )
    )
    has_single_parent = F.col("entries") == 1
    members = lookup(
        nodes, find_roots(nodes.filter(has_single_parent), scope), ["node", *scope]
    ).select(
        *scope,
        "node",
        "entries",
        "is_end",
        F.when(has_single_parent, F.col("root")).otherwise(F.col("node")).alias("head"),
        null_as_zero("depth").alias("offset"),
    )
    return scratch.write(members.filter(F.isnotnull("head")))


def _hops_between_trees(
    edges: DataFrame, members: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the shortest path length from each tree's head to each junction that the tree has an edge to."""
    junctions = members.filter(F.col("entries") > 1).select(*scope, "node")
    junction_edges = lookup(edges, junctions, ["node", *scope], how="inner")
    node_offsets = members.select(*scope, "node", "head", "offset")
    return (
        lookup(
            junction_edges, node_offsets, _node_join_keys(scope, "parent"), how="inner"
        )
        .filter(F.col("head") != F.col("node"))
        .groupBy("head", "node", *scope)
        .agg((F.min("offset") + 1).alias("length"))
    )


def _shortest_path_lengths(
    start_nodes: DataFrame,
    hops: DataFrame,
    scope: Sequence[str],
    scratch: MaterializationScope,
) -> DataFrame:
    """Compute the distance from each start node to every reachable node. Each iteration extends only improved paths."""
    path_keys = ["start", "node", *scope]
    outgoing = hops.withColumnRenamed("node", "next").withColumnRenamed("head", "node")
    frontier, frontier_size = scratch.write_and_count(
        start_nodes.withColumns(
            {"node": F.col("start"), "distance": F.lit(0).cast("long")}
        )
    )
    known_paths = [frontier]
    while frontier_size:
        candidates = frontier.join(outgoing, ["node", *scope]).select(
            *scope,
            "start",
            F.col("next").alias("node"),
            (F.col("distance") + F.col("length")).alias("offer"),
        )
        min_distances = (
            union_by_name(candidates, *known_paths)
            .groupBy(*path_keys)
            .agg(F.min("offer").alias("offer"), F.min("distance").alias("old"))
        )
        improved = min_distances.filter(
            F.isnull("old") | (F.col("offer") < F.col("old"))
        )
        frontier, frontier_size = scratch.write_and_count(
            improved.select(*path_keys, F.col("offer").alias("distance"))
        )
        known_paths.append(frontier)
        if len(known_paths) > PASSES_PER_MERGE:
            known_paths = [scratch.write(union_by_name(*known_paths))]
    return (
        union_by_name(*known_paths)
        .groupBy(*path_keys)
        .agg(F.min("distance").alias("distance"))
    )
