"""Graph algorithms implemented as iterative joins over a ``src`` to ``dst`` edge list.

Nodes may be of any orderable type and must not be null. Every loop runs to convergence with no
depth limit. Each iteration is saved to shared storage, so losing an executor costs one iteration.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.joins import skew_join, with_group_aggregates
from fleetloom.sources.scratch import checkpoint, materialise, tidy

# Pointer jumping is not worth the overhead for searches with fewer iterations than this.
_SHALLOW_DEPTH = 6
# Exceeds any real path length; only reached by repeatedly doubling a walk around a cycle.
_MAX_HOPS = 1 << 60


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _filter_edges_with_successors(edges: DataFrame) -> DataFrame:
    """Return the edges whose destination has an outgoing edge."""
    return skew_join(
        edges, _reverse_edges(edges).select("dst").distinct(), ["dst"], "left_semi"
    )


def _to_one_hop_paths(edges: DataFrame, distinct: bool = True) -> DataFrame:
    edges = edges.select("src", "dst")
    return (edges.distinct() if distinct else edges).withColumn(
        "hops", F.lit(1).cast("long")
    )


def _join_paths(left: DataFrame, right: DataFrame) -> DataFrame:
    """Concatenate each ``left`` path with every ``right`` path that starts at its destination."""
    joined = skew_join(
        left.toDF("src", "via", "head"), right.toDF("via", "dst", "tail"), ["via"]
    )
    hops = F.col("head") + F.col("tail")
    return joined.select("src", "dst", hops.alias("hops")).filter(
        F.col("hops") < _MAX_HOPS
    )


def _aggregate_min_hops(paths: DataFrame) -> DataFrame:
    return paths.groupBy("src", "dst").agg(F.min("hops").alias("hops"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for each ``src`` and ``dst`` connected by a non-empty path.

    Once all distances up to n are known, a shortest path of up to 2n hops is a path of exactly n
    hops plus a known path. Each iteration therefore doubles n and extends only the frontier.
    """
    paths = checkpoint(_to_one_hop_paths(edges))
    depth = 1
    while not (frontier := paths.filter(F.col("hops") == depth)).isEmpty():
        paths = checkpoint(
            _aggregate_min_hops(paths.union(_join_paths(frontier, paths)))
        )
        depth = 2 * depth
    return paths


@tidy
def paths_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the rows of ``shortest_paths`` that end at a node in ``targets`` (column ``dst``).

    Searches backwards from the targets to avoid computing unrelated paths. Each iteration saves
    only new or shorter paths. Deep graphs use pointer jumping to traverse long chains. Callers
    should materialise ``edges``, since every iteration reads it.
    """
    frontier = known_paths = materialise(
        _to_one_hop_paths(skew_join(edges, targets, ["dst"], "left_semi"))
    )
    one_hop_paths = _to_one_hop_paths(edges, distinct=False)
    jumps = None
    iteration = 0
    while not frontier.isEmpty():
        candidates = _join_paths(one_hop_paths, frontier)
        iteration = iteration + 1
        if iteration >= _SHALLOW_DEPTH:
            jumps = materialise(
                _get_single_successor_edges(edges)
                if jumps is None
                else _join_paths(jumps, jumps)
            )
            candidates = candidates.union(_join_paths(jumps, known_paths))
        known_hops = known_paths.withColumnRenamed("hops", "known")
        is_redundant = F.col("known") <= F.col("hops")
        improved_paths = skew_join(
            _aggregate_min_hops(candidates),
            known_hops,
            ["src", "dst"],
            "left_anti",
            is_redundant,
        )
        frontier = materialise(improved_paths)
        known_paths = known_paths.union(frontier)
    return _aggregate_min_hops(known_paths)


def _get_single_successor_edges(edges: DataFrame) -> DataFrame:
    """Return one-hop paths from nodes with exactly one outgoing edge, ignoring edges to sinks."""
    successor = F.when(F.count("*") == 1, F.min("dst")).alias("dst")
    return _to_one_hop_paths(
        _filter_edges_with_successors(edges).groupBy("src").agg(successor).dropna(),
        distinct=False,
    )


@tidy
def heights(edges: DataFrame) -> DataFrame:
    """Return the ``height`` (longest path length) of each ``node`` with outgoing edges.

    The height is null if the node can reach a cycle. Each iteration closes edges into nodes whose
    height is final and bypasses nodes with a single open edge, so chains shrink geometrically.
    A closed edge has a null ``dst`` and holds the length of a complete path.
    """
    paths = _to_one_hop_paths(edges, distinct=False)
    prev_open_count = None
    while (open_count := paths.filter(F.isnotnull("dst")).count()) not in (
        0,
        prev_open_count,
    ):
        longest_paths = (
            _extend_open_paths(paths)
            .groupBy("src", "dst")
            .agg(F.max("hops").alias("hops"))
        )
        paths = materialise(longest_paths)
        prev_open_count = open_count
    height = F.when(F.count("dst") == 0, F.max("hops"))
    return paths.groupBy(F.col("src").alias("node")).agg(height.alias("height"))


def _extend_open_paths(paths: DataFrame) -> DataFrame:
    """Run one ``heights`` iteration, extending open edges past nodes with at most one open edge."""
    dst = F.col("dst")
    hops = F.col("hops")
    is_open = F.isnotnull("dst")
    node_stats = paths.groupBy(F.col("src").alias("via")).agg(
        F.count(dst).alias("open"),
        F.max(F.when(~is_open, hops)).alias("closed"),
        F.max(F.when(is_open, F.struct(dst, hops))).alias("next"),
    )
    joined = skew_join(
        paths.filter(is_open).withColumn("via", dst), node_stats, ["via"], "left"
    )
    is_branch = F.col("open") > 1
    total_hops = F.least(hops, F.lit(_MAX_HOPS) - F.col("next.hops")) + F.col(
        "next.hops"
    )
    open_edge = F.when(is_branch, dst).otherwise(F.col("next.dst")), F.when(
        is_branch, hops
    ).otherwise(total_hops)
    closed_edge = F.lit(None).cast(paths.schema["dst"].dataType), hops + F.zeroifnull(
        "closed"
    )
    return paths.filter(~is_open).union(
        joined.select("src", F.stack(F.lit(2), *open_edge, *closed_edge))
    )


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with the smallest node in its undirected ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star around its smallest node. The
    edge count never grows, and a long chain takes a logarithmic number of iterations.
    """
    src = F.col("src")
    dst = F.col("dst")
    min_node = F.col("low")
    current_edges = edges.filter(src != dst)
    while True:
        symmetric_edges = current_edges.select(
            F.inline(
                F.array(
                    F.struct(src, dst), F.struct(dst.alias("src"), src.alias("dst"))
                )
            )
        ).distinct()
        neighbours = with_group_aggregates(
            symmetric_edges, ["src"], F.min(F.least(src, dst)).alias("low")
        )
        neighbours = materialise(neighbours)
        if neighbours.filter((min_node != src) & (min_node != dst)).isEmpty():
            return neighbours.select(
                src.alias("node"), min_node.alias("component")
            ).distinct()
        large_star = neighbours.filter(dst > src).select(
            dst.alias("src"), min_node.alias("dst")
        )
        smaller_neighbours = with_group_aggregates(
            large_star, ["src"], F.min(dst).alias("low")
        )
        current_edges = smaller_neighbours.select(
            F.when(dst == min_node, src).otherwise(dst).alias("src"),
            min_node.alias("dst"),
        )


@tidy
def cycles(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` ID of each ``node`` on a cycle.

    Node pairs are never enumerated, so the work stays linear even if one component holds most of
    the graph. Each node is labelled with its minimum downstream and upstream node IDs. If the two
    match, the node belongs to that ID's component. Edges between nodes with different labels
    cannot be on a cycle and are dropped; the search then repeats on the unresolved edges.
    """
    trimmed_edges = _trim_dead_ends(checkpoint(edges))
    node_ids = _assign_random_node_ids(trimmed_edges)
    remaining = materialise(
        _with_endpoint_values(trimmed_edges, node_ids)
        .drop("src", "dst")
        .toDF("src", "dst")
    )
    component_dfs = [remaining.limit(0)]
    while not remaining.isEmpty():
        labelled_edges = _with_endpoint_values(
            remaining, _find_min_reachable_nodes(remaining)
        )
        same_label_edges = materialise(
            labelled_edges.filter(F.col("of_src") == F.col("of_dst"))
        )
        is_resolved = F.col("of_src.downstream") == F.col("of_src.upstream")
        component_dfs.append(
            same_label_edges.filter(is_resolved).select("src", "of_src.upstream")
        )
        remaining = _trim_dead_ends(
            same_label_edges.filter(~is_resolved).select("src", "dst")
        )
    members = (
        reduce(DataFrame.union, component_dfs).toDF("number", "component").distinct()
    )
    return node_ids.join(members, "number").drop("number")


def _assign_random_node_ids(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a unique ``number`` in hash order to avoid worst-case orderings."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    hash_sorted = nodes.sortWithinPartitions(F.xxhash64("node"))
    return materialise(
        hash_sorted.withColumn("number", F.monotonically_increasing_id())
    )


def _with_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join both endpoints to a (node, value) lookup table, adding ``of_src`` and ``of_dst``."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, node_values.toDF(endpoint, f"of_{endpoint}"), [endpoint]
        )
    return edges


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges at source and sink nodes while each iteration removes over 20% of the edges."""
    prev_count = math.inf
    while 0 < (count := edges.count()) < 0.8 * prev_count:
        non_source_nodes = _reverse_edges(edges).select("src").distinct()
        edges = checkpoint(
            skew_join(
                _filter_edges_with_successors(edges),
                non_source_nodes,
                ["src"],
                "left_semi",
            )
        )
        prev_count = count
    return edges


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return a struct of each node's minimum ``downstream`` and ``upstream`` node, itself included.

    Uses label propagation: a node takes the minimum label among its neighbours and the node its
    own label points to. The latter (pointer jumping) shortens long paths geometrically.
    """
    neighbours = (
        edges.withColumn("forward", F.lit(True))
        .unionByName(_reverse_edges(edges).withColumn("forward", F.lit(False)))
        .select("forward", F.col("src").alias("node"), F.col("dst").alias("via"))
    )
    is_forward = F.col("forward")
    min_node = F.col("low")
    nodes = neighbours.select("node").distinct().withColumn("low", F.col("node"))
    state = nodes.withColumn("forward", F.explode(F.lit([True, False])))
    changed = True
    while changed:
        shortcuts = state.select(is_forward, "node", min_node.alias("via"))
        labels = state.select(is_forward, F.col("node").alias("via"), min_node)
        candidates = skew_join(
            neighbours.unionByName(shortcuts), labels, ["forward", "via"]
        )
        state = materialise(
            state.withColumn("before", min_node)
            .unionByName(candidates.drop("via"), allowMissingColumns=True)
            .groupBy(is_forward, "node")
            .agg(F.min(min_node).alias("low"), F.min("before").alias("before"))
        )
        changed = not state.filter(min_node < F.col("before")).isEmpty()
    downstream = F.min(F.when(is_forward, min_node)).alias("downstream")
    upstream = F.min(F.when(~is_forward, min_node)).alias("upstream")
    return state.groupBy("node").agg(F.struct(downstream, upstream))
