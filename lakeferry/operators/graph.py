"""Dependency graph algorithms implemented as iterative joins.

An edge table has the columns `node` and `target`, plus the `scope` columns that namespace the node names.
No graph is collected into a single task. Every algorithm runs to convergence regardless of graph depth
and uses path shortcutting, so a chain or cycle of n edges takes about log n iterations. The iteration
count can approach the graph's depth only when long paths repeatedly branch and merge.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.compare import union_all
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize, materialize_and_measure, release
from lakeferry.session import run_concurrently

WORKSPACE_SCOPE = ("workspace_id",)

# Caps path lengths, which double on every iteration around a cycle; no real path is this long.
_INFINITY = 2**60
# Hops are doubled only while their count stays within this multiple of the edge count, or below the floor.
_HOP_GROWTH = 8
_HOP_FLOOR = 1_000_000
# After this many iterations, their completed results are compacted into one table and their tables are released.
_RETAINED_ITERATIONS = 8

_AdvanceFn = Callable[[DataFrame, DataFrame, int, int], tuple[DataFrame, bool]]


def find_reachable(
    seeds: DataFrame, edges: DataFrame, scope: Sequence[str] = WORKSPACE_SCOPE
) -> DataFrame:
    """Return every `node` reachable from each seed (`origin`), including itself, with the shortest `distance`."""
    return find_reachable_from(seeds.withColumn("origin", F.col("node")), edges, scope)


def find_reachable_from(
    seeds: DataFrame, edges: DataFrame, scope: Sequence[str] = WORKSPACE_SCOPE
) -> DataFrame:
    """Like `find_reachable`, but each `origin` is an arbitrary label and may have several seed `node`s."""
    state_key = [*scope, "origin", "node"]

    def expand_frontier(
        visited: DataFrame, hops: DataFrame, depth: int, stride: int
    ) -> tuple[DataFrame, bool]:
        candidates = (
            visited.filter(f"distance >= {depth - stride}")
            .join(hops, [*scope, "node"])
            .groupBy(*scope, "origin", F.col("target").alias("node"))
            .agg((F.min("distance") + stride).alias("distance"))
        )
        new_nodes = candidates.join(visited, state_key, "left_anti")
        new_nodes, should_continue = materialize_and_measure(
            new_nodes, f"max(distance) = {depth + stride - 1}"
        )
        return visited.union(new_nodes), should_continue

    return _breadth_first_search(
        seeds.selectExpr(*state_key, "0 AS distance").distinct(),
        edges,
        scope,
        expand_frontier,
    )


def find_reachable_bitmasked(
    seeds: DataFrame, edges: DataFrame, scope: Sequence[str] = WORKSPACE_SCOPE
) -> DataFrame:
    """Compute reachability for up to 64 origins per row, for graphs in which many origins reach the same nodes.

    Each seed `node` belongs to an `origin`, which is assigned one bit in the `bits` mask of a `pack`. For every
    pack and reachable node, returns the `bits` of the origins that reach it and the `nearest` of them as a struct
    of `distance` and `origin`.
    """
    state_key = [*scope, "pack", "node"]

    def merge_messages(messages: DataFrame) -> DataFrame:
        aggregates = [
            "bit_or(bits) AS bits",
            "min(nearest) AS nearest",
            "bit_or(bits) != bit_or(known) AS grew",
        ]
        return messages.groupBy(*state_key).agg(*map(F.expr, aggregates))

    def expand_frontier(
        visited: DataFrame, hops: DataFrame, depth: int, stride: int
    ) -> tuple[DataFrame, bool]:
        next_nearest = (
            f"struct(nearest.distance + {stride} AS distance, nearest.origin)"
        )
        # Once the stride stops doubling, only rows updated in the previous iteration need expanding.
        frontier = visited if stride == depth else visited.filter("grew")
        messages = frontier.join(hops, [*scope, "node"]).selectExpr(
            *scope, "pack", "target", "bits", next_nearest
        )
        state = visited.selectExpr(*state_key, "bits", "nearest", "bits AS known")
        return materialize_and_measure(
            merge_messages(state.union(messages.withColumn("known", F.lit(0)))),
            "bool_or(grew)",
        )

    initial_messages = seeds.selectExpr(
        *state_key, "bits", "struct(0 AS distance, origin) AS nearest", "0 AS known"
    )
    return _breadth_first_search(
        merge_messages(initial_messages), edges, scope, expand_frontier
    ).drop("grew")


def _breadth_first_search(
    seeds: DataFrame,
    edges: DataFrame,
    scope: Sequence[str],
    expand_frontier: _AdvanceFn,
) -> DataFrame:
    """Run a breadth-first search with a doubling stride.

    Once all nodes closer than `depth` are visited, following hops of `stride` edges from the last `stride` levels
    increases `depth` by `stride`. `expand_frontier` runs one iteration and reports whether another is needed.
    """
    spark = edges.sparkSession
    visited, (hops, edge_count) = run_concurrently(
        spark,
        partial(materialize, seeds),
        partial(
            materialize_and_measure,
            edges.select(*scope, "node", "target").distinct(),
            "count(*)",
        ),
    )
    hop_budget = max(_HOP_GROWTH * edge_count, _HOP_FLOOR)
    depth = stride = 1
    while True:
        (visited, should_continue), doubled_hops = run_concurrently(
            spark,
            partial(expand_frontier, visited, hops, depth, stride),
            partial(_double_hops, hops, scope, hop_budget),
        )
        if not should_continue:
            return visited
        depth += stride
        if doubled_hops is None:
            hop_budget = 0
        else:
            hops, stride = doubled_hops, 2 * stride


def _double_hops(
    hops: DataFrame, scope: Sequence[str], budget: int
) -> DataFrame | None:
    """Self-join `hops` to double their length, or return None if fan-out at hub nodes would exceed `budget` rows."""
    if not budget:
        return None
    join_key = [*scope, "via"]
    incoming = hops.withColumnRenamed("target", "via")
    outgoing = hops.withColumnRenamed("node", "via")
    pair_count = (
        skew_join(incoming, outgoing.groupBy(*join_key).count(), join_key)
        .selectExpr("coalesce(sum(double(count)), 0)")
        .first()[0]
    )
    if pair_count > budget:
        return None
    return materialize(
        incoming.join(outgoing, join_key).select(*scope, "node", "target").distinct()
    )


def compute_topological_levels(
    edges: DataFrame, scope: Sequence[str] = WORKSPACE_SCOPE
) -> DataFrame:
    """Return the `level` of each `node` with an edge: its longest path length, or null if it can reach a cycle.

    Uses graph contraction: a link to a node with at most one open link is replaced by that node's own
    links, and a link that reaches the end of a path is closed (its target is null). The number of open
    links never grows. If an iteration closes none, all remaining open links lead into cycles. A node with
    no incoming or outgoing open links is final, and later iterations neither read nor write it.
    """
    node_key = [*scope, "node"]
    links = edges.selectExpr(*node_key, "target", "1L AS length")
    snapshots = []
    compacted = []
    while True:
        target_stats = (
            links.groupBy(*node_key)
            .agg(
                F.expr("count(target) AS open_links"),
                F.expr("max(target) AS next_target"),
                F.expr("max(IF(target IS NOT NULL, length, NULL)) AS next_length"),
                F.expr("max(IF(target IS NULL, length, NULL)) AS closed_length"),
            )
            .withColumnRenamed("node", "target")
        )
        extended_links = skew_join(
            links.filter("target IS NOT NULL"), target_stats, [*scope, "target"], "left"
        ).selectExpr(
            *node_key,
            """inline(array(
                struct(string(NULL) AS target, length + coalesce(closed_length, 0) AS length),
                CASE WHEN open_links = 1 THEN struct(next_target AS target, length + next_length AS length)
                     WHEN open_links > 1 THEN struct(target, length) END))""",
            "coalesce(open_links, 0) = 0 AS just_closed",
        )
        contracted = (
            extended_links.filter("length IS NOT NULL")
            .union(
                links.filter("target IS NULL").selectExpr(
                    *node_key, "target", "length", "false"
                )
            )
            .groupBy(*node_key, "target")
            .agg(
                F.expr(f"least(max(length), {_INFINITY}) AS length"),
                F.expr("bool_or(just_closed) AS just_closed"),
            )
        )
        links, should_continue = materialize_and_measure(
            contracted, "bool_or(just_closed) AND bool_or(target IS NOT NULL)"
        )
        open_links = links.filter("target IS NOT NULL")
        closed_links = links.filter("target IS NULL")
        if not should_continue:
            level = F.expr("int(IF(count(target) = 0, max(length), NULL)) AS level")
            all_closed_links = union_all([*compacted, *snapshots, links]).filter(
                "target IS NULL"
            )
            return (
                all_closed_links.unionByName(open_links).groupBy(*node_key).agg(level)
            )
        if len(snapshots) == _RETAINED_ITERATIONS:
            longest_paths = (
                union_all(snapshots)
                .filter("target IS NULL")
                .groupBy(*node_key)
                .agg(F.max("length").alias("length"))
            )
            compacted.append(materialize(longest_paths))
            release(*snapshots)
            snapshots.clear()
        snapshots.append(links)
        active_nodes = open_links.selectExpr(
            *scope, "explode(array(node, target)) AS node"
        ).distinct()
        links = open_links.unionByName(
            closed_links.join(active_nodes, node_key, "left_semi")
        )


def find_connected_components(
    edges: DataFrame, scope: Sequence[str] = WORKSPACE_SCOPE
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its weakly connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star around its root.
    """
    node_key = [*scope, "node"]
    links = edges.filter("node != target")
    changed = True
    while changed:
        neighbours = _add_reverse_edges(links, scope)
        min_neighbours = neighbours.groupBy(*node_key).agg(
            F.expr("least(node, min(target)) AS smallest")
        )
        large_star = skew_join(
            neighbours.filter("target > node"), min_neighbours, node_key
        ).selectExpr(
            *scope, "target AS node", "smallest AS target", "smallest != node AS moved"
        )
        small_star = (
            skew_join(
                large_star,
                large_star.groupBy(*node_key).agg(F.min("target").alias("smallest")),
                node_key,
            )
            .selectExpr(
                *scope,
                "IF(target = smallest, node, target) AS node",
                "smallest AS target",
                "moved OR target != smallest AS moved",
            )
            .groupBy(*node_key, "target")
            .agg(F.bool_or("moved").alias("moved"))
        )
        previous, (links, changed) = links, materialize_and_measure(
            small_star, "bool_or(moved)"
        )
        release(previous)
    return links.selectExpr(*node_key, "target AS root")


def find_cycle_nodes(
    edges: DataFrame, scope: Sequence[str] = WORKSPACE_SCOPE
) -> DataFrame:
    """Return every `node` on a cycle, without computing the transitive closure.

    Nodes on the same cycle share their minimum forward and backward labels, so an edge between nodes
    with different labels cannot be on a cycle. A node whose forward and backward labels are equal is on
    a cycle. Each iteration resolves some edges with these two rules and continues with the rest.
    """
    node_key = [*scope, "node"]
    candidate_edges = edges.select(*node_key, "target")
    cycle_edges = [edges.filter("node = target")]
    while True:
        target_nodes = candidate_edges.selectExpr(*scope, "target AS node")
        candidate_edges, edge_count = materialize_and_measure(
            candidate_edges.join(target_nodes, node_key, "left_semi"), "count(*)"
        )
        if not edge_count:
            return union_all(cycle_edges).select(*node_key).distinct()
        labels = (
            _propagate_min_labels(
                _add_reverse_edges(candidate_edges, scope), [*scope, "forward"]
            )
            .groupBy(*node_key)
            .agg(
                F.expr(
                    "array(max(IF(forward, label, NULL)), max(IF(forward, NULL, label))) AS ends"
                )
            )
        )
        same_label_edges = materialize(
            skew_join(candidate_edges, labels, node_key)
            .join(
                labels.withColumnRenamed("node", "target"), [*scope, "target", "ends"]
            )
            .selectExpr(*node_key, "target", "ends[0] = ends[1] AS on_cycle")
        )
        cycle_edges.append(same_label_edges.filter("on_cycle"))
        candidate_edges = same_label_edges.filter("NOT on_cycle").drop("on_cycle")


def _add_reverse_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *scope,
        "stack(2, true, node, target, false, target, node) AS (forward, node, target)",
    )


def _propagate_min_labels(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label every node with the minimum node reachable from it, including itself.

    Labels propagate to a node from its targets, its current label node, and an `ahead` pointer whose distance doubles
    each iteration (pointer jumping). Labels are ordered by hash, so the order of names along a path does not matter.
    """
    node_key = [*scope, "node"]
    min_label = F.expr("min(struct(xxhash64(label), label)).label AS label")
    candidates = edges.selectExpr(
        *scope, "stack(3, node, node, node, target, target, target) AS (node, label)"
    )
    labels = materialize(
        candidates.groupBy(*node_key).agg(
            min_label, F.expr("nvl(max(nullif(label, node)), node) AS ahead")
        )
    )
    changed = True
    while changed:
        pointers = labels.selectExpr(
            *node_key,
            "stack(3, node, false, label, false, ahead, true) AS (target, is_ahead)",
        )
        new_labels = (
            pointers.union(edges.selectExpr(*node_key, "target", "false"))
            .join(labels.withColumnRenamed("node", "target"), [*scope, "target"])
            .groupBy(*node_key)
            .agg(
                min_label,
                F.expr("max(IF(is_ahead, ahead, NULL)) AS ahead"),
                F.expr("max(IF(node = target, label, NULL)) AS previous"),
            )
        )
        previous, (labels, changed) = labels, materialize_and_measure(
            new_labels, "bool_or(label != previous)"
        )
        release(previous)
    return labels.select(*node_key, "label")
