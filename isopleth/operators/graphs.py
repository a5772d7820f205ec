"""Connected components and rollups over hierarchies of arbitrary depth.

Both run in O(log n) iterations. Each iteration is staged to shared storage, so losing an executor
requires recomputing at most one iteration.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from isopleth.operators import stars
from isopleth.operators.joins import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from isopleth.operators.reshape import union_all
from isopleth.storage.folders import stage

cloudpickle.register_pickle_by_value(stars)


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Assign a ``component`` to every ``node`` that has an edge (``a``, ``b``) to another node.

    Each component is identified by one of its nodes. In each iteration, every task first converts
    its local edges into star graphs. Each node is then merged into its adjacent star centre with
    the lowest hash, and the next iteration runs on the contracted graph. Rehashing in each
    iteration ensures fast convergence even on a long chain (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Once at most ``edges_per_task`` edges remain,
    a final iteration processes them in a single task.
    """

    def build_stars(graph_edges: DataFrame, iteration: int) -> DataFrame:
        hashed = graph_edges.select(
            "a", "b", *(xxhash64(endpoint, lit(iteration)) for endpoint in ("a", "b"))
        )
        build_local_stars = partial(stars.local_stars, edges_at_once=edges_per_task)
        return stage(hashed.mapInArrow(build_local_stars, graph_edges.schema), "stars")

    contractions = []
    for iteration in count():
        edges = stage(_normalize_edges(edges), "edges")
        if edges.count() <= edges_per_task:
            break
        edges = build_stars(edges.distinct(), iteration)
        representative = F.min(struct(xxhash64("b", lit(iteration)), "b"))["b"].alias(
            "component"
        )
        contractions.append(edges.groupBy(col("a").alias("node")).agg(representative))
        for endpoint in ("a", "b"):
            edges = lookup_join(edges, contractions[-1], endpoint, "node").withColumn(
                endpoint, col("component")
            )

    labels = build_stars(edges.coalesce(1), iteration).toDF("node", "component")
    for contraction in reversed(contractions):
        joined = lookup_join(
            contraction, labels.toDF("component", "final"), "component"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def sum_descendants(parents: DataFrame, amounts: DataFrame) -> DataFrame:
    """Roll up member amounts (``node``, ``amount``) through a hierarchy (``node``, ``parent``).

    Both inputs must be unique on ``node``. Returns one row per ancestor ``node`` with its member
    count (``members``), their total ``amount`` and the maximum distance to a member (``depth``). If
    the hierarchy has cycles, a member is counted once per ancestor and never towards itself.
    """
    parents = parents.where(col("node") != col("parent"))
    node_metrics = amounts.selectExpr("node", "1L AS members", "amount", "0L AS depth")
    descendant_totals, cycle_nodes = _sum_by_pointer_doubling(
        parents, node_metrics, step=1
    )
    if cycle_nodes is None:
        return descendant_totals

    acyclic_totals = null_safe_anti_join(descendant_totals, cycle_nodes, "node")
    propagated = _propagate_to_parents(
        null_safe_anti_join(node_metrics, cycle_nodes, "node").union(acyclic_totals),
        parents,
        1,
    )
    incoming_totals = stage(
        _aggregate_by_node(null_safe_semi_join(propagated, cycle_nodes, "node"))
    )
    cycle_metrics = _aggregate_by_node(
        incoming_totals.union(null_safe_semi_join(node_metrics, cycle_nodes, "node"))
    )
    cycle_totals = _propagate_in_cycles(
        null_safe_semi_join(parents, cycle_nodes, "node"), cycle_metrics
    )
    return acyclic_totals.union(_aggregate_by_node(incoming_totals.union(cycle_totals)))


def _sum_by_pointer_doubling(
    parents: DataFrame, metrics: DataFrame, step: int
) -> tuple[DataFrame, DataFrame | None]:
    """Aggregate descendant metrics by pointer doubling, keeping one row per node per iteration.

    Each node stores the totals of descendants within ``hops`` levels and a pointer to the ancestor
    ``hops`` levels up, so propagating totals along the pointers doubles the distance covered. Also
    returns the nodes in cycles, or ``None`` if there are none. These are the pointer targets that
    remain at convergence, and their totals are not valid.
    """
    edges = parents.dropna()
    internal_nodes = edges.select(col("parent").alias("node"))
    initial_totals = _aggregate_by_node(
        union_all([_propagate_to_parents(metrics, edges, step), internal_nodes])
    )
    state = stage(lookup_join(initial_totals, edges, "node"), "climb")
    hops, prev_target_count = 1, None
    while True:
        active_nodes = state.where(col("parent").isNotNull())
        targets = active_nodes.select(col("parent").alias("node")).distinct()
        target_count = targets.count()
        if target_count in (0, prev_target_count):
            return state.drop("parent").dropna(subset="members"), (
                targets if target_count else None
            )
        next_pointers = active_nodes.selectExpr("node AS parent", "parent AS next")
        doubled = lookup_join(state, next_pointers, "parent")
        unioned = union_all(
            [doubled.drop("parent"), _rekey_to_parent(active_nodes, hops * step)]
        )
        state = stage(
            _aggregate_by_node(unioned, F.max("next").alias("parent")), "climb"
        )
        hops, prev_target_count = hops * 2, target_count


def _propagate_in_cycles(edges: DataFrame, metrics: DataFrame) -> DataFrame:
    """Propagate each node's metrics to every other node in the same cycle.

    Removing one edge turns the cycle into a path. Metrics propagate directly to downstream nodes.
    For upstream nodes, the distance is the cycle length minus the distance along the reversed path.
    """
    edges = stage(
        lookup_join(edges, connected_components(edges.toDF("a", "b")), "node")
    )
    path = edges.where(col("node") != col("component")).select("node", "parent")
    forward_totals, _ = _sum_by_pointer_doubling(path, metrics, step=1)
    backward_totals, _ = _sum_by_pointer_doubling(
        path.select("parent", "node").toDF("node", "parent"), metrics, step=-1
    )
    cycle_lengths = lookup_join(edges, edges.groupBy("component").count(), "component")
    backward_totals = lookup_join(
        backward_totals, cycle_lengths.select("node", "count"), "node"
    )
    return forward_totals.union(
        backward_totals.withColumn("depth", col("depth") + col("count")).drop("count")
    )


def _propagate_to_parents(
    metrics: DataFrame, parents: DataFrame, depth_increment: int
) -> DataFrame:
    return _rekey_to_parent(
        lookup_join(metrics, parents.dropna(), "node", how="inner"), depth_increment
    )


def _rekey_to_parent(metrics: DataFrame, depth_increment: int) -> DataFrame:
    depth = (col("depth") + depth_increment).alias("depth")
    return metrics.select(col("parent").alias("node"), "members", "amount", depth)


def _aggregate_by_node(metrics: DataFrame, *extra_aggs: Column) -> DataFrame:
    return metrics.groupBy("node").agg(
        F.sum("members").alias("members"),
        F.sum("amount").alias("amount"),
        F.max("depth").alias("depth"),
        *extra_aggs,
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and order each edge's endpoints so that ``a < b``."""
    valid_edges = edges.where(col("a") != col("b"))
    return valid_edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
