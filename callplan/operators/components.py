"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration rehashes the nodes and merges each into the neighbour with the smallest hash. This removes
a constant fraction of the nodes regardless of graph shape, so even long chains converge quickly.
"""

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from callplan.functions.arrays import to_lists
from callplan.operators.groups import Groups, fits_broadcast, left_join_lookup
from callplan.settings import TASK_ROWS
from callplan.sources.scratch import materialize


def components_by_shared_key(
    frame: DataFrame, node_key: str, shared_key: str
) -> DataFrame:
    """Compute ``connected_components``, treating nodes with the same ``shared_key`` value as connected.

    ``frame`` is read several times, so it should be stored or materialized.
    """
    # Linking each node to one hub per shared value gives the same components as enumerating all pairs.
    with_hub = Groups.of(frame, shared_key).totals(
        frame.select(node_key, shared_key), hub=F.min(node_key)
    )
    return connected_components(
        with_hub.select(col(node_key).alias("left"), col("hub").alias("right"))
    )


def label_nodes(frame: DataFrame, node_key: str, labels: DataFrame) -> DataFrame:
    """Add each node's ``component`` from ``connected_components``; an isolated node is its own component."""
    labelled = left_join_lookup(
        frame, labels.withColumnRenamed("node", node_key), node_key
    )
    return labelled.withColumn("component", coalesce("component", node_key))


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a ``left``/``right`` edge list, ignoring self-loops."""
    max_task_rows = TASK_ROWS.of(links.sparkSession)
    merge_maps = []
    for iteration in itertools.count():
        normalized = links.filter("left <> right").select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        links = materialize(normalized.distinct())
        if links.count() <= max_task_rows:
            break
        merge_maps.append(materialize(_choose_merges(links, iteration)))
        links = _relabel(links, merge_maps[-1])

    node_type = links.schema["left"].dataType.simpleString()
    single_group = links.groupBy(lit(True))
    labels = materialize(
        single_group.applyInArrow(
            _union_find, f"node {node_type}, component {node_type}"
        )
    )
    for merge_map in reversed(merge_maps):
        joined = left_join_lookup(
            merge_map, labels.withColumnRenamed("node", "target"), "target"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "target").alias("component"))
        )
    return labels


def scheduling_groups(calls: DataFrame) -> DataFrame:
    """Group reps that are connected through shared contacts, labelling each group with its minimum ``rep``."""
    pairs = materialize(calls.select("rep", "contact_id").distinct())
    with_hub = Groups.of(pairs, "contact_id").totals(pairs, hub=F.min("rep"))
    links = materialize(with_hub.groupBy("rep", "hub").count())
    labels = connected_components(links.selectExpr("rep AS left", "hub AS right"))
    # Count each contact only at its hub rep to avoid double counting in the group total.
    reps = links.groupBy("rep").agg(
        expr("sum(if(rep = hub, count, 0))").alias("hub_contacts")
    )
    reps = materialize(label_nodes(reps, "rep", labels))
    grouped = Groups.of(reps, "component").totals(
        reps,
        group_rep=F.min("rep"),
        n_reps=count("*"),
        n_contacts=F.sum("hub_contacts"),
    )
    return grouped.select("rep", "group_rep", "n_reps", "n_contacts")


def _choose_merges(links: DataFrame, iteration: int) -> DataFrame:
    def hash_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(iteration), endpoint).alias("draw"),
            col(endpoint).alias("target"),
        )

    candidates = links.select(
        explode(array("left", "right")).alias("node"),
        least(hash_key("left"), hash_key("right")).alias("best"),
    )
    return (
        candidates.groupBy("node")
        .agg(F.min("best").alias("best"))
        .select("node", "best.target")
    )


def _relabel(links: DataFrame, merge_map: DataFrame) -> DataFrame:
    can_broadcast = fits_broadcast(merge_map)
    for endpoint in ("left", "right"):
        links = left_join_lookup(
            links,
            merge_map.withColumnRenamed("node", endpoint),
            endpoint,
            small=can_broadcast,
        )
        links = links.drop(endpoint).withColumnRenamed("target", endpoint)
        if not can_broadcast:
            links = materialize(links)
    return links


def _union_find(links: pa.Table) -> pa.Table:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in zip(*to_lists(links, "left", "right")):
        parent[find_root(left)] = find_root(right)
    nodes = list(parent)
    node_type = links["left"].type
    roots = [find_root(node) for node in nodes]
    return pa.table(
        {"node": pa.array(nodes, node_type), "component": pa.array(roots, node_type)}
    )
