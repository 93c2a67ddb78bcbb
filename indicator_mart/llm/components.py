"""Compute connected components from an edge table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from indicator_mart.llm.workers import distinct
from indicator_mart.models.batches import register_pickle_by_value
from indicator_mart.operators.joins import lookup_join
from indicator_mart.sources.scratch import materialize

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each node in ``(node, other)`` edges with ``component``, its smallest reachable node.

    Each round contracts every node into its neighbour with the lowest random rank, itself included.
    This shrinks any graph, even a long chain, by a constant factor. Rounds repeat until at most
    ``task_links`` edges remain, which are processed in a single task. To limit skew, high-degree
    nodes are aggregated before each shuffle and salted in the joins.
    """
    edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(edges.distinct(), "links")
    edge_count = edges.count()
    if edge_count <= task_links:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _compute_partition_components, _COMPONENTS_SCHEMA
            ),
            "components",
        )

    hubs = materialize(_select_hubs(edges, seed=edge_count), "hubs")
    contracted = edges
    for _ in ("node", "other"):
        contracted = lookup_join(contracted, hubs, "node").select(
            col("other").alias("node"), col("hub").alias("other")
        )
    hub_roots = connected_components(contracted, task_links).toDF("hub", "root")
    node_roots = lookup_join(hubs, hub_roots, "hub", "left")
    node_roots = materialize(
        node_roots.select("node", coalesce("root", "hub").alias("root")), "roots"
    )
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    components = lookup_join(node_roots, component_ids, "root").select(
        "node", "component"
    )
    return materialize(components, "components")


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes = distinct(np.concatenate([left, right]))
    left = np.searchsorted(nodes, left)
    right = np.searchsorted(nodes, right)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


_COMPONENTS_SCHEMA = "node long, component long"


def _select_hubs(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(col_name: str):
        return xxhash64(lit(seed), col_name)

    min_rank_node = when(hash_rank("node") < hash_rank("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), min_rank_node.alias("hub")
    )
    return candidates.groupBy("node").agg(min_by("hub", hash_rank("hub")).alias("hub"))


def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(
            list(local_connected_components(*endpoints)), ["node", "component"]
        )


register_pickle_by_value(__name__)
