"""Near-duplicate detection for embeddings, using approximate search on a robustly pruned graph.

Identical vectors are collapsed into one *node*. Each node is assigned to its few nearest clusters,
large clusters are split into shards, and a graph is built per shard. Each node's neighbour lists
are merged across shards. Every node is then queried against the merged graph, starting from the
medoid of each shard of its clusters, and candidates are verified in double precision.

Tasks emit one match count and one edge per node, never the full list of pairs. A pair that shares
several clusters is counted only in the one with the lowest id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from indicator_mart.llm.columns import all_salts, deterministic_salt, salt_bucket_count
from indicator_mart.llm.components import (
    connected_components,
    local_connected_components,
)
from indicator_mart.llm.vector_clusters import fit_centres, nearest_clusters
from indicator_mart.llm.vector_graph import (
    NO_NODE,
    GraphConfig,
    build_adjacency,
    build_graph,
    range_search,
)
from indicator_mart.llm.workers import counts_to_offsets, cache_per_worker
from indicator_mart.models.batches import register_pickle_by_value
from indicator_mart.operators.joins import broadcast_if_small, lookup_join
from indicator_mart.session import get_shuffle_partitions
from indicator_mart.sources.scratch import materialize, materialize_job_result
from indicator_mart.sources.tables import create_inline_table

_MAX_ATTEMPTS = 3
_AUDIT_ID_STEP = 50
_AUDIT_BLOCK_ROWS = 1024
_EDGES_SCHEMA = "node long, other long, found long"

# The search runs in single precision, so it uses a slightly lower threshold than verification.
_ROUNDING_TOLERANCE = 1e-4


class LowRecallError(RuntimeError):
    """Raised when audited recall is still below the minimum after the last attempt."""


@dataclass(frozen=True)
class GraphIndex:
    """Similarity threshold and settings for building and auditing the index.

    Clusters are fitted on at most ``sample_rows`` vectors, and every vector is indexed. The recall
    audit takes up to ``audit_queries`` vectors whose id is divisible by 50 and compares them with
    all vectors by brute force. Recall below ``least_recall`` triggers a retry with a wider search.
    """

    least_cosine: float = 0.95
    overlap: int = 3
    shard_rows: int = 2048
    shape: GraphConfig = GraphConfig()
    sample_rows: int = 32_768
    audit_queries: int = 4096
    least_recall: float = 0.9

    def widened(self) -> "GraphIndex":
        graph_config = replace(
            self.shape, degree=2 * self.shape.degree, beam=2 * self.shape.beam
        )
        return replace(self, overlap=2 * self.overlap, shape=graph_config)


def near_duplicate_vectors(
    embeddings: DataFrame, config: GraphIndex = GraphIndex()
) -> DataFrame:
    """Return vec_id, n_links, component_id, kept and recall for each ``(vec_id, embedding)`` row.

    ``n_links`` is the number of other rows matched, and ``component_id`` is the smallest id in the
    connected component. ``recall`` is the mean fraction of true matches found per audited vector,
    or null if no audited vector has a true match.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element.
    Cosine similarity is undefined across dimensions, so each dimension is indexed and audited
    separately and the lowest ``recall`` is reported. Duplicate rows match each other. Null ids sort
    last, so ``component_id`` is null only if every id in the component is null.
    """
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")

    def build_report() -> DataFrame:
        nodes = materialize(_build_nodes(vectors), "nodes")
        edges, recall = _find_edges_by_dimension(nodes, config)
        members = materialize(_assign_components(nodes, edges), "grouped")
        min_ids = members.groupBy("component").agg(F.min("vec_id").alias("first_id"))
        results = materialize(
            lookup_join(members.drop("vec_id"), min_ids, "component"), "outcomes"
        )
        component_id = coalesce("first_id", "vec_id")
        return lookup_join(vectors, results, "embedding", "left").select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            equal_null("vec_id", component_id).alias("kept"),
            lit(recall).cast("double").alias("recall"),
        )

    return materialize_job_result(vectors.sparkSession, build_report, "near-vectors")


def _build_nodes(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter(is_finite & exists("embedding", lambda x: x != 0))
    return (
        valid_vectors.groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "length": size("embedding")}
        )
    )


def _assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the component and per-row ``n_links`` of each node with near or exact duplicates."""
    match_counts = edges.groupBy("node").agg(F.sum("found").alias("found"))
    matched_nodes = match_counts.join(connected_components(edges), "node")
    n_links = zeroifnull("found") + col("copies") - 1
    component = coalesce("component", "node")
    return (
        nodes.join(matched_nodes, "node", "left")
        .filter(n_links > 0)
        .select(
            "embedding",
            "vec_id",
            n_links.alias("n_links"),
            component.alias("component"),
        )
    )


def _find_edges_by_dimension(
    nodes: DataFrame, config: GraphIndex
) -> tuple[DataFrame, float | None]:
    edges = create_inline_table(
        nodes.sparkSession, [], StructType.fromDDL(_EDGES_SCHEMA)
    )
    recalls = set()
    for dim, _ in nodes.groupBy("length").count().filter(col("count") > 1).collect():
        dim_edges, recall = _find_edges_with_recall_check(
            nodes.filter(col("length") == dim), config
        )
        edges = edges.union(dim_edges)
        recalls.add(recall)
    return edges, min(recalls - {None}, default=None)


def _find_edges_with_recall_check(
    nodes: DataFrame, config: GraphIndex
) -> tuple[DataFrame, float | None]:
    true_counts = materialize(_exact_neighbour_counts(nodes, config), "audit")
    for _ in range(_MAX_ATTEMPTS):
        edges = materialize(_find_edges(nodes, config), "links")
        audited = edges.join(broadcast(true_counts), "node")
        recall_sum = audited.agg(
            zeroifnull(F.sum(col("found") / col("true_links")))
        ).first()[0]
        num_queries = true_counts.count()
        recall = round(recall_sum / num_queries, 6) if num_queries else None
        if recall is None or recall >= config.least_recall:
            return edges, recall
        config = config.widened()
    raise LowRecallError(f"recall is {recall}, and {config.least_recall} is required")


def _exact_neighbour_counts(nodes: DataFrame, config: GraphIndex) -> DataFrame:
    """Compute ``true_links`` by brute force for the audit sample, omitting nodes with no match."""
    sample = nodes.filter(col("vec_id") % _AUDIT_ID_STEP == 0)
    sample = _sample_nodes(sample, config.audit_queries, sample.count())
    query_ids = sample["node"].to_numpy()
    get_queries = cache_per_worker(
        nodes.sparkSession, lambda: _to_unit_vectors(sample["embedding"])
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(query_ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BLOCK_ROWS):
                block = batch.slice(start, _AUDIT_BLOCK_ROWS)
                is_match = (
                    get_queries() @ _to_unit_vectors(block["embedding"]).T
                    >= config.least_cosine
                )
                is_match &= query_ids[:, None] != block["node"].to_numpy()
                totals += is_match @ block["copies"].to_numpy()
        yield pa.record_batch([query_ids, totals], ["node", "links"]).filter(totals > 0)

    counts = nodes.filter(lit(len(query_ids) > 0)).mapInArrow(
        count_matches, "node long, links long"
    )
    return counts.groupBy("node").agg(F.sum("links").alias("true_links"))


def _sample_nodes(nodes: DataFrame, max_rows: int, num_nodes: int) -> pa.Table:
    """Sample up to ``max_rows`` nodes by hash. Prefiltering keeps the sort and limit cheap."""
    sample_key = pmod(xxhash64("embedding"), lit(max(num_nodes, 1)))
    candidates = nodes.filter(sample_key < 2 * max_rows).orderBy(
        sample_key, xxhash64("embedding")
    )
    return candidates.limit(max_rows).select("node", "embedding").toArrow()


def _find_edges(nodes: DataFrame, config: GraphIndex) -> DataFrame:
    """Return each node's match count (``found``) and local component root (``other``) per tile."""
    clustered = materialize(
        nodes.withColumn("clusters", _assign_clusters(nodes, config)), "placed"
    )
    shard_counts = clustered.select(explode("clusters").alias("cluster")).groupBy(
        "cluster"
    )
    shard_counts = shard_counts.agg(
        salt_bucket_count(count("*"), config.shard_rows).alias("shards")
    )
    shard_counts = materialize(shard_counts, "sizes")
    num_partitions = get_shuffle_partitions(nodes.sparkSession)

    def assign_shards(df: DataFrame) -> DataFrame:
        members = lookup_join(
            df.withColumn("cluster", explode("clusters")), shard_counts, "cluster"
        )
        return members.withColumn(
            "shard", deterministic_salt("shards", "cluster", "embedding")
        )

    def repartition_and_group(df: DataFrame, *keys: str):
        # An explicit partition count stops AQE from coalescing small but expensive groups.
        return df.repartition(num_partitions, *keys).groupBy(*keys)

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard_graph(shard.sort_by("vec_id"), config)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("vec_id"), config)

    adjacency = repartition_and_group(assign_shards(clustered), "cluster", "shard")
    adjacency = adjacency.applyInArrow(build, "node long, neighbours array<long>")
    merged_neighbours = array_distinct(flatten(collect_list("neighbours")))
    graph = adjacency.groupBy("node").agg(
        sort_array(merged_neighbours).alias("neighbours")
    )
    graph = broadcast_if_small(materialize(graph, "graph"))

    # Compare each pair of shards in a cluster once: the lower shard queries the higher one.
    replicated = assign_shards(clustered.join(graph, "node")).withColumn(
        "met", explode(all_salts("shards"))
    )
    tile_keys = {"searched": greatest("shard", "met"), "asking": least("shard", "met")}
    tiles = repartition_and_group(
        replicated.withColumns(tile_keys), "cluster", *tile_keys
    )
    return tiles.applyInArrow(search, _EDGES_SCHEMA)


def _assign_clusters(nodes: DataFrame, config: GraphIndex) -> Column:
    num_nodes = nodes.count()
    # Cluster sizes are skewed. Targeting half a shard on average lets most fit in a single shard.
    num_clusters = math.ceil(2 * num_nodes * config.overlap / config.shard_rows)
    sample = _to_unit_vectors(
        _sample_nodes(nodes, config.sample_rows, num_nodes)["embedding"]
    )
    centres = fit_centres(sample, num_clusters, config.least_cosine)
    get_centres = cache_per_worker(nodes.sparkSession, lambda: centres)

    @arrow_udf("array<long>")
    def assign(embeddings: pa.Array) -> pa.Array:
        nearest = nearest_clusters(
            _to_unit_vectors(embeddings), get_centres(), config.overlap
        )
        return pa.array(list(nearest), pa.list_(pa.int64()))

    return assign("embedding")


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    # Rescale first to avoid overflow and underflow when computing the norm.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard_graph(shard: pa.Table, config: GraphIndex) -> pa.Table:
    graph = build_graph(
        _to_unit_vectors(shard["embedding"]).astype(np.float32), config.shape
    )
    nodes = shard["node"].to_numpy()
    is_edge = graph != NO_NODE
    neighbours = pa.ListArray.from_arrays(
        counts_to_offsets(is_edge.sum(axis=1)), nodes[graph[is_edge]]
    )
    return pa.table({"node": nodes, "neighbours": neighbours})


def _search_tile(tile: pa.Table, config: GraphIndex) -> pa.Table:
    left, right = _verified_pairs(tile, config)
    copies = tile["copies"].to_numpy()
    match_counts = np.bincount(left, copies[right], len(tile))
    match_counts += np.bincount(right, copies[left], len(tile))
    matched_idx, roots = local_connected_components(left, right)
    nodes = tile["node"].to_numpy()
    columns = [
        nodes[matched_idx],
        nodes[roots],
        match_counts[matched_idx].astype(np.int64),
    ]
    return pa.table(columns, ["node", "other", "found"])


def _verified_pairs(
    tile: pa.Table, config: GraphIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the distinct verified pairs that this tile is responsible for."""
    query_idx, target_idx = (
        np.flatnonzero(pc.equal(tile["shard"], tile[side]))
        for side in ("asking", "searched")
    )
    if not len(query_idx) or not len(target_idx):
        return query_idx[:0], target_idx[:0]
    is_same_shard = query_idx[0] == target_idx[0]
    vectors = _to_unit_vectors(tile["embedding"])

    shard = tile.take(target_idx).combine_chunks()
    edge_dst = pc.index_in(pc.list_flatten(shard["neighbours"]), shard["node"])
    edge_src = pc.list_parent_indices(shard["neighbours"]).filter(edge_dst.is_valid())
    hits = range_search(
        vectors[target_idx].astype(np.float32),
        build_adjacency(
            edge_src.to_numpy(), edge_dst.drop_null().to_numpy(), len(shard)
        ),
        None if is_same_shard else vectors[query_idx].astype(np.float32),
        config.least_cosine - _ROUNDING_TOLERANCE,
        config.shape.beam,
    )
    if is_same_shard:
        hits = np.triu(hits | hits.T, 1)

    rows, columns = hits.any(axis=1), hits.any(axis=0)
    query_idx = query_idx[rows]
    target_idx = target_idx[columns]
    hits = hits[np.ix_(rows, columns)]
    hits &= vectors[query_idx] @ vectors[target_idx].T >= config.least_cosine
    clusters = _to_matrix(tile["clusters"])
    tile_cluster = tile["cluster"][0].as_py()
    for query_clusters in clusters[query_idx].T:
        for target_clusters in clusters[target_idx].T:
            hits &= (query_clusters[:, None] != target_clusters) | (
                target_clusters >= tile_cluster
            )
    rows, columns = np.nonzero(hits)
    return query_idx[rows], target_idx[columns]


register_pickle_by_value(__name__)
