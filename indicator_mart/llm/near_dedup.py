"""Near-duplicate document detection using b-bit MinHash with LSH banding.

Documents with identical shingle sets collapse into one graph *node*. Nodes that share a band are
candidates. Their similarity is estimated from packed signatures, and likely matches are verified
on the full shingle sets. A component only needs enough edges to stay connected, so the pairs in a
bucket are never materialized:

1. Each node is compared with the centres of its buckets. This connects most of a component in
   time linear in its size.
2. In buckets that still span several components, nodes outside the largest are compared with all
   members by signature, one tile at a time, and verified against each component likely to match.

This yields the same components as checking all candidate pairs, with at most one tile in memory
per task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from indicator_mart.llm.columns import (
    KEY_TYPE,
    document_key,
    all_salts,
    with_document_key,
    deterministic_salt,
    salt_bucket_count,
)
from indicator_mart.llm.components import connected_components
from indicator_mart.llm.minhash import MinHash
from indicator_mart.llm.workers import (
    objects,
    configure_arrow_batch_size,
    slice_by_bytes,
)
from indicator_mart.models.batches import register_pickle_by_value
from indicator_mart.operators.joins import broadcast_if_small, lookup_join
from indicator_mart.sources.scratch import materialize, materialize_job_result

TILE_NODES = 256

# A cell is a shard of a component. A task loads the full shingle sets of one cell at a time.
_CELL_NODES = 64
_CELL_SHINGLES = 2_000_000

_MAX_CANDIDATE_CENTRES = 2
_CENTRALITY_PROBES = 16


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it
    equals the row's id. Null and blank texts match nothing, and texts are never truncated. Rows
    that share an id are each matched on their own text. Null ids sort last, so ``component_id`` is
    null only if no member has an id. ``tile_nodes`` limits work per task and does not affect the
    result.
    """
    return _with_canonical_keys(docs, minhash, tile_nodes).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Identical rows are kept once."""
    key_counts = (
        _with_canonical_keys(docs, minhash, TILE_NODES)
        .groupBy("key", (col("key") == col("keeper")).alias("kept"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~col("kept") | (col("count") > 1)), "thinned"
    )
    deduplicated = with_document_key(docs).join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    if not (repeated_keys := duplicate_keys.filter("kept")).isEmpty():
        repeated_rows = with_document_key(docs).join(
            broadcast_if_small(repeated_keys), "key", "left_semi"
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _with_canonical_keys(
    docs: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper`` (the smallest key in its group)."""
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key(), "text")

    def assign_canonical_keys() -> DataFrame:
        schema = f"key {KEY_TYPE}, n_shingles long, digest binary, buckets array<long>"
        sketches = materialize(
            texts.mapInArrow(partial(_compute_sketches, minhash), schema), "sketches"
        )
        nodes = materialize(_build_nodes(sketches), "nodes")
        components = _find_components(texts, nodes, minhash, tile_nodes)

        labelled = nodes.join(broadcast_if_small(components), "node", "left")
        duplicate_nodes = labelled.filter(
            isnotnull("component") | (col("copies") > 1)
        ).select("digest", "key", coalesce("component", "node").alias("component"))
        duplicate_nodes = materialize(duplicate_nodes, "grouped")
        min_keys = duplicate_nodes.groupBy("component").agg(
            F.min("key").alias("keeper")
        )
        canonical_keys = lookup_join(duplicate_nodes, min_keys, "component").select(
            "digest", "keeper"
        )
        resolved = lookup_join(
            sketches, materialize(canonical_keys, "keepers"), "digest", "left"
        )
        return resolved.select(
            "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
        )

    return materialize_job_result(
        docs.sparkSession, assign_canonical_keys, "near-duplicates"
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    return by_digest.agg(
        F.min("key").alias("key"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    ).withColumn("node", monotonically_increasing_id())


def _find_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    shared_buckets = bucket_sizes.select(
        "bucket", salt_bucket_count("count", tile_nodes).alias("blocks")
    )
    members = materialize(
        lookup_join(node_buckets, materialize(shared_buckets, "buckets"), "bucket"),
        "members",
    )

    # Full shingle sets are as large as the texts, so materialize them for candidates only.
    candidates = nodes.select("node", "key").join(
        members.select("node").distinct(), "node"
    )
    candidates = broadcast_if_small(materialize(candidates, "candidates"))
    candidate_texts = texts.join(candidates, "key").select("node", "text").distinct()
    schema = "node long, n_shingles long, signature binary, shingles binary"
    shingle_sets = materialize(
        candidate_texts.mapInArrow(partial(_compute_shingle_sets, minhash), schema),
        "sets",
    )

    routes = _route_to_centres(members, shingle_sets, minhash)
    edges = _verify_candidates(
        routes, shingle_sets.withColumn("cell", col("node")), minhash
    )

    cells = materialize(
        _assign_cells(shingle_sets, connected_components(edges)), "cells"
    )
    routes = _route_across_components(members, cells, minhash, tile_nodes)
    cell_sets = shingle_sets.join(
        broadcast_if_small(cells.select("node", "cell")), "node"
    )
    return connected_components(
        edges.union(_verify_candidates(routes, cell_sets, minhash))
    )


def _route_to_centres(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Route each node to the most similar centres of its buckets. Each centre is its own cell."""
    blocks = (
        members.join(shingle_sets.select("node", "signature"), "node")
        .groupBy("bucket", deterministic_salt("blocks", "bucket", "node"))
        .agg(sort_array(collect_list(struct("node", "signature"))).alias("tile"))
    )
    candidates = blocks.select("tile").mapInArrow(
        partial(_find_candidate_centres, minhash),
        "node long, cell long, estimate double",
    )
    ranked = sort_array(collect_set(struct("estimate", "cell")), asc=False)
    top_centres = candidates.groupBy("node").agg(
        F.slice(ranked, 1, _MAX_CANDIDATE_CENTRES).alias("best")
    )
    return top_centres.select("node", explode("best.cell").alias("cell"))


def _assign_cells(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return each candidate's signature, cell and component, with the component's size and cell count."""
    labelled = shingle_sets.drop("shingles").join(
        broadcast_if_small(components), "node", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    n_cells = greatest(
        salt_bucket_count(count("*"), _CELL_NODES),
        salt_bucket_count(F.sum("n_shingles"), _CELL_SHINGLES),
    )
    sizes = labelled.groupBy("component").agg(
        count("*").alias("size"), n_cells.alias("cells")
    )
    cell_id = xxhash64("component", deterministic_salt("cells", "node"))
    with_sizes = lookup_join(labelled, materialize(sizes, "sizes"), "component")
    return with_sizes.select(
        "node", "signature", "size", "component", "cells", cell_id.alias("cell")
    )


def _route_across_components(
    members: DataFrame, cells: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    """Route each node to the cells of every larger component that contains a likely match."""
    labelled = cells.drop("cell")
    members = members.join(broadcast_if_small(labelled), "node")
    largest = F.max(struct("size", "component", "count"))
    mixed_buckets = (
        members.groupBy("bucket", "size", "component")
        .count()
        .groupBy("bucket")
        .agg(
            largest["component"].alias("largest"),
            salt_bucket_count(F.sum("count") - largest["count"], tile_nodes).alias(
                "rows"
            ),
        )
        .filter(col("rows") > 0)
    )
    members = lookup_join(
        members, materialize(mixed_buckets, "mixed-buckets"), "bucket"
    )

    def salt_side(
        is_probe: bool, n_salts_col: str, n_replicas_col: str, aliases: tuple[str, str]
    ) -> DataFrame:
        rows = (
            members.filter(col("component") != col("largest")) if is_probe else members
        )
        member = struct(*labelled.columns, lit(is_probe).alias("visits"))
        return rows.select(
            "bucket",
            deterministic_salt(n_salts_col, "bucket", "node").alias(aliases[0]),
            explode(all_salts(n_replicas_col)).alias(aliases[1]),
            member.alias("member"),
        )

    probe_side = salt_side(True, "rows", "blocks", ("row", "column"))
    build_side = salt_side(False, "blocks", "rows", ("column", "row"))
    tiles = probe_side.unionByName(build_side).groupBy("bucket", "row", "column")
    tiles = tiles.agg(collect_list("member").alias("tile")).select("tile")
    candidates = tiles.mapInArrow(
        partial(_find_candidate_components, minhash),
        "node long, component long, cells int",
    )
    routes = candidates.distinct().withColumn("part", explode(all_salts("cells")))
    return routes.select("node", xxhash64("component", "part").alias("cell"))


def _verify_candidates(
    routes: DataFrame, cell_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return an edge for each ``(node, cell)`` route whose node has a near-duplicate in the cell.

    To handle skew, routed nodes (the probe side, flagged by ``visits``) are salted, and each cell
    (the build side) is replicated once per salt value (``party``).
    """
    routes = materialize(routes, "visits")
    salt_counts = routes.groupBy("cell").agg(
        salt_bucket_count(count("*"), _CELL_NODES).alias("parties")
    )
    salt_counts = materialize(salt_counts, "parties")
    build_side = lookup_join(cell_sets, salt_counts, "cell").withColumns(
        {"party": explode(all_salts("parties")), "visits": lit(False)}
    )
    probe_side = (
        lookup_join(routes, salt_counts, "cell")
        .withColumns(
            {
                "party": deterministic_salt("parties", "cell", "node"),
                "visits": lit(True),
            }
        )
        .join(cell_sets.drop("cell"), "node")
    )
    columns = ["cell", "party", "visits", "node", "signature", "shingles"]
    partitioned = (
        build_side.select(columns)
        .union(probe_side.select(columns))
        .repartition("cell", "party")
    )
    partitioned = partitioned.sortWithinPartitions("cell", "party", "visits")
    edges = partitioned.mapInArrow(
        partial(_verify_candidate_batches, minhash), "node long, other long"
    )
    return materialize(edges, "confirmed")


def _compute_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (len(shingles), xxhash.xxh3_128_digest(shingles), buckets)
            for shingles, buckets, _ in minhash.sketches(batch["text"])
        ]
        columns = [batch["key"], *map(pa.array, zip(*rows))]
        yield pa.record_batch(columns, ["key", "n_shingles", "digest", "buckets"])


def _compute_shingle_sets(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        rows = [
            (len(shingles), signature, shingles.tobytes())
            for shingles, _, signature in minhash.sketches(batch["text"])
        ]
        columns = [batch["node"], *map(pa.array, zip(*rows))]
        yield pa.record_batch(columns, ["node", "n_shingles", "signature", "shingles"])


def _iter_tiles(
    minhash: MinHash, batch: pa.RecordBatch
) -> Iterator[dict[str, np.ndarray]]:
    members = pa.RecordBatch.from_struct_array(batch["tile"].flatten())
    fields = {name: objects(members[name]) for name in members.column_names}
    fields["signature"] = minhash.unpack(fields["signature"])
    for start, end in pairwise(batch["tile"].offsets.to_numpy()):
        yield {name: values[start:end] for name, values in fields.items()}


def _find_candidate_centres(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = []
        for tile in _iter_tiles(minhash, batch):
            signatures = tile["signature"]
            nodes = tile["node"]
            sample = signatures[:: 1 + len(nodes) // _CENTRALITY_PROBES]
            centre = minhash.estimates(signatures, sample).sum(axis=1).argmax()
            estimates = minhash.estimates(signatures[[centre]], signatures)[0]
            candidates.append((nodes, np.full_like(nodes, nodes[centre]), estimates))
        nodes, centres, estimates = map(np.concatenate, zip(*candidates))
        is_candidate = (estimates >= minhash.lowest_estimate) & (nodes != centres)
        candidate_batch = pa.record_batch(
            [nodes, centres, estimates], ["node", "cell", "estimate"]
        )
        yield candidate_batch.filter(is_candidate)


def _find_candidate_components(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one candidate per probe node and component in each tile."""
    for tile in (tile for batch in batches for tile in _iter_tiles(minhash, batch)):
        size, component = tile["size"], tile["component"]
        probe_side = np.flatnonzero(tile["visits"])
        build_side = np.flatnonzero(~tile["visits"])
        build_side = build_side[component[build_side].argsort()]
        _, component_starts = np.unique(component[build_side], return_index=True)
        estimates = minhash.estimates(
            tile["signature"][probe_side], tile["signature"][build_side]
        )
        max_estimates = np.maximum.reduceat(estimates, component_starts, axis=1)
        rows, columns = np.nonzero(max_estimates >= minhash.lowest_estimate)
        probe_idx = probe_side[rows]
        build_idx = build_side[component_starts[columns]]
        targets_larger = np.where(
            size[probe_idx] == size[build_idx],
            component[probe_idx] < component[build_idx],
            size[probe_idx] < size[build_idx],
        )
        if targets_larger.any():
            candidates = [
                tile["node"][probe_idx],
                component[build_idx],
                tile["cells"][build_idx],
            ]
            yield pa.record_batch(candidates, ["node", "component", "cells"]).filter(
                targets_larger
            )


def _verify_candidate_batches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one cell at a time and yield each probe node's first match, by descending estimate."""
    rows = (row for batch in batches for row in zip(*map(objects, batch.columns)))
    for (_, _, is_probe), group in groupby(rows, itemgetter(0, 1, 2)):
        group = (
            (node, packed, np.frombuffer(shingle_bytes, np.uint64))
            for *_, node, packed, shingle_bytes in group
        )
        if not is_probe:
            build_nodes, signatures, shingle_sets = zip(*group)
            signatures = minhash.unpack(signatures)
            continue
        edges = []
        for node, signature, shingles in group:
            estimates = minhash.estimates(minhash.unpack([signature]), signatures)[0]
            n_candidates = np.count_nonzero(estimates >= minhash.lowest_estimate)
            for build_idx in np.argsort(-estimates)[:n_candidates]:
                if minhash.alike(shingles, shingle_sets[build_idx]):
                    edges.append((node, build_nodes[build_idx]))
                    break
        if edges:
            yield pa.record_batch(list(np.array(edges).T), ["node", "other"])


register_pickle_by_value(__name__)
