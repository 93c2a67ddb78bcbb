"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next level, where
groups are merged and repacked, until one group remains or a level merges nothing. Packing shuffles
only ids and lengths.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from indicator_mart.llm.token_pieces import SEQUENCE_TOKENS
from indicator_mart.models.batches import register_pickle_by_value
from indicator_mart.operators.joins import broadcast_if_small
from indicator_mart.sources.scratch import materialize, materialize_job_result

ITEMS_PER_GROUP = 32_768
MIN_FILL_RATIO = 0.99


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_items: int = ITEMS_PER_GROUP,
    min_fill_ratio: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and the ``offset`` of its ``length`` tokens in that sequence.

    Offsets are contiguous from 0, and no sequence exceeds ``capacity``. Existing columns with those
    two names are overwritten, and all others are preserved. Duplicate rows are packed separately,
    and length ties are broken by input order. Rows whose length is null, negative or above the
    capacity cannot be packed and get nulls.
    """
    item_id = monotonically_increasing_id().alias("item")
    indexed = materialize(pieces.select(item_id, struct("*").alias("row")), "pieces")
    items = indexed.select("item", col("row.length").cast("long").alias("length"))
    items = items.filter(col("length").between(0, capacity))

    def assign_bins(items: DataFrame, n_items: int) -> DataFrame:
        """Recursively assign each ``item`` its final ``bin`` and its ``offset`` in that bin."""
        # A power-of-two count makes each group a union of whole groups from the previous level.
        n_groups = 2 ** math.ceil(math.log2(max(1, n_items / group_items)))
        packed = items.groupBy(pmod(xxhash64("item"), lit(n_groups))).applyInArrow(
            lambda group: _best_fit_decreasing(group, capacity),
            "item long, bin long, offset long, fill long",
        )
        packed = materialize(packed, "bins")
        bins = packed.filter(col("item") == col("bin"))
        underfull = bins.filter(col("fill") < min_fill_ratio * capacity)
        n_underfull = underfull.count()
        if n_groups == 1 or (
            bins.count() == n_items and 2 * n_underfull > n_groups * group_items
        ):
            return packed.drop("fill")
        merged_bins = assign_bins(
            underfull.select("item", col("fill").alias("length")), n_underfull
        )
        merged_bins = materialize(
            merged_bins.toDF("bin", "final_bin", "shift"), "merged-bins"
        )
        return packed.join(broadcast_if_small(merged_bins), "bin", "left").select(
            "item",
            coalesce("final_bin", "bin").alias("bin"),
            (col("offset") + zeroifnull("shift")).alias("offset"),
        )

    assignments = materialize_job_result(
        pieces.sparkSession, lambda: assign_bins(items, items.count()), "places"
    )
    row = (
        col("row")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("offset"))
    )
    assigned = indexed.join(broadcast_if_small(assignments), "item", "left")
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of sequence_id, length, doc_ids, offsets and ids."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
            token_ids.alias("ids"),
        )
    )


def _best_fit_decreasing(group: pa.Table, capacity: int) -> pa.Table:
    """Assign each item, longest first, to the fullest bin with enough free space.

    A bin's id is the id of its first item, and ``fill`` is the bin's final total length.
    """
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    fill_by_bin = {}
    bin_ids, offsets = [], []
    for item_id, length in zip(group["item"].to_pylist(), group["length"].to_pylist()):
        idx = bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            bin_id, free_size = item_id, capacity
        else:
            free_size = free_sizes[idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[idx]
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
        fill_by_bin[bin_id] = capacity - free_size + length
    fills = [fill_by_bin[bin_id] for bin_id in bin_ids]
    return pa.table(
        {"item": group["item"], "bin": bin_ids, "offset": offsets, "fill": fills}
    )


register_pickle_by_value(__name__)
