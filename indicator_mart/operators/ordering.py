"""Running totals, row numbers and lag/lead values for groups that may be too large for one task.

A plain window sends a whole group to one task. These operators split the ordering into
contiguous blocks, apply the window within each block, and resolve block boundaries using a
summary table with one or two rows per block. That table is split in turn if ``blocks``
specifies another, coarser level. The results are exact.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    get,
    isnull,
    lag,
    lead,
    lit,
    shiftright,
    when,
)

from indicator_mart.functions import bitsets
from indicator_mart.operators.joins import can_broadcast
from indicator_mart.session import get_shuffle_partitions, get_sort_limit
from indicator_mart.sources.scratch import materialize

_ID_BLOCK_BITS = (16, 40)
_VALUE_BLOCKS_PER_PARTITION = 4


def get_id_blocks(id_col: str) -> list[Column]:
    """Return two levels of block keys: 65,536 ids per block and 2^24 blocks per coarse block.

    There are at most 2^24 coarse blocks, so every level is bounded for unique 64-bit ids,
    whether they are dense or sparse.
    """
    return [shiftright(id_col, bits) for bits in _ID_BLOCK_BITS]


def compute_quantile_block(rows: DataFrame, value_col: str) -> Column:
    """Return a block index that splits a double column into ordered, equal-frequency ranges.

    The boundaries are approximate quantiles and require a scan. They only affect load balancing.
    """
    num_blocks = _VALUE_BLOCKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    bounds = rows.approxQuantile(
        value_col, [n / num_blocks for n in range(1, num_blocks)], 0.25 / num_blocks
    )
    bounds = lit(bounds).cast("array<double>")

    def binary_search_step(index: Column, step: Column) -> Column:
        reaches_bound = get(bounds, index + step - 1) <= col(value_col)
        return when(reaches_bound, index + step).otherwise(index)

    step_sizes = [2**power for power in reversed(range(num_blocks.bit_length()))]
    return aggregate(lit(step_sizes), lit(0), binary_search_step)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window's frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sort_slice(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a filtered subset of the fact table, breaking ties by ``id``.

    The id makes the order deterministic and lets Spark split skewed sort keys. A sort reads
    its input twice, first to sample it; repartitioning beforehand means that only the subset
    is read twice, not the whole table.
    """
    return rows.repartition("id").orderBy(*order, "id")


def with_running_total(
    rows: DataFrame,
    weight: str,
    *,
    group: Sequence[str],
    order: str,
    blocks: Sequence[Column],
) -> DataFrame:
    """Add ``weight_before``, the sum over a group's preceding rows, and the total ``group_weight``.

    ``blocks`` are non-decreasing expressions of ``order``, finest first. Each block gets an
    offset row that holds the cumulative weight of the preceding blocks.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(weight).over(running_window) - col(weight)

    if not blocks:
        group_window = Window.partitionBy(*group).orderBy(order)
        total = F.sum(weight).over(unbounded_window(group_window))
        return rows.withColumns(
            {"weight_before": sum_preceding(group_window), "group_weight": total}
        )

    block, *coarser_blocks = blocks
    block_totals = rows.groupBy(*group, block).agg(
        F.min(order).alias(order), F.sum(weight).alias(weight)
    )
    offsets = with_running_total(
        block_totals.select(*group, order, weight),
        weight,
        group=group,
        order=order,
        blocks=coarser_blocks,
    ).select(*group, order, col("weight_before").alias(weight), "group_weight")
    block_window = Window.partitionBy("_block", *group).orderBy("_is_entry", order)
    return (
        rows.unionByName(offsets, allowMissingColumns=True)
        .withColumns({"_block": block, "_is_entry": isnull("group_weight")})
        .withColumns(
            {
                "weight_before": sum_preceding(block_window),
                "group_weight": F.max("group_weight").over(block_window),
            }
        )
        .filter("_is_entry")
        .drop("_block", "_is_entry")
    )


def with_row_number(rows: DataFrame, order: str, output_col: str) -> DataFrame:
    """Number the rows 1..N by a unique integer column, which may have gaps.

    A first pass builds a bitset index of that column with running counts, from which each row
    number is derived. The rows themselves are never sorted by that column, and are not shuffled
    if the index is small enough to broadcast. Otherwise they are repartitioned for the join so
    that each task handles roughly ``get_sort_limit`` rows or fewer.
    """
    keyed_rows = rows.withColumn("_word", bitsets.word_index(order))
    bits = bitsets.bitset_agg(order)
    words = keyed_rows.groupBy("_word").agg(
        bits.alias("_bits"), bit_count(bits).alias("_ids")
    )
    running_counts = with_running_total(
        words, "_ids", group=(), order="_word", blocks=get_id_blocks("_word")
    )
    index = materialize(
        running_counts.select("_word", "_bits", "weight_before"), "row-numbers"
    )
    row_number = col("weight_before") + bitsets.count_bits_up_to("_bits", order)
    if can_broadcast(index):
        indexed = keyed_rows.join(broadcast(index), "_word")
    else:
        spark = rows.sparkSession
        total_rows = index.agg(F.sum(bit_count("_bits"))).first()[0] or 0
        num_partitions = max(
            get_shuffle_partitions(spark), math.ceil(total_rows / get_sort_limit(spark))
        )
        indexed = keyed_rows.repartition(num_partitions, "_word").join(index, "_word")
    return indexed.select(*rows.columns, row_number.alias(output_col))


def with_adjacent_value(
    rows: DataFrame,
    input_col: str,
    output_col: str,
    *,
    group: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Sequence[Column | str]],
    following: bool = False,
) -> DataFrame:
    """Add the lag of ``input_col`` within each group, or its lead if ``following`` is set.

    ``order`` must be unique within a group. ``blocks`` lists keys that split that order into
    contiguous ranges, finest first. Only a block's first and last rows can be adjacent to
    rows of another block, so only those boundary rows are passed to the next level.
    """
    shift, reverse_shift = (lead, lag) if following else (lag, lead)

    def resolve_within_block(
        pending: DataFrame, block: Sequence[Column | str]
    ) -> DataFrame:
        block_window = Window.partitionBy(*group, *block).orderBy(*order)
        return pending.withColumns(
            {
                output_col: when(col("_found"), col(output_col)).otherwise(
                    shift(input_col).over(block_window)
                ),
                "_found": shift(lit(True), 1, False).over(block_window),
                "_was_found": reverse_shift(lit(True), 1, False).over(block_window),
            }
        )

    is_interior = col("_found") & col("_was_found")
    resolved, pending = [], rows.withColumns(
        {output_col: lit(None), "_found": lit(False)}
    )
    for block in blocks:
        windowed = resolve_within_block(pending, block)
        resolved.append(windowed.filter(is_interior))
        pending = windowed.filter(~is_interior)
    return reduce(DataFrame.union, resolved, resolve_within_block(pending, ())).select(
        *rows.columns, output_col
    )
