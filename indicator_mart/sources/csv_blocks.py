"""Parallel block reader for large CSV files with multiline quoted cells.

A block's initial quote state depends on the preceding blocks. The first scan summarises each block
for both possible states (inside or outside quotes). A pass over the summaries, one row per block,
resolves the actual states, and a second scan assembles the records. Lines are processed in their
input partition, and only records that span a block or batch boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from indicator_mart.functions import csv_text
from indicator_mart.models.batches import register_pickle_by_value
from indicator_mart.sources.scratch import materialize

# Parser state at the end of a line: outside quotes, inside quotes, or malformed quoting.
_OUTSIDE, _INSIDE, _BROKEN = range(3)

_HASH_RANGE = 2**40

# Assume an unclosed quote if a single cell spans an entire block larger than this.
_MAX_CELL_BYTES = 64 * 1024 * 1024

_BLOCK_KEY = ["path_id", "block"]
_BLOCK_SUMMARY_SCHEMA = "path_id long, block long, hash long, bytes long, ends array<long>, records array<long>"
_BLOCK_START_SCHEMA = (
    "path_id long, block long, state long, before long, hash long, bad_quote boolean"
)
_FRAGMENT_SCHEMA = "path_id long, block long, record_no long, piece long, is_whole boolean, record string"


def assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble CSV records from ``(path_id, block, line)`` rows, which must be in text scan order.

    Returns file metadata as (path_id, hash, bad_quote), and (path_id, record_no, record) for files
    with valid quoting. Record numbers are zero-based, and the hash is computed from a file's lines.
    """
    line = col("line")
    lines = lines.withColumns(
        {
            "from_outside": _quote_state_after(line),
            "from_inside": when(~line.contains('"'), _INSIDE).otherwise(
                _quote_state_after(concat(lit('"'), line))
            ),
            "is_blank": line.isin("", "\r"),
        }
    )
    line_stats = lines.withColumns(
        {"hash": xxhash64(line), "bytes": octet_length(line)}
    )
    summaries = line_stats.drop("line").mapInArrow(
        _summarise_blocks, _BLOCK_SUMMARY_SCHEMA
    )
    block_starts = materialize(
        summaries.groupBy("path_id").applyInArrow(
            _resolve_block_starts, _BLOCK_START_SCHEMA
        ),
        "csv-blocks",
    )

    # Only a broadcast join preserves line order. With one row per block, the broadcast table
    # is no larger than Spark's own scan plan.
    valid_blocks = broadcast(
        block_starts.filter(~col("bad_quote")).select(*_BLOCK_KEY, "state", "before")
    )
    fragments = lines.join(valid_blocks, _BLOCK_KEY).mapInArrow(
        _build_record_fragments, _FRAGMENT_SCHEMA
    )
    fragments = materialize(fragments, "csv-records", compression="zstd")
    sorted_fragments = sort_array(collect_list(struct("block", "piece", "record")))
    merged_records = (
        fragments.filter(~col("is_whole"))
        .groupBy("path_id", "record_no")
        .agg(array_join(sorted_fragments["record"], "\n").alias("record"))
    )
    record = col("record")
    trimmed_record = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    records = (
        fragments.filter("is_whole")
        .select(merged_records.columns)
        .union(merged_records)
    )
    files = block_starts.select("path_id", "hash", "bad_quote").distinct()
    return files, records.withColumn("record", trimmed_record)


def _quote_state_after(text: Column) -> Column:
    return (
        when(csv_text.has_valid_quoting(text), _OUTSIDE)
        .when(csv_text.has_valid_quoting(concat(text, lit('"'))), _INSIDE)
        .otherwise(_BROKEN)
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group consecutive lines by block into (block key, batch iterator) pairs."""

    def split_by_block() -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack([batch[name] for name in _BLOCK_KEY])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield dict(zip(_BLOCK_KEY, keys[start].tolist())), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(split_by_block(), itemgetter(0))
    )


def _track_quote_state(
    lines: pa.RecordBatch, initial_state: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return masks of lines starting in quotes and lines starting a record, and the final state."""
    transitions = np.array([lines["from_outside"], lines["from_inside"]])
    # Each line either resets the state to a fixed value, preserves it or toggles it.
    toggles = np.append(initial_state, transitions[_OUTSIDE]) == _INSIDE
    resets = np.append(True, toggles[1:] == (transitions[_INSIDE] == _INSIDE))
    last_reset = np.maximum.accumulate(np.where(resets, np.arange(len(resets)), 0))
    toggle_counts = np.cumsum(toggles)
    states = (toggle_counts - toggle_counts[last_reset] + toggles[last_reset]) % 2
    is_malformed = (
        initial_state == _BROKEN
        or (transitions[states[:-1], np.arange(len(lines))] == _BROKEN).any()
    )
    in_quotes = states[:-1] == _INSIDE
    is_record_start = ~in_quotes & ~np.array(lines["is_blank"])
    return in_quotes, is_record_start, _BROKEN if is_malformed else int(states[-1])


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, block in _iter_blocks(batches):
        summary = key | {
            "hash": 0,
            "bytes": 0,
            "ends": [_OUTSIDE, _INSIDE],
            "records": [0, 0],
        }
        for lines in block:
            summary["hash"] = (
                summary["hash"] + int(lines["hash"].to_numpy().sum())
            ) % _HASH_RANGE
            summary["bytes"] += pc.sum(lines["bytes"]).as_py()
            for initial_state in (_OUTSIDE, _INSIDE):
                _, is_record_start, summary["ends"][initial_state] = _track_quote_state(
                    lines, summary["ends"][initial_state]
                )
                summary["records"][initial_state] += int(is_record_start.sum())
        yield pa.RecordBatch.from_pylist([summary])


def _resolve_block_starts(summaries: pa.Table) -> pa.Table:
    """Resolve the initial quote state and record offset of each block in one file."""
    block_starts = []
    state = _OUTSIDE
    record_offset = 0
    for block in summaries.sort_by("block").to_pylist():
        block_starts.append(
            {name: block[name] for name in _BLOCK_KEY}
            | {"state": state, "before": record_offset}
        )
        records_started = block["records"][state]
        state = block["ends"][state]
        record_offset += records_started
        exceeds_cell_limit = (
            state == _INSIDE
            and not records_started
            and block["bytes"] > _MAX_CELL_BYTES
        )
        if state == _BROKEN or exceeds_cell_limit:
            break
    content_hash = sum(summaries["hash"].to_pylist()) % _HASH_RANGE
    file_metadata = {"hash": content_hash, "bad_quote": state != _OUTSIDE}
    return pa.Table.from_pylist([start | file_metadata for start in block_starts])


def _build_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines into records. The first and last records may be partial."""
    for _, block in _iter_blocks(batches):
        for batch_index, lines in enumerate(block):
            if batch_index == 0:
                state = lines["state"][0].as_py()
                record_offset = lines["before"][0].as_py()
            in_quotes, is_record_start, state = _track_quote_state(lines, state)
            record_numbers = (record_offset - 1 + np.cumsum(is_record_start))[
                in_quotes | is_record_start
            ]
            record_numbers, start_indices = np.unique(record_numbers, return_index=True)
            is_whole = record_numbers >= record_offset
            is_whole[-1:] &= state == _OUTSIDE
            record_offset += int(is_record_start.sum())

            record_lines = lines["line"].filter(in_quotes | is_record_start)
            lines_by_record = pa.ListArray.from_arrays(
                np.append(start_indices, len(record_lines)), record_lines
            )
            yield pa.record_batch(
                {
                    **{name: lines[name][: len(record_numbers)] for name in _BLOCK_KEY},
                    "record_no": record_numbers,
                    "piece": np.full_like(record_numbers, batch_index),
                    "is_whole": is_whole,
                    "record": pc.binary_join(lines_by_record, "\n"),
                }
            )


register_pickle_by_value(__name__)
