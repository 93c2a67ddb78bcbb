"""Helpers for the NumPy steps that run inside tasks, on one Arrow batch at a time."""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def unpack(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of numeric structs into parent list indices and one array per field."""
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    return pc.list_parent_indices(lists).to_numpy(), *fields


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches.

    Adds a ``group`` column with the zero-based group index within each batch.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changes = [pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys]
        group_ids = np.append(0, np.cumsum(reduce(pc.or_, key_changes)))
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start].append_column(
                "group", group_ids[:last_group_start]
            )
    for rows in pending:
        yield rows.append_column("group", np.zeros(len(rows), np.int64))


def to_matrix(batch: pa.RecordBatch, pivot_col: str) -> tuple[pa.Array, np.ndarray]:
    """Pivot ``value`` into a ``group`` by ``pivot_col`` matrix, with NaN for missing cells.

    Returns the column labels in ascending order, and the matrix.
    """
    labels = pc.unique(batch[pivot_col]).sort()
    group = batch["group"].to_numpy()
    matrix = np.full((group[-1] - group[0] + 1, len(labels)), np.nan)
    matrix[group - group[0], pc.index_in(batch[pivot_col], labels).to_numpy()] = batch[
        "value"
    ]
    return labels, matrix


register_pickle_by_value(__name__)
