"""Deduplication of redelivered stream records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, assuming rows with the same key are identical.

    Unlike in batch mode, a streaming ``dropDuplicates`` shuffles every duplicate to the task
    that owns its key. Deduplicating each Arrow batch before the shuffle keeps a retry storm
    from stalling that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
