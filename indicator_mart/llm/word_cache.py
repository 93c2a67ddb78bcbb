"""Cache word encodings so that each distinct word is tokenized once per worker.

About 90% of words in running text are repeats. For a tokenizer whose tokens never span word
boundaries, looking them up with Arrow gives the same ids several times faster.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from indicator_mart.llm.workers import SLICE_BYTES, to_binary_array, objects
from indicator_mart.models.batches import register_pickle_by_value

EncodeFn = Callable[[list[str]], pa.RecordBatch]

CACHE_BYTES = 64 * 1024 * 1024

_WORDS_PER_BATCH = 16_384


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file. Executors receive its contents.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def slice_bytes_for(cache_bytes: int) -> int:
    """Return the bytes of text per lookup, scaled with cache size because each lookup scans the cache."""
    return max(SLICE_BYTES, cache_bytes // 8)


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_delimiter: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on delimiter bytes, dropping them. Return all words and each text's word offsets."""
    delimiters = np.flatnonzero(is_delimiter)
    delimiters_before = np.searchsorted(delimiters, offsets)
    starts = np.insert(
        delimiters - np.arange(len(delimiters)),
        delimiters_before,
        offsets - delimiters_before,
    )
    words = to_binary_array(data[~is_delimiter], starts).view(pa.string())
    return words, delimiters_before + np.arange(len(offsets))


class WordCache:
    """Cache of one encoded row per word, cleared when it exceeds its capacity."""

    def __init__(self, capacity_bytes: int = CACHE_BYTES):
        self._capacity_bytes = capacity_bytes
        self._known = None

    def look_up(self, words: pa.Array, encode: EncodeFn) -> pa.RecordBatch:
        """Return one row per word in input order, calling ``encode`` for cache misses."""

        def build_entries(new_words: pa.Array) -> pa.RecordBatch:
            return encode(objects(new_words).tolist()).append_column("word", new_words)

        if self._known is None or self._known.nbytes > self._capacity_bytes:
            self._known = build_entries(words[:0])
        dict_array = words.dictionary_encode()
        dict_indices = pc.index_in(self._known["word"], dict_array.dictionary)
        cache_rows = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_rows[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()

        misses = dict_array.dictionary.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))
        starts = range(0, len(misses), _WORDS_PER_BATCH)
        new_entries = [
            build_entries(misses.slice(start, _WORDS_PER_BATCH)) for start in starts
        ]
        self._known = pa.concat_batches([self._known, *new_entries])
        return (
            self._known.drop_columns("word").take(cache_rows).take(dict_array.indices)
        )


register_pickle_by_value(__name__)
