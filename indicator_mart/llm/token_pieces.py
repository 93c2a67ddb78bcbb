"""Tokenize documents and split them into pieces that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from indicator_mart.llm.word_cache import (
    CACHE_BYTES,
    WordCache,
    slice_bytes_for,
    split_words,
)
from indicator_mart.llm.workers import (
    to_binary_array,
    enumerate_runs,
    objects,
    counts_to_offsets,
    cache_per_worker,
    configure_arrow_batch_size,
    slice_by_bytes,
    text_bytes,
)
from indicator_mart.models.batches import register_pickle_by_value

SEQUENCE_TOKENS = 4096

_WORDS_PER_CALL = 256
_PROBE_WORDS = (
    "New",
    "York",
    "of",
    "the",
    "it",
    "'s",
    "12",
    "3",
    "?",
    "!",
    "é",
    "́",
    "語",
)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    piece_tokens: int = SEQUENCE_TOKENS,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows with a ``tokenizers`` JSON file, appending ``end_id`` to each.

    Returns doc_id, piece, start, length and ids, with ids packed as little-endian uint32. Documents
    longer than ``piece_tokens`` are split, and only the last piece can be shorter than that. A null
    or empty text yields just the end token. Every row is processed regardless of its doc_id.
    ``cache_bytes`` sets the size of each worker's word cache, trading memory for speed.
    """
    slice_bytes = slice_bytes_for(cache_bytes)
    configure_arrow_batch_size(docs.sparkSession, slice_bytes)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: TextEncoder(tokenizer_json, cache_bytes)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], slice_bytes)
        ):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            row_indices, piece_indices = enumerate_runs(-(-doc_lengths // piece_tokens))
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * piece_tokens, piece_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * piece_tokens,
                    "length": piece_lengths,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), counts_to_offsets(piece_lengths)
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class TextEncoder:
    """Per-worker text encoder. Encodings are cached by word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str, cache_bytes: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if self._drops_white_space():
            # Add a space token as a delimiter so one call can encode many words and keep their boundaries.
            self._tokenizer.add_tokens([AddedToken(" ", normalized=False)])
            self._cache = WordCache(cache_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._cache is None:
            ids = [self._ids(text) for text in objects(texts.fill_null(""))]
            return np.concatenate(ids), counts_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = text_bytes(texts)
        words, word_offsets = split_words(
            data, offsets, (data == ord(" ")) | (data == ord("\n"))
        )
        ids = self._cache.look_up(words, self._encode_words)["ids"]
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _drops_white_space(self) -> bool:
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_WORDS])
        probe_texts = (sep + sep.join(_PROBE_WORDS) + sep for sep in (" ", "\n", "   "))
        return all(
            np.array_equal(self._ids(text), per_word_ids) for text in probe_texts
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode_words(self, words: list[str]) -> pa.RecordBatch:
        starts = range(0, max(len(words), 1), _WORDS_PER_CALL)
        batch_texts = (
            " ".join([*words[start : start + _WORDS_PER_CALL], ""]) for start in starts
        )
        ids = np.concatenate([self._ids(text) for text in batch_texts])
        is_space = ids == self._tokenizer.token_to_id(" ")
        offsets = np.append(0, np.flatnonzero(is_space) - np.arange(len(words)))
        return pa.record_batch(
            {"ids": pa.ListArray.from_arrays(offsets, ids[~is_space])}
        )


register_pickle_by_value(__name__)
