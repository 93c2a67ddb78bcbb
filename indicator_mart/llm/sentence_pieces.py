"""SentencePiece encoding and decoding of columns, built on the ``tokenizers`` library.

No shuffle is required. Each worker rebuilds the model once, encodes uncached words in
multithreaded batches, and verifies each of those encodings against the SentencePiece reference.
"""

import codecs
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from indicator_mart.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    UNKNOWN,
    Piece,
    parse_model,
)
from indicator_mart.llm.word_cache import (
    CACHE_BYTES,
    WordCache,
    slice_bytes_for,
    split_words,
)
from indicator_mart.llm.workers import (
    objects,
    counts_to_offsets,
    cache_per_worker,
    slice_by_bytes,
    text_bytes,
)
from indicator_mart.models.batches import register_pickle_by_value

_SLICE_BYTES = slice_bytes_for(CACHE_BYTES)
_SPACE = ord(" ")
_MARKER_END = SPACE_MARKER.encode()[-1]
_REPLACE_EACH_BYTE = "indicator_mart.replace_each_byte"


class SentencePieces:
    """Column functions for a SentencePiece ``.model`` file.

    Each task encodes on ``threads`` threads, which defaults to ``spark.task.cpus`` with a minimum
    of two. ``by_word=False`` encodes and verifies each text as a whole, which is slower but gives
    the same ids. That mode is always used for models whose pieces span word boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_file: str | Path,
        threads: int | None = None,
        by_word: bool = True,
    ):
        content = Path(model_file).read_bytes()
        by_word = parse_model(content).keeps_words_apart and by_word
        threads = threads or max(2, int(spark.conf.get("spark.task.cpus", "1")))
        self._encoder = cache_per_worker(
            spark, lambda: Encoder(content, threads, by_word)
        )
        self._decoder = cache_per_worker(spark, lambda: Decoder(content))

    def encode(self, text: Column | str) -> Column:
        """Encode text to a struct of ``ids`` and ``parity`` (whether they match SentencePiece's).

        Null and empty texts have no ids, and long texts are not truncated. Literal control pieces
        in the input, such as ``<s>``, are treated as ordinary text.
        """
        get_encoder = self._encoder

        @arrow_udf("ids array<int>, parity boolean")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [get_encoder().encode(chunk) for chunk in _slice_texts(texts)]
            )

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text, or to null if it is null or has an out-of-vocabulary id.

        Control pieces decode to an empty string, and each invalid UTF-8 byte to U+FFFD.
        """
        get_decoder = self._decoder

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return get_decoder().decode(id_lists)

        return decode(ids)

    def encode_and_check(self, text: Column | str) -> Column:
        """Encode like ``encode`` and add ``round_trip``: whether the ids decode to the exact input."""
        get_encoder = self._encoder
        get_decoder = self._decoder

        def encode_chunk(texts: pa.Array) -> pa.Array:
            ids, parity = get_encoder().encode(texts).flatten()
            fields = [
                ids,
                parity,
                pc.equal(get_decoder().decode(ids), texts.fill_null("")),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "parity", "round_trip"])

        @arrow_udf("ids array<int>, parity boolean, round_trip boolean")
        def encode_and_check(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [encode_chunk(chunk) for chunk in _slice_texts(texts)]
            )

        return encode_and_check(text)


class Encoder:
    """Per-worker encoder with a rebuilt tokenizer, a reference for parity checks and a word cache."""

    def __init__(self, content: bytes, threads: int, by_word: bool):
        # The tokenizers library reads these when it first initializes its thread pool.
        os.environ.update(RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM="true")
        model = parse_model(content)
        self._rewrite = model.rewriter()
        self._tokenizer = model.tokenizer()
        self._original = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._by_word = by_word
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = text_bytes(texts)
        is_delimiter = (
            _find_isolated_spaces(data, offsets)
            if self._by_word
            else np.zeros(len(data), bool)
        )
        words, word_offsets = split_words(data, offsets, is_delimiter)
        encoded = self._cache.look_up(words, self._encode_words)
        ids = encoded["ids"]
        ids = pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)
        parity = (
            np.diff(counts_to_offsets(objects(encoded["differs"]))[word_offsets]) == 0
        )
        return pa.StructArray.from_arrays([ids, pa.array(parity)], ["ids", "parity"])

    def _encode_words(self, words: list[str]) -> pa.RecordBatch:
        rewritten = list(map(self._rewrite, words))
        encodings = self._tokenizer.encode_batch_fast(
            rewritten, add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        reference_ids = self._original.encode(words, num_threads=1)
        is_mismatch = pa.array(
            [actual != expected for actual, expected in zip(ids, reference_ids)],
            pa.bool_(),
        )
        return pa.record_batch(
            [pa.array(ids, pa.list_(pa.int32())), is_mismatch], ["ids", "differs"]
        )


class Decoder:
    """Decoder that maps ids to text using each piece's surface bytes."""

    def __init__(self, content: bytes):
        codecs.register_error(_REPLACE_EACH_BYTE, lambda error: ("�", error.start + 1))
        self._model = parse_model(content)
        self._surfaces = pa.array(
            map(self._surface, self._model.pieces), pa.large_binary()
        )
        self._is_control = np.array(
            [piece.kind == CONTROL for piece in self._model.pieces]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.fill_null(-1).to_numpy()
        bounds = zip(
            pairwise(id_lists.offsets.to_numpy()), objects(id_lists.is_valid())
        )
        texts = [
            self._text(ids[start:end]) if is_valid else None
            for (start, end), is_valid in bounds
        ]
        return pa.array(texts, pa.string())

    def _text(self, ids: np.ndarray) -> str | None:
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self._surfaces):
            return None
        # Split at control pieces so that bytes on either side do not combine into one character.
        runs = np.split(ids, np.flatnonzero(self._is_control[ids]))
        runs = (text_bytes(self._surfaces.take(run))[0].tobytes() for run in runs)
        text = "".join(run.decode(errors=_REPLACE_EACH_BYTE) for run in runs)
        return text[self._added_spaces(ids) :]

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that were added by the model."""
        model, num_spaces = self._model, 0
        if not model.adds_prefix and not model.collapses_spaces:
            return 0
        for text, _, kind in map(model.pieces.__getitem__, ids):
            if kind != CONTROL:
                num_spaces += text.startswith(SPACE_MARKER)
                if text != SPACE_MARKER or not model.collapses_spaces:
                    break
        return num_spaces

    def _surface(self, piece: Piece) -> bytes:
        text, _, kind = piece
        if kind == BYTE:
            return bytes([int(text.strip("<>"), 16)])
        special_surfaces = {CONTROL: "", UNKNOWN: self._model.unknown_surface}
        return special_surfaces.get(kind, text.replace(SPACE_MARKER, " ")).encode()


def _slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts[rows] for rows in slice_by_bytes(texts, _SLICE_BYTES))


def _find_isolated_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that the next word's dummy prefix can replace.

    These are interior spaces with no adjacent space or space marker to merge with.
    """
    is_space = data == _SPACE
    is_isolated = is_space.copy()
    is_isolated[1:] &= ~is_space[:-1] & (data[:-1] != _MARKER_END)
    is_isolated[:-1] &= ~is_space[1:]
    is_nonempty = np.diff(offsets) > 0
    is_isolated[offsets[:-1][is_nonempty]] = is_isolated[
        offsets[1:][is_nonempty] - 1
    ] = False
    return is_isolated


register_pickle_by_value(__name__)
