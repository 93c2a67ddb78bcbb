"""Language identification using kernel ridge regression with a string kernel.

The kernel of two texts is the number of character n-grams of length 1 to 4 that they share,
normalized so that self-similarity is 1. Following the Nystroem method, a text's features are its
kernel values against a few hundred landmark texts, and a one-vs-rest regression is fitted per
language. Executors accumulate the normal equations, whose size is set by the number of landmarks.

The kernel is linear in the n-gram presence features, so the fitted landmarks collapse into a single
weight matrix and a batch of texts is scored with one matrix multiplication.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    isnotnull,
    lit,
    pmod,
    rlike,
    row_number,
    struct,
    when,
    xxhash64,
)

from indicator_mart.llm.workers import (
    distinct,
    objects,
    cache_per_worker,
    configure_arrow_batch_size,
)
from indicator_mart.models.batches import register_pickle_by_value
from indicator_mart.operators.joins import lookup_join
from indicator_mart.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 20
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_MAX_MATRIX_CELLS = 2_000_000
_NGRAMS_PER_BATCH = 8192
_CHARS_PER_BATCH = 262_144
_NUM_TRAINING_TASKS = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``documents`` texts are sampled, split evenly across languages.

    Of those, ``landmarks`` texts, also split evenly, are collected to the driver for the solve.
    Both should be well above the number of languages.
    """

    documents: int = 8192
    landmarks: int = 384
    ridge: float = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights for each hashed n-gram in the landmark vocabulary."""

    languages: Sequence[str]
    grams: np.ndarray
    weights: np.ndarray

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Predict the language of the full text, as a struct of ``lang`` and ``score`` (0 to 1).

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model is
        empty. Ties between languages are broken alphabetically.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not len(self.languages):
            return undetermined
        configure_arrow_batch_size(spark)
        get_model = cache_per_worker(spark, lambda: self)

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = get_model()
            matrices = _presence_matrices(
                map(gram_set, objects(texts.fill_null(""))), model.grams
            )
            scores = np.vstack([presence @ model.weights for presence in matrices])
            best_lang = pa.array(model.languages).take(scores.argmax(axis=1))
            best_score = pa.array(scores.max(axis=1).clip(0, 1), pa.float64())
            return pa.StructArray.from_arrays(
                [best_lang, best_score], ["lang", "score"]
            )

        return when(_has_letter(text), predict_language(text)).otherwise(undetermined)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on ``(text, lang)``, ignoring rows with no label or no letters.

    Duplicate rows count once, and training is deterministic.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            _stratified_sample(docs, config.documents), "language-sample"
        )
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                [], np.empty(0, np.uint32), np.empty((0, 0), np.float32)
            )
        landmark_rows = (
            sample.orderBy("rank", "lang").select("grams").take(config.landmarks)
        )
        landmarks = _Landmarks(
            [np.frombuffer(row.grams, np.uint32) for row in landmark_rows]
        )
        normal_matrix, rhs = _normal_equations(sample, landmarks, languages)

    landmark_kernel = np.vstack(
        list(landmarks.kernels(_decode_ngram_sets(row.grams for row in landmark_rows)))
    )
    dual_coefs = np.linalg.lstsq(
        normal_matrix + config.ridge * landmark_kernel, rhs, rcond=1e-10
    )[0]
    weights = np.vstack([block @ dual_coefs for _, block in landmarks.blocks()])
    return LanguageModel(languages, landmarks.grams, weights.astype(np.float32))


def gram_set(text: str, window: int = _CHARS_PER_BATCH) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the lowercased, space-padded text.

    The text is hashed in overlapping windows, so the working arrays do not grow with its length.
    """
    text, ngrams = f" {text.lower()} ", []
    for start in range(0, len(text), window):
        chunk = text[start : start + window + _MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + code_points[offset:]) * _GOLDEN_RATIO
            ngrams.append(hashes >> (32 - _HASH_BITS))
        ngrams = [distinct(np.concatenate(ngrams))]
    return ngrams[0]


class _Landmarks:
    """A bit-packed matrix recording which n-grams occur in each landmark."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]):
        self.grams = distinct(np.concatenate(ngram_sets))
        self.scales = np.array(
            [len(ngrams) ** -0.5 for ngrams in ngram_sets], np.float32
        )
        self.bits = np.zeros((len(self.grams), -(-len(ngram_sets) // 8)), np.uint8)
        for i, ngrams in enumerate(ngram_sets):
            self.bits[np.searchsorted(self.grams, ngrams), i // 8] |= 128 >> i % 8

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the normalized n-gram by landmark matrix as (row slice, block) pairs."""
        for start in range(0, len(self.grams), _NGRAMS_PER_BATCH):
            span = slice(start, start + _NGRAMS_PER_BATCH)
            yield span, np.unpackbits(
                self.bits[span], axis=1, count=len(self.scales)
            ) * self.scales

    def kernels(self, ngram_sets: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between the n-gram sets and the landmarks, in row batches."""
        for presence in _presence_matrices(ngram_sets, self.grams):
            yield sum(
                presence[:, span] @ block for span, block in self.blocks()
            ).astype(np.float64)


def _presence_matrices(
    ngram_sets: Iterator[np.ndarray], vocab: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batched presence matrices over ``vocab``, each row normalized by its full set's norm."""
    column_index = np.full(2**_HASH_BITS, len(vocab), np.int32)
    column_index[vocab] = np.arange(len(vocab))
    while batch := list(islice(ngram_sets, max(1, _MAX_MATRIX_CELLS // len(vocab)))):
        presence = np.zeros((len(batch), len(vocab) + 1), np.float32)
        for row, ngrams in zip(presence, batch):
            row[column_index.take(ngrams)] = len(ngrams) ** -0.5
        yield presence[:, :-1]


def _decode_ngram_sets(buffers) -> Iterator[np.ndarray]:
    return (np.frombuffer(buffer, np.uint32) for buffer in buffers)


def _has_letter(text: Column | str) -> Column:
    return rlike(text, lit(r"\p{L}"))


def _stratified_sample(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample distinct texts evenly by language, with their ``grams`` and per-language ``rank``."""
    labelled = docs.filter(isnotnull("lang") & _has_letter("text"))
    labelled = labelled.select("lang", "text", xxhash64("text").alias("lot"))
    counts = labelled.groupBy("lang").agg(count_distinct("lot").alias("texts"))
    counts = materialize(counts, "languages")
    docs_per_lang = max(1, sample_size // max(1, counts.count()))

    @arrow_udf("binary")
    def encode_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [gram_set(text).tobytes() for text in objects(texts)], pa.binary()
        )

    # Prefilter so that only slightly more than each language's quota is shuffled and ranked.
    is_candidate = pmod("lot", "texts") < 1.1 * docs_per_lang + 10
    candidates = lookup_join(labelled, counts, "lang").filter(is_candidate)
    candidates = candidates.select(
        "lang", "lot", encode_ngrams("text").alias("grams")
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= docs_per_lang)


def _normal_equations(
    sample: DataFrame, landmarks: _Landmarks, languages: Sequence[str]
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample-by-landmark kernel matrix K and one-hot labels Y."""
    get_landmarks = cache_per_worker(sample.sparkSession, lambda: landmarks)
    num_landmarks = len(landmarks.scales)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches:
            kernels = np.vstack(
                list(
                    get_landmarks().kernels(_decode_ngram_sets(objects(batch["grams"])))
                )
            )
            one_hot = objects(batch["lang"])[:, None] == np.array(languages, object)
            sums += kernels.T @ np.hstack([kernels, one_hot])
        yield pa.record_batch([pa.array([sums.tobytes()])], ["sums"])

    ordered = sample.repartition(_NUM_TRAINING_TASKS, "lot").sortWithinPartitions(
        "lot", "lang"
    )
    partials = (
        ordered.coalesce(_NUM_TRAINING_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return np.hsplit(
        sum(np.frombuffer(row.sums) for row in partials).reshape(num_landmarks, -1),
        [num_landmarks],
    )


register_pickle_by_value(__name__)
