"""Text quality scoring with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it completely. Each chunk passes through byte
embeddings, a convolution, max pooling and a hidden layer to produce a logit. The text's probability
comes from the mean logit of its chunks, so length alone does not affect the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from indicator_mart.llm.workers import (
    enumerate_runs,
    configure_arrow_batch_size,
    slice_by_bytes,
    text_bytes,
)
from indicator_mart.models.batches import register_pickle_by_value
from indicator_mart.sources.scratch import materialize, scratch_scope

# Below 0.5 because dropping a high-quality text costs more than keeping a low-quality one.
MIN_SCORE = 0.3

CHUNK_BYTES = 128
_FILTER_BYTES = 5
_STRIDE = CHUNK_BYTES - _FILTER_BYTES + 1
_PADDING = 256
_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 32

_CHUNKS_PER_BATCH = 32
_BATCH_TEXTS, _BATCH_CHUNKS_PER_TEXT = 48, 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality model.

    Training uses at most ``documents`` labelled texts, with ``chunks`` evenly spaced chunks each.
    The defaults collect up to 32 MiB to the driver, regardless of corpus size. ``noise`` on the
    pooled activations and weight ``decay`` prevent overfitting when labels are scarce.
    """

    documents: int = 8192
    chunks: int = 16
    steps: int = 400
    learning_rate: float = 0.01
    noise: float = 0.5
    decay: float = 0.002


class ByteNetwork(NamedTuple):
    """The weights of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    vote: np.ndarray
    vote_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, using all its bytes. Null counts as empty."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [_score_texts(self, texts[rows]) for rows in slice_by_bytes(texts)]
                )
            )

        return quality(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``, where 1 is high quality.

    Null ids and null labels are ignored, and multiple labels for an id are averaged. With no
    labelled text, the network scores everything 0.5. Training is deterministic for the same rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        sample = _labelled_sample(docs, labels, config)
    rng = np.random.default_rng(0)
    network = init_network(rng)
    if len(sample):
        chunks = np.frombuffer(b"".join(sample["chunks"].to_pylist()), np.uint16)
        chunks = chunks.reshape(len(sample), config.chunks, CHUNK_BYTES)
        _train(network, chunks, sample["quality"].to_numpy(), config, rng)
    return network


def filter_by_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, preserving all columns."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(network.score("text") >= min_score)


def init_network(rng: np.random.Generator) -> ByteNetwork:
    def init_weights(n_rows: int, n_columns: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (n_rows, n_columns)).astype(np.float32)

    fan_in = _FILTER_BYTES * _EMBEDDING_SIZE
    return ByteNetwork(
        embedding=init_weights(_PADDING + 1, _EMBEDDING_SIZE, 1),
        filters=init_weights(fan_in, _FILTERS, fan_in**-0.5),
        # Centre the maximum of a chunk's activations, which are initially standard normal.
        filter_bias=np.full(_FILTERS, -2.3, np.float32),
        hidden=init_weights(_FILTERS, _HIDDEN_UNITS, _FILTERS**-0.5),
        hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        vote=np.zeros(_HIDDEN_UNITS, np.float32),
        vote_bias=np.zeros(1, np.float32),
    )


def loss_and_gradients(
    network: ByteNetwork,
    chunks: np.ndarray,
    labels: np.ndarray,
    noise: np.ndarray | float = 0,
) -> tuple[float, ByteNetwork]:
    """Return the mean cross-entropy loss and its gradients for texts with equal chunk counts."""
    n_texts, chunks_per_text, _ = chunks.shape
    windows, activations = _convolve(network, chunks.reshape(-1, CHUNK_BYTES))
    pooled, hidden, chunk_logits = _forward_head(
        network, activations.max(axis=0) + noise
    )
    logits = chunk_logits.reshape(n_texts, chunks_per_text).mean(axis=1)

    grad_logits = np.repeat(_sigmoid(logits) - labels, chunks_per_text).astype(
        chunk_logits.dtype
    ) / len(chunk_logits)
    grad_hidden = np.outer(grad_logits, network.vote) * (1 - hidden**2)
    grad_pooled = grad_hidden @ network.hidden.T
    # Max pooling propagates gradients only through each filter's argmax window.
    argmax_windows = windows[
        activations.argmax(axis=0), np.arange(len(chunk_logits))[:, None]
    ]
    inputs = network.embedding[argmax_windows].reshape(len(chunk_logits), _FILTERS, -1)
    grad_inputs = (grad_pooled[:, :, None] * network.filters.T).reshape(
        -1, _EMBEDDING_SIZE
    )
    grad_embedding = [
        np.bincount(argmax_windows.ravel(), column, _PADDING + 1)
        for column in grad_inputs.T
    ]
    return np.mean(np.logaddexp(0, logits) - labels * logits), ByteNetwork(
        embedding=np.stack(grad_embedding, axis=1),
        filters=np.einsum("cfi,cf->if", inputs, grad_pooled),
        filter_bias=grad_pooled.sum(axis=0),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        vote=hidden.T @ grad_logits,
        vote_bias=grad_logits.sum(keepdims=True),
    )


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    mean_quality = avg(col("quality").cast("double")).alias("quality")
    valid_labels = labels.groupBy("doc_id").agg(mean_quality).dropna()
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    # Prefilter by hash so few rows reach the limit, which in turn bounds the broadcast size.
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sampled_labels = valid_labels.filter(hash_bucket < 2 * config.documents).orderBy(
        hash_bucket, "doc_id"
    )
    sampled_labels = broadcast(sampled_labels.limit(config.documents))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
            starts = offsets[:-1] + np.linspace(
                0, last_start, config.chunks, dtype=np.int64
            )
            chunks = [
                _extract_chunks(data, *bounds).tobytes()
                for bounds in zip(starts.T, offsets[1:, None])
            ]
            yield batch.drop_columns("text").append_column("chunks", pa.array(chunks))

    schema = texts.drop("text").schema.add("chunks", "binary")
    sample = texts.mapInArrow(sample_chunks, schema).distinct()
    return sample.orderBy("doc_id", "chunks").limit(config.documents).toArrow()


def _train(
    network: ByteNetwork,
    chunks: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train the network in place on mini-batches of chunks, using Adam with learning rate decay."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, config.steps + 1):
        text_idx = rng.integers(len(chunks), size=_BATCH_TEXTS)
        chunk_idx = rng.integers(
            config.chunks, size=(_BATCH_TEXTS, _BATCH_CHUNKS_PER_TEXT)
        )
        noise = config.noise * rng.standard_normal(
            (chunk_idx.size, _FILTERS), np.float32
        )
        batch = chunks[text_idx[:, None], chunk_idx]
        _, gradients = loss_and_gradients(network, batch, labels[text_idx], noise)
        for weights in (network.embedding, network.filters, network.hidden):
            weights *= 1 - config.decay
        lr = config.learning_rate * min(1, 2 * (1 - step / (config.steps + 1)))
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _score_texts(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    # Align the last chunk with the end of its text, so only short texts need padding.
    last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    chunk_counts = 1 + -(-last_start // _STRIDE)
    text_idx, chunk_idx = enumerate_runs(chunk_counts)
    starts = offsets[text_idx] + np.minimum(chunk_idx * _STRIDE, last_start[text_idx])
    ends = offsets[text_idx + 1]
    chunk_logits = np.empty(len(text_idx))
    for batch_start in range(0, len(text_idx), _CHUNKS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        _, activations = _convolve(
            network, _extract_chunks(data, starts[batch_slice], ends[batch_slice])
        )
        chunk_logits[batch_slice] = _forward_head(network, activations.max(axis=0))[-1]
    return _sigmoid(np.bincount(text_idx, chunk_logits, len(texts)) / chunk_counts)


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    chunks = np.full(positions.shape, _PADDING, np.uint16)
    in_bounds = positions < ends[:, None]
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks


def _convolve(
    network: ByteNetwork, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding byte windows and filter activations, indexed by position and chunk."""
    windows = sliding_window_view(chunks.T, _FILTER_BYTES, axis=0)
    inputs = network.embedding.take(windows, axis=0).reshape(-1, len(network.filters))
    return windows, (inputs @ network.filters).reshape(_STRIDE, len(chunks), _FILTERS)


def _forward_head(
    network: ByteNetwork, max_activations: np.ndarray
) -> tuple[np.ndarray, ...]:
    pooled = max_activations + network.filter_bias
    hidden = np.tanh(pooled @ network.hidden + network.hidden_bias)
    return pooled, hidden, hidden @ network.vote + network.vote_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


register_pickle_by_value(__name__)
