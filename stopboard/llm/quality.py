"""Byte-level quality classifier: a small convolutional network implemented in NumPy.

Each text is split into overlapping chunks. A convolution, max pooling and a dense layer embed each chunk, and mean and
max pooling over the chunk embeddings produce a single probability. Every byte is used and no tokenizer or vocabulary
is required, so the model is language-agnostic.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopboard.llm import arrays, corpus
from stopboard.llm.labelled import Adam, LabelledSample, draw_stratified_sample, sigmoid

ROWS_PER_LABEL = 3000
BYTES_PER_LABEL = 12 * 2**20
TRAINING_STEPS = 240

CHUNK_BYTES, CHUNK_STRIDE = 128, 120
_FILTER_BYTES, _FILTERS, _HIDDEN = 3, 32, 16
_TEXTS_PER_STEP, _LEARNING_RATE = 24, 0.02
_BLOCK_BYTES = 4 * 2**20
# Convolution batch size, chosen so that the activations fit in the CPU cache.
_CHUNKS_PER_STEP = 32


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and the row offsets of each text.

    The last chunk is aligned to the end of its text, and texts shorter than a chunk are padded.
    """
    data, offsets = arrays.flatten_bytes(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = np.minimum(
        arrays.concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        last_starts[text_indices],
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        offsets[text_indices] + starts
    ]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = arrays.PAD_BYTE
    return chunks, arrays.lengths_to_offsets(counts)


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. `filters[i, b, f]` is the contribution of byte `b` at window position `i` to filter `f`."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialise a network that predicts probability 0.5 for every text."""
        return cls(
            rng.normal(0, 0.1, (_FILTER_BYTES, 256, _FILTERS)).astype(np.float32),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            np.zeros(_HIDDEN),
            np.zeros(2 * _HIDDEN),
            np.zeros(1),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def predict(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = split_into_chunks(texts)
        pooled = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in _split_into_batches(chunks)]
        )
        return self._combine(pooled, offsets)[-1]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the summed cross-entropy loss, in the same order as `parameters`."""
        chunks, offsets = split_into_chunks(texts)
        activations = map(self._convolve, _split_into_batches(chunks))
        pooled_batches = [
            (maxima := batch.max(axis=0), (batch == maxima).argmax(axis=0))
            for batch in activations
        ]
        pooled, max_positions = map(np.concatenate, zip(*pooled_batches))
        chunk_embeddings, text_embeddings, probabilities = self._combine(
            pooled, offsets
        )

        counts = np.diff(offsets)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        grad_logits = probabilities - labels
        is_max = chunk_embeddings == text_embeddings[text_indices, _HIDDEN:]
        max_pool_weights = is_max / np.add.reduceat(is_max, offsets[:-1])[text_indices]
        logit_jacobian = (
            self.output[:_HIDDEN] / counts[text_indices, None]
            + self.output[_HIDDEN:] * max_pool_weights
        )
        grad_hidden = (
            grad_logits[text_indices, None] * logit_jacobian * (1 - chunk_embeddings**2)
        )
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        argmax_bytes = (
            np.take_along_axis(chunks, max_positions + i, axis=1).astype(np.intp)
            for i in range(_FILTER_BYTES)
        )
        grad_filters = [
            np.bincount(
                (byte * _FILTERS + np.arange(_FILTERS)).ravel(),
                grad_pooled,
                256 * _FILTERS,
            )
            for byte in argmax_bytes
        ]
        return [
            np.reshape(grad_filters, self.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ text_embeddings,
            grad_logits.sum(keepdims=True),
        ]

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by (window, chunk, filter)."""
        bytes_by_position = chunks.T.astype(np.intp, order="C")
        n_windows = CHUNK_BYTES - _FILTER_BYTES + 1
        activations = self.filters[0].take(bytes_by_position[:n_windows], axis=0)
        for position in range(1, _FILTER_BYTES):
            activations += self.filters[position].take(
                bytes_by_position[position : position + n_windows], axis=0
            )
        return activations

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunk embeddings, text embeddings and per-text probabilities."""
        chunk_embeddings = np.tanh(pooled @ self.hidden + self.hidden_bias)
        mean = (
            np.add.reduceat(chunk_embeddings, offsets[:-1]) / np.diff(offsets)[:, None]
        )
        text_embeddings = np.hstack(
            [mean, np.maximum.reduceat(chunk_embeddings, offsets[:-1])]
        )
        return (
            chunk_embeddings,
            text_embeddings,
            sigmoid((text_embeddings * self.output).sum(axis=1) + self.output_bias),
        )


def _split_into_batches(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNKS_PER_STEP]
        for start in range(0, len(chunks), _CHUNKS_PER_STEP)
    ]


def fit(
    sample: LabelledSample, steps: int = TRAINING_STEPS, seed: int = 0
) -> ByteNetwork:
    """Train on class-balanced batches, then add the prior log odds to the output bias to correct for the balancing.

    If either class is missing, the network predicts only the smoothed class prior.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    optimiser = Adam(network.parameters)
    indices_by_label = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    for step in range(steps if all(map(len, indices_by_label)) else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in indices_by_label]
        )
        gradients = network.gradients(
            sample.texts.take(batch_indices), sample.labels[batch_indices]
        )
        optimiser.step(gradients, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))
    return replace(network, output_bias=network.output_bias + sample.prior_logit)


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = ROWS_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
) -> ByteNetwork:
    """Train on a bounded sample from `draw_stratified_sample`. `labels` has `doc_id` and `label` (1 for good quality)."""
    return fit(draw_stratified_sample(docs, labels, rows_per_label, bytes_per_label))


def predict_probability(network: ByteNetwork) -> Column:
    """Return the probability that a row's full `text` is good quality. Null is treated as empty (one padding chunk)."""

    @F.arrow_udf("DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        blocks = arrays.slice_by_size(pc.binary_length(texts).to_numpy(), _BLOCK_BYTES)
        return pa.array(
            np.concatenate(
                [np.empty(0), *(network.predict(texts[block]) for block in blocks)]
            )
        )

    return predict(F.expr(corpus.TEXT).cast("binary"))


def score(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return `doc_id` and `score` for every row, including null or duplicate ids. The score depends only on the text."""
    return docs.select(
        F.expr(corpus.DOC_ID).alias("doc_id"),
        predict_probability(network).alias("score"),
    )


def filter_by_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float
) -> DataFrame:
    """Return the rows scoring at least `threshold`, unchanged and including duplicates."""
    return docs.where(predict_probability(network) >= threshold)
