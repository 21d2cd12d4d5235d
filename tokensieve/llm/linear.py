"""Shared utilities for linear text models: feature hashing, bounded training samples and the optimizer."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tokensieve.llm.arrays import lengths_to_offsets, chunk_slices, unpack_strings
from tokensieve.llm.rows import text_or_empty
from tokensieve.sources.scratch import materialize, scratch_scope

HASH_BITS = 20
CHUNK_BYTES = 1 << 17
LEARNING_RATE = 0.8
# Adam's epsilon. Adam normalizes step sizes across weights, so a large value damps updates for rare features.
DAMPING = 0.3


class Features(NamedTuple):
    """Hashed features for a batch of samples. Sample i has ``slots[offsets[i]:offsets[i + 1]]``, with duplicates."""

    slots: np.ndarray
    offsets: np.ndarray

    @classmethod
    def hashed(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Features":
        return cls((hashes >> 64 - HASH_BITS).astype(np.int32), offsets)

    @classmethod
    def stack(cls, batches: Iterable["Features"]) -> "Features":
        batches = [cls(np.zeros(0, np.int32), np.zeros(1, np.int64)), *batches]
        counts = np.concatenate([np.diff(batch.offsets) for batch in batches])
        return cls(
            np.concatenate([batch.slots for batch in batches]),
            lengths_to_offsets(counts),
        )

    def only(self, slot_mask: np.ndarray) -> "Features":
        selected_indices = np.flatnonzero(slot_mask.take(self.slots))
        return Features(
            self.slots.take(selected_indices),
            selected_indices.searchsorted(self.offsets),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each sample."""
        totals = np.add.reduceat(
            np.append(weights.take(self.slots), np.float32(0)),
            self.offsets[:-1],
            dtype=float,
        )
        return np.where(np.diff(self.offsets) > 0, totals, 0)

    def gradient(self, output_grads: np.ndarray, num_weights: int) -> np.ndarray:
        """Return the gradient with respect to the weights, given the gradient with respect to ``sums``."""
        return np.bincount(
            self.slots, np.repeat(output_grads, np.diff(self.offsets)), num_weights
        )


def iter_text_chunks(texts: pa.Array) -> Iterable[pa.Array]:
    return (
        texts[chunk] for chunk in chunk_slices(unpack_strings(texts)[1], CHUNK_BYTES)
    )


def find_byte_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the byte runs where ``mask`` is True. Runs never cross text boundaries."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(mask.take(boundaries[:-1]))
    return boundaries.take(runs), boundaries.take(runs + 1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_weights(
    features: Features,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_bias: float,
    num_steps: int,
    l2_penalty: float,
    scale: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Minimize a loss using Adam with L2 regularization, and return the per-slot weights and the bias.

    A sample's logit is the bias plus its ``scale`` times the sum of its feature weights. ``loss_grad_fn`` returns the
    gradient of the loss with respect to the logits.
    """
    is_used = np.bincount(features.slots, minlength=1 << HASH_BITS) > 0
    features = features._replace(slots=(np.cumsum(is_used) - 1).take(features.slots))
    params = np.append(np.zeros(is_used.sum(), np.float32), np.float32(initial_bias))
    weights = params[:-1]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        logit_grads = loss_grad_fn(scale * features.sums(weights) + params[-1])
        grad = np.append(
            features.gradient(scale * logit_grads, len(weights)) + l2_penalty * weights,
            logit_grads.sum(),
        )
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        step_size = (
            LEARNING_RATE
            * (1 - step / (num_steps + 1))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + DAMPING)
        )
        params -= step_size * first_moment / (1 - 0.8**step)
    dense_weights = np.zeros(1 << HASH_BITS, np.float32)
    dense_weights[is_used] = weights
    return dense_weights, float(params[-1])


def training_sample(
    docs: DataFrame, key: Column, targets_df: DataFrame, max_docs: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and their targets by key hash, up to ``max_docs`` keys and ``max_bytes`` of text.

    ``targets_df`` has one ``target`` per ``key``. Keys whose texts exceed a tenth of ``max_bytes`` are skipped.
    """
    sort_keys = xxhash64("key"), "key"
    with scratch_scope():
        sampled_targets_df = broadcast(targets_df.orderBy(*sort_keys).limit(max_docs))
        labeled_df = materialize(
            docs.select(key.alias("key"), text_or_empty().alias("text")).join(
                sampled_targets_df, "key"
            )
        )
        sizes_df = labeled_df.groupBy("key").agg(
            F.sum(octet_length("text") + 16).alias("bytes")
        )
        cumulative_df = sizes_df.where(col("bytes") <= max_bytes / 10).select(
            "key", F.sum("bytes").over(Window.orderBy(*sort_keys)).alias("filled")
        )
        sample = (
            labeled_df.join(
                broadcast(cumulative_df.where(col("filled") <= max_bytes)), "key"
            )
            .toArrow()
            .sort_by("filled")
        )
    return sample["text"].combine_chunks(), sample["target"].to_numpy().astype(float)
