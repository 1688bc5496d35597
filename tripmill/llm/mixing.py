"""Distributed gradient descent by iterative parameter mixing.

In each pass, every task trains on its own partition from the same initial weights, and the weight
deltas are averaged (McDonald, Hall and Mann, "Distributed training strategies for the structured
perceptron"). The models use feature hashing, so the weights have a fixed size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.llm.workers import prepare_workers

MAX_WEIGHTS = 1 << 26
_NUM_BLOCKS = 64
_CACHED_WEIGHTS = 1 << 16
_CACHE_LINE = 64
_DELTA_SCHEMA = "block bigint, examples bigint, change binary"


def cache_aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so a row of 16 weights never spans two cache lines."""
    buffer = np.empty(values.nbytes + _CACHE_LINE, np.uint8)
    aligned = (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][: values.nbytes]
        .view(values.dtype)
        .reshape(values.shape)
    )
    aligned[...] = values
    return aligned


class AdaGrad:
    """AdaGrad optimizer with per-weight learning rate decay. `damping` limits updates to rare features."""

    def __init__(self, weights: np.ndarray, rate: float, damping: float):
        self.weights = weights
        self._rate = np.float32(rate)
        self._squares = np.full_like(weights, damping)

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights in place, in chunks so that intermediate values stay in the CPU cache."""
        rows_per_chunk = max(1, _CACHED_WEIGHTS // gradient[0].size)
        for start in range(0, len(gradient), rows_per_chunk):
            chunk = slice(start, start + rows_per_chunk)
            grad = gradient[chunk]
            sum_squares = self._squares[chunk]
            weights = self.weights[chunk]
            update = grad * grad
            sum_squares += update
            np.multiply(self._rate, grad, out=update)
            update /= np.sqrt(sum_squares)
            weights -= update


def _make_delta_batch(
    block: int, num_examples: int, delta: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": [block],
            "examples": [num_examples],
            "change": [delta.astype("<f2").tobytes()],
        }
    )


def _average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sums, example_counts = {}, {}
    for batch in batches:
        for block, num_examples, delta in zip(*batch.to_pydict().values(), strict=True):
            weighted_sums[block] = weighted_sums.get(
                block, 0
            ) + num_examples * np.frombuffer(delta, "<f2").astype(np.float64)
            example_counts[block] = example_counts.get(block, 0) + num_examples
    for block, total in weighted_sums.items():
        yield _make_delta_batch(
            block, example_counts[block], total / example_counts[block]
        )


def train_with_parameter_mixing(
    df: DataFrame,
    weights: np.ndarray,
    train_fn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], int],
) -> np.ndarray:
    """Run one training pass over `df` and return the updated weights.

    `train_fn` updates a copy of the weights from one task's batches and returns its example count,
    which weights that task in the average. Deltas are serialized as float16 and averaged per block
    in a shuffle, so the driver collects only one set regardless of the number of tasks.
    """
    if weights.size > MAX_WEIGHTS:
        raise ValueError(
            f"at most {MAX_WEIGHTS} weights can be sent to every task, not {weights.size}"
        )
    prepare_workers(df.sparkSession)
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = cache_aligned_copy(broadcast_weights.value)
        if num_examples := train_fn(local_weights, batches):
            for block, delta in enumerate(
                np.array_split(
                    (local_weights - broadcast_weights.value).ravel(), _NUM_BLOCKS
                )
            ):
                yield _make_delta_batch(block, num_examples, delta)

    mean_deltas = (
        df.mapInArrow(train_partition, _DELTA_SCHEMA)
        .repartition("block")
        .mapInArrow(_average_deltas, _DELTA_SCHEMA)
        .collect()
    )
    broadcast_weights.unpersist()
    updated_weights = weights.copy()
    blocks = np.array_split(updated_weights.reshape(-1), _NUM_BLOCKS)
    for block, _, delta in mean_deltas:
        blocks[block] += np.frombuffer(delta, "<f2")
    return updated_weights
