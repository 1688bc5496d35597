"""A linear quality classifier with hashed features, trained on the posterior labels of heuristic labellers.

Its features are words and word shapes rather than the heuristics, so it can also score texts on
which all labellers abstain. Once trained, it scores a new corpus in a single pass.
"""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tripmill.llm.mixing import AdaGrad, train_with_parameter_mixing
from tripmill.llm.rows import utf8
from tripmill.llm.weak_labels import (
    LABELLERS,
    LabelModel,
    classify_characters,
    lag_word_values,
    sigmoid,
    with_votes,
)
from tripmill.llm.words import CASE_PRESERVING_TABLE, Words
from tripmill.llm.workers import CHUNK_BYTES, chunk_by_bytes, map_texts
from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.scratch import materialize, materialized

MAX_TRAINING_TEXTS = 20_000
_STEPS_PER_BATCH = 4


def _features(words: Words, num_weights: int) -> np.ndarray:
    """Return three hashed feature indices per word: its spelling, its shape, and the transition from the previous word."""
    codes, vocabulary = words.encode()
    char_classes, class_union = classify_characters(words)
    word_hashes = np.fromiter(map(zlib.crc32, vocabulary.to_pylist()), np.int64)[codes]
    shapes = np.minimum((words.ends - words.starts) // 4, 7)
    for class_bits in (
        class_union,
        char_classes[words.starts],
        char_classes[words.ends - 1],
    ):
        shapes = shapes << 5 | class_bits
    transitions = (shapes << 18 | lag_word_values(words, shapes)) << 1 | (
        word_hashes == lag_word_values(words, word_hashes)
    )
    feature_keys = (
        np.stack([word_hashes, shapes, transitions]) << 2 | np.arange(3)[:, None]
    )
    return (
        (feature_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    ).view(np.int64) % num_weights


def _chances(weights: np.ndarray, words: Words, features: np.ndarray) -> np.ndarray:
    """Return the probability that each text is high quality, averaging weights over its words to normalize for length."""
    return sigmoid(
        words.sum_by_text(weights[features].sum(axis=0)) / np.maximum(words.counts, 1)
    ) * (words.counts > 0)


def _run_gradient_descent(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> int:
    optimizer = AdaGrad(weights, rate=1.0, damping=0.01)
    num_examples = 0
    examples = (
        (row["text"], row["label"]) for batch in batches for row in batch.to_pylist()
    )
    for chunk in chunk_by_bytes(
        examples, CHUNK_BYTES // 2, lambda example: len(example[0])
    ):
        texts, labels = zip(*chunk, strict=True)
        words = Words(texts, CASE_PRESERVING_TABLE)
        features = _features(words, len(weights))
        for _ in range(_STEPS_PER_BATCH):
            errors = (_chances(weights, words, features) - labels) / np.maximum(
                words.counts, 1
            )
            optimizer.step(
                np.bincount(
                    features.ravel(),
                    np.tile(errors[words.owners], 3),
                    minlength=len(weights),
                )
            )
        num_examples += len(texts)
    return num_examples


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the trained classifier weights."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability that `text` is high quality, and `kept`, whether it is at least `threshold`.

        Null texts and texts without words score 0. Long texts are not truncated. Duplicate rows get
        the same score. Other columns, including nulls, pass through unless an output column has the
        same name. Empty input returns an empty DataFrame.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: list[bytes]) -> np.ndarray:
            words = Words(texts, CASE_PRESERVING_TABLE)
            return _chances(
                broadcast_weights.value,
                words,
                _features(words, len(broadcast_weights.value)),
            )

        scored = docs.withColumn(
            "score", map_texts(docs.sparkSession, score_batch, pa.float64())
        )
        return scored.withColumn("kept", col("score") >= threshold)


def train_quality_classifier(
    docs: DataFrame,
    labellers: Mapping[str, tuple[int, str]] = LABELLERS,
    max_training_texts: int = MAX_TRAINING_TEXTS,
    hash_bits: int = 18,
    num_epochs: int = 3,
) -> QualityClassifier:
    """Fit the label model on the votes for all distinct texts, then train the classifier on its posteriors.

    The classifier trains on a sample of at most `max_training_texts` texts, those with the smallest
    hashes. Both steps deduplicate by text and treat null text as empty. If the input is empty, the
    resulting classifier scores every text with words as 0.5.
    """
    texts = docs.select(utf8().alias("text"), xxhash64(utf8()).alias("content"))
    votes = materialize(with_votes(texts, labellers).drop("text").distinct())
    pattern_counts = sorted(votes.groupBy("votes").count().collect())
    counts = np.array([count for _, count in pattern_counts])
    label_model = LabelModel.fit(
        np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, len(labellers)
        ),
        counts,
    )

    # Hashes are uniformly distributed, so prefiltering to twice the target fraction of their range keeps the sort small.
    fraction = 2 * max_training_texts / max(counts.sum(), 1)
    sample = (
        votes.filter(col("content") <= (fraction - 0.5) * 2.0**64)
        .orderBy("content")
        .limit(max_training_texts)
    )
    sample = materialize(
        sample.select("content", label_model.posterior(col("votes")).alias("label"))
    )
    weights = np.zeros(1 << hash_bits, np.float32)
    examples = (
        texts.join(broadcast_if_small(sample), "content")
        .distinct()
        .sortWithinPartitions("content")
    )
    with materialized(examples) as examples:
        for _ in range(num_epochs):
            weights = train_with_parameter_mixing(
                examples, weights, _run_gradient_descent
            )
    return QualityClassifier(label_model, weights)
