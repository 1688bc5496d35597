"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A class-factored
softmax predicts a token's output slot from n-gram and skip-gram features of the preceding words.
The number of slots matches the vocabulary size. The vocabulary is counted exactly and stays a DataFrame:
tasks receive only its size-bounded head and one value per slot. Tail words are hashed to a slot and get
their count from a join. Words that collide in a slot split its probability according to their counts.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)

from tripmill.llm.maxent import MaxEnt
from tripmill.llm.mixing import AdaGrad, train_with_parameter_mixing
from tripmill.llm.rows import unpack_row, utf8, pack_row
from tripmill.llm.words import LOWERCASE_TABLE, Words, lengths_to_offsets
from tripmill.llm.workers import CHUNK_BYTES, chunk_by_bytes, map_texts, prepare_workers
from tripmill.operators.joins import join_skewed
from tripmill.sources.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = b""
HEAD_WORDS = 1 << 18
_MAX_HEAD_WORD_BYTES = 64
_FREQUENT_WORDS = _ENDINGS = 1 << 11
_CHUNK_BYTES = 4 * CHUNK_BYTES

_SCORE_SUMS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "log_slots": pa.float64(),
        "log_counts": pa.float64(),
        "rare": pa.list_(pa.binary()),
    }
)


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the dictionary-encoded token ids, the dictionary, and the number of tokens in each text."""
    words = Words(texts, LOWERCASE_TABLE)
    token_ids, dictionary = words.encode()
    terminated_ids = np.insert(token_ids, words.bounds[1:], len(dictionary))
    return (
        terminated_ids,
        pa.concat_arrays([dictionary, pa.array([END_TOKEN])]),
        words.counts + 1,
    )


def _text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    texts = (text for batch in batches for text in batch[0].to_pylist())
    return chunk_by_bytes(texts, _CHUNK_BYTES, lambda text: len(text) + 8)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the exact `count` of each `token`. Map-side aggregation keeps frequent words from becoming hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token_ids, dictionary, _ in map(_tokenize, _text_chunks(batches)):
            yield pa.record_batch(
                {"token": dictionary, "count": np.bincount(token_ids)}
            )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(utf8()).mapInArrow(
        count_partition, "token binary, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _Head:
    """The most frequent tokens, sorted by descending count."""

    tokens: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, max_words: int) -> "_Head":
        """Select the top frequency buckets that fit entirely in `max_words`, avoiding a full vocabulary sort."""
        bucketed = vocabulary.where(length("token") <= _MAX_HEAD_WORD_BYTES)
        bucketed = bucketed.withColumn("band", floor(8 * log2("count")))
        buckets = sorted(
            bucketed.groupBy("band").agg(count("*")).collect(), reverse=True
        )
        top_buckets = buckets[
            : np.searchsorted(
                np.cumsum([size for _, size in buckets]), max_words, side="right"
            )
        ]
        head = bucketed.where(
            col("band").isin([bucket for bucket, _ in top_buckets])
        ).toArrow()
        head = head.sort_by([("count", "descending"), ("token", "ascending")])
        return cls(head["token"].combine_chunks(), head["count"].to_numpy())

    @cached_property
    def _by_hash(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """The index of distinct hashes, the first token rank per hash, and the ranks of the few colliding tokens."""
        hashes, first_ranks = np.unique(_hash_tokens(self.tokens), return_index=True)
        return (
            pd.Index(hashes),
            first_ranks,
            np.delete(np.arange(len(self.tokens)), first_ranks),
        )

    def ranks(self, tokens: pa.Array, hashes: np.ndarray | None = None) -> np.ndarray:
        """Return each token's rank, or -1 if absent. Candidates from the cached hash index are verified bytewise."""
        index, first_ranks, collision_ranks = self._by_hash
        ranks = np.append(collision_ranks, -1)[
            pc.index_in(tokens, self.tokens.take(collision_ranks))
            .fill_null(-1)
            .to_numpy()
        ]
        positions = index.get_indexer(
            _hash_tokens(tokens) if hashes is None else hashes
        )
        hits = np.flatnonzero(positions >= 0)
        candidates = first_ranks[positions[hits]]
        is_match = pc.equal(tokens.take(hits), self.tokens.take(candidates)).to_numpy(
            zero_copy_only=False
        )
        ranks[hits[is_match]] = candidates[is_match]
        return ranks

    def others(self, vocabulary: DataFrame) -> DataFrame:
        """Return the vocabulary tail: the tokens that are not in the head."""
        if not len(self.counts):
            return vocabulary
        return vocabulary.where(
            (length("token") > _MAX_HEAD_WORD_BYTES)
            | (col("count") < int(self.counts[-1]))
        )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return each token's CRC-32, matching Spark's `crc32`."""
    return np.fromiter(
        map(zlib.crc32, tokens.to_numpy(zero_copy_only=False)), np.uint32
    )


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(tokens, -3).dictionary_encode()
    return _hash_tokens(suffixes.dictionary)[suffixes.indices.to_numpy()] % _ENDINGS


@dataclass(frozen=True)
class _Layout:
    """The word-to-slot mapping. Words with the same suffix get adjacent slots, so they share class weights.

    Each head word has a dedicated slot in `own`, with the most frequent first. Tail words are hashed
    into their suffix bucket's range in `bounds`, which has as many slots as the bucket has tail words.
    """

    own: np.ndarray
    bounds: np.ndarray

    @classmethod
    def with_masses(
        cls, vocabulary: DataFrame, head: _Head
    ) -> tuple["_Layout", np.ndarray]:
        """Return the layout for a vocabulary and the mass (smoothed token count) of each slot."""
        classes = np.where(
            np.arange(len(head.counts)) < _FREQUENT_WORDS,
            0,
            1 + _hash_suffixes(head.tokens),
        )
        head_slots = np.argsort(np.argsort(classes, kind="stable")).astype(np.uint32)

        tail = head.others(vocabulary).withColumn(
            "ending", crc32(substring("token", -3, 3)) % _ENDINGS
        )
        widths = np.ones(_ENDINGS, np.int64)
        for suffix_bucket, n_words in tail.groupBy("ending").agg(count("*")).collect():
            widths[suffix_bucket] = n_words
        bounds = len(head_slots) + lengths_to_offsets(widths)

        slot_ranges = pa.table(
            {"ending": np.arange(_ENDINGS), "first": bounds[:-1], "width": widths}
        )
        tail = tail.join(
            broadcast(vocabulary.sparkSession.createDataFrame(slot_ranges)), "ending"
        )
        slot = (col("first") + crc32("token") % col("width")).cast("int").alias("slot")
        tail_masses = (
            tail.groupBy(slot)
            .agg(F.sum(col("count") + 1).cast("float").alias("mass"))
            .toArrow()
        )
        masses = np.ones(bounds[-1], np.float32)
        masses[head_slots] += head.counts
        for batch in tail_masses.to_batches():
            masses[batch["slot"].to_numpy()] += batch["mass"].to_numpy()
        return cls(head_slots, bounds), masses

    def locate(
        self, tokens: pa.Array, ranks: np.ndarray, hashes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's slot and (hash, word class). Frequent words are their own class; others use their suffix."""
        hashes = _hash_tokens(tokens) if hashes is None else hashes
        suffix_buckets = _hash_suffixes(tokens)
        slots = (
            self.bounds[suffix_buckets] + hashes % np.diff(self.bounds)[suffix_buckets]
        ).astype(np.uint32)
        slots[ranks >= 0] = self.own[ranks[ranks >= 0]]
        return slots, np.stack(
            [
                hashes,
                np.where(
                    (ranks >= 0) & (ranks < _FREQUENT_WORDS), hashes, suffix_buckets
                ),
            ]
        )


def _look_up_tokens(
    tokens: pa.Array, head: _Head, layout: _Layout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's rank, slot and (hash, word class) features."""
    hashes = _hash_tokens(tokens)
    ranks = head.ranks(tokens, hashes)
    return ranks, *layout.locate(tokens, ranks, hashes)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `masses` holds each slot's total count, plus one per token and one for unknown words."""

    shape: MaxEnt
    vocabulary: DataFrame
    head: _Head
    layout: _Layout
    masses: np.ndarray
    weights: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document, replacing `text` with `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the model's log10 probability of the text, and `base_score` is the same under a
        unigram baseline with add-one smoothing. `n_known` counts the in-vocabulary tokens.

        A null or empty text has only the end token, and long texts are not truncated. Out-of-vocabulary
        words have a small nonzero probability. Duplicate rows get identical scores. Other columns, null or
        not, pass through unless an output column has the same name. Empty input produces an empty result.
        """
        spark, maxent = docs.sparkSession, self.shape
        model_state = (
            self.head,
            self.layout,
            self.masses,
            maxent.priors(self.masses),
            maxent.for_scoring(self.weights),
        )
        broadcast_state = spark.sparkContext.broadcast(model_state)

        def score_chunk(texts: list[bytes]) -> pa.Array:
            head, layout, masses, priors, weights = broadcast_state.value
            token_ids, dictionary, lengths = _tokenize(texts)
            ranks, slots, features = _look_up_tokens(dictionary, head, layout)
            offsets = lengths_to_offsets(lengths)
            rare_positions = np.flatnonzero((ranks < 0).take(token_ids))
            log_slots = maxent.log10_chances(
                weights,
                priors,
                slots.take(token_ids),
                lengths,
                features.take(token_ids, axis=1),
            )
            log_slots -= np.log10(masses[slots]).take(token_ids)
            log_counts = np.log10(np.append(head.counts, 0)[ranks] + 1).take(token_ids)
            sums = (
                np.add.reduceat(log_values, offsets[:-1])
                for log_values in (log_slots, log_counts)
            )
            rare_tokens = pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, offsets),
                dictionary.take(token_ids[rare_positions]),
            )
            return pa.StructArray.from_arrays(
                [lengths, *sums, rare_tokens], type=_SCORE_SUMS_TYPE
            )

        df = pack_row(
            docs,
            without=["text"],
            sums=map_texts(spark, score_chunk, _SCORE_SUMS_TYPE, _CHUNK_BYTES),
        )
        df = materialize(
            df.select("row", monotonically_increasing_id().alias("row_id"), "sums.*")
        )
        # The join key can be skewed: a word too long for the head, or rare in training, may still be in most texts.
        rare_df = df.select("row_id", explode("rare").alias("token"))
        # The vocabulary grows with the corpus and is far larger in memory than on disk, so it is not broadcast.
        rare_stats = join_skewed(
            rare_df, self.vocabulary, ["token"], ["row_id"], max_broadcast_bytes=0
        ).groupBy("row_id")
        rare_stats = rare_stats.agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
        df = df.withColumn("rare", F.size("rare")).join(rare_stats, "row_id", "left")
        df = df.fillna({"n_rare": 0, "log_rare": 0.0})
        log_counts = col("log_counts") + col("log_rare")
        return unpack_row(
            df,
            "n_tokens",
            n_known=col("n_tokens") - col("rare") + col("n_rare"),
            base_score=log_counts
            - col("n_tokens")
            * math.log10(self.train_tokens + self.distinct_tokens + 1),
            score=log_counts + col("log_slots"),
        )


def train_language_model(
    docs: DataFrame,
    maxent: MaxEnt = MaxEnt(),
    n_rounds: int = 2,
    learning_rate: float = 0.2,
    head_words: int = HEAD_WORDS,
) -> LanguageModel:
    """Train for one epoch over all tokens in `text`, with each of the `n_rounds` using its own shard of the texts.

    `maxent` sets the minimum model size: its levels and weights grow with the vocabulary.

    Null and empty texts contribute only the end token, and duplicate rows count each time. With no rows,
    all unknown words are equally likely. The weights depend slightly on how `docs` is partitioned.
    """
    vocabulary = materialize(count_tokens(docs))
    head = _Head.of(vocabulary, head_words)
    layout, masses = _Layout.with_masses(vocabulary, head)
    maxent = maxent.grown_to(len(masses))
    n_tokens, vocab_size = vocabulary.agg(F.sum("count"), count("*")).first()
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (head, layout, maxent.priors(masses))
    )

    def train_partition(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        head, layout, priors = broadcast_state.value
        optimizer = AdaGrad(weights, learning_rate, damping=10.0)
        tokens_seen = 0
        for token_ids, dictionary, lengths in map(_tokenize, _text_chunks(batches)):
            _, slots, features = _look_up_tokens(dictionary, head, layout)
            for gradient in maxent.gradients(
                weights,
                priors,
                slots.take(token_ids),
                lengths,
                features.take(token_ids, axis=1),
            ):
                optimizer.step(gradient)
            tokens_seen += len(token_ids)
        return tokens_seen

    weights, shard_id = maxent.untrained(), pmod(xxhash64(utf8()), lit(n_rounds))
    for round_index in range(n_rounds):
        weights = train_with_parameter_mixing(
            docs.where(shard_id == round_index).select(utf8()), weights, train_partition
        )
    broadcast_state.unpersist()
    return LanguageModel(
        maxent, vocabulary, head, layout, masses, weights, n_tokens or 0, vocab_size
    )
