"""NumPy routines for a hashed maximum-entropy language model over word slots, applied to one batch of tokens."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tripmill.llm.mixing import MAX_WEIGHTS, cache_aligned_copy
from tripmill.llm.words import expand_ranges

Priors = list[np.ndarray]
Hashes = np.ndarray | None

_BATCH_TOKENS = 1 << 15
_CACHED_TOKENS = 1 << 14
_SHORT_ROW = 8
_MAX_LOGIT = 30
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint32(15)
    values *= np.uint32(0x85EBCA77)
    return values


def _take_rows(
    table: np.ndarray, rows: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    if table.shape[1] > _SHORT_ROW:
        # Wide rows stall on one cache miss at a time. Reading one value per row first prefetches many in parallel.
        table.reshape(-1).take(rows * table.shape[1], mode="wrap")
    # Indices are always in range. "wrap" only avoids the buffered copy of `out` that the default mode makes.
    return table.take(rows, axis=0, out=out, mode="wrap")


def _argsort_by_hash_and_node(hashes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return indices sorted by hash, then node. Uses one packed key for speed, truncating the hash to fit."""
    index_bits = len(nodes).bit_length()
    keys = (
        hashes.astype(np.int64) << int(nodes.max(initial=0)).bit_length() | nodes
    ) << index_bits | np.arange(len(nodes))
    keys.sort()
    return keys & ((1 << index_bits) - 1)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _allocate_padded_columns(count: int, length: int) -> np.ndarray:
    """Allocate columns of float pairs, padded to avoid the cache conflicts of a power-of-two stride."""
    return np.empty((count, length + 72), np.complex64)[:, :length]


class ExpWeights:
    """Exponentiated weights. Multiplying them avoids computing an exponential for each branch of each softmax."""

    def __init__(self, values: np.ndarray):
        self.values = cache_aligned_copy(values)
        self._by_width = {values.shape[1]: self.values}

    def __reduce__(self) -> tuple:
        return ExpWeights, (self.values,)

    def of_first(self, width: int) -> np.ndarray:
        """Return the first `width` branches as a contiguous table, so more rows fit in the CPU cache."""
        if width not in self._by_width:
            self._by_width[width] = cache_aligned_copy(self.values[:, :width])
        return self._by_width[width]


@dataclass(frozen=True)
class MaxEnt:
    """A hierarchical softmax over up to `branches ** levels` slots.

    Each of the `levels` is a small softmax over `branches`, with the branch log frequencies as
    base logits. Each of the `contexts`, given as token lags, adds one of `2 ** hash_bits` weight
    rows, selected by hashing the context tokens and the current tree node. The default contexts
    are the bigram, the trigram, and skip-grams over one and two tokens.

    `words` has two rows: each token's 32-bit hash, which identifies it in contexts, and its coarser class.
    The previous token's class is also a feature, as it is informative even for out-of-vocabulary words.
    If `words` is omitted, the slot is used for both.
    """

    branches: int = 16
    levels: int = 3
    hash_bits: int = 18
    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))

    def __post_init__(self):
        if self.branches < 2 or self.branches % 2 or self.levels < 1:
            raise ValueError(
                "a model needs an even number of branches and at least one level"
            )

    @property
    def slots(self) -> int:
        return self.branches**self.levels

    def grown_to(self, num_slots: int) -> "MaxEnt":
        """Return a copy with enough levels for `num_slots` and about one weight row per node, subject to `MAX_WEIGHTS`."""
        levels = self.levels
        while self.branches**levels < num_slots:
            levels += 1
        num_rows = min(num_slots, MAX_WEIGHTS) // self.branches
        return replace(
            self,
            levels=levels,
            hash_bits=max(self.hash_bits, num_rows.bit_length() - 1),
        )

    def untrained(self) -> np.ndarray:
        return np.zeros((1 << self.hash_bits, self.branches), np.float32)

    def priors(self, masses: np.ndarray) -> Priors:
        """Return each node's branch probabilities by level. Their products along each path are the normalized `masses`."""
        priors = []
        for _ in range(self.levels):
            branch_masses = np.pad(masses, (0, -len(masses) % self.branches)).reshape(
                -1, self.branches
            )
            masses = branch_masses.sum(axis=1)
            priors.append(
                (branch_masses / np.maximum(masses, 1)[:, None]).astype(
                    np.float32, copy=False
                )
            )
        return priors[::-1]

    def _features(
        self, slots: np.ndarray, lengths: np.ndarray, words: Hashes
    ) -> np.ndarray:
        """Hash each token's contexts and the previous token's class. Features never cross text boundaries."""
        positions = expand_ranges(np.zeros_like(lengths), lengths)

        def lag_values(values: np.ndarray, lag: int) -> np.ndarray:
            return (np.roll(values, lag) + 1) * (positions >= lag)

        hashes, classes = (slots, slots) if words is None else words
        lagged_hashes = {
            lag: lag_values(hashes, lag) for lag in set().union(*self.contexts)
        }
        contexts = [
            *([lagged_hashes[lag] for lag in context] for context in self.contexts),
            [lag_values(classes, 1)],
        ]
        features = np.empty((len(contexts), len(slots)), np.uint32)
        for i, context in enumerate(contexts):
            features[i] = _mix_hash(np.array([i + 1], np.uint32))
            for values in context:
                features[i] = _mix_hash(features[i] + values)
        return features

    def _parts(
        self, slots: np.ndarray, level: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield cache-sized slices of tokens, with each token's node and target branch at `level`."""
        for start in range(0, len(slots), _CACHED_TOKENS):
            chunk = slice(start, start + _CACHED_TOKENS)
            child = slots[chunk] // self.branches ** (self.levels - level - 1)
            node = child // self.branches
            yield chunk, node, child - node * self.branches

    def _rows(self, features: np.ndarray, node: np.ndarray, level: int) -> np.ndarray:
        rows = features ^ _mix_hash(node + np.uint32(self.branches**level))
        rows *= _HASH_MULTIPLIER
        rows >>= np.uint32(32 - self.hash_bits)
        return rows.astype(np.intp)

    def _choices(
        self,
        weights: np.ndarray,
        priors: Priors,
        slots: np.ndarray,
        features: np.ndarray,
    ) -> Iterator:
        """Yield the slice, weight row indices, unnormalized scores, their sums and flat target indices per level and chunk.

        Root scores are truncated after the last pair of branches with nonzero mass.
        """
        for level, prior in enumerate(priors):
            width = self.branches if level else self._root_width(priors)
            table = weights.reshape(-1, self._read_width(width))
            prior = prior[:, :width]
            buffer = np.empty((_CACHED_TOKENS, table.shape[1]), np.float32)
            splits_per_row = self.branches // table.shape[1]
            for chunk, node, branch in self._parts(slots, level):
                rows = self._rows(features[:, chunk], node, level)
                first_row, *other_rows = (
                    rows * splits_per_row if splits_per_row > 1 else rows
                )
                scores = _take_rows(table, first_row)
                for row in other_rows:
                    scores += _take_rows(table, row, buffer[: len(node)])
                scores = np.ascontiguousarray(scores[:, :width])
                np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
                scores *= prior.take(
                    node,
                    axis=0,
                    out=buffer[: len(node)] if level else None,
                    mode="clip",
                )
                yield chunk, rows, scores, np.einsum("tb->t", scores), np.arange(
                    0, scores.size, width
                ) + branch

    def _root_width(self, priors: Priors) -> int:
        return int(np.flatnonzero(priors[0]).max(initial=0)) // 2 * 2 + 2

    def _read_width(self, width: int) -> int:
        """Return the smallest width of at least `width` that evenly divides a weight row."""
        return next(
            candidate
            for candidate in range(width, self.branches + 1)
            if self.branches % candidate == 0
        )

    def for_scoring(self, weights: np.ndarray) -> np.ndarray | ExpWeights:
        """Convert trained weights to `ExpWeights`, unless they are large enough that a logit may need clipping."""
        logit_bound = max(weights.max(), -weights.min()) * (len(self.contexts) + 1)
        return ExpWeights(np.exp(weights)) if logit_bound <= _MAX_LOGIT else weights

    def _chances(
        self,
        exp_weights: ExpWeights,
        priors: Priors,
        slots: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        """Compute token probabilities, sharing work between tokens with the same previous word and node.

        Sorting by previous word and slot makes such tokens adjacent at every level, so that word's
        weights and the prior are multiplied once per run.
        """
        is_prev_word_feature = np.array(
            [*(context == (1,) for context in self.contexts), True]
        )
        order = _argsort_by_hash_and_node(
            features[is_prev_word_feature.argmax()], slots // self.branches
        )
        slots, features, probs = (
            slots.take(order),
            features.take(order, axis=1),
            np.ones(len(slots)),
        )
        shared_features = features[is_prev_word_feature]
        features = features[~is_prev_word_feature]
        prev_word_changed = np.any(
            [_run_start_mask(feature) for feature in shared_features], axis=0
        )
        for level, prior in enumerate(priors):
            width = (
                self.branches if level else self._read_width(self._root_width(priors))
            )
            table = exp_weights.of_first(width)
            prior = prior[:, :width]
            buffer = np.empty((_CACHED_TOKENS, width), np.float32)
            for chunk, node, branch in self._parts(slots, level):
                run_starts = np.flatnonzero(
                    prev_word_changed[chunk] | _run_start_mask(node)
                )
                run_nodes = node.take(run_starts)
                scores = prior.take(run_nodes, axis=0, mode="clip")
                for row in self._rows(
                    shared_features[:, chunk].take(run_starts, axis=1), run_nodes, level
                ):
                    scores *= _take_rows(table, row, buffer[: len(row)])
                scores = scores.repeat(np.diff(run_starts, append=len(node)), axis=0)
                for row in self._rows(features[:, chunk], node, level):
                    scores *= _take_rows(table, row, buffer[: len(row)])
                probs[chunk] *= scores.take(
                    np.arange(0, scores.size, width) + branch
                ) / np.einsum("tb->t", scores)
        unsorted_probs = np.empty_like(probs)
        unsorted_probs[order] = probs
        return unsorted_probs

    def log10_chances(
        self,
        weights: np.ndarray | ExpWeights,
        priors: Priors,
        slots: np.ndarray,
        lengths: np.ndarray,
        words: Hashes = None,
    ) -> np.ndarray:
        """Return the log10 probability of each token's slot, given the preceding tokens in its text."""
        features = self._features(slots, lengths, words)
        if isinstance(weights, ExpWeights):
            return np.log10(self._chances(weights, priors, slots, features))
        probs = np.ones(len(slots))
        for chunk, _, scores, sums, target_indices in self._choices(
            weights, priors, slots, features
        ):
            probs[chunk] *= scores.take(target_indices) / sums
        return np.log10(probs)

    def gradients(
        self,
        weights: np.ndarray,
        priors: Priors,
        slots: np.ndarray,
        lengths: np.ndarray,
        words: Hashes = None,
    ) -> Iterator[np.ndarray]:
        """Yield the log-loss gradient of each mini-batch, reflecting any in-place updates to `weights`.

        The output array is reused, so consume each gradient before requesting the next.
        """
        features = self._features(slots, lengths, words)
        num_columns = self.branches // 2
        max_decisions = self.levels * min(len(slots), _BATCH_TOKENS)
        num_root_columns = self._root_width(priors) // 2
        # Viewing weight pairs as complex numbers updates two per operation. One such column fits in the CPU cache.
        all_rows = np.empty((len(features), max_decisions), np.intp)
        all_errors = _allocate_padded_columns(num_columns, max_decisions)
        gradient = np.empty_like(weights)
        paired_gradient = _allocate_padded_columns(num_columns, len(weights))
        column = np.empty(len(weights), np.complex64)
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            offset = 0
            for _, rows, errors, sums, target_indices in self._choices(
                weights, priors, slots[batch], features[:, batch]
            ):
                errors *= (1 / sums)[:, None]
                np.subtract.at(errors.reshape(-1), target_indices, np.float32(1))
                dest = slice(offset, offset + len(target_indices))
                offset = offset + len(target_indices)
                all_rows[:, dest], all_errors[: errors.shape[1] // 2, dest] = (
                    rows,
                    errors.view(np.complex64).T,
                )
            for column_index, errors in enumerate(all_errors):
                # Root-level decisions come first and have no errors in columns beyond the root width.
                valid = slice(
                    0 if column_index < num_root_columns else len(slots[batch]), offset
                )
                column.view(np.uint8).fill(0)
                for rows in all_rows:
                    np.add.at(column, rows[valid], errors[valid])
                paired_gradient[column_index] = column
            gradient.view(np.complex64)[:] = paired_gradient.T
            yield gradient
