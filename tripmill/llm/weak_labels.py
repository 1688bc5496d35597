"""Weak supervision for text quality: combine heuristic labellers without manual annotation.

Each labeller votes good or bad on a text, or abstains. Expectation-maximisation (EM) estimates each
labeller's accuracy and the class prior from their agreement, following Dawid and Skene. Fitting only
needs the text count per vote pattern, and the number of patterns stays small at any corpus size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, tanh, when

from tripmill.llm.words import CASE_PRESERVING_TABLE, Words
from tripmill.llm.workers import map_texts

GOOD, BAD = 1, -1
# Each labeller either votes or abstains, so this caps the number of vote patterns at 65,536.
MAX_LABELLERS = 16

# Each labeller is a vote and the SQL predicate over `SIGNALS` that triggers it. The predicates overlap intentionally.
LABELLERS = {
    "symbols": (BAD, "symbols > 0.2"),
    "shouting": (BAD, "shouted > 0.4"),
    "mangled": (BAD, "plain < 0.6"),
    "stutter": (BAD, "stutter > 0.2"),
    "repetitive": (BAD, "echoed > 0.3"),
    "dominated": (BAD, "top_word > 0.3 AND words >= 15"),
    "monotonous": (BAD, "rhythm < 0.1 AND words >= 15"),
    "fluent": (GOOD, "plain > 0.8 AND echoed < 0.2"),
    "varied": (GOOD, "rhythm > 0.25"),
    "sentences": (GOOD, "sentences BETWEEN 0.03 AND 0.4 AND stutter < 0.1"),
}

# In order: the word count, then the fraction of words that contain a symbol; start with two uppercase letters;
# are plain (alphabetic, with at most one trailing punctuation mark); repeat the previous word; repeat any of the
# previous four; are the text's most frequent word; are plain and alternate between short and long; are plain and
# follow a plain word that ends a sentence.
SIGNALS = (
    "words",
    "symbols",
    "shouted",
    "plain",
    "stutter",
    "echoed",
    "top_word",
    "rhythm",
    "sentences",
)

LOWER, UPPER, DIGIT, MARK, SYMBOL = 1, 2, 4, 8, 16
_CLASS_CHARACTERS = {
    0: " ",
    LOWER: ascii_lowercase,
    UPPER: ascii_uppercase,
    DIGIT: digits,
    MARK: ".,;:?!'\"()-",
}
# Non-ASCII bytes are treated as lowercase letters.
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, chars in _CLASS_CHARACTERS.items()
            if chr(byte) in chars
        ),
        LOWER if byte > 127 else SYMBOL,
    )
    for byte in range(256)
)


def classify_characters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of each byte and a bitmask of the classes in each word."""
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    return byte_classes, np.bitwise_or.reduceat(byte_classes, words.starts)


def lag_word_values(words: Words, values: np.ndarray, offset: int = 1) -> np.ndarray:
    """Lag per-word values by `offset` words within each text, padding with zeros."""
    return np.roll(values, offset) * (
        np.arange(len(values)) - offset >= words.bounds[words.owners]
    )


def _compute_signals(texts: list[bytes]) -> pa.Array:
    words = Words(texts, CASE_PRESERVING_TABLE)
    byte_classes, word_classes = classify_characters(words)
    codes = words.encode()[0] + 1
    is_plain = (
        (word_classes & (DIGIT | SYMBOL) == 0)
        & (word_classes & (LOWER | UPPER) > 0)
        & (byte_classes[words.ends - 2] != MARK)
    )
    is_short = words.ends - words.starts <= 3
    ends_sentence = is_plain & np.isin(words.data[words.ends - 1], list(b".?!"))
    lag_matches = [
        codes == lag_word_values(words, codes, offset) for offset in range(1, 5)
    ]
    signal_masks = {
        "symbols": word_classes & SYMBOL > 0,
        "shouted": (byte_classes[words.starts] == UPPER)
        & (byte_classes[words.starts + 1] == UPPER),
        "plain": is_plain,
        "stutter": lag_matches[0],
        "echoed": np.logical_or.reduce(lag_matches),
        "rhythm": is_plain
        & lag_word_values(words, is_plain)
        & (is_short != lag_word_values(words, is_short)),
        "sentences": is_plain & lag_word_values(words, ends_sentence),
    }
    counts = {name: words.sum_by_text(mask) for name, mask in signal_masks.items()}
    text_word_ids = (
        pa.array(words.owners << 32 | codes).dictionary_encode().indices.to_numpy()
    )
    counts["top_word"] = np.zeros(len(texts), np.int64)
    np.maximum.at(
        counts["top_word"], words.owners, np.bincount(text_word_ids)[text_word_ids]
    )
    fractions = (counts[name] / np.maximum(words.counts, 1) for name in SIGNALS[1:])
    return pa.StructArray.from_arrays([words.counts.astype(float), *fractions], SIGNALS)


def with_votes(
    docs: DataFrame, labellers: Mapping[str, tuple[int, str]] = LABELLERS
) -> DataFrame:
    """Add a `votes` array with each labeller's vote on `text`. Input column names must not collide with `SIGNALS`."""
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(
            f"at most {MAX_LABELLERS} labellers can vote, not {len(labellers)}"
        )
    signals = map_texts(
        docs.sparkSession,
        _compute_signals,
        pa.struct(dict.fromkeys(SIGNALS, pa.float64())),
    )
    votes = array(
        *(
            when(expr(condition), vote).otherwise(0)
            for vote, condition in labellers.values()
        )
    )
    return (
        docs.withColumn("signals", signals)
        .select("*", "signals.*")
        .select(*docs.columns, votes.alias("votes"))
    )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        prior_accuracy: float = 0.8,
        tolerance: float = 1e-9,
    ) -> "LabelModel":
        """Run EM to convergence on vote patterns (one per row) and their text counts.

        Each labeller is smoothed with two pseudo-votes at `prior_accuracy`. This breaks the symmetry
        between the classes and keeps accuracy defined for a labeller that always abstains.
        """
        model = cls(0.5, np.full(patterns.shape[1], prior_accuracy))
        vote_counts = counts @ np.abs(patterns)
        while True:
            p_good = sigmoid(
                _log_odds(model.good_share) + patterns @ _log_odds(model.accuracies)
            )
            expected_correct = (counts * p_good) @ (patterns == GOOD) + (
                counts * (1 - p_good)
            ) @ (patterns == BAD)
            updated = cls(
                (counts @ p_good + 1) / (counts.sum() + 2),
                (expected_correct + 2 * prior_accuracy) / (vote_counts + 2),
            )
            deltas = np.append(
                updated.accuracies - model.accuracies,
                updated.good_share - model.good_share,
            )
            if np.abs(deltas).max() < tolerance:
                return updated
            model = updated

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its votes."""
        terms = (
            votes[i] * float(weight)
            for i, weight in enumerate(_log_odds(self.accuracies))
        )
        return 0.5 + 0.5 * tanh(sum(terms, lit(float(_log_odds(self.good_share)))) / 2)
