"""Statistical tests of whether a string could have been drawn at random from its alphabet.

Each test returns a p-value: small for words, names and patterns, and uniformly distributed for random keys.
"""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes of each encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "decimal": (digits,),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}
_SYMBOL_INDEXES = {
    name: {symbol: i for i, symbol in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that contains all of the token's characters, or None.

    Letters alone are not evidence of a single-case encoding, so alphabetic tokens are only checked against base62.
    """
    symbols = set(token)
    candidates = ["base62"] if token.isalpha() else ENCODINGS
    return next(
        (name for name in candidates if symbols <= _SYMBOL_INDEXES[name].keys()), None
    )


def max_entropy_bits(token: str, encoding: str) -> float:
    """Return the maximum entropy, in bits, of a token of this length and encoding."""
    return len(token) * math.log2(len(_SYMBOL_INDEXES[encoding]))


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the chi-squared upper-tail probability, using the finite series for integer degrees of freedom."""
    half_stat = statistic / 2
    is_odd = degrees_of_freedom % 2
    if half_stat <= 0:
        return 1.0
    powers = (i + is_odd / 2 for i in range(degrees_of_freedom // 2))
    series = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, is_odd * math.erfc(math.sqrt(half_stat)) + series)


def uniformity_test(counts: Counter, bins: Sequence[str]) -> float:
    """Run Pearson's chi-squared test that each bin of symbols occurs in proportion to its size."""
    expected_per_symbol = counts.total() / sum(map(len, bins))
    frequencies = (
        (sum(counts[symbol] for symbol in symbols), expected_per_symbol * len(symbols))
        for symbols in bins
    )
    return chi_squared_tail(
        sum(
            (observed - expected) ** 2 / expected for observed, expected in frequencies
        ),
        len(bins) - 1,
    )


def runs_test(values: Sequence[int], alphabet_size: int) -> float:
    """Test that transitions between the lower and upper half of the alphabet occur with probability 0.5."""
    transitions = sum(
        left != right
        for left, right in pairwise(2 * value < alphabet_size for value in values)
    )
    num_pairs = len(values) - 1
    return _two_sided_p_value(
        max(abs(2 * transitions - num_pairs) - 1, 0) / math.sqrt(num_pairs)
    )


def serial_correlation_test(values: Sequence[int]) -> float:
    """Test for lag-1 autocorrelation in the symbols' alphabet indexes."""
    n, mean = len(values), sum(values) / len(values)
    sum_of_squares = sum((value - mean) ** 2 for value in values)
    if not sum_of_squares:
        return 0.0
    correlation = (
        sum((left - mean) * (right - mean) for left, right in pairwise(values))
        / sum_of_squares
    )
    return _two_sided_p_value((correlation + 1 / n) * n * math.sqrt(n - 1) / (n - 2))


def combined_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of all tests with Simes' method, which holds even though the tests are correlated.

    Uniformity is tested both per symbol and per character class, as the per-symbol test has low power on short tokens.
    """
    symbol_indexes = _SYMBOL_INDEXES[encoding]
    classes = ENCODINGS[encoding]
    counts = Counter(token)
    values = [symbol_indexes[symbol] for symbol in token]
    p_values = [
        uniformity_test(counts, bins)
        for bins in (list(symbol_indexes), classes)
        if len(bins) > 1
    ]
    p_values += [
        runs_test(values, len(symbol_indexes)),
        serial_correlation_test(values),
    ]
    return min(
        p_value * len(p_values) / rank
        for rank, p_value in enumerate(sorted(p_values), start=1)
    )
