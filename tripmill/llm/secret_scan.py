"""Detect and redact credentials using known patterns and randomness tests.

Every long token goes through a battery of randomness tests. Tokens for which the null hypothesis
of randomness is rejected are filtered out, and the rest are reported. A corpus has so many tokens
that a fixed significance level would say little about the real keys filtered out by chance, so the
Benjamini-Hochberg procedure sets the rejection threshold. Test power increases with token length,
so each encoding and length band gets its own threshold.

The texts are scanned twice, once for the thresholds and once for the spans, and are never shuffled.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    inline_outer,
)
from xxhash import xxh64_digest

from tripmill.llm.randomness import (
    ENCODINGS,
    combined_p_value,
    max_entropy_bits,
    infer_encoding,
)
from tripmill.llm.workers import map_texts

_SECRET_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""

# Maps each secret kind to its regex and the minimum length of the capture group.
SECRET_PATTERNS = {
    "assign": (
        re.compile(_SECRET_NAME + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
RANDOM_KIND = "random"
MIN_BITS = 80

# Shorter tokens cannot reach `MIN_BITS` of entropy, even with the largest alphabet.
_MIN_LENGTH = math.ceil(
    MIN_BITS / max(max_entropy_bits("0", encoding) for encoding in ENCODINGS)
)
_TOKEN = re.compile(rf"[A-Za-z0-9+/_-]{{{_MIN_LENGTH},}}")
_TOKEN_PART = re.compile(rf"[A-Za-z0-9]{{{_MIN_LENGTH},}}")
# P-values are binned on a log scale and rounded up, which keeps Benjamini-Hochberg valid.
_STEPS_PER_DECADE, _LEAST_P_VALUE = 32, 1e-18

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_TOKEN_SCORE_TYPE = pa.struct(
    {
        "encoding": pa.string(),
        "band": pa.int32(),
        "evidence": pa.int32(),
        "token": pa.binary(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _TokenScore(NamedTuple):
    """A token's test result: its encoding, length `band`, binned -log10 p-value (`evidence`) and hash."""

    encoding: str
    band: int
    evidence: int
    token: bytes


def _score_tokens(text: str) -> Iterator[tuple[Span, _TokenScore]]:
    """Score each token and its long alphanumeric segments, since a key may follow a prefix or a path."""
    for match in _TOKEN.finditer(text):
        for start, end in {
            match.span(),
            *(part.span() for part in _TOKEN_PART.finditer(text, *match.span())),
        }:
            token = text[start:end]
            if (encoding := infer_encoding(token)) and max_entropy_bits(
                token, encoding
            ) >= MIN_BITS:
                evidence = int(
                    -_STEPS_PER_DECADE
                    * math.log10(max(combined_p_value(token, encoding), _LEAST_P_VALUE))
                )
                score = _TokenScore(
                    encoding,
                    len(token).bit_length(),
                    evidence,
                    xxh64_digest(token.encode()),
                )
                yield Span(RANDOM_KIND, start, end), score


def _map_candidate_texts(
    docs: DataFrame, func: Callable[[str], object], return_type: pa.DataType
) -> Column:
    """Apply `func` to the few texts that pass a regex prefilter for secrets; return null for the rest."""

    def process_batch(texts: list[bytes]) -> list:
        candidate_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), f"{_SECRET_NAME}|{_TOKEN.pattern}"
        )
        pairs = zip(texts, candidate_mask.to_pylist(), strict=True)
        return [
            func(text.decode(errors="replace")) if is_candidate else None
            for text, is_candidate in pairs
        ]

    return map_texts(docs.sparkSession, process_batch, return_type)


def compute_rejection_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[tuple[str, int], int]:
    """Return the minimum `evidence` to classify a token as non-random, per encoding and length band.

    Only distinct tokens are counted, so duplicate documents cannot shift a threshold. The result
    has at most 32 bands per encoding.
    """
    scores_col = _map_candidate_texts(
        docs,
        lambda text: [score for _, score in _score_tokens(text)],
        pa.list_(_TOKEN_SCORE_TYPE),
    )
    scores_df = docs.select(inline_outer(scores_col)).dropna()
    histogram_df = scores_df.groupBy("encoding", "band", "evidence").agg(
        count_distinct("token").alias("tokens")
    )
    band_window = Window.partitionBy("encoding", "band")
    rank = F.sum("tokens").over(band_window.orderBy(desc("evidence")))
    critical_value = false_discovery_rate * rank / F.sum("tokens").over(band_window)
    flagged_df = histogram_df.withColumn(
        "passes", F.pow(10.0, -col("evidence") / _STEPS_PER_DECADE) <= critical_value
    )
    thresholds_df = (
        flagged_df.filter("passes").groupBy("encoding", "band").agg(F.min("evidence"))
    )
    return {
        (encoding, band): threshold
        for encoding, band, threshold in thresholds_df.collect()
    }


def _find_secret_spans(levels: Mapping[tuple[str, int], int], text: str) -> list[Span]:
    candidates = [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    candidates += [
        span
        for span, score in _score_tokens(text)
        if score.evidence < levels.get(score[:2], math.inf)
    ]
    spans = []
    max_end = 0
    kind_order = [*SECRET_PATTERNS, RANDOM_KIND]
    for span in sorted(candidates, key=lambda span: (span.start, -span.end)):
        if span.kind != RANDOM_KIND or span.end > max_end:
            spans.append(span)
        max_end = max(max_end, span.end)
    return sorted(spans, key=lambda span: (span.start, kind_order.index(span.kind)))


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.005) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each secret in `text`.

    Spans are sorted by start, then kind. Offsets are in code points, and `end` is exclusive. Every
    match of `SECRET_PATTERNS` is reported, even where kinds overlap. A token that could hold
    `MIN_BITS` of entropy and is not rejected as non-random is reported with kind `random`, unless
    another span covers it. At most roughly a `false_discovery_rate` fraction of the rejected
    tokens are actually random.

    Null and empty texts yield no secrets, and long texts are scanned in full. Duplicate rows each
    get the same spans. Other columns pass through, but an existing `secrets` column is overwritten.
    An empty input produces an empty DataFrame.
    """
    spans_col = _map_candidate_texts(
        docs,
        partial(
            _find_secret_spans, compute_rejection_thresholds(docs, false_discovery_rate)
        ),
        _SPANS_TYPE,
    )
    return docs.withColumn("secrets", coalesce(spans_col, array()))


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", false_discovery_rate: float = 0.005
) -> DataFrame:
    """Replace the spans reported by `find_secrets` with `marker`, merging overlapping spans.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    thresholds = compute_rejection_thresholds(docs, false_discovery_rate)

    def redact(text: str) -> str | None:
        clean_segments, max_end = [], 0
        for _, start, end in _find_secret_spans(thresholds, text):
            if start >= max_end:
                clean_segments.append(text[max_end:start])
            max_end = max(max_end, end)
        return (
            marker.join([*clean_segments, text[max_end:]]) if clean_segments else None
        )

    return docs.withColumn(
        "text", coalesce(_map_candidate_texts(docs, redact, pa.string()), "text")
    )
