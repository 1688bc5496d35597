"""Rule-based quality filtering and removal of boilerplate lines repeated across a host's documents.

A single pass computes each text's metrics and line hashes. Counting and evaluation then use hashes instead of text.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    crc32,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tripmill.llm.rows import unpack_row, utf8, pack_row
from tripmill.llm.words import (
    CASE_PRESERVING_TABLE,
    LOWERCASE_TABLE,
    SPACE,
    Words,
    lengths_to_offsets,
    slices,
    is_code_point_start,
)
from tripmill.llm.workers import map_texts
from tripmill.operators.joins import join_group_summary, join_skewed
from tripmill.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_PUNCTUATION = string.punctuation.encode()
_LINE_TYPE = pa.struct({"line": pa.int64(), "words": pa.int64()})
_PROFILE_TYPE = pa.struct(
    dict.fromkeys(MEASURES, pa.int64()) | {"lines": pa.list_(_LINE_TYPE)}
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet before and after boilerplate removal.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated n-grams of `repeat_window` words. A line is boilerplate if it appears in more than
    `max_line_documents` of a host's documents, regardless of the host's size.
    A document is dropped if removing such lines leaves fewer than `min_words_left` words or
    less than `min_share_left` of its words.

    Documents are counted by distinct text. Otherwise a frequently fetched page would be removed
    entirely as boilerplate, when deduplication should keep one copy; set `count_copies` to count
    duplicates anyway. For the same reason, a text found on several hosts has the boilerplate of all
    those hosts removed from every copy, so that the copies remain exact duplicates.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    min_words_left: int = 10
    min_share_left: float = 0.3
    count_copies: bool = False


def _hash_lines(lines: list[bytes]) -> np.ndarray:
    """Hash each line, ignoring spacing, ASCII punctuation, ASCII case and digit values."""
    words = Words(
        [
            line.translate(_DIGITS_AS_ZERO, _PUNCTUATION).strip() or line
            for line in lines
        ],
        LOWERCASE_TABLE,
    )
    normalised = slices(words.spaced, words.spaces[words.bounds]).to_pylist()
    return np.fromiter(map(xxh3_64_intdigest, normalised), np.uint64).view(np.int64)


def _profile_texts(texts: list[bytes], repeat_window: int) -> pa.Array:
    words = Words(texts, CASE_PRESERVING_TABLE)
    lines_by_text = [text.split(b"\n") for text in texts]
    non_blank_lines = (
        [line for line in lines if line.strip()] for lines in lines_by_text
    )
    metrics = (
        words.counts,
        np.add.reduceat(
            is_code_point_start(words.data) & (words.data != SPACE),
            words.text_starts[:-1],
            dtype=np.int64,
        ),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in non_blank_lines],
        words.sum_by_text(
            words.in_repeated_window(words.encode()[0], repeat_window)
        ).astype(np.int64),
    )
    lines = [line for lines in lines_by_text for line in lines]
    words_per_line = np.diff(
        np.searchsorted(
            words.starts, lengths_to_offsets([len(line) + 1 for line in lines]) + 1
        )
    )
    line_structs = pa.StructArray.from_arrays(
        [_hash_lines(lines), words_per_line], type=_LINE_TYPE
    )
    grouped_lines = pa.ListArray.from_arrays(
        lengths_to_offsets([len(lines) for lines in lines_by_text]), line_structs
    )
    return pa.StructArray.from_arrays([*metrics, grouped_lines], type=_PROFILE_TYPE)


def _content_key() -> Column:
    """Return a key that identifies a text by its content, independent of its document id."""
    return struct(xxhash64(utf8()).alias("hash"), crc32(utf8()).alias("checksum"))


def _find_boilerplate_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `host` and `line` hash pairs that appear in more than `max_line_documents` documents.

    A distinct count also shuffles by the counted value, which avoids skew from large hosts or common lines.
    """
    doc_counts = lines.groupBy("host", "line").agg(
        count_distinct("document").alias("with_line")
    )
    return materialize(
        doc_counts.filter(col("with_line") > rules.max_line_documents).select(
            "host", "line"
        )
    )


def _compute_verdicts(docs: DataFrame, rules: QualityRules, host_col: str) -> DataFrame:
    profile = map_texts(
        docs.sparkSession,
        lambda texts: _profile_texts(texts, rules.repeat_window),
        _PROFILE_TYPE,
    )
    profiles = pack_row(
        docs,
        without=["text"],
        content=_content_key(),
        host=xxhash64(host_col),
        profile=profile,
    )
    doc_key = (
        xxhash64("content", "row.doc_id") if rules.count_copies else col("content.hash")
    )
    profiles = materialize(
        profiles.select(
            "row", "content", doc_key.alias("document"), "host", "profile.*"
        )
    )

    lines = profiles.select(
        "row.doc_id",
        "content",
        "document",
        "host",
        posexplode("lines").alias("number", "hashed"),
    )
    lines = lines.select("*", "hashed.*").filter(col("words") > 0)
    boilerplate = _find_boilerplate_lines(lines, rules)
    removed_lines = join_skewed(
        lines,
        boilerplate,
        ["host", "line"],
        ["doc_id", "content", "number"],
        "left_semi",
    )
    removed_by_text = (
        removed_lines.select("content", "number", "words").distinct().groupBy("content")
    )
    removal_stats = removed_by_text.agg(
        collect_list("number").alias("numbers"), F.sum("words").alias("lost")
    )

    num_words = col("n_words")
    words_left = col("n_words") - coalesce("lost", lit(0))
    base_failed = (num_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * num_words
    )
    too_few_words_left = (words_left < num_words) & (
        (words_left < rules.min_words_left)
        | (words_left < rules.min_share_left * num_words)
    )
    verdict_cols = {
        "base_failed": base_failed,
        "removed_lines": coalesce(sort_array("numbers"), array()),
        "words_left": words_left,
        "kept": ~base_failed & ~too_few_words_left,
    }
    # The removal stats grow with the corpus, so use a salted join and never broadcast them.
    return join_group_summary(
        profiles, removal_stats, ["content"], ["row.doc_id"], max_broadcast_rows=0
    ).withColumns(verdict_cols)


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return one row per document, replacing `text` with quality metrics and rule results.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    `SYMBOLS`, `n_dup_lines` the non-blank lines that duplicate an earlier one, and `n_repeat_words`
    the words in repeated n-grams. `base_failed` flags documents that fail before boilerplate removal.
    `removed_lines` lists the zero-based indices of boilerplate lines, and `words_left` counts the
    remaining words. `kept` is true unless the base rules fail or removal leaves too few words.

    Null and empty texts have no words and fail. Long texts are not truncated. Null hosts are
    treated as a single host. Ids may be null. Duplicate rows count once, but each gets a result.
    Values exactly at a threshold pass. Other columns pass through unless an output column has the
    same name. Empty input returns an empty DataFrame.
    """
    return unpack_row(
        _compute_verdicts(docs, rules, host_col),
        *MEASURES,
        "base_failed",
        "removed_lines",
        "words_left",
        "kept"
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as `kept`, with the input columns and boilerplate lines removed."""
    affected_docs = _compute_verdicts(docs, rules, host_col).filter(
        ~col("kept") | (size("removed_lines") > 0)
    )
    # Include the id in the join key so that duplicate texts spread across partitions, avoiding skew.
    join_key = struct("row.doc_id", "content").alias("key")
    affected_docs = materialize(
        affected_docs.select(join_key, "kept", "removed_lines").distinct()
    )
    df = (
        pack_row(docs, content=_content_key())
        .select("row", join_key)
        .join(affected_docs, "key", "left")
    )
    df = df.filter(coalesce("kept", lit(True)))
    df = df.withColumn("lines", when(col("kept"), split("row.text", "\n")))
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return unpack_row(
        df.withColumn(
            "row", col("row").withField("text", coalesce(cleaned_text, "row.text"))
        )
    )
