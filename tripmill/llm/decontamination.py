"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Corpus and benchmark are tokenized into words: runs of digits, letters and non-ASCII characters, with
A-Z lowercased. The automaton holds every sliding window of words from every benchmark item. It scans
each text once, regardless of the number of items, and matches are mapped back to the original offsets.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tripmill.llm.rows import unpack_row, utf8, pack_row
from tripmill.llm.words import ALPHANUMERIC_TABLE, Words, is_code_point_start
from tripmill.llm.workers import chunk_by_bytes, map_texts
from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.scratch import materialize

# An automaton takes up to 50 bytes of memory for each byte of its windows, in every Python worker.
MAX_WINDOW_BYTES = 8 << 20

_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "items": pa.list_(pa.string()),
    }
)


def _iter_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], width: int
) -> Iterator[tuple[bytes, str | None]]:
    """Yield (window, item id) pairs. Windows are padded with spaces so they only match at word boundaries."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*map(utf8, fields)))
    )
    for item_id, text in texts.toLocalIterator():
        if words := bytes(text).translate(ALPHANUMERIC_TABLE).split():
            for start in range(max(len(words) - width, 0) + 1):
                yield b" ".join([b"", *words[start : start + width], b""]), item_id


def _build_automaton(windows: Iterable[tuple[bytes, str | None]]) -> Automaton:
    ids_by_window = defaultdict(set)
    for window, item_id in windows:
        ids_by_window[window].add(item_id)
    automaton = Automaton()
    # Latin-1 maps each byte to one character, so match positions equal byte offsets.
    for window, item_ids in ids_by_window.items():
        automaton.add_word(
            window.decode("latin-1"), (window.count(b" ") - 1, tuple(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan(texts: list[bytes], automaton: Automaton) -> Iterator[tuple]:
    words = Words(texts, ALPHANUMERIC_TABLE)
    for text, text_offset, start, end in zip(
        texts, words.text_starts, words.bounds, words.bounds[1:], strict=False
    ):
        spaces = words.spaces[start : end + 1]
        normalized = words.spaced[spaces[0] : spaces[-1] + 1].decode("latin-1")
        if not (matches := list(automaton.iter(normalized)) if len(automaton) else []):
            yield end - start, [], []
            continue
        positions, payloads = zip(*matches, strict=True)
        match_ends = np.searchsorted(spaces - spaces[0], positions)
        start_counts = np.bincount(
            match_ends - [width for width, _ in payloads], minlength=len(spaces)
        )
        is_matched = (
            np.cumsum(start_counts - np.bincount(match_ends, minlength=len(spaces))) > 0
        )
        word_spans = np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2)
        byte_spans = (
            np.column_stack(
                [
                    words.starts[start + word_spans[:, 0]],
                    words.ends[start + word_spans[:, 1] - 1],
                ]
            )
            - text_offset
        )
        char_spans = np.searchsorted(
            np.flatnonzero(is_code_point_start(np.frombuffer(text, np.uint8))),
            byte_spans,
        )
        passages = list(map(tuple, np.hstack([word_spans, char_spans]).tolist()))
        yield end - start, passages, sorted(
            {item_id for _, item_ids in set(payloads) for item_id in item_ids}
        )


def _match_windows(
    docs: DataFrame, windows: Iterable[tuple[bytes, str | None]]
) -> Column:
    automaton = docs.sparkSession.sparkContext.broadcast(_build_automaton(windows))
    return map_texts(
        docs.sparkSession,
        lambda texts: list(_scan(texts, automaton.value)),
        _MATCHES_TYPE,
    )


def _merge_matches(found: Column, more: Column) -> Column:
    """Combine two automata's matches for one text, merging overlapping or adjacent passages."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = passage.withField("first_word", last["first_word"]).withField(
            "start", last["start"]
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), greatest(last, extended))
        return when(last["end_word"] >= passage["first_word"], merged).otherwise(
            array_append(acc, passage)
        )

    passages = sort_array(concat(found["passages"], more["passages"]))
    found = found.withField(
        "items", sort_array(array_union(found["items"], more["items"]))
    )
    return found.withField(
        "passages", aggregate(passages, F.slice(passages, 1, 0), merge_passage)
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    max_window_bytes: int,
) -> DataFrame:
    """Return the packed rows with matches in `found`. Any additional automata only emit matching documents."""
    shards = chunk_by_bytes(
        _iter_benchmark_windows(benchmark, fields, window),
        max_window_bytes,
        lambda pair: len(pair[0]),
    )
    doc_key = struct("doc_id", xxhash64(utf8()).alias("content")).alias("document")
    df = pack_row(docs, document=doc_key, found=_match_windows(docs, next(shards, [])))
    extra_matches = None
    for shard in shards:
        shard_matches = docs.select(
            doc_key, explode(array(_match_windows(docs, shard))).alias("more")
        )
        shard_matches = materialize(shard_matches.filter(size("more.passages") > 0))
        extra_matches = (
            shard_matches
            if extra_matches is None
            else extra_matches.union(shard_matches)
        )
    if extra_matches is None:
        return df
    extra_matches = materialize(
        extra_matches.groupBy("document").agg(collect_set("more").alias("more"))
    )
    df = df.join(broadcast_if_small(extra_matches), "document", "left")
    return df.withColumn(
        "found", coalesce(aggregate("more", col("found"), _merge_matches), "found")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Add `n_words`, the benchmark `passages` in `text`, and the sorted ids of the `items` they match.

    `benchmark` has an `item_id` and the text columns `fields`, such as a question and an answer.
    Each field yields sliding windows of `window` words, or one window if it is shorter. A passage is
    a maximal run of matched words, with word offsets [`first_word`, `end_word`) and code point offsets
    [`start`, `end`) in the original text. A benchmark with over `max_window_bytes` of windows is
    sharded across several automata, which costs one pass per shard and gives the same result.

    Null and empty texts have no words in either input, and long texts are scanned in full. An item
    with a null id matches but is not listed, and duplicate ids are listed once. Duplicate documents
    each get their matches. Other columns pass through unless an output column has the same name. An
    empty benchmark matches nothing, and an empty corpus produces an empty result.
    """
    df = _with_matches(docs, benchmark, fields, window, max_window_bytes)
    return unpack_row(df.select("row", "found.*"), *_MATCHES_TYPE.names)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a passage and return the rest unchanged."""
    df = _with_matches(docs, benchmark, fields, window, max_window_bytes)
    return unpack_row(df.filter(size("found.passages") == 0))
