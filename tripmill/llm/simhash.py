"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tripmill.llm.pigeonring import FINGERPRINT_BITS, link_fingerprints
from tripmill.llm.rows import unpack_row, utf8, pack_row
from tripmill.llm.words import LOWERCASE_TABLE, Words, lengths_to_offsets, expand_ranges
from tripmill.llm.workers import map_texts
from tripmill.operators.dedup import dedup_keep_first
from tripmill.operators.graphs import connected_components
from tripmill.operators.joins import join_group_summary
from tripmill.sources.scratch import materialize

SEED = 42
_SHINGLES_AT_ONCE = 1 << 15


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = Words(texts, LOWERCASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = expand_ranges(words.bounds[:-1], shingle_counts)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    buffer = words.spaced
    starts = words.spaces[first_words] + 1
    ends = words.spaces[first_words + np.repeat(widths, shingle_counts)]
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for text_index, (start, end) in enumerate(pairwise(shingle_offsets.tolist())):
        for batch_start in range(start, end, _SHINGLES_AT_ONCE):
            batch = slice(batch_start, min(batch_start + _SHINGLES_AT_ONCE, end))
            byte_ranges = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
            hashes = np.array(
                [xxh64_intdigest(buffer[a:b], SEED) for a, b in byte_ranges], "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
            bit_counts[text_index] += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last, and breaks ties by text hash."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64(utf8()).alias("content")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return packed rows with `fingerprint`, `seniority` (sort key) and `leader` (group representative's sort key)."""
    fingerprint = map_texts(
        docs.sparkSession,
        lambda texts: _compute_fingerprints(texts, shingle_words),
        pa.int64(),
    )
    packed = materialize(
        pack_row(
            docs,
            without=["text"],
            seniority=_document_sort_key(),
            fingerprint=fingerprint,
        )
    )
    # Collapse identical fingerprints into one node before the search, with map-side aggregation before the shuffle.
    nodes = packed.groupBy("fingerprint").agg(
        F.min("seniority").alias("first"), count("*").alias("copies")
    )
    nodes = materialize(nodes)
    components = connected_components(link_fingerprints(nodes, max_distance)).toDF(
        "fingerprint", "component"
    )

    duplicate_nodes = nodes.join(components, "fingerprint", "left").filter(
        isnotnull("component") | (col("copies") > 1)
    )
    duplicate_nodes = materialize(
        duplicate_nodes.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    # Both joins can be skewed: one component may contain most fingerprints, and one fingerprint most rows.
    representative_lookup = join_group_summary(
        duplicate_nodes, representatives, ["component"], spread_by=["fingerprint"]
    ).select("fingerprint", "leader")
    packed = join_group_summary(
        packed, representative_lookup, ["fingerprint"], spread_by=["seniority"]
    )
    return packed.withColumn("leader", coalesce("leader", "seniority"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document, with `fingerprint` and `component_id` in place of `text`.

    Texts are split on ASCII whitespace, and A-Z is lowercased. Each shingle of `shingle_words` words
    is hashed with XXH64, including repeats; a shorter text is a single shingle. A bit of the bigint
    fingerprint is set if it is set in more than half of the hashes, so a tie gives 0. Fingerprints
    within Hamming distance `max_distance` are linked, and `component_id` is the smallest `doc_id`
    in the connected component.

    Null, empty and blank texts have fingerprint 0, which is linked like any other. Long texts are
    not truncated. Duplicate rows are preserved. `component_id` is null only if every id in the
    component is null. Other columns pass through unless a result column has the same name. Empty
    input produces empty output.
    """
    return unpack_row(
        _with_representatives(docs, shingle_words, max_distance),
        "fingerprint",
        component_id=col("leader.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row from each of the `near_duplicate_groups`: the one with the smallest id.

    Null ids sort last. Ties are broken by row content, so the result is deterministic.
    """
    representatives = _with_representatives(docs, shingle_words, max_distance).filter(
        col("seniority") == col("leader")
    )
    # Plain non-null keys let the deduplication and the join share a single shuffle of the texts.
    join_keys = {
        "name": xxhash64("seniority.doc_id"),
        "content": col("seniority.content"),
    }
    tiebreaker = to_json(col("row").withField("text", isnull("row.text")))
    deduplicated = dedup_keep_first(
        pack_row(docs, seniority=_document_sort_key()).withColumns(
            join_keys | {"rest": tiebreaker}
        ),
        list(join_keys),
        ["rest"],
    )
    return unpack_row(
        deduplicated.join(
            representatives.withColumns(join_keys).select(*join_keys).distinct(),
            list(join_keys),
        )
    )
