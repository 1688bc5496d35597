"""Bin packing of tokenized documents into fixed-capacity sequences, without unnecessary splits.

A sequence holds at most two pieces longer than a third of its capacity. These are paired greedily:
the longest piece with the longest one that still fits. Smaller pieces are then placed by best-fit
decreasing: longest first, into the smallest gap that fits or else into a new sequence.

Pieces of equal length are interchangeable, so the layout is planned from the length histogram,
whose size is bounded by the capacity. Each piece is assigned by its rank among pieces of the same
length. The result equals a global packing of the corpus, regardless of partitioning.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tripmill.functions.numbers import integer_divide
from tripmill.llm.ranking import assign_rank_ranges, rank_rows
from tripmill.llm.rows import literal_table, unpack_row, pack_row
from tripmill.llm.tokens import TOKEN_ID, encoder_for
from tripmill.llm.words import lengths_to_offsets, slices, expand_ranges
from tripmill.llm.workers import CHUNK_BYTES, map_texts
from tripmill.sources.scratch import materialize

CAPACITY = 2048
_ROWS_PER_BLOCK = 250_000


class Allocation(NamedTuple):
    """Placement of `size` equal-length pieces: `per_sequence` in each sequence from `first_sequence`, starting at `offset`."""

    length: int
    first_rank: int
    size: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


class _Layout:
    """Packing state: counts of unplaced pieces, and sequence ranges sorted by remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.waiting = Counter(histogram)
        self.shares: list[Allocation] = []
        self.gaps: list[_SequenceRange] = []
        self.opened = 0

    def open(self, size: int) -> _SequenceRange:
        self.opened += size
        return _SequenceRange(self.capacity, self.opened - size, size)

    def put(
        self, length: int, per_sequence: int, target: _SequenceRange
    ) -> _SequenceRange:
        first_rank = self.histogram[length] - self.waiting[length]
        size = per_sequence * target.size
        self.shares.append(
            Allocation(
                length,
                first_rank,
                size,
                target.first,
                per_sequence,
                self.capacity - target.room,
            )
        )
        self.waiting[length] -= size
        return target._replace(room=target.room - per_sequence * length)

    def match(self, length: int) -> None:
        """Place large pieces of this length in new sequences, pairing each with the longest large piece that fits."""
        partner_lengths = range(
            min(length, self.capacity - length), self.capacity // 3, -1
        )
        for partner_length in partner_lengths:
            available = (
                self.waiting[partner_length] // 2
                if partner_length == length
                else self.waiting[partner_length]
            )
            if num_pairs := min(self.waiting[length], available):
                insort(
                    self.gaps,
                    self.put(
                        partner_length, 1, self.put(length, 1, self.open(num_pairs))
                    ),
                )
        if self.waiting[length]:
            insort(self.gaps, self.put(length, 1, self.open(self.waiting[length])))

    def best_fit(self, length: int) -> None:
        """Place small pieces of this length by best fit. A gap remains the best fit until no more pieces fit in it."""
        while remaining := self.waiting[length]:
            gap_index = bisect_left(self.gaps, (length,))
            if gap_index == len(self.gaps):
                self.gaps.append(
                    self.open(max(remaining // (self.capacity // length), 1))
                )
            gap = self.gaps.pop(gap_index)
            per_sequence = min(gap.room // length, remaining)
            num_sequences = min(gap.size, remaining // per_sequence)
            insort(
                self.gaps,
                self.put(length, per_sequence, gap._replace(size=num_sequences)),
            )
            if num_sequences < gap.size:
                insort(
                    self.gaps,
                    _SequenceRange(
                        gap.room, gap.first + num_sequences, gap.size - num_sequences
                    ),
                )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Allocation]:
    """Return the allocations that assign pieces of each length to sequences.

    Each length adds only a few ranges of identically packed sequences, and a sequence has fewer than
    `sqrt(2 * capacity)` distinct lengths, so the capacity alone bounds the number of allocations.
    """
    layout = _Layout(histogram, capacity)
    for length in sorted(histogram, reverse=True):
        if 3 * length > capacity:
            layout.match(length)
        else:
            layout.best_fit(length)
    return layout.shares


def _count_token_ids(ids: Column) -> Column:
    return integer_divide(F.length(ids), TOKEN_ID.itemsize)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents into one row per piece, replacing `text` with `piece`, `start`, `length` and `ids`.

    Each text is encoded with the given `tokenizers` file and terminated with `end_id`. Only documents
    longer than `capacity` are split, with every piece but the first at full capacity. `start` is the
    piece's token offset in the document, and `ids` holds its token ids as little-endian uint32.

    Null or empty text yields only `end_id`, and text is never truncated. Duplicate rows each produce
    their own pieces. Other columns, including nulls, pass through unless an output column has the
    same name. Empty input returns an empty DataFrame.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file).to_str()
    )

    def tokenize_batch(texts: list[bytes]) -> pa.Array:
        ids, offsets = encoder_for(broadcast_tokenizer.value).encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        ends = np.repeat(offsets[1:], piece_counts) + capacity * expand_ranges(
            1 - piece_counts, piece_counts
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(piece_counts),
            slices(ids, np.append(0, ends) * TOKEN_ID.itemsize),
        )

    pieces = map_texts(
        docs.sparkSession, tokenize_batch, pa.list_(pa.binary()), 4 * CHUNK_BYTES
    )
    df = pack_row(docs, without=["text"], pieces=pieces)
    df = df.withColumn("head", _count_token_ids(get("pieces", 0)))
    df = df.select("row", "head", posexplode_outer("pieces").alias("piece", "ids"))
    start = greatest(col("head") + (col("piece").cast("long") - 1) * capacity, lit(0))
    return unpack_row(
        df, "piece", start=start, length=_count_token_ids(col("ids")), ids=col("ids")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence. Requires `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled from offset 0, without gaps. Pieces of equal length are
    assigned in order of a hash of `doc_id` and `piece`, which may be null. Duplicate rows are placed
    separately. Raises `ValueError` if a length is null or outside 1 to `capacity`. Other columns pass
    through unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    df = materialize(
        pack_row(pieces, length=valid_length, lot=xxhash64("doc_id", "piece"))
    )
    histogram = dict(df.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    spark = pieces.sparkSession
    allocations = literal_table(
        spark,
        plan_packing(histogram, capacity),
        ", ".join(f"{name} bigint" for name in Allocation._fields),
    )
    # Lengths can be skewed (full pieces may be most of the corpus), so scale each length's block count to its row count.
    rows_per_block = min(max(sum(histogram.values()) // 1024, 1), _ROWS_PER_BLOCK)
    block_counts = [
        (length, 1 + count // rows_per_block) for length, count in histogram.items()
    ]
    block_counts = literal_table(spark, block_counts, "length bigint, blocks int")
    df = df.join(block_counts, "length").withColumn("block", pmod("lot", "blocks"))

    assigned = assign_rank_ranges(
        rank_rows(df, ["length"], "block", ["lot"]), allocations, ["length"]
    )
    sequence_id = col("first_sequence") + expr("place div per_sequence")
    offset = col("offset") + col("place") % col("per_sequence") * col("length")
    return unpack_row(assigned, sequence_id=sequence_id, offset=offset)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
