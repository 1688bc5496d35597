"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle.

The bits are split into a ring of segments. If two fingerprints differ in at most `d` bits, there is
a starting segment from which every chain of consecutive segments differs by at most its proportional
share of `d` (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search").

The leading segments of each chain form shuffle keys, and the rest prune the candidates that share a
key. Only pairs whose whole chain is within budget get the full Hamming check. No matches are missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tripmill.llm.words import lengths_to_offsets, expand_ranges
from tripmill.llm.workers import chunk_by_bytes, prepare_workers
from tripmill.operators.joins import join_skewed
from tripmill.sources.scratch import materialize

FINGERPRINT_BITS = 64
BLOCK_SIZE = 1024
# Keys are lengthened until a bucket is expected to hold at most this many unrelated fingerprints.
_CHANCE_MEMBERS = 256
_MAX_KEY_LENGTH = 5


@dataclass(frozen=True)
class Ring:
    """A ring of `max_distance + 1` bit segments, so a chain within budget starts with an exactly matching segment."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits, not {self.max_distance}"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the number of bits allowed to differ in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def halves(self, start: int, length: int) -> list[int]:
        """Return the bit masks of a chain's half segments, which sum to the mask of the whole chain."""
        num_halves = 2 * self.segments
        indices = (i % num_halves for i in range(2 * start, 2 * (start + length)))
        return [
            (1 << (FINGERPRINT_BITS * (i + 1) // num_halves))
            - (1 << (FINGERPRINT_BITS * i // num_halves))
            for i in indices
        ]

    def keys(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield `(start, mask)` keys such that any pair with a chain of `length` within budget matches on at least one.

        Each segment after the first allows one more differing bit, so a mask excludes one more
        half segment at or after that segment.
        """
        for start in range(self.segments):
            half_masks = self.halves(start, length)
            for excluded in combinations(range(len(half_masks)), self.budget(length)):
                if all(
                    self.budget(i // 2 + 1) > num_preceding
                    for num_preceding, i in enumerate(excluded)
                ):
                    yield start, sum(half_masks) - sum(half_masks[i] for i in excluded)

    def key_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length selective enough for `num_fingerprints`. Any length finds the same matches."""
        max_length = min(self.segments, _MAX_KEY_LENGTH)
        key_bits = {
            length: FINGERPRINT_BITS * (length + 1) // (2 * self.segments)
            for length in range(2, max_length)
        }
        return next(
            (
                length
                for length in key_bits
                if num_fingerprints >> key_bits[length] <= _CHANCE_MEMBERS
            ),
            max_length,
        )


def _build_tiles(
    fingerprints: DataFrame, ring: Ring, key_length: int, block_size: int
) -> DataFrame:
    """Group fingerprints that share a key into tiles of at most about two blocks of `members`.

    An oversized bucket is hash-partitioned into blocks, with one tile per block and per pair of blocks.
    In a two-block tile, the first `split` members form one block and are only compared with the rest.
    """
    masks = [
        struct(
            lit(start).alias("start"), lit(np.uint64(mask).view(np.int64)).alias("mask")
        )
        for start, mask in ring.keys(key_length)
    ]
    bucket_cols = ["start", "key"]
    keyed = fingerprints.select("fingerprint", inline(array(*masks)))
    keyed = keyed.withColumn(
        "key", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    )
    oversized_buckets = (
        keyed.groupBy(bucket_cols)
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    keyed = join_skewed(
        keyed, materialize(oversized_buckets), bucket_cols, ["fingerprint"], "left"
    ).fillna({"blocks": 1})

    own_block = pmod(xxhash64("fingerprint"), "blocks").alias("own")
    other_block = explode(sequence(lit(0), col("blocks") - 1)).alias("other")
    replicated = keyed.select(*bucket_cols, "fingerprint", own_block, other_block)
    tiles = replicated.groupBy(
        *bucket_cols, least("own", "other"), greatest("own", "other")
    ).agg(
        collect_list(when(col("own") < col("other"), col("fingerprint"))).alias(
            "first"
        ),
        collect_list(when(col("own") >= col("other"), col("fingerprint"))).alias(
            "second"
        ),
    )
    tiles = tiles.select(
        "start",
        size("first").alias("split"),
        concat("first", "second").alias("members"),
    )
    return tiles.filter(size("members") > 1)


def _find_close_pairs(
    tiles: pa.RecordBatch, members: np.ndarray, ring: Ring
) -> Iterator[np.ndarray]:
    """Yield the indices in `members` of matching pairs. Each iteration checks every member's next candidate."""
    lengths = range(ring.segments + 1)
    chain_masks = np.array(
        [[sum(ring.halves(start, length)) for start in lengths] for length in lengths],
        np.uint64,
    )
    sizes = tiles["members"].value_lengths().to_numpy()
    split = tiles["split"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    probe_counts = np.where(split > 0, split, sizes)
    tile_ids = np.repeat(np.arange(len(sizes)), probe_counts)
    left, end, start = (
        expand_ranges(offsets[:-1], probe_counts),
        offsets[1:][tile_ids],
        tiles["start"].to_numpy()[tile_ids],
    )
    right = np.maximum(left + 1, (offsets[:-1] + split)[tile_ids])
    while (active := right < end).any():
        left, right, end, start = (
            left[active],
            right[active],
            end[active],
            start[active],
        )
        diff_bits = members[left] ^ members[right]
        candidates = np.arange(len(left))
        for length in range(2, ring.segments):
            candidates = candidates[
                np.bitwise_count(
                    diff_bits[candidates] & chain_masks[length][start[candidates]]
                )
                <= ring.budget(length)
            ]
        matches = candidates[
            np.bitwise_count(diff_bits[candidates]) <= ring.max_distance
        ]
        yield np.stack([left[matches], right[matches]])
        right += 1


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Merge the components connected by `pairs` in place. Each root is the smallest node in its component."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    key_length: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `source` to `target` edges with the same connected components as all pairs within `max_distance`.

    `fingerprints` must have a unique bigint `fingerprint` column and is scanned several times. Each batch
    of tiles is reduced to a spanning forest, so dense clusters do not produce a quadratic number of edges.
    """
    ring = Ring(max_distance)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            members = tiles["members"].flatten().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            pair_batches = _find_close_pairs(tiles, members.view(np.uint64), ring)
            for pairs in chunk_by_bytes(
                pair_batches, 16 << 20, lambda batch: batch.nbytes
            ):
                _union_components(roots, node_indices[np.hstack(pairs)])
            is_non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
            )

    prepare_workers(fingerprints.sparkSession)
    tiles = _build_tiles(
        fingerprints,
        ring,
        key_length or ring.key_length(fingerprints.count()),
        block_size,
    )
    return tiles.mapInArrow(build_edges, "source bigint, target bigint")
