"""Sharding by consistent hashing with bounded loads, using only built-in Spark functions.

Each shard has many virtual nodes on a 64-bit hash ring, and a key maps to the first node
clockwise. Once a shard is full, further keys overflow clockwise to the next node with spare capacity
(Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads").

All keys in the arc between two nodes share a probe sequence, so overflow is computed from per-arc counts.
A row's rank within its arc then determines its shard in a single pass, however far the overflow extends.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from tripmill.llm.ranking import assign_rank_ranges, rank_rows
from tripmill.llm.rows import literal_table, unpack_row, pack_row
from tripmill.operators.joins import join_skewed
from tripmill.sources.files import PARQUET_OPTIONS
from tripmill.sources.scratch import materialize

# The ring size bounds all collected or broadcast data: a few counts and allocations per arc.
MAX_NODES = 1 << 18
# Keys in this tier or above are hot keys, whose rows are salted across several blocks for ranking.
_HOT_TIER = 7
_ROWS_PER_BLOCK = 50_000


class Node(NamedTuple):
    point: int
    shard: int


class ShardAllocation(NamedTuple):
    """An allocation of `size` rows from one tier and arc to the slots of `shard` starting at `first_slot`."""

    tier: int
    arc: int
    first_rank: int
    size: int
    shard: int
    first_slot: int


def build_ring(spark: SparkSession, num_shards: int, virtual_nodes: int) -> list[Node]:
    """Return all virtual nodes in clockwise order. A node's position does not depend on the number of shards."""
    shard = expr(f"id div {virtual_nodes}")
    replica = col("id") % virtual_nodes
    nodes = spark.range(num_shards * virtual_nodes, numPartitions=1).select(
        xxhash64(shard, replica), shard
    )
    return sorted(Node(*node) for node in nodes.collect())


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, capacities sum to `num_rows`, so every shard ends up full."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def allocate_with_overflow(
    loads: Mapping[tuple[int, int], int],
    ring: Sequence[Node],
    capacities: Sequence[int],
) -> Iterator[ShardAllocation]:
    """Allocate the rows of each tier and arc to shards, highest tier first.

    Within a tier all arcs advance one node at a time, so no row is displaced by one that overflowed.
    """
    shard_sizes = [0] * len(capacities)
    for tier in sorted({tier for tier, _ in loads}, reverse=True):
        pending = {
            arc: loads[tier, arc] for arc in range(len(ring)) if (tier, arc) in loads
        }
        for step in count():
            for arc, remaining in pending.items():
                shard = ring[(arc + step) % len(ring)].shard
                if allocated := min(remaining, capacities[shard] - shard_sizes[shard]):
                    yield ShardAllocation(
                        tier,
                        arc,
                        loads[tier, arc] - remaining,
                        allocated,
                        shard,
                        shard_sizes[shard],
                    )
                    shard_sizes[shard] += allocated
                    pending[arc] -= allocated
            if not (
                pending := {
                    arc: remaining for arc, remaining in pending.items() if remaining
                }
            ):
                break


def _with_arcs(df: DataFrame, ring: Sequence[Node]) -> DataFrame:
    """Add `arc`, the index of the first node at or after `point`, searching only that point's sector of the ring."""
    points = [node.point for node in ring]
    shift = 64 - len(ring).bit_length()
    boundaries = [
        (bound >> shift, bisect_left(points, bound))
        for bound in range(-(1 << 63), (1 << 63) + 1, 1 << shift)
    ]
    sectors = [
        (sector, start, points[start:end])
        for (sector, start), (_, end) in pairwise(boundaries)
    ]
    sectors = literal_table(
        df.sparkSession,
        sectors,
        "sector bigint, first_node bigint, nodes array<bigint>",
    )
    node_offset = F.size(F.filter("nodes", lambda node: node < col("point")))
    joined = df.join(sectors, shiftright("point", shift) == col("sector"))
    return joined.select(
        *df.columns, ((col("first_node") + node_offset) % len(ring)).alias("arc")
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key_col: str = "text",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add `shard`, a zero-based shard id, and `slot`, a consecutive zero-based row number within the shard.

    No shard exceeds `1 + slack` times the mean row count, rounded up; without slack, counts differ
    by at most one. More slack means fewer rows overflow, so fewer move when a shard is added. The
    most frequent keys are assigned first, in power-of-two tiers. Rows with the same `key_col` value
    are therefore co-located, unless such groups alone exceed their shard's capacity.

    Null and empty keys are treated like any other, and long keys are hashed in full. Rows with the
    same key are ordered by a hash of `doc_id`, which may be null, and each duplicate row gets its own
    slot. Other columns pass through unless a result column has the same name. Empty input produces
    empty output.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring needs from 1 to {MAX_NODES} nodes in all, and slack must not be negative"
        )
    spark = docs.sparkSession
    ring = build_ring(spark, num_shards, virtual_nodes)
    packed = pack_row(docs, point=xxhash64(key_col), lot=xxhash64("doc_id"))
    hashes = materialize(packed.drop("row"))
    num_rows = hashes.count()
    duplicate_counts = materialize(
        hashes.groupBy("point")
        .agg(F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )

    def add_ranking_keys(df: DataFrame) -> DataFrame:
        df = join_skewed(
            _with_arcs(df, ring),
            duplicate_counts,
            ["point"],
            ["lot"],
            "left",
            outline=hashes,
        )
        tier = coalesce(length(F.bin("copies")) - 1, lit(0)).cast("long")
        range_block = array(
            shiftright("point", 63 - (num_rows // _ROWS_PER_BLOCK).bit_length())
        )
        salted_block = array("point", pmod("lot", ceil(sqrt("copies"))))
        return df.withColumns(
            {
                "tier": tier,
                "block": when(tier < _HOT_TIER, range_block).otherwise(salted_block),
            }
        )

    ranking_keys = add_ranking_keys(hashes)
    group_cols = ["tier", "arc"]
    loads = {
        (tier, arc): size
        for tier, arc, size in ranking_keys.groupBy(group_cols).count().collect()
    }
    allocations = allocate_with_overflow(
        loads, ring, compute_shard_capacities(num_rows, num_shards, slack)
    )
    allocations = literal_table(
        spark,
        allocations,
        ", ".join(f"{name} bigint" for name in ShardAllocation._fields),
    )
    assigned = assign_rank_ranges(
        rank_rows(
            add_ranking_keys(packed),
            group_cols,
            "block",
            ["point", "lot"],
            ranking_keys,
        ),
        allocations,
        group_cols,
    )
    return unpack_row(
        assigned, shard=col("shard").cast("int"), slot=col("first_slot") + col("place")
    )


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to `path`, which must not exist, and return the data read back.

    Each file is sorted by slot. Multiple tasks write to each shard, which avoids another shuffle.
    """
    assigned.sortWithinPartitions("shard", "slot").write.options(
        **PARQUET_OPTIONS
    ).partitionBy("shard").parquet(path)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(path)
