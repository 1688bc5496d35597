import math
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from tests.llm.made_up import (
    docs_from_texts,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tripmill.llm.sharding import (
    Node,
    assign_shards,
    build_ring,
    allocate_with_overflow,
    write_shards,
)

KEYS = [f"key {i}" for i in range(3001)]


def validated_shard_sizes(rows: list) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the sorted row counts per shard."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(map(len, slots_by_shard.values()))


@pytest.mark.usefixtures("any_join_plan")
def test_edge_case_rows_round_trip_through_balanced_shards(docs, rows, tmp_path):
    sharded_df = assign_shards(add_conflicting_columns(docs, "slot"), 4)
    assert "Python" not in sharded_df._jdf.queryExecution().sparkPlan().toString()
    written_rows = check_and_drop_conflicting_columns(
        write_shards(sharded_df, str(tmp_path / "shards"))
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in written_rows
    ) == Counter(rows)
    assert validated_shard_sizes(written_rows) == sorted(
        len(rows[shard::4]) for shard in range(4)
    )


def test_keys_map_to_next_ring_node_with_enough_slack(spark):
    ring = build_ring(spark, 5, 16)
    for row in assign_shards(
        docs_from_texts(spark, KEYS), 5, virtual_nodes=16, slack=4
    ).collect():
        key_hash = (xxh64_intdigest(row.text.encode(), 42) + 2**63) % 2**64 - 2**63
        assert row.shard == ring[bisect_left(ring, (key_hash,)) % len(ring)].shard


def test_overflow_moves_clockwise_without_displacing_primary_allocations():
    ring = [Node(-9, 0), Node(0, 1), Node(5, 2), Node(9, 1)]
    allocations = allocate_with_overflow(
        {(0, 2): 8, (0, 1): 2, (0, 0): 1}, ring, [4, 4, 3]
    )
    primary = [(0, 0, 1, 0, 0), (1, 0, 2, 1, 0), (2, 0, 3, 2, 0)]
    overflow = [(2, 3, 2, 1, 2), (2, 5, 3, 0, 1)]
    assert [allocation[1:] for allocation in allocations] == primary + overflow


def test_adding_shard_moves_few_rows_and_duplicates_are_colocated(spark):
    docs = docs_from_texts(spark, KEYS + KEYS[:100] * 3)
    before, after = (
        assign_shards(docs, n_shards).sort("doc_id").collect() for n_shards in (8, 9)
    )
    assert validated_shard_sizes(before) == [412] * 3 + [413] * 5
    assert len({(row.text, row.shard) for row in before}) == len(KEYS)
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after, strict=True))
        < 2 * len(before) / 9
    )
    assert assign_shards(docs.repartition(7), 8).sort("doc_id").collect() == before


@pytest.mark.parametrize("slack", [0, 0.1])
def test_hot_key_overflows_to_other_shards(spark, slack):
    texts = KEYS + ["hot"] * 1500
    sizes = validated_shard_sizes(
        assign_shards(docs_from_texts(spark, texts), 16, slack=slack).collect()
    )
    assert sum(sizes) == len(texts) and sizes[-1] == math.ceil(
        (1 + slack) * len(texts) / 16
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark, no_docs, tmp_path):
    assert validated_shard_sizes(
        assign_shards(docs_from_texts(spark, ["a", "a", None]), 16).collect()
    ) == [1, 1, 1]
    assert (
        write_shards(assign_shards(no_docs, 16), str(tmp_path / "shards")).collect()
        == []
    )
