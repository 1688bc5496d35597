"""Tests for joins on skewed keys when the lookup table is too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tripmill.operators.graphs import connected_components
from tripmill.operators.joins import join_skewed
from tripmill.session import clone_session

ROWS, TASKS = 24_000, 12


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(TASKS),
    }
    return clone_session(spark, settings)


@pytest.fixture(scope="module")
def rows(unaided):
    """Return a skewed DataFrame where a third of the rows have join key 8 and another third have a null key."""
    return unaided.range(ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    )


@pytest.fixture(scope="module")
def lookup(unaided):
    """Return a lookup table with two rows per even key and a narrower key type than the `rows` fixture."""
    return unaided.range(ROWS).selectExpr("int(id - id % 2) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    salted_df = join_skewed(rows, lookup, ["key"], ["id"], how, max_broadcast_bytes=0)
    expected_df = rows.join(lookup, "key", how)
    assert salted_df.columns == expected_df.columns
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


def test_salting_spreads_hot_and_null_keys_across_partitions(rows, lookup):
    def max_partition_fraction(joined_df):
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    assert max_partition_fraction(rows.join(lookup, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(
            join_skewed(rows, lookup, ["key"], ["id"], "left", max_broadcast_bytes=0)
        )
        < 2.5 / TASKS
    )


def test_handles_empty_input_on_either_side(rows, lookup):
    assert join_skewed(
        rows.limit(0), lookup, ["key"], ["id"], max_broadcast_bytes=-1
    ).isEmpty()
    assert (
        join_skewed(
            rows, lookup.limit(0), ["key"], ["id"], "left", max_broadcast_bytes=-1
        ).count()
        == ROWS
    )


def test_rejects_join_types_that_expose_replicated_lookup_rows(rows, lookup):
    with pytest.raises(ValueError, match="not full"):
        join_skewed(rows, lookup, ["key"], ["id"], "full")


def test_connected_components_handles_hub_vertices_with_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr("tripmill.operators.joins._stored_bytes", lambda df: 1 << 50)
    edges_df = spark.range(2, 600).selectExpr(
        "id AS source", "bigint(id % 10 = 0) AS target"
    )
    component_sizes_df = connected_components(edges_df).groupBy("component").count()
    assert sorted(size for _, size in component_sizes_df.collect()) == [60, 540]
