"""Tests comparing the distributed operators with brute-force results on synthetic data with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from math import ceil

import pytest
from pyspark.sql.functions import col, floor

from tests.comparing import sorted_rows
from tripmill.operators.joins import join_group_summary
from tripmill.operators.quantiles import (
    LOWER_MEDIAN,
    quantile_position,
    order_statistics,
    upper_median,
    value_counts,
)
from tripmill.operators.sequences import find_gaps, peak_running_sum
from tripmill.session import create_small_dataframe


@pytest.fixture
def dice():
    return random.Random(7)


def skewed_key(rng):
    return 0 if rng.random() < 0.4 else rng.randrange(200)


def test_order_statistics_are_exact(spark, dice):
    samplers = [
        lambda: dice.randrange(-3, 4),
        lambda: dice.gauss(0, 1e9),
        lambda: 5 + dice.random() * 1e-9,
        lambda: None,
    ]
    rows = [(skewed_key(dice), dice.choice(samplers)()) for _ in range(1500)] + [
        (-1, None)
    ]
    values_by_key = defaultdict(list)
    for key, value in sorted(row for row in rows if row[1] is not None):
        values_by_key[key].append(value)
    expected = [
        (key, n, values[ceil(n / 2) - 1], values[n // 2], values[ceil(9 * n / 10) - 1])
        for key, values in values_by_key.items()
        for n in [len(values)]
    ]
    counts_df = value_counts(
        create_small_dataframe(spark, rows, "key int, value double"), ["key"], "value"
    )
    quantiles = {
        "lower": LOWER_MEDIAN,
        "upper": upper_median,
        "p90": quantile_position(9, 10),
    }
    assert (
        sorted_rows(order_statistics(counts_df, ["key"], "value", quantiles))
        == expected
    )


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_finds_gaps_within_and_across_blocks(spark, dice, block_bits):
    positions = {
        "whole": list(range(1, 50)),
        "holes": sorted(dice.sample(range(-5, 400), 300)),
        "extremes": [-(2**63), 0, 2**63 - 1],
        "negative": [-4, -1],
    }
    expected = [
        (key, previous + 1, current - 1)
        for key, numbers in sorted(positions.items())
        for previous, current in pairwise(
            [0, *(number for number in numbers if number > 0)]
        )
        if current - previous > 1
    ]
    df = create_small_dataframe(
        spark,
        [(key, n) for key, numbers in positions.items() for n in numbers],
        "key string, n bigint",
    )
    assert sorted_rows(find_gaps(df, "key", "n", block_bits)) == expected


def test_peak_running_sum_matches_sequential_scan(spark, dice):
    rows = [
        (skewed_key(dice), dice.randrange(100), dice.choice([-1, 1]))
        for _ in range(2000)
    ]
    expected = []
    for key in sorted({row[0] for row in rows}):
        events = [row[1:] for row in rows if row[0] == key]
        net_deltas = Counter()
        for time, delta in sorted(events):
            net_deltas[time] += delta
        running_sums = list(accumulate(net_deltas.values()))
        increment_count = sum(delta > 0 for _, delta in events)
        expected.append(
            (
                key,
                increment_count,
                max(running_sums),
                list(net_deltas)[running_sums.index(max(running_sums))],
            )
        )
    df = create_small_dataframe(spark, rows, "key int, time int, delta int")
    assert (
        sorted_rows(peak_running_sum(df, "key", "time", block=floor(col("time") / 7)))
        == expected
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_group_summary_matches_for_broadcast_and_salted_joins(
    spark, dice, max_broadcast_rows
):
    rows = [(row_id, skewed_key(dice) or None) for row_id in range(600)]
    summary = {key: f"about {key}" for key in (None, *range(1, 100), 999)}
    summary_df = create_small_dataframe(
        spark, list(summary.items()), "key int, note string"
    )
    joined_df = join_group_summary(
        create_small_dataframe(spark, rows, "id int, key int"),
        summary_df,
        ["key"],
        ["id"],
        max_broadcast_rows,
    )
    assert sorted_rows(joined_df) == [
        (row_id, key, summary.get(key)) for row_id, key in rows
    ]
