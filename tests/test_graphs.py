"""Tests comparing graph algorithms and near-duplicate grouping with brute-force results on synthetic data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tests.comparing import collect_dicts, sorted_rows
from tripmill.audits.near_duplicates import group_near_duplicates
from tripmill.operators.graphs import (
    MAX_PATH_NODES,
    cheapest_paths,
    connected_components,
    page_rank,
)
from tripmill.reports.queries import zone_rank
from tripmill.session import create_small_dataframe


def reference_components(edges):
    """Return the connected components that contain at least two nodes."""
    component_by_node = {}
    for source, target in edges:
        component = component_by_node.get(source, {source}) | component_by_node.get(
            target, {target}
        )
        component_by_node.update(dict.fromkeys(component, component))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def reference_page_rank(nodes, weights):
    """Compute the PageRank fixed point by solving a dense linear system."""
    matrix = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        dtype=float,
    )
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * matrix.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges = [
        *pairwise(range(500)),
        *((1999, leaf) for leaf in range(1000, 1400)),
        *random_edges,
        (5000, 5000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in sorted_rows(
        connected_components(
            create_small_dataframe(spark, edges * 2, "source int, target int")
        )
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )


@pytest.mark.parametrize(
    "weights",
    [{}, {(0, 1): 9, (1, 0): 1, (2, 0): 1, (2, 3): 3}],
    ids=["no edges", "trap"],
)
def test_page_rank_converges_to_fixed_point(spark, weights):
    nodes_df = create_small_dataframe(spark, [(node,) for node in range(5)], "node int")
    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_small_dataframe(
        spark, weighted_edges, "source int, target int, weight int"
    )
    assert dict(sorted_rows(page_rank(nodes_df, edges_df))) == pytest.approx(
        reference_page_rank(range(5), weights), abs=1e-9
    )


def test_zone_rank_matches_trip_weighted_page_rank(spark, awkward_lake):
    route_counts = Counter(
        sorted_rows(
            awkward_lake["fact_trips"].select(
                "pickup_location_id", "dropoff_location_id"
            )
        )
    )
    weights = {
        route: trip_count
        for route, trip_count in route_counts.items()
        if route[0] != route[1]
    }
    ranked_zones = collect_dicts(zone_rank(spark, awkward_lake.root))
    expected = reference_page_rank(
        sorted({zone for route in route_counts for zone in route}), weights
    )
    assert {
        zone["location_id"]: zone["score"] for zone in ranked_zones
    } == pytest.approx(expected, abs=1e-9)
    for zone, (endpoint_index, column) in product(
        ranked_zones, enumerate(["trips_out", "trips_in"])
    ):
        assert zone[column] == sum(
            trip_count
            for route, trip_count in weights.items()
            if route[endpoint_index] == zone["location_id"]
        )


def test_zone_rank_is_empty_without_trips(spark, empty_lake):
    assert zone_rank(spark, empty_lake.root).collect() == []


def test_cheapest_paths_prefer_fewer_hops_and_allow_zero_cost_edges(spark):
    edges = [
        (0, 1, 0),
        (1, 0, 0),
        (1, 2, 5),
        (0, 2, 5),
        (2, 3, 1),
        (0, 3, 9),
        (0, 3, 8),
    ]
    paths_df = cheapest_paths(
        create_small_dataframe(spark, edges, "source int, target int, cost int"),
        node_count=5,
    )
    assert sorted_rows(paths_df) == [
        (0, 1, 0, 1),
        (0, 2, 5, 1),
        (0, 3, 6, 2),
        (1, 0, 0, 1),
        (1, 2, 5, 1),
        (1, 3, 6, 2),
        (2, 3, 1, 1),
    ]


def test_cheapest_paths_handle_long_chains_and_enforce_node_limit(spark):
    chain_df = create_small_dataframe(
        spark,
        [(*edge, 2) for edge in pairwise(range(300))],
        "source int, target int, cost int",
    )
    expected = [
        (start, end, 2 * (end - start), end - start)
        for start, end in combinations(range(300), 2)
    ]
    assert sorted_rows(cheapest_paths(chain_df, node_count=300)) == expected
    with pytest.raises(ValueError, match="at most"):
        cheapest_paths(chain_df, MAX_PATH_NODES + 1)


@pytest.mark.parametrize(
    "tick", [timedelta(seconds=10), timedelta(seconds=10, microseconds=1)]
)
def test_near_duplicate_groups_match_pairwise_comparison(spark, tick):
    rng = random.Random(11)
    start = datetime(2025, 1, 31, 23, 58)
    minute = timedelta(minutes=1)
    trips = []
    for i in range(1200):
        pickup, dropoff = (
            base + tick * rng.randrange(26) for base in (start, start + 10 * minute)
        )
        trips.append((f"{rng.random():.9f}", i % 150 or None, pickup, dropoff))
    edges = [
        (left[0], right[0])
        for left, right in combinations(trips, 2)
        if left[1] == right[1]
        and abs(left[2] - right[2]) <= minute
        and abs(left[3] - right[3]) <= minute
    ]
    expected = sorted(
        (trip_id, min(group), len(group))
        for group in reference_components(edges)
        for trip_id in group
    )
    assert sorted_rows(group_near_duplicates(make_silver_df(spark, trips))) == expected


def test_near_duplicate_chain_can_span_multiple_days(spark):
    pickup_times = [
        datetime(2025, 1, 1) + timedelta(minutes=step) for step in range(3000)
    ]
    chain = [
        (f"{step:04d}", 1, time, time + timedelta(minutes=5))
        for step, time in enumerate(pickup_times)
    ]
    trip_outside_tolerance = (
        "late",
        1,
        *(time + timedelta(seconds=60, microseconds=1) for time in chain[-1][2:]),
    )
    grouped_df = group_near_duplicates(
        make_silver_df(spark, [*chain, trip_outside_tolerance])
    )
    assert sorted_rows(grouped_df) == [(trip[0], "0000", 3000) for trip in chain]


def make_silver_df(spark, trips):
    schema = "trip_id string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    constant_columns = (
        "1 pickup_location_id",
        "2 dropoff_location_id",
        "3.5 trip_distance_miles",
        "9.9 fare_amount",
    )
    return create_small_dataframe(spark, trips, schema).selectExpr(
        "*", *constant_columns
    )
