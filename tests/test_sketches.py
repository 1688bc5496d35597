"""Tests that sketch estimates stay within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.comparing import collect_dicts, sorted_rows
from tests.made_up import read_rows
from tripmill.reports import queries


@pytest.fixture(params=["awkward_lake", "city_lake", "empty_lake"])
def any_lake(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, values, quantile):
    sorted_values = sorted(values)
    rank_tolerance = 0.002 * len(values) + 1
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_delivery_profile(spark, awkward_export):
    column_values = defaultdict(list)
    for row in read_rows(awkward_export, "landed_trips"):
        for name, value in row.items():
            if isinstance(value, float) and math.isfinite(value):
                column_values[row["source_month"], name].append(value)
    profile = sorted_rows(queries.approx_delivery_profile(spark, awkward_export))
    assert [row[:2] for row in profile] == sorted(column_values)
    for month, name, count, distinct_count, median, p99 in profile:
        values = column_values[month, name]
        assert (count, distinct_count) == (len(values), approx_count(len(set(values))))
        assert_is_quantile(median, values, 0.5)
        assert_is_quantile(p99, values, 0.99)


def test_profile_includes_columns_without_finite_values(spark):
    landed_df = spark.sql("""
        SELECT 'm' AS source_month, double(a) AS a, double(b) AS b
        FROM VALUES ('NaN', '-0.0'), ('-Infinity', '0.0'), (NULL, NULL) AS t(a, b)
    """)
    profile = sorted_rows(queries.sketches.profile_delivery(landed_df))
    assert profile == [("m", "a", 0, 0, None, None), ("m", "b", 2, 1, 0.0, 0.0)]


def test_distinct_trips_and_routes(spark, any_lake):
    trips_by_period = defaultdict(list)
    for row in collect_dicts(any_lake["stage_trips"].filter("dq_issue IS NULL")):
        for period in (row["source_month"], row["source_month"][:4], "ALL"):
            trips_by_period[period].append(
                (
                    row["trip_id"],
                    (row["pickup_location_id"], row["dropoff_location_id"]),
                )
            )
    expected = [
        (
            period,
            len(rows),
            *(approx_count(len(set(values))) for values in zip(*rows, strict=True)),
        )
        for period, rows in sorted(trips_by_period.items())
    ]
    assert sorted_rows(queries.approx_distinct_trips(spark, any_lake.root)) == expected


def test_trip_quantiles(spark, any_lake):
    boroughs = dict(sorted_rows(any_lake["dim_zone"].select("location_id", "borough")))
    groups = defaultdict(list)
    for row in collect_dicts(any_lake["fact_trips"]):
        borough = boroughs.get(row["pickup_location_id"], "Unknown")
        for measure in ("fare_amount", "trip_distance_miles", "trip_duration_minutes"):
            groups[row["source_month"], borough, measure].append(float(row[measure]))
    estimates = sorted_rows(queries.approx_trip_quantiles(spark, any_lake.root))
    assert [row[:4] for row in estimates] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in estimates:
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            assert_is_quantile(estimate, groups[row[:3]], quantile)


def test_heavy_hitter_routes(spark, any_lake):
    route_counts = Counter(
        sorted_rows(
            any_lake["fact_trips"].select("pickup_location_id", "dropoff_location_id")
        )
    )
    total_trips = route_counts.total()
    heavy_hitters = sorted_rows(queries.approx_heavy_routes(spark, any_lake.root))
    assert {row[:2] for row in heavy_hitters} >= {
        route for route, count in route_counts.items() if count > 0.002 * total_trips
    }
    for pickup, dropoff, estimate, reported_total in heavy_hitters:
        assert route_counts[pickup, dropoff] >= 0.001 * total_trips
        assert (estimate, reported_total) == (
            pytest.approx(route_counts[pickup, dropoff], abs=0.0004 * total_trips),
            total_trips,
        )
