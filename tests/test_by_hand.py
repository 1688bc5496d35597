"""Tests for reports and audits on six synthetic trips, with manually calculated expected results.

Zone 132 is an airport in the East borough, 236 is in the West borough, and 7 is missing from the zone lookup.
"""

from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.comparing import sorted_rows
from tests.made_up import (
    T1,
    T2,
    VALID_TRIP,
    between,
    make_bronze_df,
    make_load,
    make_lookup_tables,
    make_raw_zones_df,
    make_record,
)
from tripmill.audits import plausibility, raw_records
from tripmill.audits.zones import diff_zone_lookup
from tripmill.cli import QUERIES
from tripmill.lake import Lake
from tripmill.model.staging import stage
from tripmill.plans.build import build
from tripmill.sources.scratch import materialize

NEXT_YEAR = datetime(2026, 2, 3, tzinfo=timezone.utc)
ZERO_EXTRA_CHARGES = dict.fromkeys(
    list(VALID_TRIP)[list(VALID_TRIP).index("extra") :], 0
)


def make_trip_record(
    start: str,
    minutes: int,
    route: tuple,
    miles: float,
    fare: float,
    tip: float,
    total: float,
    **overrides,
) -> str:
    pickup = datetime.fromisoformat(start)
    route_fields = {
        "PULocationID": route[0],
        "DOLocationID": route[1],
        "trip_distance": miles,
    }
    amount_fields = ZERO_EXTRA_CHARGES | {
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": total,
    }
    return make_record(
        **between(pickup, pickup + timedelta(minutes=minutes))
        | route_fields
        | amount_fields
        | overrides
    )


FIRST_TRIP = make_trip_record(
    "2025-01-15 08:00", 30, (132, 236), 10, 40, 10, 52, Airport_fee=2, passenger_count=2
)
BACK_TO_BACK_TRIP = make_trip_record(
    "2025-01-15 08:30", 10, (132, 236), 2, 10, 1, 12, passenger_count=0
)
OVERNIGHT_TRIPS = [
    make_trip_record(
        "2025-01-15 23:50",
        20,
        (7, 7),
        0,
        0,
        0,
        0,
        VendorID=None,
        payment_type=8,
        store_and_fwd_flag=flag,
    )
    for flag in "NY"
]
SATURDAY_TRIP = make_trip_record(
    "2025-01-18 12:00", 60, (236, 132), 20, 50, -2, 45, payment_type=2
)
NEXT_YEAR_TRIP = make_trip_record(
    "2026-01-14 08:00", 15, (132, 132), 1, 16, 0, 16, VendorID=1
)
REFUNDS = [
    make_trip_record(
        "2025-01-15 08:00", 30, (132, 236), 10, -40, 0, total, payment_type=2
    )
    for total in (-52, -1)
]
LATE_RECORDS = [
    FIRST_TRIP,
    *(
        make_trip_record("2025-01-20 10:00", 5, (236, 236), miles, 9, 0, 9)
        for miles in (1, 1, -1)
    ),
]


@pytest.fixture(scope="module")
def small_lake(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("by_hand")))
    january_rows = make_load(
        [FIRST_TRIP, BACK_TO_BACK_TRIP, *OVERNIGHT_TRIPS, SATURDAY_TRIP, *REFUNDS]
    ) + make_load([FIRST_TRIP], at=T2, first_row=10)
    later_rows = make_load(LATE_RECORDS, "2025-03") + make_load(
        [NEXT_YEAR_TRIP], "2026-01", NEXT_YEAR
    )
    lake.table("bronze_trips").replace(make_bronze_df(spark, january_rows, later_rows))
    zones_df = make_raw_zones_df(
        spark,
        [("132", "East", "Field", "Air", T1), ("236", "West", "Park", "Core", T1)],
    )
    build(lake, make_lookup_tables(spark) | {"zone_lookup": zones_df})
    return lake


def assert_rows_equal(df, expected: list[tuple]) -> None:
    def normalize_row(row: tuple) -> tuple:
        return tuple(
            round(float(value), 9) if isinstance(value, Decimal | float) else value
            for value in row
        )

    assert Counter(map(normalize_row, sorted_rows(df))) == Counter(
        map(normalize_row, expected)
    )


def jan(day: int, *time: int) -> date | datetime:
    return datetime(2025, 1, day, *time) if time else date(2025, 1, day)


EXPECTED = {
    "revenue_by_month_payment": [
        ("2025-01", -1, "code -1", 2, 0, 0, 0, 0),
        ("2025-01", 1, "code 1", 2, 50, 11, 64, 32),
        ("2025-01", 2, "code 2", 1, 50, -2, 45, 45),
        ("2026-01", 1, "code 1", 1, 16, 0, 16, 16),
    ],
    "revenue_cube": [
        ("-1", 2, 0, 0, 1),
        ("1", 1, 1, 16, 1),
        ("2", 3, 32, 109, 2),
        ("ALL", 6, 33, 125, 3),
    ],
    "charge_breakdown": [
        ("2025-01", "tip_amount", 3, 9, 9 / 109),
        ("2025-01", "tolls_amount", 0, 0, 0),
    ],
    "daily_revenue_trend": [
        (jan(1), 0, 0, 0, 0),
        (jan(15), 4, 64, 64 / 7, 64),
        (jan(21), 0, 0, 109 / 7, 109),
        (jan(22), 0, 0, 45 / 7, 109),
        (date(2025, 2, 1), 0, 0, 0, 0),
    ],
    "year_over_year": [
        ("2025-01", "East", 2, 64, None, None, None),
        ("2025-01", "Unknown", 2, 0, None, None, None),
        ("2025-01", "West", 1, 45, None, None, None),
        ("2026-01", "East", 1, 16, 2, 64, 0.25),
    ],
    "demand_by_weekday_hour": [
        (1, 0, "Lunes", "Madrugada", False, 0, 0, None, None),
        (3, 0, "Miércoles", "Madrugada", False, 0, 0, 0, None),
        (3, 8, "Miércoles", "Mañana", True, 3, 80, 1.5, 1.5),
        (3, 23, "Miércoles", "Noche", False, 2, 0, 1, 1),
        (6, 12, "Sábado", "Tarde", False, 1, 45, 1, 1),
    ],
    "top_pickup_zones": [
        ("2025-01", 1, 7, None, None, 2, 0, 0.4),
        ("2025-01", 2, 132, "Field", "East", 2, 64, 0.4),
        ("2025-01", 3, 236, "Park", "West", 1, 45, 0.2),
    ],
    "borough_flows": [
        ("East", "East", "Mañana", 1, 16, 1, 1 / 3),
        ("East", "West", "Mañana", 2, 64, 6, 2 / 3),
        ("Unknown", "Unknown", "Noche", 2, 0, 0, 1),
        ("West", "East", "Tarde", 1, 45, 20, 1),
    ],
    "route_travel_times": [
        (7, 7, False, 2, 20, 20, 0),
        (132, 132, True, 1, 15, 15, 16),
        (132, 236, True, 2, 10, 30, 10),
        (236, 132, False, 1, 60, 60, 50),
    ],
    "rush_hour_speed": [
        ("East", False, True, 3, 13, 60 * 13 / 55, 66 / 13),
        ("West", True, False, 1, 20, 20, 2.5),
    ],
    "airport_traffic": [
        ("2025-01", 132, "from", "Field", 2, 64, 2, 1, 20),
        ("2025-01", 132, "to", "Field", 1, 45, 0, 1, 60),
        ("2026-01", 132, "from", "Field", 1, 16, 0, 1, 15),
        ("2026-01", 132, "to", "Field", 1, 16, 0, 1, 15),
    ],
    "tipping_patterns": [
        (1, 1, "Mañana", 3, 2, 11, 11 / 66, 0.175),
        (2, 1, "Tarde", 1, 0, -2, -0.04, None),
    ],
    "zone_net_flow": [
        (7, jan(15, 23), 2, 0, -2, -2),
        (7, jan(16, 0), 0, 2, 2, 2),
        (132, jan(15, 8), 2, 0, -2, -2),
        (132, jan(18, 13), 0, 1, 1, 1),
    ],
    "peak_trips_in_progress": [
        (jan(15), 4, 2, jan(15, 23, 50)),
        (jan(16), 2, 2, jan(16, 0)),
        (jan(18), 1, 1, jan(18, 12)),
    ],
    "calendar_activity": [
        (20250115, False, 4, 2),
        (20250116, False, 0, 2),
        (20250117, False, 0, 0),
        (20250118, True, 1, 1),
    ],
    "clock_activity": [
        ("00:10", 0, 2),
        ("08:00", 2, 0),
        ("08:30", 1, 1),
        ("08:31", 0, 0),
    ],
    "load_latency": [
        ("2025-01", 2, T1, T2, 1, 64, 94),
        ("2025-02", 0, None, None, 0, None, None),
        ("2025-03", 1, T1, T1, 0, 5, 5),
    ],
    "load_gaps": [(8, 9, 2)],
    "refund_matching": [(-52, 1, False), (-1, 0, True)],
    "late_row_recovery": [("2025-03", "2025-01", 4, 3, 1, 1, 9)],
    "total_mismatch": [
        ("2025-01", -1, 2, 0, 0, 0, 0),
        ("2025-01", 2, 3, 1, 1, -2, 4),
        ("2026-01", 1, 1, 0, 0, 0, 0),
    ],
    "vendor_scorecard": [
        ("2025-01", -1, "code -1", 2, 0, 0, 2, 0, 1, 0),
        ("2025-01", 2, "code 2", 6, 2, 1, 3, 1 / 3, 0, 1),
        ("2025-03", 2, "code 2", 4, 4, 0, 0, 1, 0, 0),
    ],
    "record_lineage": [(1, "kept", 1), (10, "duplicate", 1), (1, "rejected", None)],
    "reject_reasons_by_month": [
        ("2025-01", "negative_amount", 2, 2, 2, 0.25),
        ("2025-03", "invalid_distance", 0, 1, 0, 0),
        ("2025-03", "pickup_outside_source_month", 4, 4, 3, 1),
    ],
    "check_unique": [(2, 2, T1, T2, 52)],
    "trip_key_migration": [(1, False), (2, False), (2, True)],
    "check_relationships": [("pickup_location_id", 7), ("dropoff_location_id", 7)] * 2,
}
# Row filters and column selections for queries whose output is only partially compared.
ROW_FILTERS = {
    "revenue_cube": "year_month = 'ALL' AND payment_type = 'ALL' AND rate_code = 'ALL'",
    "charge_breakdown": "year_month = '2025-01' AND charge LIKE 't%'",
    "daily_revenue_trend": "string(date_day) IN ('2025-01-01', '2025-01-15', '2025-01-21', '2025-01-22', '2025-02-01')",
    "demand_by_weekday_hour": "trips > 0 OR hour = 0 AND day_of_week IN (1, 3)",
    "top_pickup_zones": "year_month = '2025-01'",
    "zone_net_flow": "year(hour_start) = 2025 AND location_id != 236",
    "peak_trips_in_progress": "year(date_day) = 2025",
    "calendar_activity": "date_key BETWEEN 20250115 AND 20250118",
    "clock_activity": "time_key IN (10, 800, 830, 831)",
    "load_latency": "source_month < '2025-04'",
    "vendor_scorecard": "source_month < '2026'",
    "record_lineage": "source_file LIKE '2025%' AND file_row_number IN (1, 10)",
    "reject_reasons_by_month": "breaking_rows > 0",
    "trip_key_migration": "total_amount < 13",
}
SELECTED_COLUMNS = {
    "revenue_cube": "vendor trips miles revenue pickup_zones",
    "calendar_activity": "date_key is_weekend pickups dropoffs",
    "clock_activity": "time_label pickups dropoffs",
    "load_gaps": "gap_start gap_end missing_rows",
    "refund_matching": "refund_amount matches isnull(matched_trip_id)",
    "record_lineage": "file_row_number fate kept_row_number",
    "check_unique": "occurrences loads first_loaded_at last_loaded_at excess_amount",
    "trip_key_migration": "trips_sharing was_collapsed",
    "check_relationships": "column_name missing_key",
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, small_lake, name):
    result_df = QUERIES[name](spark, small_lake.root).filter(
        ROW_FILTERS.get(name, "true")
    )
    assert_rows_equal(
        result_df.selectExpr(*SELECTED_COLUMNS.get(name, "*").split()), EXPECTED[name]
    )


def test_zone_lookup_diff_reports_added_moved_and_removed_zones(spark, small_lake):
    new_zones_df = make_raw_zones_df(
        spark, [("132", "North", "Field", "Air", T1), ("07", "East", "Pier", "N/A", T1)]
    )
    changes_df = diff_zone_lookup(
        small_lake["silver_zones"], new_zones_df, small_lake["silver_trips"]
    )
    expected = [(7, "added", 2), (132, "moved", 4), (236, "removed", 3)]
    assert_rows_equal(changes_df.select("location_id", "change", "trips"), expected)


def test_fare_equal_to_iqr_threshold_is_not_an_outlier(spark):
    fares = [10, 10, 10, 11, 12, 12, 18, 18.01]
    trips_df = materialize(
        stage(
            make_bronze_df(
                spark,
                make_load(
                    make_record(fare_amount=fare, extra=n)
                    for n, fare in enumerate(fares)
                ),
            )
        )
    )
    assert_rows_equal(
        plausibility.find_fare_outliers(trips_df).drop("trip_id"),
        [(1, 2, 18.01, 10, 12, 8)],
    )


def test_volume_baseline_includes_days_without_trips(spark):
    trips_per_day = {1: 4, 8: 2, 22: 6, 29: 1, 30: 1, 3: 2, 10: 2, 31: 2}
    records = (
        make_trip_record(f"2025-01-{day:02} 09:00", 5, (1, 2), 1, n, 0, n)
        for day in trips_per_day
        for n in range(trips_per_day[day])
    )
    flagged_df = plausibility.flag_volume_anomalies(
        materialize(stage(make_bronze_df(spark, make_load(records))))
    ).filter("day(date_day) >= 28")
    expected = [(0, None, "unknown"), (1, 3, "low"), (1, 0, "high"), (2, 1, "normal")]
    assert_rows_equal(
        flagged_df,
        [(jan(day), *values) for day, values in enumerate(expected, start=28)],
    )


def test_duplicate_json_keys_count_once_per_record_and_type(spark):
    records = [
        '{"meter": {"a": 1, "a": 2}, "extra": 1e0}',
        '{"extra": 1, "extra": 2, "extra": "3"}',
        "[]",
        "{}",
    ]
    assert_rows_equal(
        raw_records.profile_json_keys(make_bronze_df(spark, make_load(records))).drop(
            "source_file"
        ),
        [
            ("meter", "object", 1, 0.25, False),
            ("extra", "number", 2, 0.5, True),
            ("extra", "string", 1, 0.25, True),
        ],
    )
