"""Tests for data quality rule boundaries and trip key generation. All records are synthetic."""

from decimal import Decimal
from hashlib import md5

import pytest

from tests.comparing import collect_dicts
from tests.made_up import (
    MISSING,
    T1,
    T2,
    VALID_TRIP,
    between,
    make_bronze_df,
    make_load,
    make_lookup_tables,
    make_record,
)
from tripmill.model.gold import trip_facts
from tripmill.model.silver import clean_trips
from tripmill.model.staging import REJECT_REASONS, stage

INVALID_CASES = [
    ({"tip_amount": "abc"}, "invalid_numeric"),
    ({"fare_amount": 10**10}, "invalid_numeric"),
    ({"Airport_fee": "x", "airport_fee": 1.75}, "invalid_numeric"),
    ({"RatecodeID": True, "tpep_pickup_datetime": None}, "invalid_numeric"),
    ({"tpep_pickup_datetime": "soon"}, "missing_timestamp"),
    ({"tpep_dropoff_datetime": MISSING}, "missing_timestamp"),
    (
        {"tpep_pickup_datetime": "2024-12-31 23:59:59.999999"},
        "pickup_outside_source_month",
    ),
    (between("2025-01-31 23:50:00", "2025-02-01 00:10:00"), None),
    (between("2025-01-15 08:30:00", "2025-01-15 08:30:00"), "non_positive_duration"),
    (between("2025-01-15 08:30:00", "2025-01-15 08:30:00.000001"), None),
    (between("2025-01-15 08:30:00", "2025-01-16 08:30:00.999"), None),
    (between("2025-01-15 08:30:00.999", "2025-01-16 08:30:01"), "duration_over_24h"),
    ({"PULocationID": 1, "DOLocationID": 265}, None),
    ({"DOLocationID": 266}, "invalid_location"),
    ({"DOLocationID": None}, "invalid_location"),
    ({"PULocationID": 0, "fare_amount": -1}, "invalid_location"),
    ({"trip_distance": None}, "invalid_distance"),
    ({"trip_distance": -0.005}, "invalid_distance"),
    ({"trip_distance": -0.004}, None),
    ({"trip_distance": 500.004}, None),
    ({"trip_distance": 500.005}, "distance_over_500_miles"),
    ({"fare_amount": None, "total_amount": -1}, "missing_amount"),
    ({"total_amount": MISSING}, "missing_amount"),
    ({"fare_amount": -0.01}, "negative_amount"),
    ({"total_amount": -0.01}, "negative_amount"),
    ({"fare_amount": 0, "tip_amount": -1, "passenger_count": -1}, None),
    (
        {
            "VendorID": None,
            "payment_type": 9,
            "store_and_fwd_flag": "?",
            "passenger_count": 0,
        },
        None,
    ),
]
EQUIVALENT_OVERRIDES = [
    {"Airport_fee": MISSING, "airport_fee": 1.75},
    {"tolls_amount": None},
    {"tolls_amount": -0.0, "passenger_count": "1.0", "fare_amount": " 15.600 "},
    {"booking_channel": "app"},
    between(1736929800, "2025-01-15T08:45:30.000"),
]
SPARSE_OVERRIDES = {key: MISSING for key in VALID_TRIP} | {"passenger_count": 0}
TRIP_OVERRIDES = [
    {},
    SPARSE_OVERRIDES,
    *EQUIVALENT_OVERRIDES,
    *(overrides for overrides, _ in INVALID_CASES),
    *({key: 7} for key in VALID_TRIP),
]


@pytest.fixture(scope="module")
def staged(spark):
    """Return a function that looks up the staged row for the valid trip with a TRIP_OVERRIDES entry applied."""
    rows = collect_dicts(
        stage(
            make_bronze_df(
                spark,
                make_load(make_record(**overrides) for overrides in TRIP_OVERRIDES),
            )
        )
    )
    rows_by_number = {row["file_row_number"]: row for row in rows}
    return lambda overrides: rows_by_number[TRIP_OVERRIDES.index(overrides) + 1]


@pytest.mark.parametrize(("change", "issue"), INVALID_CASES, ids=str)
def test_dq_issue_reports_first_failed_rule(staged, change, issue):
    assert staged(change)["dq_issue"] == issue


def test_cases_cover_all_reject_reasons():
    assert {issue for _, issue in INVALID_CASES} == {*REJECT_REASONS, None}


def test_keys_are_md5_hashes_of_canonical_strings(staged):
    hash_input = (
        "2|2025-01-15 08:30:00.000000|2025-01-15 08:45:30.000000|1|2.50|1|132|236|1"
        "|15.60|1.00|0.50|3.00|0.00|1.00|26.10|2.50|1.75|0.75|false"
    )
    assert staged({})["trip_id"] == md5(hash_input.encode()).hexdigest()
    assert (
        staged({})["source_record_id"]
        == md5(b"2025-01/yellow_tripdata_2025-01.parquet|1").hexdigest()
    )
    assert staged({})["trip_duration_minutes"] == Decimal("15.5")


def test_trip_id_hash_includes_defaults_and_nulls(staged):
    hash_input = "|".join(
        ["<null>"] * 5
        + ["99"]
        + ["<null>"] * 4
        + ["0.00"] * 5
        + ["<null>"]
        + ["0.00"] * 3
        + ["<null>"]
    )
    assert staged(SPARSE_OVERRIDES)["trip_id"] == md5(hash_input.encode()).hexdigest()
    assert staged(SPARSE_OVERRIDES)["has_invalid_numeric"] is False


@pytest.mark.parametrize("change", EQUIVALENT_OVERRIDES, ids=str)
def test_equivalent_records_have_same_trip_id(staged, change):
    assert staged(change)["trip_id"] == staged({})["trip_id"]


def test_trip_id_depends_on_every_field(staged):
    assert (
        len(
            {staged({key: 7})["trip_id"] for key in VALID_TRIP}
            | {staged({})["trip_id"]}
        )
        == len(VALID_TRIP) + 1
    )


def test_deduplication_keeps_first_valid_record(spark):
    wrong_month_load = make_load([make_record()], "2024-12", T1)
    duplicates_df = make_bronze_df(
        spark,
        wrong_month_load,
        make_load([make_record()], at=T2),
        make_load([make_record()] * 2, at=T1, first_row=8),
    )
    (trip,) = collect_dicts(clean_trips(stage(duplicates_df)))
    assert (trip["source_month"], trip["file_row_number"], trip["loaded_at"]) == (
        "2025-01",
        8,
        T1,
    )


def test_fact_table_maps_unmatched_codes_to_unknown_member(spark):
    records = [
        make_record(VendorID=None, payment_type=10**30, RatecodeID=None),
        make_record(
            VendorID=2**64 + 1,
            RatecodeID=7,
            **between("2025-01-31 23:50:00", "2025-02-01 00:05:00")
        ),
    ]
    fact_df = trip_facts(
        clean_trips(stage(make_bronze_df(spark, make_load(records)))),
        make_lookup_tables(spark),
    )
    keys_df = fact_df.select(
        "dropoff_date_key",
        "dropoff_time_key",
        "vendor_id",
        "payment_type_id",
        "rate_code_id",
    )
    assert sorted(keys_df.collect()) == [
        (20250115, 845, -1, -1, 99),
        (20250201, 5, -1, 1, -1),
    ]
