"""Synthetic test data, including deliberately malformed records."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmill.model.dictionaries import DICTIONARIES
from tripmill.model.fields import BRONZE_SCHEMA
from tripmill.session import create_small_dataframe

INPUT_TABLES = (
    *(
        "bronze_trips",
        "landed_trips",
        "ingest_requests",
        "zone_lookup",
        "zone_file_lines",
    ),
    *(entry.name for entry in DICTIONARIES),
)
MISSING = object()
T1, T2, T3 = (
    datetime(2025, month, 5, 9, 30, 0, 123456, tzinfo=timezone.utc)
    for month in (4, 5, 6)
)

# A valid trip from 08:30:00 to 08:45:30 on 2025-01-15.
VALID_TRIP = {
    "VendorID": 2,
    "tpep_pickup_datetime": 1736929800000000,
    "tpep_dropoff_datetime": 1736930730000000,
    "passenger_count": 1,
    "trip_distance": 2.5,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 132,
    "DOLocationID": 236,
    "payment_type": 1,
    "fare_amount": 15.6,
    "extra": 1,
    "mta_tax": 0.5,
    "tip_amount": 3,
    "tolls_amount": 0,
    "improvement_surcharge": 1,
    "total_amount": 26.1,
    "congestion_surcharge": 2.5,
    "Airport_fee": 1.75,
    "cbd_congestion_fee": 0.75,
}


def make_trip(**overrides) -> dict:
    """Return `VALID_TRIP` with the given fields overridden. Pass `MISSING` to remove a field."""
    return {
        key: value
        for key, value in (VALID_TRIP | overrides).items()
        if value is not MISSING
    }


def make_record(**overrides) -> str:
    return json.dumps(make_trip(**overrides))


def between(pickup: object, dropoff: object) -> dict:
    """Return overrides for a trip's pickup and dropoff times."""
    times = (
        time.isoformat(" ") if isinstance(time, datetime) else time
        for time in (pickup, dropoff)
    )
    return dict(
        zip(("tpep_pickup_datetime", "tpep_dropoff_datetime"), times, strict=True)
    )


def trip_times_in_month(month: str) -> dict:
    return between(f"{month}-15 08:30:00", f"{month}-15 08:45:30")


def monthly_file_path(month: str) -> str:
    return f"{month}/yellow_tripdata_{month}.parquet"


def make_load(
    records: Iterable[str],
    month: str = "2025-01",
    at: datetime = T1,
    first_row: int = 1,
) -> list[tuple]:
    """Build the bronze rows for one load, numbering the records consecutively within their source file."""
    return [
        (raw, month, monthly_file_path(month), row_number, at)
        for row_number, raw in enumerate(records, first_row)
    ]


def make_bronze_df(spark: SparkSession, *loads: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(
        spark, [row for rows in loads for row in rows], BRONZE_SCHEMA
    )


def make_lookup_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the minimal code and zone lookup tables needed for `VALID_TRIP` to pass all checks."""
    lookups = {}
    for entry in DICTIONARIES:
        rows = [
            (code, *[f"code {code}"] * len(entry.labels)) for code in (-1, 1, 2, 99)
        ]
        lookups[entry.name] = create_small_dataframe(spark, rows, entry.schema)
    return lookups | {
        "zone_lookup": make_raw_zones_df(
            spark, [(str(zone), "East", "Field", "Air", T1) for zone in (132, 236)]
        )
    }


def make_raw_zones_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    columns = "location_id string, borough string, zone_name string, service_zone string, loaded_at timestamp"
    return create_small_dataframe(
        spark, [(*row, "zones.csv") for row in rows], f"{columns}, source_file string"
    )


def write_monthly_file(
    landing_dir: Path, month: str, rows: Sequence[dict] | pa.Table
) -> None:
    """Write a monthly Parquet file to the landing directory, split into small row groups."""
    (landing_dir / month).mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(list(rows))
    pq.write_table(table, landing_dir / monthly_file_path(month), row_group_size=2)


def write_text(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def expected_bronze_row(landed_row: dict, loaded_at: datetime) -> dict:
    """Compute in plain Python the bronze row that ingestion should produce for a landed trip."""
    raw = json.dumps(
        {key: landed_row[key.lower()] for key in VALID_TRIP},
        default=lambda time: time.isoformat(" "),
    )
    for non_finite in ("NaN", "Infinity", "-Infinity"):
        raw = raw.replace(f": {non_finite}", f': "{non_finite}"')
    lineage = {
        name: landed_row[name]
        for name in ("source_month", "source_file", "file_row_number")
    }
    return {"raw_record": raw, **lineage, "loaded_at": loaded_at}


def read_rows(export_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(export_dir) / f"{name}.parquet").to_pylist()


def write_export(
    source_dir: Path | str, output_dir: Path, **overrides: Sequence[dict]
) -> str:
    """Copy an export, replacing the rows of the tables named in `overrides`."""
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        table = (
            pa.Table.from_pylist(list(overrides[name]), table.schema)
            if name in overrides
            else table
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_export(source_dir: Path, output_dir: Path) -> str:
    return write_export(source_dir, output_dir, **dict.fromkeys(INPUT_TABLES, ()))


def _edge_case_bronze_rows() -> list[tuple]:
    late_load_time = datetime(2026, 6, 1, tzinfo=timezone.utc)
    refund = {"fare_amount": -15.6, "total_amount": -26.1}
    midnight = datetime(2025, 1, 20)
    pickup_times = (midnight + timedelta(seconds=60 * step) for step in range(-20, 20))
    january_records = [
        *(
            "",
            "null",
            "[]",
            "{}",
            "17",
            '"text"',
            make_record()[:-9],
            make_record() + " x",
            f"[{make_record()}]",
        ),
        *(
            make_record(VendorID=vendor, **overrides)
            for vendor in (None, 2)
            for overrides in ({}, refund, refund)
        ),
        *(make_record(store_and_fwd_flag=flag) for flag in ("Y", None)),
        make_record(
            VendorID=10**30,
            RatecodeID=10**37,
            payment_type=-(10**20),
            passenger_count=-4,
        ),
        make_record(
            VendorID=10**30 + 1,
            fare_amount=9999999999.99,
            total_amount=9999999999.99,
            tip_amount=-9999999999.99,
        ),
        make_record(fare_amount=0, total_amount=0, trip_distance=0, DOLocationID=132),
        make_record(**between("2025-01-10 23:00:00", "2025-01-11 00:00:00")),
        make_record(**between("2025-01-11 00:00:00", "2025-01-12 00:00:00.9")),
        make_record(
            **between("2025-01-12 10:00:00.1", "2025-01-12 10:00:00.9"),
            PULocationID=1,
            DOLocationID=265,
        ),
        make_record(**between("2025-01-31 23:50:00", "2025-02-01 00:10:00")),
        *(
            make_record(**between(start, start + timedelta(minutes=9)))
            for start in pickup_times
        ),
    ]
    calendar_edge_cases = {
        "2025-03": make_record(**between("2025-03-09 02:30:00", "2025-03-09 03:10:00")),
        "2025-11": make_record(**between("2025-11-02 00:50:00", "2025-11-02 02:05:00")),
        "2026-12": make_record(
            **between("2026-12-31 23:55:00", "2027-01-01 00:05:00"), total_amount=0
        ),
        "2024-02": make_record(**between("2024-02-29 12:00:00", "2024-02-29 12:10:00")),
    }
    return [
        *make_load([make_record()] * 700, at=late_load_time, first_row=100_000),
        *make_load(
            [make_record(fare_amount="15.60", note="respelled")] * 400,
            at=T3,
            first_row=131_000,
        ),
        *make_load(january_records, at=T2, first_row=65_530),
        *(
            row
            for month, raw in calendar_edge_cases.items()
            for row in make_load([raw], month, late_load_time, 2**40)
        ),
        *make_load(
            [
                make_record(),
                make_record(),
                make_record(trip_distance=7),
                make_record(fare_amount=None),
            ],
            "2025-02",
            T1,
            -3,
        ),
        *(
            row
            for month in ("", "13/2025 *", "Año=1%")
            for row in make_load([make_record()], month, T1)
        ),
    ]


def write_edge_case_export(source_dir: Path, output_dir: Path) -> str:
    bronze_rows = read_rows(source_dir, "bronze_trips")
    landed_rows = read_rows(source_dir, "landed_trips")
    base_row = {key.lower(): value for key, value in VALID_TRIP.items()} | {
        "tpep_pickup_datetime": datetime(2026, 3, 8, 2, 30),
        "tpep_dropoff_datetime": datetime(2026, 3, 8, 3),
        "source_month": "2026-03",
        "source_file": monthly_file_path("2026-03"),
    }
    cases = [
        *(
            {"total_amount": amount}
            for amount in (1.005, -0.0, 1e-7, 1e300, float("inf"), float("nan"), None)
        ),
        {
            "tpep_pickup_datetime": datetime(2026, 3, 8, 2, 44, 59, 999999),
            "store_and_fwd_flag": 'é"\\',
        },
        {key.lower(): None for key in VALID_TRIP},
        {"source_file": monthly_file_path("2025-01"), "file_row_number": 1},
        *[{}] * 380,
    ]
    return write_export(
        source_dir,
        output_dir,
        bronze_trips=bronze_rows
        + [
            dict(zip(bronze_rows[0], row, strict=True))
            for row in _edge_case_bronze_rows()
        ],
        landed_trips=landed_rows
        + [
            base_row | {"file_row_number": 9000 + i} | overrides
            for i, overrides in enumerate(cases)
        ],
    )
