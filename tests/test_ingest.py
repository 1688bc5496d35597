"""Tests for Bronze ingestion."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import SqlOracle, assert_tables_equal, collect_dicts, sorted_rows
from tests.made_up import (
    T1,
    T2,
    expected_bronze_row,
    make_bronze_df,
    monthly_file_path,
    make_load,
    read_rows,
    make_trip,
    write_export,
    write_monthly_file,
    write_text,
)
from tripmill.audits.queries import republished_row_changes
from tripmill.model.fields import TRIP_COLUMNS
from tripmill.model.staging import stage
from tripmill.operators.incremental import watermark_filter, high_water_mark
from tripmill.plans import ingest
from tripmill.plans.queries import (
    DEFAULT_LOAD_TIME,
    ingest_resume,
    monthly_delivery_cycle,
)
from tripmill.sources.landing import (
    InvalidMonthRangeError,
    MissingPartError,
    month_range,
)

JANUARY = date(2025, 1, 31)
MARCH = date(2025, 3, 1)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def load_months(lake, landing):
    def run_ingest(start=JANUARY, end=JANUARY, loaded_at=T1):
        return ingest.ingest_months(
            lake, ingest.open_monthly_files(lake, str(landing)), start, end, loaded_at
        )

    return run_ingest


def test_month_range_is_inclusive_and_ignores_day_of_month():
    assert month_range(date(2025, 3, 31), date(2025, 3, 1)) == ["2025-03"]
    assert month_range(date(2025, 11, 30), date(2026, 1, 1)) == [
        "2025-11",
        "2025-12",
        "2026-01",
    ]
    assert len(month_range(ingest.DEFAULT_START, ingest.DEFAULT_END)) == 19


def test_reversed_month_range_raises_before_writing(load_months, tmp_path):
    with pytest.raises(InvalidMonthRangeError):
        load_months(MARCH, JANUARY)
    assert not list(tmp_path.iterdir())


def test_missing_month_raises_after_loading_available_months(
    lake, landing, load_months
):
    for month in ("2025-01", "2025-03", "2025-04"):
        write_monthly_file(landing, month, [make_trip()])
    with pytest.raises(ingest.MissingMonthsError, match="2025-02") as exc_info:
        load_months(JANUARY, MARCH)
    assert exc_info.value.report.rows_added == 2
    assert sorted_rows(lake["bronze_trips"].select("source_file")) == [
        (monthly_file_path("2025-01"),),
        (monthly_file_path("2025-03"),),
    ]


def test_raw_records_are_preserved_and_keyed_by_row_number(lake, landing, load_months):
    rows = [
        {"a.b": None, "Note": 'say "é"', "note": 0.1, "meter": {"serial": [n]}}
        for n in (1, 1, 2)
    ]
    write_monthly_file(landing, "2025-01", rows)
    assert load_months().rows_added == 3
    write_monthly_file(landing, "2025-01", [rows[2], *rows])
    report = load_months(loaded_at=T2)
    assert (report.rows_read, report.rows_added) == (4, 1)
    assert load_months(loaded_at=T2).rows_added == 0
    bronze_rows = sorted_rows(
        lake["bronze_trips"].select("file_row_number", "loaded_at", "raw_record")
    )
    assert [row[:2] for row in bronze_rows] == [(1, T1), (2, T1), (3, T1), (4, T2)]
    assert [json.loads(row[2]) for row in bronze_rows] == [*rows, rows[2]]


def test_handles_schema_drift_across_files(lake, landing, load_months):
    timestamps = {
        "tpep_pickup_datetime": datetime(2025, 3, 9, 2, 30, 0, 1),
        "tpep_dropoff_datetime": datetime(2025, 3, 9, 4),
    }
    legacy_fields = {"passenger_count": 1.0, "airport_fee": "1.75"}
    legacy_trip = {
        key: value
        for key, value in make_trip(**timestamps, **legacy_fields).items()
        if key != "Airport_fee"
    }
    timestamp_types = {
        "2025-01": pa.timestamp("us"),
        "2025-02": pa.timestamp("ns"),
        "2025-03": pa.timestamp("us", "UTC"),
    }
    for month, dtype in timestamp_types.items():
        table = pa.Table.from_pylist(
            [legacy_trip if month == "2025-01" else make_trip(**timestamps)]
        )
        schema = pa.schema(
            field.with_type(dtype) if field.name in timestamps else field
            for field in table.schema
        )
        write_monthly_file(landing, month, table.cast(schema))
    load_months(JANUARY, MARCH)
    staged_rows = sorted_rows(
        stage(lake["bronze_trips"]).select("pickup_datetime", "trip_id")
    )
    assert staged_rows == [(timestamps["tpep_pickup_datetime"], staged_rows[0][1])] * 3


def test_watermark_selects_only_last_month_after_backfill(lake, landing, load_months):
    for month in month_range(JANUARY, MARCH):
        write_monthly_file(landing, month, [make_trip(), make_trip()])
    load_months(JANUARY, MARCH, loaded_at=None)
    next_batch_df = lake["bronze_trips"].filter(
        watermark_filter(high_water_mark(lake.table("bronze_trips")))
    )
    assert sorted_rows(next_batch_df.select("source_month")) == [("2025-03",)] * 2


def test_ingests_month_with_multiple_part_files(lake, landing, load_months):
    month_dir = landing / monthly_file_path("2025-01")
    month_dir.mkdir(parents=True)
    for part, values in {"c": [4], "a": [1, 2, 3], "b": []}.items():
        pq.write_table(
            pa.table({"n": pa.array(values, pa.int64())}),
            month_dir / f"{part}.parquet",
            row_group_size=2,
        )
    load_months()
    bronze_rows = sorted_rows(
        lake["bronze_trips"].select("source_file", "file_row_number", "raw_record")
    )
    assert bronze_rows == [
        (monthly_file_path("2025-01"), n, f'{{"n":{n}}}') for n in (1, 2, 3, 4)
    ]


def test_part_files_can_arrive_out_of_order_and_grow_but_not_shrink(
    lake, landing, load_months
):
    month_dir = landing / monthly_file_path("2025-01")
    month_dir.mkdir(parents=True)

    def ingest_parts(**parts) -> int:
        for part, values in parts.items():
            pq.write_table(pa.table({"n": values}), month_dir / f"{part}.parquet")
        return load_months().rows_added

    assert [
        ingest_parts(b=[0, 1], d=[20, 21]),
        ingest_parts(c=[10, 11]),
        ingest_parts(a=[9], b=[0, 1, 2]),
        ingest_parts(),
    ] == [4, 2, 2, 0]
    with pytest.raises(MissingPartError, match="c.parquet"):
        ingest_parts(c=[10])
    bronze_rows = sorted_rows(
        lake["bronze_trips"].select("file_row_number", "raw_record")
    )
    assert bronze_rows == [
        (row_number, f'{{"n":{n}}}')
        for row_number, n in enumerate([0, 1, 20, 21, 10, 11, 9, 2], start=1)
    ]


def test_ingest_does_not_read_unrelated_partitions(spark, lake):
    lake.table("bronze_trips").replace(
        make_bronze_df(spark, make_load(["{}"]), make_load(["{}"], "2025-02"))
    )
    for file in Path(lake.root).rglob("source_month=2025-01/*.parquet"):
        file.write_text("corrupted on purpose, so that opening it fails")
    landed_df = make_bronze_df(spark, make_load(["{}", "{}"], "2025-02")).drop(
        "loaded_at"
    )
    assert ingest.ingest_all(lake, ingest.as_landed_rows(landed_df)) == 1


def test_zone_ingest_maps_columns_by_position_and_overwrites_lookup(lake, landing):
    write_text(landing / ingest.ZONE_FILE, "header", "9,Old,Old,Old")
    ingest.ingest_zones(lake, str(landing), T1)
    lines = ["Id,Where", '007, East ,"A, ""B"" \\",é', "", "2,,C", "3,a,b,c,ignored"]
    lines += ["Id,Where", "#4,N/A,null,\\N", "2,,C"]
    write_text(landing / ingest.ZONE_FILE, *lines)
    ingest.ingest_zones(lake, str(landing), T2)
    expected_zones = [
        ("#4", "N/A", "null", "\\N"),
        ("007", " East ", 'A, "B" \\', "é"),
        *[("2", None, "C", None)] * 2,
        ("3", "a", "b", "c"),
        ("Id", "Where", None, None),
    ]
    assert sorted_rows(lake["zone_lookup"]) == [
        (*zone, ingest.ZONE_FILE, T2) for zone in expected_zones
    ]


def test_zone_ingest_treats_only_first_line_as_header(lake, landing):
    write_text(landing / ingest.ZONE_FILE, "", "1,a,b,c", "  ")
    ingest.ingest_zones(lake, str(landing), T1)
    assert sorted_rows(lake["zone_lookup"].select("location_id")) == [("1",)]


def position(row):
    return row["source_file"], row["file_row_number"]


def sql_oracle_after_ingest(export_dir, output_dir, loaded_at):
    """Return a SQL oracle over Bronze with the new landed trips appended in plain Python."""
    existing_rows = read_rows(export_dir, "bronze_trips")
    existing_keys = set(map(position, existing_rows))
    new_rows = [
        expected_bronze_row(row, loaded_at)
        for row in read_rows(export_dir, "landed_trips")
        if position(row) not in existing_keys
    ]
    return SqlOracle(
        write_export(export_dir, output_dir, bronze_trips=existing_rows + new_rows)
    )


def test_resumed_ingest_appends_only_new_rows(spark, awkward_export, tmp_path):
    oracle = sql_oracle_after_ingest(awkward_export, tmp_path, DEFAULT_LOAD_TIME)
    resumed_df = ingest_resume(spark, awkward_export)
    expected_sql = f"""
        SELECT source_file, file_row_number, source_month, loaded_at, loaded_at = '{DEFAULT_LOAD_TIME}' AS is_new,
            total_amount
        FROM stage_trips
    """
    assert_tables_equal(resumed_df.drop("raw_record"), oracle.query(expected_sql))
    assert_tables_equal(
        stage(resumed_df.drop("is_new", "total_amount")), oracle["stage_trips"]
    )
    original_df = spark.read.parquet(f"{awkward_export}/bronze_trips.parquet")
    assert_tables_equal(
        resumed_df.filter("NOT is_new").select(*original_df.columns), original_df
    )


def test_monthly_delivery_cycle_matches_full_refresh(spark, awkward_export, tmp_path):
    loaded_at = max(
        row["loaded_at"] for row in read_rows(awkward_export, "bronze_trips")
    ) + timedelta(days=1)
    expected_sql = f"""
        WITH fates AS (
            SELECT *, loaded_at < '{loaded_at}' AS is_old,
                source_record_id IN (SELECT source_record_id FROM silver_trips) AS is_kept
            FROM stage_trips
        )
        SELECT source_month, count(*) FILTER (NOT is_old) AS rows_added,
            count(*) FILTER (is_kept AND is_old) AS trips_before, count(*) FILTER (is_kept) AS trips_after,
            count(dq_issue) FILTER (is_old) AS rejected_before, count(dq_issue) AS rejected_after,
            sum(if(is_kept, total_amount, 0))::DECIMAL(22, 2) AS revenue_after
        FROM fates
        GROUP BY ALL
    """
    oracle = sql_oracle_after_ingest(awkward_export, tmp_path, loaded_at)
    assert_tables_equal(
        monthly_delivery_cycle(spark, awkward_export), oracle.query(expected_sql)
    )


def test_republished_changes_match_row_by_row_comparison(
    spark, awkward_export, answers, tmp_path
):
    landed_rows = [
        expected_bronze_row(row, T1)
        for row in read_rows(awkward_export, "landed_trips")
    ]
    standardized = SqlOracle(
        write_export(awkward_export, tmp_path, bronze_trips=landed_rows)
    )["standardize_trips"]
    existing_by_key = {
        position(row): row for row in collect_dicts(answers["standardize_trips"])
    }
    expected = []
    for new in collect_dicts(standardized):
        old = existing_by_key.get(position(new), new)
        if changed_columns := sorted(
            name for name in TRIP_COLUMNS if old[name] != new[name]
        ):
            totals = (old["total_amount"], new["total_amount"])
            amount_delta = None if None in totals else totals[1] - totals[0]
            expected.append(
                (
                    *position(new),
                    old["trip_id"],
                    new["trip_id"],
                    ",".join(changed_columns),
                    amount_delta,
                )
            )
    assert expected
    assert sorted_rows(republished_row_changes(spark, awkward_export)) == sorted(
        expected
    )
