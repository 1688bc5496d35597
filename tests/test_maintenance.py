"""Tests for restatement, compaction and the data catalog on a built lake. All trips are synthetic."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from tests.comparing import SqlOracle, assert_tables_equal, collect_dicts, sorted_rows
from tests.made_up import (
    T2,
    T3,
    expected_bronze_row,
    make_bronze_df,
    trip_times_in_month,
    make_load,
    make_lookup_tables,
    read_rows,
    make_record,
    make_trip,
    write_export,
    write_monthly_file,
)
from tripmill.audits.queries import raw_fields_by_sql, republished_row_changes
from tripmill.lake import Lake, register_layers
from tripmill.model.suite import PRIMARY_KEYS
from tripmill.plans import figures
from tripmill.plans.build import TRIP_TABLES, build, build_trip_tables
from tripmill.plans.ingest import open_monthly_files
from tripmill.plans.maintenance import compact_tables, restate_files
from tripmill.plans.queries import data_catalog, restate_republished_files
from tripmill.sources.scratch import materialize
from tripmill.sources.table import Table

JANUARY_LOAD = make_load([make_record(), make_record(), make_record(fare_amount=-1)])
MARCH_LOAD = make_load([make_record(**trip_times_in_month("2025-03"))], "2025-03")
UNPROCESSED_LOAD = make_load(
    [make_record(**trip_times_in_month("2025-02"))], "2025-02", T2
)
CORRECTIONS = [
    {"total_amount": 30.0},
    {},
    {"total_amount": 1.0},
    {"trip_distance": -1.0},
]


def list_version_files(lake: Lake) -> set[Path]:
    return {
        file
        for layer in ("bronze", "silver", "gold")
        for file in Path(lake.root, layer).rglob("*.json")
    }


def test_restatement_matches_full_refresh_after_interruption(
    spark, lake, tmp_path, monkeypatch
):
    lake.table("bronze_trips").replace(make_bronze_df(spark, JANUARY_LOAD, MARCH_LOAD))
    build(lake, make_lookup_tables(spark))
    lake.table("bronze_trips").append(make_bronze_df(spark, UNPROCESSED_LOAD))
    snapshot_before = lake.snapshot(TRIP_TABLES)
    march_slices = lake.table("fact_trips").within(["2025-03"]).slices()
    write_monthly_file(
        tmp_path / "landing",
        "2025-01",
        [make_trip(**correction) for correction in CORRECTIONS],
    )
    for unchanged_or_new_month in ("2025-03", "2025-04"):
        write_monthly_file(
            tmp_path / "landing",
            unchanged_or_new_month,
            [make_trip(**trip_times_in_month(unchanged_or_new_month))] * 2,
        )
    delivery = open_monthly_files(lake, str(tmp_path / "landing"))
    original_publish = Table._publish

    def fail_on_fact_publish(table, version):
        has_corrections = any(
            T3.timestamp() * 1e6 in ranges["loaded_at"]
            for ranges in version.ranges.values()
        )
        if table.path.endswith("fact_trips") and has_corrections:
            raise InterruptedError
        original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_on_fact_publish)
        restate_files(lake, delivery, T3)
    report = restate_files(lake, delivery, T3)
    assert (report.months, [check.passed for check in report.checks]) == (
        ["2025-01"],
        [True] * 57,
    )

    refreshed_lake = Lake(spark, str(tmp_path / "refreshed"))
    restated_load = make_load([make_record(**c) for c in CORRECTIONS], at=T3)
    build_trip_tables(
        refreshed_lake,
        make_bronze_df(spark, restated_load, UNPROCESSED_LOAD, MARCH_LOAD),
        make_lookup_tables(spark),
        full_refresh=True,
    )
    for name in TRIP_TABLES:
        assert_tables_equal(lake[name], refreshed_lake[name])
    assert lake.table("fact_trips").within(["2025-03"]).slices() == march_slices
    summary_df = (
        figures.restatement_effect(snapshot_before, lake)
        .filter("source_month = '2025-01'")
        .drop("source_month")
    )
    assert sorted_rows(summary_df) == [
        ("fact_trips", 1, 3, 0, 2, Decimal("26.10"), Decimal("57.10"), T3),
        ("rejected_trips", 1, 1, 1, 1, Decimal("26.10"), Decimal("26.10"), T3),
        ("silver_trips", 1, 3, 0, 2, Decimal("26.10"), Decimal("57.10"), T3),
    ]

    version_files = list_version_files(lake)
    assert restate_files(lake, delivery).months == []
    assert list_version_files(lake) == version_files


def test_export_restatement_matches_sql_oracle_on_corrected_records(
    spark, awkward_export, answers, tmp_path
):
    changed_files = {
        row.source_file
        for row in republished_row_changes(spark, awkward_export).collect()
    }
    bronze_rows = read_rows(awkward_export, "bronze_trips")
    landed_rows = read_rows(awkward_export, "landed_trips")
    loaded_at = max(row["loaded_at"] for row in bronze_rows) + timedelta(days=1)
    records = [row for row in bronze_rows if row["source_file"] not in changed_files]
    records += [
        expected_bronze_row(row, loaded_at)
        for row in landed_rows
        if row["source_file"] in changed_files
    ]
    oracles = (
        answers,
        SqlOracle(write_export(awkward_export, tmp_path, bronze_trips=records)),
    )
    rows_by_table_month = defaultdict(lambda: ({}, {}))
    expected = []
    for name, index in product(TRIP_TABLES, (0, 1)):
        for row in collect_dicts(oracles[index][name]):
            rows_by_table_month[name, row["source_month"]][index][
                row[PRIMARY_KEYS[name]]
            ] = row
    for group_key, (old, new) in sorted(rows_by_table_month.items()):
        counts = (len(old), len(new), len(old.keys() - new), len(new.keys() - old))
        totals = (
            sum(row["total_amount"] or 0 for row in rows.values())
            for rows in (old, new)
        )
        expected.append(
            (
                *group_key,
                *counts,
                *totals,
                max((row["loaded_at"] for row in new.values()), default=None),
            )
        )
    assert sorted_rows(restate_republished_files(spark, awkward_export)) == expected


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(spark, lake):
    incremental_load = make_load(
        [make_record(tip_amount=1), make_record(fare_amount=-2)], at=T2, first_row=9
    )
    loads = [
        JANUARY_LOAD + MARCH_LOAD + make_load([make_record()], month=""),
        incremental_load,
    ]
    for num_loads in (1, 2):
        build_trip_tables(
            lake, make_bronze_df(spark, *loads[:num_loads]), make_lookup_tables(spark)
        )
    tables_before = {name: lake[name].toArrow() for name in TRIP_TABLES}
    metrics_before_df = materialize(figures.storage_metrics(lake))
    assert compact_tables(lake) == []
    for name in TRIP_TABLES:
        assert_tables_equal(lake[name], tables_before[name])
    columns = ("source_month", "files_before", "files_after", "rows_in_files")
    summary_df = figures.compaction_effect(metrics_before_df, lake).select(*columns)
    assert (
        sorted_rows(summary_df)
        == [("", 1, 1, 1)] + [("2025-01", 2, 1, 2)] * 3 + [("2025-03", 1, 1, 1)] * 2
    )

    version_files = list_version_files(lake)
    compact_tables(lake)
    build_trip_tables(lake, make_bronze_df(spark, *loads), make_lookup_tables(spark))
    assert list_version_files(lake) == version_files


@pytest.mark.parametrize("built", ["awkward_lake", "empty_lake"])
def test_catalog_has_distinct_description_for_each_column(spark, request, built):
    lake = request.getfixturevalue(built)
    catalog = {
        (row["table_name"], row["column_name"]): row
        for row in collect_dicts(data_catalog(spark, lake.root))
    }
    assert (
        len({(table, row["column_description"]) for (table, _), row in catalog.items()})
        == len(catalog)
        == 135
    )
    assert len({row["table_description"] for row in catalog.values()}) == 12
    assert all(
        " " in row["table_description"] and " " in row["column_description"]
        for row in catalog.values()
    )
    assert [
        sum(bool(row[field]) for row in catalog.values())
        for field in ("is_key", "references_table")
    ] == [12, 9]
    passenger_count_entry = catalog["silver_trips", "passenger_count"]
    trips = lake["silver_trips"].toArrow()
    counts = (len(trips), trips["passenger_count"].null_count)
    assert list(passenger_count_entry.values())[2:8] == [
        "silver",
        "decimal(38,0)",
        False,
        None,
        *counts,
    ]

    register_layers(lake)
    for name in ("bronze_trips", "fact_trips", "dim_zone"):
        comments = {
            column: comment
            for column, _, comment in spark.sql(f"DESCRIBE {name}").collect()
        }
        assert comments == {
            column: row["column_description"]
            for (table, column), row in catalog.items()
            if table == name
        }


def test_sql_can_query_raw_fields_ignored_by_staging(spark, lake):
    app_fields = {"booking_channel": "app", "meter": {"build": "7"}}
    records = [
        make_record(**app_fields, driver_note='é😀"'),
        make_record(**app_fields, driver_note=""),
        make_record(**app_fields, fare_amount=-1, driver_note=["no string"]),
        make_record(booking_channel="", meter={"build": 7}, total_amount=4),
        make_record(Booking_Channel="app", meter=[{"build": "7"}], build="7"),
        make_record(**app_fields) + " damaged on purpose",
        "[]",
    ]
    lake.table("bronze_trips").replace(make_bronze_df(spark, make_load(records)))
    build_trip_tables(lake, None, make_lookup_tables(spark))
    assert sorted_rows(raw_fields_by_sql(spark, lake.root).drop("source_month")) == [
        ("", "Unknown", 1, 0, None, 1, Decimal("4.00")),
        ("Unknown", "Unknown", 3, 0, None, 0, Decimal("0.00")),
        ("app", "7", 3, 2, 3, 1, Decimal("26.10")),
    ]
