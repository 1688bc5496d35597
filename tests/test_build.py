"""Tests for incremental builds across multiple loads, including recovery from interrupted writes."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal, sorted_rows
from tests.made_up import (
    T1,
    T2,
    T3,
    between,
    make_bronze_df,
    trip_times_in_month,
    make_load,
    make_lookup_tables,
    make_record,
)
from tripmill.lake import Lake
from tripmill.model.staging import stage
from tripmill.plans.build import (
    TRIP_TABLES,
    build,
    build_fact,
    build_silver,
    build_trip_tables,
)
from tripmill.plans.replay import replay_fact
from tripmill.sources.scratch import materialized
from tripmill.sources.table import Table

INVALID_RECORD = make_record(fare_amount=-1)
FIRST_LOAD = make_load(
    [make_record(), INVALID_RECORD, INVALID_RECORD], at=T1
) + make_load([make_record(**trip_times_in_month("2025-03"))], "2025-03", T2)
SECOND_LOAD = [
    *make_load([make_record(tip_amount=9)], at=T2, first_row=10),
    *make_load([make_record(), INVALID_RECORD], at=T3, first_row=20),
    *make_load([make_record(**trip_times_in_month("2025-02"))], "2025-02", T3),
]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    refreshed_lake = Lake(spark, str(tmp_path_factory.mktemp("refreshed")))
    build_trip_tables(
        refreshed_lake,
        make_bronze_df(spark, FIRST_LOAD, SECOND_LOAD),
        make_lookup_tables(spark),
        full_refresh=True,
    )
    return refreshed_lake


def build_from_loads(lake, *loads, **options):
    steps = build_trip_tables(
        lake,
        make_bronze_df(lake.spark, *loads),
        make_lookup_tables(lake.spark),
        **options
    )
    return [
        (steps[name].mark, steps[name].batch_rows, steps[name].rows_inserted)
        for name in TRIP_TABLES
    ]


def test_incremental_build_matches_full_refresh_with_tied_late_and_duplicate_rows(
    lake, refreshed
):
    assert build_from_loads(lake, FIRST_LOAD) == [(None, 2, 2)] * 3
    assert build_from_loads(lake, FIRST_LOAD, SECOND_LOAD) == [
        (T2, 4, 2),
        (T1, 3, 1),
        (T2, 3, 2),
    ]
    assert build_from_loads(lake, FIRST_LOAD, SECOND_LOAD) == [
        (T3, 2, 0),
        (T3, 1, 0),
        (T3, 1, 0),
    ]
    for name in TRIP_TABLES:
        assert_tables_equal(lake[name], refreshed[name])


@pytest.mark.parametrize("stopped", TRIP_TABLES)
def test_build_can_be_rerun_after_interrupted_write(
    lake, refreshed, monkeypatch, stopped
):
    original_publish = Table._publish

    def fail_before_publish(table, version):
        if table.path.endswith(stopped):
            raise InterruptedError
        original_publish(table, version)

    build_from_loads(lake, FIRST_LOAD)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_before_publish)
        build_from_loads(lake, FIRST_LOAD, SECOND_LOAD)
    assert lake[stopped].count() == 2
    assert lake.table(stopped).unused_paths()

    build_from_loads(lake, FIRST_LOAD, SECOND_LOAD)
    for name in TRIP_TABLES:
        assert_tables_equal(lake[name], refreshed[name])


def test_full_refresh_discards_existing_rows(lake, refreshed):
    build_from_loads(
        lake,
        make_load(
            [make_record(**trip_times_in_month("2024-06")), INVALID_RECORD],
            "2024-06",
            T3,
        ),
    )
    build_from_loads(lake, FIRST_LOAD, SECOND_LOAD, full_refresh=True)
    for name in TRIP_TABLES:
        assert_tables_equal(lake[name], refreshed[name])


def test_old_trips_are_not_materialized_when_quarantine_is_empty(lake, monkeypatch):
    loads = [
        make_load(
            [make_record(tip_amount=row_number)], at=loaded_at, first_row=row_number
        )
        for row_number, loaded_at in enumerate((T1, T2, T3))
    ]
    build_from_loads(lake, *loads[:2])
    staged_dfs = []
    monkeypatch.setattr(
        "tripmill.plans.build.materialized",
        lambda df: staged_dfs.append(df) or materialized(df),
    )
    assert build_from_loads(lake, *loads) == [(T2, 2, 1), (None, 0, 0), (T2, 2, 1)]
    assert sorted_rows(staged_dfs[0].select("loaded_at")) == [(T2,), (T3,)]


def append_and_build(lake, monkeypatch, *loads, **options):
    """Append loads to Bronze and build Silver. Return the parsed rows' load times and the quarantine's load stats."""
    for rows in loads:
        lake.table("bronze_trips").append(make_bronze_df(lake.spark, rows))
    stage_inputs = []
    monkeypatch.setattr(
        "tripmill.plans.build.stage", lambda df: stage_inputs.append(df) or stage(df)
    )
    step = build_silver(lake, None, **options)["rejected_trips"]
    return [
        loaded_at for (loaded_at,) in sorted_rows(stage_inputs[0].select("loaded_at"))
    ], (step.mark, step.batch_rows, step.rows_inserted)


def test_old_records_are_not_reparsed_when_quarantine_is_empty(lake, monkeypatch):
    loads = [
        make_load(
            [make_record(tip_amount=row_number)], at=loaded_at, first_row=row_number
        )
        for row_number, loaded_at in enumerate((T1, T2, T3))
    ]
    append_and_build(lake, monkeypatch, *loads[:2])
    assert append_and_build(lake, monkeypatch, loads[2]) == ([T2, T3], (None, 0, 0))
    assert append_and_build(lake, monkeypatch, full_refresh=True) == (
        [T1, T2, T3],
        (None, 0, 0),
    )


def test_lagging_quarantine_skips_valid_loads_but_processes_late_arrivals(
    lake, monkeypatch
):
    valid_loads = [
        make_load(
            [make_record(tip_amount=row_number)], at=loaded_at, first_row=row_number
        )
        for row_number, loaded_at in enumerate((T2, T3), start=2)
    ]
    append_and_build(
        lake, monkeypatch, make_load([INVALID_RECORD], at=T1), *valid_loads
    )
    assert append_and_build(
        lake, monkeypatch, make_load([INVALID_RECORD], at=T2, first_row=9)
    ) == ([T1, T2, T3], (T1, 2, 1))
    assert sorted_rows(lake["rejected_trips"].select("loaded_at")) == [(T1,), (T2,)]

    quarantine = lake.table("rejected_trips")
    assert quarantine.consumed() == set(lake.table("bronze_trips").slices())
    quarantine.replace(quarantine.read().limit(0))
    assert quarantine.consumed() == set()


def test_fact_full_refresh_does_not_shuffle_trips(lake, monkeypatch):
    build_from_loads(lake, FIRST_LOAD)
    monkeypatch.setattr(type(lake["fact_trips"]), "repartitionByRange", None)
    assert (
        build_fact(
            lake, make_lookup_tables(lake.spark), full_refresh=True
        ).rows_inserted
        == 2
    )


def test_new_lookup_code_only_updates_facts_at_or_after_watermark(spark, lake):
    loads = [
        make_load(
            [make_record(tip_amount=row_number)], at=loaded_at, first_row=row_number
        )
        for row_number, loaded_at in enumerate((T1, T2, T3))
    ]
    lookups = make_lookup_tables(spark)
    old_lookups = lookups | {
        "vendor_codes": lookups["vendor_codes"].filter("vendor_id != 2")
    }
    fact_df = replay_fact(
        lake,
        [
            (stage(make_bronze_df(spark, *loads[:2])), old_lookups),
            (stage(make_bronze_df(spark, *loads)), lookups),
        ],
    )
    assert sorted_rows(fact_df.select("loaded_at", "vendor_id", "build_number")) == [
        (T1, -1, 1),
        (T2, 2, 2),
        (T3, 2, 2),
    ]


def test_failed_check_is_reported_without_dropping_rows(spark, lake, caplog):
    out_of_range_load = make_load(
        [make_record(**between("2026-12-31 23:55:00", "2027-01-01 00:05:00"))],
        "2026-12",
    )
    report = build(
        lake,
        make_lookup_tables(spark)
        | {"bronze_trips": make_bronze_df(spark, FIRST_LOAD, out_of_range_load)},
    )
    assert len(report.checks) == 57
    assert report.failed_checks == [
        ("fact_trips", "dropoff_date_key", "relationships", 1, False)
    ]
    assert sorted_rows(lake["check_results"]) == sorted(report.checks)
    assert "fact_trips.dropoff_date_key fails relationships" in caplog.text
    assert lake["fact_trips"].count() == 3


@pytest.mark.parametrize("name", ["silver_trips", "fact_trips"])
def test_trips_are_clustered_by_pickup_date(city_lake, name):
    files = Path(city_lake.table(name).path).rglob("*.parquet")
    dates_per_file = sorted(
        pq.ParquetFile(file).read()["pickup_datetime"].cast("date32").to_pylist()
        for file in files
    )
    assert all(dates == sorted(dates) for dates in dates_per_file)
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(dates_per_file))
