"""Streaming results must match batch results regardless of arrival order, restarts and replayed batches."""

import os
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.comparing import assert_tables_equal, sorted_rows
from tests.made_up import (
    T1,
    T2,
    T3,
    make_bronze_df,
    monthly_file_path,
    trip_times_in_month,
    make_load,
    make_lookup_tables,
    make_record,
)
from tripmill.model.fields import LANDED_SCHEMA
from tripmill.model.gold import trip_facts
from tripmill.model.silver import clean_trips
from tripmill.model.staging import stage
from tripmill.operators.rules import quarantine_rows
from tripmill.session import create_small_dataframe
from tripmill.streaming import layers, monitors
from tripmill.streaming.feed import Feed

INVALID_RECORD = make_record(fare_amount=-1)
NEWER_LOAD = make_load(
    [make_record(), make_record(), INVALID_RECORD], at=T3, first_row=10
) + make_load([make_record(**trip_times_in_month("2025-03"))], "2025-03", T2)
OLDER_LOAD = make_load(
    [
        make_record(),
        make_record(tip_amount=9, total_amount=3.9),
        INVALID_RECORD,
        make_record(trip_distance=None),
    ],
    at=T1,
)


class CrashingFeed(Feed):
    """Fails the query after a micro-batch is written but before it is committed to the checkpoint."""

    def start(self, stream, write_batch):
        def write_and_crash(batch_df):
            write_batch(batch_df)
            raise InterruptedError("crashed")

        return super().start(stream, write_and_crash)


@pytest.fixture
def deliver(tmp_path):
    """Write a new input file with an older modification time than the last, then run a job to completion."""
    file_counter = count()

    def run(job, df, config_cls=Feed):
        file_index = next(file_counter)
        df.coalesce(1).write.parquet(str(tmp_path / "inbox" / str(file_index)))
        mtime = (datetime(2026, 1, 1) - timedelta(days=30 * file_index)).timestamp()
        for file in (tmp_path / "inbox" / str(file_index)).iterdir():
            os.utime(file, (mtime, mtime))
        job(
            config_cls(
                str(tmp_path / "inbox"), str(tmp_path / "progress"), files_per_batch=1
            )
        ).awaitTermination()

    return run


@pytest.fixture
def deliver_with_a_crash(deliver):
    def run(job, first_df, second_df):
        with pytest.raises(StreamingQueryException, match="crashed"):
            deliver(job, first_df, CrashingFeed)
        deliver(job, second_df)

    return run


def make_landed_df(spark, *rows):
    """Build synthetic landed trips for March 2026 from (row number, pickup zone, pickup time) tuples."""
    populated_columns = (
        "source_month",
        "source_file",
        "file_row_number",
        "pulocationid",
        "tpep_pickup_datetime",
    )
    records = [
        dict(
            zip(
                populated_columns,
                ("2026-03", monthly_file_path("2026-03"), *row),
                strict=True,
            )
        )
        for row in rows
    ]
    all_columns = StructType.fromDDL(LANDED_SCHEMA).names
    return create_small_dataframe(
        spark, [tuple(map(row.get, all_columns)) for row in records], LANDED_SCHEMA
    )


def test_stream_isolates_session_config_and_uses_rocksdb_state_store(spark, tmp_path):
    original_conf = spark.conf.getAll
    stream_conf = (
        Feed(str(tmp_path), str(tmp_path), partitions=3)
        .read(spark, LANDED_SCHEMA)
        .sparkSession.conf
    )
    assert stream_conf.get("spark.sql.shuffle.partitions") == "3"
    assert "RocksDB" in stream_conf.get("spark.sql.streaming.stateStore.providerClass")
    assert spark.conf.getAll == original_conf


def test_bronze_deduplicates_by_file_position(spark, lake, deliver_with_a_crash):
    first_df = make_landed_df(spark, (1, 7, None), (3, 7, None), (3, 7, None))
    second_df = make_landed_df(spark, (2, 8, None), (3, 8, None))
    deliver_with_a_crash(partial(layers.stream_into_bronze, lake), first_df, second_df)
    assert sorted_rows(
        lake["stage_trips"].select("file_row_number", "pickup_location_id")
    ) == [(1, 7), (2, 8), (3, 7)]


def test_silver_keeps_earliest_load_when_loads_arrive_out_of_order(
    spark, lake, deliver_with_a_crash
):
    deliver_with_a_crash(
        partial(layers.stream_into_silver, lake),
        make_bronze_df(spark, NEWER_LOAD),
        make_bronze_df(spark, OLDER_LOAD, OLDER_LOAD),
    )
    staged = stage(make_bronze_df(spark, NEWER_LOAD, OLDER_LOAD))
    assert_tables_equal(lake["silver_trips"], clean_trips(staged))
    assert_tables_equal(lake["rejected_trips"], quarantine_rows(staged))


def test_gold_counts_each_trip_once(spark, lake, deliver_with_a_crash):
    job = partial(layers.stream_into_gold, lake, codes=make_lookup_tables(spark))
    deliver_with_a_crash(
        job,
        make_bronze_df(spark, NEWER_LOAD),
        make_bronze_df(spark, OLDER_LOAD, OLDER_LOAD),
    )
    assert_tables_equal(
        lake["fact_trips"],
        trip_facts(
            clean_trips(stage(make_bronze_df(spark, NEWER_LOAD, OLDER_LOAD))),
            make_lookup_tables(spark),
        ),
    )
    summary = [(*row[:4], float(row[4])) for row in sorted_rows(lake["daily_revenue"])]
    assert summary == [
        (20250115, 1, "code 1", 2, 30.0),
        (20250315, 1, "code 1", 1, 26.1),
    ]


def test_issue_counts_persist_across_restart(
    spark, lake, deliver, deliver_with_a_crash
):
    job = partial(monitors.count_load_issues, lake)
    deliver(job, make_bronze_df(spark, OLDER_LOAD[:1]))
    deliver_with_a_crash(
        job,
        make_bronze_df(spark, NEWER_LOAD, OLDER_LOAD[1:3]),
        make_bronze_df(spark, OLDER_LOAD[3:]),
    )
    assert sorted_rows(monitors.compute_load_quality(lake["load_issues"])) == [
        (monthly_file_path("2025-01"), T1, 4, 2, 0.5, "invalid_distance", 1),
        (monthly_file_path("2025-01"), T3, 3, 1, 1 / 3, "negative_amount", 1),
        (monthly_file_path("2025-03"), T2, 1, 0, 0.0, None, 0),
    ]


def test_late_pickups_count_in_four_wall_clock_windows(
    spark, lake, deliver, deliver_with_a_crash
):
    # DST starts on this day in the session time zone, so clocks skip from 02:00 to 03:00.
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    slide = timedelta(minutes=15)
    invalid_rows = [
        (3, 266, dst_gap_time),
        (4, None, dst_gap_time),
        (5, 7, None),
        (6, 7, datetime(2026, 4, 1)),
    ]
    job = partial(monitors.count_zone_pickups, lake)
    deliver(
        job,
        make_landed_df(spark, (1, 7, dst_gap_time + slide - timedelta(microseconds=1))),
    )
    deliver_with_a_crash(
        job,
        make_landed_df(spark, (2, 7, dst_gap_time)),
        make_landed_df(spark, *invalid_rows),
    )
    window_starts = [dst_gap_time - offset * slide for offset in (3, 2, 1, 0)]
    assert sorted_rows(monitors.compute_sliding_demand(lake["zone_pickups"])) == [
        (7, start, start + 4 * slide, 2) for start in window_starts
    ]
