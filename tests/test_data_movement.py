"""Tests for how often jobs parse, shuffle and write each trip, using synthetic data."""

import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, lit

from tests.comparing import assert_tables_equal, sorted_rows
from tests.made_up import (
    T1,
    T2,
    T3,
    make_bronze_df,
    make_load,
    make_lookup_tables,
    make_record,
    make_trip,
    write_monthly_file,
)
from tripmill.audits.queries import layer_reconciliation
from tripmill.functions import records
from tripmill.lake import Lake
from tripmill.model.fields import LOAD_ORDER
from tripmill.model.gold import trip_facts
from tripmill.model.silver import clean_trips
from tripmill.model.staging import stage
from tripmill.operators import checks, dedup, incremental
from tripmill.plans import figures, replay
from tripmill.plans.build import (
    TRIP_TABLES,
    build_fact,
    build_silver,
    build_trip_tables,
)
from tripmill.plans.delivery import process_delivery
from tripmill.plans.ingest import open_monthly_files
from tripmill.session import configure_session, clone_session
from tripmill.sources import scratch
from tripmill.sources.scratch import materialize, materialized
from tripmill.streaming import layers
from tripmill.streaming.feed import Feed

EARLY_LOAD = make_load([make_record(tip_amount=tip) for tip in (1, 2, 2)], at=T1)
LATE_LOAD = make_load(
    [make_record(tip_amount=tip) for tip in (2, 3, 3, 4)], at=T2, first_row=10
)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the query plans of all table and scratch writes, excluding quarantine writes."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_parquet(writer, path),
    )

    def drain_plans():
        plans = [
            df.explain("formatted") or capsys.readouterr().out for df in written_dfs
        ]
        written_dfs.clear()
        return [plan for plan in plans if "isnotnull(dq_issue" not in plan]

    return drain_plans


def get_trip_shuffle_columns(plans):
    """Return the input columns of each shuffle of full trip rows."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*tip_amount.*)", "".join(plans))


def build_clean_trips(spark, *loads):
    return clean_trips(stage(make_bronze_df(spark, *loads)))


def run_stream_batches(spark, base_dir, start_stream, *batches):
    for batch_id, rows in enumerate(batches):
        make_bronze_df(spark, rows).coalesce(1).write.parquet(
            str(base_dir / "inbox" / str(batch_id))
        )
        start_stream(
            Feed(str(base_dir / "inbox"), str(base_dir / "progress"))
        ).awaitTermination()


def test_silver_stream_shuffles_each_batch_once_without_shuffling_existing_trips(
    spark, lake, tmp_path, written_plans
):
    run_stream_batches(
        spark, tmp_path, partial(layers.stream_into_silver, lake), LATE_LOAD, EARLY_LOAD
    )
    assert [
        "source_record_id" in columns
        for columns in get_trip_shuffle_columns(written_plans())
    ] == [False, False]
    assert_tables_equal(
        lake["silver_trips"], build_clean_trips(spark, EARLY_LOAD, LATE_LOAD)
    )


def test_upsert_gives_same_result_when_updated_keys_exceed_broadcast_limit(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(incremental, "_MAX_BROADCAST_KEYS", 0)
    for rows, expected_inserts in ((LATE_LOAD, 3), (EARLY_LOAD, 1)):
        with materialized(stage(make_bronze_df(spark, rows))) as batch_df:
            assert (
                incremental.merge_upsert(
                    lake.table("silver_trips"), batch_df, first_by=LOAD_ORDER
                )
                == expected_inserts
            )
    assert_tables_equal(
        lake["silver_trips"], build_clean_trips(spark, EARLY_LOAD, LATE_LOAD)
    )


def test_hot_key_dedup_keeps_first_row_and_leaves_other_keys_unchanged(spark):
    skewed_df = spark.range(200_000).selectExpr("id", "least(id div 2, 2) AS key")
    deduped_df, _ = dedup.dedup_hot_keys(skewed_df, ["key"], ["id"])
    assert sorted_rows(deduped_df) == [(0, 0), (1, 0), (2, 1), (3, 1), (4, 2)]


def test_compaction_skips_shuffle_when_month_fits_in_one_file(
    spark, lake, written_plans
):
    table = lake.table("silver_trips")
    for rows in (EARLY_LOAD[:1], LATE_LOAD):
        table.append(build_clean_trips(spark, rows))
    written_plans()
    table.compact()
    assert (
        get_trip_shuffle_columns(written_plans()),
        len(table.read().inputFiles()),
    ) == ([], 1)
    table.append(
        build_clean_trips(spark, make_load([make_record(tip_amount=9)], first_row=20))
    )
    table.compact(file_bytes=6000)
    expected_df = build_clean_trips(
        spark,
        EARLY_LOAD[:1],
        LATE_LOAD,
        make_load([make_record(tip_amount=9)], first_row=20),
    )
    assert_tables_equal(table.read(), expected_df)


def test_only_simple_well_formed_records_bypass_json_parser(spark):
    simple_records = {
        '{"a":-1.50,"b":"x, y"}': ["-1.50", '"x, y"', "}"],
        '{"c": {"a": 1}, "b": 1, "b": null, "A": 2}': ["", "null", "}"],
        "{}": ["", "", "}"],
    }
    # Most of these records are intentionally malformed.
    fallback_records = ['{"a":1,}', '{"a":01}', '{"a":1}x', '{"a":1"b":2}', "\t\t}"]
    fallback_records += ['{"a":1e2}', '{"a":{"b":1}}', '{"\\u0061":1}']
    raw_df = spark.range(1).select(
        explode(lit([*simple_records, *fallback_records])).alias("raw")
    )
    extracted_rows = raw_df.select(
        "raw", records.extract_simple_fields(col("raw"), ["a", "b"])
    ).collect()
    assert {
        text: values for text, values in extracted_rows if values[2]
    } == simple_records


def test_fact_build_does_not_materialize_new_loads(spark, lake, monkeypatch):
    build_silver(lake, make_bronze_df(spark, EARLY_LOAD))
    build_fact(lake, make_lookup_tables(spark))
    build_silver(lake, make_bronze_df(spark, EARLY_LOAD, LATE_LOAD))
    materialized_counts = []
    monkeypatch.setattr(
        incremental,
        "materialized",
        lambda df: materialized_counts.append(df.count()) or materialized(df),
    )
    assert (
        build_fact(lake, make_lookup_tables(spark)).rows_inserted,
        materialized_counts,
    ) == (2, [0])
    assert_tables_equal(
        lake["fact_trips"],
        trip_facts(
            build_clean_trips(spark, EARLY_LOAD, LATE_LOAD), make_lookup_tables(spark)
        ),
    )


def test_incremental_silver_build_shuffles_each_delivery_once(
    spark, lake, written_plans
):
    for rows in (EARLY_LOAD, LATE_LOAD):
        lake.table("bronze_trips").append(make_bronze_df(spark, rows))
        build_silver(lake, None)
        assert len(get_trip_shuffle_columns(written_plans())) == 1
    assert_tables_equal(
        lake["silver_trips"], build_clean_trips(spark, EARLY_LOAD, LATE_LOAD)
    )


def test_upsert_replay_shuffles_each_batch_once_and_flags_drift(
    spark, lake, written_plans
):
    upsert = partial(incremental.merge_upsert, changed_by=["build_number"])
    upserted_df = replay.replay_silver(
        lake,
        [make_bronze_df(spark, EARLY_LOAD), make_bronze_df(spark, LATE_LOAD)],
        upsert,
    )
    assert len(get_trip_shuffle_columns(written_plans())) == 2
    flagged_df = replay.flag_drift(
        upserted_df, build_clean_trips(spark, EARLY_LOAD, LATE_LOAD)
    )
    result_df = flagged_df.select(
        "file_row_number", "build_number", "differs_from_full"
    )
    assert sorted_rows(result_df) == [
        (1, 1, False),
        (10, 2, True),
        (11, 2, False),
        (13, 2, False),
    ]


def test_distinct_count_prefilters_to_duplicate_candidates(spark):
    df = spark.range(10).selectExpr("id", "if(id < 4, id div 2, id) AS key")
    assert [
        df.filter(checks.duplicate_candidate_filter(df, ["key"], limit)).count()
        for limit in (2, 1)
    ] == [4, 10]
    with materialized(stage(make_bronze_df(spark, EARLY_LOAD, LATE_LOAD))) as staged_df:
        metrics_df = figures.monthly_metrics(dict.fromkeys(TRIP_TABLES, staged_df))
        assert sorted_rows(metrics_df.select("row_count", "distinct_keys")) == [
            (7, 4),
            (7, 4),
            (7, 7),
        ]


def test_gold_stream_shuffles_each_batch_once_without_shuffling_existing_trips(
    spark, lake, tmp_path, written_plans
):
    run_stream_batches(
        spark,
        tmp_path,
        partial(layers.stream_into_gold, lake, codes=make_lookup_tables(spark)),
        LATE_LOAD,
        EARLY_LOAD,
    )
    assert len(get_trip_shuffle_columns(written_plans())) == 2
    assert_tables_equal(
        lake["fact_trips"],
        trip_facts(
            build_clean_trips(spark, EARLY_LOAD, LATE_LOAD), make_lookup_tables(spark)
        ),
    )


def test_full_refresh_shuffles_trips_once_without_hex_keys(spark, lake, written_plans):
    build_silver(lake, make_bronze_df(spark, EARLY_LOAD, LATE_LOAD), full_refresh=True)
    (columns,) = get_trip_shuffle_columns(written_plans())
    assert not re.search(r"\btrip_id|source_record_id", columns)
    assert_tables_equal(
        lake["silver_trips"], build_clean_trips(spark, EARLY_LOAD, LATE_LOAD)
    )


def test_max_partition_bytes_is_reduced_for_sorting_unless_overridden(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    assert configure_session(session).conf.get(config_key) == str(32 << 20)
    session.conf.set(config_key, "1g")
    assert configure_session(session).conf.get(config_key) == "1g"


def test_export_reconciliation_shuffles_trips_once(
    spark, awkward_export, written_plans
):
    assert all(
        month.balanced
        for month in layer_reconciliation(spark, awkward_export).collect()
    )
    assert len(get_trip_shuffle_columns(written_plans())) == 1


def test_initial_file_delivery_shuffles_trips_once(
    spark, lake, tmp_path, written_plans
):
    write_monthly_file(
        tmp_path / "landing",
        "2025-01",
        [make_trip(), make_trip(), make_trip(total_amount=1.0)],
    )
    lake.table("zone_lookup").replace(make_lookup_tables(spark)["zone_lookup"])
    process_delivery(
        lake,
        open_monthly_files(lake, str(tmp_path / "landing")),
        make_lookup_tables(spark),
        loaded_at=T3,
    )
    assert (
        len(get_trip_shuffle_columns(written_plans())),
        lake["fact_trips"].count(),
    ) == (1, 2)


def test_unique_check_groups_only_nulls_and_duplicate_candidates(spark, capsys):
    df = spark.range(10).selectExpr("nullif(if(id < 4, id div 2, id), 0) AS key")
    result_df = checks.run_checks(
        {"rows": df}, [checks.Expectation("rows", "key", unique=True)]
    )
    result_df.explain()
    assert re.search("Filter.*xxhash64", capsys.readouterr().out)
    assert sorted_rows(result_df.select("kind", "failures")) == [
        ("not_null", 2),
        ("unique", 1),
    ]


def test_replay_does_not_reparse_records_for_range_partition_sampling(
    spark, lake, written_plans
):
    snapshots = [
        materialize(make_bronze_df(spark, rows))
        for rows in (EARLY_LOAD, EARLY_LOAD + LATE_LOAD)
    ]
    silver_df = replay.replay_silver(lake, snapshots, incremental.append_new_rows)
    assert ["Exchange" in plan for plan in written_plans() if "from_json" in plan] == [
        False,
        False,
    ]
    assert_tables_equal(
        silver_df.drop("build_number"), build_clean_trips(spark, EARLY_LOAD, LATE_LOAD)
    )


def test_fact_replay_shuffles_each_batch_once_and_cleaning_does_not_shuffle_record_id(
    spark, lake, written_plans
):
    trips_df = materialize(build_clean_trips(spark, EARLY_LOAD, LATE_LOAD))
    lookups = make_lookup_tables(spark)
    assert [
        "source_record_id" in columns
        for columns in get_trip_shuffle_columns(written_plans())
    ] == [False]
    fact_df = replay.replay_fact(
        lake, [(replay.as_of(trips_df, T2), lookups), (trips_df, lookups)]
    )
    assert len(get_trip_shuffle_columns(written_plans())) == 2
    assert_tables_equal(fact_df.drop("build_number"), trip_facts(trips_df, lookups))


def test_only_unclustered_tables_skip_partition_sort_on_write(spark, lake, monkeypatch):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: writer_limits.append(spark.conf.get(config_key))
        or original_parquet(*args),
    )
    monthly_loads = [
        make_load([make_record()], f"{year}-{month:02d}")
        for year in (2025, 2024)
        for month in range(1, 13)
    ]
    lake.table("bronze_trips").replace(
        make_bronze_df(spark, *monthly_loads, LATE_LOAD).coalesce(1)
    )
    lake.table("silver_trips").replace(build_clean_trips(spark, EARLY_LOAD))
    assert (
        [int(limit) > 1 for limit in writer_limits],
        spark.conf.get(config_key, None),
    ) == ([True, False], None)
    assert_tables_equal(
        lake["bronze_trips"], make_bronze_df(spark, *monthly_loads, LATE_LOAD)
    )


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_gap_backfill_shuffles_records_only_when_bitmasks_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, written_plans, max_broadcast
):
    monkeypatch.setattr(incremental, "_MAX_BROADCAST_KEYS", max_broadcast)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = Lake(session, str(tmp_path)).table("bronze_trips")
    source_rows = make_load([make_record()] * 400, first_row=-70)
    missing_row_numbers = {-65, -64, -1, 0, 31, 63, 64, *range(120, 260)}
    table.append(
        make_bronze_df(
            session, [row for row in source_rows if row[3] not in missing_row_numbers]
        )
    )
    batch_df = materialize(make_bronze_df(session, source_rows))
    assert incremental.append_new_positions(table, batch_df, lit(True)) == len(
        missing_row_numbers
    )
    shuffle_match = re.search(
        r"\) Exchange\nInput .*raw_record", "".join(written_plans())
    )
    assert bool(shuffle_match) == (max_broadcast == 0)
    assert_tables_equal(table.read(), batch_df)


def test_export_reconciliation_parses_each_record_once(
    spark, awkward_export, written_plans
):
    months = materialize(layer_reconciliation(spark, awkward_export)).collect()
    assert all(month.balanced for month in months) and any(
        month.duplicate_rows for month in months
    )
    assert sum("from_json" in plan for plan in written_plans()) == 1


def test_build_rerun_skips_parsing_and_shuffling_but_applies_new_lookup_codes(
    spark, lake, monkeypatch
):
    lookups = make_lookup_tables(spark)
    old_lookups = lookups | {
        "vendor_codes": lookups["vendor_codes"].filter("vendor_id != 2")
    }
    lake.table("bronze_trips").append(make_bronze_df(spark, EARLY_LOAD))
    build_trip_tables(lake, None, old_lookups)
    parsed_counts = []
    shuffled_counts = []
    original_in_ranges = incremental._in_ranges
    monkeypatch.setattr(
        "tripmill.plans.build.stage",
        lambda df: parsed_counts.append(df.count()) or stage(df),
    )
    monkeypatch.setattr(
        incremental,
        "_in_ranges",
        lambda *args: shuffled_counts.append(args[1].count())
        or original_in_ranges(*args),
    )
    build_trip_tables(lake, None, old_lookups)
    assert (parsed_counts, shuffled_counts) == ([0], [0, 0])
    build_trip_tables(lake, None, lookups)
    assert_tables_equal(
        lake["fact_trips"], trip_facts(build_clean_trips(spark, EARLY_LOAD), lookups)
    )


def test_truncated_silver_is_repopulated_from_unchanged_bronze(spark, lake):
    lake.table("bronze_trips").append(make_bronze_df(spark, EARLY_LOAD))
    build_silver(lake, None)
    lake.table("silver_trips").replace(lake["silver_trips"].limit(0))
    build_silver(lake, None)
    assert_tables_equal(lake["silver_trips"], build_clean_trips(spark, EARLY_LOAD))


@pytest.mark.parametrize(
    "job",
    [
        build_silver,
        lambda lake, bronze_df: replay.replay_silver(
            lake, [bronze_df], incremental.append_new_rows
        ),
    ],
)
def test_small_bronze_subset_is_parsed_on_all_cores(spark, tmp_path, monkeypatch, job):
    session = clone_session(spark, {"spark.sql.files.openCostInBytes": "1"})
    num_cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "bronze.parquet")
    bronze_df = make_bronze_df(
        spark,
        make_load([make_record()] * 2 * num_cores),
        make_load([make_record()] * 14 * num_cores, at=T2, first_row=1000),
    )
    pq.write_table(bronze_df.toArrow(), path, row_group_size=1)
    materialized_dfs = []
    original_write_and_read = scratch._write_and_read
    monkeypatch.setattr(
        scratch,
        "_write_and_read",
        lambda *args: materialized_dfs.append(original_write_and_read(*args))
        or materialized_dfs[-1],
    )
    job(
        Lake(session, str(tmp_path / "lake")),
        replay.as_of(session.read.parquet(path), T2),
    )
    assert len(materialized_dfs[0].inputFiles()) >= num_cores
