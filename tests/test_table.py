"""Tests for table storage, incremental merges and checkpointing."""

from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, when

from tests.comparing import sorted_rows
from tests.made_up import T1, T2
from tripmill.operators.incremental import (
    append_new_positions,
    append_new_rows,
    watermark_filter,
    high_water_mark,
    collect_distinct_hours,
    hour_range_filter,
    merge_upsert,
    read_slices_since,
)
from tripmill.session import create_small_dataframe
from tripmill.sources.files import Location
from tripmill.sources.scratch import (
    IterationCheckpointer,
    get_checkpoint_root,
    materialized,
)
from tripmill.sources.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "table"),
        key=("id",),
        partition_by="part",
        cluster_by=("id",),
    )


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "id int, part string, value string"
    )


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(table, frame):
    table.replace(frame())
    assert (table.read().dtypes, table.read().count()) == (frame().dtypes, 0)


def test_arbitrary_string_partition_values_round_trip(table, frame):
    rows = [
        (i, part, "old")
        for i, part in enumerate(
            ["007", "7", "", " ", "a/b", "50%25", "é=*?{x}+", "2025-01-01"]
        )
    ]
    table.replace(frame(*rows))
    assert sorted_rows(table.read()) == rows
    updated_rows = [(i, part, "new") for i, part, _ in rows]
    merge_upsert(table, frame(*updated_rows))
    assert sorted_rows(table.read()) == updated_rows


def test_replace_preserves_previous_snapshot_and_its_files(table, frame):
    table.replace(frame((1, "a", "old")))
    snapshot_df = table.read()
    files = list_data_files(table)
    table.replace(frame((2, "b", "new")))
    assert (sorted_rows(snapshot_df), sorted_rows(table.read())) == (
        [(1, "a", "old")],
        [(2, "b", "new")],
    )
    assert table.unused_paths() == [str(file.parents[1]) for file in files]


def test_failed_write_leaves_table_unchanged(table, frame):
    table.replace(frame((1, "a", "old")))
    failing_expr = when(col("id") == 3, raise_error("executor lost")).otherwise("new")
    with pytest.raises(Exception, match="executor lost"):
        table.append(
            frame((2, "a", ""), (3, "b", ""))
            .repartition(2)
            .withColumn("value", failing_expr)
        )
    assert sorted_rows(table.read()) == [(1, "a", "old")]


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    version = Location(spark, str(tmp_path / "1.json"))
    version.publish(b"first")
    with pytest.raises(FileExistsError):
        version.publish(b"second")
    assert version.read_text() == "first"


def test_read_returns_latest_version(table, frame):
    for row_id in range(11):
        table.replace(frame((row_id, "a", None)))
    assert sorted_rows(table.read()) == [(10, "a", None)]


def test_append_rejects_schema_mismatch(table, frame):
    table.replace(frame())
    with pytest.raises(ValueError, match="holds struct"):
        table.append(frame().withColumn("value", lit(1)))


def test_compaction_rewrites_only_fragmented_partitions(table, frame):
    unchanged_slices = table.append(frame((1, "a", None))) | table.append(frame())
    table.append(frame((2, "b", None)))
    table.append(frame((3, "b", None)))
    table.compact()
    assert sorted_rows(table.read()) == [(1, "a", None), (2, "b", None), (3, "b", None)]
    assert len(table.slices()) == 2
    assert unchanged_slices < set(table.slices())


def test_unused_paths_include_aborted_writes_and_superseded_slices(table, frame):
    table.replace(frame((1, "a", "old"), (2, "b", "old")))
    (superseded_dir,) = Path(table.path).glob("*/part=a")
    merge_upsert(table, frame((1, "a", "new")))
    aborted_dir = Path(table.path, "write=killed")
    (aborted_dir / "_temporary").mkdir(parents=True)
    assert table.unused_paths() == [str(superseded_dir), str(aborted_dir)]


def test_append_new_rows_skips_existing_keys(table, frame):
    assert append_new_rows(table, frame((1, "a", "old"))) == 1
    assert append_new_rows(table, frame((1, "b", "new"), (2, "a", "new"))) == 1
    assert sorted_rows(table.read()) == [(1, "a", "old"), (2, "a", "new")]


def test_appends_new_positions_before_between_and_after_existing_ones(spark, tmp_path):
    target = Table(spark, str(tmp_path), key=("file", "position"), partition_by="file")
    existing_keys = [
        ("whole", 2),
        ("whole", 3),
        ("gaps", 2),
        ("gaps", 4),
        ("wide", -(2**63)),
        ("wide", 2**63 - 1),
    ]
    incoming_keys = {
        (file, position)
        for file in ("whole", "gaps", "wide", "new")
        for position in range(1, 6)
    }
    for label, rows in (("old", existing_keys), ("new", incoming_keys)):
        batch_df = create_small_dataframe(
            spark,
            [(*row, label) for row in rows],
            "file string, position bigint, age string",
        )
        appended_count = append_new_positions(target, batch_df, lit(True))
    assert sorted_rows(target.read()) == sorted(
        (*row, "old" if row in existing_keys else "new")
        for row in {*existing_keys, *incoming_keys}
    )
    assert appended_count == len(incoming_keys - set(existing_keys))


def test_partitions_without_new_rows_are_not_evaluated(spark, tmp_path):
    target = Table(spark, str(tmp_path), key=("file", "id"), partition_by="file")

    def make_file_df(file, content_sql):
        return spark.range(3).select(
            lit(file).alias("file"), "id", expr(content_sql).alias("content")
        )

    append_new_positions(target, make_file_df("old", "'a'"), lit(True))
    batch_df = make_file_df(
        "old", "if(id < 0, 'a', raise_error('computed again'))"
    ).union(make_file_df("new", "'b'"))
    assert append_new_positions(target, batch_df, lit(True)) == 3


@pytest.mark.parametrize(
    ("max_ranges", "covered"),
    [(9, [0, 2, 3, 20]), (2, [0, 1, 2, 3, 20]), (1, range(21))],
)
def test_hour_range_filter_covers_batch_and_skips_largest_gaps(
    spark, max_ranges, covered
):
    def make_hour_bounds_df(hours):
        offsets = (
            timedelta(hours=hour + end, microseconds=-end)
            for hour in hours
            for end in (0, 1)
        )
        return create_small_dataframe(
            spark,
            [(datetime(2025, 3, 9) + offset,) for offset in offsets],
            "time timestamp_ntz",
        )

    predicate = hour_range_filter(
        "time",
        collect_distinct_hours(make_hour_bounds_df([20, 0, 2, 3]), "time"),
        max_ranges,
    )
    assert sorted_rows(
        make_hour_bounds_df(range(-3, 30)).filter(predicate)
    ) == sorted_rows(make_hour_bounds_df(covered))


def test_retiring_slice_removed_by_concurrent_writer_raises(table, frame):
    slices = table.append(frame((1, "a", "old")))
    table.replace(frame((1, "a", "theirs")))
    with pytest.raises(RuntimeError, match="another writer"):
        table.append(frame((1, "a", "ours")), retire=slices)


def test_upsert_rewrites_only_affected_slices(table, frame):
    table.replace(frame((1, "a", "x"), (2, "a", "x"), (3, "b", None), (4, "c", "x")))
    (unchanged_slice,) = (
        slice_id for slice_id in table.slices() if slice_id.endswith("/b")
    )
    batch_df = frame((1, "a", None), (3, "b", None), (4, "d", "x"), (5, "b", "y"))
    assert merge_upsert(table, batch_df) == 1
    assert sorted_rows(table.read()) == [
        (1, "a", None),
        (2, "a", "x"),
        (3, "b", None),
        (4, "d", "x"),
        (5, "b", "y"),
    ]
    assert unchanged_slice in table.slices()

    files = list_data_files(table)
    assert merge_upsert(table, batch_df) == 0
    assert list_data_files(table) == files


def test_upsert_rewrites_only_affected_file(table, frame):
    rows = [(row_id, "ab"[row_id // 50], "old") for row_id in range(80)]
    table.replace(frame(*rows))
    table.append(frame((80, "a", "old")))
    table.compact(file_bytes=250)
    assert table.free_unused() == []
    files = set(table.read().inputFiles())
    assert len(files) > 4
    for value in ("new", "newer"):
        merge_upsert(table, frame((7, "a", value)))
        assert (
            len(files - set(table.read().inputFiles()))
            == len(set(table.read().inputFiles()) - files)
            == 1
        )
    assert sorted_rows(table.read()) == [
        *rows[:7],
        (7, "a", "newer"),
        *rows[8:],
        (80, "a", "old"),
    ]
    table.free_unused()
    assert table.read_storage().count() == 81


@pytest.mark.parametrize("partition_by", ["part", None])
def test_noop_batch_leaves_storage_unchanged(spark, tmp_path, frame, partition_by):
    table = Table(spark, str(tmp_path), key=("id",), partition_by=partition_by)
    append_new_rows(table, frame((1, "a", "old")))
    paths_before = set(tmp_path.rglob("*"))
    assert (
        append_new_rows(table, frame((1, "a", "new")))
        == merge_upsert(table, frame((1, "a", "old")))
        == 0
    )
    assert set(tmp_path.rglob("*")) == paths_before


def test_free_unused_deletes_only_files_written_by_this_process(table, frame):
    table.replace(frame((1, "a", "old")))
    table.replace(frame((1, "a", "new")))
    other_writer_dir = Path(table.path, "write=earlier", "part=a")
    other_writer_dir.mkdir(parents=True)
    assert table.free_unused() == [str(other_writer_dir.parent)]
    assert other_writer_dir.exists() and len(list_data_files(table)) == 1


def test_tracked_column_prunes_old_slices_and_gives_watermark_without_scan(
    spark, tmp_path, monkeypatch
):
    loads = Table(spark, str(tmp_path), tracked=("loaded_at",))
    for loaded_at in (T2, T1):
        loads.append(
            create_small_dataframe(spark, [(loaded_at,)], "loaded_at timestamp")
        )
    assert [
        read_slices_since(loads, watermark).count()
        for watermark in (None, T1, T2, T2 + timedelta(microseconds=1))
    ] == [2, 2, 1, 0]
    monkeypatch.delattr(Table, "_scan")
    assert high_water_mark(loads) == T2


def test_previous_iteration_checkpoint_is_deleted(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    files = first_df.inputFiles()
    assert checkpointer.store(first_df.filter("id > 0")).count() == 2
    assert not any(Location(spark, file).exists() for file in files)


def test_ordered_upsert_keeps_first_row_in_sort_order(table, frame):
    merge_upsert(table, frame((1, "a", "m"), (2, "a", "m")), first_by=["value"])
    merge_upsert(table, frame((1, "a", "a"), (2, "a", "z")), first_by=["value"])
    assert sorted_rows(table.read()) == [(1, "a", "a"), (2, "a", "m")]


def test_watermark_is_exact_and_inclusive(spark, tmp_path):
    loads = Table(spark, str(tmp_path))
    df = create_small_dataframe(spark, [(T1,), (T2,)], "loaded_at timestamp")
    assert high_water_mark(loads) is None
    loads.replace(df.limit(0))
    assert high_water_mark(loads) is None
    loads.append(df)
    assert high_water_mark(loads) == T2
    assert sorted_rows(loads.read().filter(watermark_filter(T2))) == [(T2,)]


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark.range(3)) as materialized_df:
        files = materialized_df.inputFiles()
        assert materialized_df.count() == 3
        assert all(
            get_checkpoint_root(spark).removeprefix("file:") in file for file in files
        )
    assert not any(Location(spark, file).exists() for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
