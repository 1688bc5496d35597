"""Replay a load history into an empty lake to evaluate a merge strategy.

Single-table replays add a `build_number` column identifying the build that last wrote each row.
"""

from collections import ChainMap
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tripmill.lake import Lake, Tables
from tripmill.model.dictionaries import CodeTables
from tripmill.model.fields import POSITION_COLUMNS
from tripmill.model.gold import trip_facts
from tripmill.model.staging import RECORD_ID, record_id, stage, with_record_id
from tripmill.operators.incremental import (
    Merge,
    Transform,
    watermark_filter,
    high_water_mark,
    load_increment,
    merge_upsert,
)
from tripmill.operators.rules import valid_rows
from tripmill.plans.build import build
from tripmill.session import use_small_file_splits, create_small_dataframe
from tripmill.sources.scratch import materialized
from tripmill.sources.table import Table

# Placeholder watermark reported for an empty table.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=timezone.utc)

_BUILD_LOG_SCHEMA = """
    build_number int, table_name string, mark timestamp, batch_rows bigint, rows_inserted bigint, rows_after bigint
"""


def as_of(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the rows of an append-only table loaded before `cutoff`, or all rows if it is None."""
    return df if cutoff is None else df.filter(col("loaded_at") < lit(cutoff))


def replay_builds(
    lake: Lake, sources: Tables, cutoffs: Sequence[datetime | None]
) -> DataFrame:
    """Run a complete incremental build per cutoff, and return load metrics per build and trip table."""
    log_rows = []
    for build_number, cutoff in enumerate(cutoffs, start=1):
        report = build(
            lake,
            ChainMap({"bronze_trips": as_of(sources["bronze_trips"], cutoff)}, sources),
        )
        for name, increment in report.increments.items():
            counts = (increment.batch_rows, increment.rows_inserted, lake[name].count())
            log_rows.append(
                (build_number, name, increment.mark or INITIAL_WATERMARK, *counts)
            )
    return create_small_dataframe(lake.spark, log_rows, _BUILD_LOG_SCHEMA)


def _load_numbered_batch(
    table: Table,
    build_number: int,
    source: DataFrame,
    transform: Transform,
    merge: Merge,
) -> None:
    def transform_with_build_number(batch: DataFrame) -> DataFrame:
        return transform(batch).withColumn("build_number", lit(build_number))

    load_increment(
        table, source, high_water_mark(table), merge, transform_with_build_number
    )


def replay_silver(
    lake: Lake, snapshots: Iterable[DataFrame], merge: Merge
) -> DataFrame:
    """Merge successive Bronze snapshots into the Silver trips table, and return it."""
    table = lake.table("silver_trips")
    for build_number, bronze in enumerate(snapshots, start=1):
        batch = stage(bronze.filter(watermark_filter(high_water_mark(table))))
        with ExitStack() as stack:
            with use_small_file_splits(bronze.sparkSession):
                parsed = stack.enter_context(materialized(batch.drop(RECORD_ID)))
            _load_numbered_batch(
                table, build_number, with_record_id(parsed), valid_rows, merge
            )
    return table.read()


def replay_fact(
    lake: Lake, snapshots: Iterable[tuple[DataFrame, CodeTables]]
) -> DataFrame:
    """Upsert successive Silver snapshots into the fact table, each with its point-in-time code tables."""
    table = lake.table("fact_trips")
    for build_number, (trips, codes) in enumerate(snapshots, start=1):
        _load_numbered_batch(
            table, build_number, trips, partial(trip_facts, codes=codes), merge_upsert
        )
    return table.read()


def flag_drift(replayed: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Add `differs_from_full`, true where a full refresh keeps a different source record for the trip."""
    expected_positions = refreshed.select(
        "trip_id", struct(*POSITION_COLUMNS).alias("_kept")
    )
    joined = (
        replayed.drop(RECORD_ID)
        .join(expected_positions, "trip_id", "left")
        .withColumns(record_id())
    )
    has_drift = ~struct(*POSITION_COLUMNS).eqNullSafe(col("_kept"))
    return joined.select(*replayed.columns, has_drift.alias("differs_from_full"))
