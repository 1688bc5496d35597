"""Lake maintenance jobs: restating corrected source files and compacting tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tripmill.audits.loads import find_changed_rows
from tripmill.lake import Lake
from tripmill.model import gold
from tripmill.model.staging import RECORD_ID, stage, with_record_id
from tripmill.operators.incremental import (
    count_rows_by_partition,
    find_new_rows_by_range,
)
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.rules import quarantine_rows, valid_rows
from tripmill.plans.build import TRIP_TABLES, build_trip_tables, check_lake
from tripmill.session import run_concurrently
from tripmill.sources.landing import LandingSource
from tripmill.sources.scratch import materialized

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Restatement:
    """The restated source months and the results of the subsequent data quality checks."""

    months: Sequence[str]
    checks: list[Row]


def _replace_months(lake: Lake, months: Sequence[str], records_df: DataFrame) -> None:
    """Overwrite the given months in Bronze with `records_df`, and in the trip tables with the derived rows."""

    def overwrite_partitions(
        table_name: str, df: DataFrame, presorted: bool = False
    ) -> None:
        table = replace(lake.table(table_name).within(months), presorted=presorted)
        table.append(df, retire=table.slices())

    with materialized(stage(records_df).drop(RECORD_ID)) as parsed_df:
        staged_df = with_record_id(parsed_df)
        trips_df = find_new_rows_by_range(
            lake.table("silver_trips"), valid_rows(staged_df)
        )
        run_concurrently(
            lake.spark,
            partial(overwrite_partitions, "silver_trips", trips_df, presorted=True),
            partial(overwrite_partitions, "rejected_trips", quarantine_rows(staged_df)),
        )
    overwrite_partitions(
        "fact_trips",
        gold.trip_facts(lake.table("silver_trips").within(months).read(), lake),
        presorted=True,
    )
    overwrite_partitions("bronze_trips", records_df)


def restate_files(
    lake: Lake, source: LandingSource, loaded_at: datetime | None = None
) -> Restatement:
    """Reload source files whose rows differ from Bronze, producing the same result as a full refresh.

    Only the affected months are rebuilt, since all duplicates of a valid trip share a source month.
    Other source files are not loaded. Bronze is overwritten last because a rerun after an
    interruption detects unfinished work by comparing Bronze with the source.
    """
    bronze = lake.table("bronze_trips")
    source_months = source.months()
    existing_df = bronze.within(**source.reach(source_months)).read()
    with materialized(
        find_changed_rows(existing_df, source).select("source_file").distinct()
    ) as changed_files_df:
        changed_files_df, load_time = broadcast_if_small(changed_files_df), lit(
            loaded_at or datetime.now(timezone.utc)
        )
        corrected_df = (
            source.records(source_months)
            .withColumn("loaded_at", load_time)
            .join(changed_files_df, "source_file", "left_semi")
        )
        stale_df = existing_df.join(changed_files_df, "source_file", "left_semi")
        months = sorted(
            count_rows_by_partition(bronze, stale_df.unionByName(corrected_df))
        )
        if months:
            # Process pending rows first, since the new load time will advance the watermarks past them.
            build_trip_tables(lake, None, lake)
            unchanged_df = (
                bronze.within(months)
                .read()
                .join(changed_files_df, "source_file", "left_anti")
            )
            _replace_months(lake, months, unchanged_df.unionByName(corrected_df))
    log.info("restated %s", ", ".join(months) or "nothing")
    return Restatement(months, check_lake(lake))


def compact_tables(lake: Lake, table_names: Sequence[str] = TRIP_TABLES) -> list[str]:
    """Compact each month's small files and restore its layout without changing any rows. Safe to interrupt.

    Deletes superseded files written by this process and returns the paths of the remaining superseded files.
    """

    def compact_and_vacuum(name: str) -> list[str]:
        table = lake.table(name)
        table.compact()
        return table.free_unused()

    return [
        path
        for paths in run_concurrently(
            lake.spark, *(partial(compact_and_vacuum, name) for name in table_names)
        )
        for path in paths
    ]
