"""Build Silver and Gold from Bronze and run data quality checks.

Silver trips, the quarantine and the fact table each resume from their own load-time watermark.
Every write is atomic, so an interrupted build is safe to rerun. Rows older than the watermark are
not reprocessed, so run a full refresh after changing a key, a rule or a code dictionary.
"""

import logging
from collections import ChainMap
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import isnull, when

from tripmill.lake import Lake, Tables
from tripmill.model import calendar, gold, silver
from tripmill.model.dictionaries import DICTIONARIES, CodeTables
from tripmill.model.staging import RECORD_ID, stage, with_record_id
from tripmill.model.suite import SUITE
from tripmill.operators.checks import run_checks
from tripmill.operators.incremental import (
    LoadResult,
    append_new_rows,
    watermark_filter,
    high_water_mark,
    load_increment,
    merge_upsert,
    pending_slices,
    replace_rows,
    read_slices_since,
)
from tripmill.operators.rules import ISSUE_COLUMN, quarantine_rows, valid_rows
from tripmill.session import use_small_file_splits, run_concurrently
from tripmill.sources.scratch import materialized
from tripmill.sources.table import FILE, SLICE, Table

log = logging.getLogger(__name__)

TRIP_TABLES = ("silver_trips", "rejected_trips", "fact_trips")
# All other fact columns are functionally dependent on `trip_id`.
_MUTABLE_FACT_COLUMNS = (
    *(dictionary.key for dictionary in DICTIONARIES),
    "source_month",
    "source_file",
    "loaded_at",
)


@dataclass(frozen=True)
class BuildReport:
    """The load result for each trip table and the result of every data quality check."""

    increments: Mapping[str, LoadResult]
    checks: list[Row]

    @property
    def failed_checks(self) -> list[Row]:
        return [check for check in self.checks if not check.passed]


def publish_dictionaries(lake: Lake, codes: CodeTables) -> None:
    """Overwrite the code dictionaries and their Gold dimensions.

    Null or duplicate ids would corrupt every report, so they raise an error before anything is written.
    """
    tables = {
        dictionary.name: codes[dictionary.name].select(
            dictionary.key, *dictionary.labels
        )
        for dictionary in DICTIONARIES
    }
    failures = (
        run_checks(tables, [check for check in SUITE if check.table in tables])
        .filter("NOT passed")
        .collect()
    )
    if failures:
        raise ValueError(
            "; ".join(
                f"{check.table_name}.{check.column_name} fails {check.kind}"
                for check in failures
            )
        )
    for dictionary in DICTIONARIES:
        lake.table(dictionary.name).replace(tables[dictionary.name])
        lake.table(dictionary.dimension).replace(tables[dictionary.name])


def publish_zones(lake: Lake, raw_zones_df: DataFrame) -> None:
    """Overwrite the Silver zones table and the zone dimension."""
    lake.table("silver_zones").replace(silver.clean_zones(raw_zones_df))
    lake.table("dim_zone").replace(gold.build_zone_dimension(lake["silver_zones"]))


def publish_calendar(
    lake: Lake, first_day: date = calendar.FIRST_DAY, last_day: date = calendar.LAST_DAY
) -> None:
    """Overwrite the date and time dimensions."""
    lake.table("dim_date").replace(calendar.dim_date(lake.spark, first_day, last_day))
    lake.table("dim_time").replace(calendar.dim_time(lake.spark))


def _get_watermark(table: Table, full_refresh: bool) -> datetime | None:
    return None if full_refresh else high_water_mark(table)


def build_silver(
    lake: Lake,
    bronze: DataFrame | None,
    full_refresh: bool = False,
    staged: DataFrame | None = None,
) -> dict[str, LoadResult]:
    """Load Silver trips and the quarantine table, either incrementally or as a full refresh.

    Trips are insert-only, so deduplication keeps the first-loaded record both within and across builds.
    If `bronze` is None, only the lake's Bronze slices that may contain pending rows are read.
    Pass an already materialized `stage(bronze)` as `staged` to avoid parsing the records again.
    """
    if bronze is None:
        return _build_silver_from_stored_bronze(lake, full_refresh)
    trips = lake.table("silver_trips")
    rejected = lake.table("rejected_trips")
    insert, upsert = (
        (replace_rows, replace_rows)
        if full_refresh
        else (append_new_rows, merge_upsert)
    )
    watermarks = [_get_watermark(table, full_refresh) for table in (trips, rejected)]
    # Parsing is the most expensive step, so stage the records for both tables in one pass.
    min_watermark = None if None in watermarks else min(watermarks)
    pending_df = stage(bronze.filter(watermark_filter(min_watermark)))
    if watermarks[0] != watermarks[1]:
        pending_df = pending_df.filter(
            when(isnull(ISSUE_COLUMN), watermark_filter(watermarks[0])).otherwise(
                watermark_filter(watermarks[1])
            )
        )
    with ExitStack() as stack:
        if staged is None:
            with use_small_file_splits(bronze.sparkSession):
                staged = with_record_id(
                    stack.enter_context(materialized(pending_df.drop(RECORD_ID)))
                )
        load_results = run_concurrently(
            lake.spark,
            partial(load_increment, trips, valid_rows(staged), watermarks[0], insert),
            partial(
                load_increment, rejected, quarantine_rows(staged), watermarks[1], upsert
            ),
        )
    return dict(zip(("silver_trips", "rejected_trips"), load_results, strict=True))


def _build_silver_from_stored_bronze(
    lake: Lake, full_refresh: bool
) -> dict[str, LoadResult]:
    """Build Silver from the pending Bronze slices and record them as consumed.

    Loads without rejects do not advance the quarantine watermark, so consumed slices are tracked to
    avoid reparsing them. Slices are immutable: once both tables have consumed them all, there can
    be no new rows, even at the watermark itself.
    """
    bronze, trips, rejected = map(
        lake.table, ("bronze_trips", "silver_trips", "rejected_trips")
    )
    slices_to_read = all_slices = set(bronze.slices())
    if not full_refresh:
        pending = (
            pending_slices(bronze, table, high_water_mark(table))
            for table in (trips, rejected)
        )
        slices_to_read = (
            set()
            if all_slices <= trips.consumed() & rejected.consumed()
            else all_slices & set().union(*pending)
        )
    load_results = build_silver(
        lake, bronze.read_slices(slices_to_read).drop(SLICE, FILE), full_refresh
    )
    for table in (trips, rejected):
        table.record_consumed(all_slices)
    return load_results


def build_fact(lake: Lake, codes: CodeTables, full_refresh: bool = False) -> LoadResult:
    """Load the fact table from the stored Silver trips, either incrementally or as a full refresh.

    Silver files are already range-partitioned by pickup time, so a full refresh does not shuffle trips.
    """
    fact = replace(lake.table("fact_trips"), presorted=True)
    upsert = (
        replace_rows
        if full_refresh
        else partial(merge_upsert, changed_by=_MUTABLE_FACT_COLUMNS)
    )
    watermark = _get_watermark(fact, full_refresh)
    transform = partial(gold.trip_facts, codes=codes)
    return load_increment(
        fact,
        read_slices_since(lake.table("silver_trips"), watermark),
        watermark,
        upsert,
        transform,
    )


def build_trip_tables(
    lake: Lake,
    bronze: DataFrame | None,
    codes: CodeTables,
    full_refresh: bool = False,
    staged: DataFrame | None = None,
) -> dict[str, LoadResult]:
    """Build only the three trip tables, skipping dimensions and checks."""
    return build_silver(lake, bronze, full_refresh, staged) | {
        "fact_trips": build_fact(lake, codes, full_refresh)
    }


def check_lake(lake: Lake) -> list[Row]:
    """Run all data quality checks, write the results to `check_results` and log any failures."""
    tables = lake.snapshot({expectation.table for expectation in SUITE})
    lake.table("check_results").replace(run_checks(tables, SUITE))
    checks = lake["check_results"].collect()
    for check in checks:
        if not check.passed:
            log.warning(
                "%s.%s fails %s %d times",
                check.table_name,
                check.column_name,
                check.kind,
                check.failures,
            )
    return checks


def build(
    lake: Lake,
    sources: Tables,
    full_refresh: bool = False,
    first_day: date = calendar.FIRST_DAY,
    last_day: date = calendar.LAST_DAY,
) -> BuildReport:
    """Build and validate all Silver and Gold tables. Failed checks do not remove rows.

    `sources` may supply `bronze_trips`, `zone_lookup` and the three code dictionaries; any omitted
    table is read from the lake. `first_day` and `last_day` set the range of the date dimension.
    """
    bronze_df = sources["bronze_trips"] if "bronze_trips" in sources else None
    lookups = ChainMap(sources, lake)
    load_results, *_ = run_concurrently(
        lake.spark,
        partial(build_silver, lake, bronze_df, full_refresh),
        partial(publish_dictionaries, lake, lookups),
        partial(publish_zones, lake, lookups["zone_lookup"]),
        partial(publish_calendar, lake, first_day, last_day),
    )
    load_results["fact_trips"] = build_fact(lake, lake, full_refresh)
    return BuildReport(load_results, check_lake(lake))
