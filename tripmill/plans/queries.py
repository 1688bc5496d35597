"""Job dry runs: each runs a job on the export in `data_dir`, writes to a temporary lake, and
returns the stored result. The export is never modified.
"""

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.lake import Export, Lake, open_tables, register_layers
from tripmill.model.fields import POSITION_COLUMNS
from tripmill.model.staging import with_raw_total
from tripmill.operators.incremental import high_water_mark, merge_upsert
from tripmill.plans import catalog, figures, ingest, maintenance, replay
from tripmill.plans.build import TRIP_TABLES, build, build_trip_tables, publish_zones
from tripmill.plans.delivery import process_delivery
from tripmill.session import run_concurrently
from tripmill.sources.scratch import materialize, materialized

# Dry runs use a fixed load time and replay cutoffs four months apart so results are reproducible.
DEFAULT_LOAD_TIME = datetime(2026, 10, 6, 8, tzinfo=timezone.utc)
CUTOFFS = tuple(
    datetime(year, month, 1, tzinfo=timezone.utc)
    for year, month in ((2025, 9), (2026, 1), (2026, 5))
)


def _create_lake_with_table(name: str, rows: DataFrame) -> Lake:
    lake = Lake.temporary(rows.sparkSession)
    lake.table(name).replace(rows)
    return lake


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid, deduplicated trips to Silver, clustered by pickup day, and read them back."""
    return _create_lake_with_table(
        "silver_trips", Export(spark, data_dir)["silver_trips"]
    )["silver_trips"]


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid records and their rejection reasons to the quarantine table, and read them back."""
    # Clustering samples its input first, so materialize it to avoid parsing Bronze twice.
    with materialized(Export(spark, data_dir)["rejected_trips"]) as rejected:
        return _create_lake_with_table("rejected_trips", rejected)["rejected_trips"]


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip fact table to Gold, clustered by pickup day, and read it back."""
    return _create_lake_with_table("fact_trips", Export(spark, data_dir)["fact_trips"])[
        "fact_trips"
    ]


def _create_lake_with_zones(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    publish_zones(lake, Export(spark, data_dir)["zone_lookup"])
    return lake


def silver_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned zone lookup, one row per zone, and read it back."""
    return _create_lake_with_zones(spark, data_dir)["silver_zones"]


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension, including its airport flag, and read it back."""
    return _create_lake_with_zones(spark, data_dir)["dim_zone"]


def ingest_resume(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Ingest the landed trips into a copy of Bronze, and return all its rows with the new ones flagged."""
    export = Export(spark, data_dir)
    lake = _create_lake_with_table("bronze_trips", export.scan("bronze_trips"))
    slices_before = lake.table("bronze_trips").slices()
    ingest.ingest_all(
        lake, ingest.as_landed_rows(export.scan("landed_trips")), loaded_at
    )
    bronze = with_raw_total(figures.flag_new_rows(lake, slices_before))
    return bronze.select(
        *POSITION_COLUMNS,
        "source_month",
        "loaded_at",
        "is_new",
        "raw_record",
        "total_amount",
    )


def ingest_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the load requests against a copy of Bronze, and report what each one added."""
    export = Export(spark, data_dir)
    lake = _create_lake_with_table("bronze_trips", export.scan("bronze_trips"))
    return ingest.process_load_requests(
        lake,
        ingest.as_landed_rows(export.scan("landed_trips")),
        export["ingest_requests"],
    )


def build_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate Silver and Gold, register the layers for SQL, and return per-table metrics."""
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    report = build(lake, export, full_refresh=True)
    tables = {
        name: export[name] for name in ("bronze_trips", "zone_lookup", "stage_trips")
    } | dict(lake)
    register_layers(tables)
    return figures.table_metrics(tables, report)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables and return the results of the 57 data quality checks."""
    lake = Lake.temporary(spark)
    build(lake, Export(spark, data_dir), full_refresh=True)
    return lake["check_results"]


def build_incremental(
    spark: SparkSession, data_dir: str, cutoffs: tuple[datetime, ...] = CUTOFFS
) -> DataFrame:
    """Replay one build per cutoff, then two on all of Bronze, the last of which inserts nothing."""
    return replay.replay_builds(
        Lake.temporary(spark), Export(spark, data_dir), [*cutoffs, None, None]
    )


def silver_trips_upsert(
    spark: SparkSession, data_dir: str, cutoffs: tuple[datetime, ...] = CUTOFFS
) -> DataFrame:
    """Replay Silver with upserts and flag trips whose lineage drifts, showing why Silver is insert-only."""
    export = Export(spark, data_dir)
    snapshots = [
        replay.as_of(export["bronze_trips"], cutoff) for cutoff in (*cutoffs, None)
    ]
    upsert = partial(merge_upsert, changed_by=["build_number"])
    upserted = replay.replay_silver(Lake.temporary(spark), snapshots, upsert)
    return replay.flag_drift(upserted, export["silver_trips"]).select(
        "trip_id",
        col("build_number").alias("last_build"),
        "differs_from_full",
        "source_record_id",
        *POSITION_COLUMNS,
        "loaded_at",
        "total_amount",
    )


def _build_full_lake(export: Export) -> Lake:
    lake = Lake.temporary(export.spark)
    run_concurrently(
        export.spark,
        lambda: lake.table("bronze_trips").replace(export.scan("bronze_trips")),
        lambda: lake.table("zone_lookup").replace(export.scan("zone_lookup")),
        lambda: build(lake, export, full_refresh=True),
    )
    return lake


def _day_after_last_load(lake: Lake) -> datetime:
    return (
        high_water_mark(lake.table("bronze_trips")) or DEFAULT_LOAD_TIME
    ) + timedelta(days=1)


def monthly_delivery_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, process the landed trips a day after its last load, and report the changes by month."""
    export = Export(spark, data_dir)
    lake = _build_full_lake(export)
    landed = ingest.as_landed_rows(export.scan("landed_trips"))
    snapshot_before = lake.snapshot(["bronze_trips", "rejected_trips", "fact_trips"])
    process_delivery(lake, landed, export, loaded_at=_day_after_last_load(lake))
    return figures.delivery_effect(snapshot_before, lake)


def restate_republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, restate the files corrected by the landed trips, and report changes per trip table and month."""
    export = Export(spark, data_dir)
    lake = _build_full_lake(export)
    landed = ingest.as_landed_rows(export.scan("landed_trips"))
    snapshot_before = lake.snapshot(TRIP_TABLES)
    maintenance.restate_files(lake, landed, _day_after_last_load(lake))
    return figures.restatement_effect(snapshot_before, lake)


def compact_trip_tables(
    spark: SparkSession, data_dir: str, cutoffs: tuple[datetime, ...] = CUTOFFS
) -> DataFrame:
    """Build the trip tables incrementally (five builds by default), compact, and report rows and files per month."""
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    for cutoff in (*cutoffs, None, None):
        build_trip_tables(lake, replay.as_of(export["bronze_trips"], cutoff), export)
    metrics_before = materialize(figures.storage_metrics(lake))
    maintenance.compact_tables(lake)
    return figures.compaction_effect(metrics_before, lake)


def data_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored column's type, role, completeness and description. An existing lake is not rebuilt."""
    tables = open_tables(spark, data_dir)
    return catalog.list_columns(
        tables if isinstance(tables, Lake) else _build_full_lake(tables)
    )
