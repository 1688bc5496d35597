"""Entry points for all audits. Each runs against the lake or export in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.audits import (
    constraints,
    duplicates,
    loads,
    near_duplicates,
    plausibility,
    quarantine,
    raw_records,
)
from tripmill.audits.zones import diff_zone_lookup
from tripmill.lake import Export, Lake, open_tables, register_layers
from tripmill.model.silver import ZONE_FILE_COLUMNS
from tripmill.model.staging import RECORD_ID, with_record_id
from tripmill.plans.build import TRIP_TABLES, build_trip_tables
from tripmill.plans.ingest import as_landed_rows
from tripmill.session import use_small_file_splits
from tripmill.sources.csv_files import parse_lookup_lines
from tripmill.sources.scratch import materialize


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows per month to verify a load."""
    return loads.count_rows_per_month(open_tables(spark, data_dir).scan("bronze_trips"))


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the row ranges in each file that are missing after interrupted loads."""
    return loads.find_position_gaps(open_tables(spark, data_dir).scan("bronze_trips"))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each month took to arrive and finish loading, and which months are missing."""
    return loads.compute_load_delays(open_tables(spark, data_dir).scan("bronze_trips"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly record counts and revenue across Bronze, Silver and Gold.

    An export is first built into a temporary lake, so that each metric comes from its own layer.
    Its staging layer is also materialized, because both the build and the audit scan it in full.
    """
    tables = built_tables = open_tables(spark, data_dir)
    if isinstance(tables, Export):
        lake = Lake.temporary(spark)
        with use_small_file_splits(spark):
            staged_df = with_record_id(
                materialize(tables["stage_trips"].drop(RECORD_ID))
            )
        build_trip_tables(
            lake, tables["bronze_trips"], tables, full_refresh=True, staged=staged_df
        )
        built_tables = {"stage_trips": staged_df, **lake.snapshot(TRIP_TABLES)}
    register_layers(
        {
            name: (built_tables if name in built_tables else tables)[name]
            for name in loads.RECONCILED_LAYERS
        }
    )
    return loads.reconcile_layers(spark)


def republished_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrected rows in an export's landed trips that ingestion would skip as already loaded."""
    export = Export(spark, data_dir)
    return loads.find_changed_rows(
        export["bronze_trips"], as_landed_rows(export["landed_trips"])
    )


def zone_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff an export's new zone file against the current zones and count the affected trips."""
    export = Export(spark, data_dir)
    new_lookup_df = parse_lookup_lines(export["zone_file_lines"], ZONE_FILE_COLUMNS)
    return diff_zone_lookup(
        export["silver_zones"], new_lookup_df, export["silver_trips"]
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in each file to detect new, renamed and retyped columns."""
    return raw_records.profile_json_keys(open_tables(spark, data_dir)["bronze_trips"])


def raw_fields_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by booking channel and meter build, extracted from raw records with SQL."""
    tables = open_tables(spark, data_dir)
    register_layers({name: tables[name] for name in ("bronze_records", "silver_trips")})
    return raw_records.summarize_unmapped_fields(spark)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric field by month, before cleaning."""
    return raw_records.profile_numeric_fields(
        open_tables(spark, data_dir)["bronze_trips"]
    )


def reject_reasons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records each rule rejects per month, and those that would pass if it were relaxed."""
    return quarantine.summarize_rule_violations(
        open_tables(spark, data_dir)["stage_trips"]
    )


def late_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trips and revenue rejected only because they arrived in another month's file."""
    return quarantine.summarize_late_records(
        open_tables(spark, data_dir)["stage_trips"]
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match quarantined refunds to the valid trips they reverse."""
    return quarantine.match_refunds(open_tables(spark, data_dir)["stage_trips"])


def quarantine_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 quarantined records per month and rejection reason for manual review."""
    tables = open_tables(spark, data_dir)
    return quarantine.sample_rejected(
        tables["rejected_trips"], tables.scan("bronze_trips")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that occur more than once before deduplication."""
    return duplicates.find_duplicate_trips(open_tables(spark, data_dir)["stage_trips"])


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Bronze record to its outcome: kept, dropped as a duplicate of an earlier record, or rejected."""
    return duplicates.trace_record_lineage(open_tables(spark, data_dir)["stage_trips"])


def trip_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy trip keys to current trip keys."""
    return duplicates.map_legacy_keys(open_tables(spark, data_dir)["silver_trips"])


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips that differ only by a clock skew of up to one minute."""
    return near_duplicates.group_near_duplicates(
        open_tables(spark, data_dir)["silver_trips"]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged records that are missing a required value, by column."""
    return constraints.find_missing_values(open_tables(spark, data_dir)["stage_trips"])


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table that have no matching dimension row."""
    return constraints.find_orphaned_keys(open_tables(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor, payment and rate codes in Silver that are missing from the code dictionaries."""
    tables = open_tables(spark, data_dir)
    return constraints.find_unknown_codes(tables["silver_trips"], tables)


def total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize totals that differ from the sum of their charges, by month and vendor."""
    return plausibility.summarize_total_mismatches(
        open_tables(spark, data_dir)["fact_trips"]
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each meter vendor's data quality by month."""
    tables = open_tables(spark, data_dir)
    return plausibility.score_vendors(tables["stage_trips"], tables["dim_vendor"])


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day and flag days with less than half or more than twice the baseline volume."""
    return plausibility.flag_volume_anomalies(
        open_tables(spark, data_dir)["silver_trips"]
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that cost far more than others of the same rate code and length."""
    return plausibility.find_fare_outliers(open_tables(spark, data_dir)["silver_trips"])
