"""Deduplication audits: which records share a trip key, and which of them is retained."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    isnotnull,
    isnull,
    row_number,
    struct,
    when,
)

from tripmill.functions.numbers import MONEY_SUM_TYPE
from tripmill.model.fields import LEGACY_TRIP_KEY, LOAD_ORDER, POSITION_COLUMNS
from tripmill.operators.checks import check_unique
from tripmill.operators.conform import with_content_key
from tripmill.operators.joins import join_group_summary
from tripmill.operators.rules import ISSUE_COLUMN, valid_rows
from tripmill.sources.scratch import materialize


def find_duplicate_trips(staged: DataFrame) -> DataFrame:
    """Return valid trips that occur more than once, with the excess revenue their duplicates would add."""
    return check_unique(
        valid_rows(staged),
        "trip_id",
        count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.max("total_amount") * (count("*") - 1))
        .cast(MONEY_SUM_TYPE)
        .alias("excess_amount"),
    )


def trace_record_lineage(staged: DataFrame) -> DataFrame:
    """Label each record `kept`, `duplicate` or `rejected`, linking valid ones to the record retained in Silver."""
    records = materialize(staged.select("trip_id", ISSUE_COLUMN, *LOAD_ORDER))
    record_key = struct(*LOAD_ORDER)
    # A unique trip references its own record, so only duplicated trips need a lookup.
    first_occurrences = check_unique(
        valid_rows(records), "trip_id", F.min(record_key).alias("first_copy")
    )
    joined = join_group_summary(
        records, first_occurrences, ["trip_id"], spread_by=POSITION_COLUMNS
    )
    retained_key = when(isnull(ISSUE_COLUMN), coalesce("first_copy", record_key))
    return joined.select(
        *POSITION_COLUMNS,
        "trip_id",
        when(isnotnull(ISSUE_COLUMN), "rejected")
        .when(retained_key == record_key, "kept")
        .otherwise("duplicate")
        .alias("fate"),
        ISSUE_COLUMN,
        retained_key.source_file.alias("kept_file"),
        retained_key.file_row_number.alias("kept_row_number"),
        retained_key.loaded_at.alias("kept_loaded_at"),
    )


def map_legacy_keys(trips: DataFrame) -> DataFrame:
    """Map each trip to its legacy key and flag trips that deduplication on that key dropped."""
    # The legacy key omits the store-and-forward flag (true, false or null), so at most three trips share one.
    legacy_key_window = Window.partitionBy("old_trip_id")
    return with_content_key(trips, LEGACY_TRIP_KEY, "old_trip_id").select(
        "trip_id",
        "old_trip_id",
        count("*").over(legacy_key_window).cast("int").alias("trips_sharing"),
        (row_number().over(legacy_key_window.orderBy(*LOAD_ORDER)) > 1).alias(
            "was_collapsed"
        ),
        "total_amount",
    )
