"""Stateful streaming counts for monitoring incoming records.

Counts are kept in Spark's state store and recovered on restart. State grows with the number of loads
and time buckets, not with trip volume. Updated counts are upserted into the lake after each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.numbers import safe_divide, sum_if
from tripmill.functions.times import floor_time, year_month
from tripmill.lake import Lake
from tripmill.model.fields import BRONZE_SCHEMA, LANDED_SCHEMA
from tripmill.model.staging import ZONE_RANGE, stage
from tripmill.operators.incremental import merge_upsert, count_rows_by_partition
from tripmill.operators.rules import ISSUE_COLUMN
from tripmill.sources.scratch import materialized
from tripmill.streaming.feed import Feed

_VALID = "valid"


def count_load_issues(lake: Lake, config: Feed) -> StreamingQuery:
    """Maintain `load_issues`, the count of incoming Bronze records per file, load and validation outcome."""
    staged_df = stage(config.read(lake.spark, BRONZE_SCHEMA))
    outcome = coalesce(ISSUE_COLUMN, lit(_VALID)).alias("outcome")
    counts_df = staged_df.groupBy("source_file", "loaded_at", outcome).agg(
        count("*").alias("records")
    )
    return config.start(
        counts_df,
        lambda updates_df: merge_upsert(lake.table("load_issues"), updates_df),
    )


def compute_load_quality(load_issues_df: DataFrame) -> DataFrame:
    """Return the rejection rate and most frequent issue per file and load, breaking ties alphabetically."""
    is_issue = col("outcome") != _VALID
    rejected_count = sum_if(is_issue, "records")
    top_issue = F.min(
        when(is_issue, struct((-col("records")).alias("negated"), "outcome"))
    )
    return load_issues_df.groupBy("source_file", "loaded_at").agg(
        F.sum("records").alias("records"),
        rejected_count.alias("rejected_rows"),
        safe_divide(rejected_count, F.sum("records")).alias("rejected_share"),
        top_issue.outcome.alias("top_issue"),
        coalesce(-top_issue.negated, lit(0)).alias("top_issue_rows"),
    )


def count_zone_pickups(lake: Lake, config: Feed) -> StreamingQuery:
    """Maintain `zone_pickups`, the count of incoming landed trips per zone and 15-minute bucket.

    These counts are preliminary, so a pickup only needs a valid zone and a timestamp in its source month.
    """
    table = lake.table("zone_pickups")
    pickup_time = col("tpep_pickup_datetime")
    landed_df = config.read(lake.spark, LANDED_SCHEMA).withColumnRenamed(
        "pulocationid", "location_id"
    )
    valid_df = landed_df.filter(
        col("location_id").between(*ZONE_RANGE)
        & (year_month(pickup_time) == col("source_month"))
    )
    by_bucket = valid_df.groupBy(
        "source_month",
        "location_id",
        floor_time(pickup_time, 15).alias("quarter_start"),
    )

    def write_batch(batch_df: DataFrame) -> None:
        with materialized(batch_df) as updates_df:
            merge_upsert(
                table.within(count_rows_by_partition(table, updates_df)), updates_df
            )

    return config.start(by_bucket.agg(count("*").alias("pickups")), write_batch)


def compute_sliding_demand(zone_pickups_df: DataFrame) -> DataFrame:
    """Sum pickups per zone over one-hour windows that slide every 15 minutes.

    Windowing the stored 15-minute counts instead of raw trips cuts state and shuffle size by a factor of four.
    """
    by_window = zone_pickups_df.groupBy(
        "location_id", window("quarter_start", "1 hour", "15 minutes")
    )
    return by_window.agg(F.sum("pickups").alias("pickups")).select(
        "location_id",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "pickups",
    )
