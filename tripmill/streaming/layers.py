"""Streaming writes to the Bronze, Silver and Gold layers.

Records are deduplicated against the target tables rather than in streaming state, which would have
to retain every key ever seen. Duplicate trips share a pickup time and replayed records keep their
load time, so each micro-batch scans only a small part of each table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.numbers import total
from tripmill.lake import Lake
from tripmill.model.dictionaries import CodeTables
from tripmill.model.fields import (
    BRONZE_SCHEMA,
    LANDED_SCHEMA,
    LOAD_ORDER,
    POSITION_COLUMNS,
)
from tripmill.model.gold import trip_facts
from tripmill.model.measures import trips_and_revenue
from tripmill.model.staging import RECORD_ID, stage, with_record_id
from tripmill.operators.incremental import (
    append_new_rows,
    watermark_filter,
    collect_distinct_hours,
    hour_range_filter,
    aggregate_timestamp,
    merge_upsert,
    count_rows_by_partition,
)
from tripmill.operators.rules import quarantine_rows, valid_rows
from tripmill.plans.ingest import ingest_all, as_landed_rows
from tripmill.session import run_concurrently
from tripmill.sources.landing import format_month
from tripmill.sources.scratch import materialized
from tripmill.streaming.feed import Feed

_PICKUP_TIME_COLUMN = "pickup_datetime"


def stream_into_bronze(lake: Lake, config: Feed) -> StreamingQuery:
    """Append incoming landed trips to Bronze, deduplicating redeliveries by source file and row number."""

    def write_batch(batch_df: DataFrame) -> None:
        with materialized(
            batch_df.dropDuplicates(list(POSITION_COLUMNS))
        ) as deduplicated_df:
            ingest_all(lake, as_landed_rows(deduplicated_df))

    return config.start(config.read(lake.spark, LANDED_SCHEMA), write_batch)


def stream_into_silver(lake: Lake, config: Feed) -> StreamingQuery:
    """Upsert valid incoming Bronze records into Silver trips and quarantine the rest.

    Records may arrive out of order, so a duplicate that was loaded earlier replaces the stored row.
    """
    trips = lake.table("silver_trips")
    rejected = lake.table("rejected_trips")

    def write_batch(batch_df: DataFrame) -> None:
        with materialized(batch_df.drop(RECORD_ID)) as parsed_df:
            staged_df = with_record_id(parsed_df)
            months = count_rows_by_partition(trips, staged_df)
            hour_filter = hour_range_filter(
                _PICKUP_TIME_COLUMN,
                collect_distinct_hours(valid_rows(staged_df), _PICKUP_TIME_COLUMN),
            )
            load_filter = watermark_filter(
                aggregate_timestamp(staged_df, F.min("loaded_at"))
            )
            run_concurrently(
                lake.spark,
                partial(
                    merge_upsert,
                    trips.within(months),
                    valid_rows(staged_df),
                    hour_filter,
                    first_by=LOAD_ORDER,
                ),
                partial(
                    append_new_rows,
                    rejected.within(months),
                    quarantine_rows(staged_df).distinct(),
                    load_filter,
                ),
            )

    return config.start(stage(config.read(lake.spark, BRONZE_SCHEMA)), write_batch)


def stream_into_gold(lake: Lake, config: Feed, codes: CodeTables) -> StreamingQuery:
    """Update the fact table and the `daily_revenue` summary from incoming Bronze records.

    Affected hours are re-aggregated from the fact table, then rolled up into daily totals.
    Totals are never incremented, so neither a replayed batch nor a failure between writes can
    double-count a trip.
    """
    fact, hourly, daily = map(
        lake.table, ("fact_trips", "hourly_revenue", "daily_revenue")
    )
    payment_types_df = codes["payment_types"].select(
        "payment_type_id", "payment_type_name"
    )

    def write_batch(staged_df: DataFrame) -> None:
        with materialized(trip_facts(valid_rows(staged_df), codes)) as facts_df:
            hours = collect_distinct_hours(facts_df, _PICKUP_TIME_COLUMN)
            months = {format_month(hour) for hour in hours}
            hour_filter = hour_range_filter(_PICKUP_TIME_COLUMN, hours)
            merge_upsert(
                fact.within(months),
                facts_df,
                hour_filter,
                first_by=("loaded_at", "source_file"),
            )
        # Backfill a missing hourly table from the full fact table so daily totals include existing trips.
        trips_df = (
            fact.within(months).read().filter(hour_filter)
            if hourly.exists()
            else fact.read()
        )
        by_hour = trips_df.withColumn(
            "pickup_hour", F.hour(_PICKUP_TIME_COLUMN)
        ).groupBy("source_month", *hourly.key)
        merge_upsert(hourly.within(months), by_hour.agg(*trips_and_revenue()))
        date_filter = col("pickup_date_key").isin(
            list({int(f"{hour:%Y%m%d}") for hour in hours})
        )
        by_day = hourly.within(months).read().filter(date_filter).groupBy(*daily.key)
        daily_totals_df = by_day.agg(
            F.sum("trips").alias("trips"), total("revenue").alias("revenue")
        )
        enriched_df = daily_totals_df.join(payment_types_df, "payment_type_id", "left")
        merge_upsert(
            daily,
            enriched_df.select(*daily.key, "payment_type_name", "trips", "revenue"),
        )

    return config.start(stage(config.read(lake.spark, BRONZE_SCHEMA)), write_batch)
