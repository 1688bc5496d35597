"""Audits of quarantined records: rejection reasons and their impact on the valid trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    find_in_set,
    isnotnull,
    isnull,
    lit,
    when,
)

from tripmill.functions.numbers import safe_divide, sum_if, total
from tripmill.functions.times import year_month
from tripmill.model.fields import POSITION_COLUMNS, ROUTE_COLUMNS
from tripmill.model.staging import REJECT_REASONS, quality_rules
from tripmill.operators.conform import prevent_filter_pushdown
from tripmill.operators.dedup import top_per_group
from tripmill.operators.joins import (
    join_group_summary,
    broadcast_if_small,
    prefilter_by_keys,
)
from tripmill.operators.rules import ISSUE_COLUMN, violated_rules
from tripmill.sources.scratch import materialize

_LATE_REASON = "pickup_outside_source_month"


def _violated_rules() -> Column:
    return violated_rules(quality_rules()).alias("broken")


def summarize_rule_violations(staged: DataFrame) -> DataFrame:
    """For each month and rule, count the records it rejects, those that violate it, and those that violate only it."""
    violation_counts = staged.groupBy("source_month", _violated_rules()).count()
    per_rule = violation_counts.withColumn(
        ISSUE_COLUMN, explode(lit(list(REJECT_REASONS)))
    )
    rule_position = find_in_set(ISSUE_COLUMN, "broken")
    rejected_count = sum_if(rule_position == 1, "count")
    return per_rule.groupBy("source_month", ISSUE_COLUMN).agg(
        rejected_count.alias("rejected_rows"),
        sum_if(rule_position > 0, "count").alias("breaking_rows"),
        sum_if(col("broken") == col(ISSUE_COLUMN), "count").alias("sole_rows"),
        safe_divide(rejected_count, F.sum("count")).alias("rejected_share"),
    )


def summarize_late_records(staged: DataFrame) -> DataFrame:
    """Summarize records rejected as late and the recoverable trips among them, per source month and pickup month."""
    pickup_month = year_month(col("pickup_datetime")).alias("pickup_month")
    records = prevent_filter_pushdown(
        staged.select(
            "trip_id", "source_month", pickup_month, "total_amount", _violated_rules()
        )
    )
    is_late = find_in_set(lit(_LATE_REASON), "broken") == 1
    records = materialize(records.filter(is_late | (col("broken") == "")))
    by_trip = prefilter_by_keys(records, is_late, ["trip_id"]).groupBy(
        "trip_id",
        "source_month",
        *(
            when(is_late, col(name)).alias(name)
            for name in ("pickup_month", "total_amount")
        ),
        (col("broken") == _LATE_REASON).alias("only_late"),
    )
    # Duplicates are aggregated first, so a trip has at most one row per source month in this window.
    in_silver = bool_or(isnull("pickup_month")).over(Window.partitionBy("trip_id"))
    flagged = by_trip.count().withColumn("in_silver", in_silver)

    only_late = col("only_late")
    is_recoverable = only_late & ~col("in_silver")
    by_month = flagged.filter(isnotnull("pickup_month")).groupBy(
        "source_month", "pickup_month"
    )
    return by_month.agg(
        F.sum("count").alias("late_rows"),
        sum_if(only_late, "count").alias("otherwise_valid"),
        sum_if(only_late & col("in_silver"), "count").alias("already_in_silver"),
        count_if(is_recoverable).alias("recoverable_trips"),
        total(when(is_recoverable, col("total_amount"))).alias("recoverable_amount"),
    )


def match_refunds(staged: DataFrame) -> DataFrame:
    """Return each quarantined refund with its number of matching valid trips and their lowest `trip_id`.

    Trips are aggregated by join key before being joined to refunds, which avoids a many-to-many join.
    """
    match_columns = ["vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS]
    records = prevent_filter_pushdown(
        staged.select(
            *match_columns, "total_amount", ISSUE_COLUMN, "trip_id", "source_record_id"
        )
    )
    is_valid = isnull(ISSUE_COLUMN)
    is_refund = (col(ISSUE_COLUMN) == "negative_amount") & (col("total_amount") < 0)
    candidates = records.filter(is_valid | is_refund).select(
        *match_columns,
        (-F.abs("total_amount")).alias("refund_amount"),
        when(is_valid, col("trip_id")).alias("trip_id"),
        when(is_refund, col("source_record_id")).alias("source_record_id"),
    )
    candidates = materialize(candidates)
    join_keys = [*match_columns, "refund_amount"]

    by_key = (
        prefilter_by_keys(candidates, isnull("trip_id"), join_keys)
        .select(*join_keys, "trip_id")
        .distinct()
        .groupBy(*join_keys)
    )
    match_summary = by_key.agg(
        count("trip_id").alias("matches"),
        F.min("trip_id").alias("matched_trip_id"),
        bool_or(isnull("trip_id")).alias("is_refunded"),
    )
    refunds = candidates.filter(isnotnull("source_record_id"))
    matched = join_group_summary(
        refunds,
        match_summary.filter("is_refunded"),
        join_keys,
        spread_by=["source_record_id"],
    )
    return matched.select(
        "source_record_id", "refund_amount", "matches", "matched_trip_id"
    )


def sample_rejected(
    rejected: DataFrame, bronze: DataFrame, per_stratum: int = 20
) -> DataFrame:
    """Return a deterministic sample of rejected records with their raw text, stratified by month and reason.

    `source_record_id` is a hash, so sorting by it gives a pseudorandom order.
    """
    stratum_keys = ["source_month", ISSUE_COLUMN]
    records = materialize(
        rejected.select("source_record_id", *stratum_keys, *POSITION_COLUMNS)
    )
    stratum_sizes = records.groupBy(*stratum_keys).agg(count("*").alias("stratum_rows"))
    sample = top_per_group(
        records, stratum_keys, ["source_record_id"], per_stratum, "sample_rank"
    ).join(stratum_sizes, stratum_keys)
    # Materializing gives the sample a known size, so it can be broadcast to avoid shuffling Bronze.
    with_raw_record = bronze.select(*POSITION_COLUMNS, "raw_record").join(
        broadcast_if_small(materialize(sample)), list(POSITION_COLUMNS)
    )
    return with_raw_record.select(
        "source_record_id",
        *stratum_keys,
        "sample_rank",
        "stratum_rows",
        *POSITION_COLUMNS,
        "raw_record",
    )
