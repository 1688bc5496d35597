"""Load audits: completeness checks and reconciliation across layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_diff,
    explode,
    expr,
    last_day,
    min_by,
    regexp_extract,
    sequence,
    struct,
    when,
)

from tripmill.functions.numbers import MONEY_SUM_TYPE
from tripmill.functions.times import utc_date, year_month
from tripmill.model.fields import POSITION_COLUMNS, TRIP_COLUMNS
from tripmill.model.staging import standardize
from tripmill.operators.sequences import find_gaps
from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.landing import LandingSource
from tripmill.sources.scratch import materialize

RECONCILED_LAYERS = (
    "bronze_trips",
    "stage_trips",
    "rejected_trips",
    "silver_trips",
    "fact_trips",
)

_RECONCILIATION_SQL = """
WITH figures AS (
    SELECT source_month, 'bronze' AS layer, count(*) AS records, NULL AS amount
    FROM bronze_trips GROUP BY source_month
    UNION ALL
    SELECT source_month, 'duplicate', count(*) - count(DISTINCT trip_id), NULL
    FROM stage_trips WHERE dq_issue IS NULL GROUP BY source_month
    UNION ALL
    SELECT source_month, 'rejected', count(*), NULL FROM rejected_trips GROUP BY source_month
    UNION ALL
    SELECT source_month, 'silver', count(*), sum(total_amount) FROM silver_trips GROUP BY source_month
    UNION ALL
    SELECT source_month, 'fact', count(*), sum(total_amount) FROM fact_trips GROUP BY source_month
),
months AS (
    SELECT
        source_month,
        sum(if(layer = 'bronze', records, 0)) AS bronze_rows,
        sum(if(layer = 'rejected', records, 0)) AS rejected_rows,
        sum(if(layer = 'duplicate', records, 0)) AS duplicate_rows,
        sum(if(layer = 'silver', records, 0)) AS silver_rows,
        sum(if(layer = 'fact', records, 0)) AS fact_rows,
        CAST(sum(if(layer = 'silver', amount, 0)) AS DECIMAL(22, 2)) AS silver_total,
        CAST(sum(if(layer = 'fact', amount, 0)) AS DECIMAL(22, 2)) AS fact_total
    FROM figures
    GROUP BY source_month
)
SELECT
    *,
    bronze_rows = rejected_rows + duplicate_rows + silver_rows
        AND fact_rows = silver_rows
        AND fact_total = silver_total AS balanced
FROM months
"""


def count_rows_per_month(bronze: DataFrame) -> DataFrame:
    """Count Bronze rows per source month, ordered by month."""
    return (
        bronze.groupBy("source_month")
        .agg(count("*").alias("row_count"))
        .orderBy("source_month")
    )


def compute_load_delays(bronze: DataFrame) -> DataFrame:
    """Return each month's load count, rows added after the first load, and load delays in days (UTC) from month end.

    Months missing between the earliest and latest month are included with zero loads.
    """
    loads = bronze.groupBy("source_month", "loaded_at").count()
    monthly_stats = loads.groupBy("source_month").agg(
        count("*").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.sum("count") - min_by("count", "loaded_at")).alias("rows_after_first_load"),
    )
    monthly_stats = materialize(monthly_stats)
    month_start = regexp_extract("source_month", r"\A\d{4}-\d\d\z", 0).try_cast("date")
    month_range = sequence(
        F.min(month_start), F.max(month_start), expr("INTERVAL 1 MONTH")
    )
    expected_months = monthly_stats.select(explode(month_range).alias("day")).select(
        year_month(col("day")).alias("source_month")
    )
    delays = {
        f"days_to_{bound}_load": date_diff(
            utc_date(col(f"{bound}_loaded_at")), last_day(month_start)
        )
        for bound in ("first", "last")
    }
    return (
        monthly_stats.join(expected_months, "source_month", "full")
        .fillna(0)
        .withColumns(delays)
    )


def find_position_gaps(bronze: DataFrame) -> DataFrame:
    """Return the row number ranges missing from Bronze for each file, up to its highest loaded row number."""
    gaps = find_gaps(bronze, "source_file", "file_row_number")
    return gaps.withColumn("missing_rows", col("gap_end") - col("gap_start") + 1)


def reconcile_layers(spark: SparkSession) -> DataFrame:
    """Reconcile monthly row counts and amounts across the layers, which must be registered as SQL views."""
    return spark.sql(_RECONCILIATION_SQL)


def find_changed_rows(bronze: DataFrame, source: LandingSource) -> DataFrame:
    """Return landed rows that differ from the Bronze row at the same file position.

    Ingestion would skip these rows. Both sides are standardized first, so formatting differences are ignored.
    Files that were never loaded into Bronze are not parsed.
    """

    def prepare_for_comparison(records: DataFrame, alias: str) -> DataFrame:
        return standardize(records).select(
            *POSITION_COLUMNS, struct("trip_id", *TRIP_COLUMNS).alias(alias)
        )

    months = source.months()
    existing = bronze.filter(source.footprint(months))
    loaded_files = broadcast_if_small(
        materialize(existing.select("source_file").distinct())
    )
    redelivered = source.records(months).join(loaded_files, "source_file", "left_semi")
    pairs = prepare_for_comparison(existing, "old").join(
        prepare_for_comparison(redelivered, "new"), list(POSITION_COLUMNS)
    )
    old, new = col("old"), col("new")
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in sorted(TRIP_COLUMNS)
    )
    return pairs.filter(old.trip_id != new.trip_id).select(
        *POSITION_COLUMNS,
        old.trip_id.alias("bronze_trip_id"),
        new.trip_id.alias("landed_trip_id"),
        concat_ws(",", *changed_columns).alias("changed_columns"),
        (new.total_amount - old.total_amount)
        .cast(MONEY_SUM_TYPE)
        .alias("total_change"),
    )
