"""Metrics computed from lake tables to verify a job's output."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    get_json_object,
    input_file_name,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    sort_array,
    when,
)

from tripmill.functions.numbers import MONEY_SUM_TYPE, total
from tripmill.functions.records import parse_variant_map
from tripmill.lake import LAYER_BY_TABLE, LAYERS, Lake, Tables
from tripmill.model.dictionaries import DICTIONARIES, CodeDictionary
from tripmill.model.fields import POSITION_COLUMNS
from tripmill.model.gold import with_borough
from tripmill.model.measures import pickup_month, trips_and_revenue
from tripmill.model.staging import with_raw_total
from tripmill.model.suite import PRIMARY_KEYS
from tripmill.operators.checks import duplicate_candidate_filter
from tripmill.operators.rules import ISSUE_COLUMN
from tripmill.plans.build import TRIP_TABLES, BuildReport
from tripmill.sources.scratch import materialize
from tripmill.sources.table import FILE, SLICE

BUILT_TABLES = ("silver_trips", "rejected_trips", "silver_zones", *LAYERS["gold"])
_TABLE_MONTH = ["table_name", "source_month"]


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_distinct_keys(df: DataFrame, key: str, *group_cols: str) -> Column:
    """Count distinct keys exactly, shuffling only duplicate candidates. Group `df` by at least `group_cols`."""
    is_candidate = duplicate_candidate_filter(df, [key, *group_cols])
    return F.count(when(~is_candidate, col(key))) + count_distinct(
        when(is_candidate, col(key))
    )


def table_metrics(tables: Tables, report: BuildReport) -> DataFrame:
    """Return the row, distinct key and failed check counts per built table, plus revenue for trip tables."""

    def compute_metrics(name: str) -> DataFrame:
        amount = (
            total("total_amount")
            if name in TRIP_TABLES
            else lit(None).cast(MONEY_SUM_TYPE)
        )
        df, key = tables[name], PRIMARY_KEYS[name]
        return df.agg(
            lit(name).alias("table_name"),
            lit(LAYER_BY_TABLE[name]).alias("layer"),
            F.count("*").alias("row_count"),
            (
                _count_distinct_keys(df, key)
                if name in TRIP_TABLES
                else count_distinct(key)
            ).alias("distinct_keys"),
            amount.alias("total_amount"),
            lit(sum(check.table_name == name for check in report.failed_checks)).alias(
                "failed_checks"
            ),
        )

    return _union_by_name([compute_metrics(name) for name in BUILT_TABLES])


def _union_trip_tables(tables: Tables, *extra_cols: Column) -> DataFrame:
    def select_common_columns(name: str) -> DataFrame:
        id_cols = (lit(name).alias("table_name"), col(PRIMARY_KEYS[name]).alias("key"))
        return tables[name].select(
            *id_cols, "source_month", "total_amount", "loaded_at", *extra_cols
        )

    return _union_by_name([select_common_columns(name) for name in TRIP_TABLES])


def monthly_metrics(tables: Tables) -> DataFrame:
    """Return the row count, distinct key count, revenue and latest load time per trip table and source month."""
    trips_df = _union_trip_tables(tables)
    return trips_df.groupBy(_TABLE_MONTH).agg(
        F.count("*").alias("row_count"),
        _count_distinct_keys(trips_df, "key", "table_name").alias("distinct_keys"),
        total("total_amount").alias("total_amount"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def restatement_effect(before: Tables, after: Tables) -> DataFrame:
    """Compare two snapshots per trip table and source month: row counts, revenue, and keys removed or added.

    Data files are immutable, so keys are compared only for months whose files differ.
    """
    snapshots = {"before": before, "after": after}
    file_col = input_file_name().alias("file")
    trips_df = _union_by_name(
        [
            _union_trip_tables(tables, lit(side).alias("side"), file_col)
            for side, tables in snapshots.items()
        ]
    )
    counts = [count_if(col("side") == side).alias(side) for side in snapshots]
    files_df = trips_df.groupBy(*_TABLE_MONTH, "file").agg(
        *counts,
        *(
            total(when(col("side") == side, col("total_amount"))).alias(f"total_{side}")
            for side in snapshots
        ),
        F.max(when(col("side") == "after", col("loaded_at"))).alias("loaded_at"),
    )
    files_df = materialize(files_df)
    changed_months = (
        files_df.filter("before != after OR file = ''")
        .select("source_month")
        .distinct()
        .collect()
    )
    keys_df = _union_by_name(
        [
            _union_trip_tables(tables, lit(side).alias("side"))
            for side, tables in snapshots.items()
        ]
    )
    keys_df = keys_df.filter(
        col("source_month").isin([month for (month,) in changed_months])
    ).groupBy(*_TABLE_MONTH, "key")
    keys_df = keys_df.agg(*counts).selectExpr(
        *_TABLE_MONTH, "after = 0 AS removed", "before = 0 AS added"
    )
    return (
        _union_by_name([files_df, keys_df])
        .groupBy(_TABLE_MONTH)
        .agg(
            *(F.sum(side).alias(f"rows_{side}") for side in snapshots),
            count_if("removed").alias("keys_removed"),
            count_if("added").alias("keys_added"),
            *(total(f"total_{side}").alias(f"total_{side}") for side in snapshots),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def storage_metrics(lake: Lake) -> DataFrame:
    """Return the `files`, `bytes` and `rows` stored per trip table and source month, including unreferenced files."""
    file_cols = ("_metadata.file_path", "_metadata.file_size")
    storage_dfs = (
        lake.table(name).read_storage().withColumn("table_name", lit(name))
        for name in TRIP_TABLES
    )
    files_df = _union_by_name(
        [df.select(*_TABLE_MONTH, *file_cols) for df in storage_dfs]
    ).fillna({"source_month": ""})
    files_df = files_df.groupBy(files_df.columns).count()
    size_aggs = (
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )
    return files_df.groupBy(_TABLE_MONTH).agg(*size_aggs)


def compaction_effect(storage_before_df: DataFrame, lake: Lake) -> DataFrame:
    """Join the lake's `monthly_metrics` with its `storage_metrics` from before and after compaction."""
    before_df = storage_before_df.select(
        *_TABLE_MONTH, col("files").alias("files_before")
    )
    after_df = storage_metrics(lake).toDF(
        *_TABLE_MONTH, "files_after", "bytes_after", "rows_in_files"
    )
    return (
        monthly_metrics(lake).join(before_df, _TABLE_MONTH).join(after_df, _TABLE_MONTH)
    )


def delivery_effect(before: Tables, after: Tables) -> DataFrame:
    """Count, per source month, the Bronze rows a delivery added and the trips and rejects before and after it."""
    dfs_by_metric = {
        "rows_before": before["bronze_trips"].select("source_month"),
        "rows_after": after["bronze_trips"].select("source_month"),
        "trips_before": before["fact_trips"].select("source_month"),
        "trips_after": after["fact_trips"].select("source_month", "total_amount"),
        "rejected_before": before["rejected_trips"].select("source_month"),
        "rejected_after": after["rejected_trips"].select("source_month"),
    }
    combined_df = _union_by_name(
        [df.withColumn("of", lit(name)) for name, df in dfs_by_metric.items()]
    )
    counts = {name: count_if(col("of") == name) for name in dfs_by_metric}
    return combined_df.groupBy("source_month").agg(
        (counts.pop("rows_after") - counts.pop("rows_before")).alias("rows_added"),
        *(count.alias(name) for name, count in counts.items()),
        total("total_amount").alias("revenue_after"),
    )


def borough_metrics(tables: Tables) -> DataFrame:
    """Return the trip count, revenue and minimum trip id (as a fingerprint) per pickup month and borough."""
    trips_df = with_borough(
        tables["fact_trips"], tables["dim_zone"], "pickup_location_id"
    )
    return trips_df.groupBy(pickup_month(), "borough").agg(
        *trips_and_revenue(), F.min("trip_id").alias("first_trip_id")
    )


def flag_new_rows(lake: Lake, previous_slices: Sequence[str]) -> DataFrame:
    """Return Bronze with an `is_new` flag that is true for rows outside `previous_slices`."""
    bronze_df = lake.table("bronze_trips").read_slices()
    return bronze_df.withColumn("is_new", ~col(SLICE).isin(list(previous_slices))).drop(
        SLICE, FILE
    )


def file_growth(bronze_df: DataFrame) -> DataFrame:
    """Return before and after row counts and added revenue per source file, given `flag_new_rows` output."""
    is_new = col("is_new")
    amounts_df = with_raw_total(
        bronze_df.withColumn("raw_record", when(is_new, col("raw_record")))
    )
    return amounts_df.groupBy("source_file").agg(
        count_if(~is_new).alias("rows_before"),
        count_if(is_new).alias("rows_added"),
        F.count("*").alias("rows_after"),
        count_distinct("file_row_number").alias("distinct_positions"),
        total("total_amount").alias("added_total"),
    )


def record_contents(bronze_df: DataFrame) -> DataFrame:
    """Return each Bronze row with the names of its non-null fields and its raw total amount."""
    non_null_fields = map_filter("values", lambda _key, value: ~is_variant_null(value))
    return bronze_df.withColumn("values", parse_variant_map(col("raw_record"))).select(
        *POSITION_COLUMNS,
        "source_month",
        "loaded_at",
        "raw_record",
        concat_ws(",", sort_array(map_keys(non_null_fields))).alias("raw_keys"),
        get_json_object("raw_record", "$.total_amount")
        .try_cast("double")
        .alias("total_amount"),
    )


def routed_records(tables: Tables) -> DataFrame:
    """Union the Silver and quarantined records, tagging each with its table name."""
    columns = ("trip_id", ISSUE_COLUMN, "pickup_datetime", "total_amount", "loaded_at")
    table_names = ("silver_trips", "rejected_trips")
    return _union_by_name(
        [
            tables[name].select(
                "source_record_id", lit(name).alias("table_name"), *columns
            )
            for name in table_names
        ]
    )


def code_members(tables: Tables) -> DataFrame:
    """Union the members of the three code dimensions. Vendors have no description."""

    def select_members(dictionary: CodeDictionary) -> DataFrame:
        renames = dict(
            zip(
                (dictionary.key, *dictionary.labels),
                ("code", "code_name", "code_description"),
                strict=False,
            )
        )
        dimension_df = tables[dictionary.dimension].withColumnsRenamed(renames)
        return dimension_df.select(
            lit(dictionary.dimension).alias("dimension"), *renames.values()
        )

    return _union_by_name([select_members(dictionary) for dictionary in DICTIONARIES])
