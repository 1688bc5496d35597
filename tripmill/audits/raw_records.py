"""Audits of raw records, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    inline,
    inline_outer,
    isnotnull,
    lit,
    map_entries,
    struct,
    transform,
)

from tripmill.functions.numbers import (
    MONEY_TYPE,
    INTEGER_DECIMAL_TYPE,
    safe_divide,
    sum_if,
)
from tripmill.functions.records import parse_variant_map, json_type_name
from tripmill.model.fields import KNOWN_RAW_KEYS, NUMBER_FIELDS
from tripmill.model.staging import parse_fields

_UNMAPPED_FIELDS_SQL = """
WITH fields AS (
    SELECT
        source_month,
        source_file,
        file_row_number,
        try_variant_get(record, '$.booking_channel') AS channel,
        try_variant_get(record, '$.meter.build') AS build,
        try_variant_get(record, '$.driver_note') AS note
    FROM bronze_records
),
strings AS (
    SELECT
        source_month,
        source_file,
        file_row_number,
        if(schema_of_variant(channel) = 'STRING', CAST(channel AS STRING), 'Unknown') AS booking_channel,
        if(schema_of_variant(build) = 'STRING', CAST(build AS STRING), 'Unknown') AS meter_build,
        if(schema_of_variant(note) = 'STRING', char_length(CAST(note AS STRING)), NULL) AS note_length
    FROM fields
)
SELECT
    strings.source_month,
    booking_channel,
    meter_build,
    count(*) AS records,
    count(note_length) AS noted_records,
    max(note_length) AS longest_note,
    count(silver_trips.file_row_number) AS trips,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM strings
LEFT JOIN silver_trips USING (source_file, file_row_number)
GROUP BY ALL
"""


def summarize_unmapped_fields(spark: SparkSession) -> DataFrame:
    """Aggregate records, notes, trips and revenue by fields that staging ignores, using the registered temp views."""
    return spark.sql(_UNMAPPED_FIELDS_SQL)


def profile_json_keys(bronze_df: DataFrame) -> DataFrame:
    """Count records by source file, top-level key and JSON value type."""
    entries = map_entries(parse_variant_map(col("raw_record")))
    key_types = transform(
        entries, lambda entry: struct(entry["key"], json_type_name(entry["value"]))
    )
    key_types_df = bronze_df.select(
        "source_file",
        inline_outer(array_distinct(key_types)).alias("raw_key", "value_kind"),
    )
    key_counts_df = key_types_df.groupBy(*key_types_df.columns).agg(
        count("*").alias("records")
    )
    file_counts_df = bronze_df.groupBy("source_file").agg(
        count("*").alias("file_records")
    )
    return (
        key_counts_df.filter(isnotnull("raw_key"))
        .join(file_counts_df, "source_file")
        .withColumns(
            {
                "share": safe_divide("records", "file_records"),
                "is_known": col("raw_key").isin(*KNOWN_RAW_KEYS),
            }
        )
        .drop("file_records")
    )


def profile_numeric_fields(bronze_df: DataFrame) -> DataFrame:
    """Profile each numeric field by month: missing, unparseable, zero, negative and distinct counts, plus min and max."""
    # No decimal type fits both 38 integer digits and cents, so integers and amounts use separate columns.
    value_types = {"whole": INTEGER_DECIMAL_TYPE, "cents": MONEY_TYPE}
    field_structs = [
        struct(
            lit(field.name).alias("column_name"),
            col(field.failed).alias("failed"),
            *(
                (
                    col(field.name)
                    if field.data_type == data_type
                    else lit(None).cast(data_type)
                ).alias(value_col)
                for value_col, data_type in value_types.items()
            ),
        )
        for field in NUMBER_FIELDS
    ]
    unpivoted_df = parse_fields(bronze_df, NUMBER_FIELDS).select(
        "source_month", inline(array(*field_structs))
    )
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()

    value = coalesce(*(col(value_col).cast("double") for value_col in value_types))
    count_conditions = {
        "absent_rows": value.isNull() & ~col("failed"),
        "failed_rows": col("failed"),
        "value_rows": value.isNotNull(),
        "zero_rows": value == 0,
        "negative_rows": value < 0,
    }
    return value_counts_df.groupBy("source_month", "column_name").agg(
        *(
            sum_if(condition, "count").alias(name)
            for name, condition in count_conditions.items()
        ),
        count(value).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
