"""Helpers for passing input columns through an operator without name collisions."""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

# Parquet cannot store a struct without fields.
_PLACEHOLDER_COLUMN = f"none_{uuid.uuid4().hex}"


def pack_row(
    df: DataFrame, /, *, without: Sequence[str] = (), **extra_cols: Column
) -> DataFrame:
    """Pack the columns of `df`, except those in `without`, into a `row` struct and append `extra_cols`."""
    quoted_names = [
        "`" + name.replace("`", "``") + "`" for name in df.drop(*without).columns
    ]
    row = struct(*quoted_names or [lit(True).alias(_PLACEHOLDER_COLUMN)])
    return df.select(
        row.alias("row"), *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_row(df: DataFrame, /, *keep_cols: str, **computed_cols: Column) -> DataFrame:
    """Reverse `pack_row` and append result columns, which replace any pass-through columns of the same name."""
    result_cols = {name: col(name) for name in keep_cols} | computed_cols
    field_names = df.schema["row"].dataType.names
    passthrough_cols = {
        name: col("row")[name]
        for name in field_names
        if name.lower() not in (*result_cols, _PLACEHOLDER_COLUMN)
    }
    return df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | result_cols).items()
        )
    )


def utf8(text: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text).cast("string"), lit("")).cast("binary")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a broadcast table embedded in the query plan as a literal. The caller must ensure its size is bounded."""
    field_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(field_names, row, strict=True)) for row in rows])
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(parsed)))
