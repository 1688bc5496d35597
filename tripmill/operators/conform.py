"""Convert raw records with schema drift into typed, standardized and keyed columns.

Every step is a narrow transformation, so none causes a shuffle and all work on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when
from pyspark.sql.types import BooleanType, DecimalType, TimestampNTZType

from tripmill.functions.numbers import (
    INTEGER_DECIMAL_TYPE,
    safe_decimal,
    token_to_decimal,
)
from tripmill.functions.records import extract_tokens, extract_simple_fields, unquote
from tripmill.functions.text import digest, flag_to_boolean, normalize_label
from tripmill.functions.times import parse_timestamp, format_timestamp, token_to_epoch
from tripmill.session import built_once


@dataclass(frozen=True)
class Field:
    """A typed column and its possible keys in the raw record, in order of precedence."""

    name: str
    raw_keys: tuple[str, ...]
    data_type: DecimalType | TimestampNTZType | BooleanType

    @property
    def token(self) -> str:
        """Name of the column that holds the value's JSON text, or null if the value is absent."""
        return f"{self.name}_token"

    @property
    def failed(self) -> str:
        """Name of the column that flags a value that was present but failed to cast."""
        return f"{self.name}_failed"


@built_once
def _json_extraction_columns(json_column: str, *fields: Field) -> tuple[Column, Column]:
    keys = [key for field in fields for key in field.raw_keys]
    return extract_simple_fields(col(json_column), keys), extract_tokens(
        col(json_column), col("_plain"), keys
    )


@built_once
def _token_columns(struct_column: str, *fields: Field) -> dict[str, Column]:
    positions = count()
    return {
        field.token: coalesce(
            *(col(f"{struct_column}._{next(positions)}") for _ in field.raw_keys)
        )
        for field in fields
    }


def extract_fields(
    df: DataFrame, json_column: str, fields: Sequence[Field]
) -> DataFrame:
    """Replace `json_column` with one token column per field.

    The first raw key present is used even if its value cannot be cast, so a legacy key cannot
    mask an invalid value. Keys not listed in `fields` are ignored.
    """
    simple_fields, tokens = _json_extraction_columns(json_column, *fields)
    extracted = df.withColumn("_plain", simple_fields).withColumn(json_column, tokens)
    return extracted.withColumns(_token_columns(json_column, *fields)).drop(
        json_column, "_plain"
    )


@built_once
def _conversion_columns(*fields: Field) -> tuple[dict[str, Column], dict[str, Column]]:
    epoch_exprs, cast_exprs = {}, {}
    for field in fields:
        token = col(field.token)
        if isinstance(field.data_type, DecimalType):
            cast_exprs[field.name] = token_to_decimal(token, field.data_type)
        elif isinstance(field.data_type, TimestampNTZType):
            epoch_column = f"{field.name}_epoch"
            epoch_exprs[epoch_column] = token_to_epoch(token)
            cast_exprs[field.name] = parse_timestamp(token, col(epoch_column))
        else:
            cast_exprs[field.name] = flag_to_boolean(unquote(token))
        cast_exprs[field.failed] = token.isNotNull() & cast_exprs[field.name].isNull()
    return epoch_exprs, cast_exprs


def convert_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace each field's token column with its typed value and a cast failure flag."""
    epoch_exprs, cast_exprs = _conversion_columns(*fields)
    return (
        df.withColumns(epoch_exprs)
        .withColumns(cast_exprs)
        .drop(*epoch_exprs, *(field.token for field in fields))
    )


def flag_failed_casts(
    df: DataFrame, fields: Sequence[Field], output_column: str
) -> DataFrame:
    """Combine the fields' failure flags into `output_column`, true if any value was present but failed to cast."""
    flags = [field.failed for field in fields]
    return df.withColumn(
        output_column, expr(" OR ".join(f"`{flag}`" for flag in flags))
    ).drop(*flags)


def prevent_filter_pushdown(df: DataFrame, stored: Sequence[str] = ()) -> DataFrame:
    """Block predicate pushdown so downstream filters do not recompute expensive columns.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    would reparse a record for every field the filter references. It does not push filters on a
    generator's output, and this generator emits exactly one row per input row. Filters on the
    `stored` columns bypass it and are still pushed down to the scan.

    The generator's input includes those columns too, because only then does codegen start a new
    method here. The JVM does not JIT-compile methods over 8,000 bytes, which halves their speed.
    """
    aliases = ["_unused" if name in stored else name for name in df.columns]
    return df.select(*stored, inline(array(struct("*"))).alias(*aliases)).drop(
        "_unused"
    )


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, object]) -> DataFrame:
    """Replace each column's sentinel value for missing data with null."""
    return df.withColumns(
        {name: when(col(name) != value, col(name)) for name, value in sentinels.items()}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill each column's nulls with its default, preserving the column's exact type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(dtypes[name]))
            for name, value in defaults.items()
        }
    )


@built_once
def _hash_columns(*columns: tuple[str, str]) -> Column:
    def cast_to_string(name: str, dtype: str) -> Column:
        return (
            format_timestamp(col(name))
            if dtype == "timestamp_ntz"
            else col(name).cast("string")
        )

    return digest([cast_to_string(name, dtype) for name, dtype in columns])


def with_content_key(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add `output_column`, a hash of `columns` that two rows share exactly when their values are equal."""
    dtypes = dict(df.dtypes)
    return df.withColumn(
        output_column, _hash_columns(*((column, dtypes[column]) for column in columns))
    )


def normalize_labels(
    df: DataFrame, columns: Sequence[str], missing_values: Sequence[str], default: str
) -> DataFrame:
    """Trim label columns and replace missing values with `default`."""
    return df.withColumns(
        {name: normalize_label(col(name), missing_values, default) for name in columns}
    )


def parse_key_or_drop(df: DataFrame, column: str) -> DataFrame:
    """Cast a string ID column to bigint and drop the rows where the cast fails."""
    key = safe_decimal(col(column), INTEGER_DECIMAL_TYPE).try_cast("long")
    return df.withColumn(column, key).filter(col(column).isNotNull())
