"""String helpers for parsing flags, normalizing labels and hashing columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, trim, when


def flag_to_boolean(
    text: Column, true_value: str = "Y", false_value: str = "N"
) -> Column:
    """Convert a one-letter flag to a boolean, ignoring case and surrounding spaces; null for any other value."""
    trimmed = trim(text)
    is_true, is_false = (
        trimmed.isin(flag.upper(), flag.lower()) for flag in (true_value, false_value)
    )
    return when(is_true, True).when(is_false, False)


def normalize_label(
    label: Column, missing_values: Sequence[str], default: str
) -> Column:
    """Trim a label, then replace null and any of `missing_values` with `default`."""
    trimmed = trim(label)
    return when(trimmed.isNull() | trimmed.isin(*missing_values), default).otherwise(
        trimmed
    )


def digest(columns: Sequence[Column]) -> Column:
    """Return the hex MD5 hash of string columns joined by `|`, with nulls encoded as `<null>`.

    The separator is not escaped, so at most one of the columns may contain free text.
    """
    return md5(concat_ws("|", *(coalesce(column, lit("<null>")) for column in columns)))
