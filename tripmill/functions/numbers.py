"""Safe decimal casts, plus aggregation and division helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tripmill.functions.records import NUMBER_MARKER, is_quoted

INTEGER_DECIMAL_TYPE = DecimalType(38, 0)
MONEY_TYPE = DecimalType(12, 2)
MONEY_SUM_TYPE = DecimalType(22, 2)

_NUMBER_PATTERN = r" *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)? *"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sanitize_decimal_text(text: Column) -> Column:
    """Make a quoted or unquoted numeric string safe to cast: "0" if too small for any decimal, null if too large.

    Rounding 1e-999999999 digit by digit would stall a task. The cast to double is only a cheap
    magnitude check and does not affect the precision of the result.
    """
    trimmed = btrim(text, lit(f'" {NUMBER_MARKER}'))
    magnitude = F.abs(trimmed.try_cast("double"))
    return when(magnitude < 1e-40, "0").when(magnitude < 1e40, trimmed)


def safe_decimal(text: Column, data_type: DecimalType) -> Column:
    """Cast a string to a decimal, rounding half away from zero; null if it is not numeric or overflows."""
    return when(
        text.rlike(rf"\A{_NUMBER_PATTERN}\z"), sanitize_decimal_text(text)
    ).try_cast(data_type)


def token_to_decimal(token: Column, data_type: DecimalType) -> Column:
    """Cast a JSON number or string token like `safe_decimal`. Unquoted numbers skip the cost of the regex match."""
    text = when(~is_quoted(token), token).when(
        token.rlike(rf'\A"{NUMBER_MARKER}?{_NUMBER_PATTERN}"\z'),
        sanitize_decimal_text(token),
    )
    return text.try_cast(data_type)


def total(amount: Column | str) -> Column:
    """Sum amounts to the cent, ignoring nulls; 0 if there are no values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM_TYPE)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`; 0 if none match."""
    return F.sum(when(condition, _to_column(value)).otherwise(0))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, discarding the remainder. `/` would cast to double and lose precision."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles; null if the denominator is null or 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
