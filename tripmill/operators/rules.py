"""Rule-based classification and quarantine."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, when

ISSUE_COLUMN = "dq_issue"


def classify_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a `dq_issue` column naming the first rule whose condition is true, or null if there is none."""
    return df.withColumn(
        ISSUE_COLUMN,
        coalesce(*(when(is_violated, name) for name, is_violated in rules.items())),
    )


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all rules whose condition is true. Null is not a violation."""
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def valid_rows(classified_df: DataFrame) -> DataFrame:
    """Return the rows that pass every rule."""
    return classified_df.filter(col(ISSUE_COLUMN).isNull())


def quarantine_rows(classified_df: DataFrame) -> DataFrame:
    """Return the rows that violate a rule, including duplicates, with their rejection reason."""
    return classified_df.filter(col(ISSUE_COLUMN).isNotNull())
