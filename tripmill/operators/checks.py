"""Data quality checks. Each individual check returns its violations, so an empty result means it passed."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tripmill.operators.joins import broadcast_if_small
from tripmill.session import create_small_dataframe

_CHECK = ("table_name", "column_name", "kind")
_MAX_REPEATED_HASHES = 1000


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the failing column in `column_name`."""
    null_columns = array(*(when(isnull(name), name) for name in columns))
    return df.withColumn("column_name", explode(null_columns)).filter(
        isnotnull("column_name")
    )


def check_unique(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return the duplicated non-null values, with `occurrences` and any extra aggregates."""
    value_counts = df.groupBy(column).agg(count("*").alias("occurrences"), *extra_aggs)
    return value_counts.filter((col("occurrences") > 1) & isnotnull(column))


def duplicate_candidate_filter(
    df: DataFrame, columns: Sequence[str], max_hashes: int = _MAX_REPEATED_HASHES
) -> Column:
    """Build a filter that matches all rows duplicated on `columns`, with rare false positives.

    This triggers a job that shuffles only hashes. If more than `max_hashes` of them are duplicated,
    the filter matches all rows.
    """
    key_hash = xxhash64(*columns)
    duplicates = (
        df.groupBy(key_hash.alias("hash"))
        .count()
        .filter("count > 1")
        .orderBy("hash")
        .limit(max_hashes + 1)
    )
    hashes = [row.hash for row in duplicates.collect()]
    return key_hash.isin(hashes) if len(hashes) <= max_hashes else lit(True)


def check_relationships(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row once per orphaned non-null foreign key, adding `column_name` and `missing_key`.

    `parents` maps each foreign key to a single-column DataFrame of its valid values. All keys
    are checked in one pass over `df`.
    """
    columns, violations = df.columns, []
    for name, parent in parents.items():
        parent_key = f"_parent_of_{name}"
        df = df.join(
            broadcast_if_small(parent.toDF(parent_key).distinct()),
            col(name) == col(parent_key),
            "left",
        )
        orphan_key = when(isnull(parent_key), col(name))
        violations.append(
            struct(lit(name).alias("column_name"), orphan_key.alias("missing_key"))
        )
    return df.select(*columns, inline(array(*violations))).filter(
        isnotnull("missing_key")
    )


def check_accepted_values(
    df: DataFrame, accepted: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Return each `column_name` and non-null `value` that is not accepted, with its `occurrences` per `by` group.

    `accepted` maps columns, all of the same type, to single-column DataFrames of their accepted values.
    """
    unpivoted = df.unpivot(list(by), list(accepted), "column_name", "value").filter(
        isnotnull("value")
    )
    value_counts = unpivoted.groupBy("column_name", "value", *by).agg(
        count("*").alias("occurrences")
    )
    allowlist = reduce(
        DataFrame.union,
        (values.select(lit(name), "*") for name, values in accepted.items()),
    )
    return value_counts.join(
        allowlist.toDF("column_name", "value"), ["column_name", "value"], "left_anti"
    )


@dataclass(frozen=True)
class Expectation:
    """The checks declared on one column. `parent` is the referenced (table, key), whose type must match the column's."""

    table: str
    column: str
    not_null: bool = True
    unique: bool = False
    parent: tuple[str, str] | None = None
    accepted: tuple[str, ...] = ()

    def kinds(self) -> list[str]:
        declared = {
            "not_null": self.not_null,
            "unique": self.unique,
            "relationships": self.parent,
            "accepted_values": self.accepted,
        }
        return [kind for kind, enabled in declared.items() if enabled]


def _find_row_violations(
    tables: Mapping[str, DataFrame], table_name: str, suite: Sequence[Expectation]
) -> Iterator[DataFrame]:
    """Yield DataFrames with a (table, column, check kind, 1) row per violation, for checks that need no key counts."""
    df = tables[table_name]
    expectations = [exp for exp in suite if exp.table == table_name]

    def tag_violations(
        violations: DataFrame, kind: str, column: str | None = None
    ) -> DataFrame:
        return violations.select(
            lit(table_name), lit(column) if column else "column_name", lit(kind), lit(1)
        )

    if required := [
        exp.column for exp in expectations if exp.not_null and not exp.unique
    ]:
        rows_with_nulls = df.filter(
            " OR ".join(f"`{column}` IS NULL" for column in required)
        )
        yield tag_violations(check_not_null(rows_with_nulls, required), "not_null")
    if parents := {
        exp.column: tables[exp.parent[0]].select(exp.parent[1])
        for exp in expectations
        if exp.parent
    }:
        yield tag_violations(check_relationships(df, parents), "relationships")
    for exp in expectations:
        if exp.accepted:
            invalid_values = df.select(exp.column).filter(
                ~col(exp.column).isin(*exp.accepted)
            )
            yield tag_violations(
                invalid_values.distinct(), "accepted_values", exp.column
            )


def _find_key_violations(
    tables: Mapping[str, DataFrame], suite: Sequence[Expectation]
) -> Iterator[DataFrame]:
    """Like `_find_row_violations`, but for nulls and duplicates in unique columns, which all share one shuffle."""
    key_dfs = [
        tables[exp.table].select(
            lit(exp.table), lit(exp.column), col(exp.column).cast("string")
        )
        for exp in suite
        if exp.unique
    ]
    if key_dfs:
        values = reduce(DataFrame.union, key_dfs).toDF(
            "table_name", "column_name", "value"
        )
        candidates = values.filter(
            isnull("value") | duplicate_candidate_filter(values, values.columns)
        )
        violations = (
            candidates.groupBy(values.columns)
            .count()
            .filter("count > 1 OR value IS NULL")
        )
        result_exprs = (
            "if(value IS NULL, 'not_null', 'unique')",
            "if(value IS NULL, count, 1)",
        )
        yield violations.selectExpr("table_name", "column_name", *result_exprs)


def run_checks(
    tables: Mapping[str, DataFrame], suite: Sequence[Expectation]
) -> DataFrame:
    """Return one row per declared check with its failure count. A failing check does not stop the others.

    Failures are counted as null rows, duplicated values, orphaned rows or distinct unaccepted values.
    Hashes of the unique columns are shuffled eagerly; values are shuffled only for duplicated hashes.
    For the other checks only violating rows get past the scan stage, and Parquet null-count
    statistics let the scan skip files without nulls.
    """
    check_rows = [
        (exp.table, exp.column, kind, 0) for exp in suite for kind in exp.kinds()
    ]
    violations = [
        df
        for name in dict.fromkeys(row[0] for row in check_rows)
        for df in _find_row_violations(tables, name, suite)
    ]
    violations += _find_key_violations(tables, suite)
    declared = create_small_dataframe(
        violations[0].sparkSession,
        check_rows,
        "table_name string, column_name string, kind string, n bigint",
    )
    grouped = reduce(DataFrame.union, violations, declared).groupBy(*_CHECK)
    # Only declared checks have a row with n = 0, so this filters out undeclared ones.
    failure_counts = grouped.agg(
        F.sum("n").alias("failures"), F.min("n").alias("least")
    ).filter("least = 0")
    return failure_counts.select(
        *_CHECK, "failures", (col("failures") == 0).alias("passed")
    )
