"""Compare Spark results with each other and with plain SQL run by DuckDB."""

import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill import plain_sql


class SqlOracle:
    """Evaluates SQL definitions against one export, materializing each definition only once."""

    def __init__(self, export_dir: str, definitions: Mapping[str, str] | None = None):
        self._definitions = definitions or plain_sql.read_definitions()
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for path in Path(export_dir).glob("*.parquet"):
            self._database.read_parquet(str(path)).create_view(path.stem)

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}")

    def query(self, sql: str) -> pa.Table:
        """Run a query that may reference input tables and definitions by name."""
        for name in plain_sql.resolve_dependencies("", {**self._definitions, "": sql}):
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS {self._definitions[name]}"
            )
        return self._database.sql(sql).to_arrow_table()


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as sorted tuples, nulls first. Floats only break ties, since rounding may differ."""
    table = _as_arrow(table)
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Return all rows as dictionaries, preserving row order."""
    return _as_arrow(table).to_pylist()


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    schemas = [
        [(field.name, str(field.type).replace("Etc/", "")) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} are not {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"row {actual_row} is not {expected_row}"
