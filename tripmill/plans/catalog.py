"""Data catalog built from the metadata of the lake's stored tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tripmill.lake import LAYER_BY_TABLE, LAYERS, Lake
from tripmill.model.gold import FOREIGN_KEYS
from tripmill.plans.figures import BUILT_TABLES
from tripmill.session import create_small_dataframe

_REFERENCES = {("fact_trips", key.column): key.dimension for key in FOREIGN_KEYS}
_COLUMN_METADATA_SCHEMA = """
    table_name string, column_name string, layer string, data_type string, is_key boolean, references_table string,
    table_description string, column_description string
"""


def _compute_completeness(table_name: str, df: DataFrame) -> DataFrame:
    null_counts_sql = ", ".join(
        f"'{column}', count_if(`{column}` IS NULL)" for column in df.columns
    )
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"map({null_counts_sql}) AS nulls"
    )
    nulls_per_column = explode("nulls").alias("column_name", "null_rows")
    return counts_df.select(
        lit(table_name).alias("table_name"), "row_count", nulls_per_column
    )


def list_columns(lake: Lake) -> DataFrame:
    """List every Bronze, Silver and Gold column with its type, key metadata, completeness and descriptions."""
    tables = lake.snapshot(
        [name for name in (*LAYERS["bronze"], *BUILT_TABLES) if name in lake]
    )
    entries = []
    for name, df in tables.items():
        table = lake.table(name)
        description = table.stored_description()
        for column, data_type in df.dtypes:
            key_info = (column in table.key, _REFERENCES.get((name, column)))
            entries.append(
                (
                    name,
                    column,
                    LAYER_BY_TABLE[name],
                    data_type,
                    *key_info,
                    description.table,
                    description.columns[column],
                )
            )
    metadata_df = create_small_dataframe(lake.spark, entries, _COLUMN_METADATA_SCHEMA)
    completeness_df = reduce(
        DataFrame.union,
        (_compute_completeness(name, df) for name, df in tables.items()),
    )
    catalog_df = metadata_df.join(completeness_df, ["table_name", "column_name"])
    return catalog_df.select(
        *metadata_df.columns[:-2], "row_count", "null_rows", *metadata_df.columns[-2:]
    )
