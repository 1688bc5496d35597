"""Manually maintained lookup tables for vendors, payment types and rate codes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmill.sources.csv_files import load_seed

# Key of the unknown member, used for any code missing from a lookup table.
UNKNOWN_CODE = -1


@dataclass(frozen=True)
class CodeDictionary:
    """A lookup table definition: its name, target Gold dimension, key column and label columns."""

    name: str
    dimension: str
    key: str
    labels: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(
            [f"{self.key} bigint", *(f"{label} string" for label in self.labels)]
        )


DICTIONARIES = (
    CodeDictionary("vendor_codes", "dim_vendor", "vendor_id", ("vendor_name",)),
    CodeDictionary(
        "payment_types",
        "dim_payment_type",
        "payment_type_id",
        ("payment_type_name", "payment_type_description"),
    ),
    CodeDictionary(
        "rate_codes",
        "dim_rate_code",
        "rate_code_id",
        ("rate_code_name", "rate_code_description"),
    ),
)

# Lookup DataFrames keyed by table name.
CodeTables = Mapping[str, DataFrame]


def read_dictionary_files(spark: SparkSession, seed_dir: str) -> CodeTables:
    """Read `vendor_codes.csv`, `payment_types.csv` and `rate_codes.csv` under their declared types."""
    return {
        lookup.name: load_seed(spark, f"{seed_dir}/{lookup.name}.csv", lookup.schema)
        for lookup in DICTIONARIES
    }
