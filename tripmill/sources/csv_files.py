"""Readers for small CSV inputs: permissive parsing for lookups, strict validation for seed files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, posexplode, split


def parse_lookup_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `line_text` into string columns by position, skipping the header (lowest `line_number`).

    Missing and empty fields become null, extra fields are ignored and blank lines are skipped.
    """
    header = lines.agg(F.min("line_number").alias("line_number"))
    data_lines = lines.join(header, "line_number", "left_anti").filter(
        col("line_text").rlike(r"\S")
    )
    schema = ", ".join(f"`{name}` string" for name in columns)
    fields = from_csv("line_text", schema, {"escape": '"', "maxColumns": "1000000"})
    return data_lines.select(fields.alias("fields")).select("fields.*")


def read_lookup_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read a small CSV file and parse it with `parse_lookup_lines`.

    The file is split into lines here because Spark's CSV reader treats the first non-blank line
    as the header, and would drop a data row if the header is blank.
    """
    lines = posexplode(split("value", r"\r?\n")).alias("line_number", "line_text")
    return parse_lookup_lines(
        spark.read.text(path, wholetext=True).select(lines), columns
    )


def load_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained seed CSV with an explicit schema.

    An empty field is null and `""` is an empty string. The read fails if the header or any row
    does not match the schema.
    """
    reader = spark.read.schema(schema).options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, escape='"', multiLine=True, nullValue="\0")
