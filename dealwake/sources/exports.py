"""CSV exports: one ``TABLE.csv`` per table, with a header and one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec, schema_ddl
from dealwake.operators.timeline import number_rows

# Quotes are doubled rather than escaped with a backslash, and values are never trimmed.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all CSV files in a directory as ``file_name``, ``line_no`` (1-based per file) and ``line_text``.

    Large files are read in parallel splits. Line numbers do not depend on the split boundaries.
    """
    lines = spark.read.text(export_dir, pathGlobFilter="*.csv").select(
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    return number_rows(lines, "line_no", ["file_name"], ["split", "place"]).drop(
        "split", "place"
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Fails if the path already exists."""
    rows.write.options(**_CSV_DIALECT).csv(path, mode="errorifexists")


def read_csv(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read the output of :func:`write_csv`, with all columns as strings."""
    string_schema = schema_ddl(dict.fromkeys(table.columns, "string"))
    return spark.read.options(**_CSV_DIALECT).csv(
        path, schema=string_schema, multiLine=True
    )
