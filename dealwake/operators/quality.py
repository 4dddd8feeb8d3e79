"""Data quality checks. Each returns its violations, so an empty result is a pass. Strings are compared exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec
from dealwake.operators.joins import deduplicate_by_name, lookup, union_by_name


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of a column with their occurrence counts."""
    values = rows.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    duplicates = (
        values.groupBy("value")
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return duplicates.select(F.lit(column).alias("column_name"), "value", "occurrences")


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows in which ``column`` is null."""
    return rows.where(F.col(column).isNull())


def find_null_cells(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``id`` and required column that is null, using a single scan."""
    null_columns = F.array(*(F.when(F.col(name).isNull(), name) for name in columns))
    return rows.select("id", F.explode(null_columns).alias("column_name")).where(
        F.col("column_name").isNotNull()
    )


def find_unaccepted_rows(
    rows: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the rows whose value is neither null nor in ``accepted_values``."""
    return rows.where(~F.col(column).isin(*accepted_values))


def find_orphan_rows(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose non-null foreign key has no matching parent row."""
    parent_keys = deduplicate_by_name(parent, parent_column).toDF(column)
    return lookup(
        rows.where(F.col(column).isNotNull()), parent_keys, column, "left_anti"
    )


def find_foreign_key_violations(
    tables: Mapping[str, DataFrame], table: TableSpec
) -> DataFrame:
    """Return one row per ``id`` and foreign key of ``table`` whose ``value`` is missing from the parent table."""
    return union_by_name(
        find_orphan_rows(
            tables[table.name], column, tables[parent.name], parent.natural_key
        ).select("id", F.lit(column).alias("column_name"), F.col(column).alias("value"))
        for column, parent in table.parents.items()
    )


_CHECKS = {"unique": repeated_values, "not_null": null_rows}


@dataclass(frozen=True)
class DataTest:
    """A declarative check on a model's column. ``test`` is ``unique`` or ``not_null``."""

    model: str
    column: str
    test: str

    def failing_rows(self, models: Mapping[str, DataFrame]) -> DataFrame:
        """Return the duplicate values or null rows that make this test fail."""
        return _CHECKS[self.test](models[self.model], self.column)


def run_data_tests(
    tests: Sequence[DataTest], models: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per test with its failure count. A failing test does not stop the others."""
    return union_by_name(
        test.failing_rows(models).agg(
            F.lit(test.model).alias("model"),
            F.lit(test.column).alias("column_name"),
            F.lit(test.test).alias("test"),
            F.count("*").alias("failures"),
            (F.count("*") == 0).alias("passed"),
        )
        for test in tests
    )
