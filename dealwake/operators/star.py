"""Star schema dimensions and the deal fact table, derived from the replicas.

Replicas enforce only their primary keys, so natural keys (names) may be duplicated, null or unmatched.
Joins use exact matching, and null keys never match. Dimensions are deduplicated before each join, keeping
the row with the highest id per name, so deals are never double-counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import DEALS, SEED_TABLES, TableSpec
from dealwake.functions.dates import epoch_days_to_dates, calendar_parts
from dealwake.operators.joins import deduplicate_by_name, lookup, union_by_name
from dealwake.operators.quality import repeated_values

Replicas = Mapping[str, DataFrame]


class AmbiguousNameError(ValueError):
    """Raised when a deal's join key matches multiple rows in a dimension."""


def build_dimension(replica: DataFrame, table: TableSpec) -> DataFrame:
    """Select a replica's data columns, excluding its id and timestamp columns."""
    return replica.select(*table.columns)


def build_stage_dimension(deals: DataFrame) -> DataFrame:
    """Return the distinct deal stages, including null."""
    return deals.select(F.col("deal_stage").alias("deal_stage_name")).distinct()


def build_date_dimension(deals: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null dates in a column, with their calendar attributes."""
    dates = (
        deals.select(F.date_from_unix_date(column).alias(column)).dropna().distinct()
    )
    return dates.withColumns(calendar_parts(F.col(column)))


def filter_closed_deals(deals: DataFrame) -> DataFrame:
    """Return deals with a close date regardless of stage, including lost deals."""
    return deals.where("close_date IS NOT NULL")


def find_ambiguous_names(replicas: Replicas) -> DataFrame:
    """Return duplicate dimension keys referenced by deals, as ``column_name``, ``value`` and ``occurrences``."""
    return union_by_name(
        lookup(
            repeated_values(replicas[parent.name], parent.natural_key),
            replicas[DEALS.name].select(F.col(column).alias("value")).distinct(),
            "value",
            "left_semi",
        ).select("column_name", "value", "occurrences")
        for column, parent in DEALS.parents.items()
    )


def fact(replicas: Replicas, *, strict: bool = False) -> DataFrame:
    """Build the fact table with one row per deal, converting epoch days to dates and unmatched keys to null.

    With ``strict``, raises :class:`AmbiguousNameError` if a deal's join key matches multiple dimension rows.
    """
    if strict and (duplicate := find_ambiguous_names(replicas).first()):
        raise AmbiguousNameError(
            f"{duplicate.column_name} {duplicate.value!r} matches {duplicate.occurrences} rows"
        )

    deals = replicas[DEALS.name]
    for table in SEED_TABLES:
        join_key = table.natural_key
        dimension_keys = deduplicate_by_name(replicas[table.name], join_key).withColumn(
            "_known", F.lit(True)
        )
        deals = lookup(deals, dimension_keys, join_key, "left")
        deals = deals.withColumn(
            join_key, F.when(F.col("_known"), F.col(join_key))
        ).drop("_known")
    return deals.withColumns(epoch_days_to_dates(DEALS)).select(
        "opportunity_id",
        "account",
        "product",
        "sales_agent",
        "deal_stage",
        "engage_date",
        "close_date",
        "close_value",
    )


def denormalize_closed_deals(replicas: Replicas) -> DataFrame:
    """Join closed deals to all account, product and agent attributes, dropping unmatched deals."""
    deals = filter_closed_deals(replicas[DEALS.name])
    for table in SEED_TABLES:
        join_key, *attributes = table.columns
        deals = lookup(
            deals,
            deduplicate_by_name(replicas[table.name], join_key, *attributes),
            join_key,
        )
    deal_columns = [name for name in DEALS.columns if name not in DEALS.parents]
    dimension_columns = [name for table in SEED_TABLES for name in table.columns]
    return deals.withColumns(epoch_days_to_dates(DEALS)).select(
        "id", *deal_columns, *dimension_columns
    )
