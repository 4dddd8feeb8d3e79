"""Data quality checks for the source constraints that the replicas do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwake.catalog import ACCOUNTS, CRM_TABLES, DEAL_STAGES, DEALS
from dealwake.operators import quality, star
from dealwake.operators.joins import union_tables
from dealwake.operators.names import suggest_repairs
from dealwake.sources.tables import read_replicas, read_table


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in each replica."""
    replicas = read_replicas(spark, data_dir)
    duplicates = {
        table.name: quality.repeated_values(replicas[table.name], table.natural_key)
        for table in CRM_TABLES
    }
    return union_tables(duplicates)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required account columns."""
    return quality.find_null_cells(
        read_table(spark, data_dir, "accounts"), ACCOUNTS.required
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals whose stage is not one of the four accepted values."""
    invalid_deals = quality.find_unaccepted_rows(
        read_table(spark, data_dir, "deals"), "deal_stage", DEAL_STAGES
    )
    return invalid_deals.select("id", "opportunity_id", "deal_stage")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each deal's references to agents, products and accounts that are missing from the replicas."""
    return quality.find_foreign_key_violations(read_replicas(spark, data_dir), DEALS)


def check_ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in deals that match multiple parent rows; resolving these unblocks the strict fact table build."""
    return star.find_ambiguous_names(read_replicas(spark, data_dir))


def suggest_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known name within edit distance 2, if any, for each unmatched agent, product or account in deals."""
    return suggest_repairs(read_replicas(spark, data_dir), DEALS).withColumnRenamed(
        "row_count", "deal_count"
    )
