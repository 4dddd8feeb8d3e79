"""Revenue reports computed from the replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwake.operators import revenue
from dealwake.sources.tables import read_replicas


def revenue_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by account."""
    return revenue.by_account(read_replicas(spark, data_dir, "deals", "accounts"))


def revenue_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by account sector."""
    return revenue.by_sector(read_replicas(spark, data_dir, "deals", "accounts"))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by product."""
    return revenue.by_product(read_replicas(spark, data_dir, "deals", "products"))


def revenue_by_product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by product series."""
    return revenue.by_product_series(
        read_replicas(spark, data_dir, "deals", "products")
    )


def revenue_by_sales_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by sales agent."""
    return revenue.by_sales_agent(
        read_replicas(spark, data_dir, "deals", "sales_teams")
    )


def revenue_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by the sales agent's current manager."""
    return revenue.by_manager(read_replicas(spark, data_dir, "deals", "sales_teams"))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by engagement date."""
    return revenue.by_day(read_replicas(spark, data_dir, "deals"))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by engagement month."""
    return revenue.by_month(read_replicas(spark, data_dir, "deals"))


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by engagement quarter."""
    return revenue.by_quarter(read_replicas(spark, data_dir, "deals"))


def revenue_by_product_and_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by product and account sector."""
    return revenue.by_product_and_sector(
        read_replicas(spark, data_dir, "deals", "products", "accounts")
    )


def revenue_by_sales_agent_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by sales agent and engagement date."""
    return revenue.by_sales_agent_and_day(
        read_replicas(spark, data_dir, "deals", "sales_teams")
    )


def revenue_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time total value of all deals, including open ones."""
    return revenue.grand_total(read_replicas(spark, data_dir, "deals"))


def revenue_by_account_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed revenue by account, using case- and accent-insensitive name matching."""
    return revenue.by_account_collated(
        read_replicas(spark, data_dir, "deals", "accounts")
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of closed revenue over sector, series, regional office and year."""
    return revenue.subtotals(read_replicas(spark, data_dir))
