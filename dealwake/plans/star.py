"""Build and publish the star schema's dimension and fact tables from the replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwake.catalog import ACCOUNTS, PRODUCTS, SALES_TEAMS
from dealwake.jobs.publishing import LiveViews, run_model_tests, summarize_views
from dealwake.operators import star
from dealwake.sources.tables import read_replicas, read_table
from dealwake.stores.warehouse import Warehouse


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension from each account's attributes, without cleansing."""
    return star.build_dimension(read_table(spark, data_dir, "accounts"), ACCOUNTS)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's series and list price, without cleansing."""
    return star.build_dimension(read_table(spark, data_dir, "products"), PRODUCTS)


def dim_sales_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales team dimension from each agent's manager and office, without cleansing."""
    return star.build_dimension(read_table(spark, data_dir, "sales_teams"), SALES_TEAMS)


def dim_deal_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct deal stages, including unexpected values and null."""
    return star.build_stage_dimension(read_table(spark, data_dir, "deals"))


def dim_engage_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from the deals' engagement dates."""
    return star.build_date_dimension(
        read_table(spark, data_dir, "deals"), "engage_date"
    )


def dim_close_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from the deals' close dates."""
    return star.build_date_dimension(read_table(spark, data_dir, "deals"), "close_date")


def fact_deals(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build the deals fact table with dimension lookups and decoded dates. ``strict`` fails on an ambiguous key."""
    return star.fact(read_replicas(spark, data_dir), strict=strict)


def closed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows used by the revenue reports: all deals with a close date, even if lost or unmatched."""
    return star.filter_closed_deals(star.fact(read_replicas(spark, data_dir)))


def closed_deals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize closed deals with all account, product and team attributes for reporting tools."""
    return star.denormalize_closed_deals(read_replicas(spark, data_dir))


def star_schema_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the dimensions, fact table and revenue reports as views, and return each view's row count and total.

    The views stay in sync with the replicas under ``root``, which are initialized from those in ``data_dir``.
    """
    LiveViews(Warehouse(spark, root).adopt_replicas(data_dir)).publish()
    return summarize_views(spark)


def star_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data quality tests on the dimensions and return each test's failure count."""
    return run_model_tests(read_replicas(spark, data_dir))
