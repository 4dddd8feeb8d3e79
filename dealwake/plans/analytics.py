"""Sales analytics over the replicas: open deals, rankings, account hierarchies and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwake.operators import estimates, hierarchy, sales
from dealwake.sources.tables import read_table


def open_deals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's open deals on every day that one of its deals was engaged or closed."""
    return sales.open_deals_by_day(read_table(spark, data_dir, "deals"))


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's win rate, revenue, sales cycle and office rank."""
    return sales.agent_scorecard(
        read_table(spark, data_dir, "deals"), read_table(spark, data_dir, "sales_teams")
    )


def top_accounts_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by closed revenue in each sector, with their share of the sector's total."""
    return sales.top_accounts_by_sector(
        read_table(spark, data_dir, "deals"), read_table(spark, data_dir, "accounts")
    )


def account_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed deal with its account's running revenue and trailing 90-day revenue."""
    return sales.running_revenue(read_table(spark, data_dir, "deals"))


def account_ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's ultimate parent at any depth, flagging dangling references and cycles."""
    return hierarchy.resolve_ultimate_parents(read_table(spark, data_dir, "accounts"))


def revenue_by_account_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up closed revenue for each account, including all direct and indirect subsidiaries."""
    return hierarchy.roll_up_revenue(
        read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "deals")
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that engaged with each product, per year and overall."""
    return estimates.estimate_active_accounts(read_table(spark, data_dir, "deals"))


def approx_deal_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of won deal values for each product."""
    return estimates.estimate_won_value_quantiles(read_table(spark, data_dir, "deals"))
