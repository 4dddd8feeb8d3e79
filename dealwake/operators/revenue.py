"""Revenue reports.

Revenue is the exact sum of ``close_value`` over closed deals. Time-based reports group by the deal's
*engagement* date. A deal with no match in a dimension is excluded only from reports on that dimension,
so totals differ between reports.

Deals are pre-aggregated by join key before each dimension join, so a skewed account contributes only a few
rows to the join. Only :func:`subtotals`, which needs all three dimensions at once, joins at the deal level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.functions.dates import calendar_parts
from dealwake.functions.money import money_sum
from dealwake.functions.text import fold_case_and_accents
from dealwake.operators.joins import deduplicate_by_name, lookup
from dealwake.operators.star import Replicas, filter_closed_deals


def _closed_amounts(replicas: Replicas) -> DataFrame:
    """Return closed deals with additive revenue and count columns for multi-stage aggregation."""
    return filter_closed_deals(replicas["deals"]).selectExpr(
        "*", "close_value AS total_revenue", "1 AS closed_deals"
    )


def _engaged_amounts(replicas: Replicas) -> DataFrame:
    """Return closed deals that have an engagement date, deriving calendar columns to avoid a date dimension join."""
    engaged_deals = _closed_amounts(replicas).where("engage_date IS NOT NULL")
    engage_date = F.date_from_unix_date("engage_date")
    return engaged_deals.withColumns(
        {"engage_date": engage_date, **calendar_parts(engage_date)}
    )


def _revenue() -> Column:
    return money_sum("total_revenue").alias("total_revenue")


def _deal_count() -> Column:
    return F.sum("closed_deals").alias("closed_deals")


def _sum_revenue_by(amounts: DataFrame, *keys: Column | str) -> DataFrame:
    return amounts.groupBy(*keys).agg(_revenue())


def _sum_revenue_by_dimension(
    replicas: Replicas, table_name: str, join_key: str, *attributes: str
) -> DataFrame:
    return _sum_revenue_by(_closed_amounts(replicas), join_key).join(
        deduplicate_by_name(replicas[table_name], join_key, *attributes), join_key
    )


def daily_deals(deals: DataFrame) -> DataFrame:
    """Aggregate deals by stage, engagement date and open/closed status.

    The output uses the deal column names, so time-based reports return the same results as on the raw deals.
    """
    grouped = deals.groupBy(
        "deal_stage", "engage_date", F.isnull("close_date").alias("_is_open")
    )
    daily_totals = grouped.agg(
        F.max("close_date").alias("close_date"),
        money_sum("close_value").alias("close_value"),
    )
    return daily_totals.drop("_is_open")


def by_account(replicas: Replicas) -> DataFrame:
    """Return revenue by account, excluding unmatched accounts."""
    return _sum_revenue_by_dimension(replicas, "accounts", "account")


def by_sector(replicas: Replicas) -> DataFrame:
    """Return revenue by account sector. Null sectors form their own group."""
    return _sum_revenue_by(
        _sum_revenue_by_dimension(replicas, "accounts", "account", "sector"), "sector"
    )


def by_product(replicas: Replicas) -> DataFrame:
    """Return revenue by product, excluding unmatched products. Misspelled names are not corrected."""
    return _sum_revenue_by_dimension(replicas, "products", "product")


def by_product_series(replicas: Replicas) -> DataFrame:
    """Return revenue by product series. Null series form their own group."""
    return _sum_revenue_by(
        _sum_revenue_by_dimension(replicas, "products", "product", "series"),
        F.col("series").alias("product_series"),
    )


def by_sales_agent(replicas: Replicas) -> DataFrame:
    """Return revenue by sales agent, excluding unmatched agents."""
    return _sum_revenue_by_dimension(replicas, "sales_teams", "sales_agent")


def by_manager(replicas: Replicas) -> DataFrame:
    """Return revenue by the agent's current manager, regardless of who managed them when the deal closed."""
    return _sum_revenue_by(
        _sum_revenue_by_dimension(replicas, "sales_teams", "sales_agent", "manager"),
        "manager",
    )


def by_day(replicas: Replicas) -> DataFrame:
    """Return revenue by engagement date."""
    return _sum_revenue_by(_engaged_amounts(replicas), "engage_date")


def by_month(replicas: Replicas) -> DataFrame:
    """Return revenue by engagement year and month."""
    return _sum_revenue_by(_engaged_amounts(replicas), "year", "month")


def by_quarter(replicas: Replicas) -> DataFrame:
    """Return revenue by engagement year and quarter."""
    return _sum_revenue_by(_engaged_amounts(replicas), "year", "quarter")


def by_product_and_sector(replicas: Replicas) -> DataFrame:
    """Return revenue by product and sector, excluding deals with an unmatched product or account."""
    account_product_totals = _sum_revenue_by(
        _closed_amounts(replicas), "account", "product"
    )
    with_sector = account_product_totals.join(
        deduplicate_by_name(replicas["accounts"], "account", "sector"), "account"
    )
    return _sum_revenue_by(with_sector, "product", "sector").join(
        deduplicate_by_name(replicas["products"], "product"), "product"
    )


def by_sales_agent_and_day(replicas: Replicas) -> DataFrame:
    """Return revenue by sales agent and engagement date, excluding unmatched agents."""
    daily_totals = _sum_revenue_by(
        _engaged_amounts(replicas), "sales_agent", "engage_date"
    )
    return daily_totals.join(
        deduplicate_by_name(replicas["sales_teams"], "sales_agent"), "sales_agent"
    )


def grand_total(replicas: Replicas) -> DataFrame:
    """Return a single row with the total value of all deals, including open and unmatched ones."""
    return replicas["deals"].agg(money_sum("close_value").alias("total_revenue"))


def by_account_collated(replicas: Replicas) -> DataFrame:
    """Return revenue by account with case- and accent-insensitive matching, using the dimension's spelling."""
    normalized_name = fold_case_and_accents(F.col("account"))
    raw_totals = (
        _closed_amounts(replicas).groupBy("account").agg(_deal_count(), _revenue())
    )
    normalized_totals = (
        raw_totals.withColumn("folded", normalized_name)
        .groupBy("folded")
        .agg(_deal_count(), _revenue())
    )
    canonical_names = deduplicate_by_name(
        replicas["accounts"].withColumn("folded", normalized_name), "folded", "account"
    )
    return canonical_names.join(normalized_totals, "folded").drop("folded")


def subtotals(replicas: Replicas) -> DataFrame:
    """Return revenue for all 16 grouping sets of sector, series, office and year. Unmatched keys yield nulls.

    ``level`` is the grouping ID, which distinguishes subtotals from null values: rolled-up columns contribute
    8, 4, 2 and 1 respectively. Deals are pre-aggregated to the finest grain before the cube expands them.
    """
    amounts = _closed_amounts(replicas).withColumn(
        "year", F.year(F.date_from_unix_date("engage_date"))
    )
    for table_name, join_key, attribute in (
        ("products", "product", "series"),
        ("sales_teams", "sales_agent", "regional_office"),
        ("accounts", "account", "sector"),
    ):
        amounts = lookup(
            amounts,
            deduplicate_by_name(replicas[table_name], join_key, attribute),
            join_key,
            "left",
        )
    group_columns = ("sector", "series", "regional_office", "year")
    base_totals = amounts.groupBy(*group_columns).agg(_deal_count(), _revenue())
    cube = base_totals.cube(*group_columns).agg(
        F.grouping_id().cast("int").alias("level"), _deal_count(), _revenue()
    )
    return cube.select("level", *group_columns, "closed_deals", "total_revenue")
