"""DuckDB SQL equivalents of the queries in :mod:`dealwake.plans.revenue`. These join before aggregating."""

from dealwake.catalog import ACCOUNTS, PRODUCTS, SALES_TEAMS, TableSpec
from dealwake.plans.shared_sql import TOTAL_REVENUE, as_date, named

_CLOSED_DEALS = f"(SELECT * REPLACE ({as_date('engage_date')} AS engage_date) FROM deals WHERE close_date IS NOT NULL)"
_YEAR = "CAST(year(engage_date) AS INTEGER) AS year"


def _revenue_report_sql(keys: str, *dimensions: TableSpec) -> str:
    joins = " ".join(
        f"JOIN {named(table)} USING ({table.natural_key})" for table in dimensions
    )
    date_filter = "WHERE engage_date IS NOT NULL" if "engage_date" in keys else ""
    return f"SELECT {keys}, {TOTAL_REVENUE} FROM {_CLOSED_DEALS} {joins} {date_filter} GROUP BY ALL"


REVENUE_BY_ACCOUNT = _revenue_report_sql("account", ACCOUNTS)
REVENUE_BY_SECTOR = _revenue_report_sql("sector", ACCOUNTS)
REVENUE_BY_PRODUCT = _revenue_report_sql("product", PRODUCTS)
REVENUE_BY_PRODUCT_SERIES = _revenue_report_sql("series AS product_series", PRODUCTS)
REVENUE_BY_SALES_AGENT = _revenue_report_sql("sales_agent", SALES_TEAMS)
REVENUE_BY_MANAGER = _revenue_report_sql("manager", SALES_TEAMS)
REVENUE_BY_DAY = _revenue_report_sql("engage_date")
REVENUE_BY_MONTH = _revenue_report_sql(
    f"{_YEAR}, CAST(month(engage_date) AS INTEGER) AS month"
)
REVENUE_BY_QUARTER = _revenue_report_sql(
    f"{_YEAR}, CAST(quarter(engage_date) AS INTEGER) AS quarter"
)
REVENUE_BY_PRODUCT_AND_SECTOR = _revenue_report_sql(
    "product, sector", PRODUCTS, ACCOUNTS
)
REVENUE_BY_SALES_AGENT_AND_TIME = _revenue_report_sql(
    "sales_agent, engage_date", SALES_TEAMS
)
REVENUE_BY_TIME = f"SELECT {TOTAL_REVENUE} FROM deals"

PUBLISHED_REPORTS = {
    "revenue_by_account": REVENUE_BY_ACCOUNT,
    "revenue_by_sector": REVENUE_BY_SECTOR,
    "revenue_by_product": REVENUE_BY_PRODUCT,
    "revenue_by_product_series": REVENUE_BY_PRODUCT_SERIES,
    "revenue_by_sales_agent": REVENUE_BY_SALES_AGENT,
    "revenue_by_manager": REVENUE_BY_MANAGER,
    "revenue_by_day": REVENUE_BY_DAY,
    "revenue_by_month": REVENUE_BY_MONTH,
    "revenue_by_quarter": REVENUE_BY_QUARTER,
    "revenue_by_product_and_sector": REVENUE_BY_PRODUCT_AND_SECTOR,
    "revenue_by_sales_agent_and_time": REVENUE_BY_SALES_AGENT_AND_TIME,
    "revenue_by_time": REVENUE_BY_TIME,
}

REVENUE_BY_ACCOUNT_COLLATED = f"""
WITH spellings AS (
    SELECT lower(strip_accents(account)) AS folded, arg_max(account, id) AS spelling FROM accounts GROUP BY ALL)
SELECT spelling AS account, count(*) AS closed_deals, {TOTAL_REVENUE}
FROM {_CLOSED_DEALS} JOIN spellings ON lower(strip_accents(account)) = folded GROUP BY spelling"""

REVENUE_SUBTOTALS = f"""
SELECT CAST(grouping(sector, series, regional_office, year) AS INTEGER) AS level,
       sector, series, regional_office, year, count(*) AS closed_deals, {TOTAL_REVENUE}
FROM (SELECT *, {_YEAR} FROM {_CLOSED_DEALS})
LEFT JOIN {named(ACCOUNTS)} USING (account)
LEFT JOIN {named(PRODUCTS)} USING (product)
LEFT JOIN {named(SALES_TEAMS)} USING (sales_agent)
GROUP BY CUBE (sector, series, regional_office, year) HAVING count(*) > 0"""
