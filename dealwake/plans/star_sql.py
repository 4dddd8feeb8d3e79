"""DuckDB SQL equivalents of the queries in :mod:`dealwake.plans.star`."""

from dealwake.catalog import ACCOUNTS, PRODUCTS, SALES_TEAMS
from dealwake.plans import revenue_sql
from dealwake.plans.shared_sql import as_date, named


def _date_dimension_sql(column: str) -> str:
    date_parts = (
        f"CAST({part}({column}) AS INTEGER) AS {part}"
        for part in ("year", "month", "day", "quarter")
    )
    return f"""
    SELECT {column}, {", ".join(date_parts)}, dayname({column}) AS day_of_week
    FROM (SELECT DISTINCT {as_date(column)} AS {column} FROM deals) WHERE {column} IS NOT NULL"""


_DATES = (
    f"{as_date('engage_date')} AS engage_date, {as_date('close_date')} AS close_date"
)

DIM_ACCOUNT = "SELECT * EXCLUDE (id, stream_ts, batch_ts) FROM accounts"
DIM_PRODUCT = "SELECT * EXCLUDE (id, stream_ts, batch_ts) FROM products"
DIM_SALES_TEAM = "SELECT * EXCLUDE (id, stream_ts, batch_ts) FROM sales_teams"
DIM_DEAL_STAGE = "SELECT DISTINCT deal_stage AS deal_stage_name FROM deals"
DIM_ENGAGE_DATE = _date_dimension_sql("engage_date")
DIM_CLOSE_DATE = _date_dimension_sql("close_date")

FACT_DEALS = f"""
SELECT opportunity_id,
       if(account IN (SELECT account FROM accounts), account, NULL) AS account,
       if(product IN (SELECT product FROM products), product, NULL) AS product,
       if(sales_agent IN (SELECT sales_agent FROM sales_teams), sales_agent, NULL) AS sales_agent,
       deal_stage, {_DATES}, close_value
FROM deals"""

CLOSED_DEALS = f"SELECT * FROM ({FACT_DEALS}) WHERE close_date IS NOT NULL"

CLOSED_DEALS_WIDE = f"""
SELECT id, opportunity_id, deal_stage, {_DATES}, close_value, buyer.*, item.*, team.*
FROM deals
JOIN {named(ACCOUNTS)} buyer ON deals.account = buyer.account
JOIN {named(PRODUCTS)} item ON deals.product = item.product
JOIN {named(SALES_TEAMS)} team ON deals.sales_agent = team.sales_agent
WHERE deals.close_date IS NOT NULL"""

_MEASURES_BY_MODEL = {
    "dim_account": (DIM_ACCOUNT, "NULL"),
    "dim_product": (DIM_PRODUCT, "NULL"),
    "dim_sales_team": (DIM_SALES_TEAM, "NULL"),
    "dim_deal_stage": (DIM_DEAL_STAGE, "NULL"),
    "dim_engage_date": (DIM_ENGAGE_DATE, "NULL"),
    "dim_close_date": (DIM_CLOSE_DATE, "NULL"),
    "fact_deals": (FACT_DEALS, "sum(close_value)"),
    **{
        model: (query, "sum(total_revenue)")
        for model, query in revenue_sql.PUBLISHED_REPORTS.items()
    },
}

STAR_SCHEMA_PUBLISH = "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, count(*) AS row_count, CAST({measure} AS DECIMAL(38,2)) AS total FROM ({query})"
    for model, (query, measure) in _MEASURES_BY_MODEL.items()
)

STAR_SCHEMA_TESTS = "\nUNION ALL".join(
    f"""
    SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test,
           count(*) AS failures, count(*) = 0 AS passed
    FROM (SELECT {column} FROM ({query}) {failure_clause})"""
    for model, column, query in (
        ("dim_account", "account", DIM_ACCOUNT),
        ("dim_close_date", "close_date", DIM_CLOSE_DATE),
    )
    for test, failure_clause in (
        ("unique", f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"),
        ("not_null", f"WHERE {column} IS NULL"),
    )
)
