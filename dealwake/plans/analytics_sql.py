"""DuckDB reference queries for the exact results of :mod:`dealwake.plans.analytics`."""

from dealwake.catalog import ACCOUNTS, SALES_TEAMS
from dealwake.plans.shared_sql import TOTAL_REVENUE, as_date, named

OPEN_DEALS_BY_DAY = f"""
WITH sound AS (
    SELECT * FROM deals WHERE engage_date IS NOT NULL AND (close_date IS NULL OR close_date >= engage_date)),
days AS (
    SELECT product, engage_date AS day FROM sound
    UNION SELECT product, close_date FROM sound WHERE close_date IS NOT NULL)
SELECT days.product, {as_date("days.day")} AS day,
       count(*) FILTER (engage_date = days.day) AS engaged, count(*) FILTER (close_date = days.day) AS closed,
       count(*) FILTER (close_date IS NULL OR close_date > days.day) AS open_deals
FROM days JOIN sound ON days.product IS NOT DISTINCT FROM sound.product AND engage_date <= days.day
GROUP BY days.product, days.day"""

AGENT_SCORECARD = f"""
SELECT *, CAST(rank() OVER (PARTITION BY regional_office ORDER BY total_revenue DESC) AS INTEGER) AS office_rank
FROM (SELECT sales_agent, manager, regional_office,
             count(*) FILTER (deal_stage = 'Won') AS won, count(*) FILTER (deal_stage = 'Lost') AS lost,
             won / nullif(won + lost, 0) AS win_rate,
             CAST(coalesce(sum(close_value) FILTER (close_date IS NOT NULL), 0) AS DECIMAL(30,2)) AS total_revenue,
             avg(close_date - engage_date) FILTER (close_date >= engage_date) AS mean_days_to_close
      FROM {named(SALES_TEAMS)} LEFT JOIN deals USING (sales_agent)
      GROUP BY sales_agent, manager, regional_office)"""

TOP_ACCOUNTS_BY_SECTOR = f"""
SELECT sector,
       CAST(row_number() OVER (PARTITION BY sector ORDER BY total_revenue DESC, account) AS INTEGER) AS position,
       account, total_revenue,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY sector), 0) AS sector_share
FROM (SELECT sector, account, {TOTAL_REVENUE} FROM deals JOIN {named(ACCOUNTS)} USING (account)
      WHERE close_date IS NOT NULL AND close_value IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10"""

ACCOUNT_RUNNING_REVENUE = f"""
SELECT id, account, {as_date("day")} AS close_date,
       CAST(sum(amount) OVER in_order AS DECIMAL(30,2)) AS running_revenue,
       CAST(sum(amount) OVER (PARTITION BY account ORDER BY day RANGE 89 PRECEDING) AS DECIMAL(30,2))
           AS trailing_revenue,
       day - lag(day) OVER in_order AS days_since_previous
FROM (SELECT id, account, close_date AS day, coalesce(close_value, 0) AS amount FROM deals)
WHERE day IS NOT NULL AND account IS NOT NULL
WINDOW in_order AS (PARTITION BY account ORDER BY day, id)"""

_NODES = f"nodes AS {named(ACCOUNTS)}"

ACCOUNT_ULTIMATE_PARENT = f"""
WITH RECURSIVE {_NODES},
below AS (
    SELECT account, account AS ultimate_parent, 0 AS depth, if(subsidiary_of IS NULL, 'ok', 'dangling') AS status
    FROM nodes WHERE subsidiary_of IS NULL OR subsidiary_of NOT IN (SELECT account FROM nodes)
    UNION ALL
    SELECT nodes.account, ultimate_parent, depth + 1, status FROM nodes JOIN below ON subsidiary_of = below.account)
SELECT account, ultimate_parent, depth, coalesce(status, 'cycle') AS status
FROM nodes LEFT JOIN below USING (account)"""

REVENUE_BY_ACCOUNT_TREE = f"""
WITH RECURSIVE {_NODES},
members AS (
    SELECT account, account AS member FROM nodes
    UNION
    SELECT members.account, nodes.account FROM members JOIN nodes ON subsidiary_of = member),
own AS (SELECT account AS member, sum(close_value) AS amount FROM deals WHERE close_date IS NOT NULL GROUP BY ALL)
SELECT account, count(*) - 1 AS subsidiary_count,
       CAST(coalesce(sum(amount) FILTER (member = account), 0) AS DECIMAL(30,2)) AS own_revenue,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30,2)) AS tree_revenue
FROM members LEFT JOIN own USING (member) GROUP BY account"""
