"""DuckDB SQL equivalents of the queries in :mod:`dealwake.plans.replication`."""

from dealwake.catalog import ACCOUNTS, CRM_TABLES, DEALS, PRODUCTS, SALES_TEAMS
from dealwake.plans.shared_sql import (
    ALL_DATA_COLUMNS,
    DEAL_COLUMNS,
    LAST_ARRIVAL_FIRST,
    MESSAGES,
    TOTAL_REVENUE,
    as_date,
    json_fields,
    named,
    replicated,
    union_with_table_name,
)

UNWRAP_DEAL_CHANGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, id, op, ts_ms AS stream_ts,
       {json_fields(DEALS, "if(op = 'd', before, after)", dates=True)}
FROM deal_changes"""

INFER_REPLICA_SCHEMA = f"""
WITH {MESSAGES},
images AS (SELECT *, if(op = 'd', before, after) AS image, json_keys(image) AS names FROM changes),
seen AS (
    SELECT table_name, msg_offset, msg_partition, unnest(names) AS column_name,
           generate_subscripts(names, 1) AS place, unnest(json_extract(image, '$.*')) AS value
    FROM images),
widths AS (
    SELECT table_name, column_name, min((msg_offset, msg_partition, place)) AS first_seen,
           max(CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT')
                    THEN if(TRY_CAST(CAST(value AS VARCHAR) AS INTEGER) IS NULL, 2, 1)
                    WHEN json_type(value) = 'DOUBLE' THEN 3
                    WHEN json_type(value) <> 'NULL' THEN 4 END) AS width
    FROM seen GROUP BY ALL),
placed AS (
    SELECT table_name, column_name, row_number() OVER (PARTITION BY table_name ORDER BY first_seen) AS position,
           ['INT', 'BIGINT', 'DECIMAL(10,2)', 'VARCHAR(255)'][coalesce(width, 4)] AS column_type
    FROM widths
    UNION ALL SELECT table_name, 'stream_ts', count(*) + 1, 'BIGINT' FROM widths GROUP BY table_name
    UNION ALL SELECT table_name, 'batch_ts', count(*) + 2, 'BIGINT' FROM widths GROUP BY table_name)
SELECT * REPLACE (CAST(position AS INTEGER) AS position), position = 1 AS is_key FROM placed"""

REPLICATE_CHANGE_STREAM = f"""
WITH {MESSAGES}
SELECT table_name, id, {ALL_DATA_COLUMNS}, stream_ts, batch_ts
FROM ({union_with_table_name(replicated)})"""

_ROUTES = """
routes AS (
    SELECT *, CASE WHEN NOT on_replica_topic THEN 'foreign'
                   WHEN msg_value IS NULL THEN 'tombstone'
                   WHEN usable AND id IS NOT NULL THEN if(op = 'd', 'delete', 'upsert')
                   WHEN op NOT IN ('c', 'u', 'r', 'd') THEN 'ignored'
                   ELSE 'rejected' END AS action
    FROM messages)"""

STREAM_ROUTE_MESSAGES = f"""
WITH {MESSAGES}, {_ROUTES}
SELECT topic, msg_partition, msg_offset, table_name, action FROM routes"""

DEAD_LETTERS = f"""
WITH {MESSAGES}, {_ROUTES}
SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_key, msg_value,
       CASE WHEN NOT json_valid(msg_value) THEN 'incomplete_json'
            WHEN ts_ms IS NULL THEN 'missing_stamp'
            WHEN op IS NULL THEN 'missing_op'
            WHEN NOT usable THEN 'missing_image'
            ELSE 'missing_key' END AS reason
FROM routes WHERE action = 'rejected'"""

_BUFFERED = f"""
buffered AS (
    SELECT * FROM messages WHERE on_replica_topic AND id IS NOT NULL AND ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id, ts_ms ORDER BY {LAST_ARRIVAL_FIRST}) = 1)"""

BUFFER_CHANGE_STREAM = f"""
WITH {MESSAGES}, {_BUFFERED}
SELECT table_name, id, ts_ms, concat_ws(':', 'crm', table_name, id, ts_ms) AS entry_key,
       msg_value AS entry_value, max(ts_ms) OVER () AS high_water_mark
FROM buffered"""

_LAST_CHANGES = f"""
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY {LAST_ARRIVAL_FIRST}) = 1)"""

STREAM_FAN_OUT = f"""
WITH {MESSAGES}, {_BUFFERED}, {_LAST_CHANGES}
SELECT name AS table_name,
       (SELECT count(*) FROM last_changes WHERE table_name = name AND op <> 'd') AS replica_rows,
       (SELECT max(ts_ms) FROM last_changes WHERE table_name = name AND op <> 'd') AS max_stream_ts,
       (SELECT count(*) FROM buffered WHERE table_name = name) AS buffered_events,
       (SELECT count(DISTINCT id) FROM buffered WHERE table_name = name) AS buffered_keys
FROM (SELECT unnest({[table.name for table in CRM_TABLES]}) AS name)"""

CHANGES_TO_REVENUE = f"""
WITH {MESSAGES}
SELECT product, sector, {TOTAL_REVENUE}
FROM {replicated(DEALS)}
JOIN {named(PRODUCTS, replicated(PRODUCTS))} USING (product)
JOIN {named(ACCOUNTS, replicated(ACCOUNTS))} USING (account)
WHERE close_date IS NOT NULL GROUP BY ALL"""

REPLICATE_ADDED_COLUMNS = f"""
WITH {MESSAGES}, {_LAST_CHANGES}
SELECT id, {DEAL_COLUMNS}, after ->> 'lead_source' AS lead_source, stream_ts, batch_ts
FROM {replicated(DEALS)}
LEFT JOIN (SELECT id, after FROM last_changes WHERE table_name = 'deals') USING (id)"""

REPLICATE_WITH_TRUNCATES = f"""
WITH {MESSAGES},
candidates AS (
    SELECT id, sales_agent, manager, regional_office, stream_ts, 'r' AS op FROM sales_teams
    UNION ALL BY NAME
    SELECT id, {json_fields(SALES_TEAMS, "after")}, ts_ms AS stream_ts, op, msg_offset, msg_partition
    FROM changes WHERE table_name = 'sales_teams')
SELECT id, sales_agent, manager, regional_office, stream_ts
FROM candidates
WHERE (stream_ts < (SELECT max(ts_ms) FROM messages WHERE topic = '{SALES_TEAMS.topic}' AND op = 't')) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LAST_ARRIVAL_FIRST}) = 1 AND op <> 'd'"""

OUTBOX_REPLAY = """
SELECT aggregate_type, aggregate_id, max(id) AS last_event_id, count(*) AS event_count,
       arg_max(payload, id) AS payload
FROM outbox WHERE event_type IN ('created', 'updated', 'deleted')
GROUP BY aggregate_type, aggregate_id HAVING arg_max(event_type, id) <> 'deleted'"""

INCREMENTAL_REVENUE_REFRESH = f"""
WITH {MESSAGES}
SELECT account, count(*) FILTER (is_old) AS old_deals, count(*) FILTER (NOT is_old) AS new_deals,
       CAST(sum(close_value) FILTER (is_old) AS DECIMAL(30,2)) AS old_revenue,
       CAST(sum(close_value) FILTER (NOT is_old) AS DECIMAL(30,2)) AS new_revenue
FROM (SELECT *, true AS is_old FROM deals UNION ALL SELECT *, false FROM {replicated(DEALS)})
WHERE close_date IS NOT NULL AND account IN (SELECT account FROM accounts)
GROUP BY account"""

STREAM_REVENUE_BY_MONTH = f"""
WITH {MESSAGES}
SELECT CAST(year({as_date("engage_date")}) AS INTEGER) AS year,
       CAST(month({as_date("engage_date")}) AS INTEGER) AS month, count(*) AS closed_deals, {TOTAL_REVENUE}
FROM {replicated(DEALS)} WHERE close_date IS NOT NULL AND engage_date IS NOT NULL GROUP BY ALL"""

STREAM_STALLED_DEALS = f"""
WITH {MESSAGES},
clock AS (SELECT max(ts_ms) FROM (SELECT ts_ms FROM deal_changes UNION ALL SELECT stream_ts FROM deals))
SELECT id, sales_agent, deal_stage, stream_ts, ((FROM clock) - stream_ts) // 86400000 AS idle_days
FROM {replicated(DEALS)}
WHERE deal_stage IN ('Prospecting', 'Engaging') AND (FROM clock) - stream_ts > 90 * CAST(86400000 AS BIGINT)"""
