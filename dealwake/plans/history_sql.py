"""DuckDB SQL equivalents of the queries in :mod:`dealwake.plans.history`."""

from dealwake.catalog import DEALS
from dealwake.plans.shared_sql import (
    DEAL_COLUMNS,
    LAST_ARRIVAL_FIRST,
    MESSAGES,
    as_date,
    json_field,
    json_fields,
)


def _values(row_image: str) -> str:
    return (
        "row("
        + ", ".join(json_field(DEALS, row_image, name) for name in DEALS.columns)
        + ")"
    )


_DEDUPLICATED_CHANGES = f"""
stamped AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY table_name, id, ts_ms ORDER BY {LAST_ARRIVAL_FIRST}) = 1)"""

_TIMESTAMP_WINDOW = "WINDOW by_stamp AS (PARTITION BY id ORDER BY ts_ms)"

DEAL_HISTORY = f"""
WITH {MESSAGES}, {_DEDUPLICATED_CHANGES},
turning_points AS (
    SELECT id, ts_ms, op, after FROM stamped WHERE table_name = 'deals' {_TIMESTAMP_WINDOW}
    QUALIFY op = 'd' OR coalesce(lag(op) OVER by_stamp, 'd') = 'd'
         OR {_values("after")} IS DISTINCT FROM lag({_values("after")}) OVER by_stamp)
SELECT id, ts_ms AS valid_from, lead(ts_ms) OVER by_stamp AS valid_to, valid_to IS NULL AS is_current,
       {json_fields(DEALS, "after", dates=True)}
FROM turning_points {_TIMESTAMP_WINDOW} QUALIFY op <> 'd'"""

DEALS_AS_OF = f"""
WITH {MESSAGES},
candidates AS (
    SELECT id, ts_ms AS version_ts, {json_fields(DEALS, "after")}, op, msg_offset, msg_partition FROM deal_changes
    UNION ALL
    SELECT id, stream_ts, {DEAL_COLUMNS}, 'r', NULL, NULL FROM deals)
SELECT * EXCLUDE (op, msg_offset, msg_partition)
         REPLACE ({as_date("engage_date")} AS engage_date, {as_date("close_date")} AS close_date)
FROM candidates WHERE version_ts <= epoch_ms(TIMESTAMP '2024-07-01')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_ts DESC, {LAST_ARRIVAL_FIRST}) = 1 AND op <> 'd'"""

COLUMN_CHANGE_LOG = f"WITH {MESSAGES}" + "\nUNION ALL".join(
    f"""
    SELECT msg_partition, msg_offset, '{name}' AS column_name, id, ts_ms,
           CAST({json_field(DEALS, "before", name, dates=True)} AS VARCHAR) AS old_value,
           CAST({json_field(DEALS, "after", name, dates=True)} AS VARCHAR) AS new_value
    FROM deal_changes WHERE op = 'u' AND before IS NOT NULL AND old_value IS DISTINCT FROM new_value"""
    for name in DEALS.columns
)

CHANGE_CHAIN_GAPS = f"""
WITH {MESSAGES},
linked AS (
    SELECT *, lag(op) OVER arrivals AS last_op, lag(after) OVER arrivals AS last_after,
           lag(msg_offset) OVER arrivals AS previous_offset
    FROM deal_changes WINDOW arrivals AS (PARTITION BY id ORDER BY msg_offset, msg_partition))
SELECT msg_partition, msg_offset, id, ts_ms,
       CASE WHEN op = 'c' THEN if(last_op <> 'd', 'create_over_row', NULL)
            WHEN last_op = 'd' THEN 'missing_row'
            WHEN before IS NOT NULL AND {_values("before")} IS DISTINCT FROM {_values("last_after")}
            THEN 'mismatch' END AS kind,
       previous_offset
FROM linked WHERE op <> 'r' AND last_op IS NOT NULL AND kind IS NOT NULL"""

PRIMARY_KEY_MOVES = f"""
WITH {MESSAGES}
SELECT DISTINCT gone.before ->> 'opportunity_id' AS opportunity_id, ts_ms, gone.id AS old_id, made.id AS new_id
FROM deal_changes gone JOIN deal_changes made USING (ts_ms)
WHERE gone.op = 'd' AND made.op = 'c' AND gone.id <> made.id
  AND (gone.before ->> 'opportunity_id') = (made.after ->> 'opportunity_id')"""

DEAL_CHANGES_WITH_ACCOUNT = f"""
WITH {MESSAGES}, {_DEDUPLICATED_CHANGES},
states AS (
    SELECT id AS account_id, ts_ms AS since, lead(ts_ms, 1, 9223372036854775807) OVER by_stamp AS until,
           if(op = 'd', NULL, after) AS state, state ->> 'account' AS name
    FROM stamped WHERE table_name = 'accounts' {_TIMESTAMP_WINDOW})
SELECT msg_partition, msg_offset, id, ts_ms, account, account_id, state ->> 'sector' AS sector,
       CAST(state ->> 'employees' AS INTEGER) AS employees, state ->> 'office_location' AS office_location
FROM (SELECT *, after ->> 'account' AS account FROM deal_changes WHERE op <> 'd')
LEFT JOIN states ON account = name AND since <= ts_ms AND ts_ms < until
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY account_id DESC) = 1"""

STAGE_TRANSITIONS = f"""
WITH {MESSAGES}, {_DEDUPLICATED_CHANGES},
linked AS (
    SELECT id, ts_ms, op, after ->> 'deal_stage' AS to_stage, coalesce(lag(op) OVER by_stamp, 'd') AS last_op,
           lag(after ->> 'deal_stage') OVER by_stamp AS from_stage
    FROM stamped WHERE table_name = 'deals' {_TIMESTAMP_WINDOW}),
timed AS (
    SELECT *, max(ts_ms) FILTER (last_op = 'd' OR to_stage IS DISTINCT FROM from_stage)
                  OVER (by_stamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entered
    FROM linked {_TIMESTAMP_WINDOW})
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT id) AS deal_count,
       avg(ts_ms - entered) / 86400000 AS mean_stay_days
FROM timed WHERE op <> 'd' AND last_op <> 'd' AND to_stage IS DISTINCT FROM from_stage GROUP BY ALL"""
