"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`dealwake.plans.monitoring`."""

from dealwake.plans.shared_sql import BUFFER, MESSAGES

STREAM_HIGH_WATER_MARK = f"""
WITH {MESSAGES}, {BUFFER}
SELECT topic, msg_partition, max(msg_offset) AS last_offset, max(ts_ms) AS max_ts_ms,
       greatest(max(max(ts_ms)) OVER (), (FROM mark)) AS high_water_mark
FROM messages WHERE on_replica_topic GROUP BY topic, msg_partition"""

STREAM_CHANGE_RATES = f"""
WITH {MESSAGES}
SELECT table_name, date_trunc('hour', epoch_ms(ts_ms)) AS window_start,
       count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads
FROM changes GROUP BY ALL"""

STREAM_LATE_CHANGES = f"""
WITH {MESSAGES}
SELECT table_name, msg_partition, msg_offset, id, ts_ms,
       max(ts_ms) OVER (PARTITION BY table_name, id ORDER BY msg_offset, msg_partition) - ts_ms AS behind_ms
FROM changes QUALIFY behind_ms > 0"""

STREAM_DEALS_BEFORE_ACCOUNTS = f"""
WITH {MESSAGES},
mentions AS (
    SELECT table_name, after ->> 'account' AS account, make_timestamp(epoch_us(msg_time)) AS arrived
    FROM changes WHERE op <> 'd'),
arrivals AS (SELECT account, min(arrived) AS account_time FROM mentions WHERE table_name = 'accounts' GROUP BY ALL)
SELECT account, count(*) AS early_changes, min(arrived) AS first_deal_time, account_time,
       (epoch_us(account_time) - epoch_us(min(arrived))) // 1000 AS wait_ms
FROM mentions ANTI JOIN accounts USING (account) LEFT JOIN arrivals USING (account)
WHERE table_name = 'deals' AND account IS NOT NULL AND (arrived < account_time OR account_time IS NULL)
GROUP BY account, account_time"""

STREAM_EDIT_BURSTS = f"""
WITH {MESSAGES},
pauses AS (SELECT id, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS pause FROM deal_changes),
bursts AS (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY id ORDER BY ts_ms) AS burst FROM pauses)
SELECT id, min(ts_ms) AS first_ts, max(ts_ms) AS last_ts, count(*) AS change_count
FROM bursts GROUP BY id, burst HAVING count(*) >= 2"""
