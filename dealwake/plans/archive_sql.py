"""DuckDB SQL equivalents of the queries in :mod:`dealwake.plans.archive`."""

from dealwake.catalog import DEALS
from dealwake.functions.keys import format_batch_label
from dealwake.plans.run_time import RUN_TIME
from dealwake.plans.shared_sql import ARCHIVE, BUFFER, json_fields, with_envelope_fields

ARCHIVE_BUFFER = f"""
WITH {BUFFER}
SELECT '{format_batch_label(RUN_TIME)}' AS batch, table_name, id, stamp AS ts_ms,
       concat(batch, '/', table_name, '/', id, '.json') AS object_path,
       row_number() OVER (PARTITION BY table_name, id ORDER BY stamp) AS position,
       count(*) OVER (PARTITION BY table_name, id) AS history_length, envelope
FROM buffer_entries WHERE stamp <= (FROM mark)"""

PURGE_ARCHIVED = f"""
WITH {ARCHIVE}
SELECT entry_key, entry_value FROM change_buffer
EXCEPT
SELECT concat_ws(':', 'crm', table_name, id, stamp), envelope FROM archive_entries
WHERE regexp_full_match(stamp, '0|[1-9][0-9]{{0,17}}')"""

ARCHIVE_SCAN = f"WITH {ARCHIVE} SELECT batch, table_name, id, ts_ms, op, envelope FROM archived_events"

UNREADABLE_ARCHIVE_ENTRIES = f"""
WITH {ARCHIVE}
SELECT object_path, TRY_CAST(stamp AS BIGINT) AS ts_ms, envelope,
       CASE WHEN json_valid(envelope) IS NOT TRUE THEN 'incomplete_json'
            WHEN entries.ts_ms IS NULL THEN 'missing_stamp'
            WHEN op IS NULL THEN 'missing_op'
            WHEN op NOT IN ('c', 'u', 'r') THEN 'unknown_op'
            ELSE 'missing_image' END AS reason
FROM ({with_envelope_fields("archive_entries", "envelope")}) entries WHERE NOT usable
UNION ALL
SELECT object_path, NULL, NULL, 'unreadable_body' FROM objects WHERE NOT json_valid(body)"""

ARCHIVE_BATCHES = f"""
WITH {ARCHIVE}
SELECT batch, batch_time, CAST(row_number() OVER (ORDER BY batch_time DESC) AS INTEGER) AS recency,
       count(*) AS object_count, CAST(count(DISTINCT table_name) AS INTEGER) AS table_count
FROM objects GROUP BY batch, batch_time"""

BATCH_AS_OF = f"""
WITH {ARCHIVE}
SELECT id, stream_ts, batch
FROM deals ASOF JOIN (SELECT DISTINCT batch, epoch_ms(batch_time) AS taken FROM objects) ON stream_ts > taken"""

LATEST_ARCHIVED_DEALS = f"""
WITH {ARCHIVE}
SELECT id, batch, ts_ms, op, count(DISTINCT ts_ms) OVER (PARTITION BY id) AS event_count,
       {json_fields(DEALS, "if(op = 'd', NULL, after)")}
FROM archived_events WHERE table_name = 'deals'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, batch DESC) = 1"""
