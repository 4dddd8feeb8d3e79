"""DuckDB SQL equivalents of the queries in :mod:`dealwake.plans.reconciliation`."""

from __future__ import annotations

from collections.abc import Callable

from dealwake.catalog import CRM_TABLES, DEALS, TableSpec
from dealwake.functions.keys import format_batch_label
from dealwake.plans.run_time import RUN_TIME
from dealwake.plans.shared_sql import (
    ALL_DATA_COLUMNS,
    ARCHIVE,
    BUFFER,
    MESSAGES,
    REPLICA_KEYS,
    json_field,
    json_fields,
    union_per_table,
    replicated,
    union_with_table_name,
)
from dealwake.plans.star_sql import STAR_SCHEMA_PUBLISH

_RUN_LABEL = format_batch_label(RUN_TIME)


def _latest(archived: str = "true", buffered: str = "false") -> str:
    """Build CTEs for the latest event per key, filtering the sources by the ``archived`` and ``buffered`` predicates."""
    return f"""
    {ARCHIVE}, {BUFFER},
    latest AS (
        SELECT table_name, id, ts_ms, op, after
        FROM (SELECT table_name, id, ts_ms, op, after, batch FROM archived_events WHERE {archived}
              UNION ALL
              SELECT table_name, id, ts_ms, op, after, NULL FROM buffered_events WHERE {buffered})
        QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY ts_ms DESC, batch DESC NULLS FIRST) = 1)"""


def _reconcile_sql(table: TableSpec) -> str:
    columns = (
        f"if(rewritten, {json_field(table, 'after', name)}, {name}) AS {name}"
        for name in table.columns
    )
    return f"""(
    SELECT id, {", ".join(columns)}, stream_ts, if(rewritten, ts_ms, batch_ts) AS batch_ts, outcome
    FROM (SELECT *, CASE WHEN batch_ts >= stream_ts THEN 'clean'
                         WHEN ts_ms IS NULL THEN 'no_archive'
                         WHEN stream_ts > ts_ms THEN 'stale'
                         WHEN op = 'd' THEN 'deleted'
                         WHEN stream_ts = ts_ms THEN 'confirmed'
                         ELSE 'repaired' END AS outcome,
                 outcome IN ('confirmed', 'repaired') AS rewritten
          FROM {table.name} LEFT JOIN (SELECT * FROM latest WHERE table_name = '{table.name}') USING (id)))"""


def _reconcile_then_replicate_sql(table: TableSpec) -> str:
    return replicated(
        table, start=f"(SELECT * EXCLUDE (outcome) FROM {_reconcile_sql(table)})"
    )


def _view_summaries_sql(
    stage: str, build_replica_sql: Callable[[TableSpec], str]
) -> str:
    """Build SQL for each view's row count and total over the replica rows defined by ``build_replica_sql``."""
    staging_ctes = ", ".join(
        f"{stage}_{table.name} AS MATERIALIZED {build_replica_sql(table)}"
        for table in CRM_TABLES
    )
    replica_ctes = ", ".join(
        f"{table.name} AS (FROM {stage}_{table.name})" for table in CRM_TABLES
    )
    return f"(WITH {staging_ctes} SELECT '{stage}' AS stage, * FROM (WITH {replica_ctes} {STAR_SCHEMA_PUBLISH}))"


_RECONCILED_ROWS = f"""
SELECT table_name, id, {ALL_DATA_COLUMNS}, stream_ts, batch_ts, outcome
FROM ({union_with_table_name(_reconcile_sql)})"""

_UP_TO_HIGH_WATER_MARK = "stamp <= (FROM mark)"

DIRTY_ROWS = f"WITH {REPLICA_KEYS} SELECT table_name, id, stream_ts, batch_ts FROM replica_keys WHERE dirty"

REPLICA_ROW_COUNTS = f"WITH {REPLICA_KEYS}" + union_per_table(lambda table: f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count, count(*) FILTER (dirty) AS dirty_count,
           count(*) FILTER (batch_ts IS NULL) AS never_reconciled, min(stream_ts) FILTER (dirty) AS oldest_dirty_ts
    FROM replica_keys WHERE replica_keys.table_name = '{table.name}'""")

NEWEST_BATCH_PER_KEY = f"""
WITH {ARCHIVE}, {REPLICA_KEYS}
SELECT table_name, id, max(batch) AS batch, arg_max(object_path, batch) AS object_path, count(*) AS batch_count
FROM objects JOIN replica_keys USING (table_name, id) WHERE dirty GROUP BY table_name, id"""

UNMATCHED_KEYS = f"""
WITH {_latest()}, {REPLICA_KEYS}
SELECT table_name, id, 'no_archive' AS reason, stream_ts AS ts_ms
FROM replica_keys ANTI JOIN latest USING (table_name, id) WHERE dirty
UNION ALL
SELECT table_name, id, 'no_replica_row', ts_ms
FROM latest ANTI JOIN replica_keys USING (table_name, id) WHERE op <> 'd'"""

RECONCILE_REPLICAS = (
    "WITH " + _latest(archived=f"batch < '{_RUN_LABEL}'") + _RECONCILED_ROWS
)

ARCHIVE_THEN_RECONCILE = (
    "WITH " + _latest(buffered=_UP_TO_HIGH_WATER_MARK) + _RECONCILED_ROWS
)

RECONCILE_WHILE_STREAMING = f"""
WITH {_latest(buffered=_UP_TO_HIGH_WATER_MARK)}, {MESSAGES}
SELECT table_name, id, {ALL_DATA_COLUMNS}, stream_ts, batch_ts FROM ({union_with_table_name(_reconcile_then_replicate_sql)})"""

REPORTS_ACROSS_SESSIONS = f"""
WITH {_latest(buffered=_UP_TO_HIGH_WATER_MARK)}, {MESSAGES}
{_view_summaries_sql("reconciled", _reconcile_sql)}
UNION ALL
{_view_summaries_sql("streamed", _reconcile_then_replicate_sql)}"""

_DEAL_EVENTS = "(SELECT * FROM latest WHERE table_name = 'deals')"

_DIFFERING_COLUMNS = ", ".join(
    f"if({name} IS DISTINCT FROM {json_field(DEALS, 'after', name)}, '{name}', NULL)"
    for name in DEALS.columns
)

REPLICA_DRIFT_AUDIT = f"""
WITH {_latest(buffered="true")},
compared AS (
    SELECT *, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing,
           CASE WHEN stream_ts IS NULL THEN if(op = 'd', NULL, 'missing_row')
                WHEN stream_ts > ts_ms THEN NULL
                WHEN op = 'd' THEN 'ghost_row'
                WHEN differing <> '' THEN 'wrong_values' END AS finding
    FROM {_DEAL_EVENTS} LEFT JOIN deals USING (id))
SELECT id, finding, ts_ms, stream_ts, if(finding = 'wrong_values', differing, NULL) AS differing_columns
FROM compared WHERE finding IS NOT NULL"""

REPLICA_FULL_REPAIR = f"""
WITH {_latest(buffered="true")}
SELECT deals.*, 'kept' AS action FROM deals LEFT JOIN {_DEAL_EVENTS} USING (id)
WHERE ts_ms IS NULL OR stream_ts > ts_ms
UNION ALL
SELECT id, {json_fields(DEALS, "after")}, coalesce(stream_ts, ts_ms), ts_ms,
       if(stream_ts IS NULL, 'inserted', 'updated')
FROM {_DEAL_EVENTS} LEFT JOIN deals USING (id)
WHERE op <> 'd' AND (stream_ts IS NULL OR stream_ts <= ts_ms)"""
