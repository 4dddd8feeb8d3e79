"""Common table expressions and column lists shared by the DuckDB queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from dealwake.catalog import CRM_TABLES, DEALS, TableSpec

TABLE_NAMES = "|".join(table.name for table in CRM_TABLES)
ALL_DATA_COLUMNS = ", ".join(
    dict.fromkeys(name for table in CRM_TABLES for name in table.columns)
)
DEAL_COLUMNS = ", ".join(DEALS.columns)
LAST_ARRIVAL_FIRST = "msg_offset DESC, msg_partition DESC"
TOTAL_REVENUE = "CAST(sum(close_value) AS DECIMAL(30,2)) AS total_revenue"


def as_date(epoch_day: str) -> str:
    return f"(DATE '1970-01-01' + {epoch_day})"


def json_field(table: TableSpec, image: str, name: str, *, dates: bool = False) -> str:
    """Return SQL that extracts a typed field from a JSON row image. ``dates`` converts epoch days to dates."""
    expr = f"CAST({image} ->> '{name}' AS {table.wire_columns[name]})"
    return as_date(expr) if dates and name in table.date_columns else expr


def json_fields(table: TableSpec, image: str, *, dates: bool = False) -> str:
    return ", ".join(
        f"{json_field(table, image, name, dates=dates)} AS {name}"
        for name in table.columns
    )


def union_per_table(
    build_query: Callable[[TableSpec], str], tables: Sequence[TableSpec] = CRM_TABLES
) -> str:
    """Build one query per table and union them by column name."""
    return "\nUNION ALL BY NAME\n".join(f"({build_query(table)})" for table in tables)


def union_with_table_name(
    build_query: Callable[[TableSpec], str], tables: Sequence[TableSpec] = CRM_TABLES
) -> str:
    """Like :func:`union_per_table`, but prepend a ``table_name`` column."""
    return union_per_table(
        lambda table: f"SELECT '{table.name}' AS table_name, * FROM ({build_query(table)})",
        tables,
    )


def with_envelope_fields(source: str, json_column: str) -> str:
    """Return SQL that adds the envelope fields parsed from ``json_column`` and a ``usable`` flag to ``source``."""
    return f"""
    SELECT * EXCLUDE (parsed), parsed ->> 'op' AS op, TRY_CAST(parsed ->> 'ts_ms' AS BIGINT) AS ts_ms,
           parsed ->> 'before' AS before, parsed ->> 'after' AS after,
           coalesce(ts_ms IS NOT NULL AND (op = 'd' OR op IN ('c', 'u', 'r') AND after IS NOT NULL), false) AS usable
    FROM (SELECT *, CASE WHEN json_valid({json_column}) THEN {json_column} END AS parsed FROM {source})"""


MESSAGES = f"""
messages AS (
    SELECT *, regexp_extract(topic, '[^.]*$') AS table_name,
           regexp_full_match(topic, 'crm[.]raw[.]({TABLE_NAMES})') AS on_replica_topic,
           TRY_CAST((CASE WHEN json_valid(msg_key) THEN msg_key END) ->> 'id' AS BIGINT) AS id
    FROM ({with_envelope_fields("(SELECT DISTINCT * FROM change_messages)", "msg_value")})),
changes AS (SELECT * FROM messages WHERE on_replica_topic AND id IS NOT NULL AND usable),
deal_changes AS (SELECT * FROM changes WHERE table_name = 'deals')"""

_NUMBER_PATTERN = "(0|[1-9][0-9]{0,17})"

BUFFER = f"""
mark AS (
    SELECT max(TRY_CAST(entry_value AS BIGINT)) AS mark FROM change_buffer
    WHERE entry_key = 'crm:last_ts_ms' AND regexp_full_match(entry_value, '-?[0-9]+')),
buffer_entries AS (
    SELECT entry_key, split_part(entry_key, ':', 2) AS table_name,
           TRY_CAST(split_part(entry_key, ':', 3) AS BIGINT) AS id,
           TRY_CAST(split_part(entry_key, ':', 4) AS BIGINT) AS stamp, entry_value AS envelope
    FROM change_buffer WHERE regexp_full_match(entry_key, 'crm:({TABLE_NAMES}):{_NUMBER_PATTERN}:{_NUMBER_PATTERN}')),
buffered_events AS (SELECT * FROM ({with_envelope_fields("buffer_entries", "envelope")}) WHERE usable)"""

ARCHIVE = f"""
objects AS (
    SELECT *, split_part(object_path, '/', 1) AS batch, split_part(object_path, '/', 2) AS table_name,
           TRY_CAST(regexp_extract(object_path, '([0-9]+)[.]json', 1) AS BIGINT) AS id,
           try_strptime(batch, '%Y_%m_%d_%H_%M_%S') AS batch_time
    FROM archive_objects
    WHERE regexp_full_match(object_path, '[0-9]{{4}}(_[0-9]{{2}}){{5}}/({TABLE_NAMES})/{_NUMBER_PATTERN}[.]json')
      AND batch_time IS NOT NULL),
archive_entries AS (
    SELECT * EXCLUDE (entry), entry.key AS stamp, entry.value AS envelope
    FROM (SELECT object_path, batch, table_name, id,
                 unnest(map_entries(CAST(TRY_CAST(body AS JSON) AS MAP(VARCHAR, VARCHAR)))) AS entry
          FROM objects)),
archived_events AS (SELECT * FROM ({with_envelope_fields("archive_entries", "envelope")}) WHERE usable)"""


def named(table: TableSpec, source: str | None = None) -> str:
    """Return SQL that keeps the row with the highest id for each non-null natural key."""
    natural_key = table.natural_key
    return f"""(
    SELECT * EXCLUDE (id, stream_ts, batch_ts) FROM {source or table.name} WHERE {natural_key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {natural_key} ORDER BY id DESC) = 1)"""


def replicated(table: TableSpec, start: str | None = None) -> str:
    """Return SQL that applies all of the table's ``changes`` to its replica, or to ``start`` if given."""
    start = start or table.name
    table_changes = f"(SELECT * FROM changes WHERE table_name = '{table.name}')"
    return f"""(
    SELECT * FROM {start} WHERE id NOT IN (SELECT id FROM {table_changes})
    UNION ALL
    SELECT id, {json_fields(table, "after")}, ts_ms, CASE WHEN NOT ever_deleted THEN batch_ts END
    FROM (SELECT id, op, ts_ms, after, bool_or(op = 'd') OVER (PARTITION BY id) AS ever_deleted FROM {table_changes}
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LAST_ARRIVAL_FIRST}) = 1)
    LEFT JOIN (SELECT id, batch_ts FROM {start}) USING (id)
    WHERE op <> 'd')"""


REPLICA_KEYS = f"""
replica_keys AS (
    SELECT *, batch_ts IS NULL OR batch_ts < stream_ts AS dirty
    FROM ({union_with_table_name(lambda table: f"SELECT id, stream_ts, batch_ts FROM {table.name}")}))"""
