"""Derive an outbox table from the CDC topics, so the source database does not have to maintain one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec
from dealwake.functions.envelopes import DELETE, UPDATE, build_key_json
from dealwake.operators.changes import (
    ARRIVAL_ORDER,
    affected_image,
    is_change,
    filter_by_topics,
    route_messages,
)
from dealwake.operators.schema import UNTYPED_IMAGE
from dealwake.operators.timeline import number_rows
from dealwake.sources.tables import INPUT_TABLES
from dealwake.stores.table import StoredTable
from dealwake.stores.warehouse import Warehouse
from dealwake.workspace import materialize, scratch_scope

_COLUMNS = INPUT_TABLES["outbox"] | {"msg_partition": "int", "msg_offset": "bigint"}


def write_outbox(warehouse: Warehouse, messages: DataFrame) -> StoredTable:
    """Write deduplicated change events, numbered by timestamp, then table (parents first), then arrival order.

    A late-arriving change shifts all subsequent ids, so each run overwrites the whole table.
    """
    outbox = StoredTable(
        warehouse.spark, warehouse.path("derived", "ordered_outbox"), _COLUMNS
    )
    with scratch_scope(warehouse.spark):
        events = materialize(_deduplicate_events(messages, warehouse.tables))
        numbered = number_rows(
            events, "id", [], ["ts_ms", "table_place", *ARRIVAL_ORDER]
        )
        outbox.overwrite(numbered.withColumn("created_at", F.timestamp_millis("ts_ms")))
    return outbox


def _deduplicate_events(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Deduplicate changes by table, row id and message value, keeping the first to arrive."""
    routed = route_messages(
        filter_by_topics(messages, tables),
        tables,
        before=True,
        image_type=UNTYPED_IMAGE,
    )
    envelope = F.coalesce(*(F.col("envelopes")[table.name] for table in tables))
    changes = routed.where(is_change()).withColumns(
        {"before": envelope["before"], "after": envelope["after"]}
    )
    event_type = F.expr(
        f"CASE op WHEN '{UPDATE}' THEN 'updated' WHEN '{DELETE}' THEN 'deleted' ELSE 'created' END"
    )
    payload = F.coalesce(F.to_json(affected_image()), build_key_json())
    event = F.struct(
        *ARRIVAL_ORDER,
        "ts_ms",
        event_type.alias("event_type"),
        payload.alias("payload"),
    )
    first_events = changes.groupBy(
        "table_name", "id", F.unhex(F.sha2("msg_value", 256))
    ).agg(F.min(event).alias("event"))
    return first_events.select(
        F.col("table_name").alias("aggregate_type"),
        F.col("id").cast("string").alias("aggregate_id"),
        F.array_position(
            F.lit([table.name for table in tables]), F.col("table_name")
        ).alias("table_place"),
        "event.*",
    )
