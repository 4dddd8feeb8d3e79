"""Publish source rows to the CDC topics for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from dealwake.catalog import TableSpec
from dealwake.functions.dates import dates_to_epoch_days
from dealwake.functions.envelopes import CREATE, SNAPSHOT_READ
from dealwake.operators.changes import to_change_messages
from dealwake.session import run_concurrently
from dealwake.sources.database import Database
from dealwake.stores.warehouse import Warehouse


def publish_snapshot(
    warehouse: Warehouse,
    ts_ms: int,
    tables: Sequence[TableSpec] | None = None,
    database: Database | None = None,
) -> None:
    """Start replication by publishing every row of ``tables`` as a snapshot read at ``ts_ms``, once per timestamp.

    Rows are read from ``database`` if provided, and otherwise from the warehouse's source tables.
    """

    def publish(table: TableSpec) -> None:
        if database:
            source_df = database.read(table.name).withColumns(
                dates_to_epoch_days(table)
            )
        else:
            source_df = warehouse.source_tables[table.name].read()
        messages_df = to_change_messages(source_df, table, SNAPSHOT_READ, ts_ms)
        warehouse.topics.publish(table.topic, f"snapshot-{ts_ms}", messages_df, ts_ms)

    run_concurrently(
        warehouse.spark,
        [partial(publish, table) for table in tables or warehouse.tables],
    )


def publish_loaded_rows(warehouse: Warehouse, ts_ms: int) -> None:
    """Publish create events for the rows of every unpublished load."""

    def publish(table: TableSpec) -> None:
        source = warehouse.source_tables[table.name]
        for path, size in source.appended_since(-1, source.snapshot()).items():
            messages_df = to_change_messages(
                source.scan({path: size}), table, CREATE, ts_ms
            )
            warehouse.topics.publish(
                table.topic, f"load-{path.rpartition('/')[2]}", messages_df, ts_ms
            )

    run_concurrently(
        warehouse.spark, [partial(publish, table) for table in warehouse.tables]
    )
