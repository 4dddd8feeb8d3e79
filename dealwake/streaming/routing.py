"""Consumers that route one stream to multiple output tables."""

from __future__ import annotations

import hashlib
import re
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec
from dealwake.operators.changes import (
    ARRIVAL_ORDER,
    MESSAGE_ID,
    select_table_changes,
    route_messages,
)
from dealwake.operators.joins import union_by_name
from dealwake.session import run_concurrently
from dealwake.sources.files import Folder
from dealwake.sources.tables import MESSAGE_COLUMNS, empty_table
from dealwake.stores.table import StoredTable, distinct
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.consumer import Consumer
from dealwake.streaming.replication import is_rejected, without_spent_text
from dealwake.workspace import cached


class MessageRouter(Consumer):
    """Writes each table's typed changes to its own output, and rejected messages to the dead-letter table.

    ``routes`` records the routing outcome of every message, including ignored ones and those from unknown topics.
    """

    name = "router"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        route_schema = {name: MESSAGE_COLUMNS[name] for name in MESSAGE_ID} | {
            "table_name": "string",
            "action": "string",
        }
        self.routes = self._table("routes", route_schema, MESSAGE_ID, distinct)
        self.outputs = {table.name: self._output(table) for table in warehouse.tables}
        self.dead_letters = warehouse.dead_letters(self.name)

    def _output(self, table: TableSpec) -> StoredTable:
        position_columns = {name: MESSAGE_COLUMNS[name] for name in ARRIVAL_ORDER}
        columns = position_columns | {
            "id": "bigint",
            "op": "string",
            "ts_ms": "bigint",
            "after": table.image_type,
        }
        return self._table(f"changes/{table.name}", columns, ARRIVAL_ORDER, distinct)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return without_spent_text(route_messages(stream, self.warehouse.tables))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Populate the cache first, or the concurrent writes would parse the same messages on several executors.
            self.routes.upsert(batch)
            writes = {self.dead_letters: batch.where(is_rejected())}
            writes |= {
                self.outputs[table.name]: select_table_changes(batch, table)
                for table in self.warehouse.tables
            }
            run_concurrently(
                self.spark,
                [partial(output.upsert, df) for output, df in writes.items()],
            )


_AGGREGATE_COLUMNS = {
    "aggregate_type": "string",
    "aggregate_id": "string",
    "last_event_id": "bigint",
    "event_count": "bigint",
    "payload": "string",
    "deleted": "boolean",
}
_AGGREGATE_KEY = ("aggregate_type", "aggregate_id")
_SHARED_FOLDER = "other_types"
_DIGEST_CHARS = 32


def _aggregate_events(events: DataFrame) -> DataFrame:
    aggregated = events.groupBy(*_AGGREGATE_KEY).agg(
        F.max_by(
            F.struct("last_event_id", "payload", "deleted"), "last_event_id"
        ).alias("last"),
        F.sum("event_count").alias("event_count"),
    )
    return aggregated.select(*_AGGREGATE_KEY, "last.*", "event_count").select(
        *_AGGREGATE_COLUMNS
    )


def _type_digest() -> Column:
    return F.substring(F.sha2("aggregate_type", 256), 1, _DIGEST_CHARS)


def _folder_name_for_type(aggregate_type: str) -> str:
    """Build a folder name from a sanitized prefix and a hash of the full type, since types are arbitrary text."""
    prefix = re.sub(r"[^A-Za-z0-9]", "", aggregate_type)[:40]
    return f"{prefix}-{hashlib.sha256(aggregate_type.encode()).hexdigest()[:_DIGEST_CHARS]}"


class OutboxConsumer(Consumer):
    """Replays an outbox table into one table per aggregate type, keeping the state with the highest event id.

    Once ``max_tables`` types have a table, further types share one overflow table, so a source with unbounded type
    cardinality neither loses events nor triggers a job per type. Keep ``max_tables`` constant across runs.

    Event counts are additive, so each table commits the batch id along with its rows and skips replayed batches.
    """

    name = "outbox"

    def __init__(self, warehouse: Warehouse, max_tables: int = 100) -> None:
        super().__init__(warehouse)
        self._max_tables = max_tables
        self._root = Folder(self.spark, warehouse.path("derived", self.name))

    def table_of(self, aggregate_type: str) -> StoredTable:
        """Return the dedicated table for an aggregate type, or the shared table if it has none."""
        folder = _folder_name_for_type(aggregate_type)
        return self._stored(folder if self._root.exists(folder) else _SHARED_FOLDER)

    def _stored(self, folder: str) -> StoredTable:
        return self._table(
            folder, _AGGREGATE_COLUMNS, _AGGREGATE_KEY, _aggregate_events
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(
            F.col("event_type").isin("created", "updated", "deleted")
        ).select(
            "aggregate_type",
            "aggregate_id",
            F.col("id").alias("last_event_id"),
            F.lit(1).alias("event_count"),
            "payload",
            (F.col("event_type") == "deleted").alias("deleted"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def upsert_events(folder: str, predicate: Column) -> None:
            table = self._stored(folder)
            if batch_id > table.snapshot().marks.get("last_batch", -1):
                table.upsert(batch.where(predicate), marks={"last_batch": batch_id})

        with cached(batch):
            run_concurrently(
                self.spark,
                [
                    partial(upsert_events, *route)
                    for route in self._routes(batch).items()
                ],
            )

    def _routes(self, batch: DataFrame) -> dict[str, Column]:
        """Map each folder to its event filter. New types get tables in sorted order, so replays route identically."""
        digests = [
            name[-_DIGEST_CHARS:]
            for name in self._root.children()
            if name != _SHARED_FOLDER
        ]
        free_slots = max(self._max_tables - len(digests), 0)
        types = (
            batch.select("aggregate_type")
            .distinct()
            .withColumn("is_new", ~_type_digest().isin(digests))
        )
        type_rows = types.orderBy("is_new", "aggregate_type").take(
            len(digests) + free_slots + 1
        )
        dedicated_types = [
            row.aggregate_type
            for row in type_rows[
                : sum(not row.is_new for row in type_rows) + free_slots
            ]
        ]
        routes = {
            _folder_name_for_type(name): F.col("aggregate_type") == name
            for name in dedicated_types
        }
        if len(type_rows) > len(dedicated_types):
            routes[_SHARED_FOLDER] = ~F.col("aggregate_type").isin(dedicated_types)
        return routes

    def aggregates(self) -> DataFrame:
        """Return every aggregate whose latest event is not a delete."""
        tables = (self._stored(name).read() for name in self._root.children())
        all_aggregates = union_by_name(
            [empty_table(self.spark, _AGGREGATE_COLUMNS), *tables]
        )
        return all_aggregates.where(~F.col("deleted")).drop("deleted")
