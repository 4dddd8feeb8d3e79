"""Avro topic consumers. The schema registry is reloaded every micro-batch, so schemas can be added at runtime."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec
from dealwake.functions.envelopes import DELETE
from dealwake.operators.changes import ARRIVAL_ORDER, MESSAGE_ID, filter_by_topics
from dealwake.operators.joins import lookup, union_by_name
from dealwake.operators.replication import VERSION, is_live
from dealwake.session import run_concurrently
from dealwake.sources.avro import UNKNOWN_SCHEMA, as_json_messages, decode_changes
from dealwake.sources.tables import MESSAGE_COLUMNS
from dealwake.stores.table import distinct
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.consumer import Consumer
from dealwake.workspace import cached, materialize, scratch_scope

# Loads the current schema registry as a DataFrame of schema_id and schema_text.
Registry = Callable[[], DataFrame]


class AvroToJsonAdapter(Consumer):
    """Adapts a JSON consumer, such as the buffer consumer, to an Avro topic, keeping its name and checkpoint."""

    def __init__(self, consumer: Consumer, registry: Registry) -> None:
        super().__init__(consumer.warehouse)
        self.name = consumer.name
        self._consumer = consumer
        self._registry = registry

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._consumer.process(
                self._consumer.prepare(as_json_messages(batch, self._registry())),
                batch_id,
            )


class AvroConsumer(Consumer):
    """Replicates one table from typed Avro records, and writes unusable messages unchanged to the dead-letter table.

    A message with an unregistered schema is *parked* for retry: :meth:`replay` applies it once the schema exists.
    """

    def __init__(
        self, warehouse: Warehouse, table: TableSpec, registry: Registry
    ) -> None:
        super().__init__(warehouse)
        self.name = f"avro_{table.name}"
        self.replica = warehouse.replicas[table.name]
        self.dead_letters = warehouse.dead_frames(self.name)
        self._registry = registry
        replay_schema = {name: MESSAGE_COLUMNS[name] for name in MESSAGE_ID} | {
            "id": "bigint",
            "applied_op": "string",
        }
        self._replayed = self._table("replayed", replay_schema, MESSAGE_ID, distinct)
        self.replica.create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_by_topics(stream, [self.replica.table]).where(
            "msg_value IS NOT NULL"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._decode(batch)) as decoded_df:
            writes = [
                partial(self.replica.apply, decoded_df.where("reason IS NULL")),
                partial(
                    self.dead_letters.upsert, decoded_df.where("reason <> 'unknown_op'")
                ),
            ]
            run_concurrently(self.spark, writes)

    def replay(self) -> Self:
        """Apply parked messages whose schema is now registered, without touching the topic or the checkpoint.

        Messages keep their original arrival order, so they never overwrite a later change. They are removed from
        the dead-letter table only after the replica write; those that prove unusable remain, with the new reason.
        """
        snapshot = self.dead_letters.snapshot()
        is_parked = F.col("reason").eqNullSafe(UNKNOWN_SCHEMA)
        dlq_df = self.dead_letters.read(snapshot)
        with scratch_scope(self.spark):
            decoded_df = materialize(
                self._decode(dlq_df.where(is_parked).select(*MESSAGE_COLUMNS))
            )
            resolved_df = decoded_df.where(~is_parked)
            if not resolved_df.isEmpty():
                self.replica.apply(resolved_df.where("reason IS NULL"))
                self._replayed.upsert(
                    resolved_df.selectExpr(
                        "*", "if(reason IS NULL, op, NULL) AS applied_op"
                    )
                )
                failed_df = dlq_df.where(~is_parked).union(
                    decoded_df.where("reason IS NOT NULL").select(dlq_df.columns)
                )
                self.dead_letters.commit(
                    self.dead_letters.stage(failed_df.distinct()),
                    replacing=snapshot.parts,
                )
        return self

    def parked_outcomes(self) -> DataFrame:
        """Return the outcome of every message ever parked, with the current replica row for its id, if any.

        The ``outcome`` is ``unusable``, ``superseded`` by a later message, ``deleted`` or ``upserted``.
        """
        parked_df = (
            self.dead_letters.read()
            .where(F.col("reason") == UNKNOWN_SCHEMA)
            .select(*MESSAGE_ID, "id")
        )
        joined_df = lookup(
            union_by_name([self._replayed.read(), parked_df]),
            self.replica.read(),
            "id",
            "left",
        )
        last_arrival = F.struct(*(f"{VERSION}.{name}" for name in ARRIVAL_ORDER))
        outcome = (
            F.when(F.isnull("applied_op"), "unusable")
            .when(last_arrival > F.struct(*ARRIVAL_ORDER), "superseded")
            .when(F.col("applied_op") == DELETE, "deleted")
            .otherwise("upserted")
        )
        live_cols = (
            F.when(is_live(), F.col(name)).alias(name)
            for name in (*self.replica.table.columns, "stream_ts")
        )
        return joined_df.select(*MESSAGE_ID, "id", outcome.alias("outcome"), *live_cols)

    def _decode(self, messages: DataFrame) -> DataFrame:
        return decode_changes(
            messages, self._registry(), self.replica.table.wire_columns
        )
