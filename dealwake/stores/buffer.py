"""Persistent buffer of change events waiting to be archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.functions.keys import (
    HIGH_WATER_MARK_KEY,
    build_event_key,
    parse_event_key,
)
from dealwake.operators.archive import get_high_water_mark
from dealwake.operators.changes import ARRIVAL_ORDER
from dealwake.operators.joins import last_per_key
from dealwake.stores.table import Snapshot, StoredTable

HIGH_WATER_MARK = "high_water_mark"

_COLUMNS = {
    "entry_key": "string",
    "entry_value": "string",
    "msg_offset": "bigint",
    "msg_partition": "int",
}


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    return last_per_key(entries, ["entry_key"], ARRIVAL_ORDER)


class ChangeBuffer(StoredTable):
    """Stores one envelope per table, id and timestamp, plus a timestamp high-water mark that purges never lower."""

    # Every purge rewrites the buffer as a single part, so compacting between purges is rarely worth the cost.
    max_parts = 1024

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _COLUMNS, ["entry_key"], _deduplicate_entries)

    def adopt(self, path: str) -> None:
        """Bootstrap the buffer and its high-water mark from a key-value store dump, unless the buffer exists."""
        self.create(path, {HIGH_WATER_MARK: get_high_water_mark(self.scan({path: 0}))})

    def mark(self, snapshot: Snapshot | None = None) -> int | None:
        """Return the high-water mark, or None if it has not been set."""
        return (snapshot or self.snapshot()).marks.get(HIGH_WATER_MARK)

    def add(self, messages: DataFrame, max_ts_ms: int) -> None:
        """Upsert routed messages and advance the high-water mark in a single commit."""
        key = build_event_key(F.col("table_name"), F.col("id"), F.col("ts_ms"))
        entries = messages.withColumns(
            {"entry_key": key, "entry_value": F.col("msg_value")}
        )
        self.upsert(entries, marks={HIGH_WATER_MARK: max_ts_ms})

    def entries(self) -> DataFrame:
        """Return the buffer as a key-value table, including the high-water mark entry."""
        snapshot = self.snapshot()
        entries = self.read(snapshot).select("entry_key", "entry_value")
        if self.mark(snapshot) is None:
            return entries
        high_water_mark_entry = self.spark.range(1).select(
            F.lit(HIGH_WATER_MARK_KEY), F.lit(str(self.mark(snapshot)))
        )
        return entries.where(F.col("entry_key") != HIGH_WATER_MARK_KEY).union(
            high_water_mark_entry
        )

    def streamed_events(self) -> DataFrame:
        """Return entries ingested from the stream, with ``table_name``, ``id`` and ``ts_ms`` parsed from the key."""
        key_fields = parse_event_key(F.col("entry_key"))
        streamed = self.read().where(F.col("msg_offset").isNotNull())
        return streamed.withColumns(key_fields).select(
            *key_fields, "entry_key", "entry_value"
        )

    def keep_only(self, retained_entries: DataFrame, of: Snapshot) -> None:
        """Replace the rows in snapshot ``of`` with ``retained_entries``, preserving entries committed after it."""
        if of.parts:
            self.commit(self.stage(retained_entries), replacing=of.parts)
