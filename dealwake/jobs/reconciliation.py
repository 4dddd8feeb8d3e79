"""Reconcile the stored replicas against the change event history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TIMESTAMP_COLUMNS
from dealwake.functions.keys import format_batch_label
from dealwake.jobs.archiving import archive_buffered_events
from dealwake.operators.archive import (
    get_buffered_events,
    filter_invalid_entries,
    get_latest_events,
    get_latest_typed_events,
    parse_archive_objects,
    filter_valid_events,
    get_typed_events,
)
from dealwake.operators.joins import filter_by_keys, union_by_name, union_tables
from dealwake.operators.reconcile import (
    get_corrected_records,
    get_dirty_rows,
    reconcile_rows,
    repair_records,
)
from dealwake.operators.replication import is_live
from dealwake.session import run_concurrently
from dealwake.stores.replica import Replica
from dealwake.stores.table import Snapshot, StoredTable
from dealwake.stores.warehouse import Warehouse
from dealwake.workspace import materialize, scratch_scope


class DailyRun:
    """Periodic job that archives and purges the buffer, then reconciles the replicas against the full archive.

    A run pins the buffer and replica snapshots when it is created. Consumers can keep running, because any
    later writes are treated as happening after the run. To retry after a failure at any step, create a new
    run with the same ``run_time``.
    """

    def __init__(self, warehouse: Warehouse, run_time: datetime) -> None:
        self._warehouse = warehouse
        self._run_time = run_time
        self._replicas = {
            name: replica.snapshot() for name, replica in warehouse.replicas.items()
        }
        self._buffer = warehouse.buffer.snapshot()

    def execute(
        self,
        objects: DataFrame | None = None,
        *,
        since: datetime | None = None,
        remove_deleted: bool = False,
    ) -> None:
        """Archive the buffer and, only if that succeeds, call :func:`reconcile` with the given arguments."""
        archive_buffered_events(self._warehouse, self._run_time, self._buffer)
        reconcile(
            self._warehouse,
            objects,
            since=since,
            remove_deleted=remove_deleted,
            pinned=self._replicas,
        )


def reconcile(
    warehouse: Warehouse,
    objects: DataFrame | None = None,
    *,
    since: datetime | None = None,
    before: datetime | None = None,
    remove_deleted: bool = False,
    pinned: Mapping[str, Snapshot] | None = None,
) -> None:
    """Compare each dirty replica row with its latest archived event and write the corrections.

    Events are read from the stored archive and from ``objects``, history objects that were not imported into it.
    Only batches in the range ``[since, before)`` are searched. Missed deletes are reported, and also applied if
    ``remove_deleted`` is set. See :func:`get_outcomes_table` for the outcome of each dirty row.
    """
    batch_filter = _batches_between(since, before)
    snapshots = pinned or {
        name: replica.snapshot() for name, replica in warehouse.replicas.items()
    }
    dirty_rows = {
        name: get_dirty_rows(replica.read(snapshots[name]).where(is_live()))
        for name, replica in warehouse.replicas.items()
    }
    with warehouse.writing(), scratch_scope(warehouse.spark):
        events = warehouse.archive.events().where(batch_filter)
        if objects is not None:
            events = union_by_name(
                [events, _load_history_events(warehouse, batch_filter, objects)]
            )
        latest_events = materialize(get_latest_events_for_tables(dirty_rows, events))

        def reconcile_table(name: str) -> None:
            replica = warehouse.replicas[name]
            table = replica.stored_spec(snapshots[name])
            reconciled = materialize(
                reconcile_rows(
                    dirty_rows[name], get_typed_events(latest_events, table), table
                )
            )
            writes = [
                partial(
                    replica.correct,
                    get_corrected_records(reconciled, remove_deleted=remove_deleted),
                ),
                partial(get_outcomes_table(warehouse, name).overwrite, reconciled),
            ]
            run_concurrently(warehouse.spark, writes)

        run_concurrently(
            warehouse.spark, [partial(reconcile_table, name) for name in dirty_rows]
        )


def get_latest_events_for_tables(
    tables: Mapping[str, DataFrame], events: DataFrame
) -> DataFrame:
    """Return the latest event for each row in ``tables``, filtering out other keys before aggregating."""
    return get_latest_events(
        filter_by_keys(
            events, union_tables({name: df.select("id") for name, df in tables.items()})
        )
    )


def _load_history_events(
    warehouse: Warehouse, batch_filter: Column, objects: DataFrame
) -> DataFrame:
    """Parse the history objects once, quarantine invalid entries and return the valid events."""
    parsed = materialize(
        parse_archive_objects(objects, warehouse.tables).where(batch_filter)
    )
    warehouse.unreadable_objects.append(filter_invalid_entries(parsed))
    return filter_valid_events(parsed)


def _batches_between(since: datetime | None, before: datetime | None) -> Column:
    since_filter = F.col("batch") >= format_batch_label(since) if since else F.lit(True)
    return (
        since_filter & (F.col("batch") < format_batch_label(before))
        if before
        else since_filter
    )


def get_outcomes_table(warehouse: Warehouse, table_name: str) -> StoredTable:
    """Return the table holding the ``id`` and ``outcome`` of each dirty row from the latest reconciliation."""
    path = warehouse.path("derived", "reconciliation", table_name)
    return StoredTable(warehouse.spark, path, {"id": "bigint", "outcome": "string"})


def _read_all_outcomes(warehouse: Warehouse) -> DataFrame:
    return union_tables(
        {
            name: get_outcomes_table(warehouse, name).read()
            for name in warehouse.replicas
        }
    )


def count_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count the dirty rows from the latest reconciliation by table and outcome."""
    return (
        _read_all_outcomes(warehouse)
        .groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def read_reconciled_rows(warehouse: Warehouse) -> DataFrame:
    """Return all replica rows with their outcomes from the latest reconciliation."""
    tables = warehouse.replica_rows()
    joined = {
        name: tables[name].join(
            get_outcomes_table(warehouse, name).read(), "id", "left"
        )
        for name in tables
    }
    return union_tables(joined, last=[*TIMESTAMP_COLUMNS, "outcome"]).fillna(
        {"outcome": "clean"}
    )


def read_all_events(warehouse: Warehouse) -> DataFrame:
    """Return all buffered and archived events. The buffer is read first so none are missed in a concurrent purge."""
    buffered = get_buffered_events(warehouse.buffer.read(), warehouse.tables)
    return warehouse.archive.events().unionByName(buffered)


def repair_replica(replica: Replica, events: DataFrame) -> DataFrame:
    """Backfill missed inserts, apply missed deletes and correct rows not flagged as dirty, in a single commit.

    Returns the ``id`` and ``action`` of each row overridden by the event history. Only rows that actually differ
    are written, so a rerun writes no rows.
    """
    snapshot = replica.snapshot()
    table = replica.stored_spec(snapshot)
    repaired = materialize(
        repair_records(
            replica.read(snapshot), get_latest_typed_events(events, table), table
        )
    )
    replica.correct(repaired.where("differs"))
    return repaired.select("id", "action")
