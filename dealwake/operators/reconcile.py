"""Reconcile a replica against archived change events.

``latest_events`` always has one row per id, as returned by :func:`dealwake.operators.archive.get_latest_typed_events`.
The replica is unique on id as well, so none of these joins can be skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec, literal, quoted
from dealwake.functions.envelopes import DELETE
from dealwake.operators.replication import DELETED, is_live

# A row is dirty (needs reconciliation) if it was never reconciled or has changed since its last reconciliation.
_IS_DIRTY = "(batch_ts IS NULL OR batch_ts < stream_ts)"

_IS_REWRITTEN = "outcome IN ('confirmed', 'repaired')"

_EVENT_COLUMNS = ("batch", "ts_ms", "op", "after")


def get_dirty_rows(replica: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the rows that need reconciliation. A ``limit`` keeps the lowest ids, so the result is deterministic."""
    dirty_rows = replica.where(_IS_DIRTY)
    return dirty_rows if limit is None else dirty_rows.orderBy("id").limit(limit)


def summarize_backlog(replica: DataFrame) -> DataFrame:
    """Return a single row with the replica's row count and reconciliation backlog metrics."""
    return replica.selectExpr(
        "count(*) AS row_count",
        f"count_if({_IS_DIRTY}) AS dirty_count",
        "count_if(batch_ts IS NULL) AS never_reconciled",
        f"min(stream_ts) FILTER (WHERE {_IS_DIRTY}) AS oldest_dirty_ts",
    )


def _apply_event(
    rows: DataFrame, table: TableSpec, condition: str = "true"
) -> DataFrame:
    """Where ``condition`` holds, overwrite ``batch_ts`` and all data columns from the event, including nulls."""
    event_values = {name: f"after.{quoted(name)}" for name in table.columns} | {
        "batch_ts": "ts_ms"
    }
    column_updates = {
        name: F.expr(f"if({condition}, {new_value}, {quoted(name)})")
        for name, new_value in event_values.items()
    }
    return rows.withColumns(column_updates).drop(*_EVENT_COLUMNS)


def _differing_columns(table: TableSpec) -> Column:
    """Return the comma-separated names, in table order, of the columns that differ between row and event."""
    diff_exprs = (
        f"if({quoted(name)} <=> after.{quoted(name)}, NULL, {literal(name)})"
        for name in table.columns
    )
    return F.concat_ws(",", *map(F.expr, diff_exprs))


def reconcile_rows(
    replica: DataFrame, latest_events: DataFrame, table: TableSpec
) -> DataFrame:
    """Conditionally merge each row with its latest event and add the first ``outcome`` that applies:

    * ``clean``: the row does not need reconciliation.
    * ``no_archive``: it has no event.
    * ``stale``: the stream has already applied a change newer than the event.
    * ``deleted``: the event is a delete that the replica missed.
    * ``confirmed`` (equal timestamps) or ``repaired``: the row takes the event's after image and timestamp.

    No row is added or removed, and ``stream_ts`` never changes.
    """
    outcome = F.expr(f"""
        CASE WHEN NOT {_IS_DIRTY} THEN 'clean'
             WHEN ts_ms IS NULL THEN 'no_archive'
             WHEN stream_ts > ts_ms THEN 'stale'
             WHEN op = '{DELETE}' THEN 'deleted'
             WHEN stream_ts = ts_ms THEN 'confirmed'
             ELSE 'repaired' END""")
    return _apply_event(
        replica.join(latest_events, "id", "left").withColumn("outcome", outcome),
        table,
        _IS_REWRITTEN,
    )


def get_corrected_records(reconciled: DataFrame, *, remove_deleted: bool) -> DataFrame:
    """Return the records to write back: rewritten rows and, with ``remove_deleted``, a tombstone per missed delete."""
    flagged = reconciled.withColumn(
        DELETED, F.lit(remove_deleted) & (F.col("outcome") == "deleted")
    )
    return flagged.where(f"{_IS_REWRITTEN} OR {DELETED}")


def find_unmatched_keys(replica_keys: DataFrame, events: DataFrame) -> DataFrame:
    """Find keys that cannot be reconciled: dirty rows without events, and live events without a replica row.

    ``replica_keys`` holds ``table_name``, ``id``, ``stream_ts`` and ``batch_ts`` for every replica row.
    """
    latest_per_key = events.groupBy("table_name", "id").agg(
        F.max(F.struct("ts_ms", "batch", "op")).alias("event")
    )
    has_row = F.col("stream_ts").isNotNull()
    reason = F.when(
        has_row & F.expr(_IS_DIRTY) & F.col("event").isNull(), "no_archive"
    ).when(~has_row & (F.col("event.op") != DELETE), "no_replica_row")
    compared = replica_keys.join(latest_per_key, ["table_name", "id"], "full").select(
        "table_name",
        "id",
        reason.alias("reason"),
        F.coalesce("event.ts_ms", "stream_ts").alias("ts_ms"),
    )
    return compared.where(F.col("reason").isNotNull())


def audit_drift(
    replica: DataFrame, latest_events: DataFrame, table: TableSpec
) -> DataFrame:
    """Report replica drift from the archive, including clean rows: missing rows, missed deletes and wrong values."""
    has_row = F.col("stream_ts").isNotNull()
    is_delete = F.col("op") == DELETE
    compared = (
        latest_events.join(replica, "id", "left")
        .where(~has_row | (F.col("stream_ts") <= F.col("ts_ms")))
        .withColumn(
            "differing_columns", F.when(has_row & ~is_delete, _differing_columns(table))
        )
    )
    finding = (
        F.when(~has_row & ~is_delete, "missing_row")
        .when(has_row & is_delete, "ghost_row")
        .when(F.col("differing_columns") != "", "wrong_values")
    )
    findings = compared.select(
        "id", finding.alias("finding"), "ts_ms", "stream_ts", "differing_columns"
    )
    return findings.where(F.col("finding").isNotNull())


def repair_records(
    records: DataFrame, latest_events: DataFrame, table: TableSpec
) -> DataFrame:
    """Return records rebuilt from their latest archived events, whether or not they are dirty.

    ``action`` is ``inserted``, ``updated`` or ``removed``, and ``differs`` indicates whether the stored record
    changes. A record whose ``stream_ts`` is newer than its event is excluded. This also applies to tombstones,
    so a row that the stream has since deleted is not restored.
    """
    has_row = F.col("stream_ts").isNotNull() & is_live()
    is_delete = F.col("op") == DELETE
    is_event_current = F.col("stream_ts").isNull() | (
        F.col("stream_ts") <= F.col("ts_ms")
    )
    is_unchanged = (
        has_row
        & ~is_delete
        & (_differing_columns(table) == "")
        & F.col("batch_ts").eqNullSafe(F.col("ts_ms"))
    )
    column_updates = {
        "action": F.when(is_delete, "removed")
        .when(has_row, "updated")
        .otherwise("inserted"),
        "differs": ~is_unchanged,
        "stream_ts": F.when(has_row & ~is_delete, F.col("stream_ts")).otherwise(
            F.col("ts_ms")
        ),
        DELETED: is_delete,
    }
    affected = latest_events.join(records, "id", "left").where(
        is_event_current & (has_row | ~is_delete)
    )
    return _apply_event(affected.withColumns(column_updates), table)
