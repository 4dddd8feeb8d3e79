"""Versioned replica records that can be merged in any order.

Besides ``id``, the data columns, ``stream_ts`` (last streamed change) and ``batch_ts`` (last reconciled
change), a record carries a version: the arrival position of the change that produced it, and a revision
that every later correction increments. The highest version wins. ``batch_ts`` is versioned separately,
because upserts leave it unchanged while deletes and corrections set it.

Merging is therefore commutative, associative and idempotent. Replayed batches and duplicates have no effect,
and the stream and the daily job can write the same replica without locks: a correction is superseded by any
later change to its row, exactly as if it had been applied first. Deleted rows are kept as tombstones, so that
a redelivered old message cannot restore them. Rows imported from elsewhere have null versions, which sort lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import quoted
from dealwake.functions.envelopes import DELETE
from dealwake.operators.joins import lookup

DELETED = "_deleted"
VERSION = "_version"
BATCH_VERSION = "_batch_version"

_VERSION_TYPE = "struct<msg_offset: bigint, msg_partition: int, revision: int>"
METADATA_COLUMNS = {
    DELETED: "boolean",
    VERSION: _VERSION_TYPE,
    BATCH_VERSION: _VERSION_TYPE,
}

_LATEST_BATCH_TS = f"max(struct({BATCH_VERSION}, batch_ts))"


def is_live() -> Column:
    """Return a predicate that is true for records that are not tombstones."""
    return F.expr(f"{DELETED} IS NOT TRUE")


def get_live_rows(records: DataFrame) -> DataFrame:
    """Return the current table rows from merged records, dropping tombstones and metadata columns."""
    return records.where(is_live()).drop(*METADATA_COLUMNS)


def to_change_records(changes: DataFrame) -> DataFrame:
    """Convert each change to a record: an upsert replaces all data columns, a delete also clears ``batch_ts``."""
    version = "struct(msg_offset, msg_partition, 0 AS revision)"
    return changes.selectExpr(
        "id",
        "after.*",
        "ts_ms AS stream_ts",
        "CAST(NULL AS bigint) AS batch_ts",
        f"op = '{DELETE}' AS {DELETED}",
        f"{version} AS {VERSION}",
        f"if(op = '{DELETE}', {version}, NULL) AS {BATCH_VERSION}",
    )


def to_correction_records(corrected: DataFrame) -> DataFrame:
    """Assign corrected records the next revision of the version they were read at."""
    next_revision = f"coalesce({VERSION}.revision, 0) + 1 AS revision"
    next_version = F.expr(
        f"struct({VERSION}.msg_offset, {VERSION}.msg_partition, {next_revision})"
    )
    return corrected.withColumns({VERSION: next_version, BATCH_VERSION: next_version})


def merge_records(records: DataFrame) -> DataFrame:
    """Merge records into one per id. A hot id is reduced on the map side, before the shuffle."""
    row_columns = ", ".join(
        quoted(name)
        for name in records.columns
        if name not in ("id", "batch_ts", BATCH_VERSION)
    )
    merged = records.groupBy("id").agg(
        F.expr(f"max_by(struct({row_columns}), struct({VERSION}, batch_ts)) AS _row"),
        F.expr(f"{_LATEST_BATCH_TS} AS _batch"),
    )
    return merged.selectExpr("id", "_row.*", "_batch.*").selectExpr(
        *map(quoted, records.columns)
    )


def merge_few_records(records: DataFrame) -> DataFrame:
    """Merge like :func:`merge_records`, for inputs with few records per id, such as a union of merged batches.

    A window has no map-side aggregation, but it lets Spark prune columns: a report shuffles
    only those that it reads.
    """
    window_spec = f"PARTITION BY id ORDER BY {VERSION} DESC, batch_ts DESC"
    ranked = records.selectExpr(
        f"* EXCEPT ({BATCH_VERSION}, batch_ts)",
        f"lag(id) OVER ({window_spec}) IS NULL AS _is_newest",
        f"{_LATEST_BATCH_TS} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _batch",
    )
    return (
        ranked.where("_is_newest")
        .selectExpr("*", "_batch.*")
        .selectExpr(*map(quoted, records.columns))
    )


def prune_superseded_records(records: DataFrame) -> DataFrame:
    """Drop superseded records without merging the rest, for a table that may still be truncated.

    A truncate invalidates changes by timestamp. If it invalidates a row's last arrival, an earlier arrival with a
    later timestamp becomes current again, so those records have to be retained too.
    """
    latest = merge_records(records).select(
        "id",
        F.col("stream_ts").alias("_floor"),
        F.struct(BATCH_VERSION, "batch_ts").alias("_batch"),
    )
    sets_batch_ts = F.col(BATCH_VERSION).isNotNull() | F.col("batch_ts").isNotNull()
    has_latest_batch_ts = sets_batch_ts & (
        F.struct(BATCH_VERSION, "batch_ts") == F.col("_batch")
    )
    retained = lookup(records, latest, "id").where(
        (F.col("stream_ts") >= F.col("_floor")) | has_latest_batch_ts
    )
    return retained.drop("_floor", "_batch").distinct()
