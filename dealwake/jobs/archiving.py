"""Archive events from the buffer or from per-row histories in an object store."""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.functions.keys import format_batch_label
from dealwake.operators.archive import (
    split_at_high_water_mark,
    filter_invalid_entries,
    validate_envelopes,
    parse_archive_objects,
    filter_valid_events,
    exclude_archived_entries,
)
from dealwake.session import get_shuffle_partitions
from dealwake.stores.table import CommitConflict, Snapshot
from dealwake.stores.warehouse import Warehouse
from dealwake.workspace import cached

logger = logging.getLogger(__name__)


def archive_buffered_events(
    warehouse: Warehouse, run_time: datetime, snapshot: Snapshot | None = None
) -> str:
    """Move buffered events up to the high-water mark into a new archive batch, and return its label.

    The high-water mark and entries are read from one buffer version: ``snapshot``, or the latest by default.
    Events written later stay buffered, even if their timestamps are below the mark. The buffer is purged after
    the archive write. If the batch already exists, a retry purges only the entries it contains.
    """
    buffer = warehouse.buffer
    archive = warehouse.archive
    label = format_batch_label(run_time)
    if not archive.has_batch(label):
        snapshot = snapshot or buffer.snapshot()
        to_archive_df, remaining_df = split_at_high_water_mark(
            buffer.read(snapshot), warehouse.tables, buffer.mark(snapshot)
        )
        is_new = archive.write(
            validate_envelopes(to_archive_df).withColumn("batch", F.lit(label))
        )
        logger.info(
            "Archived the events up to %s as batch %s", buffer.mark(snapshot), label
        )
        # Purge as on a retry if another run committed this label first or the stream compacted the snapshot's files.
        if is_new:
            with suppress(CommitConflict):
                buffer.keep_only(remaining_df, of=snapshot)
                return label
    purge_buffer(warehouse, archive.entries(label))
    return label


def purge_buffer(warehouse: Warehouse, archived_df: DataFrame) -> None:
    """Delete only the buffer entries that appear in ``archived_df`` with an identical payload."""
    snapshot = warehouse.buffer.snapshot()
    remaining_df = exclude_archived_entries(
        warehouse.buffer.read(snapshot), archived_df, warehouse.tables
    )
    warehouse.buffer.keep_only(remaining_df, of=snapshot)


def import_json_histories(warehouse: Warehouse, objects_df: DataFrame) -> None:
    """Flatten per-row JSON histories into the archive, and quarantine invalid object bodies and envelopes.

    Range partitioning by path keeps a small batch in one file and distributes a large one across many tasks.
    """
    partitioned_df = objects_df.repartitionByRange(
        get_shuffle_partitions(warehouse.spark), "object_path"
    )
    with cached(parse_archive_objects(partitioned_df, warehouse.tables)) as parsed_df:
        warehouse.unreadable_objects.upsert(filter_invalid_entries(parsed_df))
        warehouse.archive.write(filter_valid_events(parsed_df))
