"""Queries that archive the change buffer and read the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwake.catalog import CRM_TABLES, DEALS
from dealwake.jobs.archiving import (
    archive_buffered_events,
    import_json_histories,
    purge_buffer,
)
from dealwake.operators import archive
from dealwake.plans.run_time import RUN_TIME
from dealwake.sources.objects import write_objects
from dealwake.sources.tables import read_for_parsing, read_table
from dealwake.stores.warehouse import Warehouse
from dealwake.workspace import materialize


def _read_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "archive_objects")


def _archive_new_batch(warehouse: Warehouse, data_dir: str) -> DataFrame:
    return warehouse.archive.entries(
        archive_buffered_events(warehouse.adopt_buffer(data_dir), RUN_TIME)
    )


def archive_buffer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive and purge the buffer up to its high-water mark, and return those entries with their history positions."""
    return archive.add_history_positions(
        _archive_new_batch(Warehouse(spark, root), data_dir)
    )


def key_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive the buffer, write the new batch as one JSON history file per row, and return the file fragments."""
    warehouse = Warehouse(spark, root)
    fragments = materialize(
        archive.build_history_fragments(_archive_new_batch(warehouse, data_dir))
    )
    write_objects(fragments, warehouse.new_output("histories"))
    return fragments


def purge_archived(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Purge already archived events from the buffer and return the remaining entries."""
    warehouse = Warehouse(spark, root).adopt_buffer(data_dir)
    purge_buffer(
        warehouse,
        archive.explode_history_entries(
            _read_archive_objects(spark, data_dir), CRM_TABLES
        ),
    )
    return warehouse.buffer.read().select("entry_key", "entry_value")


def archive_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flatten the per-row histories into an archive partitioned by batch and table, and return its events."""
    warehouse = Warehouse(spark, root)
    import_json_histories(warehouse, read_table(spark, data_dir, "archive_objects"))
    return warehouse.archive.events()


def unreadable_archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived object bodies and envelopes that reconciliation cannot use, with the reason for each."""
    return archive.filter_invalid_entries(
        archive.parse_archive_objects(
            _read_archive_objects(spark, data_dir), CRM_TABLES
        )
    )


def archive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive batches with their timestamps and sizes, ranked newest first."""
    return archive.list_batches(
        read_table(spark, data_dir, "archive_objects"), CRM_TABLES
    )


def batch_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deal to the latest batch archived strictly before its last streamed change."""
    deals = read_table(spark, data_dir, "deals").select("id", "stream_ts")
    histories = archive.filter_history_objects(
        read_table(spark, data_dir, "archive_objects"), CRM_TABLES
    )
    return archive.join_preceding_batch(deals, "stream_ts", histories)


def latest_archived_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known state of each deal, using only the archive."""
    return archive.get_last_known_rows(
        archive.get_archived_events(_read_archive_objects(spark, data_dir), [DEALS]),
        DEALS,
    )
