"""Queries that audit and reconcile the replicas against the archive and the buffer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwake.catalog import CRM_TABLES, DEALS, TIMESTAMP_COLUMNS
from dealwake.jobs.publishing import LiveViews, summarize_views
from dealwake.jobs.reconciliation import (
    DailyRun,
    reconcile,
    read_reconciled_rows,
    repair_replica,
)
from dealwake.operators import archive
from dealwake.operators import reconcile as checks
from dealwake.operators.joins import union_tables
from dealwake.plans.run_time import RUN_TIME
from dealwake.session import create_isolated_session
from dealwake.sources.tables import (
    read_for_parsing,
    read_replicas,
    read_table,
    stream_backlog,
)
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.consumer import await_all
from dealwake.streaming.replication import ReplicaConsumer, fan_out


def _read_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "archive_objects")


def _read_replica_timestamps(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        name: df.select("id", *TIMESTAMP_COLUMNS)
        for name, df in read_replicas(spark, data_dir).items()
    }


def _read_recorded_deal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    buffered_events = archive.get_buffered_events(
        read_table(spark, data_dir, "change_buffer"), [DEALS]
    )
    return archive.get_archived_events(
        _read_archive_objects(spark, data_dir), [DEALS]
    ).unionByName(buffered_events)


def dirty_rows(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the replica rows pending reconciliation, optionally only the lowest ``limit`` ids per table."""
    return union_tables(
        {
            name: checks.get_dirty_rows(df, limit)
            for name, df in _read_replica_timestamps(spark, data_dir).items()
        }
    )


def replica_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replica's row count and reconciliation backlog."""
    return union_tables(
        {
            name: checks.summarize_backlog(df)
            for name, df in read_replicas(spark, data_dir).items()
        }
    )


def newest_batch_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch containing the history of each dirty row."""
    objects = read_table(spark, data_dir, "archive_objects")
    return archive.get_latest_histories(
        dirty_rows(spark, data_dir), objects, CRM_TABLES
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dirty rows missing from the archive and archived rows missing from their replica."""
    events = archive.get_archived_events(
        _read_archive_objects(spark, data_dir), CRM_TABLES
    )
    return checks.find_unmatched_keys(
        union_tables(_read_replica_timestamps(spark, data_dir)), events
    )


def reconcile_replicas(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile dirty rows against batches archived before the run time, and return every row with its outcome."""
    warehouse = Warehouse(spark, root).adopt_replicas(data_dir)
    reconcile(warehouse, _read_archive_objects(spark, data_dir), before=RUN_TIME)
    return read_reconciled_rows(warehouse)


def archive_then_reconcile(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the daily job, which archives the buffer and then reconciles, and return every row with its outcome."""
    warehouse = Warehouse(spark, root).adopt_replicas(data_dir).adopt_buffer(data_dir)
    DailyRun(warehouse, RUN_TIME).execute(_read_archive_objects(spark, data_dir))
    return read_reconciled_rows(warehouse)


def reconcile_while_streaming(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the daily job while both consumers write to the same replicas and buffer, and return the replicas.

    Regardless of how the writes interleave, the result is the same as running the job and then the stream.
    """
    warehouse = Warehouse(spark, root).adopt_replicas(data_dir).adopt_buffer(data_dir)
    daily_run = DailyRun(warehouse, RUN_TIME)
    with fan_out(warehouse, stream_backlog(spark, data_dir)) as queries:
        daily_run.execute(_read_archive_objects(spark, data_dir))
        await_all(queries.values())
    return union_tables(warehouse.replica_rows(), last=TIMESTAMP_COLUMNS)


def replica_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the deals replica has drifted from the archive and the buffer, without modifying any data."""
    latest_events = archive.get_latest_typed_events(
        _read_recorded_deal_events(spark, data_dir), DEALS
    )
    return checks.audit_drift(
        read_table(spark, data_dir, "deals"), latest_events, DEALS
    )


def replica_full_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repair the deals replica from all archived and buffered events, and return each deal with the action taken."""
    replica = (
        Warehouse(spark, root, [DEALS]).adopt_replicas(data_dir).replicas[DEALS.name]
    )
    actions = repair_replica(replica, _read_recorded_deal_events(spark, data_dir))
    return replica.rows().join(actions, "id", "left").fillna({"action": "kept"})


def reports_across_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views once, then summarize them from new sessions after the daily job and after the stream."""
    warehouse = Warehouse(spark).adopt_replicas(data_dir).adopt_buffer(data_dir)
    LiveViews(
        Warehouse(create_isolated_session(spark), warehouse.root),
        shared=True,
        merge_on_write=True,
    ).publish()

    def snapshot_view_summaries(stage: str) -> DataFrame:
        path = warehouse.new_output("view_summaries")
        summarize_views(create_isolated_session(spark), shared=True).write.parquet(path)
        return spark.read.parquet(path).selectExpr(f"'{stage}' AS stage", "*")

    DailyRun(warehouse, RUN_TIME).execute(_read_archive_objects(spark, data_dir))
    reconciled_summaries = snapshot_view_summaries("reconciled")
    with warehouse.catching_up():
        ReplicaConsumer(warehouse).catch_up(stream_backlog(spark, data_dir))
    return reconciled_summaries.union(snapshot_view_summaries("streamed"))
