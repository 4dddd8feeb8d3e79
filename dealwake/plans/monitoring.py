"""Queries that monitor the change stream's progress, load, lateness and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwake.catalog import CRM_TABLES, DEALS
from dealwake.operators import estimates
from dealwake.operators.archive import get_high_water_mark
from dealwake.operators.changes import parse_change_headers
from dealwake.sources.tables import read_for_parsing, read_table, stream_backlog
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.monitors import (
    BurstMonitor,
    ChangeRateMonitor,
    EarlyArrivalMonitor,
    LatenessMonitor,
    ProgressMonitor,
)


def stream_high_water_mark(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return consumer progress per partition and the high-water mark, which is initialized from the buffer."""
    monitor = ProgressMonitor(
        Warehouse(spark, root),
        get_high_water_mark(read_table(spark, data_dir, "change_buffer")),
    )
    return monitor.catch_up(stream_backlog(spark, data_dir)).progress()


def stream_change_rates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count creates, updates, deletes and snapshot reads per table and hourly event-time window."""
    return (
        ChangeRateMonitor(Warehouse(spark, root))
        .catch_up(stream_backlog(spark, data_dir))
        .rates()
    )


def stream_late_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the changes that arrived after a newer change to the same row."""
    return (
        LatenessMonitor(Warehouse(spark, root))
        .catch_up(stream_backlog(spark, data_dir))
        .late_changes()
    )


def stream_deals_before_accounts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the accounts that had not yet arrived when deals referenced them, and how long those deals waited."""
    monitor = EarlyArrivalMonitor(
        Warehouse(spark, root),
        DEALS,
        "account",
        read_table(spark, data_dir, "accounts"),
    )
    wait_times = monitor.catch_up(stream_backlog(spark, data_dir)).waits()
    return wait_times.withColumnsRenamed(
        {
            "name": "account",
            "first_time": "first_deal_time",
            "parent_time": "account_time",
        }
    )


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each deal's changes with a 30-minute maximum gap to detect bursts from runaway integrations."""
    return (
        BurstMonitor(Warehouse(spark, root), DEALS)
        .catch_up(stream_backlog(spark, data_dir))
        .bursts()
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys account for at least 0.2% of a topic's messages and would overload a single consumer."""
    return estimates.estimate_hot_keys(read_table(spark, data_dir, "change_messages"))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag between event time and arrival at the broker, per table and day."""
    return estimates.estimate_delivery_lag(
        parse_change_headers(
            read_for_parsing(spark, data_dir, "change_messages"), CRM_TABLES
        )
    )
