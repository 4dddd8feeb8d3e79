"""Pipelines that apply change messages to the replicas, the change buffer and downstream reports."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.catalog import DEALS, SALES_TEAMS, TIMESTAMP_COLUMNS
from dealwake.jobs.bootstrap import create_inferred_replicas
from dealwake.jobs.mirroring import DatabaseMirror
from dealwake.jobs.outbox import write_outbox
from dealwake.jobs.publishing import LiveViews
from dealwake.operators.changes import parse_table_changes, unwrap_changes
from dealwake.operators.joins import deduplicate_by_name, union_by_name, union_tables
from dealwake.sources.avro import decode_topic
from dealwake.sources.database import Database
from dealwake.sources.tables import (
    empty_table,
    read_for_parsing,
    read_table,
    stream_backlog,
    stream_table,
    table_path,
)
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.avro import AvroConsumer
from dealwake.streaming.consumer import await_all
from dealwake.streaming.evolution import TableDiscoveryConsumer, SchemaEvolutionConsumer
from dealwake.streaming.replication import (
    BufferConsumer,
    ReplicaConsumer,
    TruncatingConsumer,
    fan_out,
)
from dealwake.streaming.reports import LiveRevenue, StalledDeals
from dealwake.streaming.routing import MessageRouter, OutboxConsumer

# Deal data columns, including the lead_source column that was added upstream later.
_EXTENDED_DEAL_COLUMNS = DEALS.wire_columns | {"lead_source": "string"}

BRANCH_DEALS = replace(
    DEALS, columns=_EXTENDED_DEAL_COLUMNS, topic_prefix="crm.branch."
)


def unwrap_deal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the deals topic into one typed row per change. Deletes use the before image."""
    return unwrap_changes(read_for_parsing(spark, data_dir, "change_messages"), DEALS)


def decode_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a branch office's Avro deals topic, across schema versions, into typed rows with a status."""
    messages = read_table(spark, data_dir, "avro_messages")
    registry = read_table(spark, data_dir, "avro_schemas")
    return decode_topic(messages, registry, _EXTENDED_DEAL_COLUMNS)


def replicate_avro_topic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the branch office's Avro topic into its deals replica and return the replica's rows."""
    warehouse = Warehouse(spark, root).private("branch", [BRANCH_DEALS])
    consumer = AvroConsumer(
        warehouse, BRANCH_DEALS, partial(read_table, spark, data_dir, "avro_schemas")
    )
    return consumer.catch_up(
        stream_table(spark, data_dir, "avro_messages")
    ).replica.rows()


def replay_dead_letters(
    spark: SparkSession, data_dir: str, root: str | None = None, late_version: int = 2
) -> DataFrame:
    """Consume the Avro topic with one schema version unregistered, then replay the resulting dead letters."""
    warehouse = Warehouse(spark, root).private("branch_replay", [BRANCH_DEALS])
    load_registry = partial(read_table, spark, data_dir, "avro_schemas")
    consumer = AvroConsumer(
        warehouse,
        BRANCH_DEALS,
        lambda: load_registry().where(F.col("schema_version") != late_version),
    )
    consumer.catch_up(stream_table(spark, data_dir, "avro_messages"))
    return (
        AvroConsumer(warehouse, BRANCH_DEALS, load_registry).replay().parked_outcomes()
    )


def infer_replica_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create empty replicas with schemas inferred from change events, and return their columns, types and keys."""
    warehouse = Warehouse(spark, root).private("inferred")
    return create_inferred_replicas(
        warehouse, read_for_parsing(spark, data_dir, "change_messages")
    )


def replicate_undeclared_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replicate every table discovered in the change stream and return one row per stored value."""
    return (
        TableDiscoveryConsumer(Warehouse(spark, root))
        .catch_up(stream_backlog(spark, data_dir))
        .cells()
    )


def replicate_change_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the change stream to the four replicas as upserts and deletes, and return all their rows."""
    warehouse = Warehouse(spark, root).adopt_replicas(data_dir)
    ReplicaConsumer(warehouse).catch_up(stream_backlog(spark, data_dir))
    return union_tables(warehouse.replica_rows(), last=TIMESTAMP_COLUMNS)


def replicate_to_database(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the change stream to the reporting database configured in the session, and read its rows back.

    A local session falls back to an embedded database if none is configured.
    """
    warehouse = Warehouse(spark, root).adopt_replicas(data_dir)
    database = Database.from_settings(spark) or Database.embedded(spark)
    mirror = DatabaseMirror(warehouse, database)
    mirror.refresh()
    ReplicaConsumer(warehouse, [mirror.refresh]).catch_up(
        stream_backlog(spark, data_dir)
    )
    return union_tables(
        {name: database.read(name) for name in warehouse.replicas},
        last=TIMESTAMP_COLUMNS,
    )


def dead_letters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the raw messages that replication could not apply, each with its rejection reason."""
    warehouse = Warehouse(spark, root).adopt_replicas(data_dir)
    return (
        ReplicaConsumer(warehouse)
        .catch_up(stream_backlog(spark, data_dir))
        .dead_letters.read()
    )


def buffer_change_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all change stream events to an empty buffer and return them with the high-water mark."""
    warehouse = Warehouse(spark, root).private("from_empty")
    BufferConsumer(warehouse).catch_up(stream_backlog(spark, data_dir))
    high_water_mark = F.lit(warehouse.buffer.mark()).cast("bigint")
    return warehouse.buffer.streamed_events().withColumn(
        "high_water_mark", high_water_mark
    )


def stream_fan_out(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fan out the same topics to empty replicas and an empty buffer, and return per-table counts for both."""
    warehouse = Warehouse(spark, root).private("from_empty")
    with fan_out(warehouse, stream_backlog(spark, data_dir)) as queries:
        await_all(queries.values())

    agg_exprs = (
        F.count("*").alias("replica_rows"),
        F.max("stream_ts").alias("max_stream_ts"),
    )
    replica_stats = union_tables(
        {name: df.agg(*agg_exprs) for name, df in warehouse.replica_rows().items()}
    )
    buffer_stats = (
        warehouse.buffer.streamed_events()
        .groupBy("table_name")
        .agg(
            F.count("*").alias("buffered_events"),
            F.count_distinct("id").alias("buffered_keys"),
        )
    )
    return replica_stats.join(buffer_stats, "table_name", "left").fillna(
        0, ["buffered_events", "buffered_keys"]
    )


def changes_to_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replicate the change stream, publish the star schema, and report revenue by product and sector."""
    warehouse = Warehouse(spark, root).adopt_replicas(data_dir)
    ReplicaConsumer(warehouse).catch_up(stream_backlog(spark, data_dir))
    LiveViews(warehouse).publish()
    return spark.table("revenue_by_product_and_sector")


def stream_route_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Route the change stream to per-table outputs and dead letters, and return each message's routing outcome."""
    return (
        MessageRouter(Warehouse(spark, root))
        .catch_up(stream_backlog(spark, data_dir))
        .routes.read()
    )


def replicate_added_columns(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replicate deals, evolving the replica schema as the source adds fields.

    New fields are not declared to the consumer. ``lead_source`` is null in the result until it appears in the stream.
    """
    warehouse = (
        Warehouse(spark, root).private("widened", [DEALS]).adopt_replicas(data_dir)
    )
    df = (
        SchemaEvolutionConsumer(warehouse, DEALS)
        .catch_up(stream_backlog(spark, data_dir))
        .replica.rows()
    )
    return union_by_name(
        [
            empty_table(
                spark, {"id": "bigint", **_EXTENDED_DEAL_COLUMNS, **TIMESTAMP_COLUMNS}
            ),
            df,
        ]
    )


def replicate_with_truncates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replicate sales teams. A truncate event discards all rows and changes with an earlier timestamp."""
    consumer = TruncatingConsumer(Warehouse(spark, root), SALES_TEAMS)
    consumer.replica.create(table_path(data_dir, SALES_TEAMS.name))
    return (
        consumer.catch_up(stream_backlog(spark, data_dir))
        .replica.rows()
        .drop("batch_ts")
    )


def outbox_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the current state of every aggregate from the outbox table."""
    return (
        OutboxConsumer(Warehouse(spark, root))
        .catch_up(stream_table(spark, data_dir, "outbox"))
        .aggregates()
    )


def topics_to_outbox(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the four topics into one outbox, assigning sequence numbers in change order."""
    return write_outbox(
        Warehouse(spark, root), read_for_parsing(spark, data_dir, "change_messages")
    ).read()


def incremental_revenue_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize revenue by account, refresh it from a batch of changes, and compare the old and new totals."""
    deals = DEALS.only("account", "close_date", "close_value")
    warehouse = (
        Warehouse(spark, root)
        .private("account_revenue", [deals])
        .adopt_replicas(data_dir)
    )
    revenue = LiveRevenue.by_account(warehouse)
    revenue.refresh()
    old_df = revenue.report(revenue.table.snapshot(0)).toDF(
        "account", "old_deals", "old_revenue"
    )

    warehouse.replicas[deals.name].apply(
        parse_table_changes(read_for_parsing(spark, data_dir, "change_messages"), deals)
    )
    revenue.refresh()
    new_df = revenue.report().toDF("account", "new_deals", "new_revenue")

    accounts = deduplicate_by_name(read_table(spark, data_dir, "accounts"), "account")
    comparison = (
        old_df.join(new_df, "account", "full")
        .join(accounts, "account")
        .fillna(0, ["old_deals", "new_deals"])
    )
    return comparison.select(
        "account", "old_deals", "new_deals", "old_revenue", "new_revenue"
    )


def stream_revenue_by_month(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh revenue by engagement month after every micro-batch and return the final report."""
    deals = DEALS.only("engage_date", "close_date", "close_value")
    warehouse = (
        Warehouse(spark, root)
        .private("monthly_revenue", [deals])
        .adopt_replicas(data_dir)
    )
    revenue = LiveRevenue.by_month(warehouse)
    ReplicaConsumer(warehouse, [revenue.refresh]).catch_up(
        stream_backlog(spark, data_dir)
    )
    return revenue.report()


def stream_stalled_deals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Consume the deals stream and return the open deals with no updates for over 90 days."""
    deals = DEALS.only("sales_agent", "deal_stage")
    warehouse = (
        Warehouse(spark, root)
        .private("stalled_deals", [deals])
        .adopt_replicas(data_dir)
    )
    stalled_deals = StalledDeals(warehouse)
    ReplicaConsumer(warehouse, [stalled_deals.refresh]).catch_up(
        stream_backlog(spark, data_dir)
    )
    return stalled_deals.report()
