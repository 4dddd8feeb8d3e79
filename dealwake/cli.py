"""Command-line interface. Each command is one Spark job that can run from cron or any workflow scheduler."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dealwake.catalog import CRM_TABLES, TableSpec
from dealwake.functions.dates import epoch_millis
from dealwake.jobs import (
    archiving,
    capture,
    load,
    maintenance,
    publishing,
    reconciliation,
)
from dealwake.jobs.mirroring import DatabaseMirror
from dealwake.plans.index import get_builtin_queries
from dealwake.session import build_session
from dealwake.sources.database import Database
from dealwake.sources.exports import read_export_lines
from dealwake.sources.objects import read_objects
from dealwake.sources.tables import stream_table
from dealwake.sources.topics import stream_kafka
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.avro import AvroToJsonAdapter
from dealwake.streaming.consumer import await_all, running
from dealwake.streaming.evolution import TableDiscoveryConsumer
from dealwake.streaming.replication import BufferConsumer, ReplicaConsumer
from dealwake.workspace import scratch_scope

_TABLES = {table.name: table for table in CRM_TABLES}


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    query = get_builtin_queries()[options.name]
    persist_state = options.warehouse and "root" in inspect.signature(query).parameters
    _write_or_show(
        (
            query(spark, options.data, root=options.warehouse)
            if persist_state
            else query(spark, options.data)
        ),
        options,
    )


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Initialize a warehouse from existing replicas and their buffer, without copying them."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.adopt_source_tables(options.data).adopt_replicas(
        options.data
    ).adopt_buffer(options.data)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of CSV exports into the source tables, and publish the new rows to the topics."""
    warehouse = Warehouse(spark, options.warehouse)
    lines_df = read_export_lines(spark, options.exports)
    try:
        load.load_export(
            warehouse,
            lines_df,
            options.name or options.exports.rstrip("/"),
            strict=options.strict,
        )
    except load.RejectedLinesError as error:
        raise SystemExit(f"Nothing was loaded. {error}") from error
    capture.publish_loaded_rows(warehouse, epoch_millis(datetime.now(UTC)))


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Publish a full snapshot of the source tables to the topics to start replication."""
    database = _require_database(spark) if options.from_database else None
    warehouse = Warehouse(spark, options.warehouse)
    capture.publish_snapshot(
        warehouse,
        epoch_millis(options.run_time),
        _get_selected_tables(options),
        database,
    )


def _consume(spark: SparkSession, options: Namespace) -> None:
    """Stream changes into the replicas and buffer from Kafka, a folder of messages, or the warehouse's topics."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.kafka:
        tables = None if options.discover else warehouse.tables
        payload_type = "binary" if options.registry else "string"
        stream_df = stream_kafka(
            spark, options.kafka, tables, payload_type, **dict(options.kafka_option)
        )
    elif options.data:
        table_name = "avro_messages" if options.registry else "change_messages"
        stream_df = stream_table(
            spark, options.data, table_name, options.files_per_batch
        )
    elif options.registry:
        raise SystemExit(
            "The warehouse's own topics hold JSON; --registry needs --kafka or --data"
        )
    else:
        stream_df = warehouse.topics.stream()
    callbacks = (
        [DatabaseMirror(warehouse, _require_database(spark)).refresh]
        if options.to_database
        else []
    )
    consumers = [ReplicaConsumer(warehouse, callbacks), BufferConsumer(warehouse)]
    if options.discover:
        consumers.append(TableDiscoveryConsumer(warehouse, skipping=warehouse.tables))
    if options.registry:
        consumers = [
            AvroToJsonAdapter(consumer, lambda: spark.read.parquet(options.registry))
            for consumer in consumers
        ]
    with running(consumers, stream_df, options.every) as queries:
        await_all(queries.values())


def _import_archive(spark: SparkSession, options: Namespace) -> None:
    """Import per-row JSON histories into the warehouse's archive."""
    archiving.import_json_histories(
        Warehouse(spark, options.warehouse), read_objects(spark, options.objects)
    )


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Archive and purge the buffer, reconcile and compact the replicas, and count the outcomes."""
    warehouse = Warehouse(spark, options.warehouse)
    daily_run = reconciliation.DailyRun(warehouse, options.run_time)
    daily_run.execute(since=options.since, remove_deleted=options.remove_deleted)
    maintenance.compact_replicas(warehouse)
    _write_or_show(reconciliation.count_outcomes(warehouse), options)


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Reconcile replicas against the full event history, applying missed inserts and deletes."""
    warehouse = Warehouse(spark, options.warehouse, _get_selected_tables(options))
    for replica in warehouse.replicas.values():
        reconciliation.repair_replica(
            replica, reconciliation.read_all_events(warehouse)
        )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each replica into one part, and print the folders referenced only by earlier versions."""
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.compact_replicas(warehouse)
    for path in maintenance.list_superseded_folders(warehouse):
        print(path)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL on the star schema and its reports, or on the replicas, buffer, archive and quarantine."""
    warehouse = Warehouse(spark, options.warehouse)
    publishing.publish_storage_views(warehouse)
    publishing.publish_views(warehouse.replica_rows())
    _write_or_show(spark.sql(options.statement), options)


def _test(spark: SparkSession, options: Namespace) -> None:
    """Run the declared data tests on the star schema, and exit with an error if any fail."""
    results_df = publishing.run_model_tests(
        Warehouse(spark, options.warehouse).replica_rows()
    )
    _write_or_show(results_df, options)
    if not results_df.where("NOT passed").isEmpty():
        raise SystemExit("Some data tests failed")


def _export(spark: SparkSession, options: Namespace) -> None:
    """Sync the replicas to tables in the database at spark.dealwake.jdbc.url."""
    database = _require_database(spark)
    for name, df in (
        Warehouse(spark, options.warehouse, _get_selected_tables(options))
        .replica_rows()
        .items()
    ):
        database.write(df, name)


def _require_database(spark: SparkSession) -> Database:
    if database := Database.from_settings(spark):
        return database
    raise SystemExit("Name the database with --conf spark.dealwake.jdbc.url=URL")


def _get_selected_tables(options: Namespace) -> list[TableSpec]:
    return [_TABLES[name] for name in options.tables]


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _parse_conf(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    warehouse_args, table_args, time_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    table_args.add_argument(
        "--tables",
        nargs="+",
        choices=_TABLES,
        default=list(_TABLES),
        help="all by default",
    )
    time_args.add_argument(
        "--run-time",
        required=True,
        type=datetime.fromisoformat,
        help="in UTC; the same on a retry",
    )
    output_args.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return warehouse_args, table_args, time_args, output_args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "dealwake", description="Change data capture and sales analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf", type=_parse_conf, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    warehouse_args, table_args, time_args, output_args = _build_parent_parsers()

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="NAME",
        help="as shown by the list command",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--warehouse",
        help="keep what the query stores here, so that its next run resumes",
    )

    add_command("adopt", _adopt, warehouse_args).add_argument(
        "--data", required=True, help="the folder of input tables"
    )

    load_parser = add_command("load", _load, warehouse_args)
    load_parser.add_argument(
        "--exports",
        required=True,
        help="a folder with a TABLE.csv for any of the tables",
    )
    load_parser.add_argument(
        "--name",
        help="identifies the export, so that no line loads twice; the folder by default",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="load nothing if any line is rejected"
    )

    snapshot_parser = add_command(
        "snapshot", _snapshot, warehouse_args, table_args, time_args
    )
    snapshot_parser.add_argument(
        "--from-database",
        action="store_true",
        help="read the rows at spark.dealwake.jdbc.url",
    )

    consume_parser = add_command("consume", _consume, warehouse_args)
    source_group = consume_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers to subscribe at"
    )
    source_group.add_argument("--data", help="a folder with change_messages.parquet")
    consume_parser.add_argument(
        "--registry",
        help="for Avro topics, a Parquet table of schema_id and schema_text",
    )
    consume_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="with --data, the most files in one micro-batch",
    )
    consume_parser.add_argument(
        "--kafka-option",
        type=_parse_conf,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    consume_parser.add_argument(
        "--discover",
        action="store_true",
        help="also replicate the tables that are not declared",
    )
    consume_parser.add_argument(
        "--to-database",
        action="store_true",
        help="keep spark.dealwake.jdbc.url current too",
    )
    consume_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop once caught up",
    )

    import_parser = add_command("import-archive", _import_archive, warehouse_args)
    import_parser.add_argument(
        "--objects", required=True, help="a folder of BATCH/TABLE/ID.json files"
    )

    daily_parser = add_command("daily", _daily, warehouse_args, time_args, output_args)
    daily_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="search only the batches from this time on",
    )
    daily_parser.add_argument(
        "--remove-deleted",
        action="store_true",
        help="remove rows whose delete was missed",
    )

    add_command("repair", _repair, warehouse_args, table_args)
    add_command("compact", _compact, warehouse_args)
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command("test", _test, warehouse_args, output_args)
    add_command("export", _export, warehouse_args, table_args)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its temporary files on exit."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, query in get_builtin_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dealwake").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    with scratch_scope(spark):
        options.run(spark, options)
