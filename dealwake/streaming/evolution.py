"""Consumers that evolve schemas and discover new tables from incoming messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import UNKNOWN_TYPE, TableSpec, literal, quoted
from dealwake.operators import schema
from dealwake.operators.changes import (
    affected_image,
    is_change,
    filter_by_topics,
    route_messages,
)
from dealwake.operators.joins import union_by_name
from dealwake.session import run_concurrently
from dealwake.sources.files import Folder
from dealwake.sources.tables import empty_table
from dealwake.stores.replica import RESERVED_COLUMNS, Replica, data_columns
from dealwake.stores.table import StoredTable
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.consumer import Consumer
from dealwake.streaming.replication import is_rejected
from dealwake.workspace import MAX_FOLDERS, spooled

_CELL_COLUMNS = {
    "table_name": "string",
    "id": "bigint",
    "column_name": "string",
    "text_value": "string",
    "number_value": "decimal(38,2)",
    "stream_ts": "bigint",
}


def _parse_untyped_changes(messages: DataFrame) -> DataFrame:
    """Return changes and rejected messages from any topic, leaving ``after`` and the affected ``image`` untyped."""
    generic_table = TableSpec("any", {})
    single_topic_df = messages.withColumns(
        {"own_topic": F.col("topic"), "topic": F.lit(generic_table.topic)}
    )
    routed_df = route_messages(
        single_topic_df, [generic_table], before=True, image_type=schema.UNTYPED_IMAGE
    )
    return (
        routed_df.where(is_change() | is_rejected())
        .withColumns(
            {
                "topic": F.col("own_topic"),
                "table_name": F.substring_index("own_topic", ".", -1),
            }
        )
        .selectExpr(
            "*",
            "envelopes.any.before",
            "if(action = 'upsert', envelopes.any.after, NULL) AS after",
        )
        .withColumn("image", affected_image())
        .drop("own_topic", "envelopes", "before")
    )


def _scratch_folder(table_name: Column) -> Column:
    """Hash a table name to its partition in a spooled batch. One partition is reserved for rejected messages."""
    return F.pmod(F.hash(table_name), F.lit(MAX_FOLDERS - 1))


def _evolve_schema_and_apply(
    replica: Replica,
    changes: DataFrame,
    fields: schema.Fields,
    resolve_type: Callable[[str, Sequence[str]], str],
    dead_letters: StoredTable,
    *,
    kinds_fit: bool = False,
) -> None:
    """Add ``fields`` to the replica's schema, apply compatible changes, and dead-letter the rest.

    A field is skipped if its name is empty or collides case-insensitively, or if it would exceed the column limit.
    ``kinds_fit`` means that no message has been rejected yet and that every value fits its resolved type.
    """
    columns = data_columns(replica.snapshot())
    max_columns = schema.get_max_columns(changes)
    used_names = {"", *(name.lower() for name in (*RESERVED_COLUMNS, *columns))}
    for name, observed_types in fields.items():
        if name in columns or (
            name.lower() not in used_names and len(columns) < max_columns
        ):
            columns[name] = resolve_type(
                columns.get(name, UNKNOWN_TYPE), observed_types
            )
            used_names.add(name.lower())
    replica.retype(columns)

    if kinds_fit and fields.keys() <= columns.keys():
        replica.apply(
            schema.cast_images(changes, columns, kinds_fit=True), columns=columns
        )
        return

    no_column_reason = F.concat(
        F.lit("no_column:"), schema.first_unknown_field("after", ["id", *columns])
    )
    typed_df = schema.cast_images(
        changes.withColumn("reason", F.coalesce("reason", no_column_reason)), columns
    )
    validated_df = typed_df.withColumn(
        "reason", F.coalesce("reason", F.concat(F.lit("changed_type:"), "mistyped"))
    )
    writes = [
        partial(replica.apply, validated_df.where("reason IS NULL"), columns=columns),
        partial(dead_letters.upsert, validated_df.where("reason IS NOT NULL")),
    ]
    run_concurrently(replica.spark, writes)


class SchemaEvolutionConsumer(Consumer):
    """Replicates one table, adding a column for each new field in its row images.

    A new column's type is inferred from its first value, and is widened once if integers become fractional. Older
    rows read as null in it. A change with an incompatible value or field name goes to the dead-letter table.
    """

    def __init__(self, warehouse: Warehouse, table: TableSpec) -> None:
        super().__init__(warehouse)
        self.name = f"widening_{table.name}"
        self.replica = warehouse.replicas[table.name]
        self.dead_letters = warehouse.dead_letters(self.name)
        self.replica.create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _parse_untyped_changes(
            filter_by_topics(stream, [self.replica.table])
        ).drop("image")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.warehouse.writing(), spooled(batch) as parsed_df:
            fields_by_table = schema.discover_new_fields(
                parsed_df, "after", ["id", *self.replica.table.columns]
            )
            fields = next(iter(fields_by_table.values()), {})
            _evolve_schema_and_apply(
                self.replica, parsed_df, fields, schema.first_type, self.dead_letters
            )


class TableDiscoveryConsumer(Consumer):
    """Replicates every table in the stream except those in ``skipping``, without predefined schemas.

    A table is named after its topic's last segment and is created on its first change. Each column has the
    narrowest type that fits all values seen so far.
    """

    name = "discovered"

    def __init__(
        self, warehouse: Warehouse, skipping: Sequence[TableSpec] = ()
    ) -> None:
        super().__init__(warehouse)
        self.dead_letters = warehouse.dead_letters(self.name)
        self._folder = Folder(self.spark, warehouse.path("derived", self.name))
        self._skipped_topics = [table.topic for table in skipping]

    def replica(self, table_name: str) -> Replica:
        path = self._folder.path_of(f"table-{quote(table_name, safe='')}")
        return Replica(self.spark, path, TableSpec(table_name, {}))

    def replicas(self) -> list[Replica]:
        """Return the replicas of all tables discovered so far."""
        return [
            self.replica(unquote(name.removeprefix("table-")))
            for name in self._folder.children()
        ]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _parse_untyped_changes(
            stream.where(~F.col("topic").isin(self._skipped_topics))
        ).drop("after")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def replicate(
            parsed_df: DataFrame, table_name: str, fields: schema.Fields
        ) -> None:
            name = F.lit(table_name)
            replica = self.replica(table_name)
            table_df = parsed_df.where(
                (F.col("folder") == _scratch_folder(name))
                & (F.col("table_name") == name)
            )
            changes = table_df.withColumn(
                "after", F.when(F.col("action") == "upsert", F.col("image"))
            )
            below_limit = len(fields) < schema.get_max_columns(changes)
            _evolve_schema_and_apply(
                replica,
                changes,
                fields,
                schema.common_type,
                self.dead_letters,
                kinds_fit=below_limit,
            )

        bucketed_df = batch.withColumn(
            "folder", F.when(is_change(), _scratch_folder(F.col("table_name")))
        )
        with spooled(bucketed_df, "folder") as parsed_df:
            tables = schema.discover_new_fields(
                parsed_df.where("folder IS NOT NULL"), "image", ["id"]
            )
            write_dlq = partial(
                self.dead_letters.upsert, parsed_df.where("folder IS NULL")
            )
            run_concurrently(
                self.spark,
                [
                    write_dlq,
                    *(
                        partial(replicate, parsed_df, *table)
                        for table in tables.items()
                    ),
                ],
            )

    def cells(self) -> DataFrame:
        """Unpivot all tables to one row per stored value, as text or as a number rounded to two decimal places."""
        return union_by_name(
            [
                empty_table(self.spark, _CELL_COLUMNS),
                *filter(None, map(_cells, self.replicas())),
            ]
        )


def _cells(replica: Replica) -> DataFrame | None:
    snapshot = replica.snapshot()
    stack_args = [
        f"{literal(name)}, CAST({quoted(name)} AS variant)"
        for name in data_columns(snapshot)
    ]
    if not stack_args:
        return None
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, value)"
    )
    return (
        replica.rows(snapshot)
        .selectExpr("id", "stream_ts", stack_expr)
        .selectExpr(
            f"{literal(replica.table.name)} AS table_name",
            "id",
            "column_name",
            "if(schema_of_variant(value) = 'STRING', CAST(value AS string), NULL) AS text_value",
            "if(schema_of_variant(value) IN ('STRING', 'BOOLEAN'), NULL, try_cast(value AS decimal(38,2)))",
            "stream_ts",
        )
        .toDF(*_CELL_COLUMNS)
    )
