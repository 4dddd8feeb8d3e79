"""Parse broker messages into typed change records.

A message is identified by topic, partition and offset; rows that share all three are duplicates. A *change* is
a message on a table's topic with an id in its key and a valid envelope. Changes to a row are applied in
arrival order (offset, then partition), regardless of their timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec, literal, quoted
from dealwake.functions.dates import epoch_days_to_dates
from dealwake.functions.envelopes import (
    DELETE,
    UPSERT_OPS,
    validate_envelope,
    build_envelope_json,
    extract_key_id,
    build_key_json,
    parse_envelope,
)

MESSAGE_ID = ("topic", "msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_offset", "msg_partition")


def to_header_only_specs(tables: Sequence[TableSpec]) -> list[TableSpec]:
    """Return table specs without columns, for readers that need only keys, ops and timestamps."""
    return [table.only() for table in tables]


def filter_by_topics(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Filter messages to the topics of ``tables``."""
    return messages.where(F.col("topic").isin([table.topic for table in tables]))


def is_change() -> Column:
    """Return whether a routed message is an upsert or a delete."""
    return F.expr("action IN ('upsert', 'delete')")


def route_messages(
    messages: DataFrame,
    tables: Sequence[TableSpec],
    *,
    before: bool = False,
    image_type: str | None = None,
) -> DataFrame:
    """Parse each message once with its table's schema and assign a routing action.

    Also supports streaming DataFrames. Adds ``table_name``, ``id``, ``op``, ``ts_ms`` (null if their source
    JSON is incomplete), ``envelopes`` with one field per table, and ``action``, set to the first match of:

    * ``foreign``: the topic does not belong to any of ``tables``.
    * ``tombstone``: the null value that follows a delete.
    * ``upsert`` or ``delete``: a valid change.
    * ``ignored``: a parseable event with another op, such as a truncate.
    * ``rejected``: anything else. ``reason`` holds the validation error.
    """
    images = ("after", "before") if before else ("after",)
    tables_by_col = {f"_envelope_{index}": table for index, table in enumerate(tables)}
    parsed_cols = {
        "_id": extract_key_id("msg_key"),
        "_is_tombstone": F.isnull("msg_value"),
    }
    validated_cols = {}
    for col_name, table in tables_by_col.items():
        matches_topic = F.expr(f"topic = {literal(table.topic)}")
        parsed_cols[col_name] = F.when(
            matches_topic,
            parse_envelope("msg_value", image_type or table.image_type, images),
        )
        validated_cols[col_name] = F.when(
            matches_topic, validate_envelope(col_name, images)
        )
    header_cols = {
        f"_{field}": F.coalesce(*(f"{col_name}.{field}" for col_name in tables_by_col))
        for field in ("op", "ts_ms", "fault")
    }

    # Emit the results through a generator so predicate pushdown does not duplicate the parsing in each filter.
    routing_expr = f"""
        inline(array(struct(
            _id AS id, _op AS op, _ts_ms AS ts_ms,
            struct({", ".join(f"{col_name} AS {quoted(table.name)}" for col_name, table in tables_by_col.items())}) AS envelopes,
            CASE WHEN {" AND ".join(f"{col_name} IS NULL" for col_name in tables_by_col)} THEN 'foreign'
                 WHEN _is_tombstone THEN 'tombstone'
                 WHEN _fault IS NULL AND _id IS NOT NULL THEN if(_op = '{DELETE}', 'delete', 'upsert')
                 WHEN _op NOT IN {(*UPSERT_OPS, DELETE)} THEN 'ignored'
                 ELSE 'rejected' END AS action,
            coalesce(_fault, if(_id IS NULL, 'missing_key', NULL)) AS reason)))"""
    return (
        messages.withColumns(parsed_cols)
        .withColumns(validated_cols)
        .withColumns(header_cols)
        .selectExpr(
            *messages.columns,
            "substring_index(topic, '.', -1) AS table_name",
            routing_expr,
        )
    )


def select_table_changes(routed: DataFrame, table: TableSpec) -> DataFrame:
    """Select one table's changes from routed messages, with ``op``, ``ts_ms`` and the parsed images as columns."""
    table_changes = routed.where(f"topic = {literal(table.topic)}").where(is_change())
    envelope_fields = f"envelopes.{quoted(table.name)}.*"
    return table_changes.selectExpr(
        "msg_partition", "msg_offset", "msg_time", "id", envelope_fields
    ).drop("fault")


def parse_table_changes(
    messages: DataFrame, table: TableSpec, *, before: bool = False
) -> DataFrame:
    """Parse one table's changes. Duplicates are retained."""
    return select_table_changes(
        route_messages(filter_by_topics(messages, [table]), [table], before=before),
        table,
    )


def parse_change_headers(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Parse changes for multiple tables without their row images. Duplicates are retained."""
    routed = route_messages(
        filter_by_topics(messages, tables), to_header_only_specs(tables)
    )
    columns = (
        "table_name",
        "msg_partition",
        "msg_offset",
        "msg_time",
        "id",
        "op",
        "ts_ms",
    )
    return routed.where(is_change()).select(*columns)


def affected_image() -> Column:
    """Return the ``before`` image for deletes and the ``after`` image otherwise."""
    return F.when(F.col("op") == DELETE, F.col("before")).otherwise(F.col("after"))


def unwrap_changes(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Flatten a table's envelopes into one typed row per change, converting epoch days to dates."""
    changes = parse_table_changes(messages, table, before=True).withColumn(
        "image", affected_image()
    )
    flattened = changes.select(
        "msg_partition",
        "msg_offset",
        "id",
        "op",
        F.col("ts_ms").alias("stream_ts"),
        "image.*",
    )
    return flattened.distinct().withColumns(epoch_days_to_dates(table))


def to_change_messages(
    df: DataFrame, table: TableSpec, op: str, ts_ms: int
) -> DataFrame:
    """Serialize each row as a change message for the table's topic. Input dates must be epoch days."""
    return df.select(
        F.lit(table.topic).alias("topic"),
        build_key_json().alias("msg_key"),
        build_envelope_json(table, op, ts_ms).alias("msg_value"),
    )
