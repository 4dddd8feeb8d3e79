"""Decode Avro topics in the schema registry wire format: zero magic byte, 4-byte big-endian schema id, one record."""

from __future__ import annotations

import json
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType

from dealwake.catalog import struct_type
from dealwake.functions.envelopes import validate_envelope
from dealwake.operators.changes import MESSAGE_ID, affected_image
from dealwake.sources import avro_records

# Lets executors run the record reader without having this package installed.
cloudpickle.register_pickle_by_value(avro_records)

_HEADER_BYTES = 5

UNKNOWN_SCHEMA = "unknown_schema"


def decode_topic(
    messages: DataFrame, registry: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Deduplicate messages and decode each into a typed row with ``columns`` from the affected row image.

    Fields are matched by name, and those missing from a writer schema are null. ``status`` is ``tombstone``,
    ``bad_frame``, ``unknown_schema``, ``undecodable`` or ``ok``; a bad message never fails the job. ``id``
    comes from the message key regardless of status.
    """
    schemas = _get_writer_schemas(registry, messages)
    image_type = struct_type(columns)
    envelope_type = struct_type(
        {"before": image_type, "after": image_type, "op": "string", "ts_ms": "bigint"}
    )
    key, value = F.col("msg_key"), F.col("msg_value")
    deduplicated = messages.select(*MESSAGE_ID, key, value).distinct()
    decoded = deduplicated.select(
        *MESSAGE_ID,
        value.isNull().alias("is_tombstone"),
        _extract_schema_id(value).alias("schema_id"),
        _decode(key, _filter_schemas_with_field(schemas, "id"), "struct<id: bigint>")[
            "id"
        ].alias("id"),
        _decode(value, _filter_schemas_with_field(schemas, "op"), envelope_type).alias(
            "envelope"
        ),
    )
    status = (
        F.when(F.col("is_tombstone"), "tombstone")
        .when(F.col("schema_id").isNull(), "bad_frame")
        .when(~F.col("schema_id").isin(list(schemas)), "unknown_schema")
        .when(F.col("envelope").isNull(), "undecodable")
        .otherwise("ok")
    )
    flattened = decoded.select(
        *MESSAGE_ID, status.alias("status"), "schema_id", "id", "envelope.*"
    )
    return flattened.withColumn("image", affected_image()).select(
        *MESSAGE_ID, "status", "schema_id", "id", "op", "ts_ms", "image.*"
    )


def decode_changes(
    messages: DataFrame, registry: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add ``id``, ``op``, ``ts_ms`` and a typed ``after`` to each message, plus a ``reason`` if it is not a valid change.

    Records with an array, a map or a mixed union are rejected as ``unsupported_type`` rather than partially applied.
    """
    schemas = _get_writer_schemas(registry, messages)
    value_schemas = _filter_schemas_with_field(schemas, "op")
    value = F.col("msg_value")
    envelope_type = struct_type(
        {"after": struct_type(columns), "op": "string", "ts_ms": "bigint"}
    )
    envelope = _decode(value, value_schemas, envelope_type, lossless=True)
    decoded = messages.withColumns(
        {
            "id": _decode(
                F.col("msg_key"),
                _filter_schemas_with_field(schemas, "id"),
                "struct<id: bigint>",
            )["id"],
            "_parsed": F.struct(envelope.alias("value"), F.lit(None).alias("mismatch")),
        }
    ).withColumn("_checked", validate_envelope("_parsed"))
    decode_failed = F.col("_parsed.value").isNull()
    reason = (
        F.when(_extract_schema_id(value).isNull(), "bad_frame")
        .when(~_extract_schema_id(value).isin(list(schemas)), UNKNOWN_SCHEMA)
        .when(
            _decode(
                F.when(decode_failed, value), value_schemas, "struct<op: string>"
            ).isNotNull(),
            "unsupported_type",
        )
        .when(decode_failed, "undecodable")
        .otherwise(F.coalesce("_checked.fault", F.when(F.isnull("id"), "missing_key")))
    )
    return decoded.select(
        *messages.columns, "id", "_checked.*", reason.alias("reason")
    ).drop("fault")


def as_json_messages(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Convert Avro keys and values to JSON, preserving all fields, for consumers that store text.

    A frame that cannot be fully decoded is emitted as ``avro:`` followed by its hex-encoded bytes, so it is
    dead-lettered intact.
    """
    schemas = _get_writer_schemas(registry, messages)

    def decode_to_json(column: str, required_field: str) -> Column:
        json_exprs = []
        for schema_id, schema in _filter_schemas_with_field(
            schemas, required_field
        ).items():
            record_type = from_arrow_type(
                _decimals_to_strings(
                    avro_records.read_records(pa.array([b""]), schema).type
                )
            )
            record = _decode(
                F.col(column), {schema_id: schema}, record_type, lossless=True
            )
            json_exprs.append(F.to_json(record, {"ignoreNullFields": "false"}))
        return F.coalesce(*json_exprs, F.concat(F.lit("avro:"), F.hex(column)))

    return messages.withColumns(
        {
            "msg_key": decode_to_json("msg_key", "id"),
            "msg_value": decode_to_json("msg_value", "op"),
        }
    )


def _decimals_to_strings(data_type: pa.DataType) -> pa.DataType:
    """Recursively replace decimal and null types with string. JSON envelopes encode decimals as strings."""
    if pa.types.is_struct(data_type):
        return pa.struct(
            {field.name: _decimals_to_strings(field.type) for field in data_type}
        )
    return (
        pa.string()
        if pa.types.is_decimal(data_type) or pa.types.is_null(data_type)
        else data_type
    )


def _extract_schema_id(frame: Column) -> Column:
    """Return the frame's writer schema id, or null if the frame is too short or its magic byte is not zero."""
    has_valid_header = (F.length(frame) >= _HEADER_BYTES) & (
        F.hex(F.substring(frame, 1, 1)) == "00"
    )
    return F.when(
        has_valid_header, F.conv(F.hex(F.substring(frame, 2, 4)), 16, 10).cast("bigint")
    )


def _decode(
    frame: Column,
    schemas: Mapping[int, dict],
    result_type: str | DataType,
    lossless: bool = False,
) -> Column:
    """Decode each frame with its writer schema, returning null on failure."""
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def decode(schema_ids: pa.Array, payloads: pa.Array) -> pa.Array:
        decoded = pa.nulls(len(payloads), arrow_type)
        for schema_id in schemas.keys() & set(schema_ids.unique().to_pylist()):
            mask = pc.equal(schema_ids, schema_id).fill_null(False)
            records = avro_records.read_records(
                payloads.filter(mask), schemas[schema_id], lossless
            ).cast(arrow_type)
            indices = pc.subtract(pc.cumulative_sum(mask.cast(pa.int64())), 1)
            decoded = pc.if_else(
                mask, records.take(pc.if_else(mask, indices, None)), decoded
            )
        return decoded

    payload = F.substring(frame, _HEADER_BYTES + 1, F.length(frame))
    return F.arrow_udf(decode, spark_type)(_extract_schema_id(frame), payload)


def _get_writer_schemas(registry: DataFrame, messages: DataFrame) -> dict[int, dict]:
    """Collect only the schemas referenced by the messages, to avoid shipping the whole registry to tasks."""
    schema_ids = F.explode(
        F.array(
            _extract_schema_id(F.col("msg_key")), _extract_schema_id(F.col("msg_value"))
        )
    )
    referenced = registry.join(
        messages.select(schema_ids.alias("schema_id")).distinct(),
        "schema_id",
        "left_semi",
    )
    return {
        schema_id: json.loads(text)
        for schema_id, text in referenced.select("schema_id", "schema_text").collect()
    }


def _filter_schemas_with_field(
    schemas: Mapping[int, dict], field_name: str
) -> dict[int, dict]:
    return {
        schema_id: schema
        for schema_id, schema in schemas.items()
        if isinstance(schema, dict)
        and any(field["name"] == field_name for field in schema.get("fields", ()))
    }
