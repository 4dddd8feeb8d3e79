"""Round-trip tests for Avro topic decoding, using a minimal reference encoder. The corrupt frames are synthetic."""

import json
import struct
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest

from dealwake.catalog import DEALS
from dealwake.plans.replication import (
    BRANCH_DEALS,
    decode_avro_topic,
    replay_dead_letters,
    replicate_avro_topic,
)
from dealwake.sources.avro_records import read_records
from dealwake.sources.tables import read_table
from dealwake.streaming.avro import AvroConsumer
from tests.builders import message
from tests.comparison import assert_same_rows

MONEY_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 20, "scale": 2}
STAGE_TYPE = {"type": "enum", "name": "Stage", "symbols": ["Won", "Lost"]}


def record_schema(name, **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field_name, "type": avro_type}
            for field_name, avro_type in fields.items()
        ],
    }


def envelope_schema(**columns):
    image_schema = record_schema(
        "Value",
        id="long",
        **{name: ["null", avro_type] for name, avro_type in columns.items()},
    )
    return record_schema(
        "Envelope",
        before=["null", image_schema],
        after=["null", "Value"],
        op="string",
        ts_ms=["null", "long"],
    )


SCHEMAS = {
    1: record_schema("Key", id="long"),
    2: envelope_schema(account="string", close_value=MONEY_TYPE),
    2**31
    + 3: envelope_schema(
        lead_source="string", close_value=MONEY_TYPE, retired="int", account="string"
    ),
}
REGISTRY = [
    {"schema_id": schema_id, "schema_text": json.dumps(schema)}
    for schema_id, schema in SCHEMAS.items()
]


def encode(value, schema, named_types=None):
    named_types = {} if named_types is None else named_types
    if isinstance(schema, list):
        if isinstance(schema[1], dict):
            named_types[schema[1].get("name")] = schema[1]
        return b"\0" if value is None else b"\2" + encode(value, schema[1], named_types)
    schema = (
        named_types.get(schema, {"type": schema}) if isinstance(schema, str) else schema
    )
    match schema["type"]:
        case "record":
            return b"".join(
                encode(value.get(field["name"]), field["type"], named_types)
                for field in schema["fields"]
            )
        case "int" | "long":
            zigzag = (value << 1) ^ (value >> 63)
            groups = [
                zigzag >> shift & 0x7F
                for shift in range(0, max(zigzag.bit_length(), 1), 7)
            ]
            return bytes([*(group | 0x80 for group in groups[:-1]), groups[-1]])
        case "enum":
            return encode(schema["symbols"].index(value), "int")
        case "boolean" | "double":
            return struct.pack({"boolean": "?", "double": "<d"}[schema["type"]], value)
        case "string":
            return encode(len(value.encode()), "long") + value.encode()
        case "bytes":
            cents = int(value * 100)
            num_bytes = cents.bit_length() // 8 + 1
            return encode(num_bytes, "long") + cents.to_bytes(num_bytes, signed=True)


def encode_frame(schema_id, value):
    return b"\0" + schema_id.to_bytes(4) + encode(value, SCHEMAS[schema_id])


def test_round_trips_valid_records_and_rejects_truncated_or_padded_records():
    field_specs = {
        "long": ("long", [0, -1, 63, 64, 2**63 - 1, -(2**63)]),
        "int": (["null", "int"], [None, 2**31 - 1, -(2**31)]),
        "text": (["null", "string"], [None, "", "杉🙂", "x" * 200]),
        "money": (
            ["null", MONEY_TYPE],
            [None, Decimal("-1.28"), Decimal("1.28"), Decimal("-" + "9" * 18 + ".99")],
        ),
        "stage": (STAGE_TYPE, STAGE_TYPE["symbols"]),
        "flag": ("boolean", [True, False]),
        "real": (["null", "double"], [None, -0.5, 1e300]),
    }
    rng = Random(0)
    schema = record_schema(
        "Row", **{name: avro_type for name, (avro_type, _) in field_specs.items()}
    )
    rows = [
        {name: rng.choice(values) for name, (_, values) in field_specs.items()}
        for _ in range(100)
    ]
    valid_payloads = [encode(row, schema) for row in rows]
    corrupt_payloads = [
        payload[:end] for payload in valid_payloads for end in range(len(payload))
    ] + [payload + b"\0" for payload in valid_payloads]
    assert (
        read_records(pa.array(corrupt_payloads + valid_payloads), schema).to_pylist()
        == [None] * len(corrupt_payloads) + rows
    )


def test_skips_arrays_maps_and_mixed_unions():
    array_type = {"type": "array", "items": "string"}
    map_type = {"type": "map", "values": "long"}
    schema = record_schema(
        "Row", tags=array_type, notes=map_type, either=["long", "string"], last="long"
    )
    two_blocks = b"\4\2a\2b" + b"\2\2c" + b"\0"
    sized_block = b"\1\6\2k\2" + b"\0"
    payloads = [
        two_blocks + sized_block + b"\2\2x" + b"\x0e",
        b"\0\0\0\2\x10",
        encode(2**40, "long"),
    ]
    assert read_records(pa.array(payloads), schema).flatten()[-1].to_pylist() == [
        7,
        8,
        None,
    ]


def test_reader_does_not_crash_on_random_bytes():
    rng = Random(0)
    payloads = [
        bytes(rng.choices([0, 0, 2, 2, 4, 0x80, 0xFF], k=rng.randrange(24)))
        for _ in range(20_000)
    ]
    read_records(pa.array(payloads), SCHEMAS[2]).validate(full=True)


def test_assigns_decode_status_and_resolves_fields_by_name(spark, inputs):
    row_image = {
        "id": 7,
        "account": "Ålder",
        "close_value": Decimal("-500.10"),
        "lead_source": "web",
        "retired": 1,
    }
    create_frame = encode_frame(2, {"after": row_image, "op": "c", "ts_ms": 10})
    delete_frame = encode_frame(
        2**31 + 3, {"before": row_image, "op": "d", "ts_ms": 20}
    )
    key_frame = encode_frame(1, {"id": 7})
    values = [
        create_frame,
        delete_frame,
        None,
        b"\0\0\0\2",
        b"\1" + create_frame[1:],
        b"\0\0\0\0\x09",
        create_frame[:-1],
        key_frame,
    ]
    messages = [
        message(offset, None, value, msg_key=key_frame)
        for offset, value in enumerate(values)
    ]
    inputs.add(
        "avro_messages",
        [*messages, messages[0], message(8, None, create_frame, msg_key=key_frame[:5])],
    )
    inputs.add("avro_schemas", REGISTRY)

    decoded_df = decode_avro_topic(spark, inputs.path)
    null_fields = (None,) * 5
    assert_same_rows(
        decoded_df.select(
            "status",
            "schema_id",
            "id",
            "op",
            "ts_ms",
            "account",
            "close_value",
            "lead_source",
        ),
        [
            ("ok", 2, 7, "c", 10, "Ålder", Decimal("-500.10"), None),
            ("ok", 2**31 + 3, 7, "d", 20, "Ålder", Decimal("-500.10"), "web"),
            ("tombstone", None, 7, *null_fields),
            ("bad_frame", None, 7, *null_fields),
            ("bad_frame", None, 7, *null_fields),
            ("unknown_schema", 9, 7, *null_fields),
            ("undecodable", 2, 7, *null_fields),
            ("undecodable", 1, 7, *null_fields),
            ("ok", 2, None, "c", 10, "Ålder", Decimal("-500.10"), None),
        ],
    )


def test_decoded_sample_topic_matches_original_frames(spark, sample_dir):
    registry = dict(
        read_table(spark, sample_dir, "avro_schemas")
        .select("schema_id", "schema_text")
        .collect()
    )
    messages_df = read_table(spark, sample_dir, "avro_messages").distinct()
    decoded_rows = (
        decode_avro_topic(spark, sample_dir)
        .join(messages_df, ["topic", "msg_partition", "msg_offset"])
        .collect()
    )
    valid_rows = [
        row for row in decoded_rows if row.status == "ok" and row.id is not None
    ]
    assert len(decoded_rows) == messages_df.count()
    assert len(valid_rows) == pytest.approx(len(decoded_rows), rel=0.1)
    for row in valid_rows:
        before_field = next(
            field
            for field in json.loads(registry[row.schema_id])["fields"]
            if field["name"] == "before"
        )
        assert encode(row.asDict(), before_field["type"]) in row.msg_value


def test_sample_topic_replica_matches_latest_change_per_key(spark, sample_dir):
    decoded_df = (
        decode_avro_topic(spark, sample_dir)
        .dropna(subset=["id", "ts_ms"])
        .orderBy("msg_offset", "msg_partition")
    )
    latest_by_id = {
        row.id: row for row in decoded_df.collect() if row.op in ("c", "u", "r", "d")
    }
    columns = ("id", *BRANCH_DEALS.columns, "ts_ms")
    expected = [
        (*(row[name] for name in columns), None)
        for row in latest_by_id.values()
        if row.op != "d"
    ]
    assert_same_rows(replicate_avro_topic(spark, sample_dir), expected)


def avro_change_message(offset, row_id, schema_id, op, account=None):
    value = encode_frame(
        schema_id,
        {
            "after": account and {"id": row_id, "account": account},
            "op": op,
            "ts_ms": offset,
        },
    )
    return message(offset, None, value, msg_key=encode_frame(1, {"id": row_id}))


def test_loads_late_schema_and_replays_dead_letters_without_overwriting_newer_changes(
    inputs, warehouse
):
    late_schema_id = 2**31 + 3
    late_schema_messages = [
        avro_change_message(n, n, late_schema_id, "u", "parked") for n in (1, 2, 3)
    ] + [avro_change_message(4, 4, late_schema_id, "d")]
    late_schema_messages += [
        avro_change_message(5, 5, late_schema_id, "u"),
        late_schema_messages[0],
    ]
    known_schema_messages = [
        avro_change_message(0, 4, 2, "c", "doomed"),
        avro_change_message(6, 2, 2, "u", "later"),
        avro_change_message(7, 3, 2, "d"),
    ]
    inputs.add("avro_messages", late_schema_messages + known_schema_messages)
    inputs.add("avro_schemas", REGISTRY[:2])
    consumer = AvroConsumer(warehouse, DEALS, lambda: inputs.read("avro_schemas"))
    query = consumer.start(inputs.stream("avro_messages"), every="100 milliseconds")
    query.processAllAvailable()
    inputs.add("avro_schemas", REGISTRY[2:])
    inputs.add(
        "avro_messages", [avro_change_message(8, 6, late_schema_id, "c", "live")]
    )
    query.processAllAvailable()
    query.stop()

    expected_outcomes = [
        (1, "upserted", "parked"),
        (2, "superseded", "later"),
        (3, "superseded", None),
        (4, "deleted", None),
    ]
    outcomes_df = consumer.replay().parked_outcomes().select("id", "outcome", "account")
    assert_same_rows(outcomes_df, [*expected_outcomes, (5, "unusable", None)])
    assert_same_rows(
        consumer.replica.rows().select("id", "account"),
        [(1, "parked"), (2, "later"), (6, "live")],
    )
    dead_letters_df = consumer.dead_letters.read().select("msg_value", "reason")
    assert_same_rows(
        dead_letters_df, [(late_schema_messages[4]["msg_value"], "missing_image")]
    )
    snapshots_before = consumer.replica.snapshot(), consumer.dead_letters.snapshot()
    assert (
        consumer.replay().replica.snapshot(),
        consumer.dead_letters.snapshot(),
    ) == snapshots_before


def test_record_with_unsupported_value_type_is_dead_lettered(inputs, warehouse):
    schema = envelope_schema(tags={"type": "array", "items": "long"})
    tagged_frame, untagged_frame = (
        b"\0\0\0\0\x09" + b"\0\2\2" + tags + b"\2c\2\2"
        for tags in (b"\2\2\x0e\0", b"\0")
    )
    inputs.add(
        "avro_schemas", [*REGISTRY, {"schema_id": 9, "schema_text": json.dumps(schema)}]
    )
    messages = [
        message(n, None, value, msg_key=encode_frame(1, {"id": n}))
        for n, value in enumerate([tagged_frame, untagged_frame])
    ]
    inputs.add("avro_messages", messages)
    consumer = AvroConsumer(warehouse, DEALS, lambda: inputs.read("avro_schemas"))
    consumer.catch_up(inputs.stream("avro_messages"))
    assert_same_rows(consumer.replica.rows().select("id"), [(1,)])
    assert_same_rows(
        consumer.dead_letters.read().select("msg_value", "reason"),
        [(tagged_frame, "unsupported_type")],
    )


def test_dead_letter_replay_matches_normal_replication_on_sample_data(
    spark, sample_dir
):
    expected = {
        row.id: row[1:-1] for row in replicate_avro_topic(spark, sample_dir).collect()
    }
    replayed_rows = replay_dead_letters(spark, sample_dir).collect()
    assert {row.outcome for row in replayed_rows} >= {"superseded", "upserted"}
    assert all(row[5:] == expected.get(row.id, (None,) * 10) for row in replayed_rows)
