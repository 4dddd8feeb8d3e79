"""Tests for schema evolution, table discovery and envelopes with trailing data. The malformed payloads are synthetic."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from dealwake.catalog import CRM_TABLES, DEALS
from dealwake.operators.changes import route_messages
from dealwake.operators.schema import MAX_COLUMNS_CONF
from dealwake.plans.replication import replicate_undeclared_tables, topics_to_outbox
from dealwake.sources.tables import read_table
from dealwake.stores.replica import Replica
from dealwake.streaming import evolution
from dealwake.streaming.evolution import TableDiscoveryConsumer, SchemaEvolutionConsumer
from tests.builders import change_message, envelope, message
from tests.comparison import assert_same_rows


def parse_reference_changes(spark, data_dir):
    """Yield each valid message in arrival order, with its row ID, envelope and row image parsed by Python's json module."""
    for msg in (
        read_table(spark, data_dir, "change_messages")
        .orderBy("msg_offset", "msg_partition")
        .collect()
    ):
        try:
            row_id, change = json.loads(msg.msg_key)["id"], json.loads(
                msg.msg_value, parse_float=Decimal
            )
            is_applicable = change["op"] == "d" or (
                change["op"] in ("c", "u", "r") and change["after"] is not None
            )
        except (TypeError, ValueError, KeyError):
            continue
        if is_applicable and row_id is not None and change.get("ts_ms") is not None:
            yield msg, row_id, change, change.get(
                "before" if change["op"] == "d" else "after"
            )


def test_rejects_envelope_with_trailing_data(inputs):
    valid_envelope = envelope("d", 10, before={"account": "a]"})
    suffixes = [
        "",
        " \n",
        ',"x":1',
        ",5",
        f",{valid_envelope}",
        '],"x":[1',
        '],"reached_end":true}',
        ',"reached_end":true}',
        "}",
    ]
    inputs.send(
        *(message(n, 1, valid_envelope + suffix) for n, suffix in enumerate(suffixes))
    )
    routed_df = route_messages(inputs.read("change_messages"), [DEALS]).select(
        "msg_offset", "action"
    )
    assert_same_rows(
        routed_df,
        [(n, "delete" if n < 2 else "rejected") for n in range(len(suffixes))],
    )


def test_widens_integer_columns_and_dead_letters_messages_with_unmapped_fields(
    inputs, warehouse, configure
):
    configure(MAX_COLUMNS_CONF, len(DEALS.columns) + 2)
    inputs.send(
        change_message(1, 1, "c", 10, a=3, b=3),
        change_message(2, 2, "c", 10, a=2.5),
        change_message(3, 3, "c", 10, Account="x"),
    )
    SchemaEvolutionConsumer(warehouse, DEALS).catch_up(inputs.stream())
    inputs.send(
        change_message(4, 4, "c", 10, b=2.5),
        change_message(5, 5, "c", 10, one_too_many=1),
    )
    consumer = SchemaEvolutionConsumer(warehouse, DEALS).catch_up(inputs.stream())
    assert_same_rows(
        consumer.replica.rows().select("id", "a", "b"),
        [(1, 3.0, 3.0), (2, 2.5, None), (4, None, 2.5)],
    )
    dead_letters_df = consumer.dead_letters.read().select("msg_offset", "reason")
    assert_same_rows(
        dead_letters_df, [(3, "no_column:Account"), (5, "no_column:one_too_many")]
    )


def test_discovers_tables_and_infers_types_midstream(inputs, warehouse):
    inputs.send(
        change_message(1, 1, "c", 10, "notes", size=2**62, mixed="7"),
        change_message(2, 9, "d", 10, "bare"),
    )
    TableDiscoveryConsumer(warehouse).catch_up(inputs.stream())
    delete_message = message(
        5, 3, envelope("d", 20, before={"id": 3, "only.before": None}), "calls"
    )
    inputs.send(
        change_message(3, 2, "c", 20, "notes", size=-2.675, mixed=7),
        change_message(4, 1, "c", 20, "calls"),
        delete_message,
    )
    consumer = TableDiscoveryConsumer(warehouse).catch_up(inputs.stream())
    assert consumer.replica("notes").rows().dtypes[1:3] == [
        ("size", "decimal(38,18)"),
        ("mixed", "variant"),
    ]
    expected = [
        ("notes", 1, "size", None, 2**62, 10),
        ("notes", 1, "mixed", "7", None, 10),
        ("notes", 2, "size", None, Decimal("-2.68"), 20),
        ("notes", 2, "mixed", None, 7, 20),
        ("calls", 1, "only.before", None, None, 20),
    ]
    assert_same_rows(consumer.cells(), expected)


def test_each_discovered_table_scans_only_its_changes_without_repeating_type_inference(
    inputs, warehouse, monkeypatch
):
    rows_scanned, original_apply = {}, Replica.apply

    def spy_apply(replica, changes, **options):
        plan = changes._jdf.queryExecution().executedPlan()
        plan.execute().count()
        assert not re.search("schemaOfVariant|RLIKE", plan.toString())
        rows_scanned[replica.table.name] = (
            plan.collectLeaves().head().metrics().apply("numOutputRows").value()
        )
        original_apply(replica, changes, **options)

    monkeypatch.setattr(Replica, "apply", spy_apply)
    inputs.send(
        *(
            change_message(n, n, "c", 10, "notes" if n % 3 else "calls", size=n)
            for n in range(9)
        ),
        message(9, 1, ""),
    )
    consumer = TableDiscoveryConsumer(warehouse).catch_up(inputs.stream())
    assert rows_scanned == {"calls": 3, "notes": 6}
    assert len(consumer.dead_letters.snapshot().parts) == 1


def test_handles_edge_case_messages_when_tables_share_staging_folder(
    inputs, warehouse, configure, monkeypatch
):
    monkeypatch.setattr(evolution, "MAX_FOLDERS", 2)
    configure(MAX_COLUMNS_CONF, 3)
    duplicate_message = change_message(1, 1, "c", 10, "notes", size=1)
    keyless_message = message(2, None, envelope("d", 10), "other")
    inputs.send(
        duplicate_message,
        duplicate_message,
        keyless_message,
        message(3, 1, None, "notes"),
        change_message(4, 1, "d", 10, "bare"),
    )
    TableDiscoveryConsumer(warehouse).catch_up(inputs.stream())
    inputs.send(
        change_message(5, 2, "c", 20, "notes", a=1, b=1, c=1),
        change_message(6, 3, "c", 20, "notes", size="beyond the listed fields"),
        change_message(7, 1, "c", 20, "", note=None),
        change_message(8, 2, "c", 20, "", Note="x"),
    )
    consumer = TableDiscoveryConsumer(warehouse).catch_up(inputs.stream())
    assert [replica.table.name for replica in consumer.replicas()] == [
        "",
        "bare",
        "notes",
    ]
    cells_df = consumer.cells().select(
        "table_name", "id", "column_name", "number_value"
    )
    expected = [
        ("notes", 1, "size", 1),
        ("notes", 1, "a", None),
        ("notes", 1, "b", None),
        ("", 1, "note", None),
    ]
    assert_same_rows(cells_df, expected)
    dead_letters_df = consumer.dead_letters.read().select("msg_offset", "reason")
    assert_same_rows(
        dead_letters_df,
        [
            (2, "missing_key"),
            (5, "no_column:c"),
            (6, "changed_type:size"),
            (8, "no_column:Note"),
        ],
    )


def test_replicates_undeclared_tables_from_sample_data(spark, sample_dir):
    columns_by_table, latest_by_key = {}, {}
    for msg, row_id, change, row_image in parse_reference_changes(spark, sample_dir):
        table_name = msg.topic.rpartition(".")[2]
        columns_by_table.setdefault(table_name, set()).update(row_image or ())
        latest_by_key[table_name, row_id] = change

    def to_cell_values(value):
        if value is None or isinstance(value, str):
            return value, None
        return None, Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = [
        (
            table_name,
            row_id,
            column_name,
            *to_cell_values(change["after"].get(column_name)),
            change["ts_ms"],
        )
        for (table_name, row_id), change in latest_by_key.items()
        if change["op"] != "d"
        for column_name in columns_by_table[table_name] - {"id"}
    ]
    assert_same_rows(replicate_undeclared_tables(spark, sample_dir), expected)


def test_outbox_matches_sample_events_after_rerun(spark, sample_dir, tmp_path):
    topics = [table.topic for table in CRM_TABLES]
    expected_events = {}
    for msg, row_id, change, row_image in parse_reference_changes(spark, sample_dir):
        if msg.topic in topics:
            sort_key = (
                change["ts_ms"],
                topics.index(msg.topic),
                msg.msg_offset,
                msg.msg_partition,
            )
            event_type = {"u": "updated", "d": "deleted"}.get(change["op"], "created")
            expected_events.setdefault(
                (msg.topic, row_id, msg.msg_value),
                (sort_key, str(row_id), event_type, row_image or {"id": row_id}),
            )

    topics_to_outbox(spark, sample_dir, str(tmp_path))
    outbox_df = topics_to_outbox(spark, sample_dir, str(tmp_path)).selectExpr(
        "*", "unix_millis(created_at) AS ts_ms"
    )
    rows = outbox_df.orderBy("id").collect()
    table_names = [table.name for table in CRM_TABLES]
    assert [row.id for row in rows] == list(range(1, len(expected_events) + 1))
    for row, expected in zip(rows, sorted(expected_events.values())):
        sort_key = (
            row.ts_ms,
            table_names.index(row.aggregate_type),
            row.msg_offset,
            row.msg_partition,
        )
        assert (
            sort_key,
            row.aggregate_id,
            row.event_type,
            json.loads(row.payload, parse_float=Decimal),
        ) == expected
