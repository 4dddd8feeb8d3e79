"""Tests for the consumers that maintain replicas and the change buffer. Malformed messages are synthetic."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealwake.catalog import DEALS, PRODUCTS
from dealwake.jobs.bootstrap import create_inferred_replicas
from dealwake.operators.joins import union_by_name
from dealwake.operators.replication import (
    to_change_records,
    get_live_rows,
    merge_few_records,
    merge_records,
)
from dealwake.sources.tables import stream_table
from dealwake.sources.topics import from_kafka_records
from dealwake.stores.table import StoredTable
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.evolution import SchemaEvolutionConsumer
from dealwake.streaming.routing import MessageRouter, OutboxConsumer
from tests.builders import (
    BASE_TIME,
    change_message,
    create_local_df,
    message,
    replica_row,
)
from tests.comparison import assert_same_rows

# Generates (row ID, CDC operation, indices of the batches that deliver the change).
DELIVERIES = st.tuples(
    st.integers(1, 4), st.sampled_from("cud"), st.sets(st.integers(0, 2), min_size=1)
)


def deals(warehouse):
    return (
        warehouse.replicas["deals"]
        .rows()
        .select("id", "account", "stream_ts", "batch_ts")
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(DELIVERIES, min_size=8))
def test_replica_is_independent_of_batching_and_duplicate_delivery(spark, events):
    expected, batches = {}, [[], [], []]
    for offset, (row_id, op, batch_indices) in enumerate(events):
        expected[row_id] = None if op == "d" else (row_id, offset, -offset, None)
        for batch_index in batch_indices:
            batches[batch_index].append((0, offset, row_id, op, -offset, (offset,)))

    schema = "msg_partition int, msg_offset bigint, id bigint, op string, ts_ms bigint, after struct<value: int>"
    merged_dfs = (
        merge_records(to_change_records(create_local_df(spark, batch, schema)))
        for batch in batches
    )
    assert_same_rows(
        get_live_rows(merge_few_records(union_by_name(merged_dfs))),
        [state for state in expected.values() if state],
    )


def test_schema_evolution_adds_columns_and_rejects_type_changes(
    spark, inputs, warehouse
):
    def restart_consumer():
        return SchemaEvolutionConsumer(
            Warehouse(spark, warehouse.root), PRODUCTS
        ).catch_up(inputs.stream())

    inputs.add("products", [replica_row(1, product="old")])
    warehouse.adopt_replicas(inputs.path)
    inputs.send(change_message(1, 2, "c", 10, "products", stock=5, rating=None))
    restart_consumer()
    inputs.send(
        change_message(2, 3, "c", 10, "products", rating=4.0, sales_price="1.50"),
        change_message(3, 4, "c", 10, "products", stock="plenty"),
        change_message(4, 5, "c", 10, "products", product=7),
    )
    consumer = restart_consumer()

    replica_df = consumer.replica.rows()
    assert replica_df.dtypes[-4:-2] == [("stock", "bigint"), ("rating", "double")]
    expected = [
        (1, None, None, None),
        (2, None, 5, None),
        (3, Decimal("1.50"), None, 4.0),
    ]
    assert_same_rows(
        replica_df.select("id", "sales_price", "stock", "rating"), expected
    )
    rejected_df = consumer.dead_letters.read().select("msg_offset", "reason")
    assert_same_rows(
        rejected_df, [(3, "changed_type:stock"), (4, "changed_type:product")]
    )


def test_schema_inference_creates_empty_replicas_and_skips_existing_ones(
    inputs, warehouse
):
    warehouse.replicas["deals"].create()
    inputs.send(
        change_message(
            2, 1, "c", 10, "products", small=1, big=2**31, real=4.0, late="1.50"
        ),
        change_message(
            1, 1, "c", 10, "products", big=1, small=-(2**31), real=4, never=None
        ),
        change_message(1, 1, "c", 10, other=1),
    )
    create_inferred_replicas(warehouse, inputs.read("change_messages"))
    products_df = warehouse.replicas["products"].rows()
    expected_dtypes = [
        ("big", "bigint"),
        ("small", "int"),
        ("real", "decimal(10,2)"),
        ("never", "string"),
        ("late", "string"),
    ]
    assert products_df.dtypes[1:-2] == expected_dtypes
    assert products_df.isEmpty()
    assert warehouse.replicas["deals"].rows().columns[1:-2] == list(DEALS.columns)


def test_router_writes_one_output_per_table(inputs, warehouse):
    inputs.send(
        change_message(1, 1, "c", 10, account="Alder"),
        change_message(1, 2, "d", 10, "accounts"),
        message(2, 1, ""),
    )
    router = MessageRouter(warehouse).catch_up(inputs.stream())
    assert_same_rows(
        router.outputs["deals"].read().select("id", "op", "after.account"),
        [(1, "c", "Alder")],
    )
    assert_same_rows(router.outputs["accounts"].read().select("id", "op"), [(2, "d")])
    assert_same_rows(
        router.dead_letters.read().select("msg_value", "reason"),
        [("", "incomplete_json")],
    )


def test_router_caches_parsed_batch_on_first_write_and_deduplicates_all_message_types(
    spark, inputs, warehouse, monkeypatch
):
    cache_states = []
    original_upsert = StoredTable.upsert

    def upsert_spy(table, df):
        cache = (
            spark._jsparkSession.sharedState()
            .cacheManager()
            .lookupCachedData(batch_df._jdf)
            .get()
        )
        cache_states.append(
            cache.cachedRepresentation().cacheBuilder().isCachedColumnBuffersLoaded()
        )
        original_upsert(table, df)

    monkeypatch.setattr(StoredTable, "upsert", upsert_spy)
    messages = [
        change_message(1, 1, "c", 10),
        message(2, 1, None),
        message(3, None, ""),
        message(4, None, None, "other"),
    ]
    inputs.send(*messages, *messages)
    router = MessageRouter(warehouse)
    batch_df = router.prepare(inputs.read("change_messages"))
    router.process(batch_df, 0)
    assert cache_states == [False] + [True] * 5
    actions = ["upsert", "tombstone", "rejected", "foreign"]
    assert_same_rows(
        router.routes.read().select("msg_offset", "action"), list(enumerate(actions, 1))
    )
    assert (
        router.outputs["deals"].read().count()
        == router.dead_letters.read().count()
        == 1
    )


def test_outbox_writes_one_table_per_aggregate_type(inputs, warehouse):
    event = {"aggregate_id": "1", "event_type": "updated", "payload": "{}"}
    inputs.add(
        "outbox",
        [
            event | {"id": event_id, "aggregate_type": aggregate_type}
            for event_id, aggregate_type in ((1, "deals"), (2, "../deals"))
        ],
    )
    consumer = OutboxConsumer(warehouse).catch_up(inputs.stream("outbox"))
    assert_same_rows(consumer.table_of("deals").read().select("last_event_id"), [(1,)])
    assert_same_rows(
        consumer.table_of("../deals").read().select("last_event_id"), [(2,)]
    )


def test_outbox_types_beyond_max_tables_share_overflow_table_without_data_loss(
    spark, warehouse
):
    def prepare_batch(first_id, aggregate_types):
        rows = [
            (first_id + i, aggregate_type, "1", "updated", "{}")
            for i, aggregate_type in enumerate(aggregate_types)
        ]
        schema = "id bigint, aggregate_type string, aggregate_id string, event_type string, payload string"
        return consumer.prepare(create_local_df(spark, rows, schema))

    consumer = OutboxConsumer(warehouse, max_tables=2)
    for batch_id, batch_df in (
        (0, prepare_batch(0, "m")),
        (1, prepare_batch(10, "xmyz")),
        *[(2, prepare_batch(20, "axy"))] * 2,
    ):
        consumer.process(batch_df, batch_id)
    aggregates_df = consumer.aggregates().select(
        "aggregate_type", "last_event_id", "event_count"
    )
    assert_same_rows(
        aggregates_df,
        [("a", 20, 1), ("m", 11, 2), ("x", 21, 2), ("y", 22, 2), ("z", 13, 1)],
    )
    assert (
        len({consumer.table_of(aggregate_type).path for aggregate_type in "amxyz"}) == 3
    )


def test_kafka_records_are_converted_to_message_schema(spark, inputs):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        create_local_df(spark, [(b'{"id":1}', None, "t", 2, 3, BASE_TIME)], schema)
    )
    assert messages_df.dtypes == inputs.read("change_messages").dtypes
    assert_same_rows(messages_df, [("t", 2, 3, BASE_TIME, '{"id":1}', None)])


def test_streaming_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "change_messages")
