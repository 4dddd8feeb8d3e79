"""Tests for reconciling replicas against the archive, with and without streaming writes."""

from datetime import UTC, datetime

import pytest

from dealwake.catalog import DEALS
from dealwake.jobs.reconciliation import (
    DailyRun,
    reconcile,
    read_reconciled_rows,
    read_all_events,
    repair_replica,
)
from dealwake.plans.reconciliation import dirty_rows
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.evolution import SchemaEvolutionConsumer
from tests.builders import (
    buffer_entry,
    change_message,
    envelope,
    archive_object,
    mark,
    replica_row,
)
from tests.comparison import assert_same_rows, collect_rows

MONDAY = "2023_10_02_07_00_00"
TUESDAY = "2023_10_03_07_00_00"
TUESDAY_TIME = datetime(2023, 10, 3, 7, tzinfo=UTC)
RUN_TIME = datetime(2023, 10, 4, 7, tzinfo=UTC)


@pytest.fixture
def adopt(spark, inputs, warehouse):
    """Return a factory that opens a deals-only warehouse initialized from the input tables."""
    return (
        lambda: Warehouse(spark, warehouse.root, [DEALS])
        .adopt_replicas(inputs.path)
        .adopt_buffer(inputs.path)
    )


def update(ts_ms, account, **extra_columns):
    return envelope("u", ts_ms, {"account": account, **extra_columns})


def collect_deal_states(warehouse):
    return collect_rows(
        warehouse.replicas["deals"]
        .rows()
        .select("id", "account", "stream_ts", "batch_ts")
    )


def test_reconcile_reports_each_outcome_and_is_idempotent(inputs, adopt):
    timestamps = {
        1: (10, None),
        2: (20, 10),
        3: (30, None),
        4: (10, None),
        5: (10, None),
        6: (10, None),
        7: (10, 10),
    }
    inputs.add(
        "deals",
        [
            replica_row(row_id, *ts_pair, account="as was")
            for row_id, ts_pair in timestamps.items()
        ],
    )
    events = {
        2: {10: update(10, "older")},
        3: {20: envelope("d", 20)},
        4: {20: envelope("d", 20)},
        5: {9: update(9, "sorts last as text"), 10: update(10, "archived")},
        6: {20: update(20, None)},
        7: {20: update(20, "never looked at")},
        8: {10: update(10, "never inserted")},
    }
    inputs.add(
        "archive_objects",
        [
            archive_object(MONDAY, row_id, envelopes)
            for row_id, envelopes in events.items()
        ],
    )
    expected = [
        (1, "as was", 10, None, "no_archive"),
        (2, "as was", 20, 10, "stale"),
        (3, "as was", 30, None, "stale"),
        (4, "as was", 10, None, "deleted"),
        (5, "archived", 10, 10, "confirmed"),
        (6, None, 10, 20, "repaired"),
        (7, "as was", 10, 10, "clean"),
    ]
    reconcile(adopt(), inputs.read("archive_objects"))
    assert_same_rows(
        read_reconciled_rows(adopt()).select(
            "id", "account", "stream_ts", "batch_ts", "outcome"
        ),
        expected,
    )

    reconcile(adopt(), inputs.read("archive_objects"))
    assert_same_rows(collect_deal_states(adopt()), [state[:-1] for state in expected])

    reconcile(adopt(), inputs.read("archive_objects"), remove_deleted=True)
    assert_same_rows(
        collect_deal_states(adopt()),
        [state[:-1] for state in expected if state[-1] != "deleted"],
    )


@pytest.mark.parametrize(
    ("window", "accounts"),
    [
        ({}, ["newer event", "newer batch"]),
        ({"before": TUESDAY_TIME}, ["newer event", "older batch"]),
        ({"since": TUESDAY_TIME}, ["late event", "newer batch"]),
    ],
    ids=["all", "before", "since"],
)
def test_reconcile_uses_latest_event_in_batch_window(inputs, adopt, window, accounts):
    inputs.add("deals", [replica_row(1), replica_row(2)])
    inputs.add(
        "archive_objects",
        [
            archive_object(MONDAY, 1, {20: update(20, "newer event")}),
            archive_object(TUESDAY, 1, {15: update(15, "late event")}),
            archive_object(MONDAY, 2, {20: update(20, "older batch")}),
            archive_object(TUESDAY, 2, {20: update(20, "newer batch")}),
        ],
    )
    reconcile(adopt(), inputs.read("archive_objects"), **window)
    assert [state[1] for state in sorted(collect_deal_states(adopt()))] == accounts


@pytest.mark.parametrize("step", ["write", "keep_only", "correct"])
def test_daily_run_retry_recovers_from_failure_at_any_step(
    inputs, adopt, monkeypatch, step
):
    inputs.add("deals", [replica_row(1, account="drifted")])
    inputs.add(
        "change_buffer",
        [
            mark(20),
            buffer_entry(1, 20, update(20, "due")),
            buffer_entry(1, 21, update(21, "not due")),
        ],
    )
    failing_warehouse = adopt()
    stores = {
        "write": failing_warehouse.archive,
        "keep_only": failing_warehouse.buffer,
        "correct": failing_warehouse.replicas["deals"],
    }
    monkeypatch.setattr(stores[step], step, lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        DailyRun(failing_warehouse, RUN_TIME).execute()
    assert collect_deal_states(adopt()) == [(1, "drifted", 10, None)]

    retry_warehouse = adopt()
    DailyRun(retry_warehouse, RUN_TIME).execute()
    assert collect_deal_states(retry_warehouse) == [(1, "due", 10, 20)]
    assert_same_rows(retry_warehouse.archive.entries().select("ts_ms"), [(20,)])
    assert_same_rows(
        retry_warehouse.buffer.entries().select("entry_key"),
        [("crm:deals:1:21",), ("crm:last_ts_ms",)],
    )


def test_reconcile_preserves_columns_added_by_schema_evolution(inputs, adopt):
    inputs.send(change_message(1, 1, "c", 10, lead_source="web"))
    inputs.add(
        "archive_objects",
        [archive_object(MONDAY, 1, {20: update(20, "Alder", lead_source="fair")})],
    )
    SchemaEvolutionConsumer(adopt(), DEALS).catch_up(inputs.stream())
    reconcile(adopt(), inputs.read("archive_objects"))
    assert_same_rows(
        adopt().replicas["deals"].rows().select("account", "lead_source"),
        [("Alder", "fair")],
    )


def test_dirty_rows_limit_selects_lowest_ids_per_table(spark, inputs):
    inputs.add(
        "deals",
        [replica_row(5), replica_row(1, 10, 10), replica_row(4, 10, 9), replica_row(3)],
    )
    inputs.add("products", [replica_row(9)])
    limited_df = dirty_rows(spark, inputs.path, limit=2).select("table_name", "id")
    assert_same_rows(limited_df, [("deals", 3), ("deals", 4), ("products", 9)])
