"""Tests for the output of streaming reports and monitors between micro-batches."""

from dealwake.catalog import DEALS
from dealwake.functions.dates import MINUTE_MS
from dealwake.jobs.reconciliation import read_all_events, repair_replica
from dealwake.operators.changes import parse_table_changes
from dealwake.streaming.monitors import (
    BurstMonitor,
    ChangeRateMonitor,
    LatenessMonitor,
    ProgressMonitor,
)
from dealwake.streaming.reports import LiveRevenue
from tests.builders import buffer_entry, change_message, envelope, replica_row
from tests.comparison import assert_same_rows


def test_revenue_is_retracted_for_edited_reopened_and_deleted_deals(inputs, warehouse):
    names = ["Edited", "Reopened", "Deleted", "Untouched"]
    inputs.add(
        "deals",
        [
            replica_row(n, account=name, close_date=1, close_value="10")
            for n, name in enumerate(names)
        ],
    )
    inputs.send(
        change_message(1, 0, "u", 20, account="Edited", close_date=1, close_value=None),
        change_message(2, 1, "u", 20, account="Reopened", close_value="10.00"),
        change_message(3, 2, "d", 20),
        change_message(4, 9, "c", 20, account="New", close_date=1, close_value="0.00"),
    )
    revenue = LiveRevenue.by_account(warehouse.adopt_replicas(inputs.path))
    revenue.refresh()
    assert_same_rows(revenue.report(), [(name, 1, 10) for name in names])

    for _ in range(2):
        warehouse.replicas["deals"].apply(
            parse_table_changes(inputs.read("change_messages"), DEALS)
        )
        revenue.refresh()
        assert_same_rows(
            revenue.report(), [("Edited", 1, None), ("Untouched", 1, 10), ("New", 1, 0)]
        )


def test_revenue_reflects_repairs_after_compaction(inputs, warehouse):
    deal = {"account": "Alder", "close_date": 1}
    inputs.add("deals", [replica_row(1, **deal, close_value="10")])
    inputs.add(
        "change_buffer",
        [buffer_entry(1, 20, envelope("u", 20, deal | {"close_value": "12.00"}))],
    )
    revenue = LiveRevenue.by_account(
        warehouse.adopt_replicas(inputs.path).adopt_buffer(inputs.path)
    )
    revenue.refresh()
    repair_replica(warehouse.replicas["deals"], read_all_events(warehouse))
    warehouse.replicas["deals"].compact()
    revenue.refresh()
    assert_same_rows(revenue.report(), [("Alder", 1, 12)])


def test_late_change_merges_two_bursts(inputs, warehouse):
    monitor = BurstMonitor(warehouse, DEALS)
    gap_ms = 30 * MINUTE_MS
    inputs.send(
        *(
            change_message(offset, 1, "u", ts_ms)
            for offset, ts_ms in enumerate(
                [0, 0, 2 * gap_ms, 3 * gap_ms, 4 * gap_ms + 1]
            )
        )
    )
    assert_same_rows(
        monitor.catch_up(inputs.stream()).bursts(),
        [(1, 0, 0, 2), (1, 2 * gap_ms, 3 * gap_ms, 2)],
    )
    inputs.send(change_message(9, 1, "d", gap_ms))
    assert_same_rows(
        monitor.catch_up(inputs.stream()).bursts(), [(1, 0, 3 * gap_ms, 5)]
    )


def test_lateness_is_measured_against_earlier_batches_even_after_delete(
    inputs, warehouse
):
    inputs.send(change_message(1, 1, "u", 100), change_message(2, 1, "d", 100))
    assert LatenessMonitor(warehouse).catch_up(inputs.stream()).late_changes().isEmpty()
    inputs.send(change_message(3, 1, "c", 40), change_message(3, 1, "c", 1, "accounts"))
    late_df = LatenessMonitor(warehouse).catch_up(inputs.stream()).late_changes()
    assert_same_rows(
        late_df.select("table_name", "msg_offset", "behind_ms"), [("deals", 3, 60)]
    )


def test_high_water_mark_persists_across_restart_with_older_changes(inputs, warehouse):
    inputs.send(change_message(1, 1, "u", 100))
    ProgressMonitor(warehouse, initial_mark=500).catch_up(inputs.stream())
    inputs.send(change_message(2, 1, "u", 50))
    assert_same_rows(
        ProgressMonitor(warehouse).catch_up(inputs.stream()).progress(),
        [(DEALS.topic, 0, 2, 100, 500)],
    )


def test_change_rates_deduplicate_offsets_across_batches(inputs, warehouse):
    messages = [
        change_message(0, 1, "u", 0) | {"msg_offset": offset}
        for offset in [*range(130), 2**62, 2**62 + 63]
    ]
    for batch in (
        messages[::2],
        messages[::3],
        messages + messages + [messages[0] | {"msg_partition": 1}],
    ):
        inputs.send(*batch)
        monitor = ChangeRateMonitor(warehouse).catch_up(inputs.stream())
    assert_same_rows(
        monitor.rates().select("creates", "updates"), [(0, len(messages) + 1)]
    )
