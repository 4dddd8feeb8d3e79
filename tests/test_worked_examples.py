"""Tests for history, analytics and audit queries, using small datasets with manually calculated results."""

from datetime import date

import pytest

from dealwake.functions.dates import DAY_MS
from dealwake.plans import analytics, archive, history, reconciliation, revenue
from tests import builders
from tests.builders import InputTables, buffer_entry, envelope, message, replica_row
from tests.comparison import assert_same_rows

JULY_2024_MS = 1_719_792_000_000
MONDAY = "2023_10_02_07_00_00"
TUESDAY = "2023_10_03_07_00_00"
NEW, ENGAGED = (
    {"opportunity_id": "A", "deal_stage": stage}
    for stage in ("Prospecting", "Engaging")
)
WON_DEAL = {
    "opportunity_id": "A",
    "deal_stage": "Won",
    "close_date": 31,
    "close_value": "5.5",
}


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Write events where deal 1 is created, gets a no-op update, is won, and is rekeyed to ID 2. Its day 3 engagement arrives late."""
    inputs = InputTables(spark, tmp_path_factory.mktemp("story"))
    inputs.add(
        "deals",
        [
            replica_row(3, JULY_2024_MS, deal_stage="Lost"),
            replica_row(4, JULY_2024_MS, deal_stage="Lost"),
            replica_row(5, JULY_2024_MS + 1),
        ],
    )
    events = [
        (1, envelope("c", 1 * DAY_MS, NEW)),
        (1, envelope("u", 2 * DAY_MS, NEW, NEW)),
        (1, envelope("u", 7 * DAY_MS, WON_DEAL, ENGAGED)),
        (1, envelope("u", 3 * DAY_MS, ENGAGED, NEW)),
        (1, envelope("d", 9 * DAY_MS, None, ENGAGED)),
        (2, envelope("c", 9 * DAY_MS, WON_DEAL)),
        (2, envelope("c", 9 * DAY_MS, WON_DEAL)),
        (3, envelope("d", JULY_2024_MS)),
        (3, envelope("u", JULY_2024_MS + 1, NEW)),
    ]
    messages = [
        message(offset, row_id, value)
        for offset, (row_id, value) in enumerate(events, 1)
    ]
    inputs.send(*messages, messages[2])
    return inputs.path


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    inputs = InputTables(spark, tmp_path_factory.mktemp("sales"))
    account_sectors = [("Alder", "outdated"), ("Alder", "retail"), ("Birch", "retail")]
    inputs.add(
        "accounts",
        [
            replica_row(row_id, account=name, sector=sector)
            for row_id, (name, sector) in enumerate(account_sectors)
        ],
    )
    inputs.add(
        "sales_teams",
        [
            replica_row(row_id, sales_agent=name)
            for row_id, name in enumerate(["Ada", "Bo", "Cy", "Di"])
        ],
    )
    columns = (
        "account",
        "sales_agent",
        "deal_stage",
        "engage_date",
        "close_date",
        "close_value",
    )
    deals = [
        ("Alder", "Ada", "Won", 0, 10, "10"),
        ("Alder", "Ada", "Lost", 4, 10, None),
        ("Alder", "Ada", "Won", 200, 100, "20"),
        ("Birch", "Bo", "Won", 4, 4, "90"),
        ("Birch", "Cy", "Engaging", 0, None, "500"),
    ]
    inputs.add(
        "deals",
        [
            replica_row(row_id, **dict(zip(columns, deal)))
            for row_id, deal in enumerate(deals, 1)
        ],
    )
    return inputs.path


@pytest.fixture(scope="module")
def drifted(spark, tmp_path_factory):
    """Write a drifted replica: deal 1 has wrong values, 2 was deleted upstream, 3 is missing, 4 has no history and 5 is newer than its history."""
    inputs = InputTables(spark, tmp_path_factory.mktemp("drifted"))
    inputs.add(
        "deals",
        [
            replica_row(1, 10, **NEW),
            replica_row(2, 10, 10),
            replica_row(4, 15),
            replica_row(5, 99, 99),
        ],
    )
    archive_specs = [
        (MONDAY, 1, {9: envelope("c", 9, NEW), 10: envelope("u", 10, WON_DEAL)}),
        (TUESDAY, 1, {9: envelope("c", 9, NEW)}),
        (MONDAY, 2, {20: envelope("u", 20, NEW)}),
        (MONDAY, 3, {30: envelope("c", 30, ENGAGED)}),
        (TUESDAY, 5, {50: envelope("d", 50)}),
    ]
    inputs.add(
        "archive_objects", [builders.archive_object(*spec) for spec in archive_specs]
    )
    inputs.add("change_buffer", [buffer_entry(2, 20, envelope("d", 20))])
    return inputs.path


EXAMPLES = {
    history.deal_history: (
        "story",
        "id deal_stage valid_from valid_to is_current",
        [
            (1, "Prospecting", 1 * DAY_MS, 3 * DAY_MS, False),
            (1, "Engaging", 3 * DAY_MS, 7 * DAY_MS, False),
            (1, "Won", 7 * DAY_MS, 9 * DAY_MS, False),
            (2, "Won", 9 * DAY_MS, None, True),
            (3, "Prospecting", JULY_2024_MS + 1, None, True),
        ],
    ),
    history.deals_as_of: (
        "story",
        "id version_ts deal_stage",
        [(2, 9 * DAY_MS, "Won"), (4, JULY_2024_MS, "Lost")],
    ),
    history.column_change_log: (
        "story",
        "msg_offset column_name old_value new_value",
        [
            (3, "deal_stage", "Engaging", "Won"),
            (3, "close_date", None, "1970-02-01"),
            (3, "close_value", None, "5.50"),
            (4, "deal_stage", "Prospecting", "Engaging"),
        ],
    ),
    history.change_chain_gaps: (
        "story",
        "msg_offset kind previous_offset",
        [
            (3, "mismatch", 2),
            (4, "mismatch", 3),
            (7, "create_over_row", 6),
            (9, "missing_row", 8),
        ],
    ),
    history.primary_key_moves: ("story", "*", [("A", 9 * DAY_MS, 1, 2)]),
    history.stage_transitions: (
        "story",
        "*",
        [("Prospecting", "Engaging", 1, 1, 2.0), ("Engaging", "Won", 1, 1, 4.0)],
    ),
    analytics.account_running_revenue: (
        "sales",
        "id running_revenue trailing_revenue days_since_previous",
        [(1, 10, 10, None), (2, 10, 10, 0), (3, 30, 20, 90), (4, 90, 90, None)],
    ),
    analytics.agent_scorecard: (
        "sales",
        "sales_agent won lost win_rate total_revenue mean_days_to_close office_rank",
        [
            ("Ada", 2, 1, 2 / 3, 30, 8.0, 2),
            ("Bo", 1, 0, 1.0, 90, 0.0, 1),
            ("Cy", 0, 0, None, 0, None, 3),
            ("Di", 0, 0, None, 0, None, 3),
        ],
    ),
    analytics.open_deals_by_day: (
        "sales",
        "day engaged closed open_deals",
        [
            (date(1970, 1, 1), 2, 0, 2),
            (date(1970, 1, 5), 2, 1, 3),
            (date(1970, 1, 11), 0, 2, 1),
        ],
    ),
    analytics.top_accounts_by_sector: (
        "sales",
        "*",
        [("retail", 1, "Birch", 90, 0.75), ("retail", 2, "Alder", 30, 0.25)],
    ),
    revenue.revenue_subtotals: (
        "sales",
        "level sector year closed_deals total_revenue",
        [
            (
                level,
                None if level & 8 else "retail",
                None if level & 1 else 1970,
                4,
                120,
            )
            for level in range(16)
        ],
    ),
    reconciliation.replica_drift_audit: (
        "drifted",
        "*",
        [
            (1, "wrong_values", 10, 10, "deal_stage,close_date,close_value"),
            (2, "ghost_row", 20, 10, None),
            (3, "missing_row", 30, None, None),
        ],
    ),
    reconciliation.unmatched_keys: (
        "drifted",
        "id reason ts_ms",
        [(3, "no_replica_row", 30), (4, "no_archive", 15)],
    ),
    reconciliation.newest_batch_per_key: (
        "drifted",
        "*",
        [("deals", 1, TUESDAY, f"{TUESDAY}/deals/1.json", 2)],
    ),
    archive.latest_archived_deals: (
        "drifted",
        "id batch ts_ms op event_count deal_stage",
        [
            (1, MONDAY, 10, "u", 2, "Won"),
            (2, MONDAY, 20, "u", 1, "Prospecting"),
            (3, MONDAY, 30, "c", 1, "Engaging"),
            (5, TUESDAY, 50, "d", 1, None),
        ],
    ),
}


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(spark, request, query):
    fixture_name, columns, expected = EXAMPLES[query]
    assert_same_rows(
        query(spark, request.getfixturevalue(fixture_name)).select(columns.split()),
        expected,
    )
