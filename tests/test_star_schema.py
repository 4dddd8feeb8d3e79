"""Tests for the star schema and its reports, using eight deals with manually calculated results."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from dealwake.catalog import DEALS
from dealwake.functions.dates import to_epoch_day
from dealwake.jobs.publishing import DATA_TESTS, MODELS, LiveViews, run_model_tests
from dealwake.operators.changes import parse_table_changes
from dealwake.operators.star import AmbiguousNameError, fact
from dealwake.session import run_concurrently
from dealwake.sources.tables import read_replicas
from dealwake.workspace import scratch_scope
from tests.builders import change_message, replica_row
from tests.comparison import assert_same_rows, collect_rows

DECEMBER = date(2016, 12, 30)
JANUARY = date(2017, 1, 2)
FEBRUARY = date(2017, 2, 1)
APRIL = date(2017, 4, 3)
CLOSE_DATE = date(2017, 6, 1)

DEAL_ROWS = [
    ("O1", "Ann", "Pump Pro", "Alder", "Won", DECEMBER, CLOSE_DATE, "500.10"),
    ("O2", "Ann", "Pump Mini", "Alder", "Won", DECEMBER, CLOSE_DATE, "49.90"),
    ("O3", "Bo", "Pump Pro", "Birch", "Lost", JANUARY, CLOSE_DATE, "0.00"),
    ("O4", "Bo", "Valve X", "Birch", "Engaging", APRIL, None, "7.00"),
    ("O5", "Cy", "Valve X", None, "Prospecting", None, None, None),
    ("O6", "Bo", "PumpPro", "Ghost", "Won", APRIL, CLOSE_DATE, "300.00"),
    ("O7", "Ann", "Pump Pro", "Birch", "Won", None, CLOSE_DATE, "20.00"),
    ("O8", "Cy", "Valve X", "Birch", None, FEBRUARY, CLOSE_DATE, None),
]

EXPECTED_REPORTS = {
    "revenue_by_account": [("Alder", "550"), ("Birch", "20")],
    "revenue_by_sector": [("retail", "550"), ("medical", "20")],
    "revenue_by_product": [
        ("Pump Pro", "520.1"),
        ("Pump Mini", "49.9"),
        ("Valve X", None),
    ],
    "revenue_by_product_series": [("Pump", "570"), ("Valve", None)],
    "revenue_by_sales_agent": [("Ann", "570"), ("Bo", "300"), ("Cy", None)],
    "revenue_by_manager": [("Mo", "870"), ("Nu", None)],
    "revenue_by_day": [
        (DECEMBER, "550"),
        (JANUARY, "0"),
        (FEBRUARY, None),
        (APRIL, "300"),
    ],
    "revenue_by_month": [
        (2016, 12, "550"),
        (2017, 1, "0"),
        (2017, 2, None),
        (2017, 4, "300"),
    ],
    "revenue_by_quarter": [(2016, 4, "550"), (2017, 1, "0"), (2017, 2, "300")],
    "revenue_by_product_and_sector": [
        ("Pump Pro", "retail", "500.1"),
        ("Pump Pro", "medical", "20"),
        ("Pump Mini", "retail", "49.9"),
        ("Valve X", "medical", None),
    ],
    "revenue_by_sales_agent_and_time": [
        ("Ann", DECEMBER, "550"),
        ("Bo", JANUARY, "0"),
        ("Bo", APRIL, "300"),
        ("Cy", FEBRUARY, None),
    ],
    "revenue_by_time": [("877",)],
}


@pytest.fixture
def crm(inputs):
    def populate_table(table, columns, rows):
        encoded_rows = (
            [to_epoch_day(value) if isinstance(value, date) else value for value in row]
            for row in rows
        )
        inputs.add(
            table,
            (
                replica_row(row_id, **dict(zip(columns, row, strict=True)))
                for row_id, row in enumerate(encoded_rows)
            ),
        )

    populate_table(
        "accounts",
        ["account", "sector"],
        [("Alder", "retail"), ("Birch", "medical"), ("Cedar", "retail")],
    )
    populate_table(
        "products",
        ["product", "series"],
        [("Pump Pro", "Pump"), ("Pump Mini", "Pump"), ("Valve X", "Valve")],
    )
    populate_table(
        "sales_teams",
        ["sales_agent", "manager"],
        [("Ann", "Mo"), ("Bo", "Mo"), ("Cy", "Nu")],
    )
    populate_table("deals", DEALS.columns, DEAL_ROWS)
    return inputs


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_totals(spark, crm, name):
    expected = [
        (*keys, total and Decimal(total)) for *keys, total in EXPECTED_REPORTS[name]
    ]
    assert_same_rows(MODELS[name](read_replicas(spark, crm.path)), expected)


def test_duplicate_join_key_counts_once_and_fails_only_when_referenced_in_strict_mode(
    spark, crm
):
    crm.add("accounts", [replica_row(8, account="Cedar")])
    assert fact(read_replicas(spark, crm.path), strict=True).count() == len(DEAL_ROWS)

    crm.add("accounts", [replica_row(9, account="Alder", sector="mining")])
    replicas = read_replicas(spark, crm.path)
    assert fact(replicas).count() == len(DEAL_ROWS)
    assert_same_rows(
        MODELS["revenue_by_sector"](replicas), [("mining", 550), ("medical", 20)]
    )
    with pytest.raises(AmbiguousNameError, match="account 'Alder' matches 2 rows"):
        fact(replicas, strict=True)


def test_data_tests_report_failure_counts_and_failing_rows(spark, crm):
    crm.add(
        "accounts",
        [
            replica_row(7, account="Alder"),
            replica_row(8, account="alder"),
            replica_row(9, sector="nameless"),
        ],
    )
    replicas = read_replicas(spark, crm.path)
    failures_df = (
        run_model_tests(replicas)
        .where("NOT passed")
        .select("model", "test", "failures")
    )
    assert_same_rows(
        failures_df, [("dim_account", "unique", 1), ("dim_account", "not_null", 1)]
    )

    duplicate_keys_df, null_keys_df = (
        test.failing_rows({"dim_account": replicas["accounts"]})
        for test in DATA_TESTS[:2]
    )
    assert_same_rows(duplicate_keys_df, [("account", "Alder", 2)])
    assert_same_rows(null_keys_df.select("sector"), [("nameless",)])


def test_merge_on_write_preserves_view_results_with_nulls_and_duplicate_ids(
    spark, crm, warehouse
):
    def assert_view_matches_model(name):
        view_df = spark.table(name)
        expected_df = MODELS[name](replicas)
        assert view_df.dtypes == expected_df.dtypes
        assert_same_rows(view_df, collect_rows(expected_df))

    open_deal = replica_row(
        21,
        deal_stage="Won",
        engage_date=to_epoch_day(DECEMBER),
        close_value="3",
        account="",
    )
    crm.add("deals", [replica_row(20), open_deal, open_deal])
    crm.add(
        "accounts",
        [
            replica_row(7),
            replica_row(8, account="Alder"),
            replica_row(8, account="Alder"),
        ],
    )
    LiveViews(warehouse.adopt_replicas(crm.path), merge_on_write=True).publish()

    crm.send(
        change_message(1, 2, "d", 20),
        change_message(2, 3, "u", 20, close_date=1),
        change_message(1, 9, "c", 20, "accounts", account=""),
    )
    for replica in (warehouse.replicas["deals"], warehouse.replicas["accounts"]):
        with scratch_scope(spark):
            replica.apply(
                parse_table_changes(crm.read("change_messages"), replica.table)
            )
    replicas = warehouse.replica_rows()
    run_concurrently(
        spark, [partial(assert_view_matches_model, name) for name in MODELS]
    )
