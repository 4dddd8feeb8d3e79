"""Tests for loading CSV exports and publishing source rows to topics. The invalid lines are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from dealwake.catalog import ACCOUNTS, DEALS, PRODUCTS
from dealwake.jobs import capture, load
from dealwake.operators.validation import validate_lines, list_violations
from dealwake.sources.exports import read_csv, read_export_lines, write_csv
from dealwake.sources.tables import read_replicas
from dealwake.stores.table import StoredTable
from tests.builders import csv_file, replica_row
from tests.comparison import assert_same_rows


def read_products(warehouse):
    return warehouse.source_tables["products"].read().select("id", "product")


def test_load_validates_lines_only_once(inputs, warehouse, monkeypatch):
    plans, original_number_rows = [], load.number_rows

    def record_plan(accepted_df, *args):
        plans.append(accepted_df._jdf.queryExecution().optimizedPlan().toString())
        return original_number_rows(accepted_df, *args)

    monkeypatch.setattr(load, "number_rows", record_plan)
    inputs.add("csv_lines", csv_file("products", "A,,", "B,,", "A,,"))
    load.load_export(warehouse, inputs.read("csv_lines"), "first", [PRODUCTS])
    assert_same_rows(read_products(warehouse), [(1, "A"), (2, "B")])
    assert plans and not any("Join" in plan for plan in plans)


def test_validation_reports_first_violation_per_cell(spark, inputs):
    inputs.add("products", [replica_row(1, product="Pump Pro")])
    inputs.add("deals", [replica_row(1, opportunity_id="Old")])
    lines = [
        "A,,Ghost,,Paused,,,",
        "A,,Pump Pro,,Won,,,",
        "A,,,,,2023-02-30,,",
        "Old,,,,,,,",
        f"B,,{'x' * 256},,,,,",
        ",,,,,,,",
        "NaN,,,,,,,",
        "A,too,short",
        ",".join(DEALS.columns),
        "",
    ]
    inputs.add("csv_lines", csv_file("deals", *lines))
    validated_df = validate_lines(
        inputs.read("csv_lines"), DEALS, read_replicas(spark, inputs.path)
    )
    assert_same_rows(
        list_violations(validated_df, DEALS).drop("file_name"),
        [
            (1, "product", "parent"),
            (1, "deal_stage", "stage"),
            (3, "opportunity_id", "unique"),
            (3, "engage_date", "type"),
            (4, "opportunity_id", "unique"),
            (5, "product", "type"),
            (8, None, "malformed"),
        ],
    )


def test_deal_can_reference_parent_from_same_export(inputs, warehouse):
    inputs.add("csv_lines", csv_file("deals", "A,,PumpPro,,,,,", "B,,,Alder,,,,"))
    inputs.add(
        "csv_lines",
        csv_file("products", "Pump Pro,Pump,1")
        + csv_file("accounts", "Alder,,1990,1,x,Oslo,"),
    )
    load.load_export(warehouse, inputs.read("csv_lines"), "monday")

    assert_same_rows(
        load.read_loaded_rows(warehouse, DEALS, "monday").select("id", "product"),
        [(1, "Pump Pro")],
    )
    assert_same_rows(
        warehouse.rejected_lines(DEALS).read().select("line_no", "reason"),
        [(2, "parent:account")],
    )
    assert_same_rows(
        warehouse.rejected_lines(ACCOUNTS).read().select("reason"),
        [("required:sector, type:employees",)],
    )


def test_strict_load_writes_nothing_if_any_line_is_rejected(inputs, warehouse):
    inputs.add(
        "csv_lines",
        csv_file("products", "Pump Pro,Pump,1") + csv_file("deals", "A,,,,Paused,,,"),
    )
    with pytest.raises(
        load.RejectedLinesError, match="deals.csv, line 1: stage:deal_stage"
    ):
        load.load_export(warehouse, inputs.read("csv_lines"), "monday", strict=True)
    assert not any(table.exists() for table in warehouse.source_tables.values())


def test_interrupted_load_resumes_without_duplicates(inputs, warehouse, monkeypatch):
    inputs.add("products", [replica_row(40, product="Old")])
    inputs.add("csv_lines", csv_file("products", ",Pump,1", "A,Pump,1", "B,Pump,dear"))
    warehouse.adopt_source_tables(inputs.path)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            warehouse.source_tables["products"], "commit", lambda *_, **__: 1 / 0
        )
        load.load_export(warehouse, inputs.read("csv_lines"), "monday", [PRODUCTS])
    assert_same_rows(read_products(warehouse), [(40, "Old")])

    load.load_export(warehouse, inputs.read("csv_lines"), "monday", [PRODUCTS])
    inputs.add("csv_lines", csv_file("products", "C,Pump,1", first_line=9))
    load.load_export(warehouse, inputs.read("csv_lines"), "monday", [PRODUCTS])
    assert_same_rows(
        read_products(warehouse), [(40, "Old"), (41, None), (42, "A"), (43, "C")]
    )
    assert_same_rows(
        warehouse.rejected_lines(PRODUCTS).read().select("line_text"),
        [("B,Pump,dear",)],
    )


def test_load_fails_on_concurrent_commit(inputs, warehouse, monkeypatch):
    inputs.add("csv_lines", csv_file("products", "A,Pump,1"))
    source_table = warehouse.source_tables["products"]

    def stage_after_concurrent_commit(df):
        source_table.commit({})
        return StoredTable.stage(source_table, df)

    monkeypatch.setattr(source_table, "stage", stage_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another writer"):
        load.load_export(warehouse, inputs.read("csv_lines"), "monday", [PRODUCTS])
    assert read_products(warehouse).isEmpty()


def test_line_numbers_follow_file_order_regardless_of_partitioning(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure("spark.dealwake.minSliceRows", 20)
    files = {
        name: [f"{name} {number}" for number in range(size)]
        for name, size in (("a.csv", 300), ("b.csv", 5))
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    assert_same_rows(
        read_export_lines(spark, str(tmp_path)).select(
            "file_name", "line_no", "line_text"
        ),
        [
            (name, line_no, text)
            for name, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        ],
    )


def test_repair_replaces_only_exact_matches_and_never_overwrites(
    spark, inputs, warehouse
):
    inputs.add(
        "csv_lines",
        csv_file(
            "products", "PumpPro,PumpPro,", 'PumpPro 2," a,""b\\",x', ",,", '"open,,'
        ),
    )
    repair_args = (
        inputs.read("csv_lines"),
        "monday",
        PRODUCTS,
        {"product": {"PumpPro": "Pump Pro"}},
    )
    load.repair_export(warehouse, *repair_args, warehouse.path("fixed"))

    expected = [
        ("Pump Pro", "PumpPro", None),
        ("PumpPro 2", ' a,"b\\', "x"),
        (None, None, None),
    ]
    assert_same_rows(read_csv(spark, warehouse.path("fixed"), PRODUCTS), expected)
    assert_same_rows(
        warehouse.rejected_lines(PRODUCTS).read().select("line_no", "reason"),
        [(4, "malformed")],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        load.repair_export(warehouse, *repair_args, warehouse.path("fixed"))


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        "#a",
        "\0a",
        "\ufeffa",
        " ",
        "a\rb",
        "a\nb",
        '"',
        "\\",
        "null",
        "x" * 100_000,
    ]
    rows = (
        [(text, text, None) for text in texts]
        + [(None, None, text) for text in texts]
        + [tuple(PRODUCTS.columns)]
    )
    write_csv(
        spark.createDataFrame(rows, list(PRODUCTS.columns)), str(tmp_path / "written")
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "written"), PRODUCTS), rows)


def test_publishing_is_ordered_and_idempotent(inputs, warehouse):
    inputs.add("products", [replica_row(1, product="Old")])
    inputs.add("accounts", [replica_row(1, account="Not captured")])
    inputs.add("csv_lines", csv_file("products", "New,Pump,1"))
    capture.publish_snapshot(warehouse.adopt_source_tables(inputs.path), 10, [PRODUCTS])
    load.load_export(warehouse, inputs.read("csv_lines"), "monday", [PRODUCTS])
    for ts_ms in (20, 30):
        capture.publish_snapshot(warehouse, 10, [PRODUCTS])
        capture.publish_loaded_rows(warehouse, ts_ms)

    payloads = [
        json.loads(message.msg_value)
        for message in warehouse.topics.read().orderBy("msg_offset").collect()
    ]
    assert [(payload["op"], payload["after"]["product"]) for payload in payloads] == [
        ("r", "Old"),
        ("c", "New"),
    ]
