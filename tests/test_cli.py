"""End-to-end tests that run the CLI commands in typical workflow order."""

import pytest

from dealwake.cli import main
from dealwake.plans.index import get_builtin_queries
from dealwake.sources.database import SETTINGS_PREFIX, Database
from tests.builders import change_message, envelope, archive_object, replica_row
from tests.comparison import assert_same_rows


@pytest.fixture
def run(warehouse):
    return lambda command, *args: main(
        [command, "--warehouse", warehouse.root, *map(str, args)]
    )


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_builtin_queries().keys()


def test_pipeline_builds_reconciled_report_from_csv_files(spark, run, tmp_path, capsys):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "products.csv").write_text(
        "product,series,sales_price\nPump Pro,Pump,10\n"
    )
    (exports_dir / "deals.csv").write_text(
        "A,,PumpPro,,Won,2024-01-02,2024-01-09,500.10\nB,,Ghost,,Won,,,\n"
    )
    with pytest.raises(SystemExit, match="deals.csv, line 2: parent:product"):
        run("load", "--exports", exports_dir, "--strict")
    run("load", "--exports", exports_dir)
    run("consume")
    run("daily", "--run-time", "2024-01-10T07:00", "--output", tmp_path / "outcomes")
    run("compact")
    assert "/replicas/deals/data/" in capsys.readouterr().out
    run("test")
    run("sql", "SELECT * FROM revenue_by_product_series")
    assert "Pump|       500.10|" in capsys.readouterr().out
    run(
        "sql",
        "SELECT reason FROM rejected_lines UNION ALL SELECT reason FROM dead_letters",
    )
    assert "|parent:product|" in capsys.readouterr().out

    outcomes_df = spark.read.parquet(str(tmp_path / "outcomes"))
    assert_same_rows(
        outcomes_df, [("deals", "confirmed", 1), ("products", "confirmed", 1)]
    )


def test_migrates_existing_installation(spark, run, inputs, tmp_path, configure):
    inputs.add("accounts", [replica_row(1, account="Alder")])
    inputs.send(change_message(1, 2, "c", 20, "accounts", account="Birch"))
    unreplicated_object = archive_object(
        "2023_10_02_07_00_00",
        3,
        {5: envelope("c", 5, {"account": "Alder"})},
        "accounts",
    )
    path = tmp_path / "objects" / unreplicated_object["object_path"]
    path.parent.mkdir(parents=True)
    path.write_text(unreplicated_object["body"])

    run("adopt", "--data", inputs.path)
    run("import-archive", "--objects", tmp_path / "objects")
    run("consume", "--data", inputs.path, "--files-per-batch", 1)
    run("repair", "--tables", "accounts")
    with pytest.raises(SystemExit, match="data tests failed"):
        run("test")

    with pytest.raises(SystemExit, match="Name the database"):
        run("export")
    configure(SETTINGS_PREFIX + "url", Database.embedded(spark).url)
    run("export", "--tables", "accounts")
    exported_df = Database.from_settings(spark).read("accounts").select("id", "account")
    assert_same_rows(exported_df, [(1, "Alder"), (2, "Birch"), (3, "Alder")])


def test_snapshot_bootstraps_replication(run, inputs, warehouse):
    inputs.add("products", [replica_row(1, product="Pump Pro")])
    warehouse.adopt_source_tables(inputs.path)
    run("snapshot", "--run-time", "1970-01-01T00:00:01", "--tables", "products")
    run("consume")
    assert_same_rows(
        warehouse.replica_rows()["products"], [(1, "Pump Pro", None, None, 1000, None)]
    )


def test_query_persists_state_in_given_warehouse(
    spark, run, inputs, warehouse, tmp_path
):
    inputs.send(change_message(1, 1, "c", 20))
    run(
        "query",
        "buffer_change_stream",
        "--data",
        inputs.path,
        "--output",
        tmp_path / "result",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("entry_key"),
        [("crm:deals:1:20",)],
    )
    assert warehouse.private("from_empty").buffer.mark() == 20
