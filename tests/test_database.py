"""Tests for JDBC reads and writes against a database embedded in the Spark process."""

import pytest
from py4j.protocol import Py4JJavaError

from dealwake.catalog import TableSpec
from dealwake.jobs.capture import publish_snapshot
from dealwake.operators.changes import parse_table_changes
from dealwake.sources.database import SETTINGS_PREFIX, Database
from dealwake.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_write_overwrites_existing_rows(spark, database, awkward_dir):
    deals_df = read_table(spark, awkward_dir, "deals")
    updated_df = deals_df.where("id > 10").replace("Alder", "Alder ", "account")
    for df in (deals_df.where("id < 150"), updated_df, updated_df):
        database.write(df, "rewritten")
        assert_same_rows(database.read("rewritten"), collect_rows(df))


def test_write_enforces_primary_key_on_id(spark, database):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.write(spark.sql("VALUES (1L), (1L) AS twice(id)").coalesce(1), "keyed")


def test_from_settings_reads_jdbc_url_and_connection_properties(
    spark, database, configure
):
    assert Database.from_settings(spark) is None
    configure(SETTINGS_PREFIX + "url", "jdbc:derby:memory:named")
    configure(SETTINGS_PREFIX + "create", "true")
    configured_db = Database.from_settings(spark)
    configured_db.write(spark.range(3), "ids")
    assert_same_rows(configured_db.read("ids"), [(0,), (1,), (2,)])


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_embedded_database_uses_shared_folder_with_or_without_file_scheme(
    spark, monkeypatch, tmp_path, scheme
):
    monkeypatch.setattr(
        "dealwake.workspace._shared_folder",
        lambda _: f"{scheme}{tmp_path}/shared folder",
    )
    embedded_db = Database.embedded(spark)
    embedded_db.write(spark.range(3), "ids")
    assert_same_rows(embedded_db.read("ids"), [(0,), (1,), (2,)])
    assert len(list(tmp_path.glob("shared folder/database-*/reports"))) == 1


def test_database_snapshot_encodes_dates_as_epoch_days(spark, database, warehouse):
    visits_spec = TableSpec("visits", {"day": "date"})
    database.write(
        spark.sql("SELECT 7L AS id, DATE '1970-01-04' AS day"), visits_spec.name
    )
    publish_snapshot(warehouse, 10, [visits_spec], database)
    assert_same_rows(
        parse_table_changes(warehouse.topics.read(), visits_spec).select(
            "id", "op", "after.day"
        ),
        [(7, "r", 3)],
    )
