"""Tests for applying changes to an embedded database and reading it in balanced partitions."""

from contextlib import contextmanager

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from dealwake.sources.database import Database
from tests.builders import create_local_df
from tests.comparison import assert_same_rows


def test_read_balances_partitions_with_outlier_and_evenly_spaced_ids(spark):
    database = Database.embedded(spark)
    database.write(
        create_local_df(
            spark, zip([*range(0, 16_000, 8), -(2**63), 2**63 - 1]), "id bigint"
        ),
        "ids",
    )
    partition_sizes = [
        size
        for _, size in database.read("ids")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2002 and max(partition_sizes) < 300


def test_failed_replace_deletes_no_rows(spark):
    database = Database.embedded(spark)
    database.write(spark.range(3), "ids")
    with pytest.raises(Py4JJavaError):
        database.replace(
            "ids", spark.range(1), create_local_df(spark, [(2,), (2,)], "id bigint")
        )
    assert database.read("ids").count() == 3


@pytest.fixture
def no_room_to_hash(spark):
    """Disable hash joins in new Derby databases so that small tables are joined like large ones."""
    spark._jvm.System.setProperty("derby.language.maxMemoryPerTable", "0")
    yield
    spark._jvm.System.clearProperty("derby.language.maxMemoryPerTable")


def test_large_replace_does_not_rescan_changes_per_target_row(
    spark, no_room_to_hash, monkeypatch
):
    database = Database.embedded(spark)
    database.write(spark.range(500), "ids")

    @contextmanager
    def record_query_plans():
        with Database._statement(database) as (statement, quote):
            statement.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
            statement.execute("CALL SYSCS_UTIL.SYSCS_SET_XPLAIN_SCHEMA('PLANS')")
            yield statement, quote

    monkeypatch.setattr(database, "_statement", record_query_plans)
    database.replace("ids", spark.range(100), spark.range(400, 600))
    assert_same_rows(database.read("ids"), list(zip(range(100, 600))))
    scans_df = spark.read.jdbc(database.url, "plans.sysxplain_resultsets").where(
        "op_identifier = 'TABLESCAN'"
    )
    assert scans_df.agg(F.max("no_opens")).first()[0] == 1
