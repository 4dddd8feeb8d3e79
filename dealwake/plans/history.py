"""Historical queries on the deals table, built from its change events."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.catalog import ACCOUNTS, DEALS, TableSpec
from dealwake.functions.dates import epoch_millis
from dealwake.operators import history
from dealwake.operators.changes import parse_table_changes
from dealwake.sources.tables import read_for_parsing, read_table
from dealwake.stores.table import StoredTable
from dealwake.stores.warehouse import Warehouse

MID_2024 = datetime(2024, 7, 1, tzinfo=UTC)


def _read_table_changes(
    spark: SparkSession, data_dir: str, table: TableSpec, *, before: bool = False
) -> DataFrame:
    return parse_table_changes(
        read_for_parsing(spark, data_dir, "change_messages"), table, before=before
    )


def deal_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 table of all deal versions and their validity intervals."""
    versions = history.build_scd2_history(
        _read_table_changes(spark, data_dir, DEALS), DEALS
    )
    history_table = StoredTable(
        spark,
        Warehouse(spark, root).path("derived", "deal_history"),
        dict(versions.dtypes),
    )
    history_table.overwrite(versions)
    return history_table.read()


def deals_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = MID_2024
) -> DataFrame:
    """Return a snapshot of the deals table as of event time ``moment``."""
    deals = read_table(spark, data_dir, "deals")
    return history.get_rows_as_of(
        deals, _read_table_changes(spark, data_dir, DEALS), DEALS, epoch_millis(moment)
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the old and new value of each column changed by a deal update."""
    return history.build_column_change_log(
        _read_table_changes(spark, data_dir, DEALS, before=True), DEALS
    )


def change_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deal changes inconsistent with the previous change, which suggests lost, resent or out-of-order events."""
    return history.find_chain_gaps(
        _read_table_changes(spark, data_dir, DEALS, before=True)
    )


def primary_key_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old to new deal ids for primary key updates, each of which arrives as a delete and a create."""
    natural_key = DEALS.natural_key
    return history.find_primary_key_updates(
        _read_table_changes(spark, data_dir, DEALS.only(natural_key), before=True),
        natural_key,
    )


def deal_changes_with_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each deal change with its account's attributes as of the event time."""
    attributes = ("sector", "employees", "office_location")
    deal_changes = _read_table_changes(spark, data_dir, DEALS.only("account"))
    account_changes = _read_table_changes(
        spark, data_dir, ACCOUNTS.only("account", *attributes)
    )
    account_columns = {"account_id": F.col("parent.id")} | {
        name: F.col("parent")[name] for name in attributes
    }
    return (
        history.join_parent_as_of(deal_changes, account_changes, "account")
        .withColumns(account_columns)
        .drop("parent")
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales funnel with stage transition counts and the mean time spent in the previous stage."""
    return history.summarize_stage_transitions(
        _read_table_changes(spark, data_dir, DEALS.only("deal_stage"))
    )
