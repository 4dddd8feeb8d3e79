"""Tests that jobs run sequentially on a shared warehouse do not lose data or interfere with each other."""

from pathlib import Path

import pytest
from dealwake.jobs.load import load_export
from dealwake.jobs.publishing import MODELS
from dealwake.jobs.reconciliation import DailyRun, read_all_events, repair_replica
from dealwake.plans import reconciliation, replication
from dealwake.session import MAX_BATCH_BYTES_CONF
from tests.builders import (
    buffer_entry,
    change_message,
    csv_file,
    envelope,
    create_local_df,
    mark,
    replica_row,
)
from tests.comparison import assert_same_rows

SHARED_WAREHOUSE_JOBS = [
    replication.stream_revenue_by_month,
    replication.stream_stalled_deals,
    replication.incremental_revenue_refresh,
    replication.replicate_avro_topic,
    replication.replicate_added_columns,
    replication.infer_replica_schema,
    replication.stream_fan_out,
    replication.dead_letters,
]


def test_every_line_of_a_replaced_export_is_loaded_or_quarantined(spark, warehouse):
    for product_names in ("AB", "CAE", "CAE"):
        lines = [
            tuple(line.values())
            for line in csv_file("products", *(f"{name},S,1" for name in product_names))
        ]
        load_export(
            warehouse,
            create_local_df(
                spark, lines, "line_no bigint, file_name string, line_text string"
            ),
            "daily",
        )
    assert_same_rows(
        warehouse.source_tables["products"].read().select("id", "product"),
        list(enumerate("ABCE", 1)),
    )
    assert_same_rows(
        warehouse.all_rejected_lines().select("line_text", "reason"),
        [("A,S,1", "unique:product")],
    )


@pytest.fixture
def working_day(inputs):
    """Set up three deals: one the archive corrects from 1 to 10, one missing from the replica (100), and one streamed (1000)."""
    inputs.add("deals", [replica_row(1, close_value="1")])
    events = [
        buffer_entry(deal_id, 20, envelope("u", 20, {"close_value": str(10**deal_id)}))
        for deal_id in (1, 2)
    ]
    inputs.add("change_buffer", [*events, mark(20)])
    inputs.send(change_message(1, 3, "c", 30, close_value="1000"))
    return inputs


def test_views_from_each_stage_are_visible_to_other_sessions(spark, working_day):
    summaries = reconciliation.reports_across_sessions(
        spark, working_day.path
    ).collect()
    view_metrics = {summary[:2]: summary[2:] for summary in summaries}
    assert len(view_metrics) == 38 and view_metrics["streamed", "dim_account"] == (
        0,
        None,
    )
    assert (
        view_metrics["reconciled", "fact_deals"],
        view_metrics["streamed", "fact_deals"],
    ) == ((1, 10), (2, 1010))


def test_published_views_share_one_merge_per_stage(spark, working_day, configure):
    configure(MAX_BATCH_BYTES_CONF, 1)
    working_day.send(change_message(2, 4, "c", 40, close_value="5"))
    reconciliation.reports_across_sessions(spark, working_day.path)
    views = {name: spark.table(f"global_temp.{name}") for name in MODELS}
    assert views["revenue_by_time"].first()[0] == 1015
    assert not any(
        "Window" in view_df._jdf.queryExecution().optimizedPlan().toString()
        for view_df in views.values()
    )

    for view_name, table_name in (
        ("dim_close_date", "deals"),
        ("revenue_by_month", "daily_deals"),
    ):
        (table_dir,) = {
            Path(file.removeprefix("file:")).parents[1]
            for file in views[view_name].inputFiles()
        }
        assert table_dir.name == table_name and len(list(table_dir.iterdir())) == 2
