"""Tests that physical plans include the optimizations needed for large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from dealwake.catalog import CRM_TABLES, DEALS
from dealwake.jobs.reconciliation import get_latest_events_for_tables
from dealwake.operators.archive import get_archived_events
from dealwake.operators.changes import parse_table_changes
from dealwake.operators.joins import (
    deduplicate_by_name,
    lookup,
    filter_by_keys,
    salted_lookup,
)
from dealwake.operators.revenue import grand_total
from dealwake.plans import analytics, archive, revenue, star
from dealwake.session import MAX_BROADCAST_BYTES_CONF
from dealwake.sources.tables import read_table
from tests.builders import change_message
from tests.builders import change_message


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(revenue.revenue_by_sector(spark, sample_dir))
    assert (
        "ReadSchema: struct<account:string,close_date:int,close_value:decimal(20,2)>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(close_date)" in plan


def test_deals_are_aggregated_before_dimension_join_without_extra_shuffle(
    spark, sample_dir
):
    plan = physical_plan(revenue.revenue_by_account(spark, sample_dir))
    assert plan.index("Join") < plan.index("partial_sum")
    assert plan.count("Exchange") == 2


def test_report_prunes_columns_on_uncompacted_replica(inputs, warehouse):
    inputs.send(change_message(1, 1, "c", 10))
    replica = warehouse.adopt_replicas(inputs.path).replicas["deals"]
    replica.apply(parse_table_changes(inputs.read("change_messages"), DEALS))
    plan = physical_plan(grand_total({"deals": replica.rows()}))
    assert "close_value" in plan
    assert "opportunity_id" not in plan


def test_view_summaries_use_single_aggregate_and_include_empty_views(spark, inputs):
    summaries_df = star.star_schema_publish(spark, inputs.path)
    global_aggregate_count = physical_plan(spark.table("revenue_by_time")).count(
        "SinglePartition"
    )
    assert (
        physical_plan(summaries_df).count("SinglePartition")
        == global_aggregate_count + 1
    )
    assert sorted(summary.row_count for summary in summaries_df.collect()) == [
        0
    ] * 18 + [1]


@pytest.mark.parametrize("limit", [50, 500])
def test_filter_by_keys_always_filters_and_broadcasts_only_within_limit(
    spark, configure, limit
):
    configure(MAX_BROADCAST_BYTES_CONF, limit)
    filtered_df = filter_by_keys(spark.range(10), spark.range(3))
    assert filtered_df.count() == 3
    assert ("Broadcast" in physical_plan(filtered_df)) == (limit == 500)


def test_reconciliation_filters_out_clean_rows_before_single_aggregate(
    spark, configure
):
    configure(MAX_BROADCAST_BYTES_CONF, 0)
    events_df = spark.range(10).selectExpr(
        "'b' AS batch", "'deals' AS table_name", "id", "id AS ts_ms", "'e' AS envelope"
    )
    latest_df = get_latest_events_for_tables({"deals": spark.range(3)}, events_df)
    plan = latest_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        latest_df.count() == 3
        and plan.count("Aggregate") == 1
        and plan.index("Aggregate") < plan.index("LeftSemi")
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(8000).selectExpr("id", "id DIV 7900 AS owner")
    owners_df = spark.range(5).toDF("owner")
    partition_sizes = (
        salted_lookup(skewed_df, owners_df, "owner", "id")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 8000
        and max(size for _, size in partition_sizes) < 4000
    )


def test_listing_batches_does_not_read_object_bodies(spark, sample_dir):
    assert "ReadSchema: struct<object_path:string>" in physical_plan(
        archive.archive_batches(spark, sample_dir)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        analytics.top_accounts_by_sector(spark, sample_dir)
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    changes_df = parse_table_changes(
        read_table(spark, sample_dir, "change_messages"), DEALS
    )
    key_and_value_plan = physical_plan(
        changes_df.where("id > 0 AND after.account IS NOT NULL AND ts_ms > 0")
    )
    body_and_envelope_plan = physical_plan(
        get_archived_events(
            read_table(spark, sample_dir, "archive_objects"), CRM_TABLES
        )
    )
    assert (
        key_and_value_plan.count("from_json")
        == body_and_envelope_plan.count("from_json")
        == 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_uses_skew_join_between_aggregates_on_join_key(spark, configure, how):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.shuffle.partitions", 64)
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) name", "md5(string(id)) note"
    )
    names_df = deduplicate_by_name(
        spark.range(100).selectExpr("id", "string(id) AS name", "id AS size"),
        "name",
        "size",
    )
    joined_df = lookup(df, names_df, "name", how)
    summary_df = joined_df.groupBy("name").agg(
        {column: "max" for column in joined_df.columns[1:]}
    )
    summary_df.collect()
    assert "skew=true" in physical_plan(summary_df)
