"""Tests that each task reads a bounded split of a parsed batch, regardless of input file size. Long strings are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dealwake.catalog import DEALS
from dealwake.stores.replica import Replica
from dealwake.streaming.evolution import TableDiscoveryConsumer, SchemaEvolutionConsumer
from dealwake.workspace import scratch_path
from tests.builders import change_message
from tests.comparison import assert_same_rows

NOTES = [(row_id, random.Random(row_id).randbytes(500).hex()) for row_id in range(2000)]


@pytest.fixture
def one_partition(spark, inputs, configure):
    """Yield all notes as a single-partition stream far above the split size. Check for leaked scratch files on teardown."""
    configure("spark.sql.files.maxPartitionBytes", 128 << 10)
    configure("parquet.block.size", 64 << 10)
    scratch_dir = Path(scratch_path(spark, "unused").removeprefix("file:")).parent
    initial_paths = set(scratch_dir.iterdir())
    inputs.send(
        *(change_message(row_id, row_id, "c", 10, note=note) for row_id, note in NOTES)
    )
    yield inputs.stream().coalesce(1)
    assert set(scratch_dir.iterdir()) == initial_paths


def record_partition_sizes(monkeypatch, store_cls, method_name):
    """Patch a store method and return a list that collects the per-partition row counts of its input DataFrames."""
    partition_sizes = []
    original_method = getattr(store_cls, method_name)

    def write_spy(self, df, *args, **kwargs):
        partition_sizes.extend(
            row_count
            for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        original_method(self, df, *args, **kwargs)

    monkeypatch.setattr(store_cls, method_name, write_spy)
    return partition_sizes


def test_discovered_tables_are_populated_from_bounded_splits(
    one_partition, warehouse, monkeypatch
):
    partition_sizes = record_partition_sizes(monkeypatch, Replica, "apply")
    consumer = TableDiscoveryConsumer(warehouse).catch_up(one_partition)
    assert_same_rows(consumer.replica("deals").rows().select("id", "note"), NOTES)
    assert (
        sum(partition_sizes) == len(NOTES) and max(partition_sizes) <= len(NOTES) // 4
    )


def test_added_columns_are_populated_from_bounded_splits(
    one_partition, warehouse, monkeypatch
):
    partition_sizes = record_partition_sizes(monkeypatch, Replica, "apply")
    consumer = SchemaEvolutionConsumer(warehouse, DEALS).catch_up(one_partition)
    assert_same_rows(consumer.replica.rows().select("id", "note"), NOTES)
    assert (
        sum(partition_sizes) == len(NOTES) and max(partition_sizes) <= len(NOTES) // 4
    )
