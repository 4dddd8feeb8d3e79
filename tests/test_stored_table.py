"""Tests for the Parquet sink and the scratch space used by jobs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dealwake.sources.files import Folder
from dealwake.stores.table import CommitConflict, StoredTable
from dealwake.workspace import materialize, scratch_path, scratch_scope
from tests.builders import create_local_df
from tests.comparison import assert_same_rows


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens new handles to the same sum-by-key table, simulating independent writers."""

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return lambda: StoredTable(
        spark,
        str(tmp_path / "sums"),
        {"key": "string", "amount": "bigint"},
        ["key"],
        sum_by_key,
    )


@pytest.fixture
def amounts(spark):
    return lambda *rows: create_local_df(spark, rows, "key string, amount bigint")


def test_missing_table_reads_as_empty(open_table):
    table = open_table()
    assert not table.exists()
    assert table.read().dtypes == [("key", "string"), ("amount", "bigint")]
    assert table.read().isEmpty()


def test_staged_write_is_not_visible_until_committed(open_table, amounts):
    writer = open_table()
    writer.upsert(amounts(("a", 1), ("a", 2)))
    staged = writer.stage(amounts(("a", 10), ("b", 5)))
    pre_commit_df = open_table().read()
    writer.commit(staged)
    assert_same_rows(pre_commit_df, [("a", 3)])
    assert_same_rows(open_table().read(), [("a", 13), ("b", 5)])


def test_small_upsert_is_merged_without_shuffling_large_part(
    spark, open_table, amounts
):
    table = open_table()
    table.upsert(
        spark.range(20_000).selectExpr("nullif(string(id), '0') AS key", "id AS amount")
    )
    table.upsert(amounts(("7", 1), (None, 2), ("new", 3)))
    merged_df = table.read()
    assert "LeftAnti" in merged_df._jdf.queryExecution().executedPlan().toString()
    expected = {str(i): i for i in range(1, 20_000)} | {"7": 8, None: 2, "new": 3}
    assert_same_rows(merged_df, list(expected.items()))


def test_concurrent_writers_do_not_lose_commits(open_table):
    def commit_marks(writer_name):
        table = open_table()
        for i in range(5):
            table.commit({}, marks={f"{writer_name}{i}": i})

    with ThreadPoolExecutor() as pool:
        list(pool.map(commit_marks, "abcd"))
    snapshot = open_table().snapshot()
    assert (snapshot.version, len(snapshot.marks)) == (19, 20)


def test_high_water_marks_never_decrease(open_table):
    table = open_table()
    for mark_value in (5, 9, None, 7):
        table.commit({}, marks={"peak": mark_value})
    assert open_table().snapshot().marks == {"peak": 9}


def test_replacing_stale_parts_raises_commit_conflict(open_table, amounts):
    table = open_table()
    table.upsert(amounts(("a", 1)))
    stale_snapshot = table.snapshot()
    open_table().overwrite(amounts(("b", 2)))
    with pytest.raises(CommitConflict):
        table.commit({}, replacing=stale_snapshot.parts)


def test_compaction_limits_part_count_and_preserves_rows(open_table, amounts):
    table = open_table()
    table.max_parts = 3
    for i in range(7):
        table.upsert(amounts(("all", 1), (str(i), i)))
        assert len(table.snapshot().parts) <= 3
    table.compact()
    assert len(table.snapshot().parts) == 1
    assert len(table.appended_since(-1, table.snapshot())) == 7
    assert_same_rows(table.read(), [("all", 7), *((str(i), i) for i in range(7))])


def test_superseded_paths_exclude_adopted_current_and_uncommitted_parts(
    open_table, amounts, tmp_path
):
    amounts(("a", 1)).write.parquet(str(tmp_path / "given"))
    table = open_table()
    table.create(adopt=str(tmp_path / "given"))
    table.upsert(amounts(("a", 2)))
    superseded_paths = list(table.snapshot().appended)
    table.compact()
    table.stage(amounts(("b", 1)))
    assert table.superseded() == superseded_paths
    assert all(Path(path).exists() for path in superseded_paths)


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "rows")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_deletes_only_its_own_files(spark, amounts):
    unscoped_df = materialize(amounts(("a", 1)))
    with scratch_scope(spark):
        scoped_files = materialize(unscoped_df).inputFiles()
        assert all(Folder(spark, path).exists() for path in scoped_files)
    assert not any(Folder(spark, path).exists() for path in scoped_files)
    assert_same_rows(unscoped_df, [("a", 1)])
