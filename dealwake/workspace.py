"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dealwake.session import is_local_mode
from dealwake.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "dealwake.scratch.scope"

# Maximum number of partition folders that can be written without sorting the rows first.
MAX_FOLDERS = 32

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_SETTING = "parquet.block.size"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="dealwake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, under ``spark.checkpoint.dir``."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or _shared_folder(
        spark
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch files to a new folder, and delete that folder on exit.

    Long-running jobs use this to avoid accumulating scratch files. DataFrames materialized inside the block
    cannot be read after it exits.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    shared_folder = Folder(spark, _shared_folder(spark))
    with shared_folder.staging() as staging_name:
        sc.setLocalProperty(_SCOPE_PROPERTY, shared_folder.path_of(staging_name))
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialize(
    rows: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the result has size
    statistics for join planning and supports column pruning. If ``partition_by`` is given, the output is
    partitioned by that column, so filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    if partition_by:
        _write_partitioned(rows, path, compression, partition_by)
    else:
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def _write_partitioned(
    rows: DataFrame, path: str, compression: str | None, partition_col: str
) -> None:
    """Write partitions with concurrent writers to avoid a sort. A task's writers share one row group's memory."""
    conf = rows.sparkSession.conf
    row_group_bytes = int(conf.get(_ROW_GROUP_SETTING, str(128 << 20))) // MAX_FOLDERS
    previous_max_writers = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, MAX_FOLDERS + 1)
    try:
        writer = rows.write.partitionBy(partition_col).option(
            _ROW_GROUP_SETTING, row_group_bytes
        )
        writer.parquet(path, compression=compression)
    finally:
        conf.set(_OPEN_FILES_SETTING, previous_max_writers)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across the block's actions, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def spooled(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize wide ``rows`` to scratch files and yield a DataFrame to reuse across the block's actions.

    A task loads a cached partition in full, and parsed messages are many times larger than their source files.
    With scratch files, it reads a split of at most ``spark.sql.files.maxPartitionBytes`` and only the columns it needs.
    See :func:`materialize` for ``partition_by``.
    """
    with scratch_scope(rows.sparkSession):
        yield materialize(rows, "zstd", partition_by)
