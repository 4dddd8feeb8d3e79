"""Read and write an object store archive with one JSON file per row per batch."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.sources.files import to_arrow_uri


def read_objects(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each ``BATCH/TABLE/NAME`` file as one row with its relative ``object_path`` and full ``body``."""
    files = spark.read.text(f"{archive_dir}/*/*", wholetext=True)
    return files.select(
        F.substring_index("_metadata.file_path", "/", -3).alias("object_path"),
        F.col("value").alias("body"),
    )


def write_objects(fragments: DataFrame, archive_dir: str) -> None:
    """Write one file per ``object_path``, concatenating its ``fragment`` values in ``place`` order.

    Each file is streamed to a temporary path, regardless of size, and renamed only once it is complete.
    """
    uri = to_arrow_uri(archive_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, object_rows in groupby(rows, lambda row: row["object_path"]):
            parent = f"{root}/{path.rpartition('/')[0]}"
            temp_path = f"{parent}/_{uuid4().hex}"
            filesystem.create_dir(parent)
            with filesystem.open_output_stream(temp_path) as stream:
                for row in object_rows:
                    stream.write(row["fragment"].encode())
            filesystem.move(temp_path, f"{root}/{path}")
        return iter(())

    sorted_fragments = fragments.repartition("object_path").sortWithinPartitions(
        "object_path", "place"
    )
    sorted_fragments.mapInArrow(write_files, "object_path string").collect()
