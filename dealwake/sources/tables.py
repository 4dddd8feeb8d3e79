"""Read Parquet input tables, stored as ``NAME.parquet`` in a data directory, with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dealwake.catalog import CRM_TABLES, TIMESTAMP_COLUMNS, quoted, schema_ddl
from dealwake.session import get_max_batch_bytes
from dealwake.sources.files import Folder

MESSAGE_COLUMNS = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}

INPUT_TABLES = {
    **{
        table.name: {"id": "bigint", **table.wire_columns, **TIMESTAMP_COLUMNS}
        for table in CRM_TABLES
    },
    "change_messages": MESSAGE_COLUMNS,
    "change_buffer": {"entry_key": "string", "entry_value": "string"},
    "archive_objects": {"object_path": "string", "body": "string"},
    "csv_lines": {"line_no": "bigint", "file_name": "string", "line_text": "string"},
    "avro_messages": {**MESSAGE_COLUMNS, "msg_key": "binary", "msg_value": "binary"},
    "avro_schemas": {
        "schema_id": "bigint",
        "subject": "string",
        "schema_version": "int",
        "schema_text": "string",
    },
    "outbox": {
        "id": "bigint",
        "aggregate_type": "string",
        "aggregate_id": "string",
        "event_type": "string",
        "payload": "string",
        "created_at": "timestamp",
    },
}

# Evenly distributed repartition keys for the tables that contain JSON payloads.
_REPARTITION_KEYS = {
    "change_messages": ("msg_offset", "msg_partition"),
    "archive_objects": ("object_path",),
}

# Parsing this much compressed JSON takes about as long as launching a task.
_MIN_BYTES_PER_TASK = 256 << 10

# At or above this many bytes per core, Spark's default input splits already use all cores.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES``. The explicit schema avoids opening any files until an action runs."""
    return spark.read.schema(schema_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_replicas(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named replica tables, or all of them if no names are given."""
    return {
        name: read_table(spark, data_dir, name)
        for name in names or [table.name for table in CRM_TABLES]
    }


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for JSON parsing, repartitioning small inputs across the available cores."""
    return _repartition_if_small(read_table(spark, data_dir, name), data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table in bounded micro-batches. Files added later are picked up in subsequent batches."""
    if not Folder(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(table_path(data_dir, name))
    reader = spark.readStream.schema(schema_ddl(INPUT_TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def stream_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change messages, partitioned across cores, for a consumer that stops once caught up."""
    return _repartition_if_small(
        stream_table(spark, data_dir, "change_messages"), data_dir, "change_messages"
    )


def _repartition_if_small(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a table that Spark would read with too few tasks because of its small compressed size.

    Large tables are returned unchanged to avoid a shuffle.
    """
    spark = df.sparkSession
    size_bytes = Folder(spark, table_path(data_dir, name)).size()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_partitions < 2
        or size_bytes >= num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_partitions, *_REPARTITION_KEYS[name])


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions.

    The columns are not literals, which Spark would constant-fold into expressions that reject nulls, such as map keys.
    """
    nulls = ", ".join(f"CAST(NULL AS {dtype})" for dtype in columns.values())
    return spark.sql(
        f"SELECT * FROM VALUES ({nulls}) AS empty({', '.join(map(quoted, columns))}) WHERE false"
    )
