"""CDC topics, backed by a Kafka broker or by directories of Parquet files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.catalog import TOPIC_PREFIX, TableSpec, schema_ddl
from dealwake.session import get_max_batch_bytes
from dealwake.sources.files import Folder
from dealwake.sources.tables import MESSAGE_COLUMNS

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33

# Approximate envelope size, needed because the Kafka source limits batches by message count.
_MESSAGE_BYTES = 512


def from_kafka_records(records: DataFrame, payload_type: str = "string") -> DataFrame:
    """Map Kafka source columns to the schema that consumers expect. Avro topics need ``binary`` payloads."""
    return records.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast(payload_type).alias("msg_key"),
        F.col("value").cast(payload_type).alias("msg_value"),
    )


def stream_kafka(
    spark: SparkSession,
    servers: str,
    tables: Sequence[TableSpec] | None,
    payload_type: str = "string",
    **options: str,
) -> DataFrame:
    """Subscribe to the tables' topics, starting from the earliest offsets unless the consumer has a checkpoint.

    Without ``tables``, reads all source topics, including ones created later. Requires the ``spark-sql-kafka`` package.
    """
    topic_pattern = (
        "|".join(re.escape(table.topic) for table in tables)
        if tables
        else re.escape(TOPIC_PREFIX) + ".*"
    )
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
        # A hot key skews one topic partition; this lets Spark split that partition across tasks.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": str(get_max_batch_bytes(spark) // _MESSAGE_BYTES + 1),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**defaults | options).load(),
        payload_type,
    )


class FileTopics:
    """File-backed topics: one directory per topic, with one subdirectory per published batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def publish(
        self, topic: str, batch_id: str, messages: DataFrame, timestamp_ms: int
    ) -> None:
        """Atomically append ``msg_key`` and ``msg_value`` rows to a topic, unless ``batch_id`` is already published.

        Each task writes its own partition, avoiding a shuffle, with offsets higher than those of all
        previous batches. A topic must have only one publisher at a time.
        """
        published_batches = self._folder.children(topic)
        if batch_id in published_batches:
            return
        row_number = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        records = messages.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("msg_partition"),
            (row_number + (len(published_batches) << _ROW_BITS)).alias("msg_offset"),
            F.timestamp_millis(F.lit(timestamp_ms)).alias("msg_time"),
            "msg_key",
            "msg_value",
        )
        self._folder.create(topic)
        with self._folder.staging() as staging_dir:
            records.write.parquet(self._folder.path_of(staging_dir), mode="append")
            self._folder.publish(staging_dir, f"{topic}/{batch_id}")

    def read(self) -> DataFrame:
        """Read the messages from all topics."""
        return self._load(self._spark.read)

    def stream(self) -> DataFrame:
        """Stream the messages from all topics, including batches published later."""
        return self._load(
            self._spark.readStream.option(
                "maxBytesPerTrigger", get_max_batch_bytes(self._spark)
            )
        )

    def _load(self, reader) -> DataFrame:
        self._folder.create()
        return reader.schema(schema_ddl(MESSAGE_COLUMNS)).parquet(
            self._folder.path, recursiveFileLookup=True
        )
