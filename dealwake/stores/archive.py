"""Change archive, partitioned by batch and table and stored as plain Parquet that any engine can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.catalog import schema_ddl
from dealwake.sources.files import Folder
from dealwake.sources.tables import empty_table

_COLUMNS = {
    "batch": "string",
    "table_name": "string",
    "id": "bigint",
    "ts_ms": "bigint",
    "op": "string",
    "envelope": "string",
}
_PARTITIONS = ("batch", "table_name")
_ENTRY_KEY = [*_PARTITIONS, "id", "ts_ms"]


class ChangeArchive:
    """Append-only archive of change entries. ``op`` is null if the envelope cannot be applied to a table.

    New batches are published atomically. Entries can be appended to a batch later, but are never modified.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def is_empty(self) -> bool:
        return not self._folder.children()

    def has_batch(self, batch: str) -> bool:
        return self._folder.exists(f"batch={batch}")

    def write(self, entries: DataFrame) -> bool:
        """Write the entries that are not yet archived. Return True if all of their batches were new.

        Each task writes one file per batch and table, so cluster multi-batch input by batch to avoid small files.
        """
        root = self._folder
        with self._staged(entries) as staging:
            existing = [
                batch
                for batch in root.children(staging)
                if not root.publish(f"{staging}/{batch}", batch)
            ]
            if unpublished := root.children(staging):
                self._add(
                    self._read(staging, unpublished).join(
                        self._read("", unpublished), _ENTRY_KEY, "left_anti"
                    )
                )
        return not existing

    def entries(self, batch: str | None = None) -> DataFrame:
        """Read all entries, or those of a single batch without listing the other partitions."""
        folder = f"batch={batch}" if batch else ""
        return (
            self._read("", [folder])
            if self._folder.children(folder)
            else empty_table(self._spark, _COLUMNS)
        )

    def events(self) -> DataFrame:
        """Return the entries whose envelopes can be applied to a table."""
        return self.entries().where(F.col("op").isNotNull())

    def _add(self, entries: DataFrame) -> None:
        """Append entries to existing batches, publishing each file atomically."""
        with self._staged(entries) as staging:
            for batch in self._folder.children(staging):
                for table in self._folder.children(f"{staging}/{batch}"):
                    self._folder.create(f"{batch}/{table}")
                    for file in self._folder.children(f"{staging}/{batch}/{table}"):
                        self._folder.publish(
                            f"{staging}/{batch}/{table}/{file}",
                            f"{batch}/{table}/{file}",
                        )

    @contextmanager
    def _staged(self, entries: DataFrame) -> Iterator[str]:
        sorted_entries = entries.select(*_COLUMNS).sortWithinPartitions(
            *_PARTITIONS, "id"
        )
        with self._folder.staging() as staging:
            sorted_entries.write.partitionBy(*_PARTITIONS).parquet(
                self._folder.path_of(staging), mode="append"
            )
            yield staging

    def _read(self, parent: str, folders: list[str]) -> DataFrame:
        base_path = self._folder.path_of(parent)
        reader = self._spark.read.schema(schema_ddl(_COLUMNS)).option(
            "basePath", base_path
        )
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *_COLUMNS
        )
