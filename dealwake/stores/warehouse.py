"""The warehouse storage layout: one root directory with the same structure for every job."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.catalog import CRM_TABLES, TableSpec
from dealwake.operators.changes import MESSAGE_ID
from dealwake.operators.joins import union_by_name
from dealwake.sources.files import Folder
from dealwake.sources.tables import MESSAGE_COLUMNS, empty_table, table_path
from dealwake.sources.topics import FileTopics
from dealwake.stores.archive import ChangeArchive
from dealwake.stores.buffer import ChangeBuffer
from dealwake.stores.replica import Replica
from dealwake.stores.table import StoredTable, distinct
from dealwake.workspace import scratch_path

# Replica listeners per Spark application, as name -> (warehouse root, refresh callback). Each job creates its
# own Warehouse, so listeners cannot be stored on an instance.
_LIVE_REPORT_CACHE: WeakKeyDictionary = WeakKeyDictionary()


class Warehouse:
    """The stores under ``root``. Each is created on first write.

    ==============  ==========================================================
    ``source/``     tables that CSV exports are loaded into
    ``topics/``     messages published from those tables
    ``replicas/``   current table state, maintained by the replica consumer
    ``buffer/``     events pending archival, written by the buffer consumer
    ``archive/``    archived events, by batch and table
    ``quarantine/`` rejected lines, messages and objects, with the reason
    ``derived/``    outputs of the other consumers and jobs
    ``positions/``  one streaming checkpoint per consumer
    ==============  ==========================================================
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        tables: Sequence[TableSpec] = CRM_TABLES,
    ) -> None:
        """Without a ``root``, this is a new, empty warehouse under ``spark.checkpoint.dir``."""
        self.spark = spark
        self.root = Folder(spark, root or scratch_path(spark, "warehouse")).qualified()
        self.tables = tuple(tables)
        self._is_private = False
        self._open_writes: list[None] = []

    def private(
        self, name: str, tables: Sequence[TableSpec] | None = None
    ) -> Warehouse:
        """Return a nested warehouse for a single job, with its own replicas, buffer and checkpoints.

        Use it for replicas that other jobs must not mistake for full copies of the source: those with fewer
        columns, with ids from another source, or without the bootstrapped rows.
        """
        nested = Warehouse(
            self.spark, self.path("derived", name), tables or self.tables
        )
        nested._is_private = True
        return nested

    def follow(self, name: Hashable, refresh: Callable[[], None]) -> None:
        """Register ``refresh`` as a listener for this application's replica writes, replacing any of the same name."""
        _LIVE_REPORT_CACHE.setdefault(self.spark.sparkContext, {})[name] = (
            self.root,
            refresh,
        )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Defer notifying listeners until the block exits, so they see its writes to multiple replicas together."""
        self._open_writes.append(None)
        try:
            yield
        finally:
            self._open_writes.pop()
        self._call_followers()

    @contextmanager
    def catching_up(self) -> Iterator[None]:
        """Notify listeners once when the block exits, instead of after each batch of a backlog."""
        listeners = _LIVE_REPORT_CACHE.get(self.spark.sparkContext, {})
        paused = {
            name: listeners.pop(name)
            for name, (root, _) in list(listeners.items())
            if root == self.root
        }
        try:
            yield
        finally:
            listeners.update(paused | listeners)
            self._call_followers()

    def _on_replica_change(self) -> None:
        if not self._open_writes:
            self._call_followers()

    def _call_followers(self) -> None:
        for root, refresh in list(
            _LIVE_REPORT_CACHE.get(self.spark.sparkContext, {}).values()
        ):
            if root == self.root:
                refresh()

    def path(self, *names: str) -> str:
        return "/".join((self.root, *names))

    def new_output(self, name: str) -> str:
        """Return a timestamped output path for one run, so the outputs of earlier runs stay usable."""
        return self.path("derived", name, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    @cached_property
    def source_tables(self) -> dict[str, StoredTable]:
        """The source tables by name. Each loaded row records its lineage: ``export``, line number and line digest."""

        def build_source_table(table: TableSpec) -> StoredTable:
            lineage_columns = {
                "export": "string",
                "line_no": "bigint",
                "line_digest": "bigint",
            }
            columns = {"id": "bigint", **table.wire_columns, **lineage_columns}
            return StoredTable(self.spark, self.path("source", table.name), columns)

        return {table.name: build_source_table(table) for table in self.tables}

    @cached_property
    def topics(self) -> FileTopics:
        return FileTopics(self.spark, self.path("topics"))

    @cached_property
    def replicas(self) -> dict[str, Replica]:
        if not self._is_private and any(table.is_partial for table in self.tables):
            raise ValueError(
                "Shared replicas take whole rows. Keep cut-down ones in Warehouse.private"
            )
        return {
            table.name: Replica(
                self.spark,
                self.path("replicas", table.name),
                table,
                self._on_replica_change,
            )
            for table in self.tables
        }

    @cached_property
    def buffer(self) -> ChangeBuffer:
        return ChangeBuffer(self.spark, self.path("buffer"))

    @cached_property
    def archive(self) -> ChangeArchive:
        return ChangeArchive(self.spark, self.path("archive"))

    def replica_rows(self) -> dict[str, DataFrame]:
        """Return the current rows of each replica by table name, as the reports expect."""
        return {name: replica.rows() for name, replica in self.replicas.items()}

    def rejected_lines(self, table: TableSpec) -> StoredTable:
        """Return the quarantine table for the rejected export lines of ``table``."""
        columns = {
            "export": "string",
            "file_name": "string",
            "line_no": "bigint",
            "line_text": "string",
        }
        return self._quarantine(f"lines/{table.name}", columns, ["export", "line_no"])

    def all_rejected_lines(self) -> DataFrame:
        """Return the rejected lines of all tables."""
        return union_by_name(self.rejected_lines(table).read() for table in self.tables)

    def dead_letters(self, consumer: str) -> StoredTable:
        """Return the dead-letter table for messages that a consumer could not process."""
        return self._quarantine(f"messages/{consumer}", MESSAGE_COLUMNS, MESSAGE_ID)

    def dead_frames(self, consumer: str) -> StoredTable:
        """Return a consumer's dead-letter table for binary messages. ``id`` comes from the key, if decodable."""
        columns = {
            **MESSAGE_COLUMNS,
            "msg_key": "binary",
            "msg_value": "binary",
            "id": "bigint",
        }
        return self._quarantine(f"frames/{consumer}", columns, MESSAGE_ID)

    def all_dead_letters(self) -> DataFrame:
        """Return the dead letters of all consumers, tagged with the ``consumer`` name."""
        consumers = Folder(self.spark, self.path("quarantine", "messages")).children()
        dfs = (
            self.dead_letters(name).read().withColumn("consumer", F.lit(name))
            for name in consumers
        )
        return union_by_name(
            [
                empty_table(
                    self.spark,
                    {"consumer": "string", **MESSAGE_COLUMNS, "reason": "string"},
                ),
                *dfs,
            ]
        )

    @cached_property
    def unreadable_objects(self) -> StoredTable:
        """The quarantine table for archived bodies and envelopes that could not be read."""
        columns = {"object_path": "string", "ts_ms": "bigint", "envelope": "string"}
        return self._quarantine("objects", columns, ["object_path"])

    def _quarantine(
        self, name: str, columns: Mapping[str, str], key: Sequence[str]
    ) -> StoredTable:
        """Return a quarantine table that deduplicates records rejected again on a rerun or redelivery."""
        path = self.path("quarantine", name)
        return StoredTable(
            self.spark, path, {**columns, "reason": "string"}, key, distinct
        )

    def adopt_source_tables(self, data_dir: str) -> Warehouse:
        """Bootstrap the source tables from ``data_dir``. The files are read in place and never modified."""
        for name, table in self.source_tables.items():
            table.create(table_path(data_dir, name))
        return self

    def adopt_replicas(self, data_dir: str) -> Warehouse:
        """Bootstrap the replicas from ``data_dir``, skipping any that already exist."""
        for name, replica in self.replicas.items():
            replica.create(table_path(data_dir, name))
        return self

    def adopt_buffer(self, data_dir: str) -> Warehouse:
        """Bootstrap the buffer and its high-water mark from ``data_dir``, unless the buffer already exists."""
        self.buffer.adopt(table_path(data_dir, "change_buffer"))
        return self
