"""Persistent replicas of source tables."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.catalog import (
    TIMESTAMP_COLUMNS,
    UNKNOWN_TYPE,
    TableSpec,
    literal,
    quoted,
    schema_ddl,
)
from dealwake.operators.replication import (
    METADATA_COLUMNS,
    to_change_records,
    to_correction_records,
    get_live_rows,
    merge_few_records,
    merge_records,
    prune_superseded_records,
)
from dealwake.session import get_max_broadcast_bytes
from dealwake.stores.table import (
    CommitConflict,
    Parts,
    Snapshot,
    StoredTable,
    readable_columns,
)
from dealwake.workspace import materialize

# High-water mark keys: the timestamps of the latest applied change and the latest truncate.
LATEST_CHANGE = "latest_change"
LAST_TRUNCATE = "last_truncate"

RESERVED_COLUMNS = ("id", *TIMESTAMP_COLUMNS, *METADATA_COLUMNS)

_BUCKET_BYTES = 128 << 20


def _record_columns(table: TableSpec) -> dict[str, str]:
    return {
        "id": "bigint",
        **table.wire_columns,
        **TIMESTAMP_COLUMNS,
        **METADATA_COLUMNS,
    }


def data_columns(snapshot: Snapshot) -> dict[str, str]:
    """Return a replica's columns, excluding the id, timestamp and version metadata columns."""
    return {
        name: dtype
        for name, dtype in snapshot.columns.items()
        if name not in RESERVED_COLUMNS
    }


def _parse_bucket_count(path: str) -> int:
    """Parse the bucket count from a part's directory name. Return 0 if the part is not bucketed."""
    match = re.search(r"-(\d+)-buckets$", path)
    return int(match[1]) if match else 0


def _split_base_and_deltas(parts: Parts) -> tuple[str, Parts]:
    base_path = max(
        parts, key=lambda path: (_parse_bucket_count(path) > 0, parts[path])
    )
    return base_path, {path: size for path, size in parts.items() if path != base_path}


class Replica(StoredTable):
    """The current state of a source table. Supports concurrent writes from the stream and the daily job.

    Recent deltas are merged on read with a large *base*, which is never shuffled. While the deltas are small,
    their ids are broadcast. Once they exceed the broadcast threshold, the base is rewritten bucketed by id.
    ``on_change`` is called after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: TableSpec,
        on_change: Callable[[], None] = lambda: None,
    ) -> None:
        super().__init__(spark, path, _record_columns(table), ["id"], merge_few_records)
        self.table = table
        self._on_change = on_change

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the merged records. Filters are pushed down to the scan of unchanged base rows."""
        snapshot = snapshot or self.snapshot()
        if len(snapshot.parts) < 2 or self._needs_buckets(snapshot.parts):
            return super().read(snapshot)
        base_path, delta_parts = _split_base_and_deltas(snapshot.parts)
        deltas = self.scan(delta_parts, snapshot.columns)
        if self._are_few(delta_parts):
            base = self.scan({base_path: 0}, snapshot.columns)
            changed_ids = F.broadcast(deltas.select("id"))
        else:
            base = self.spark.table(self._bucketed_table(base_path, snapshot.columns))
            changed_ids = deltas.select("id")
        records_to_merge = base.join(changed_ids, "id", "left_semi").unionByName(deltas)
        return base.join(changed_ids, "id", "left_anti").unionByName(
            merge_few_records(records_to_merge)
        )

    def commit(self, staged: Parts, **options) -> None:
        super().commit(staged, **options)
        self._on_change()

    def stored_spec(self, snapshot: Snapshot) -> TableSpec:
        """Return the table spec with the snapshot's typed columns, including any added by schema evolution."""
        columns = {
            name: dtype
            for name, dtype in data_columns(snapshot).items()
            if dtype != UNKNOWN_TYPE
        }
        return replace(self.table, columns=columns)

    def rows(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the live rows with ``id``, the data columns and both timestamp columns."""
        snapshot = snapshot or self.snapshot()
        return get_live_rows(self.read(snapshot)).select(
            "id", *map(quoted, data_columns(snapshot)), *TIMESTAMP_COLUMNS
        )

    def apply(self, changes: DataFrame, **commit_options) -> None:
        """Apply upserts and deletes in arrival order, without reading the existing rows."""
        self.append(merge_records(to_change_records(changes)), **commit_options)

    def correct(self, records: DataFrame) -> None:
        """Write corrected records, one per id. Changes streamed after the records were read take precedence."""
        self.append(to_correction_records(records))

    def retype(self, columns: Mapping[str, str]) -> None:
        """Rewrite the table if ``columns`` widens a column whose type is already known."""
        snapshot = self.snapshot()
        if any(
            snapshot.columns.get(name, dtype) not in (dtype, UNKNOWN_TYPE)
            for name, dtype in columns.items()
        ):
            staged = self.stage(self.read(snapshot), snapshot.columns | columns)
            self.commit(
                staged, replacing=snapshot.parts, columns=columns, only_after=snapshot
            )

    def merge_small_parts(self) -> None:
        super().merge_small_parts()
        if self._needs_buckets(self.snapshot().parts):
            self.compact()

    def compact(self) -> None:
        """Compact the current parts into a bucketed base, even if the stream merges some of them concurrently.

        In that case their records are stored twice, which does not affect the merged result.
        """
        snapshot = self.snapshot()
        if len(snapshot.parts) < 2:
            return
        staged = self.stage_base(snapshot)
        while remaining_parts := {
            path: size
            for path, size in self.snapshot().parts.items()
            if path in snapshot.parts
        }:
            with suppress(CommitConflict):
                self.commit(staged, replacing=remaining_parts)

    def stage_base(self, snapshot: Snapshot) -> Parts:
        """Stage a snapshot's merged records as one part bucketed by id, invisible to readers until committed."""
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(sum(snapshot.parts.values()) // _BUCKET_BYTES + 2, max_buckets)
        part_name = f"{uuid4().hex}-{buckets}-buckets"
        path = self._data.path_of(part_name)
        self._data.create(part_name)
        self.read(snapshot).repartition(buckets, "id").write.insertInto(
            self._bucketed_table(path, snapshot.columns)
        )
        return {path: self._data.size(part_name)}

    def changed_rows(self, since: int, until: Snapshot) -> tuple[DataFrame, DataFrame]:
        """Return before and after images (declared columns) of rows written between version ``since`` and ``until``."""
        columns = _record_columns(self.table)
        appended_records = self.scan(self.appended_since(since, until), columns)
        previous_records = self.read(replace(self.snapshot(since), columns=columns))
        before = materialize(
            previous_records.join(appended_records.select("id"), "id", "left_semi")
        )
        return get_live_rows(before), get_live_rows(
            merge_records(before.unionByName(appended_records))
        )

    def _are_few(self, parts: Parts) -> bool:
        return sum(parts.values()) <= get_max_broadcast_bytes(self.spark)

    def _needs_buckets(self, parts: Parts) -> bool:
        base_path, delta_parts = _split_base_and_deltas(parts)
        return not _parse_bucket_count(base_path) and not self._are_few(delta_parts)

    def _bucketed_table(self, path: str, columns: Mapping[str, str]) -> str:
        """Register ``path`` as an external table, because Spark reads bucketing metadata only from the catalog."""
        definition = f"""({schema_ddl(readable_columns(columns))}) USING parquet
            CLUSTERED BY (id) SORTED BY (id) INTO {_parse_bucket_count(path)} BUCKETS LOCATION {literal(path)}"""
        table_name = (
            f"dealwake_base_{hashlib.sha256(definition.encode()).hexdigest()[:24]}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
        return table_name


class TruncatableReplica(StoredTable):
    """A replica in which a truncate discards all records with earlier timestamps, including late-arriving ones."""

    def __init__(self, spark: SparkSession, path: str, table: TableSpec) -> None:
        super().__init__(spark, path, _record_columns(table), ["id"], self._thin_out)

    def _not_void(self, records: DataFrame, snapshot: Snapshot) -> DataFrame:
        truncated_at = snapshot.marks.get(LAST_TRUNCATE)
        return (
            records
            if truncated_at is None
            else records.where(F.col("stream_ts") >= truncated_at)
        )

    def _thin_out(self, records: DataFrame) -> DataFrame:
        return prune_superseded_records(self._not_void(records, self.snapshot()))

    def rows(self) -> DataFrame:
        """Return the live rows after merging the changes since the last truncate."""
        snapshot = self.snapshot()
        return get_live_rows(
            merge_records(self._not_void(self.scan(snapshot.parts), snapshot))
        )

    def apply(self, changes: DataFrame, truncated_at: int | None) -> None:
        """Write a batch of changes and its latest truncate timestamp in a single commit."""
        self.upsert(to_change_records(changes), marks={LAST_TRUNCATE: truncated_at})
