"""A Parquet sink with upserts, for clusters without a table format that supports ``MERGE``.

A table is a list of Parquet directories called *parts*. A write adds one part and then publishes a small
manifest listing all parts, so commits are atomic and the cost of a micro-batch depends on its own size
rather than the table's. Rows that share a key are merged on read by the table's ``merge`` function,
an ordinary aggregation or window. Parts are immutable and are never deleted.

Like a streaming checkpoint, this requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.catalog import UNKNOWN_TYPE, quoted, schema_ddl
from dealwake.session import get_max_broadcast_bytes
from dealwake.sources.files import Folder
from dealwake.sources.tables import empty_table

# Maps each Parquet directory path to its size in bytes, oldest first.
Parts = dict[str, int]

# Reduces rows to one per key. The result must not depend on row order or on earlier partial merges.
Merge = Callable[[DataFrame], DataFrame]

_MANIFEST = "manifest.json"

logger = logging.getLogger(__name__)


class CommitConflict(RuntimeError):
    """A concurrent writer changed the data this write was based on. The job is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """One version of a table.

    ``marks`` are named high-water marks, committed atomically with the rows. ``appended`` lists the parts
    that added new rows in this version, as opposed to rewriting existing ones.
    """

    version: int
    columns: dict[str, str]
    parts: Parts
    marks: dict[str, int]
    appended: Parts


class StoredTable:
    """A table at ``path`` in which each part has one row per ``key``. Without a ``merge``, parts are just unioned."""

    # Compaction is triggered when the part count exceeds this threshold.
    max_parts = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Iterable[str] = (),
        merge: Merge | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._key = list(key)
        self._merge = merge
        self._absent = self._latest = Snapshot(-1, dict(columns), {}, {}, {})

    def exists(self) -> bool:
        return self._has_version(0)

    def create(
        self, adopt: str | None = None, marks: Mapping[str, int | None] | None = None
    ) -> None:
        """Create the table if it does not exist. ``adopt`` is a path of existing Parquet files to register in place."""
        if not self.exists():
            source_dir = Folder(self.spark, adopt) if adopt else None
            parts = {source_dir.qualified(): source_dir.size()} if source_dir else {}
            self._publish(
                Snapshot(0, self._absent.columns, parts, _advance_marks({}, marks), {})
            )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest. A table that does not exist yet is at version -1."""
        cached = self._latest
        version = self._latest_version(cached.version) if version is None else version
        if version == cached.version:
            return cached
        loaded = Snapshot(
            **json.loads(
                self._versions.read_text(f"{_version_name(version)}/{_MANIFEST}")
            )
        )
        self._latest = loaded if version > cached.version else cached
        return loaded

    def scan(self, parts: Parts, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Read the given parts without merging. Columns missing from a part are null."""
        read_schema = readable_columns(columns or self.snapshot().columns)
        if not parts:
            return empty_table(self.spark, read_schema)
        return self.spark.read.schema(schema_ddl(read_schema)).parquet(*parts)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the merged rows. The largest part is scanned without a shuffle as long as the others are small."""
        snapshot = snapshot or self.snapshot()
        parts, columns = snapshot.parts, snapshot.columns
        if self._merge is None or len(parts) < 2:
            return self.scan(parts, columns)

        base_path = max(parts, key=parts.get)
        delta_parts = {path: size for path, size in parts.items() if path != base_path}
        if sum(delta_parts.values()) > min(
            get_max_broadcast_bytes(self.spark), parts[base_path] // 8
        ):
            return self._merge(self.scan(parts, columns))
        base_df = self.scan({base_path: parts[base_path]}, columns)
        delta_df = self.scan(delta_parts, columns)
        key = F.struct(*self._key)
        delta_keys_df = F.broadcast(delta_df.select(key.alias("_touched")))
        changed_df = base_df.join(
            delta_keys_df, key == F.col("_touched"), "left_semi"
        ).unionByName(delta_df)
        return base_df.join(
            delta_keys_df, key == F.col("_touched"), "left_anti"
        ).unionByName(self._merge(changed_df))

    def appended_since(self, version: int, until: Snapshot) -> Parts:
        """Return the parts appended after ``version``, including any that have since been compacted."""
        snapshots = (
            self.snapshot(number) for number in range(version + 1, until.version + 1)
        )
        return {
            path: size
            for snapshot in snapshots
            for path, size in snapshot.appended.items()
        }

    def stage(self, rows: DataFrame, columns: Mapping[str, str] | None = None) -> Parts:
        """Write a part that stays invisible to readers until it is committed."""
        name = uuid4().hex
        _conform_to_schema(rows, columns or self.snapshot().columns).write.parquet(
            self._data.path_of(name)
        )
        return {self._data.path_of(name): self._data.size(name)}

    def commit(
        self,
        staged: Parts,
        *,
        replacing: Parts | None = None,
        marks: Mapping[str, int | None] | None = None,
        columns: Mapping[str, str] | None = None,
        only_after: Snapshot | None = None,
    ) -> None:
        """Commit staged parts on top of the latest snapshot, retrying if another writer commits first.

        Raises :class:`CommitConflict` if a part in ``replacing`` is no longer in the table, or if
        ``only_after`` is no longer the latest snapshot.
        """
        replacing = replacing or {}
        while True:
            current = self.snapshot()
            if replacing.keys() - current.parts.keys() or (
                only_after and only_after.version != current.version
            ):
                raise CommitConflict(f"{self.path} was changed by another writer")
            retained_parts = {
                path: size
                for path, size in current.parts.items()
                if path not in replacing
            }
            updated = Snapshot(
                current.version + 1,
                current.columns | dict(columns or {}),
                retained_parts | staged,
                _advance_marks(current.marks, marks),
                {} if replacing else staged,
            )
            if self._publish(updated):
                logger.info(
                    "Wrote %d bytes to %s as version %d",
                    sum(staged.values()),
                    self.path,
                    updated.version,
                )
                return

    def upsert(self, rows: DataFrame, **commit_options) -> None:
        """Upsert rows by key. Accepts the same options as :meth:`commit`."""
        self.append(
            self._merge(_conform_to_schema(rows, self.snapshot().columns)),
            **commit_options,
        )

    def append(
        self,
        rows: DataFrame,
        *,
        columns: Mapping[str, str] | None = None,
        **commit_options,
    ) -> None:
        """Append rows that are already unique by key. ``columns`` lists any columns to add to the schema."""
        merged_schema = self.snapshot().columns | dict(columns or {})
        self.commit(self.stage(rows, merged_schema), columns=columns, **commit_options)
        self.merge_small_parts()

    def overwrite(
        self, rows: DataFrame, marks: Mapping[str, int | None] | None = None
    ) -> None:
        """Replace the table's contents with ``rows``. Earlier versions stay readable."""
        self.commit(self.stage(rows), replacing=self.snapshot().parts, marks=marks)

    def compact(self) -> None:
        """Rewrite the table as one part, which makes reading it a plain scan."""
        snapshot = self.snapshot()
        if len(snapshot.parts) > 1:
            self._rewrite(snapshot)

    def merge_small_parts(self) -> None:
        """Compact the smallest parts, adding each next part that is no larger than their combined size.

        A large part is therefore rewritten only when the table has roughly doubled in size.
        """
        snapshot = self.snapshot()
        if len(snapshot.parts) <= self.max_parts:
            return
        to_compact: Parts = {}
        for path, size in sorted(snapshot.parts.items(), key=lambda part: part[1]):
            if len(to_compact) > self.max_parts // 2 and size > sum(
                to_compact.values()
            ):
                break
            to_compact[path] = size
        self._rewrite(replace(snapshot, parts=to_compact))

    def superseded(self) -> list[str]:
        """Return the data directories referenced only by earlier versions, excluding files registered in place."""
        latest = self.snapshot()
        unused = [
            path
            for path in map(self._data.path_of, self._data.children())
            if path not in latest.parts
        ]
        if not unused or latest.version < 1:
            return []
        reader = self.spark.read.schema("version bigint, parts map<string, bigint>")
        manifests_df = reader.json(
            self._versions.path, multiLine=True, recursiveFileLookup=True
        )
        paths_df = manifests_df.where(F.col("version") < latest.version).selectExpr(
            "explode(map_keys(parts)) AS path"
        )
        return sorted(
            row.path
            for row in paths_df.where(F.col("path").isin(unused)).distinct().collect()
        )

    def _has_version(self, version: int) -> bool:
        return self._versions.exists(_version_name(version))

    def _latest_version(self, known_version: int) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        step = 1
        while self._has_version(known_version + step):
            step *= 2
        candidates = range(known_version + 1, known_version + step)
        return known_version + bisect_left(
            candidates, True, key=lambda version: not self._has_version(version)
        )

    def _rewrite(self, snapshot: Snapshot) -> None:
        """Replace some parts by one with the same rows. If another writer has just merged them, that will do."""
        with suppress(CommitConflict):
            self.commit(
                self.stage(self.read(snapshot), snapshot.columns),
                replacing=snapshot.parts,
            )

    def _publish(self, snapshot: Snapshot) -> bool:
        with self._versions.staging() as staging_dir:
            self._versions.write_text(
                f"{staging_dir}/{_MANIFEST}", json.dumps(vars(snapshot), indent=1)
            )
            return self._versions.publish(staging_dir, _version_name(snapshot.version))


def distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Use as the ``merge`` when rows with the same key are exact duplicates."""
    return rows.distinct()


def readable_columns(columns: Mapping[str, str]) -> dict[str, str]:
    return {
        name: "string" if dtype == UNKNOWN_TYPE else dtype
        for name, dtype in columns.items()
    }


def _conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the table columns present in ``rows`` and cast them to the table's types, skipping untyped columns."""
    present = set(rows.columns)
    target_types = {
        quoted(name): dtype
        for name, dtype in columns.items()
        if name in present and dtype != UNKNOWN_TYPE
    }
    return rows.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in target_types.items())
    )


def _version_name(version: int) -> str:
    return f"{version:012d}"


def _advance_marks(
    marks: Mapping[str, int], updates: Mapping[str, int | None] | None
) -> dict[str, int]:
    maxima = {
        name: max(value, marks.get(name, value))
        for name, value in (updates or {}).items()
        if value is not None
    }
    return {**marks, **maxima}
