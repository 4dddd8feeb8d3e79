"""Build and parse buffer keys, archive batch labels and history paths."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec
from dealwake.functions.dates import as_utc

# A buffered event is stored under crm:TABLE:ID:TS_MS, and the high-water mark under crm:last_ts_ms.
KEY_PREFIX = "crm"
HIGH_WATER_MARK_KEY = f"{KEY_PREFIX}:last_ts_ms"

# An archive batch is labelled with its UTC run time. These are the equivalent Python and Spark formats.
_LABEL_STRFTIME = "%Y_%m_%d_%H_%M_%S"
_LABEL_PATTERN = "yyyy_MM_dd_HH_mm_ss"

_LABEL_REGEX = "(?!0000)[0-9]{4}(?:_[0-9]{2}){5}"
_NUMBER_REGEX = "(?:0|[1-9][0-9]{0,17})"


def format_batch_label(run_time: datetime) -> str:
    """Format ``run_time`` as an archive batch label. Labels sort chronologically."""
    return as_utc(run_time).strftime(_LABEL_STRFTIME)


def parse_batch_label(label: Column) -> Column:
    """Parse a batch label into a timestamp. Return null if it is invalid."""
    timestamp = F.try_to_timestamp(
        F.concat(label, F.lit("Z")), F.lit(_LABEL_PATTERN + "X")
    )
    return F.when(label.rlike(rf"\A{_LABEL_REGEX}\z"), timestamp)


def _build_table_name_regex(tables: Sequence[TableSpec]) -> str:
    return "(?:" + "|".join(re.escape(table.name) for table in tables) + ")"


def build_event_key(table_name: Column, row_id: Column, ts_ms: Column) -> Column:
    """Build an event's buffer key, ``crm:TABLE:ID:TS_MS``."""
    return F.concat_ws(":", F.lit(KEY_PREFIX), table_name, row_id, ts_ms)


def is_event_key(key: Column, tables: Sequence[TableSpec]) -> Column:
    """Match event keys for ``tables``, excluding the high-water mark and other applications' keys."""
    return key.rlike(
        rf"\A{KEY_PREFIX}:{_build_table_name_regex(tables)}:{_NUMBER_REGEX}:{_NUMBER_REGEX}\z"
    )


def parse_event_key(key: Column) -> dict[str, Column]:
    """Return ``withColumns`` expressions that extract the table, id and timestamp from an event key."""
    parts = F.split(key, ":")
    return {
        "table_name": F.get(parts, 1),
        "id": F.get(parts, 2).try_cast("bigint"),
        "ts_ms": F.get(parts, 3).try_cast("bigint"),
    }


def build_history_path(batch: Column, table_name: Column, row_id: Column) -> Column:
    """Build the path of a row's history within a batch, ``BATCH/TABLE/ID.json``."""
    return F.concat(F.concat_ws("/", batch, table_name, row_id), F.lit(".json"))


def is_history_path(path: Column, tables: Sequence[TableSpec]) -> Column:
    """Match history paths for ``tables`` whose batch label is a valid timestamp."""
    matches_pattern = path.rlike(
        rf"\A[^/]+/{_build_table_name_regex(tables)}/{_NUMBER_REGEX}\.json\z"
    )
    return (
        matches_pattern & parse_batch_label(F.substring_index(path, "/", 1)).isNotNull()
    )


def parse_history_path(path: Column) -> dict[str, Column]:
    """Return ``withColumns`` expressions that extract the batch, table and id from a history path."""
    parts = F.split(path, "/")
    return {
        "batch": F.get(parts, 0),
        "table_name": F.get(parts, 1),
        "id": F.substring_index(F.get(parts, 2), ".", 1).try_cast("bigint"),
    }
