"""Builders for small input tables. All names, amounts and malformed strings in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from dealwake.catalog import TOPIC_PREFIX
from dealwake.sources.tables import INPUT_TABLES, read_table, stream_table

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(20,2)": pa.decimal128(20, 2),
}


class InputTables:
    """A folder of initially empty input tables. Each append writes a new file, which becomes a new micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.path = str(folder)
        for name in INPUT_TABLES:
            self.add(name, [])

    def add(self, name: str, rows: Iterable[Mapping]) -> None:
        """Append rows to a table. Missing columns default to null, and decimals may be given as strings."""
        rows = list(rows)
        columns = {}
        for column, sql_type in INPUT_TABLES[name].items():
            values = [row.get(column) for row in rows]
            if sql_type.startswith("decimal"):
                values = [None if value is None else Decimal(value) for value in values]
            columns[column] = pa.array(values, _ARROW_TYPES[sql_type])
        folder = Path(self.path, f"{name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file and rename it, so a running stream never reads a partial file.
        final_path = folder / f"part-{len(list(folder.iterdir()))}.parquet"
        pq.write_table(pa.table(columns), folder / "_unfinished")
        (folder / "_unfinished").rename(final_path)

    def send(self, *messages: Mapping) -> None:
        self.add("change_messages", messages)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def stream(self, name: str = "change_messages") -> DataFrame:
        return stream_table(self.spark, self.path, name)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid a round trip to Python workers on every scan."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def replica_row(
    row_id: int, stream_ts: int = 10, batch_ts: int | None = None, **columns: object
) -> dict:
    """Build a replica row."""
    return {"id": row_id, "stream_ts": stream_ts, "batch_ts": batch_ts, **columns}


def envelope(
    op: str | None,
    ts_ms: int | None,
    after: Mapping | None = None,
    before: Mapping | None = None,
) -> str:
    fields = {
        "before": before,
        "after": after,
        "source": {"ts_ms": 1, "db": "raw"},
        "op": op,
        "ts_ms": ts_ms,
    }
    return json.dumps(fields, ensure_ascii=False, separators=(",", ":"))


def message(
    offset: int,
    row_id: int | None,
    value: str | None,
    table: str = "deals",
    **overrides: object,
) -> dict:
    """Build a message on partition 0 with a broker timestamp ``offset`` seconds after ``BASE_TIME``."""
    return {
        "topic": TOPIC_PREFIX + table,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_time": BASE_TIME + timedelta(seconds=offset),
        "msg_key": None if row_id is None else f'{{"id":{row_id}}}',
        "msg_value": value,
        **overrides,
    }


def change_message(
    offset: int,
    row_id: int,
    op: str,
    ts_ms: int,
    table: str = "deals",
    **columns: object,
) -> dict:
    """Build a message that upserts a row with ``columns``, or deletes it."""
    return message(
        offset,
        row_id,
        envelope(op, ts_ms, None if op == "d" else {"id": row_id, **columns}),
        table,
    )


def buffer_entry(row_id: int, ts_ms: int, value: str, table: str = "deals") -> dict:
    return {"entry_key": f"crm:{table}:{row_id}:{ts_ms}", "entry_value": value}


def mark(value: object) -> dict:
    return {"entry_key": "crm:last_ts_ms", "entry_value": str(value)}


def archive_object(
    batch: str, row_id: int, envelopes: Mapping[int, str], table: str = "deals"
) -> dict:
    """Build an archive object containing a row's envelopes keyed by timestamp."""
    return {
        "object_path": f"{batch}/{table}/{row_id}.json",
        "body": json.dumps(envelopes, indent=4),
    }


def csv_file(table: str, *lines: str, first_line: int = 1) -> list[dict]:
    numbered_lines = enumerate(lines, start=first_line)
    return [
        {"line_no": line_no, "file_name": f"{table}.csv", "line_text": text}
        for line_no, text in numbered_lines
    ]
