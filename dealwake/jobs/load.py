"""Load CSV exports into the source tables, and apply corrections to export files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import KNOWN_CORRECTIONS, TableSpec
from dealwake.functions.dates import epoch_days_to_dates, dates_to_epoch_days
from dealwake.operators.joins import union_by_name
from dealwake.operators.timeline import number_rows
from dealwake.operators.validation import (
    MALFORMED,
    Repairs,
    validate_lines,
    parse_lines,
    rejected_lines,
    repair_values,
)
from dealwake.session import run_concurrently
from dealwake.sources.exports import write_csv
from dealwake.stores.table import Parts, Snapshot
from dealwake.stores.warehouse import Warehouse
from dealwake.workspace import materialize, scratch_scope


class RejectedLinesError(ValueError):
    """Raised when a line violates a constraint during a strict load, before anything is written."""


@dataclass(frozen=True)
class _ValidatedFile:
    table: TableSpec
    checked_against: Snapshot
    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        accepted_df = self.lines.where("accepted").select(
            "line_no", _line_digest(), *self.table.columns
        )
        return accepted_df.withColumns(dates_to_epoch_days(self.table))

    @property
    def rejected(self) -> DataFrame:
        return rejected_lines(self.lines, self.table)


def load_export(
    warehouse: Warehouse,
    lines_df: DataFrame,
    export: str,
    tables: Sequence[TableSpec] | None = None,
    *,
    repairs: Mapping[str, Repairs] = KNOWN_CORRECTIONS,
    strict: bool = False,
) -> None:
    """Append an export's valid lines to their tables, and quarantine the invalid ones.

    Parent tables load first, so foreign keys can reference rows in the same export. Accepted lines get consecutive
    ids in file order, and each table is written in a single commit. A rerun skips only the lines that this
    ``export`` has already loaded or quarantined, matched on line number and text, so files can be appended to
    or replaced. With ``strict``, any rejected line raises :class:`RejectedLinesError` before any table
    is written.
    """
    spark = warehouse.spark
    tables = tables or warehouse.tables
    snapshots = {
        name: source.snapshot() for name, source in warehouse.source_tables.items()
    }
    loaded_dfs = {
        name: source.read(snapshots[name])
        for name, source in warehouse.source_tables.items()
    }

    def validate_file(table: TableSpec) -> _ValidatedFile | None:
        """Validate the unprocessed lines in a table's file. Return None if there are none."""
        snapshot = snapshots[table.name]
        pending_df = lines_df.where(F.col("file_name") == table.file_name)
        if _export_marker_key(export) in snapshot.marks:
            pending_df = materialize(
                _filter_unprocessed_lines(
                    pending_df,
                    export,
                    loaded_dfs[table.name],
                    warehouse.rejected_lines(table).read(),
                )
            )
        if pending_df.isEmpty():
            return None
        validated_df = validate_lines(
            pending_df, table, loaded_dfs, repairs.get(table.name)
        )
        return _ValidatedFile(table, snapshot, materialize(validated_df))

    with scratch_scope(spark):
        files_by_level: list[list[_ValidatedFile]] = []
        for level in _group_by_dependency_level(tables):
            files = list(
                filter(
                    None,
                    run_concurrently(
                        spark, [partial(validate_file, table) for table in level]
                    ),
                )
            )
            for file in files:
                if strict and (line := file.rejected.orderBy("line_no").first()):
                    raise RejectedLinesError(
                        f"{line.file_name}, line {line.line_no}: {line.reason}"
                    )
                loaded_dfs[file.table.name] = union_by_name(
                    [loaded_dfs[file.table.name], file.accepted]
                )
            files_by_level.append(files)
        for files in files_by_level:
            run_concurrently(
                spark,
                [
                    partial(_write_validated_file, warehouse, export, file)
                    for file in files
                ],
            )


def _group_by_dependency_level(
    tables: Sequence[TableSpec],
) -> Iterator[list[TableSpec]]:
    """Yield groups of tables in topological order. Tables within a group can be loaded concurrently."""
    tables_by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter(
        {
            table.name: [
                parent.name
                for parent in table.parents.values()
                if parent.name in tables_by_name
            ]
            for table in tables
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [tables_by_name[name] for name in ready]
        sorter.done(*ready)


def _line_digest() -> Column:
    return F.xxhash64("line_text").alias("line_digest")


def _filter_unprocessed_lines(
    lines_df: DataFrame, export: str, loaded_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Exclude lines already loaded or rejected for this export, matching on line number and text hash."""
    processed_df = union_by_name(
        [loaded_df, rejected_df.select("export", "line_no", _line_digest())]
    ).where(F.col("export") == export)
    return (
        lines_df.select("*", _line_digest())
        .join(processed_df, ["line_no", "line_digest"], "left_anti")
        .drop("line_digest")
    )


def _export_marker_key(export: str) -> str:
    """Return the marker key set once a table has processed an export. It lets a first load skip the anti-join."""
    return f"seen:{export}"


def _write_validated_file(
    warehouse: Warehouse, export: str, file: _ValidatedFile
) -> None:
    """Quarantine rejected lines before committing accepted rows, so every processed line is persisted."""
    source = warehouse.source_tables[file.table.name]
    quarantine = warehouse.rejected_lines(file.table)

    def stage_accepted() -> Parts:
        max_id = (
            source.read(file.checked_against)
            .selectExpr("coalesce(max(id), 0)")
            .scalar()
        )
        numbered_df = number_rows(file.accepted, "place", [], ["line_no"])
        return source.stage(
            numbered_df.withColumns(
                {"id": max_id + F.col("place"), "export": F.lit(export)}
            )
        )

    quarantine_rejected = partial(
        quarantine.upsert, file.rejected.withColumn("export", F.lit(export))
    )
    staged_parts, _ = run_concurrently(
        warehouse.spark, [stage_accepted, quarantine_rejected]
    )
    source.commit(
        staged_parts,
        marks={_export_marker_key(export): 1},
        only_after=file.checked_against,
    )


def read_loaded_rows(warehouse: Warehouse, table: TableSpec, export: str) -> DataFrame:
    """Read the rows an export added to a table: ``id``, ``line_no`` and the data columns, with dates decoded."""
    loaded_df = (
        warehouse.source_tables[table.name].read().where(F.col("export") == export)
    )
    return loaded_df.select("id", "line_no", *table.columns).withColumns(
        epoch_days_to_dates(table)
    )


def repair_export(
    warehouse: Warehouse,
    lines_df: DataFrame,
    export: str,
    table: TableSpec,
    repairs: Repairs,
    output_path: str,
) -> None:
    """Write a copy of a table's CSV file with only ``repairs`` applied. Malformed lines are quarantined."""
    parsed_df = parse_lines(lines_df, table)
    repaired_df = repair_values(
        parsed_df.where("well_formed").select(*table.columns), repairs
    )
    malformed_df = parsed_df.where(~F.col("well_formed")).withColumns(
        {"export": F.lit(export), "reason": F.lit(MALFORMED)}
    )
    quarantine = warehouse.rejected_lines(table)
    run_concurrently(
        warehouse.spark,
        [
            partial(write_csv, repaired_df, output_path),
            partial(quarantine.upsert, malformed_df),
        ],
    )
