"""Parsing and validation of exported CSV lines against the source's constraints.

Input rows have ``file_name``, ``line_no`` and ``line_text`` columns. Cells are never trimmed. Only the first
violation per cell is reported, in the order below. Nulls pass every rule except ``required``:

* ``type``: the value cannot be cast to the column's type.
* ``required``: the value is null in a required column.
* the column's allowed-values rule, such as ``stage``.
* ``parent``: the foreign key has no match in the parent table.
* ``unique``: the natural key already exists in the table or on an earlier accepted line.

A line with the wrong number of cells or an unclosed quote violates only the ``malformed`` rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec, literal, quoted
from dealwake.functions.arrays import evaluate_once
from dealwake.functions.cells import unquote_cell, split_cells, cast_cell
from dealwake.operators.joins import deduplicate_by_name, lookup
from dealwake.workspace import materialize

# Column name -> {incorrect value: replacement}.
Repairs = Mapping[str, Mapping[str, str]]

MALFORMED = "malformed"

_LINE_METADATA_COLUMNS = ("file_name", "line_no", "line_text")

# Sentinel line number that gives existing rows precedence over all input lines in the uniqueness check.
_LOADED_ROW_LINE_NO = -(2**63)


def parse_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Parse the data lines of a table's file into string columns and add a ``well_formed`` flag.

    Blank lines and headers are skipped anywhere in the file.
    """
    is_data = (F.col("file_name") == table.file_name) & ~F.col("line_text").isin(
        "", ",".join(table.columns)
    )
    cells = {
        name: unquote_cell(f"_cells[{index}]")
        for index, name in enumerate(table.columns)
    }
    return (
        lines.where(is_data)
        .withColumn(
            "_cells", evaluate_once(split_cells("line_text", len(table.columns)))
        )
        .withColumns({"well_formed": F.isnotnull("_cells"), **cells})
        .drop("_cells")
    )


def cast_cells(table: TableSpec) -> dict[str, Column]:
    """Return ``withColumns`` expressions that cast string cells to the table's types. Invalid values become null."""
    return {
        name: cast_cell(quoted(name), column_type)
        for name, column_type in table.columns.items()
    }


def repair_values(df: DataFrame, repairs: Repairs) -> DataFrame:
    """Apply exact-match value replacements per column."""
    for column, replacements in repairs.items():
        df = df.replace(dict(replacements), subset=[column])
    return df


def validate_lines(
    lines: DataFrame,
    table: TableSpec,
    loaded_tables: Mapping[str, DataFrame],
    repairs: Repairs | None = None,
) -> DataFrame:
    """Validate a table's file and return every data line with typed columns and an ``accepted`` flag.

    The ``broken`` struct records the violated rule, if any, for each column. ``loaded_tables`` provides the
    existing rows of the table and its parents. The other rules are applied once and materialized, because the
    uniqueness check depends on which lines pass them. Uniqueness is recomputed on each read of the result.
    """
    parsed = repair_values(parse_lines(lines, table), repairs or {})
    validated = _with_accepted_flag(
        materialize(_apply_rules_except_unique(parsed, table, loaded_tables))
    )
    if table.natural_key is None:
        return validated
    return _with_accepted_flag(
        _flag_duplicates(validated, loaded_tables[table.name], table.natural_key)
    )


def _with_accepted_flag(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "accepted", F.expr("well_formed AND coalesce(broken.*) IS NULL")
    )


def _apply_rules_except_unique(
    parsed: DataFrame, table: TableSpec, loaded_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply every validation rule except ``unique``."""
    lines = parsed.withColumns(
        {"_text": F.struct(*map(quoted, table.columns)), **cast_cells(table)}
    )
    for column, parent in table.parents.items():
        parent_keys = deduplicate_by_name(
            loaded_tables[parent.name], parent.natural_key
        ).select("*", F.lit(True))
        lines = lookup(
            lines, parent_keys.toDF(column, f"_found_{column}"), column, "left"
        )
    rules_sql = ", ".join(
        f"{_first_violated_rule_sql(table, name)} AS {quoted(name)}"
        for name in table.columns
    )
    return lines.selectExpr(
        *_LINE_METADATA_COLUMNS,
        "well_formed",
        *map(quoted, table.columns),
        f"struct({rules_sql}) AS broken",
    )


def _first_violated_rule_sql(table: TableSpec, name: str) -> str:
    """Build a SQL expression that returns the first rule a cell violates."""
    column = quoted(name)
    violations = {"type": f"{column} IS NULL AND _text.{column} IS NOT NULL"}
    if name in table.required:
        violations["required"] = f"{column} IS NULL AND well_formed"
    if constraint := table.choices.get(name):
        violations[constraint.rule] = (
            f"{column} NOT IN ({', '.join(map(literal, constraint.values))})"
        )
    if name in table.parents:
        violations["parent"] = (
            f"{column} IS NOT NULL AND {quoted('_found_' + name)} IS NULL"
        )
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN {literal(rule)}"
            for rule, condition in violations.items()
        )
        + " END"
    )


def _flag_duplicates(validated: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Apply the ``unique`` rule. Only keys are shuffled, and only duplicate keys are joined back."""
    incoming_keys = validated.select(
        key, "line_no", F.when(F.col("accepted"), F.col("line_no")).alias("claim")
    )
    existing_keys = existing.select(
        key, F.lit(_LOADED_ROW_LINE_NO), F.lit(_LOADED_ROW_LINE_NO)
    )
    duplicate_keys = (
        incoming_keys.union(existing_keys)
        .where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.min("claim").alias("_winner"), F.max("line_no").alias("_last"))
        .where("_last > _winner")
        .drop("_last")
    )
    violated_rule = F.expr(
        f"coalesce(broken.{quoted(key)}, if(line_no > _winner, 'unique', NULL))"
    )
    joined = lookup(validated, duplicate_keys, key, "left")
    return joined.withColumn(
        "broken", F.col("broken").withField(quoted(key), violated_rule)
    ).drop("_winner")


def list_violations(validated: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per violation, with ``file_name``, ``line_no``, ``column_name`` and ``rule``."""
    violations = [f"NULL, if(well_formed, NULL, '{MALFORMED}')"]
    violations += [f"{literal(name)}, broken.{quoted(name)}" for name in table.columns]
    stack_expr = (
        f"stack({len(violations)}, {', '.join(violations)}) AS (column_name, rule)"
    )
    return (
        validated.where("NOT accepted")
        .selectExpr("file_name", "line_no", stack_expr)
        .where("rule IS NOT NULL")
    )


def rejected_lines(validated: DataFrame, table: TableSpec) -> DataFrame:
    """Return the raw rejected lines with a ``reason`` such as ``unique:account, type:employees``."""
    reasons = ", ".join(
        f"broken.{quoted(name)} || {literal(':' + name)}" for name in table.columns
    )
    reason_expr = (
        f"if(well_formed, concat_ws(', ', {reasons}), '{MALFORMED}') AS reason"
    )
    return validated.where("NOT accepted").selectExpr(
        *_LINE_METADATA_COLUMNS, reason_expr
    )
