"""DuckDB SQL equivalents of the queries in :mod:`dealwake.plans.loading`."""

from __future__ import annotations

from dealwake.catalog import CRM_TABLES, DEALS, SEED_TABLES, TableSpec
from dealwake.plans.shared_sql import (
    ALL_DATA_COLUMNS,
    TOTAL_REVENUE,
    union_per_table,
    union_with_table_name,
)

_CELL_PATTERN = '("([^"]|"")*"|[^",]*)'

_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "decimal": "-?[0-9]+([.][0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _parse_cells_sql(table: TableSpec, *, repaired: bool = False) -> str:
    """Build SQL that parses the data lines of a table's CSV file into string columns."""
    cells = {
        name: f"nullif(nullif(cells[{position}], ''), 'NaN')"
        for position, name in enumerate(table.columns, 1)
    }
    if repaired and table is DEALS:
        cells["product"] = (
            f"CASE {cells['product']} WHEN 'PumpPro' THEN 'Pump Pro' ELSE {cells['product']} END"
        )
    return f"""
    SELECT file_name, line_no, line_text,
           regexp_full_match(line_text, '{_CELL_PATTERN}(,{_CELL_PATTERN}){{{len(cells) - 1}}}') AS well_formed,
           {", ".join(f"{cell} AS {name}" for name, cell in cells.items())}
    FROM (SELECT *, list_transform(regexp_extract_all(line_text || ',', '{_CELL_PATTERN},', 1),
                                   lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)) AS cells
          FROM csv_lines
          WHERE file_name = '{table.file_name}' AND line_text NOT IN ('', '{",".join(table.columns)}'))"""


def _cast_cell_sql(table: TableSpec, name: str) -> str:
    data_type = table.columns[name]
    if data_type == "string":
        return f"CASE WHEN length({name}) <= 255 THEN {name} END"
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') THEN TRY_CAST({name} AS {data_type}) END"


def _cast_cells_sql(table: TableSpec) -> str:
    return ", ".join(
        f"{_cast_cell_sql(table, name)} AS {name}" for name in table.columns
    )


def _validate_lines_sql(
    table: TableSpec, *, repaired: bool = False, parent_prefix: str = ""
) -> str:
    """Build SQL that lists each CSV data line's constraint violations in a ``breaches`` column."""

    def build_violation_sql(name: str) -> str:
        cases = [
            f"WHEN {name} IS NULL THEN "
            + ("'required'" if name in table.required else "NULL")
        ]
        cases.append(f"WHEN {_cast_cell_sql(table, name)} IS NULL THEN 'type'")
        if choice := table.choices.get(name):
            cases.append(f"WHEN {name} NOT IN {choice.values} THEN '{choice.rule}'")
        if parent := table.parents.get(name):
            parent_keys_sql = f"SELECT p.{name} FROM {parent_prefix}{parent.name} p WHERE p.{name} IS NOT NULL"
            cases.append(f"WHEN {name} NOT IN ({parent_keys_sql}) THEN 'parent'")
        if name == table.natural_key:
            cases.append(
                f"WHEN {name} IN (SELECT t.{name} FROM {table.name} t) THEN 'unique'"
            )
        return f"{{column_name: '{name}', rule: CASE {' '.join(cases)} END}}"

    key = table.natural_key
    return f"""
    SELECT * REPLACE (if(well_formed AND {key} IS NOT NULL AND line_no > first_line,
                         list_prepend({{column_name: '{key}', rule: 'unique'}}, breaches), breaches) AS breaches)
    FROM (SELECT *, min(line_no) FILTER (len(breaches) = 0) OVER (PARTITION BY {key}) AS first_line
          FROM (SELECT *, if(well_formed, list_filter(findings, lambda v: v.rule IS NOT NULL),
                             [{{column_name: NULL, rule: 'malformed'}}]) AS breaches
                FROM (SELECT *, [{", ".join(map(build_violation_sql, table.columns))}] AS findings
                      FROM ({_parse_cells_sql(table, repaired=repaired)}))))"""


def _load_rows_sql(table: TableSpec, parent_prefix: str = "") -> str:
    return f"""
    SELECT (SELECT coalesce(max(id), 0) FROM {table.name}) + row_number() OVER (ORDER BY line_no) AS id,
           line_no, {_cast_cells_sql(table)}
    FROM ({_validate_lines_sql(table, repaired=True, parent_prefix=parent_prefix)}) WHERE len(breaches) = 0"""


_PARENTS_AFTER_LOAD = ",\n".join(
    f"grown_{table.name} AS (SELECT * FROM {table.name} UNION ALL BY NAME {_load_rows_sql(table)})"
    for table in SEED_TABLES
)

CSV_SCAN = f"""
SELECT table_name, line_no, {ALL_DATA_COLUMNS}
FROM ({union_with_table_name(lambda table: f"SELECT line_no, {_cast_cells_sql(table)} FROM ({_parse_cells_sql(table)}) WHERE well_formed")})"""

VALIDATE_LOAD = union_per_table(
    lambda table: f"SELECT file_name, line_no, unnest(breaches, recursive := true) FROM ({_validate_lines_sql(table)})"
)

SEED_TABLES_LOAD = union_with_table_name(_load_rows_sql, SEED_TABLES)

DEALS_CSV_REPAIR = f"SELECT {', '.join(DEALS.columns)} FROM ({_parse_cells_sql(DEALS, repaired=True)}) WHERE well_formed"

DEALS_LOAD = _load_rows_sql(DEALS)

QUARANTINED_LINES = f"""
WITH {_PARENTS_AFTER_LOAD}
SELECT file_name, line_no, line_text,
       array_to_string(list_transform(breaches, lambda b: concat_ws(':', b.rule, b.column_name)), ', ') AS reason
FROM ({union_per_table(lambda table: _validate_lines_sql(table, repaired=True, parent_prefix="grown_"), CRM_TABLES)})
WHERE len(breaches) > 0"""

EXPORTS_TO_REVENUE = f"""
WITH {_PARENTS_AFTER_LOAD},
closed AS (
    SELECT account, close_value FROM deals WHERE close_date IS NOT NULL
    UNION ALL
    SELECT account, close_value FROM ({_load_rows_sql(DEALS, "grown_")}) WHERE close_date IS NOT NULL)
SELECT sector, {TOTAL_REVENUE}
FROM closed
JOIN (SELECT * FROM grown_accounts QUALIFY id = max(id) OVER (PARTITION BY account)) USING (account)
GROUP BY sector"""

DATABASE_TABLE_IO = "SELECT * FROM deals"
