"""CSV parsing and type casting as strict as a relational database's.

Spark's CSV parser tolerates unclosed quotes and accepts ``" 1"`` or ``1e3`` as numbers, so it
cannot identify the lines a load must reject. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TEXT_LENGTH = 255

# Null markers, unquoted and quoted.
_NULL_CELLS = ("", "NaN", '""', '"NaN"')

_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# The required format for values of each type.
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "decimal": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_cells(line: str, num_columns: int) -> Column:
    """Split a line into cells, keeping quotes. Return null for unclosed quotes or the wrong number of cells."""
    return F.expr(rf"""
        CASE WHEN NOT contains({line}, '"')
             THEN if(octet_length({line}) - octet_length(replace({line}, ',')) = {num_columns - 1}, split({line}, ','), NULL)
             WHEN {line} RLIKE r'\A{_CELL}(?:,{_CELL}){{{num_columns - 1}}}\z'
             THEN regexp_extract_all({line} || ',', r'({_CELL}),') END""")


def unquote_cell(cell: str) -> Column:
    """Unquote and unescape a cell from :func:`split_cells`. Empty and ``NaN`` cells become null."""
    return F.expr(f"""
        CASE WHEN {cell} IN {_NULL_CELLS} THEN NULL
             WHEN startswith({cell}, '"') THEN replace(substring({cell}, 2, length({cell}) - 2), '""', '"')
             ELSE {cell} END""")


def cast_cell(text: str, data_type: str) -> Column:
    """Cast text to the SQL type ``data_type``. Return null if it is malformed, too long or out of range."""
    if data_type == "string":
        return F.expr(f"if(length({text}) <= {MAX_TEXT_LENGTH}, {text}, NULL)")
    pattern = _TYPE_PATTERNS.get(data_type.partition("(")[0], r"\S+")
    return F.expr(
        rf"if({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {data_type}), NULL)"
    )
