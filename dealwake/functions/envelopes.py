"""Parse and build JSON CDC envelopes: ``{"before": IMAGE, "after": IMAGE, "source": {...}, "op", "ts_ms"}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec, literal, quoted, struct_type

CREATE = "c"
UPDATE = "u"
SNAPSHOT_READ = "r"
DELETE = "d"
TRUNCATE = "t"
UPSERT_OPS = (CREATE, UPDATE, SNAPSHOT_READ)

_STRICT_JSON_OPTIONS = """
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'mismatch')"""


def parse_json(json_col: str, value_type: str) -> Column:
    """Parse ``json_col`` into a struct of ``value`` and ``mismatch``. Return null for malformed JSON.

    ``mismatch`` is non-null if any field does not match its declared type.

    ``from_json`` ignores trailing content after the first value, so the input is wrapped in a single-element
    array, inside an object that ends with a sentinel field. It also continues after errors and does not
    distinguish syntax errors from type mismatches, so the few inputs with errors are rechecked by the strict parser.
    Those inputs, and any containing a bracket that could close the array, must also parse as an object member.
    """
    wrapped = f"""'{{"value":[' || {json_col} || '],"reached_end":true}}'"""
    schema = literal(f"value array<{value_type}>, reached_end boolean, mismatch string")
    is_well_formed = f"""
        json.reached_end
        AND if(json.mismatch IS NULL, size(json.value) = 1, try_parse_json(json.mismatch) IS NOT NULL)
        AND (json.mismatch IS NULL AND NOT contains({json_col}, ']')
             OR json_object_keys('{{"value":' || {json_col} || '}}') IS NOT NULL)"""
    return F.expr(
        f"""
        transform(array(from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})),
                  json -> if({is_well_formed}, struct(get(json.value, 0) AS value, json.mismatch), NULL))[0]"""
    )


def extract_key_id(key_col: str) -> Column:
    """Extract ``id`` from a message key. Keys in the usual compact format bypass the JSON parser."""
    id_expr = f"try_cast(substring_index(substring_index({key_col}, ':', -1), '}}', 1) AS bigint)"
    fast_path_id = F.expr(
        f"""if('{{"id":' || {id_expr} || '}}' = {key_col}, {id_expr}, NULL)"""
    )
    return F.coalesce(
        fast_path_id, parse_json(key_col, "struct<id: bigint>")["value"]["id"]
    )


def parse_envelope(
    json_col: str, image_type: str, images: Sequence[str] = ("after",)
) -> Column:
    """Parse an envelope with :func:`parse_json`, skipping row images not listed in ``images``."""
    return parse_json(
        json_col,
        struct_type(
            {"op": "string", "ts_ms": "bigint"} | dict.fromkeys(images, image_type)
        ),
    )


def validate_envelope(parsed_col: str, images: Sequence[str] = ("after",)) -> Column:
    """Validate a parsed envelope and return a struct of ``op``, ``ts_ms``, the row images and ``fault``.

    ``fault`` is the reason the envelope cannot be applied to a table, or null if it is valid. The other fields
    are null if the JSON was malformed.
    """
    fields = (
        f"{parsed_col}.value.{name} AS {name}" for name in ("op", "ts_ms", *images)
    )
    return F.expr(
        f"""
        struct({", ".join(fields)},
               CASE WHEN {parsed_col} IS NULL THEN 'incomplete_json'
                    WHEN {parsed_col}.value.ts_ms IS NULL THEN 'missing_stamp'
                    WHEN {parsed_col}.value.op IS NULL THEN 'missing_op'
                    WHEN {parsed_col}.value.op = '{DELETE}' THEN NULL
                    WHEN {parsed_col}.value.op NOT IN {UPSERT_OPS} THEN 'unknown_op'
                    WHEN {parsed_col}.value.after IS NULL THEN 'missing_image'
                    WHEN {parsed_col}.mismatch IS NOT NULL THEN 'wrong_type' END AS fault)"""
    )


def build_key_json() -> Column:
    """Build the JSON message key for the current row."""
    return F.to_json(F.struct("id"))


def build_envelope_json(table: TableSpec, op: str, ts_ms: int) -> Column:
    """Serialize the current row as a CDC envelope, including null fields and encoding decimals as strings."""
    image_fields = ", ".join(
        f"CAST({quoted(name)} AS {'string' if data_type.startswith('decimal') else data_type}) AS {quoted(name)}"
        for name, data_type in table.wire_columns.items()
    )
    database = table.topic_prefix.rstrip(".").rpartition(".")[2]
    envelope = F.expr(f"""
        struct(CAST(NULL AS string) AS before,
               struct(id, {image_fields}) AS after,
               struct({ts_ms}L AS ts_ms, {literal(database)} AS db, {literal(table.name)} AS `table`) AS source,
               {literal(op)} AS op,
               {ts_ms}L AS ts_ms)""")
    return F.to_json(envelope, {"ignoreNullFields": "false"})
