"""Schema inference from the row images in CDC events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwake.catalog import TIMESTAMP_COLUMNS, UNKNOWN_TYPE, TableSpec, literal, quoted
from dealwake.operators.changes import (
    ARRIVAL_ORDER,
    affected_image,
    is_change,
    filter_by_topics,
    route_messages,
)

# A row image parsed without a schema. The map preserves field order, and each variant preserves its JSON type.
UNTYPED_IMAGE = "map<string, variant>"

# Maps a table's field names to the narrowest types of their values. Names and types are both in arrival order.
Fields = dict[str, list[str]]

# Maximum columns per table, 1000 by default. A source that exceeds it probably uses data as field names.
MAX_COLUMNS_CONF = "spark.dealwake.maxColumns"

# Inferable column types, from narrowest to widest, mapped to their Spark types.
INFERRED_TYPES = {
    "INT": "int",
    "BIGINT": "bigint",
    "DECIMAL(10,2)": "decimal(10,2)",
    "VARCHAR(255)": "string",
}

# Maps each JSON value kind to a regex that matches Spark's variant type names for it.
_JSON_KIND_PATTERNS = {
    "integer": "BIGINT|DECIMAL[(](19|[23][0-9]),0[)]",
    "fraction": "DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "text": "STRING|OBJECT|ARRAY",
}

# Represents any bigint, and fractional values without floating-point rounding.
EXACT_NUMERIC_TYPE = "decimal(38,18)"

# The JSON kinds that each column type accepts. Decimals are serialized as quoted strings.
_JSON_KINDS_BY_TYPE = {
    "int": ("integer",),
    "bigint": ("integer",),
    "double": ("integer", "fraction"),
    "decimal": ("integer", "fraction", "text"),
    "boolean": ("boolean",),
    "variant": tuple(_JSON_KIND_PATTERNS),
}


def _is_json_kind(variant_type: str, *kinds: str) -> str:
    return f"{variant_type} RLIKE '^({'|'.join(_JSON_KIND_PATTERNS[kind] for kind in kinds)})'"


def _json_kind(variant_type: str) -> Column:
    """Return the JSON kind for a variant type name, or null for a JSON null."""
    return F.expr(
        f"CASE {' '.join(f'WHEN {_is_json_kind(variant_type, kind)} THEN {kind!r}' for kind in _JSON_KIND_PATTERNS)} END"
    )


def infer_columns(messages: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Infer each table's replica schema from all of its change events. Only the names in ``tables`` are used.

    Each column gets the narrowest of ``INFERRED_TYPES`` that fits all its values, or the widest if all are
    null. Columns are listed in first-seen order, followed by the two timestamp columns. The first column
    is the primary key.
    """
    routed = route_messages(
        filter_by_topics(messages, tables),
        tables,
        before=True,
        image_type=UNTYPED_IMAGE,
    )
    envelope = F.coalesce(*(F.col("envelopes")[table.name] for table in tables))
    changes = routed.where(is_change()).select(
        "table_name", *ARRIVAL_ORDER, F.inline(F.array(envelope))
    )
    fields = changes.select(
        "table_name",
        *ARRIVAL_ORDER,
        F.posexplode(affected_image()).alias("place", "column_name", "value"),
    ).withColumn("variant_type", F.schema_of_variant("value"))

    # Group by partition and field position first so only primitives are aggregated, enabling hash aggregation.
    fits_int32 = F.when(
        F.col("variant_type") == "BIGINT",
        F.col("value").cast("bigint").between(-(2**31), 2**31 - 1),
    )
    field_stats = (
        fields.groupBy(
            "table_name", "column_name", "variant_type", "msg_partition", "place"
        )
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.bool_and(fits_int32).alias("is_small"),
        )
        .withColumn("kind", _json_kind("variant_type"))
    )
    narrowest_type = F.expr("""
        CASE WHEN every(kind = 'integer') AND every(is_small IS TRUE OR kind IS NULL) THEN 'INT'
             WHEN every(kind = 'integer') THEN 'BIGINT'
             WHEN every(kind IN ('integer', 'fraction')) THEN 'DECIMAL(10,2)'
             ELSE 'VARCHAR(255)' END""")
    columns = field_stats.groupBy("table_name", "column_name").agg(
        narrowest_type.alias("column_type"),
        F.min(F.struct(*ARRIVAL_ORDER, "place")).alias("first_seen"),
    )
    return _append_timestamp_columns(columns)


def _append_timestamp_columns(columns: DataFrame) -> DataFrame:
    """Assign ordinal positions to each table's columns and append the timestamp columns."""
    window = Window.partitionBy("table_name").orderBy("first_seen")
    numbered = columns.withColumns(
        {
            "position": F.row_number().over(window),
            "is_last": F.lead("column_name").over(window).isNull(),
        }
    )
    data_column = F.struct("column_name", "position", "column_type")
    timestamp_columns = (
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col("position") + offset).alias("position"),
            F.lit("BIGINT").alias("column_type"),
        )
        for offset, name in enumerate(TIMESTAMP_COLUMNS, start=1)
    )
    column_specs = F.when(
        F.col("is_last"), F.array(data_column, *timestamp_columns)
    ).otherwise(F.array(data_column))
    return numbered.select("table_name", F.inline(column_specs)).withColumn(
        "is_key", F.col("position") == 1
    )


def get_max_columns(changes: DataFrame) -> int:
    return int(changes.sparkSession.conf.get(MAX_COLUMNS_CONF, "1000"))


def discover_new_fields(
    changes: DataFrame, image_column: str, known_columns: Sequence[str]
) -> dict[str, Fields]:
    """Find each table's untyped image fields that are not in ``known_columns``, in a single pass over ``changes``.

    Only the first :func:`get_max_columns` fields per table are returned, since a table cannot exceed that limit.
    """
    fields = changes.select(
        "table_name",
        *ARRIVAL_ORDER,
        F.posexplode_outer(image_column).alias("place", "name", "value"),
    )
    new_name = F.when(~F.col("name").isin(*known_columns), F.col("name"))
    is_number = _is_json_kind("variant_type", "integer", "fraction")
    narrowest_type = F.expr(f"""
        CASE WHEN variant_type IN ('BIGINT', 'BOOLEAN', 'STRING') THEN lower(variant_type)
             WHEN {is_number} THEN if(try_cast(value AS {EXACT_NUMERIC_TYPE}) IS NULL, 'double', '{EXACT_NUMERIC_TYPE}')
             WHEN variant_type <> 'VOID' THEN 'variant' END""")
    # Keep at least one row per change so that tables without new fields are also returned. Only numeric values
    # are aggregated here, enabling hash aggregation.
    field_stats = (
        fields.where(new_name.isNotNull() | F.expr("coalesce(place, 0) = 0"))
        .withColumns(
            {
                "name": new_name,
                "variant_type": F.when(
                    new_name.isNotNull(), F.schema_of_variant("value")
                ),
            }
        )
        .groupBy(
            "table_name", "name", narrowest_type.alias("kind"), "msg_partition", "place"
        )
        .agg(F.min("msg_offset").alias("msg_offset"))
        .withColumn("seen", F.struct(*ARRIVAL_ORDER, "place"))
    )
    observed_types = F.array_distinct(
        F.sort_array(F.collect_list(F.struct("seen", "kind")))["kind"]
    )
    new_fields = (
        field_stats.groupBy("table_name", "name")
        .agg(F.min("seen").alias("seen"), observed_types.alias("kinds"))
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy("table_name").orderBy(F.isnull("name"), "seen")
            ),
        )
        .where(F.col("position") <= max(get_max_columns(changes), 1))
    )
    fields_by_table: dict[str, Fields] = {}
    for field in sorted(
        new_fields.drop("seen").collect(), key=lambda field: field.position
    ):
        table_fields = fields_by_table.setdefault(field.table_name, {})
        if field.name is not None:
            table_fields[field.name] = list(filter(None, field.kinds))
    return fields_by_table


def first_type(stored: str, seen: Sequence[str]) -> str:
    """Infer an added column's type from its first non-null value. Fractional values widen bigint to double."""
    types = [
        {EXACT_NUMERIC_TYPE: "double", "variant": "string"}.get(dtype, dtype)
        for dtype in (stored, *seen)
    ]
    first_known = next(
        (dtype for dtype in types if dtype != UNKNOWN_TYPE), UNKNOWN_TYPE
    )
    return "double" if first_known == "bigint" and "double" in types else first_known


def common_type(stored: str, seen: Sequence[str]) -> str:
    """Return the narrowest lossless type for a column's values, falling back to variant for incompatible types."""
    types = {stored, *seen} - {UNKNOWN_TYPE} or {UNKNOWN_TYPE}
    if types == {"bigint", EXACT_NUMERIC_TYPE}:
        return EXACT_NUMERIC_TYPE
    return "variant" if len(types) > 1 or "double" in types else types.pop()


def first_unknown_field(image_column: str, columns: Sequence[str]) -> Column:
    """Return the first field of an untyped image that is not in ``columns``, or null if there is none."""
    return F.get(F.array_except(F.map_keys(image_column), F.lit(list(columns))), 0)


def cast_images(
    changes: DataFrame, columns: Mapping[str, str], *, kinds_fit: bool = False
) -> DataFrame:
    """Cast the untyped ``after`` images, and record the first column with a type mismatch in ``mistyped``.

    Set ``kinds_fit`` to skip the JSON kind check when the column types were inferred from these same values.
    """
    cast_exprs = []
    mismatch_exprs = ["CAST(NULL AS string)"]
    for name, column_type in columns.items():
        variant = f"after[{literal(name)}]"
        target_type = "string" if column_type == UNKNOWN_TYPE else column_type
        allowed_kinds = _JSON_KINDS_BY_TYPE.get(target_type.partition("(")[0], ["text"])
        is_compatible = (
            f"NOT is_variant_null({variant})"
            if kinds_fit
            else _is_json_kind(f"schema_of_variant({variant})", *allowed_kinds)
        )
        cast_exprs.append(
            f"if({is_compatible}, try_cast({variant} AS {target_type}), NULL) AS {quoted(name)}"
        )
        cast_failed = f"image.{quoted(name)} IS NULL AND {variant} IS NOT NULL AND NOT is_variant_null({variant})"
        mismatch_exprs.append(f"if({cast_failed}, {literal(name)}, NULL)")
    # Use a lambda to bypass Spark codegen, which would exceed the JVM's code size limits for a wide table.
    projection = f"""
        inline(transform(array(struct({", ".join(cast_exprs)})),
                         image -> struct(image AS after, coalesce({", ".join(mismatch_exprs)}) AS mistyped)))"""
    return changes.selectExpr("* EXCEPT (after)", projection)
