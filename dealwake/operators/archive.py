"""DataFrame transformations for the change buffer and the archive.

The buffer is a key-value table (``entry_key``, ``entry_value``). The archive is an object store (``object_path``,
``body``) with one JSON *history* per row and batch, mapping timestamps to envelopes. Both are flattened into
*entries*: ``table_name``, ``id``, ``ts_ms`` and the raw ``envelope``. An entry with a valid envelope is an
*event* and also has an ``op``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec
from dealwake.functions.arrays import evaluate_once
from dealwake.functions.envelopes import (
    DELETE,
    validate_envelope,
    parse_envelope,
    parse_json,
)
from dealwake.functions.keys import (
    HIGH_WATER_MARK_KEY,
    parse_batch_label,
    build_event_key,
    parse_event_key,
    build_history_path,
    parse_history_path,
    is_event_key,
    is_history_path,
)
from dealwake.operators.joins import last_per_key, label_with_latest_before
from dealwake.operators.timeline import Timeline, key_total, sum_before

ROW_KEY = ("table_name", "id")

# A row's latest event has the highest timestamp. Ties go to the buffer, then to the newest batch.
_RECENCY_ORDER = ("ts_ms", "batch IS NULL", "batch")


def get_high_water_mark(buffer: DataFrame) -> int | None:
    """Return the buffer's high-water mark, or None if it is missing or not an integer."""
    value = F.col("entry_value")
    marks = buffer.where(
        (F.col("entry_key") == HIGH_WATER_MARK_KEY) & value.rlike(r"\A-?[0-9]+\z")
    )
    return marks.agg(F.max(value.try_cast("bigint"))).first()[0]


def get_buffered_entries(buffer: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return the buffered entries for ``tables``, excluding the high-water mark and other applications' keys."""
    key = F.col("entry_key")
    entries = buffer.where(is_event_key(key, tables)).withColumns(parse_event_key(key))
    return entries.select(*ROW_KEY, "ts_ms", F.col("entry_value").alias("envelope"))


def split_at_high_water_mark(
    buffer: DataFrame, tables: Sequence[TableSpec], high_water_mark: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split the buffer into the entries at or below the high-water mark and the remaining buffer."""
    key = F.col("entry_key")
    should_archive = (
        F.lit(False)
        if high_water_mark is None
        else is_event_key(key, tables)
        & (parse_event_key(key)["ts_ms"] <= high_water_mark)
    )
    return get_buffered_entries(buffer.where(should_archive), tables), buffer.where(
        ~should_archive
    )


def exclude_archived_entries(
    buffer: DataFrame, archived: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Drop buffer entries that exist in ``archived`` with the same key and identical envelope text.

    The archive is by far the larger side of the join, so only SHA-256 digests of its envelopes are shuffled.
    """

    def compute_digest(col_name: str) -> Column:
        return F.unhex(F.sha2(col_name, 256))

    key = build_event_key(F.col("table_name"), F.col("id"), F.col("ts_ms"))
    digests = (
        archived.where(is_event_key(key, tables))
        .select(key, compute_digest("envelope"))
        .toDF("entry_key", "_digest")
    )
    return (
        buffer.withColumn("_digest", compute_digest("entry_value"))
        .join(digests, digests.columns, "left_anti")
        .drop("_digest")
    )


def filter_history_objects(
    objects: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Filter to history objects and parse ``batch``, ``table_name`` and ``id`` from their paths."""
    path = F.col("object_path")
    return objects.where(is_history_path(path, tables)).withColumns(
        parse_history_path(path)
    )


def explode_history_entries(
    objects: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Explode each history into one row per entry, leaving ``ts_ms`` as the raw JSON key.

    A body that is not a complete JSON object yields one row with ``readable`` false and a null entry.
    """
    history = F.col("_history")
    return (
        filter_history_objects(objects, tables)
        .withColumn(
            "_history",
            evaluate_once(parse_json("body", "map<string, string>")["value"]),
        )
        .where(history.isNull() | (F.size(history) > 0))
        .withColumn("readable", history.isNotNull())
        .select(
            "object_path",
            "batch",
            *ROW_KEY,
            "readable",
            F.explode_outer(history).alias("ts_ms", "envelope"),
        )
    )


def _with_parsed_envelope(entries: DataFrame, image_type: str) -> DataFrame:
    raw = entries.withColumn("_raw", parse_envelope("envelope", image_type))
    return raw.withColumn("_parsed", evaluate_once(validate_envelope("_raw"))).drop(
        "_raw"
    )


def validate_envelopes(entries: DataFrame) -> DataFrame:
    """Add ``fault`` (the validation error) for invalid envelopes, and ``op`` and ``stamp`` for valid ones."""
    parsed = _with_parsed_envelope(entries, "struct<id: bigint>")
    valid_envelope = F.when(F.col("_parsed.fault").isNull(), F.col("_parsed"))
    validation_cols = {
        "fault": F.col("_parsed.fault"),
        "op": valid_envelope["op"],
        "stamp": valid_envelope["ts_ms"],
    }
    return parsed.withColumns(validation_cols).drop("_parsed")


def parse_archive_objects(objects: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Parse histories into events, plus a row with ``fault`` set for each invalid body or envelope."""
    return validate_envelopes(explode_history_entries(objects, tables)).select(
        "object_path",
        "batch",
        *ROW_KEY,
        F.coalesce("stamp", F.col("ts_ms").try_cast("bigint")).alias("ts_ms"),
        "op",
        "envelope",
        F.when(F.col("readable"), F.col("fault"))
        .otherwise("unreadable_body")
        .alias("fault"),
    )


def filter_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the valid events from the output of :func:`parse_archive_objects`."""
    return parsed.where(F.col("fault").isNull()).select(
        "batch", *ROW_KEY, "ts_ms", "op", "envelope"
    )


def filter_invalid_entries(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed validation in :func:`parse_archive_objects`, with the reason."""
    invalid = parsed.where(F.col("fault").isNotNull())
    return invalid.select(
        "object_path", "ts_ms", "envelope", F.col("fault").alias("reason")
    )


def get_archived_events(objects: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return every valid archived envelope with its batch, table, id, timestamp and op."""
    return filter_valid_events(parse_archive_objects(objects, tables))


def get_buffered_events(buffer: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Return the events pending archival, regardless of the high-water mark. Their ``batch`` is null."""
    entries = get_buffered_entries(buffer, tables).withColumn(
        "batch", F.lit(None).cast("string")
    )
    return filter_valid_events(validate_envelopes(entries))


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per row key, using a single aggregation for all tables."""
    return last_per_key(events, ROW_KEY, _RECENCY_ORDER)


def _parse_after_image(events: DataFrame, table: TableSpec) -> DataFrame:
    """Replace ``envelope`` with the typed ``after`` image, which is null for deletes."""
    valid_events = _with_parsed_envelope(events, table.image_type).where(
        F.col("_parsed.fault").isNull()
    )
    after = F.when(F.col("op") != DELETE, F.col("_parsed.after"))
    return valid_events.withColumn("after", after).drop("_parsed", "envelope")


def get_typed_events(events: DataFrame, table: TableSpec) -> DataFrame:
    """Return a table's events as ``id``, ``batch``, ``ts_ms``, ``op`` and ``after``."""
    return _parse_after_image(
        events.where(F.col("table_name") == table.name).drop("table_name"), table
    )


def get_latest_typed_events(events: DataFrame, table: TableSpec) -> DataFrame:
    """Return the latest event per id, parsing only those events with the table's schema."""
    return get_typed_events(get_latest_events(events), table)


def get_last_known_rows(events: DataFrame, table: TableSpec) -> DataFrame:
    """Return the latest event per id as flat columns, with the count of distinct timestamps in its history."""
    table_events = events.where(F.col("table_name") == table.name).drop("table_name")
    latest = table_events.groupBy("id").agg(
        F.max_by(
            F.struct("batch", "ts_ms", "op", "envelope"),
            F.struct(*map(F.expr, _RECENCY_ORDER)),
        ).alias("latest"),
        F.count_distinct("ts_ms").alias("event_count"),
    )
    typed = _parse_after_image(latest.select("id", "latest.*", "event_count"), table)
    return typed.select("id", "batch", "ts_ms", "op", "event_count", "after.*")


def add_history_positions(entries: DataFrame) -> DataFrame:
    """Add the history path, one-based position and history length to each archived entry."""
    timeline = Timeline.of(entries, ["batch", *ROW_KEY], ["ts_ms"])
    with_counts = timeline.scan(
        earlier=sum_before(F.lit(1)), history_length=key_total(F.lit(1))
    ).rows
    return with_counts.select(
        "batch",
        *ROW_KEY,
        "ts_ms",
        build_history_path(F.col("batch"), F.col("table_name"), F.col("id")).alias(
            "object_path"
        ),
        (F.col("earlier") + 1).alias("position"),
        "history_length",
        "envelope",
    )


def build_history_fragments(
    entries: DataFrame, entries_per_fragment: int = 1000
) -> DataFrame:
    """Serialize each history as a JSON map of timestamp to envelope, split into fragments to bound row size.

    Concatenating a path's ``fragment`` values in ``place`` order produces the full body.
    """
    entry_json = F.expr("to_json(map(ts_ms, envelope))")
    text = F.concat(
        F.expr("if(position = 1, '{', ',')"),
        entry_json.substr(F.lit(2), F.length(entry_json) - 2),
        F.expr("if(position = history_length, '}', '')"),
    )
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("position", text.alias("text")))
    )["text"]
    return (
        add_history_positions(entries)
        .groupBy(
            "object_path",
            F.ceil(F.col("position") / entries_per_fragment).alias("place"),
        )
        .agg(
            F.count("*").alias("entry_count"),
            F.array_join(sorted_texts, "").alias("fragment"),
        )
    )


def list_batches(objects: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """List batches and their sizes, newest first. Reads only paths, and ranks just one row per archive run."""
    sizes = (
        filter_history_objects(objects, tables)
        .groupBy("batch")
        .agg(
            F.count("*").alias("object_count"),
            F.size(F.collect_set("table_name")).alias("table_count"),
        )
    )
    return sizes.select(
        "batch",
        parse_batch_label(F.col("batch")).alias("batch_time"),
        F.row_number().over(Window.orderBy(F.desc("batch"))).alias("recency"),
        "object_count",
        "table_count",
    )


def join_preceding_batch(
    df: DataFrame, ts_col: str, batch_rows: DataFrame
) -> DataFrame:
    """As-of join each row to the latest ``batch`` in ``batch_rows`` strictly before ``ts_col``; drop unmatched rows."""
    batches = batch_rows.select("batch").distinct()
    return label_with_latest_before(
        df,
        batches.withColumn(ts_col, F.unix_millis(parse_batch_label(F.col("batch")))),
        ts_col,
        "batch",
    )


def get_latest_histories(
    keys: DataFrame, objects: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """For each table and id in ``keys``, return the latest batch with its history and the count of such batches."""
    latest = (
        filter_history_objects(objects, tables)
        .groupBy(*ROW_KEY)
        .agg(F.max("batch").alias("batch"), F.count("*").alias("batch_count"))
        .join(keys, list(ROW_KEY), "left_semi")
    )
    path = build_history_path(F.col("batch"), F.col("table_name"), F.col("id"))
    return latest.select(*ROW_KEY, "batch", path.alias("object_path"), "batch_count")
