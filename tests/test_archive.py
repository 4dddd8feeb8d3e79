"""Tests for archiving the change buffer and reading the archive. The truncated payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from dealwake.catalog import CRM_TABLES
from dealwake.jobs.archiving import (
    archive_buffered_events,
    import_json_histories,
    purge_buffer,
)
from dealwake.operators.archive import explode_history_entries, build_history_fragments
from dealwake.plans.archive import archive_buffer, key_history
from dealwake.sources.objects import read_objects, write_objects
from tests.builders import buffer_entry, envelope, archive_object, mark
from tests.comparison import assert_same_rows, collect_rows

MONDAY = datetime(2023, 10, 2, 7, tzinfo=UTC)
TUESDAY = datetime(2023, 10, 3, 7, tzinfo=UTC)
MONDAY_BATCH = "2023_10_02_07_00_00"


@pytest.fixture
def filled(inputs, warehouse):
    """Return a warehouse whose buffer holds events at ts_ms 9, 10 and 11, a watermark of 10 and an unrelated entry."""
    unrelated_entry = {"entry_key": "session:1", "entry_value": "x"}
    inputs.add(
        "change_buffer",
        [
            *(buffer_entry(1, ts_ms, envelope("d", ts_ms)) for ts_ms in (9, 10, 11)),
            mark(10),
            unrelated_entry,
        ],
    )
    return warehouse.adopt_buffer(inputs.path)


def buffer_keys(warehouse):
    return sorted(key for key, _ in collect_rows(warehouse.buffer.entries()))


def archived_timestamps(warehouse, batch=None):
    return sorted(
        ts_ms
        for (ts_ms,) in collect_rows(warehouse.archive.entries(batch).select("ts_ms"))
    )


def test_archives_events_at_or_before_watermark(filled):
    assert archive_buffered_events(filled, MONDAY) == MONDAY_BATCH
    assert archived_timestamps(filled) == [9, 10]
    assert buffer_keys(filled) == ["crm:deals:1:11", "crm:last_ts_ms", "session:1"]


@pytest.mark.parametrize(
    "marks", [[], [mark("None")], [mark("10.0")]], ids=["missing", "text", "fraction"]
)
def test_archives_nothing_without_integer_watermark(inputs, warehouse, marks):
    inputs.add("change_buffer", [buffer_entry(1, 9, "{}"), *marks])
    batch = archive_buffered_events(warehouse.adopt_buffer(inputs.path), MONDAY)
    assert archived_timestamps(warehouse, batch) == []
    assert_same_rows(
        warehouse.buffer.entries(), collect_rows(inputs.read("change_buffer"))
    )


@pytest.mark.parametrize(
    ("store", "step"), [("archive", "write"), ("buffer", "keep_only")]
)
def test_retry_after_failure_does_not_lose_or_duplicate_events(
    filled, monkeypatch, store, step
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(getattr(filled, store), step, lambda *_, **__: 1 / 0)
        archive_buffered_events(filled, MONDAY)
    assert len(buffer_keys(filled)) == 5

    archive_buffered_events(filled, MONDAY)
    assert archived_timestamps(filled) == [9, 10]
    assert buffer_keys(filled) == ["crm:deals:1:11", "crm:last_ts_ms", "session:1"]


def test_purges_only_entries_archived_with_identical_payload(inputs, filled):
    inputs.add(
        "archive_objects",
        [
            archive_object(
                MONDAY_BATCH, 1, {9: envelope("d", 9) + " ", 11: envelope("d", 11)}
            )
        ],
    )
    for _ in range(2):
        purge_buffer(
            filled, explode_history_entries(inputs.read("archive_objects"), CRM_TABLES)
        )
    assert buffer_keys(filled) == [
        "crm:deals:1:10",
        "crm:deals:1:9",
        "crm:last_ts_ms",
        "session:1",
    ]


def test_object_store_import_is_idempotent_and_quarantines_malformed_records(
    spark, warehouse, tmp_path
):
    objects = [
        archive_object(MONDAY_BATCH, 1, {9: envelope("d", 9), 10: '{"op":'}),
        archive_object(MONDAY_BATCH, 2, {}) | {"body": '{"9": "{}", "1'},
        archive_object("not_a_time", 3, {9: envelope("d", 9)}),
    ]
    for obj in objects:
        path = tmp_path / "objects" / obj["object_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(obj["body"])
    for _ in range(2):
        import_json_histories(warehouse, read_objects(spark, str(tmp_path / "objects")))

    assert_same_rows(
        warehouse.archive.events(),
        [(MONDAY_BATCH, "deals", 1, 9, "d", envelope("d", 9))],
    )
    quarantined_df = warehouse.unreadable_objects.read().select("ts_ms", "reason")
    assert_same_rows(
        quarantined_df, [(10, "incomplete_json"), (None, "unreadable_body")]
    )


def test_history_files_match_archived_entries(spark, awkward_dir, tmp_path):
    fragments = key_history(spark, awkward_dir, str(tmp_path)).collect()
    objects = read_objects(spark, f"{tmp_path}/derived/histories/*").collect()
    history_entries = [
        (path, int(ts_ms), payload)
        for path, body in objects
        for ts_ms, payload in json.loads(body).items()
    ]
    assert (
        sum(fragment.entry_count for fragment in fragments) == len(history_entries) > 0
    )
    assert_same_rows(
        archive_buffer(spark, awkward_dir).select("object_path", "ts_ms", "envelope"),
        history_entries,
    )


def test_writes_long_history_as_single_object_in_numeric_order(spark, tmp_path):
    entries_df = spark.range(2501).selectExpr(
        "'b' batch", "'deals' table_name", "1 id", "id ts_ms", "'e' envelope"
    )
    fragments_df = build_history_fragments(entries_df)
    write_objects(fragments_df, str(tmp_path))
    [(path, body)] = read_objects(spark, str(tmp_path)).collect()
    assert (path, list(json.loads(body))) == (
        "b/deals/1.json",
        list(map(str, range(2501))),
    )
    assert max(fragment.entry_count for fragment in fragments_df.collect()) == 1000


def test_incremental_import_of_one_batch_keeps_all_events(inputs, warehouse):
    inputs.add(
        "archive_objects", [archive_object(MONDAY_BATCH, 1, {10: envelope("d", 10)})]
    )
    import_json_histories(warehouse, inputs.read("archive_objects"))
    new_objects = [
        archive_object(MONDAY_BATCH, 2, {20: envelope("d", 20)}, table_name)
        for table_name in ("deals", "products")
    ]
    inputs.add("archive_objects", new_objects)
    import_json_histories(warehouse, inputs.read("archive_objects"))
    expected = [("deals", 1, 10), ("deals", 2, 20), ("products", 2, 20)]
    assert_same_rows(
        warehouse.archive.events().select("table_name", "id", "ts_ms"), expected
    )
