"""Synthetic input tables with a high rate of edge cases and data quality issues.

Ids, names and timestamps are drawn from small pools, so ties, duplicates and boundary cases are frequent. The
truncated and otherwise malformed strings are deliberate.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from dealwake.catalog import CRM_TABLES, DEALS, TableSpec
from tests.builders import (
    BASE_TIME,
    buffer_entry,
    envelope,
    archive_object,
    mark,
    message,
    replica_row,
)

_HALF_HOUR_MS = 1_800_000
_MID_2024_MS = 1_719_792_000_000
_TIMESTAMPS = [9, 10, 1_696_143_600_000, 1_696_143_600_001] + [
    _MID_2024_MS + step * _HALF_HOUR_MS + offset_ms
    for step in range(-6, 6)
    for offset_ms in (0, 1)
]

_ACCOUNTS = [
    "Alder",
    "alder",
    "Ålder",
    "Alder ",
    'Birch, "B" & Co\\',
    "Cedar",
    "Elm",
    "Fir",
    "Oak",
    "杉工房",
    "",
    None,
]
_AMOUNTS = ["0.00", "500.10", "49.90", "-3.25", "99999999.99", None]
_DAYS = [-1, 0, 19_300, 19_389, 19_390, 19_391, 47_000, None]
_VALUES = {
    "account": _ACCOUNTS,
    "sector": ["retail", "Retail", "medical", None],
    "year_established": [1979, 2001, None],
    "revenue": _AMOUNTS,
    "employees": [0, 12, 2**31 - 1, -4, None],
    "office_location": ["Oslo", "NaN", None],
    "subsidiary_of": [*_ACCOUNTS, "Nobody", None, None],
    "product": ["Pump Pro", "PumpPro", "Pump Mini", "Valve X", None],
    "series": ["Pump", "Valve", None],
    "sales_price": _AMOUNTS,
    "sales_agent": ["Ann", "ann", "Bo", "Cy 🙂", "Di", "", None],
    "manager": ["Mo", "Nu", None],
    "regional_office": ["East", "West", None],
    "opportunity_id": ["O1", "O2", "o1", None],
    "deal_stage": ["Prospecting", "Engaging", "Won", "Lost", "won", "", None],
    "engage_date": _DAYS,
    "close_date": _DAYS,
    "close_value": [*_AMOUNTS, "999999999999999999.99"],
}
_ADDED_FIELDS = {
    "deals": {"lead_source": ["web", "", None]},
    "accounts": {"rating": [4.0, 3, 2.5, None]},
}

# CSV values by column type: mostly valid, including boundary values, and some that are only just invalid.
_CELLS = {
    "int": ["7", "-0", "007", '"12"', "2147483647", "-2147483648"] * 3
    + ["2147483648", "+1", " 1", "1.0", "1e3", "١"],
    "decimal": ["1", "0.005", "-0.005", "12.344999", "99999999.994"] * 4
    + ["99999999.995", ".5", "1.", "1,5", "inf"],
    "date": ["2023-02-28", "2024-02-29", "1969-12-31"] * 5
    + ["2023-02-29", "2023-2-28", "2023-02-28 ", "20230228"],
}
_BATCHES = ["2023_10_01_07_00_00", "2023_10_02_07_00_00", "2023_12_31_23_59_59"]
_INVALID_PATHS = [
    "2023_02_30_07_00_00/deals/1.json",
    "2023_10_01_24_00_00/deals/1.json",
    "2023_10_1_07_00_00/deals/1.json",
    "2023_10_03_07_00_00/deals/01.json",
    "2023_10_03_07_00_00/deals/1.json.tmp",
    "2023_10_03_07_00_00/deals/1.json\n",
    "2023_10_03_07_00_00/notes/1.json",
    "old/2023_10_03_07_00_00/deals/1.json",
    "",
]
_INVALID_KEYS = [
    "crm:deals:1:None",
    "crm:deals:01:9",
    "crm:deals:-1:9",
    "crm:notes:1:9",
    "crm:deals:1:" + "9" * 19,
    "x",
]
_IDS = [*range(1, 25), 2**40]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each input table, in random order."""
    rng = Random(seed)
    tables = {
        table.name: _generate_replica_rows(rng, table) for table in CRM_TABLES
    } | {
        "change_messages": _generate_messages(rng),
        "change_buffer": _buffer(rng),
        "archive_objects": _generate_archive_objects(rng),
        "csv_lines": _generate_csv_lines(rng),
        "outbox": _generate_outbox_events(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _values(rng: Random, table: TableSpec) -> dict:
    return {name: rng.choice(_VALUES[name]) for name in table.columns}


def _generate_replica_rows(rng: Random, table: TableSpec) -> list[dict]:
    ids = rng.sample(_IDS, 12) + (list(range(100, 220)) if table is DEALS else [])
    batch_timestamps = [*_TIMESTAMPS, *[None] * 12]
    return [
        replica_row(
            i,
            rng.choice(_TIMESTAMPS),
            rng.choice(batch_timestamps),
            **_values(rng, table),
        )
        for i in ids
    ]


def _generate_row_image(rng: Random, table: TableSpec, row_id: int) -> dict | None:
    """Generate an image from three states per row, so no-op updates and consistent before/after chains are common."""
    if rng.random() < 0.08:
        return None
    image = {"id": row_id, **_values(Random(row_id * 3 + rng.randrange(3)), table)}
    if rng.random() < 0.1:
        del image[rng.choice(list(table.columns))]
    if rng.random() < 0.4:
        image |= {
            name: rng.choice(values)
            for name, values in _ADDED_FIELDS.get(table.name, {}).items()
        }
    return image


def _generate_envelope(
    rng: Random, table: TableSpec, row_id: int, ts_ms: int | None
) -> str:
    op = rng.choice([*"ccuuuuurdd" * 3, "x", "U", None])
    text = envelope(
        op,
        ts_ms,
        _generate_row_image(rng, table, row_id),
        _generate_row_image(rng, table, row_id),
    )
    malformed = [
        text[: rng.randrange(len(text))],
        text[:-1],
        text + "}",
        text + " x",
        text.replace('"', "'"),
        "",
    ]
    return rng.choice(
        [text] * 60 + [json.dumps(json.loads(text), indent=1), "null", "{}", *malformed]
    )


def _generate_messages(rng: Random) -> list[dict]:
    """Generate change messages in which keys span multiple partitions and offsets repeat across partitions."""
    messages = []
    for index in range(900):
        table = rng.choice([*CRM_TABLES, DEALS, DEALS])
        row_id = rng.choice([*_IDS, *[1] * 10])
        value = _generate_envelope(rng, table, row_id, rng.choice([*_TIMESTAMPS, None]))
        edge_case_keys = [
            None,
            "",
            "{}",
            '{"id":null}',
            f'{{"id":{row_id}',
            f'{{ "id": {row_id}, "shard": 2 }}',
        ]
        msg = message(
            index // 3 * 2,
            row_id,
            rng.choice([value] * 20 + [None]),
            rng.choice([table.name] * 40 + ["notes", f"old.{table.name}"]),
            msg_partition=index % 3,
            msg_time=BASE_TIME
            + timedelta(hours=rng.randrange(40), microseconds=rng.choice([0, 1500])),
            msg_key=rng.choice([f'{{"id":{row_id}}}'] * 60 + edge_case_keys),
        )
        messages += [msg] * rng.choice([1] * 9 + [3])
    truncates = [envelope("t", ts_ms) for ts_ms in (10, _MID_2024_MS, None)]
    return messages + [
        message(101 + 200 * n, None, value, "sales_teams")
        for n, value in enumerate(truncates)
    ]


def _buffer(rng: Random) -> list[dict]:
    events = [
        buffer_entry(
            row_id, ts_ms, _generate_envelope(rng, table, row_id, ts_ms), table.name
        )
        for table in CRM_TABLES
        for row_id in _IDS
        for ts_ms in rng.sample(_TIMESTAMPS, rng.randrange(4))
    ]
    return [
        *events,
        mark(_MID_2024_MS),
        *({"entry_key": key, "entry_value": "9"} for key in _INVALID_KEYS),
    ]


def _generate_archive_objects(rng: Random) -> list[dict]:
    objects = []
    for batch in _BATCHES:
        for table in CRM_TABLES:
            for row_id in rng.sample(_IDS, 14):
                timestamps = rng.sample(_TIMESTAMPS[:18], rng.randrange(5))
                envelopes = {
                    ts_ms: _generate_envelope(rng, table, row_id, ts_ms)
                    for ts_ms in timestamps
                }
                obj = archive_object(batch, row_id, envelopes, table.name)
                objects.append(
                    obj
                    | {"body": rng.choice([obj["body"]] * 15 + [obj["body"][:-1], ""])}
                )
    return objects + [
        archive_object("", 1, {9: envelope("d", 9)}) | {"object_path": path}
        for path in _INVALID_PATHS
    ]


def _generate_csv_cell(rng: Random, table: TableSpec, column: str) -> str:
    if rng.random() < 0.04:
        return rng.choice(["", "NaN", '""', "🙂" * 255, "x" * 256])
    if candidates := _CELLS.get(table.columns[column].partition("(")[0]):
        return rng.choice(candidates)
    new_values = [
        f"New {index}" for index in range(30 if column == table.natural_key else 2)
    ]
    text = rng.choice([*_VALUES[column], *new_values]) or ""
    return (
        '"' + text.replace('"', '""') + '"'
        if '"' in text or rng.random() < 0.1
        else text
    )


def _generate_csv_lines(rng: Random) -> list[dict]:
    lines = []
    for index in range(1200):
        table = rng.choice([*CRM_TABLES, *[DEALS] * 5])
        text = ",".join(_generate_csv_cell(rng, table, name) for name in table.columns)
        edge_case_lines = [
            "",
            ",".join(table.columns),
            text + ",",
            text.rpartition(",")[0],
            '"' + text,
            " ",
        ]
        line_text = rng.choice([text] * 50 + edge_case_lines)
        lines.append(
            {"line_no": index * 7, "file_name": table.file_name, "line_text": line_text}
        )
    return lines


def _generate_outbox_events(rng: Random) -> list[dict]:
    return [
        {
            "id": index * 3,
            "aggregate_type": rng.choice(["deals", "Deals", "accounts", "a/b c", ""]),
            "aggregate_id": rng.choice(["1", "01", "1 ", "2", "3", ""]),
            "event_type": rng.choice(
                ["created", "updated", "updated", "deleted", "Deleted", "note"]
            ),
            "payload": json.dumps({"id": index}),
            "created_at": rng.choice(
                [BASE_TIME, BASE_TIME - timedelta(days=index), None]
            ),
        }
        for index in range(200)
    ]
