"""Tests for column functions, using synthetic values at and just past each boundary."""

import csv
import io
import json
import unicodedata
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from dealwake.catalog import DEALS, literal
from dealwake.functions.arrays import count_below
from dealwake.functions.cells import unquote_cell, split_cells, cast_cell
from dealwake.functions.dates import (
    DAY_MS,
    calendar_parts,
    truncate_to_hour,
    period_number,
)
from dealwake.functions.envelopes import (
    validate_envelope,
    extract_key_id,
    parse_envelope,
)
from dealwake.functions.keys import format_batch_label, parse_batch_label
from dealwake.functions.text import fold_case_and_accents


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies expressions to column ``x`` in order and maps each input to its result."""

    def apply_expressions(values, *expressions, data_type="string"):
        df = spark.createDataFrame(
            [(value, value) for value in values], f"given {data_type}, x {data_type}"
        )
        for expression in expressions:
            df = df.withColumn("x", expression)
        return dict(df.collect())

    return apply_expressions


def test_cells_round_trip_through_csv_writer(evaluate):
    rng, expected = Random(0), {}
    for _ in range(300):
        cells = [
            "".join(rng.choices('a ,"\\é🙂', k=rng.randrange(5))) for _ in range(3)
        ]
        line = io.StringIO()
        csv.writer(line, lineterminator="").writerow(cells)
        expected[line.getvalue()] = [cell or None for cell in cells]
    unquoted_cells = F.array(*(unquote_cell(f"x[{index}]") for index in range(3)))
    assert evaluate(expected, split_cells("x", 3), unquoted_cells) == expected


def test_split_cells_returns_null_for_wrong_column_count_or_malformed_quotes(evaluate):
    lines = ["a", "a,b,c", '"a,b"', '"a,b', 'a,"b', '"a"x,b', 'a,"b""']
    assert evaluate(lines, split_cells("x", 2)) == dict.fromkeys(lines)


def test_split_cells_does_not_truncate_long_quoted_cell(evaluate):
    line = '"' + 'a"",' * 50_000 + '",b'
    assert evaluate([line], split_cells("x", 2), F.length(unquote_cell("x[0]"))) == {
        line: 150_000
    }


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "int",
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "+1", " 1", "1\n", "1.0", "1e3", "١"],
        ),
        (
            "decimal(10,2)",
            {
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                "1.00" + "4" * 60: Decimal("1.00"),
            },
            ["99999999.995", ".5", "1.", "1e2", "9" * 60],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-2-28", "2023-02-28T00", "0000-01-01"],
        ),
        ("string", {"🙂" * 255: "🙂" * 255, " a ": " a "}, ["x" * 256]),
    ],
    ids=["int", "decimal", "date", "string"],
)
def test_cells_are_cast_strictly(evaluate, kind, valid, invalid):
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(expected, cast_cell("x", kind)) == expected


def test_extract_key_id_requires_valid_json_with_id(evaluate):
    expected = {
        '{"id":17}': 17,
        '{"id":-3}': -3,
        ' { "b": 2, "id": 9007199254740993 } ': 9007199254740993,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "17",
            '{"id":17',
            '{"id":17}}',
            '{"id":017}',
            "{'id':17}",
            '{"id":null}',
        ]
    )
    assert evaluate(expected, extract_key_id("x")) == expected


def test_validate_envelope_reports_each_fault_type(evaluate):
    expected = {
        '{"op":"c","ts_ms":1,"after":{}}': None,
        '{"op":"d","ts_ms":1}': None,
        '{"op":"d","ts_ms":1': "incomplete_json",
        '{"op":"d","ts_ms":1,"source":{"db":"raw"}': "incomplete_json",
        '{"op":"d","ts_ms":1}{"op":"d"}': "incomplete_json",
        '{"op":"d","source":{"ts_ms":1}}': "missing_stamp",
        '{"ts_ms":1}': "missing_op",
        '{"op":"C","ts_ms":1,"after":{}}': "unknown_op",
        '{"op":"u","ts_ms":1,"after":null}': "missing_image",
        '{"op":"u","ts_ms":1,"after":{"close_date":"soon"}}': "wrong_type",
    }
    assert (
        evaluate(
            expected,
            parse_envelope("x", DEALS.image_type),
            validate_envelope("x")["fault"],
        )
        == expected
    )


def test_parse_envelope_rejects_truncated_json_in_any_field_order(evaluate):
    image = {
        "account": 'a"}',
        "product": None,
        "close_date": -1,
        "close_value": None,
        "flag": True,
        "rating": 1e-9,
    }
    fields = {"op": "d", "ts_ms": 10, "before": image, "after": None}
    payloads = {json.dumps(dict(order)) for order in permutations(fields.items())}
    expected = {
        text[:end]: text[:end] in payloads
        for text in payloads
        for end in range(len(text) + 1)
    }
    assert (
        evaluate(
            expected,
            F.isnotnull(parse_envelope("x", DEALS.image_type, ("before", "after"))),
        )
        == expected
    )


def test_batch_labels_use_utc_regardless_of_time_zone(evaluate, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2023, 3, 12, 2, 30, tzinfo=UTC)
    label = format_batch_label(dst_gap_time.astimezone(timezone(timedelta(hours=7))))
    expected = {
        label: dst_gap_time.timestamp(),
        "2023_02_30_07_00_00": None,
        "2023_1_01_07_00_00": None,
    }
    assert evaluate(expected, F.unix_seconds(parse_batch_label(F.col("x")))) == expected


def test_calendar_parts_match_python_datetime(evaluate):
    def get_expected_parts(day):
        return day.year, day.month, day.day, (day.month + 2) // 3, f"{day:%A}"

    expected = {
        days: get_expected_parts(date(1970, 1, 1) + timedelta(days))
        for days in range(-400, 50_000, 97)
    }
    calendar = F.struct(*calendar_parts(F.date_from_unix_date("x")).values())
    assert evaluate(expected, calendar, data_type="int") == expected


def test_periods_round_down_before_and_after_epoch(evaluate):
    timestamps = [-DAY_MS - 1, -1, 0, DAY_MS - 1, DAY_MS, 2**62 + 1]
    assert evaluate(
        timestamps, period_number(F.col("x"), DAY_MS), data_type="bigint"
    ) == {x: x // DAY_MS for x in timestamps}
    assert evaluate(
        [-1, 2**62], F.unix_millis(truncate_to_hour(F.col("x"))), data_type="bigint"
    ) == {-1: -3_600_000, 2**62: None}


def test_count_below_counts_strictly_smaller_elements(evaluate):
    sorted_values = [2, 4, 4, 4, 9]
    expected = {x: sum(element < x for element in sorted_values) for x in range(11)}
    assert (
        evaluate(
            expected, count_below(F.lit(sorted_values), 5, F.col("x")), data_type="int"
        )
        == expected
    )


def test_folding_lowercases_and_strips_accents_but_preserves_letters_and_spaces(
    evaluate,
):
    def normalize(name):
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    names = [
        "Alder",
        "Éclair ",
        "Éclair",
        "Søren",
        "Straße",
        "Đông Á",
        "İzmir",
        "한글",
        "ﬁr",
        "",
    ]
    expected = {name: normalize(name) for name in names} | {None: None}
    assert evaluate(expected, fold_case_and_accents(F.col("x"))) == expected


def test_sql_literal_preserves_quotes_and_backslashes(spark):
    text = "it's \\' \\n \"x\""
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
