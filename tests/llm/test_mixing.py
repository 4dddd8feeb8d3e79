"""Tests for source mixing and its proportionate-fair (Pfair) scheduling guarantees."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealwake.llm.mixing import (
    BLOCK_BYTES,
    earliest_deadline_first,
    compute_balanced_weights,
    mix_documents,
    schedule_documents,
)
from dealwake.llm.queries import source_schedule
from tests.llm.corpora import create_documents_df, physical_plan


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=12))
def test_stream_lag_stays_below_one_block(shares):
    period, slots = sum(shares), [[] for _ in shares]
    blocks = (
        (k, share, stream) for stream, share in enumerate(shares) for k in range(share)
    )
    windows = sorted(
        (k * period // share, -(-(k + 1) * period // share), stream)
        for k, share, stream in blocks
    )
    for stream, slot in earliest_deadline_first(windows):
        slots[stream].append(slot)
    assert sorted(slot for stream_slots in slots for slot in stream_slots) == list(
        range(period)
    )
    for share, stream_slots in zip(shares, slots):
        running_counts = accumulate(slot in stream_slots for slot in range(period))
        assert all(
            abs(count * period - share * step) < period
            for step, count in enumerate(running_counts, 1)
        )


def test_every_mix_prefix_matches_target_weights(spark, configure, without_broadcasts):
    sources = ["web"] * 600 + ["code"] * 90 + ["rare"] * 40 + [None] * 40
    df = create_documents_df(
        spark, [(n, "text", source) for n, source in enumerate(sources)]
    )
    weights = {"web": 5, "code": 3, None: 2, "absent": 4}
    mixed_df = mix_documents(df, weights, size=F.lit(1), block_size=1)
    rows = mixed_df.collect()
    assert mixed_df.columns == df.columns and "SinglePartition" not in physical_plan(
        mixed_df
    )
    assert (
        len({row.doc_id for row in rows}) == len(rows)
        and sum(row.source == "code" for row in rows) == 90
    )
    for names, weight in ((["web"], 0.5), (["code"], 0.3), (["rare", None], 0.2)):
        running_counts = accumulate(row.source in names for row in rows)
        assert all(
            abs(count - weight * step) < 1
            for step, count in enumerate(running_counts, 1)
        )

    configure("spark.sql.shuffle.partitions", 3)
    assert (
        mix_documents(df.repartition(2), weights, size=F.lit(1), block_size=1).collect()
        == rows
    )


@pytest.mark.parametrize("block_size", [1, 37, 1000])
def test_mix_contains_exactly_the_selected_rows(spark, block_size):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 150, 'books', 'web') AS source"
    )
    options = {
        "weights": {"web": 3, "books": 2},
        "size": F.col("doc_id") % 90,
        "block_size": block_size,
    }
    selected_df = (
        schedule_documents(df, **options).where("selected").orderBy("slot", "start")
    )
    mixed_rows = mix_documents(df, **options).collect()
    assert (
        mixed_rows == selected_df.select(df.columns).collect()
        and 150 < len(mixed_rows) < 500
    )


def test_null_id_rows_are_spread_across_the_schedule(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'web' AS source", "id AS bytes"
    )
    rows = (
        schedule_documents(df, {"web": 1}, size=F.col("bytes"))
        .orderBy("start")
        .collect()
    )
    nulls_by_decile = Counter(
        index // 300 for index, row in enumerate(rows) if row.doc_id is None
    )
    assert len(nulls_by_decile) == 10 and max(nulls_by_decile.values()) < 150


def test_low_weight_source_is_selected_without_truncating_the_mix(spark):
    df = spark.range(350_001).selectExpr(
        "id AS doc_id", "if(id = 0, 'rare', 'web') AS source"
    )
    scheduled_df = schedule_documents(
        df, {"web": 350_000, "rare": 1}, size=F.lit(1), block_size=1
    )
    assert dict(scheduled_df.where("selected").groupBy("source").count().collect()) == {
        "web": 350_000,
        "rare": 1,
    }


def test_schedule_invariants_hold_on_sample_data(spark, sample_dir):
    rows = source_schedule(spark, sample_dir).collect()
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        by_source[row.source].append(row)
        assert (
            row.release <= row.slot < row.deadline
            and row.block == row.start // BLOCK_BYTES
        )
    for source_rows in by_source.values():
        assert [row.start for row in source_rows[1:]] == list(
            accumulate(row["size"] for row in source_rows[:-1])
        )
    assert len(rows) == 1000 and len({row.slot for row in rows}) == len(
        {(row.source, row.block) for row in rows}
    )
    assert sum(row["size"] for row in rows if row.selected) >= 0.8 * sum(
        row["size"] for row in rows
    )


def test_balanced_weights_exhaust_small_sources_and_cap_large_sources(spark):
    sizes = {"huge": 700, "large": 200, "small": 60, "tiny": 30, None: 10}
    df = create_documents_df(
        spark,
        [
            (n, "x" * (size - 1), source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    expected = {
        "huge": 0.375,
        "large": 0.375,
        "small": 0.15,
        "tiny": 0.075,
        None: 0.025,
    }
    assert dict(compute_balanced_weights(df, 0.4).collect()) == pytest.approx(expected)


@pytest.mark.parametrize("block_size", [100, BLOCK_BYTES])
def test_small_sources_are_fully_selected_under_skew(spark, block_size):
    df = spark.range(45_000).selectExpr(
        "id AS doc_id", "if(id < 15000, 'hot', string(id % 10000)) AS source"
    )
    options = {
        "weights": compute_balanced_weights(df, size=F.lit(100)),
        "size": F.lit(100),
        "block_size": block_size,
    }
    rows = schedule_documents(df, **options).collect()
    expected = {"hot": 6000} | {str(n): 3 for n in range(10_000)}
    assert Counter(row.source for row in rows if row.selected) == expected
    assert (
        Counter(row.source for row in mix_documents(df, **options).collect())
        == expected
    )
    assert sorted({row.target_weight for row in rows}) == pytest.approx(
        [1 / 12_000, 1 / 6]
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.slot for row in rows}) == len(
        {(row.source, row.block) for row in rows}
    )


def test_lag_bound_holds_for_weights_with_large_denominators(spark):
    sizes = {"web": 100_003, "code": 59_998, "rare": 3}
    total = sum(sizes.values())
    source_expr = (
        "CASE WHEN id < 3 THEN 'rare' WHEN id < 60001 THEN 'code' ELSE 'web' END"
    )
    df = spark.range(total).selectExpr("id AS doc_id", f"{source_expr} AS source")
    rows = (
        schedule_documents(df, sizes, size=F.lit(1), block_size=1)
        .where("selected")
        .orderBy("slot")
        .collect()
    )
    assert Counter(row.source for row in rows) == sizes
    for name, size in sizes.items():
        running_counts = accumulate(row.source == name for row in rows)
        assert all(
            abs(count * total - size * step) < total
            for step, count in enumerate(running_counts, 1)
        )
        windows = [(row.release, row.deadline) for row in rows if row.source == name]
        assert windows == [
            (k * total // size, -(-(k + 1) * total // size)) for k in range(size)
        ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "é", "a"),
        (3, "x" * 500_000, "b"),
        (4, "xy", "b"),
        (4, "xy", "b"),
    ]
    rows += [
        (5, "unnamed", "c"),
        (6, "none", None),
        *((10 + n, "x" * rng.randrange(50), "a") for n in range(30)),
    ]
    actual = schedule_documents(
        create_documents_df(spark, rows), {"a": 1, "b": 1}, block_size=100
    ).collect()
    expected_sizes = [
        (n, source, len((text or "").encode()) + 1) for n, text, source in rows
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected_sizes)
    assert all(
        row.slot == 2 * row.block + (row.source == "b")
        for row in actual
        if row.source in ("a", "b")
    )
    assert [(row.slot, row.selected) for row in actual if row.doc_id in (5, 6)] == [
        (None, False)
    ] * 2


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        schedule_documents(empty_df, compute_balanced_weights(empty_df)).collect() == []
    )
    with pytest.raises(ValueError, match="Weights"):
        schedule_documents(empty_df, {"a": -1})
