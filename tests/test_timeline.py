"""Tests comparing sliced windows and the joins built on them with native window functions and brute-force results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealwake.operators.intervals import flatten_intervals
from dealwake.operators.joins import as_of_join, label_with_latest_before
from dealwake.operators.timeline import (
    MIN_SLICE_ROWS_CONF,
    Timeline,
    next_value,
    key_total,
    max_before,
    number_rows,
    previous_non_null,
    sum_before,
)
from tests.builders import create_local_df
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def small_slices(configure):
    configure(MIN_SLICE_ROWS_CONF, 10)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 100) END AS key"
    return spark.range(6000).selectExpr(
        key_expr, "xxhash64(id) AS place", "nullif(hash(id) % 7, 0) AS value"
    )


def test_scans_match_native_window_functions(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.last(value, ignorenulls=True).over(preceding_window),
        F.lead("place").over(window),
        F.max(value).over(preceding_window),
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        F.sum(value).over(Window.partitionBy("key")),
    )
    timeline = Timeline.of(skewed, ["key"], ["place"]).scan(
        a=previous_non_null(value),
        b=next_value(F.col("place")),
        c=max_before(value),
        d=sum_before(value),
        e=key_total(value),
    )
    assert timeline.has_cuts
    assert_same_rows(timeline.rows, collect_rows(expected_df))


def test_hot_keys_are_split_into_bounded_slices(skewed):
    timeline = Timeline.of(skewed, ["key"], ["place"])
    max_slice_rows = (
        timeline.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 6000 / 16


def test_rows_are_numbered_consecutively_without_partition_keys(spark):
    numbered_df = number_rows(spark.range(0, 3000, 3), "number", [], ["id"])
    assert_same_rows(numbered_df, [(3 * i, i + 1) for i in range(1000)])


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_brute_force_search(spark, strict):
    rng = Random(0)
    rows = [
        (row_id, rng.choice(["hot", "hot", "cold", "none", None]), rng.randrange(12))
        for row_id in range(400)
    ]
    states = [
        (key, time, None if time == 6 else time)
        for key in ("hot", "cold", None)
        for time in (2, 3, 6, 9)
    ]

    def get_value_as_of(key, time):
        prior_states = [
            state
            for state in states
            if key and state[0] == key and state[1] + strict <= time
        ]
        return prior_states[-1][2] if prior_states else None

    left_df = create_local_df(spark, rows, "n int, key string, time int")
    right_df = create_local_df(spark, states, "key string, time int, value int")
    joined_df = as_of_join(left_df, right_df, ["key"], "time", "value", strict=strict)
    assert_same_rows(
        joined_df,
        [(row_id, key, time, get_value_as_of(key, time)) for row_id, key, time in rows],
    )


@pytest.mark.parametrize("max_inline", [1, 100], ids=["joined", "inline"])
def test_label_comes_from_latest_strictly_earlier_timestamp(spark, max_inline):
    labels_df = create_local_df(
        spark, [(20, "second"), (10, "first")], "id bigint, label string"
    )
    result_df = label_with_latest_before(
        spark.range(9, 22), labels_df, "id", "label", max_inline
    )
    assert_same_rows(
        result_df, [(time, "first") for time in range(11, 21)] + [(21, "second")]
    )


def test_overlapping_intervals_resolve_to_max_holder(spark):
    rng = Random(0)
    starts = [rng.randrange(-40, 40) for _ in range(30)]
    intervals = [
        ("contested", start, start + rng.randrange(1, 9), (holder_id,))
        for holder_id, start in enumerate(starts)
    ]
    intervals += [
        ("contested", 30, None, (-1,)),
        ("sole", 0, 5, (1,)),
        ("sole", 5, 7, (1,)),
        ("sole", 9, None, (1,)),
    ]
    intervals_df = create_local_df(
        spark,
        intervals,
        "name string, start bigint, end bigint, holder struct<id: bigint>",
    )
    transitions = sorted(
        collect_rows(
            flatten_intervals(intervals_df, "name").select("name", "since", "holder.id")
        )
    )

    for name in ("contested", "sole"):
        for time in range(-45, 55):
            started_intervals = [
                (end, holder_id)
                for key, start, end, (holder_id,) in intervals
                if key == name and start <= time
            ]
            active_holders = [
                holder_id
                for end, holder_id in started_intervals
                if end is None or time < end
            ]
            holder_history = [
                holder_id
                for key, since, holder_id in transitions
                if key == name and since <= time
            ]
            assert (holder_history[-1] if holder_history else None) == max(
                active_holders, default=None
            )
