"""Ordered window functions that stay parallel on skewed keys.

``Window.partitionBy(key).orderBy(...)`` sends all rows for a key to one task. A :class:`Timeline` splits
each skewed key into slices of consecutive rows and evaluates the window per slice. State needed from
other slices, such as their last value or sum, is aggregated to one row per slice and joined back.
Non-skewed keys are not split, and results are exact regardless of the slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dealwake.functions.arrays import count_below
from dealwake.session import get_shuffle_partitions

MIN_SLICE_ROWS_CONF = "spark.dealwake.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000

# Limits the number of slice boundaries, which bounds all data collected or broadcast by this module.
_MAX_BOUNDARIES = 32_768
_SAMPLES_PER_SLICE = 32

_IS_BOUNDARY = "_is_cut"
_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice.

    ``over`` applies the function to the rows of a slice, and again to a key's per-slice aggregates.
    ``summarise`` aggregates a slice's values, given their sort keys. ``combine`` merges the slice-local
    result with the carry-over from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value before the current row."""
    return SlicedWindowFunction(
        value,
        lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
        F.coalesce,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's value. The value must be non-null; wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda values, window: F.lead(values).over(window), F.min_by, F.coalesce
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum value over the preceding rows."""
    return SlicedWindowFunction(
        value,
        lambda values, window: F.max(values).over(_preceding_frame(window)),
        lambda values, _: F.max(values),
        F.greatest,
    )


def sum_before(value: Column) -> SlicedWindowFunction:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        value,
        lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_frame(window)), F.lit(0)
        ),
        lambda values, _: F.sum(values),
        lambda local_sum, carryover: local_sum + carryover,
    )


def key_total(value: Column) -> SlicedWindowFunction:
    """Return the sum over all rows with the same key."""
    return SlicedWindowFunction(
        value,
        lambda values, window: F.sum(values).over(_unbounded_frame(window)),
        lambda values, _: F.sum(values),
        lambda _, carryover: carryover,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. Create instances with :meth:`of`."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Build a timeline, splitting skewed keys into slices. With no keys, all rows form one sequence.

        The input is read more than once, so materialize it first if it is expensive to compute.
        """
        slice_columns = _build_slice_columns(rows, keys, order)
        sliced = rows.withColumns(
            slice_columns or {_IS_BOUNDARY: F.lit(False), _SLICE: F.lit(0)}
        )
        return cls(sliced, tuple(keys), tuple(order), has_cuts=bool(slice_columns))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added by :meth:`scan`, excluding the internal slice columns."""
        return self.sliced.drop(_IS_BOUNDARY, _SLICE)

    def where(self, condition: Column) -> Timeline:
        """Filter rows between scans. The next scan reuses the previous scan's shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **window_funcs: SlicedWindowFunction) -> Timeline:
        """Evaluate each window function and add the result as a column named after its keyword."""
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        rows = self.sliced.withColumns(
            {name: func.over(func.value, window) for name, func in window_funcs.items()}
        )
        if self.has_cuts:
            carryover = F.broadcast(self._carried(window_funcs))
            is_skewed_key = F.col(_IS_BOUNDARY)
            rows = rows.join(
                carryover, F.struct(*self.keys, _SLICE) == F.col("_into"), "left"
            )
            merged_columns = {
                name: F.when(
                    is_skewed_key, func.combine(F.col(name), F.col("_carried")[name])
                ).otherwise(F.col(name))
                for name, func in window_funcs.items()
            }
            rows = rows.withColumns(merged_columns).drop("_into", "_carried")
        return replace(self, sliced=rows)

    def _carried(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the carry-over values for each slice of a skewed key, at most two rows per boundary."""
        sort_key = F.struct(*self.order)
        slice_aggregates = (
            self.sliced.where(_IS_BOUNDARY)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    func.summarise(func.value, sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carryover_columns = (
            func.over(F.col(name), window).alias(name)
            for name, func in window_funcs.items()
        )
        return slice_aggregates.select(
            F.struct(*self.keys, _SLICE).alias("_into"),
            F.struct(*carryover_columns).alias("_carried"),
        )


def _build_slice_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column] | None:
    """Build columns that flag skewed keys and number their slices in order. Return None if no key is skewed.

    As in Spark's range partitioning, boundaries are chosen from a few samples per slice. They affect only
    how work is distributed, and are embedded in the plan as a literal so every stage uses the same values.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    rows_per_slice = max(
        min_slice_rows,
        math.ceil(row_count / min(_MAX_BOUNDARIES, 4 * get_shuffle_partitions(spark))),
    )
    if row_count <= rows_per_slice:
        return None

    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    key_hash = F.xxhash64(F.lit(0), *keys)
    sort_key = F.struct(key_hash.alias("key_hash"), *order)
    samples = (
        rows.select(sort_key.alias("point"))
        .sample(stride / rows_per_slice, seed=0)
        .groupBy("point.key_hash")
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
    )
    boundaries_df = samples.select(
        F.explode(F.filter("points", lambda _, i: (i > 0) & (i % stride == 0))).alias(
            "cut"
        )
    )
    boundaries = boundaries_df.select(
        "cut.key_hash", F.to_json("cut").alias("text")
    ).collect()
    if not boundaries:
        return None

    boundaries_json = "[" + ",".join(boundary.text for boundary in boundaries) + "]"
    sorted_boundaries = F.sort_array(
        F.from_json(
            F.lit(boundaries_json), ArrayType(boundaries_df.schema["cut"].dataType)
        )
    )
    is_skewed_key = key_hash.isin({boundary.key_hash for boundary in boundaries})
    return {
        _IS_BOUNDARY: is_skewed_key,
        _SLICE: F.when(
            is_skewed_key, count_below(sorted_boundaries, len(boundaries), sort_key)
        ),
    }


def number_rows(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per key, like ``row_number`` but without sending a skewed key to a single task."""
    timeline = Timeline.of(rows, keys, order).scan(**{name: sum_before(F.lit(1))})
    return timeline.rows.withColumn(name, F.col(name) + 1)
