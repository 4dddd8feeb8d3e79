"""Array expressions with no built-in Spark equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression exactly once per row.

    Catalyst inlines a projection's expressions during predicate pushdown, so a parsed value used in three
    predicates is parsed four times. It never pushes a filter below a generator that the filter depends on.
    """
    return F.explode(F.array(expr))


def count_below(sorted_array: Column, max_length: int, value: Column) -> Column:
    """Count elements below ``value`` by binary search in an ascending array of at most ``max_length`` elements."""
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
