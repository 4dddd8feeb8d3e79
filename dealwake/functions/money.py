"""Exact decimal aggregation of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(30,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of non-null amounts, or null if there are none. Re-aggregating preserves the type."""
    return F.sum(amount).cast(TOTAL_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)
