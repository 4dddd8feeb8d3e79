"""Features for the deal models, based on information available before a deal closes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.functions.dates import to_epoch_day
from dealwake.operators.joins import deduplicate_by_name, lookup
from dealwake.operators.star import Replicas


def enrich_deals(replicas: Replicas) -> DataFrame:
    """Left-join product, agent and account attributes onto deals. Unmatched keys yield nulls."""
    deals = replicas["deals"].drop("opportunity_id", "stream_ts", "batch_ts")
    for table, join_key, attributes in (
        ("products", "product", ("series", "sales_price")),
        ("sales_teams", "sales_agent", ("regional_office",)),
        ("accounts", "account", ("sector", "employees", "revenue", "year_established")),
    ):
        deals = lookup(
            deals,
            deduplicate_by_name(replicas[table], join_key, *attributes),
            join_key,
            "left",
        )
    return deals


def is_closed_before(cutoff: date) -> Column:
    """Return whether a deal closed before ``cutoff``. Open deals yield false rather than null."""
    return F.coalesce(F.col("close_date") < to_epoch_day(cutoff), F.lit(False))


def log_size(col_name: str) -> Column:
    """Return ``log1p`` of a size column, or null if the value is null or negative."""
    return F.when(F.col(col_name) >= 0, F.log1p(col_name))
