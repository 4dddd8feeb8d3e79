"""Reports maintained incrementally from the deals replica."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import OPEN_STAGES
from dealwake.functions.dates import DAY_MS, period_number
from dealwake.functions.money import TOTAL_TYPE, money_sum
from dealwake.operators.joins import last_per_key, union_by_name
from dealwake.operators.star import filter_closed_deals
from dealwake.stores.replica import LATEST_CHANGE
from dealwake.stores.table import Snapshot, StoredTable
from dealwake.stores.warehouse import Warehouse
from dealwake.workspace import scratch_scope

# Commit metadata keys: the replica version that a report reflects, and the maximum timestamp up to that version.
_REPLICA_VERSION = "replica_version"
_CLOCK = "clock"

_OPEN_DEAL = {
    "id": "bigint",
    "sales_agent": "string",
    "deal_stage": "string",
    "stream_ts": "bigint",
}


class LiveRevenue:
    """A materialized view of closed deal counts and revenue per group, refreshed from changed deals only.

    Each refresh retracts the changed deals' previous contributions and adds their current ones. It commits the
    processed replica version together with the metrics, so it is idempotent, and it picks up the daily job's
    repairs as well as streamed changes. Deals with a null grouping key are excluded.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, groups: Mapping[str, tuple[str, Column]]
    ) -> None:
        """``groups`` maps each grouping column to its SQL type and the expression that derives it from a deal."""
        self._deals = warehouse.replicas["deals"]
        self._groups = {column: expr for column, (_, expr) in groups.items()}
        columns = {column: sql_type for column, (sql_type, _) in groups.items()}
        metrics = {
            "closed_deals": "bigint",
            "valued_deals": "bigint",
            "revenue": TOTAL_TYPE,
        }
        path = warehouse.path("derived", name)
        self.table = StoredTable(
            warehouse.spark, path, columns | metrics, list(groups), self._add_up
        )

    @classmethod
    def by_month(cls, warehouse: Warehouse) -> LiveRevenue:
        """Create the report grouped by engagement year and month."""
        engage_date = F.date_from_unix_date("engage_date")
        groups = {
            "year": ("int", F.year(engage_date)),
            "month": ("int", F.month(engage_date)),
        }
        return cls(warehouse, "revenue_by_month", groups)

    @classmethod
    def by_account(cls, warehouse: Warehouse) -> LiveRevenue:
        """Create the report grouped by account name, including names with no matching account."""
        return cls(
            warehouse, "revenue_by_account", {"account": ("string", F.col("account"))}
        )

    def refresh(self) -> None:
        """Update the report to the replica's latest version in a single commit."""
        report_snapshot = self.table.snapshot()
        deals_snapshot = self._deals.snapshot()
        processed_version = report_snapshot.marks.get(_REPLICA_VERSION, -1)
        if processed_version == deals_snapshot.version:
            return
        with scratch_scope(self.table.spark):
            if processed_version < 0:
                delta = self._contributions(self._deals.rows(deals_snapshot), 1)
            else:
                before, after = self._deals.changed_rows(
                    processed_version, deals_snapshot
                )
                delta = self._contributions(before, -1).unionByName(
                    self._contributions(after, 1)
                )
            self.table.upsert(
                delta,
                marks={_REPLICA_VERSION: deals_snapshot.version},
                only_after=report_snapshot,
            )

    def report(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the groups with closed deals. ``total_revenue`` is null if no deal in the group has a value."""
        total = F.when(F.col("valued_deals") > 0, F.col("revenue")).alias(
            "total_revenue"
        )
        return (
            self.table.read(snapshot)
            .where(F.col("closed_deals") > 0)
            .select(*self._groups, "closed_deals", total)
        )

    def _contributions(self, deals: DataFrame, sign: int) -> DataFrame:
        close_value = F.col("close_value")
        contributions = filter_closed_deals(deals).select(
            *(expr.alias(name) for name, expr in self._groups.items()),
            F.lit(sign).alias("closed_deals"),
            F.when(close_value.isNotNull(), sign).otherwise(0).alias("valued_deals"),
            (close_value * sign).alias("revenue"),
        )
        return contributions.dropna(subset=list(self._groups))

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._groups).agg(
            F.sum("closed_deals").alias("closed_deals"),
            F.sum("valued_deals").alias("valued_deals"),
            money_sum("revenue").alias("revenue"),
        )


class StalledDeals:
    """Tracks open deals that have not been updated for more than ``idle_days``.

    A refresh writes only the changed open deals, plus tombstones for those that were closed or deleted. Idle
    time is computed on read, against the maximum timestamp the replica has seen rather than wall-clock time.
    """

    def __init__(self, warehouse: Warehouse, idle_days: int = 90) -> None:
        self._deals = warehouse.replicas["deals"]
        self._idle_ms = idle_days * DAY_MS
        # A tombstone has a null stage, so within one refresh the deal's new state takes precedence.
        keep_latest = partial(
            last_per_key, keys=["id"], order=["version", "deal_stage"]
        )
        path = warehouse.path("derived", "open_deals")
        self.table = StoredTable(
            warehouse.spark,
            path,
            _OPEN_DEAL | {"version": "bigint"},
            ["id"],
            keep_latest,
        )

    def refresh(self) -> None:
        """Update the report to the replica's latest version in a single commit."""
        report_snapshot = self.table.snapshot()
        deals_snapshot = self._deals.snapshot()
        processed_version = report_snapshot.marks.get(_REPLICA_VERSION, -1)
        is_open = F.col("deal_stage").isin(*OPEN_STAGES)
        if processed_version == deals_snapshot.version:
            return
        initial_ts = self._latest_adopted_stamp() if processed_version < 0 else None
        max_ts = max(
            (
                ts
                for ts in (initial_ts, deals_snapshot.marks.get(LATEST_CHANGE))
                if ts is not None
            ),
            default=None,
        )
        with scratch_scope(self.table.spark):
            if processed_version < 0:
                updates = self._deals.rows(deals_snapshot).where(is_open)
            else:
                before, after = self._deals.changed_rows(
                    processed_version, deals_snapshot
                )
                updates = union_by_name(
                    [before.where(is_open).select("id"), after.where(is_open)]
                )
            marks = {_REPLICA_VERSION: deals_snapshot.version, _CLOCK: max_ts}
            self.table.upsert(
                updates.withColumn("version", F.lit(deals_snapshot.version)),
                marks=marks,
            )

    def report(self) -> DataFrame:
        """Return the stalled deals, each with its ``idle_days``."""
        snapshot = self.table.snapshot()
        idle_ms = F.lit(snapshot.marks.get(_CLOCK)).cast("bigint") - F.col("stream_ts")
        stalled = self.table.read(snapshot).where(idle_ms > self._idle_ms)
        return stalled.select(
            *_OPEN_DEAL,
            period_number(idle_ms, DAY_MS).cast("bigint").alias("idle_days"),
        )

    def _latest_adopted_stamp(self) -> int | None:
        return (
            self._deals.scan(self._deals.snapshot(0).parts)
            .agg(F.max("stream_ts"))
            .first()[0]
        )
