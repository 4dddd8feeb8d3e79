"""Publish the star schema as views and run its data tests."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from dealwake.catalog import ACCOUNTS, DEALS, PRODUCTS, SALES_TEAMS, TIMESTAMP_COLUMNS
from dealwake.operators import revenue, star
from dealwake.operators.quality import DataTest, run_data_tests
from dealwake.operators.star import Replicas
from dealwake.session import run_concurrently
from dealwake.stores.table import Snapshot
from dealwake.stores.warehouse import Warehouse

# Model builders keyed by view name: dimensions first, then the fact table, then the reports.
MODELS: dict[str, Callable[[Replicas], DataFrame]] = {
    "dim_account": lambda replicas: star.build_dimension(
        replicas["accounts"], ACCOUNTS
    ),
    "dim_product": lambda replicas: star.build_dimension(
        replicas["products"], PRODUCTS
    ),
    "dim_sales_team": lambda replicas: star.build_dimension(
        replicas["sales_teams"], SALES_TEAMS
    ),
    "dim_deal_stage": lambda replicas: star.build_stage_dimension(replicas["deals"]),
    "dim_engage_date": lambda replicas: star.build_date_dimension(
        replicas["deals"], "engage_date"
    ),
    "dim_close_date": lambda replicas: star.build_date_dimension(
        replicas["deals"], "close_date"
    ),
    "fact_deals": star.fact,
    "revenue_by_account": revenue.by_account,
    "revenue_by_sector": revenue.by_sector,
    "revenue_by_product": revenue.by_product,
    "revenue_by_product_series": revenue.by_product_series,
    "revenue_by_sales_agent": revenue.by_sales_agent,
    "revenue_by_manager": revenue.by_manager,
    "revenue_by_day": revenue.by_day,
    "revenue_by_month": revenue.by_month,
    "revenue_by_quarter": revenue.by_quarter,
    "revenue_by_product_and_sector": revenue.by_product_and_sector,
    "revenue_by_sales_agent_and_time": revenue.by_sales_agent_and_day,
    "revenue_by_time": revenue.grand_total,
}

# Models that only need deals at the grain of stage, engagement date and closed status.
_DAILY_MODELS = (
    "dim_deal_stage",
    "dim_engage_date",
    "revenue_by_day",
    "revenue_by_month",
    "revenue_by_quarter",
    "revenue_by_time",
)

_MEASURES = ("total_revenue", "close_value")

DATA_TESTS = (
    DataTest("dim_account", "account", "unique"),
    DataTest("dim_account", "account", "not_null"),
    DataTest("dim_close_date", "close_date", "unique"),
    DataTest("dim_close_date", "close_date", "not_null"),
)


def publish_views(
    replicas: Replicas, *, shared: bool = False, daily_deals: DataFrame | None = None
) -> None:
    """Create or replace one temporary view per model, without computing or copying any data.

    Views are scoped to the replicas' session. With ``shared``, they are registered in ``global_temp``, outlive
    that session and are visible to every session in the application. Each view is pinned to the replica snapshots
    it was published from, so all views are mutually consistent. Use :class:`LiveViews` to keep them up to date.

    ``daily_deals`` is the materialized output of :func:`revenue.daily_deals`. If provided, models that
    only need that grain read it instead of the deals table.
    """
    aggregated_inputs = (
        replicas if daily_deals is None else {**replicas, DEALS.name: daily_deals}
    )
    for name, build_model in MODELS.items():
        model = build_model(aggregated_inputs if name in _DAILY_MODELS else replicas)
        if shared:
            model.createOrReplaceGlobalTempView(name)
        else:
            model.createOrReplaceTempView(name)


class LiveViews:
    """Auto-refreshing views over a warehouse's replicas. See :func:`publish_views` for ``shared``.

    Views are merge-on-read by default: every query merges a replica's recent changes with its base. With
    ``merge_on_write``, the merge runs once per write and the views read the materialized rows and daily aggregates.
    This copies the replica on every write, so it suits read-heavy workloads rather than streaming micro-batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        *,
        shared: bool = False,
        merge_on_write: bool = False,
    ) -> None:
        self._warehouse = warehouse
        self._shared = shared
        self._merge_on_write = merge_on_write
        self._published: dict[str, Snapshot] = {}
        self._merged: dict[str, DataFrame] = {}
        self._daily_deals: DataFrame | None = None
        self._turn = Lock()

    def publish(self) -> None:
        """Publish the views and refresh them whenever a job in this application writes to the replicas."""
        self._warehouse.follow(
            ("views", None if self._shared else self._warehouse.spark), self.refresh
        )
        self.refresh()

    def refresh(self) -> None:
        """Republish the views if any replica has a new snapshot."""
        replicas = self._warehouse.replicas
        with self._turn:
            snapshots = {name: replica.snapshot() for name, replica in replicas.items()}
            if snapshots == self._published:
                return
            if self._merge_on_write:
                changed = [
                    name
                    for name, published in self._published.items()
                    if published != snapshots[name]
                ]
                run_concurrently(
                    self._warehouse.spark,
                    [partial(self._merge, name, snapshots[name]) for name in changed],
                )
            unmerged = {
                name: replicas[name].rows(snapshots[name])
                for name in replicas
                if name not in self._merged
            }
            publish_views(
                unmerged | self._merged,
                shared=self._shared,
                daily_deals=self._daily_deals,
            )
            self._published = snapshots

    def _merge(self, name: str, snapshot: Snapshot) -> None:
        """Materialize the replica data shared by the views. A single-part snapshot is read in place."""
        df = self._warehouse.replicas[name].rows(snapshot).drop(*TIMESTAMP_COLUMNS)
        self._merged[name] = self._store(name, df) if len(snapshot.parts) > 1 else df
        if name == DEALS.name:
            self._daily_deals = self._store(
                "daily_deals", revenue.daily_deals(self._merged[name])
            )

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the warehouse, because the views outlive the writing job's scratch files."""
        path = self._warehouse.new_output(f"view_inputs/{name}")
        df.write.parquet(path)
        return self._warehouse.spark.read.schema(df.schema).parquet(path)


def publish_storage_views(warehouse: Warehouse) -> None:
    """Create or replace views over the current snapshots of the replicas, buffer, archive and quarantine tables."""
    tables = warehouse.replica_rows() | {
        "buffer": warehouse.buffer.entries(),
        "archive": warehouse.archive.entries(),
        "rejected_lines": warehouse.all_rejected_lines(),
        "dead_letters": warehouse.all_dead_letters(),
        "unreadable_objects": warehouse.unreadable_objects.read(),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def summarize_views(spark: SparkSession, *, shared: bool = False) -> DataFrame:
    """Return each published view's row count and measure total, if any, using a single aggregation."""

    def build_select_sql(name: str) -> str:
        view = f"global_temp.{name}" if shared else name
        measure = next(
            (column for column in spark.table(view).columns if column in _MEASURES),
            "NULL",
        )
        return f"SELECT '{name}' AS view_name, {measure} AS measure FROM {view}"

    def build_summary_sql(name: str) -> str:
        view_filter = f"FILTER (WHERE view_name = '{name}')"
        return f"'{name}', count(*) {view_filter}, CAST(sum(measure) {view_filter} AS decimal(38,2))"

    # Unlike GROUP BY view_name, this includes empty views and needs no hash table.
    stack_expr = f"stack({len(MODELS)}, {', '.join(map(build_summary_sql, MODELS))}) AS (model, row_count, total)"
    return spark.sql(
        f"SELECT {stack_expr} FROM ({' UNION ALL '.join(map(build_select_sql, MODELS))})"
    )


def run_model_tests(replicas: Replicas) -> DataFrame:
    """Run the declared data tests. Use ``DataTest.failing_rows`` to inspect a failure."""
    models = {test.model: MODELS[test.model](replicas) for test in DATA_TESTS}
    return run_data_tests(DATA_TESTS, models)
