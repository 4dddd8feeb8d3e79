"""Consumers that monitor the change stream: progress, change rates, bursts, late changes and early arrivals.

None of them drops late data or depends on micro-batch order. They therefore use no watermark, and state
that would otherwise grow without bound in the state store is persisted in tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec
from dealwake.functions.dates import MINUTE_MS, truncate_to_hour, period_number
from dealwake.functions.envelopes import CREATE, DELETE, SNAPSHOT_READ, UPDATE
from dealwake.operators.changes import (
    ARRIVAL_ORDER,
    parse_change_headers,
    to_header_only_specs,
    filter_by_topics,
    route_messages,
)
from dealwake.operators.history import late_changes
from dealwake.operators.joins import (
    deduplicate_by_name,
    lookup,
    filter_by_keys,
    union_by_name,
)
from dealwake.stores.buffer import HIGH_WATER_MARK
from dealwake.stores.table import Merge, distinct
from dealwake.stores.warehouse import Warehouse
from dealwake.streaming.consumer import Consumer
from dealwake.workspace import cached, materialize, scratch_scope

_CHANGE_ID = ("table_name", "msg_partition", "msg_offset")

# A block is 64 consecutive offsets of a partition.
_BLOCK = {"msg_partition": "int", "block": "bigint"}


def _with_offset_bit(messages: DataFrame) -> DataFrame:
    """Add each message's offset ``block`` and its ``bit`` within that block, for bitmap-based distinct counts.

    Setting a bit is idempotent, so duplicates count once whenever they arrive. Unlike ``dropDuplicates``
    on a stream, this deduplicates before the shuffle. It reduces state size only where offsets are dense.
    """
    return messages.selectExpr(
        "*",
        "shiftright(msg_offset, 6) AS block",
        "shiftleft(1L, int(msg_offset & 63)) AS bit",
    )


def _build_aggregate_merge(
    key: Iterable[str], **aggregates: Callable[[str], Column]
) -> Merge:
    """Build a merge function that groups by ``key`` and applies an aggregate function to each named column."""
    return lambda df: df.groupBy(*key).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )


class ProgressMonitor(Consumer):
    """Tracks the last offset and maximum timestamp of each partition, and the global high-water mark."""

    name = "progress"
    output_mode = "complete"

    def __init__(self, warehouse: Warehouse, initial_mark: int | None = None) -> None:
        super().__init__(warehouse)
        columns = {
            "topic": "string",
            "msg_partition": "int",
            "last_offset": "bigint",
            "max_ts_ms": "bigint",
        }
        self._partitions = self._table("partitions", columns)
        self._partitions.create(marks={HIGH_WATER_MARK: initial_mark})

    def prepare(self, stream: DataFrame) -> DataFrame:
        tables = to_header_only_specs(self.warehouse.tables)
        partitions = route_messages(filter_by_topics(stream, tables), tables).groupBy(
            "topic", "msg_partition"
        )
        return partitions.agg(
            F.max("msg_offset").alias("last_offset"), F.max("ts_ms").alias("max_ts_ms")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.repartition("topic")) as partitions:
            max_ts_ms = partitions.agg(F.max("max_ts_ms")).first()[0]
            self._partitions.overwrite(partitions, marks={HIGH_WATER_MARK: max_ts_ms})

    def progress(self) -> DataFrame:
        """Return one row per partition, each with the global high-water mark."""
        snapshot = self._partitions.snapshot()
        high_water_mark = F.lit(snapshot.marks.get(HIGH_WATER_MARK)).cast("bigint")
        return self._partitions.read(snapshot).withColumn(
            "high_water_mark", high_water_mark
        )


class _WindowedCountMonitor(Consumer):
    """Maintains deduplicated counts per ``key``, whose last column is a time window.

    Each of ``counters`` is a bitmap in the prepared stream and a count in the totals. A batch is checked only
    against the bitmaps of the keys it contains. Totals never decrease, so replays and later batches merge by maximum.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        key: Mapping[str, str],
        counters: Sequence[str],
        **min_max_aggs: Callable[[str], Column],
    ) -> None:
        super().__init__(warehouse)
        metrics = dict.fromkeys([*min_max_aggs, *counters], "bigint")
        block_key = {**key, **_BLOCK}
        self._key, self._counters = list(key), counters
        self._merge_blocks = _build_aggregate_merge(
            block_key, **min_max_aggs, **dict.fromkeys(counters, F.bit_or)
        )
        self._add_up = _build_aggregate_merge(
            key, **min_max_aggs, **dict.fromkeys(counters, F.sum)
        )
        self._blocks = self._table(
            "blocks", block_key | metrics, block_key, self._merge_blocks
        )
        merge_totals = _build_aggregate_merge(
            key, **min_max_aggs, **dict.fromkeys(counters, F.max)
        )
        self._totals = self._table("totals", {**key, **metrics}, key, merge_totals)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing_parts = self._blocks.snapshot().parts
        staged = self._blocks.stage(self._merge_blocks(batch))
        blocks, window_col = self._blocks.scan(staged), F.col(self._key[-1])
        with scratch_scope(self.spark):
            if existing_parts:
                min_window, max_window = (
                    blocks.agg(agg_fn(window_col)).scalar() for agg_fn in (F.min, F.max)
                )
                existing_blocks = self._blocks.scan(existing_parts).where(
                    window_col.between(min_window, max_window)
                )
                blocks = self._merge_blocks(
                    union_by_name(
                        [
                            blocks,
                            filter_by_keys(
                                existing_blocks, blocks.select(self._key).distinct()
                            ),
                        ]
                    )
                )
            self._totals.append(
                self._add_up(
                    blocks.withColumns(
                        {name: F.bit_count(name) for name in self._counters}
                    )
                )
            )
        self._blocks.commit(staged)
        self._blocks.merge_small_parts()


class ChangeRateMonitor(_WindowedCountMonitor):
    """Counts changes by operation type, per table and hourly event-time window."""

    name = "change_rates"

    _COUNTERS = (
        ("creates", CREATE),
        ("updates", UPDATE),
        ("deletes", DELETE),
        ("snapshot_reads", SNAPSHOT_READ),
    )

    def __init__(self, warehouse: Warehouse) -> None:
        key = {"table_name": "string", "window_start": "timestamp"}
        super().__init__(warehouse, key, [name for name, _ in self._COUNTERS])

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = _with_offset_bit(parse_change_headers(stream, self.warehouse.tables))
        bitmaps = {
            name: F.expr(f"if(op = '{op}', bit, 0)") for name, op in self._COUNTERS
        }
        return changes.withColumns(
            {"window_start": truncate_to_hour(F.col("ts_ms")), **bitmaps}
        )

    def rates(self) -> DataFrame:
        """Return one row per table and hour with at least one change."""
        return self._totals.read()


class BurstMonitor(_WindowedCountMonitor):
    """Sessionizes each row's changes into bursts, in which consecutive changes are at most ``gap_ms`` apart.

    The stream aggregates changes per row and ``cell``, a time bucket of ``gap_ms`` whose changes always belong
    to one burst. Buckets are then merged into bursts. A hot key has at most one bucket per interval regardless
    of its change volume, and a late change only updates its bucket, whereas a session window would have closed.
    """

    def __init__(
        self, warehouse: Warehouse, table: TableSpec, gap_ms: int = 30 * MINUTE_MS
    ) -> None:
        self.name = f"bursts_{table.name}"
        super().__init__(
            warehouse,
            {"id": "bigint", "cell": "bigint"},
            ["change_count"],
            first_ts=F.min,
            last_ts=F.max,
        )
        self._spec, self._gap_ms = table, gap_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_bucket = period_number(F.col("ts_ms"), self._gap_ms)
        changes = _with_offset_bit(
            parse_change_headers(stream, [self._spec])
        ).withColumn("cell", time_bucket)
        return changes.selectExpr(
            "*", "ts_ms AS first_ts", "ts_ms AS last_ts", "bit AS change_count"
        )

    def bursts(self, min_changes: int = 2) -> DataFrame:
        """Return one row per burst: ``id``, first and last timestamp, and change count."""
        window = Window.partitionBy("id").orderBy("cell")
        gap = F.col("first_ts") - F.lag("last_ts").over(window)
        with_start_flag = self._totals.read().withColumn("opens", gap > self._gap_ms)
        with_burst_id = with_start_flag.withColumn(
            "burst", F.count_if("opens").over(window)
        )
        merge_buckets = _build_aggregate_merge(
            ["id", "burst"], first_ts=F.min, last_ts=F.max, change_count=F.sum
        )
        return (
            merge_buckets(with_burst_id)
            .where(F.col("change_count") >= min_changes)
            .drop("burst")
        )


class LatenessMonitor(Consumer):
    """Flags changes that arrive after a newer change to the same row, and so overwrite it with stale data.

    If a batch's changes to a row follow all those already seen in arrival order, they are compared only with
    the row's maximum timestamp. Otherwise, as with a duplicate or a lagging partition, the row's history is
    read and re-evaluated. This can only increase lateness, so results merge by maximum.
    """

    name = "lateness"

    _ROW = ("table_name", "id")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        base_schema = {"table_name": "string", "id": "bigint", "ts_ms": "bigint"}
        change_schema = {
            "table_name": "string",
            "msg_partition": "int",
            "msg_offset": "bigint",
        } | base_schema
        peak_schema = base_schema | {
            "arrival": "struct<msg_offset: bigint, msg_partition: int>"
        }
        late_schema = change_schema | {"behind_ms": "bigint"}
        self._history = self._table("history", change_schema, _CHANGE_ID, distinct)
        self._peaks = self._table(
            "peaks",
            peak_schema,
            self._ROW,
            _build_aggregate_merge(self._ROW, ts_ms=F.max, arrival=F.max),
        )
        self._late = self._table(
            "late",
            late_schema,
            _CHANGE_ID,
            _build_aggregate_merge(change_schema, behind_ms=F.max),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_change_headers(stream, self.warehouse.tables).drop(
            "msg_time", "op"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        staged = self._history.stage(batch.distinct())
        changes = self._history.scan(staged).withColumn(
            "arrival", F.struct(*ARRIVAL_ORDER)
        )
        with scratch_scope(self.spark):
            prior_changes = (
                [materialize(self._context(changes))] if self._peaks.exists() else []
            )
            self._late.upsert(late_changes(union_by_name([changes, *prior_changes])))
        # Update the peaks table last: every change it reflects must already be committed to the history.
        self._history.commit(staged)
        self._history.merge_small_parts()
        self._peaks.upsert(changes)

    def _context(self, changes: DataFrame) -> DataFrame:
        """Return the previously seen changes that a batch must be compared with."""
        first_arrivals = changes.groupBy(*self._ROW).agg(
            F.min("arrival").alias("start")
        )
        matched_peaks = materialize(
            filter_by_keys(self._peaks.read(), first_arrivals.drop("start")).join(
                first_arrivals, list(self._ROW)
            )
        )
        in_order_peaks = matched_peaks.where("arrival < start").select(
            *self._ROW, "ts_ms", "arrival.*"
        )
        out_of_order_keys = matched_peaks.where("arrival >= start").select(*self._ROW)
        if out_of_order_keys.isEmpty():
            return in_order_peaks
        history = self._history.scan(self._history.snapshot().parts)
        return union_by_name(
            [in_order_peaks, lookup(history, out_of_order_keys, self._ROW, "left_semi")]
        )

    def late_changes(self) -> DataFrame:
        """Return the late changes so far. ``behind_ms`` is each one's lag behind the maximum preceding timestamp."""
        return self._late.read()


class EarlyArrivalMonitor(Consumer):
    """Finds changes to ``table`` that reached the broker before the parent row referenced by ``column``.

    There is no ordering guarantee across topics, so a deal can arrive before its account. Names in
    ``known_parents`` are treated as present from the start.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: TableSpec,
        column: str,
        known_parents: DataFrame,
    ) -> None:
        super().__init__(warehouse)
        self.name = f"early_{table.name}_{column}"
        parent = table.parents[column]
        self._child = table.only(column)
        self._parent = parent.only(parent.natural_key)
        self._known = deduplicate_by_name(known_parents, parent.natural_key).toDF(
            "name"
        )
        reference_schema = {
            "msg_offset": "bigint",
            "msg_partition": "int",
            "name": "string",
            "msg_time": "timestamp",
        }
        self._mentions = self._table(
            "mentions", reference_schema, ARRIVAL_ORDER, distinct
        )
        merge_arrivals = _build_aggregate_merge(["name"], parent_time=F.min)
        self._arrivals = self._table(
            "arrivals",
            {"name": "string", "parent_time": "timestamp"},
            ["name"],
            merge_arrivals,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        tables = [self._child, self._parent]
        key_cols = (
            F.col(f"envelopes.{table.name}.after")[name]
            for table in tables
            for name in table.columns
        )
        upserts = route_messages(filter_by_topics(stream, tables), tables).where(
            F.col("action") == "upsert"
        )
        return upserts.select(
            "table_name",
            *ARRIVAL_ORDER,
            "msg_time",
            F.coalesce(*key_cols).alias("name"),
        ).dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_parent = F.col("table_name") == self._parent.name
        with cached(batch), scratch_scope(self.spark):
            first_arrivals = batch.groupBy("name").agg(
                F.min(F.when(is_parent, F.col("msg_time"))).alias("parent_time"),
                F.min(F.when(~is_parent, F.col("msg_time"))).alias("msg_time"),
            )
            unmatched = materialize(
                first_arrivals.join(self._known, "name", "left_anti")
            )
            self._arrivals.append(unmatched.dropna(subset="parent_time"))
            # A parent's arrival time can only decrease, so store references only for names that have an early one.
            early_keys = self._only_early(
                unmatched.select("name", "msg_time").dropna()
            ).select("name")
            self._mentions.upsert(filter_by_keys(batch.where(~is_parent), early_keys))

    def _only_early(self, references: DataFrame) -> DataFrame:
        with_parent_time = lookup(references, self._arrivals.read(), "name", "left")
        return with_parent_time.where("parent_time IS NULL OR msg_time < parent_time")

    def waits(self) -> DataFrame:
        """Return, per name, the early change count, first arrival time, parent arrival time (if any) and wait time."""
        wait_micros = F.unix_micros("parent_time") - F.unix_micros("first_time")
        return (
            self._only_early(self._mentions.read())
            .groupBy("name")
            .agg(
                F.count("*").alias("early_changes"),
                F.min("msg_time").alias("first_time"),
                F.min("parent_time").alias("parent_time"),
            )
            .join(self._known, "name", "left_anti")
            .withColumn("wait_ms", F.call_function("div", wait_micros, F.lit(1000)))
        )
