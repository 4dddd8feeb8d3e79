"""Table history derived from CDC events. Inputs come from ``parse_table_changes`` and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec, literal, quoted
from dealwake.functions.dates import DAY_MS, epoch_days_to_dates
from dealwake.functions.envelopes import CREATE, DELETE, UPDATE
from dealwake.operators.changes import ARRIVAL_ORDER
from dealwake.operators.intervals import flatten_intervals
from dealwake.operators.joins import as_of_join, last_per_key, union_by_name
from dealwake.operators.timeline import (
    Timeline,
    next_value,
    max_before,
    previous_non_null,
)
from dealwake.workspace import materialize


def _state_after_change() -> Column:
    """Return the row state after a change: its after image, or null for a delete."""
    return F.when(F.col("op") != DELETE, F.col("after")).alias("state")


def _versions(changes: DataFrame) -> DataFrame:
    """Return one row per id and consecutive run of the same ``state``, valid from ``ts_ms`` until ``successor.ts_ms``.

    Changes are ordered by event time, so late arrivals are placed correctly; within one millisecond the
    last arrival wins. ``successor`` is null for the current version, and its state is null for a delete.
    """
    deduplicated = last_per_key(
        changes.select("id", "ts_ms", *ARRIVAL_ORDER, _state_after_change()),
        ["id", "ts_ms"],
        ARRIVAL_ORDER,
    )
    timeline = (
        Timeline.of(materialize(deduplicated.drop(*ARRIVAL_ORDER)), ["id"], ["ts_ms"])
        .scan(last=previous_non_null(F.struct("state")))
        .where(~F.col("state").eqNullSafe(F.col("last.state")))
        .scan(successor=next_value(F.struct("ts_ms", "state")))
    )
    return timeline.rows.where(F.col("state").isNotNull()).drop("last")


def build_scd2_history(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Build a type 2 slowly changing dimension: every version of every row with its validity interval."""
    history = _versions(changes).select(
        "id",
        F.col("ts_ms").alias("valid_from"),
        F.col("successor.ts_ms").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
        "state.*",
    )
    return history.withColumns(epoch_days_to_dates(table))


def summarize_stage_transitions(changes: DataFrame) -> DataFrame:
    """Count deal stage transitions and average the time spent in the prior stage. Deletes are not transitions."""
    stages = changes.withColumn("after", F.struct("after.deal_stage"))
    transitions = _versions(stages).where(F.col("successor.state").isNotNull())
    return transitions.groupBy(
        F.col("state.deal_stage").alias("from_stage"),
        F.col("successor.state.deal_stage").alias("to_stage"),
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct("id").alias("deal_count"),
        (F.avg(F.col("successor.ts_ms") - F.col("ts_ms")) / DAY_MS).alias(
            "mean_stay_days"
        ),
    )


def get_rows_as_of(
    replica: DataFrame, changes: DataFrame, table: TableSpec, as_of_ms: int
) -> DataFrame:
    """Reconstruct the table at epoch ``as_of_ms`` in event time, from an earlier replica and subsequent changes."""
    candidates = union_by_name(
        [
            changes.select(
                "id",
                F.col("ts_ms").alias("version_ts"),
                *ARRIVAL_ORDER,
                _state_after_change(),
            ),
            replica.select(
                "id",
                F.col("stream_ts").alias("version_ts"),
                F.struct(*table.columns).alias("state"),
            ),
        ]
    )
    # A replica row has no arrival position, so it loses a tie against any change.
    latest = last_per_key(
        candidates.where(F.col("version_ts") <= as_of_ms),
        ["id"],
        ["version_ts", *ARRIVAL_ORDER],
    )
    live_rows = latest.where(F.col("state").isNotNull())
    return live_rows.select("id", "version_ts", "state.*").withColumns(
        epoch_days_to_dates(table)
    )


def build_column_change_log(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""

    def cast_to_string(image: str, column: str) -> str:
        value = f"{image}.{quoted(column)}"
        return (
            f"string(date_from_unix_date({value}))"
            if column in table.date_columns
            else f"string({value})"
        )

    def build_value_expr(image: str) -> str:
        cases = (
            f"WHEN {literal(name)} THEN {cast_to_string(image, name)}"
            for name in table.columns
        )
        return f"CASE column_name {' '.join(cases)} END"

    diff_exprs = (
        f"if(before.{quoted(name)} <=> after.{quoted(name)}, NULL, {literal(name)})"
        for name in table.columns
    )
    updates = changes.where((F.col("op") == UPDATE) & F.isnotnull("before"))
    changed_cells = updates.withColumn(
        "column_name", F.explode(F.array(*map(F.expr, diff_exprs)))
    ).dropna(subset="column_name")
    value_exprs = (
        f"{build_value_expr('before')} AS old_value",
        f"{build_value_expr('after')} AS new_value",
    )
    return changed_cells.selectExpr(
        "msg_partition", "msg_offset", "column_name", "id", "ts_ms", *value_exprs
    ).distinct()


def find_chain_gaps(changes: DataFrame) -> DataFrame:
    """Find changes inconsistent with their row's previous arrival, which indicates lost or redelivered events."""
    timeline = Timeline.of(
        materialize(changes.drop("msg_time").distinct()), ["id"], ARRIVAL_ORDER
    )
    with_previous = timeline.scan(
        last=previous_non_null(F.struct("op", "after", "msg_offset"))
    ).rows
    is_update_or_delete = F.col("op").isin(UPDATE, DELETE)
    gap_kind = (
        F.when(
            (F.col("op") == CREATE) & (F.col("last.op") != DELETE), "create_over_row"
        )
        .when(is_update_or_delete & (F.col("last.op") == DELETE), "missing_row")
        .when(
            is_update_or_delete & (F.col("before") != F.col("last.after")), "mismatch"
        )
    )
    compared = with_previous.select(
        "msg_partition",
        "msg_offset",
        "id",
        "ts_ms",
        gap_kind.alias("kind"),
        F.col("last.msg_offset").alias("previous_offset"),
    )
    return compared.where(F.col("kind").isNotNull())


def late_changes(headers: DataFrame) -> DataFrame:
    """Return changes that arrived after a change to the same row with a later timestamp, and their lateness.

    ``headers`` is read more than once. Duplicates of a late change are each reported.
    """
    columns = ("table_name", "msg_partition", "msg_offset", "id", "ts_ms")
    timeline = Timeline.of(
        headers.select(*columns), ["id", "table_name"], ARRIVAL_ORDER
    )
    late_events = timeline.scan(peak=max_before(F.col("ts_ms"))).rows.where(
        F.col("peak") > F.col("ts_ms")
    )
    return late_events.select(
        *columns, (F.col("peak") - F.col("ts_ms")).alias("behind_ms")
    )


def find_primary_key_updates(changes: DataFrame, natural_key: str) -> DataFrame:
    """Find primary key updates: a delete and a create with the same timestamp and natural key but different ids."""
    key_value = F.when(F.col("op") == DELETE, F.col("before")[natural_key]).when(
        F.col("op") == CREATE, F.col("after")[natural_key]
    )
    candidates = materialize(
        changes.select(key_value.alias(natural_key), "ts_ms", "id", "op").dropna()
    )
    join_keys = [natural_key, "ts_ms"]
    deletes = (
        candidates.where(F.col("op") == DELETE)
        .select(*join_keys, F.col("id").alias("old_id"))
        .distinct()
    )
    creates = (
        candidates.where(F.col("op") == CREATE)
        .select(*join_keys, F.col("id").alias("new_id"))
        .distinct()
    )
    return deletes.join(creates, join_keys).where(F.col("old_id") != F.col("new_id"))


def join_parent_as_of(
    changes: DataFrame, parent_changes: DataFrame, join_key: str
) -> DataFrame:
    """Join every upsert to the ``parent`` row that its ``join_key`` column referenced at its event time.

    ``parent`` holds the id and image of the row that had that key at the time. If several rows match,
    the one with the highest id is used; if none do, it is null.
    """
    intervals = _versions(parent_changes).select(
        F.col("state")[join_key].alias(join_key),
        F.col("ts_ms").alias("start"),
        F.col("successor.ts_ms").alias("end"),
        F.struct("id", "state.*").alias("holder"),
    )
    parent_states = flatten_intervals(intervals.dropna(subset=join_key), join_key).toDF(
        join_key, "ts_ms", "parent"
    )
    upserts = changes.where(F.col("op") != DELETE)
    references = upserts.select(
        "msg_partition",
        "msg_offset",
        "id",
        "ts_ms",
        F.col("after")[join_key].alias(join_key),
    )
    return as_of_join(
        references.distinct(), parent_states, [join_key], "ts_ms", "parent"
    )
