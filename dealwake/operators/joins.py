"""Join and union helpers shared by the other operators."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import literal, quoted
from dealwake.functions.arrays import count_below
from dealwake.operators.timeline import Timeline, previous_non_null
from dealwake.session import get_max_broadcast_bytes, get_shuffle_partitions
from dealwake.workspace import materialize

# Maximum number of timestamps that label_with_latest_before inlines; at about 50 bytes each they fit in a query plan.
MAX_INLINE_TIMESTAMPS = 20_000

# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 32


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(
    tables: Mapping[str, DataFrame], last: Collection[str] = ()
) -> DataFrame:
    """Union tables with a leading ``table_name`` column, moving the columns in ``last`` to the end."""
    rows = union_by_name(
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )
    trailing_columns = ", ".join(map(quoted, last))
    return (
        rows.selectExpr(f"* EXCEPT ({trailing_columns})", *map(quoted, last))
        if trailing_columns
        else rows
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the SQL expressions in ``order``.

    Uses an aggregate, so a hot key is reduced on the map side before the shuffle.
    """
    value_columns = ", ".join(quoted(name) for name in rows.columns if name not in keys)
    last_rows = rows.groupBy(*keys).agg(
        F.expr(f"max_by(struct({value_columns}), struct({', '.join(order)})) AS _last")
    )
    return last_rows.select(*keys, "_last.*")


def deduplicate_by_name(
    table: DataFrame, name_column: str, *attributes: str
) -> DataFrame:
    """Return one row per non-null name, taking the attributes from the row with the highest id."""
    named_rows = table.where(f"{quoted(name_column)} IS NOT NULL")
    if not attributes:
        return named_rows.select(name_column).distinct()
    return named_rows.groupBy(name_column).agg(
        *(
            F.expr(f"max_by({column}, id) AS {column}")
            for column in map(quoted, attributes)
        )
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows``, whose join keys may be skewed, to a table with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE) splits a hot key
    over many tasks, but only when the join reads two shuffles of its own: it skips this if the join shares its
    partitioning with an aggregate before or after it, which is the usual case for a lookup. Joining on a
    hash of the keys as well as on the keys prevents that sharing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_hash", key_hash).join(
        table.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`lookup`, but always split a hot key, even if its rows compress too well for AQE to detect skew.

    ``rows`` are salted by their column ``salt_by`` and are read twice. A row of ``table`` is replicated only to
    the salts under which its key occurs, so rare keys add no replication cost.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    salted = rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows.sparkSession))),
    )
    replicated = salted.select(*keys, "_salt").distinct().join(table, keys)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``. The keys are broadcast if their measured size allows, else shuffled."""
    keys_df = materialize(keys_df)
    size_bytes = keys_df.agg(
        F.sum(F.octet_length(F.concat_ws("", *keys_df.columns)) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    if (size_bytes or 0) > get_max_broadcast_bytes(rows.sparkSession):
        return lookup(rows, keys_df, keys_df.columns, "left_semi")
    return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def as_of_join(
    rows: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add ``value_column`` from the key's latest state at or before each row's time (only before, if ``strict``).

    ``states`` holds one row per key and time. Both sides are merged into one timeline, so the work is
    linear however many rows and states share a key. Rows without a state get null.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, time_column)]
    state_order, row_order = (1, 0) if strict else (0, 1)
    merged = union_by_name(
        [
            # The hash is a tiebreaker, so many rows with the same key and time can still be split into slices.
            rows.withColumns(
                {
                    "_turn": F.lit(row_order),
                    "_tie": F.xxhash64(time_column, *other_columns),
                }
            ),
            states.dropna(subset=[*keys, time_column]).select(
                *keys,
                time_column,
                F.lit(state_order).alias("_turn"),
                F.struct(value_column).alias("_state"),
            ),
        ]
    )
    timeline = Timeline.of(
        materialize(merged), keys, [time_column, "_turn", "_tie"]
    ).scan(_latest=previous_non_null(F.col("_state")))
    return timeline.rows.where(F.col("_turn") == row_order).select(
        *rows.columns, f"_latest.{value_column}"
    )


def label_with_latest_before(
    rows: DataFrame,
    labeled_times: DataFrame,
    time_column: str,
    label_column: str,
    max_inline: int = MAX_INLINE_TIMESTAMPS,
) -> DataFrame:
    """Add to each row the string ``label_column`` of the latest timestamp strictly before its epoch ``time_column``.

    Rows with no earlier timestamp are dropped. Up to ``max_inline`` timestamps are inlined in the query plan to
    avoid shuffling ``rows``; larger inputs fall back to :func:`as_of_join`.
    """
    labeled_times = materialize(labeled_times.select(time_column, label_column))
    count = labeled_times.count()
    if not 0 < count <= max_inline:
        return as_of_join(
            rows, labeled_times, [], time_column, label_column, strict=True
        ).where(F.col(label_column).isNotNull())

    times, labels = zip(*sorted(labeled_times.collect()), strict=True)
    earlier_count = count_below(
        F.from_json(F.lit(json.dumps(times)), "array<bigint>"),
        count,
        F.col(time_column),
    )
    latest_label = F.get(
        F.from_json(F.lit(json.dumps(labels)), "array<string>"), earlier_count - 1
    )
    return rows.where(F.col(time_column) > times[0]).withColumn(
        label_column, latest_label
    )
