"""DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from dealwake.llm.texts import text_bytes
from dealwake.operators.joins import salted_lookup
from dealwake.session import get_max_broadcast_bytes
from dealwake.workspace import materialize


class Lookup:
    """A table with few rows per key, written once and measured, for joining to larger ones.

    It is broadcast only if its rows take at most ``spark.dealwake.maxBroadcastBytes``; otherwise both sides
    are shuffled. ``extra_bytes`` gives the size of a row's columns of variable length.
    """

    def __init__(
        self, table: DataFrame, keys: str | Sequence[str], extra_bytes: Column | int = 0
    ) -> None:
        self.rows = materialize(table)
        self._keys = [keys] if isinstance(keys, str) else list(keys)
        row_bytes = F.lit(8 * (len(table.columns) + 2)) + extra_bytes
        self.count, size = self.rows.agg(F.count("*"), F.sum(row_bytes)).first()
        self._fits = (size or 0) <= get_max_broadcast_bytes(table.sparkSession)

    def join_to(
        self, rows: DataFrame, how: str = "inner", spread_by: str | None = None
    ) -> DataFrame:
        """Join ``rows`` to the table. If one key may be hot among them, ``spread_by`` names a column to salt by."""
        if self._fits:
            return rows.join(F.broadcast(self.rows), self._keys, how)
        if spread_by:
            return salted_lookup(rows, self.rows, self._keys, spread_by, how)
        return rows.join(self.rows, self._keys, how)


class _PickleByValue:
    """Broadcasts pickle classes by name. This unpickles as the wrapped object even where its class is unknown."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Send an object of fixed size to each Python worker once, so that its caches last from task to task."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that looks random and depends only on the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add fields of a struct as columns, in place of any that have their names."""
    return rows.withColumns({name: struct[name] for name in names})


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    apply: Callable[[pa.RecordBatch, np.ndarray], Iterable[tuple]],
    returns: str,
) -> DataFrame:
    """Shuffle by non-null ``keys`` and hand ``apply`` many whole groups at a time, which suits tiny groups.

    ``apply`` takes a batch and the bounds of its groups, and yields tuples of numpy arrays, one array for each
    column in ``returns``. The caller must have bounded the size of a group.
    """
    schema = to_arrow_schema(DataType.fromDDL(returns))

    def results(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(batch) and (parts := list(apply(batch, bounds))):
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*parts, strict=True)],
                schema=schema,
            )

    def over_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*unfinished, batch])
            changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                    zero_copy_only=False
                )
                for key in keys
            ]
            starts = np.flatnonzero(np.concatenate([[True], np.any(changes, axis=0)]))
            yield from results(batch[: starts[-1]], starts)
            unfinished = [batch[starts[-1] :]]
        for batch in unfinished:
            yield from results(batch, np.array([0, len(batch)]))

    over_groups.__name__ = apply.__name__
    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(over_groups, returns)
    )


def to_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def sample_by_label(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, list[int]]:
    """``doc_id``, ``text`` and ``label`` of up to ``per_class`` documents of each label, and how many have 0 and 1.

    The choice goes by a hash of the id. Labels other than 0 and 1 are ignored, and an id that has both has 1.
    Of rows that share an id, the greatest text is taken.
    """
    usable = labels.select("doc_id", F.col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    counts = dict(usable.groupBy("label").count().collect())
    zeros, ones = (
        usable.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"))
        for label in (0, 1)
    )
    chosen = F.broadcast(zeros.limit(per_class).union(ones.limit(per_class)))
    texts = documents.select("doc_id", text_bytes().alias("text")).join(
        chosen, "doc_id"
    )
    sample = texts.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )
    return sample, [counts.get(0, 0), counts.get(1, 0)]
