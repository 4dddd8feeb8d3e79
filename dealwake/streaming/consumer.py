"""The base class for streaming consumers, with per-consumer checkpoints and query lifecycle helpers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealwake.stores.table import Merge, StoredTable
from dealwake.stores.warehouse import Warehouse

_POLL_SECONDS = 1


class Consumer(ABC):
    """A streaming job that writes to a warehouse and resumes from its checkpoint.

    Spark may replay the last micro-batch after a restart, so :meth:`process` must be idempotent.
    """

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. ``"10 seconds"``. If omitted, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .queryName(f"{self.name} in {self.warehouse.root}")
            .foreachBatch(self.process)
            .option("checkpointLocation", self.warehouse.path("positions", self.name))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all currently available data, blocking until done."""
        self.start(stream).awaitTermination()
        return self

    def _table(
        self,
        name: str,
        columns: Mapping[str, str],
        key: Iterable[str] = (),
        merge: Merge | None = None,
    ) -> StoredTable:
        return StoredTable(
            self.spark,
            self.warehouse.path("derived", self.name, name),
            columns,
            key,
            merge,
        )


@contextmanager
def running(
    consumers: Sequence[Consumer], stream: DataFrame, every: str | None = None
) -> Iterator[dict[str, StreamingQuery]]:
    """Start multiple consumers of one stream, and stop any still running when the block exits.

    Yields the queries by consumer name. Each can be stopped, or fail, without affecting the others.
    """
    with ExitStack() as stack:
        queries = {}
        for consumer in consumers:
            queries[consumer.name] = consumer.start(stream, every)
            stack.callback(queries[consumer.name].stop)
        yield queries


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate, and raise as soon as any of them fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]
