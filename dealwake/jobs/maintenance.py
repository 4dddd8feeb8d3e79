"""Compact warehouse tables for faster reads, and identify obsolete storage."""

from __future__ import annotations

from dealwake.session import run_concurrently
from dealwake.stores.warehouse import Warehouse


def compact_replicas(warehouse: Warehouse) -> None:
    """Compact each replica into one part, so reports can read it with a plain scan."""
    run_concurrently(
        warehouse.spark, [replica.compact for replica in warehouse.replicas.values()]
    )


def list_superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the replica and buffer folders referenced only by earlier versions.

    This does not delete anything. Pass the list to the storage system's cleanup only after all batches and queries
    started before this call have finished and every live report has been refreshed.
    """
    return [
        path
        for table in (*warehouse.replicas.values(), warehouse.buffer)
        for path in table.superseded()
    ]
