"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.llm.arrays import label_components
from dealwake.llm.frames import Lookup
from dealwake.workspace import materialize

# The remaining graph is processed in a single task once it has at most this many edges (about 30 MB of arrays).
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``vertex`` of the ``(left, right)`` edges with its ``component_id``, the minimum reachable vertex.

    Self-loops and edges with a null endpoint are ignored.
    """
    return _compute_components(edges, task_links, depth=0)


def _compute_components(edges: DataFrame, task_links: int, depth: int) -> DataFrame:
    edges = materialize(
        edges.select("left", "right").where(F.col("left") != F.col("right"))
    )
    if edges.count() <= task_links:
        return edges.coalesce(1).mapInArrow(
            _compute_local_components, "vertex bigint, component_id bigint"
        )

    leaders = _contract_neighbours(edges, depth)
    left_mapped = leaders.join_to(edges.toDF("vertex", "right"), spread_by="right")
    left_mapped = materialize(
        left_mapped.select(
            F.col("leader").alias("left"), F.col("right").alias("vertex")
        ).distinct()
    )
    mapped = leaders.join_to(left_mapped, spread_by="left")
    contracted = mapped.select(
        F.least("left", "leader").alias("left"),
        F.greatest("left", "leader").alias("right"),
    )
    components = _compute_components(
        contracted.distinct(), task_links, depth + 1
    ).withColumnRenamed("vertex", "leader")
    labelled = Lookup(components, "leader").join_to(
        leaders.rows, "left", spread_by="vertex"
    )
    return labelled.select(
        "vertex", F.coalesce("component_id", "leader").alias("component_id")
    )


def _contract_neighbours(edges: DataFrame, depth: int) -> Lookup:
    """Map each vertex to its leader for one round of contraction.

    Each vertex selects the minimum of itself and its neighbours. Vertices with the same selection are merged,
    with the smallest id as their leader. Rounds alternate between ordering by id, which collapses star graphs
    in one step, and a random order, which shortens chains by a constant factor.
    """
    endpoints = ("left", "right")
    pairs = [
        F.struct(F.col(src).alias("vertex"), F.col(dst).alias("pick"))
        for src in endpoints
        for dst in endpoints
    ]
    sort_key = F.xxhash64("pick", F.lit(depth)) if depth % 2 else F.col("pick")
    neighbours = edges.select(F.inline(F.array(*pairs)))
    min_neighbours = materialize(
        neighbours.groupBy("vertex").agg(F.min_by("pick", sort_key).alias("pick"))
    )
    leaders = Lookup(
        min_neighbours.groupBy("pick").agg(F.min("vertex").alias("leader")), "pick"
    )
    return Lookup(
        leaders.join_to(min_neighbours, spread_by="vertex").select("vertex", "leader"),
        "vertex",
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(edge_batches).columns]
        )
        vertices, vertex_indices = np.unique(
            endpoints.astype(np.int64), return_inverse=True
        )
        roots = label_components(len(vertices), *vertex_indices.reshape(2, -1))
        yield pa.record_batch({"vertex": vertices, "component_id": vertices[roots]})
