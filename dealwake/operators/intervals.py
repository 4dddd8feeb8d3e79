"""Resolve which row holds a key at each point in time when validity intervals may overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.operators.joins import lookup
from dealwake.workspace import materialize


def flatten_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Flatten intervals into change points: ``key``, ``since``, and the greatest ``holder`` active from then on.

    An interval runs from ``start`` (inclusive) to ``end`` (exclusive, or null if open-ended). ``holder``
    is a struct whose first field is ``id``, and intervals with the same id never overlap. A change point's
    holder is null when no interval is active for the key.
    """
    intervals = materialize(intervals)
    conflict_flags = intervals.groupBy(key).agg(
        (F.min("holder.id") != F.max("holder.id")).alias("contested")
    )
    flagged = materialize(
        lookup(intervals, conflict_flags.where("contested"), key, "left")
    )
    single_id_boundaries = _get_interval_boundaries(
        flagged.where(F.col("contested").isNull()), key
    )
    multi_id_intervals = flagged.where("contested")
    candidates = single_id_boundaries.unionByName(
        _find_boundary_candidates(multi_id_intervals, key)
    )
    return candidates.groupBy(key, "since").agg(F.max("holder").alias("holder"))


def _get_interval_boundaries(intervals: DataFrame, key: str) -> DataFrame:
    """Return a row for each interval's start, with its holder, and for its end, if any, with a null holder."""
    start_boundary = F.struct(F.col("start").alias("since"), "holder")
    end_boundary = F.struct(
        F.col("end").alias("since"),
        F.when(F.lit(False), F.col("holder")).alias("holder"),
    )
    return intervals.select(key, F.inline(F.array(start_boundary, end_boundary))).where(
        F.col("since").isNotNull()
    )


def _find_boundary_candidates(intervals: DataFrame, key: str) -> DataFrame:
    """Find candidate holders at every interval boundary without a range join.

    As in a segment tree, time is divided into blocks of 1, 2, 4, ... milliseconds. An interval is covered exactly
    by at most two blocks of each size, and a timestamp lies in one block of each size. So the greatest holder is
    aggregated per block, and a boundary looks up only its own blocks, however many intervals overlap there.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(62))).alias("size")

    def get_block_index(timestamp: Column) -> Column:
        return F.call_function("shiftright", timestamp, F.col("size"))

    start_block = get_block_index(F.col("start") - 1) + 1
    end_block = get_block_index(F.coalesce("end", F.lit(2**63 - 1)))
    covering_blocks = F.array(
        F.when(start_block.bitwiseAND(1) == 1, start_block),
        F.when(end_block.bitwiseAND(1) == 1, end_block - 1),
    )
    max_per_block = (
        intervals.select("*", levels)
        .where(start_block < end_block)
        .select(key, "size", F.explode(covering_blocks).alias("block"), "holder")
        .where(F.col("block").isNotNull())
        .groupBy(key, "size", "block")
        .agg(F.max("holder").alias("holder"))
    )
    boundaries = (
        _get_interval_boundaries(intervals, key).select(key, "since").distinct()
    )
    probes = boundaries.select("*", levels).withColumn(
        "block", get_block_index(F.col("since"))
    )
    return lookup(probes, max_per_block, [key, "size", "block"], "left").select(
        key, "since", "holder"
    )
