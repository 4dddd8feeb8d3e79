"""Interleave sources so that every prefix of the corpus matches the target weights.

Each source is shuffled and split into equal-size blocks. For a source with weight ``w``, block ``k`` (zero-based) is
released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each slot is assigned to the released
block with the earliest deadline, so every source deviates from its target share by less than one block (Baruah,
Cohen, Plaxton and Varvel, 1996).

Weights, release times and deadlines stay in DataFrames, so the number of sources is unbounded and weights are not
rounded. Only slot assignment is sequential: a single task streams one row per block and reads no documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealwake.llm.frames import Lookup, uniform
from dealwake.llm.texts import text_bytes
from dealwake.session import get_shuffle_partitions
from dealwake.workspace import materialize

BLOCK_BYTES = 16_384

# Relative tolerance that keeps floating-point error from pushing a value across an integer boundary.
_FLOAT_TOLERANCE = 1e-14

_BLOCKS_PER_BATCH = 10_000

# Weights by source, as a mapping or as a DataFrame with one (``source``, ``weight``) row per source.
# The None entry covers the null source and all unlisted sources as a single group.
Weights = Mapping[str | None, float] | DataFrame


def text_size() -> Column:
    """Return the byte length of the ``text`` column, plus one for the end-of-document marker."""
    return F.length(text_bytes()).cast("bigint") + 1


def compute_balanced_weights(
    documents: DataFrame, coverage: float = 0.8, *, size: Column | None = None
) -> DataFrame:
    """Compute the most uniform weights that include a ``coverage`` fraction of the corpus without repeating documents.

    Small sources are used in full and large sources share a common cap (Chung et al., 2023). The result has one
    row per ``source``, including the null source, with its ``weight``.
    """
    doc_sizes = documents.select(
        F.col("source").cast("string"), _resolve_size(size).alias("size")
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    )
    num_capped, total_size = source_sizes.agg(F.count("*"), F.sum("size")).first()
    budget = coverage * (total_size or 1)

    # Redistribute the unused budget of sources below the cap to the rest, until no more sources fall below it.
    cap = 0.0
    uncapped_size = 0
    prev_num_capped = math.inf
    while 0 < num_capped < prev_num_capped:
        cap = (budget - uncapped_size) / num_capped
        prev_num_capped = num_capped
        num_capped, capped_size = (
            source_sizes.where(F.col("size") > cap)
            .agg(F.count("*"), F.sum("size"))
            .first()
        )
        uncapped_size = total_size - (capped_size or 0)
    return source_sizes.select(
        "source", (F.least("size", F.lit(cap)) / budget).alias("weight")
    )


def earliest_deadline_first(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Yield ``(*key, slot)`` for each ``(release, deadline, *key)``. The input must be sorted by release time.

    Ties are broken by the smallest key. Only released, unscheduled blocks are held in memory.
    """
    blocks, ready_heap, slot = iter(blocks), [], 0
    next_block = next(blocks, None)
    while ready_heap or next_block:
        if not ready_heap:
            slot = max(slot, next_block[0])
        while next_block and next_block[0] <= slot:
            heapq.heappush(ready_heap, next_block[1:])
            next_block = next(blocks, None)
        yield *heapq.heappop(ready_heap)[1:], slot
        slot += 1


def schedule_documents(
    documents: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    block_size: int = BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` with its position in the mixing schedule.

    The schedule columns are the source's ``target_weight``, the row's ``start`` offset in the shuffled source, the
    ``block`` it starts in, that block's ``release``, ``deadline`` and ``slot``, and a ``selected`` flag. The mix is
    the largest possible without oversampling any source, and a row is selected if it starts within its source's
    quota. ``size`` defaults to :func:`text_size`.

    Shares are measured by size, but a source's last block occupies a full slot even if it is partial. Many sources
    much smaller than ``block_size`` therefore cluster near the end of the mix; reduce the block size to spread them.

    Listed sources with no documents are skipped. Rows from a source with no weight get no slot and are not
    selected. Null or empty text has size 1. Duplicate rows and rows with null ids are scheduled individually,
    equal-weight sources are scheduled round-robin in name order, and other columns are ignored.
    """
    return _build_schedule(
        documents, F.struct("doc_id", "source"), weights, size, block_size, seed
    ).selectExpr(
        "row.*",
        "size",
        "target_weight",
        "start",
        "block",
        "release",
        "deadline",
        "slot",
        "selected",
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    block_size: int = BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by :func:`schedule_documents`, with all their columns, in schedule order.

    Surplus rows are filtered out at the scan, so shuffle volume scales with the mix rather than the corpus.
    """
    scheduled_df = _build_schedule(
        documents, F.struct("*"), weights, size, block_size, seed, skip_surplus=True
    )
    return scheduled_df.where("selected").orderBy("slot", "start").select("row.*")


def _resolve_size(size: Column | None) -> Column:
    return text_size() if size is None else F.greatest(size.cast("bigint"), F.lit(1))


def _build_schedule(
    documents: DataFrame,
    payload: Column,
    weights: Weights,
    size: Column | None,
    block_size: int,
    seed: int,
    *,
    skip_surplus: bool = False,
) -> DataFrame:
    """Return each row's ``payload`` with its schedule columns.

    ``skip_surplus`` drops the stripes (hash buckets) that start at or beyond their stream's quota.
    """
    spark = documents.sparkSession
    target_weights = _build_weight_table(spark, weights)
    df = documents.select(
        payload.alias("row"),
        _source_join_key().alias("name"),
        _resolve_size(size).alias("size"),
        "doc_id",
    )
    # Hash rows with a null id by their size; otherwise they would all get the same sort key.
    df = df.withColumn(
        "turn", uniform("doc_id", F.expr("if(doc_id IS NULL, size, NULL)"), F.lit(seed))
    )

    # Compute running totals per stripe (a range of the sort key), so no single task processes an entire source.
    df = df.withColumn(
        "stripe", F.floor(F.col("turn") * 4 * get_shuffle_partitions(spark))
    )
    totals = df.groupBy("name", "stripe").agg(F.sum("size").alias("total"))
    totals = totals.join(target_weights, F.col("name") == F.col("stream"), "left")
    totals = totals.selectExpr(
        "name", "coalesce(stream, '') AS stream", "stripe", "total"
    )
    stream_window = Window.partitionBy("stream").orderBy("stripe")
    base_offset = F.sum("total").over(
        stream_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = totals.withColumns(
        {
            "base": F.coalesce(base_offset, F.lit(0)),
            "end": F.sum("total").over(stream_window),
        }
    )
    stripe_lookup = Lookup(
        totals.drop("total"), ["name", "stripe"], 2 * F.octet_length("name")
    )

    quotas = _compute_stream_quotas(stripe_lookup.rows, target_weights)
    slot_lookup = _assign_block_slots(
        stripe_lookup.rows.drop("name").distinct().join(quotas, "stream"), block_size
    )

    positioned_df = stripe_lookup.join_to(df)
    if skip_surplus:
        positioned_df = (
            slot_lookup.join_to(positioned_df)
            .where("base < quota")
            .select(positioned_df.columns)
        )
    start = F.col("base") + _exclusive_running_sum(
        "size", ["stream", "stripe"], ["turn", "size"]
    )
    positioned_df = positioned_df.withColumn("start", start).withColumn(
        "block", F.expr(f"start DIV {block_size}")
    )
    return slot_lookup.join_to(positioned_df, "left").withColumns(
        {
            "target_weight": F.coalesce("weight", F.lit(0.0)),
            **_scheduling_window(F.col("block"), F.col("weight")),
            "slot": F.expr(f"slots[int(block - base DIV {block_size})]"),
            "selected": F.expr("(start < quota) IS TRUE"),
        }
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for the ``source`` column. Only the null source maps to the empty string."""
    return F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit(""))


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return each ``stream`` with its ``weight``, normalized by the maximum weight."""
    if isinstance(weights, Mapping):
        sources = pa.array(list(weights), pa.string())
        values = pa.array(map(float, weights.values()), pa.float64())
        weights = spark.createDataFrame(pa.table({"source": sources, "weight": values}))
    weight = F.col("weight").cast("double")
    is_valid = weight.isNotNull() & (weight >= 0) & (weight < math.inf)
    streams = weights.groupBy(_source_join_key().alias("stream")).agg(
        F.max(weight).alias("weight"),
        (F.every(is_valid) & (F.count("*") == 1)).alias("is_valid"),
    )
    all_valid, max_weight = streams.agg(F.every("is_valid"), F.max("weight")).first()
    if all_valid is False:
        raise ValueError("Weights must be finite and not negative, and one to a source")
    return streams.select("stream", (weight / (max_weight or 1)).alias("weight"))


def _compute_stream_quotas(stripes: DataFrame, target_weights: DataFrame) -> DataFrame:
    """Compute the normalized ``weight`` and size ``quota`` of each non-empty stream with a positive weight.

    ``peers`` is the number of streams with the same weight, and ``rank`` is the stream's index among them.
    """
    stream_sizes = stripes.groupBy("stream").agg(F.max("end").alias("supply"))
    streams = materialize(
        stream_sizes.join(target_weights.where("weight > 0"), "stream")
    )
    supply_ratio = F.col("supply") / F.col("weight")
    # Sum as decimals so the result does not depend on aggregation order.
    weight_sum = F.sum(F.col("weight").cast("decimal(38, 27)")).cast("double")
    total_weight, min_ratio, max_ratio = (
        value or 1.0
        for value in streams.agg(
            weight_sum, F.min(supply_ratio), F.max(supply_ratio)
        ).first()
    )
    if total_weight * max_ratio > 2**62:
        raise ValueError("Weights are too far apart for the slots to be numbered")
    weight_window = Window.partitionBy("weight")
    return streams.withColumns(
        {
            "rank": F.row_number().over(weight_window.orderBy("stream")) - 1,
            "peers": F.count("*").over(weight_window),
        }
    ).withColumns(
        {
            "weight": F.col("weight") / total_weight,
            "quota": F.col("weight") * min_ratio * (1 - _FLOAT_TOLERANCE),
        }
    )


def _scheduling_window(block: Column, weight: Column) -> dict[str, Column]:
    return {
        "release": F.floor(block / weight * (1 + _FLOAT_TOLERANCE)),
        "deadline": F.ceil((block + 1) / weight * (1 - _FLOAT_TOLERANCE)),
    }


def _assign_block_slots(stripes: DataFrame, block_size: int) -> Lookup:
    """Build a lookup from each stripe to the ``slots`` of the blocks it overlaps and its stream's ``weight`` and ``quota``."""

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = earliest_deadline_first(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(slots, _BLOCKS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), names=["stream", "block", "slot"]
            )

    stripe_blocks = stripes.selectExpr(
        "*",
        f"explode(sequence(base DIV {block_size}, (end - 1) DIV {block_size})) AS block",
    )
    # Split each scheduling window among equal-weight streams, so the ready queue stays small regardless of their number.
    subwindow = _scheduling_window(
        F.col("block") * F.col("peers") + F.col("rank"),
        F.col("weight") * F.col("peers"),
    )
    blocks = stripe_blocks.where(
        F.col("block") * block_size >= F.col("base")
    ).withColumns(subwindow)
    queue = (
        blocks.select("release", "deadline", "stream", "block")
        .repartition(1)
        .sortWithinPartitions("release")
    )
    slots = queue.mapInArrow(assign_slots, "stream string, block bigint, slot bigint")
    stripe_slots = stripe_blocks.join(slots, ["stream", "block"]).groupBy(
        "stream", "stripe", "weight", "quota"
    )
    stripe_slots = stripe_slots.agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    return Lookup(
        stripe_slots,
        ["stream", "stripe"],
        F.octet_length("stream") + 8 * F.size("slots"),
    )


def _exclusive_running_sum(value_col: str, keys: list[str], order: list[str]) -> Column:
    """Return the running sum of ``value_col`` partitioned by ``keys``, excluding the current row."""
    window_spec = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window_spec) - F.col(value_col)
