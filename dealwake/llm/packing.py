"""Pack tokenized documents into training sequences with little padding and few splits.

Spark computes a histogram of chunk lengths, a packing plan is built from it, and each chunk is positioned by its
rank among chunks of the same length. Token ids do not need to be shuffled until sequences are assembled.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwake.llm.frames import Lookup
from dealwake.llm.packing_plan import PlacementRun, assign_placements, plan_windows
from dealwake.llm.token_ids import ID_BYTES
from dealwake.workspace import materialize

CONTEXT_LENGTH = 2048

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def pack_documents(
    tokenized_df: DataFrame,
    window: int = CONTEXT_LENGTH,
    *,
    depth: int = 3,
    bins: int = 512,
    max_padding: float = 0.01,
) -> DataFrame:
    """Split documents into chunks and assign each chunk to a training sequence.

    The result has one row per chunk, with ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    ``tokenized_df`` has ``doc_id`` and ``ids``, as produced by :func:`dealwake.llm.token_ids.tokenize`. Each document
    is split into full windows and a remainder. A remainder is split once more only if its window's padding fraction
    would otherwise exceed ``max_padding``, so only the last sequence can exceed it. Sequence ids start at 0, and
    chunks are contiguous from offset 0. ``depth`` and ``bins`` control the size of the least-squares problem.

    Any contiguous range of sequence ids samples the plan evenly, so it approximately preserves the overall
    distribution of document lengths, and therefore the source proportions of a mix.

    Each token appears in exactly one chunk. Rows with null or duplicate document ids are packed normally, rows with
    no tokens produce no chunks, and other columns are ignored. Equal-length chunks are assigned in input order.
    """
    chunks = _split_into_pieces(tokenized_df, window)
    # Equal-length chunks have consecutive row numbers within a partition, so adding an offset gives their global rank.
    counts = chunks.groupBy("part", "length").agg(
        F.count("*").alias("pieces"), F.min("row").alias("first_row")
    )
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("pieces")
    rank_offsets = counts.select(
        "part",
        "length",
        "pieces",
        (preceding_count - F.col("first_row")).alias("shift"),
    )
    rank_offsets = Lookup(rank_offsets, ["part", "length"])
    ranked_df = (
        rank_offsets.join_to(chunks)
        .withColumn("rank", F.col("row") + F.col("shift"))
        .drop("pieces")
    )

    histogram = dict(rank_offsets.rows.groupBy("length").sum("pieces").collect())
    runs = assign_placements(
        plan_windows(histogram, window, depth, bins), window, int(max_padding * window)
    )
    plan = pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T),
        PlacementRun._fields,
    )
    placements = ranked_df.join(
        F.broadcast(tokenized_df.sparkSession.createDataFrame(plan)), "length"
    )
    placements = placements.withColumn("turn", F.col("rank") - F.col("first")).where(
        "turn >= 0 AND turn < pieces"
    )
    placements = placements.withColumn(
        "position",
        F.expr(f"position + turn DIV copies * {window} + turn % copies * length"),
    )

    head_length_sql = f"least(length, {window} - position % {window})"
    split_sql = f"inline(array(struct(0L AS skip, {head_length_sql} AS taken), struct({head_length_sql} AS skip, length - {head_length_sql} AS taken)))"
    last_window = max((run.end(window) - 1 for run in runs), default=0) // window
    return (
        placements.selectExpr("*", split_sql)
        .where("taken > 0")
        .withColumn("planned", F.expr(f"(position + skip) DIV {window}"))
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "taken AS length",
            f"{_slice('skip', 'taken')} AS ids",
            "doc_tokens",
            f"{_permute_window_sql('planned', last_window)} AS sequence_id",
            f"(position + skip) % {window} AS offset",
        )
    )


def assemble_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``.

    Each row has the token ``ids``, the number of non-padding ``tokens`` and the chunks' start ``offsets``.
    A sequence is padded to ``window`` unless its length is already a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = F.expr(
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    target_bytes = F.expr(
        f"int(if(bit_count(tokens) = 1, tokens, {window}) * {ID_BYTES})"
    )
    padded_ids = F.rpad(
        concatenated_ids, target_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _permute_window_sql(index_col: str, last_window: int) -> str:
    """Build SQL that permutes window indices below ``last_window``, so consecutive ids follow a golden-ratio stride."""
    if last_window < 2:
        return index_col
    stride = next(
        step
        for step in count(round(last_window * _GOLDEN_SECTION))
        if math.gcd(step, last_window) == 1
    )
    return f"if({index_col} < {last_window}, bigint(CAST({index_col} AS decimal(18)) * {pow(stride, -1, last_window)} % {last_window}), {index_col})"


def _slice(start: str, length: str) -> str:
    return f"substring(ids, int({start} * {ID_BYTES} + 1), int({length} * {ID_BYTES}))"


def _split_into_pieces(tokenized_df: DataFrame, window: int) -> DataFrame:
    """Split documents into numbered chunks of at most ``window`` tokens.

    The result is materialized so that task retries cannot change the row ids.
    """
    documents = tokenized_df.selectExpr(
        "doc_id", "ids", f"length(ids) DIV {ID_BYTES} AS doc_tokens"
    )
    start = F.expr(
        f"explode(if(doc_tokens > 0, sequence(0, doc_tokens - 1, {window}), NULL))"
    )
    length_sql = f"int(least(doc_tokens - start, {window}))"
    chunks = documents.withColumn("start", start)
    chunks = chunks.withColumns(
        {"length": F.expr(length_sql), "ids": F.expr(_slice("start", length_sql))}
    )
    id_columns = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    return materialize(chunks.sortWithinPartitions("length").withColumns(id_columns))
