"""Approximate aggregations using mergeable sketches: one scan, with shuffle size independent of row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import WON
from dealwake.functions.dates import utc_day

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Amounts with cent precision up to this size round-trip through a double without loss.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13

# 2^14 registers give a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14

# Frequent-items sketches are pre-merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def _quantile_columns(col_name: str) -> list[Column]:
    """Return one column per quantile. Spark deduplicates the shared aggregate and builds a single sketch."""
    estimates = F.percentile_approx(
        col_name, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]


def estimate_active_accounts(deals: DataFrame) -> DataFrame:
    """Count deals and estimate distinct accounts per product and engagement year. A null year covers all years.

    The all-years total merges the yearly sketches instead of rescanning the deals.
    """
    engaged = deals.dropna(subset=["product", "account", "engage_date"])
    yearly = engaged.groupBy(
        "product", F.year(F.date_from_unix_date("engage_date")).alias("year")
    ).agg(
        F.count("*").alias("deal_count"),
        # Hash the account name first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("account"), _HLL_REGISTER_BITS).alias("sketch"),
    )
    return yearly.groupingSets(
        [["product", "year"], ["product"]], "product", "year"
    ).agg(
        F.sum("deal_count").alias("deal_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_accounts"),
    )


def estimate_won_value_quantiles(deals: DataFrame) -> DataFrame:
    """Estimate quantiles of won deal values per product. Each estimate is an actual deal value.

    The sketch stores doubles, so amounts that exceed double precision are recovered with a second scan.
    Parquet statistics let that scan skip row groups with no such amounts.
    """
    value = F.col("close_value")
    value_type = deals.schema["close_value"].dataType
    won = deals.where((F.col("deal_stage") == WON) & value.isNotNull()).withColumn(
        "rounded", value.cast("double")
    )
    estimates = won.groupBy("product").agg(
        F.count("*").alias("deal_count"), *_quantile_columns("rounded")
    )

    large_amounts = won.where(
        ~value.between(-_MAX_EXACT_DOUBLE_AMOUNT, _MAX_EXACT_DOUBLE_AMOUNT)
    )
    large_amounts = large_amounts.groupBy(
        F.col("product").alias("_product"), "rounded"
    ).agg(F.max(value).alias("exact"))
    join_condition = F.col("product").eqNullSafe(F.col("_product")) & F.col(
        "rounded"
    ).isin(*map(F.col, QUANTILES))
    restored_cols = (
        F.coalesce(
            F.max(F.expr(f"if(rounded = {name}, exact, NULL)")),
            F.max(name).try_cast(value_type),
        ).alias(name)
        for name in QUANTILES
    )
    return (
        estimates.join(large_amounts, join_condition, "left")
        .groupBy("product", "deal_count")
        .agg(*restored_cols)
    )


def estimate_delivery_lag(headers: DataFrame) -> DataFrame:
    """Estimate source-to-broker latency per table and UTC arrival day."""
    lags = headers.select(
        "table_name",
        "msg_partition",
        "msg_offset",
        utc_day(F.col("msg_time")).alias("day"),
        (F.unix_millis("msg_time") - F.col("ts_ms")).alias("lag"),
    ).distinct()
    return lags.groupBy("table_name", "day").agg(
        F.count("*").alias("change_count"),
        F.max("lag").alias("max_lag_ms"),
        *_quantile_columns("lag"),
    )


def estimate_hot_keys(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of a topic's keyed messages, with estimated counts.

    Keys below half that share are never reported. A frequent-items sketch with *m* entries has an error of at
    most 3.5 / *m* of the topic's message count, so it is sized to keep the error within ``min_share`` / 4.
    """
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    report_threshold = 0.75 * min_share
    partial_sketches = (
        messages.where(F.col("msg_key").isNotNull())
        .withColumn("merge_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .groupBy("topic", "merge_group")
        .agg(
            F.count("*").alias("topic_messages"),
            F.call_function(
                "approx_top_k_accumulate", F.col("msg_key"), max_items_tracked
            ).alias("sketch"),
        )
    )
    topic_sketches = partial_sketches.groupBy("topic").agg(
        F.sum("topic_messages").alias("topic_messages"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_keys = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    key_counts = topic_sketches.select(
        "topic", F.inline(top_keys).alias("msg_key", "key_messages"), "topic_messages"
    )
    return key_counts.where(
        F.col("key_messages") >= F.col("topic_messages") * report_threshold
    )
