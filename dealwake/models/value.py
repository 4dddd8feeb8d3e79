"""Predict the value of a deal if it is won.

Values differ between products by orders of magnitude, so each prediction starts from a per-product baseline
(``log_anchor``). A regression tree then learns a multiplier on that baseline from the account's size.

The tree is fitted on groups of deals with the same binned features. The number of groups does not grow with
the deal count and their aggregates are exact, so training is deterministic regardless of partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import WON
from dealwake.models.features import is_closed_before, log_size
from dealwake.operators.joins import lookup
from dealwake.workspace import cached

# Training values are clipped to within this distance of the product median, in natural log units.
_MAX_DEVIATION = 1.5

# Log values are quantized to integers at this scale, so they sum exactly and have low cardinality.
_STEPS = 1000

# Sentinel for a missing feature. It is below every real value, so a tree split can isolate it.
_MISSING_VALUE = -1000

_TRAINING_TASKS = 4

_MEDIANS_SCHEMA = "product string, is_overall boolean, log_median double"


def has_won_value() -> Column:
    return F.coalesce(
        (F.col("deal_stage") == WON) & (F.col("close_value") > 0), F.lit(False)
    )


def is_training_deal(cutoff: date) -> Column:
    """Return whether a deal was won with a positive value before ``cutoff``."""
    return has_won_value() & is_closed_before(cutoff)


def _add_features(deals: DataFrame, path: str) -> DataFrame:
    """Add binned features and the baseline: list price, falling back to the product median, then the overall median."""
    medians = deals.sparkSession.read.schema(_MEDIANS_SCHEMA).parquet(f"{path}/medians")
    overall_median = medians.where("is_overall").agg(F.max("log_median")).scalar()
    log_median = F.coalesce("log_median", overall_median)
    log_price = F.log("sales_price")
    scaled_cols = (
        log_size("employees") * 16,
        log_size("revenue"),
        (F.col("log_median") - log_price) * 10,
    )
    return (
        lookup(deals, medians.where("NOT is_overall"), "product", "left")
        .withColumn("log_median", log_median)
        .withColumn("log_anchor", F.coalesce(log_price, "log_median"))
        .withColumn(
            "features",
            F.array(
                *(
                    F.coalesce(F.floor(value), F.lit(_MISSING_VALUE))
                    for value in scaled_cols
                )
            ),
        )
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


def train(deals: DataFrame, path: str) -> None:
    """Fit the model on enriched deals won with a positive value, and save it to ``path``."""
    log_value = F.log("close_value")
    log_median = F.col("log_median")
    deals.rollup("product").agg(
        (F.grouping("product") == 1).alias("is_overall"),
        (F.median(F.rint(log_value * _STEPS)) / _STEPS).alias("log_median"),
    ).write.parquet(f"{path}/medians")

    clipped = F.greatest(
        F.least(log_value, log_median + _MAX_DEVIATION), log_median - _MAX_DEVIATION
    )
    label = F.avg(F.rint((clipped - F.col("log_anchor")) * _STEPS)) / _STEPS
    groups = (
        _add_features(deals, path)
        .groupBy("features")
        .agg(label.alias("label"), F.count("*").alias("weight"))
    )
    # Add one synthetic deal at its baseline with all features missing, so the fit is defined even on empty input.
    baseline_row = deals.sparkSession.sql(
        f"SELECT array_repeat({_MISSING_VALUE}L, 3), 0D, 1L"
    )
    examples = (
        groups.union(baseline_row)
        .repartition(_TRAINING_TASKS, "features")
        .sortWithinPartitions("features")
    )
    tree = DecisionTreeRegressor(
        weightCol="weight",
        maxDepth=5,
        maxBins=256,
        minWeightFractionPerNode=0.005,
        seed=0,
    )
    with cached(examples):
        tree.fit(_vectorize_features(examples)).save(f"{path}/tree")


def score(deals: DataFrame, path: str) -> DataFrame:
    """Score enriched deals with the model at ``path``, returning ``predicted_value`` and the actual outcome."""
    scored = DecisionTreeRegressionModel.load(f"{path}/tree").transform(
        _vectorize_features(_add_features(deals, path))
    )
    prediction_expr = "coalesce(exp(log_anchor + prediction), 0) AS predicted_value"
    return scored.selectExpr("id", "deal_stage", "close_value", prediction_expr)


def quality(scored: DataFrame) -> dict[str, float | int | None]:
    """Compute the mean absolute error over scored deals that have since been won with a positive value."""
    error = F.abs(F.col("predicted_value") - F.col("close_value"))
    metrics = scored.where(has_won_value()).agg(
        F.count("*").alias("held_out_deals"), F.avg(error).alias("mean_absolute_error")
    )
    return metrics.first().asDict()
