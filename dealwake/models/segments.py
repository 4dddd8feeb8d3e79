"""Account segmentation by company age, revenue and employee count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.models.features import log_size

_FEATURES = ("year_established", "log_revenue", "log_employees")


def segment_accounts(accounts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Run k-means on standardized account features and return ``id``, a zero-based ``segment`` and the features.

    Accounts with a missing feature, negative revenue or a negative employee count are excluded.
    """
    features = accounts.select(
        "id",
        F.col("year_established").cast("double"),
        log_size("revenue").alias("log_revenue"),
        log_size("employees").alias("log_employees"),
    ).dropna()
    stats = features.agg(
        *(
            F.struct(
                F.avg(name).alias("mean"), F.stddev_pop(name).alias("deviation")
            ).alias(name)
            for name in _FEATURES
        )
    ).first()
    if stats[0].mean is None:
        return features.withColumn("segment", F.lit(0))

    scaled = (
        (F.col(name) - stats[name].mean) / (stats[name].deviation or 1.0)
        for name in _FEATURES
    )
    vectors = features.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=0
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's ``size`` and centroid, in unstandardized feature units."""
    centroid_cols = (F.avg(name).alias(name) for name in _FEATURES)
    return segmented.groupBy("segment").agg(F.count("*").alias("size"), *centroid_cols)
