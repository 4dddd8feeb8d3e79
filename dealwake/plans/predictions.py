"""Models trained on the replicas. Each is saved under ``derived/`` with its evaluation metrics."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwake.models import value, win
from dealwake.models.features import is_closed_before, enrich_deals
from dealwake.models.forecast import forecast_revenue
from dealwake.models.segments import describe_segments, segment_accounts
from dealwake.sources.files import Folder
from dealwake.sources.tables import read_replicas, read_table
from dealwake.stores.warehouse import Warehouse
from dealwake.workspace import materialize

TRAINING_CUTOFF = date(2023, 7, 1)
FIRST_FORECAST_MONTH = date(2023, 10, 1)

logger = logging.getLogger(__name__)


def _log_holdout_metrics(folder: Folder, quality: dict) -> None:
    folder.write_text("quality.json", json.dumps(quality))
    logger.info("Held-out quality of the model in %s: %s", folder.path, quality)


def deal_win_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on deals won or lost before ``cutoff`` and predict the win probability of all other deals."""
    folder = Folder(spark, Warehouse(spark, root).new_output("deal_win_model"))
    deals = materialize(enrich_deals(read_replicas(spark, data_dir)))
    win.train(deals.where(win.is_training_deal(cutoff)), folder.path_of("model"))
    predictions = materialize(
        win.score(deals.where(~win.is_training_deal(cutoff)), folder.path_of("model"))
    )
    _log_holdout_metrics(folder, win.quality(predictions))
    return predictions.select("id", "win_probability")


def deal_value_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on deals won before ``cutoff`` and predict the value of each later or open deal, assuming it is won."""
    folder = Folder(spark, Warehouse(spark, root).new_output("deal_value_model"))
    deals = materialize(enrich_deals(read_replicas(spark, data_dir)))
    value.train(deals.where(value.is_training_deal(cutoff)), folder.path_of("model"))
    predictions = materialize(
        value.score(deals.where(~is_closed_before(cutoff)), folder.path_of("model"))
    )
    _log_holdout_metrics(folder, value.quality(predictions))
    return predictions.select("id", "predicted_value")


def revenue_forecast(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Return a three-month forecast of closed revenue per product series, alongside the actuals."""
    return forecast_revenue(
        read_table(spark, data_dir, "deals"),
        read_table(spark, data_dir, "products"),
        first_month,
    )


def account_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster accounts into five segments by age, revenue and headcount, and save the segment centroids and sizes."""
    segmented = segment_accounts(read_table(spark, data_dir, "accounts"))
    describe_segments(segmented).write.parquet(
        Warehouse(spark, root).new_output("account_segments")
    )
    return segmented.select("id", "segment")
