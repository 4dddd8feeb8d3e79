"""Predict deal win probability with logistic regression on product, sales office and account features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import LOST, WON
from dealwake.models.features import is_closed_before, log_size
from dealwake.workspace import materialize

_PREDICTORS = ("product", "series", "sector", "regional_office", "size_class")
_HASHED_FEATURES = 1 << 12

# Prior scale of the coefficients, in log odds. Shrinks the coefficients of rare categories towards zero.
_EFFECT_SCALE = 0.4


def _is_won_or_lost() -> Column:
    return F.coalesce(F.col("deal_stage").isin(WON, LOST), F.lit(False))


def is_training_deal(cutoff: date) -> Column:
    """Return whether a deal was won or lost before ``cutoff``."""
    return _is_won_or_lost() & is_closed_before(cutoff)


def _with_predictors(deals: DataFrame) -> DataFrame:
    return deals.withColumn(
        "size_class", F.floor(log_size("employees") / 2).cast("string")
    )


def _label() -> Column:
    return (F.col("deal_stage") == WON).cast("double").alias("label")


def train(deals: DataFrame, path: str) -> None:
    """Fit the model on enriched deals that were won or lost, and save it to ``path``.

    All predictors are categorical, so deals are pre-aggregated by predictor combination and label. The
    optimizer then iterates over these weighted rows instead of every deal.
    """
    counts = (
        _with_predictors(deals)
        .groupBy(*_PREDICTORS, _label())
        .agg(F.count("*").alias("weight"))
    )
    # Add one win and one loss with null predictors, so the fit is defined even on empty input.
    pseudo_counts = deals.sparkSession.sql(
        "VALUES (0D, 1), (1D, 1) AS even_odds(label, weight)"
    )
    examples = materialize(counts.unionByName(pseudo_counts, allowMissingColumns=True))
    deal_count = examples.agg(F.sum("weight")).first()[0]

    hasher = FeatureHasher(
        inputCols=list(_PREDICTORS), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (deal_count * _EFFECT_SCALE**2),
        standardization=False,
        maxIter=50,
        tol=1e-3,
    )
    Pipeline(stages=[hasher, regression]).fit(examples).save(path)


def score(deals: DataFrame, path: str) -> DataFrame:
    """Score enriched deals with the model at ``path``, returning ``win_probability`` and the deal stage."""
    scored = PipelineModel.load(path).transform(_with_predictors(deals))
    return scored.select(
        "id", "deal_stage", vector_to_array("probability")[1].alias("win_probability")
    )


def quality(scored: DataFrame) -> dict[str, float | int | None]:
    """Compute the area under the ROC curve over scored deals that have since been won or lost."""
    labeled = scored.where(_is_won_or_lost()).select("win_probability", _label())
    deal_count, win_count = labeled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="win_probability")
    return {
        "held_out_deals": deal_count,
        "area_under_roc": (
            evaluator.evaluate(labeled) if 0 < win_count < deal_count else None
        ),
    }
