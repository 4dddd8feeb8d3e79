"""An interpretable quality classifier: a sparse ensemble of rules over text statistics.

Candidate rules come from a random forest of shallow trees, where each path from a root is a conjunction of
threshold conditions. L1-regularized logistic regression selects a small subset, which is compiled into one
Spark expression. This is RuleFit (Friedman and Popescu, 2008).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.llm.frames import sample_by_label
from dealwake.llm.text_statistics import STATISTICS, text_statistics
from dealwake.workspace import materialize

# Matches a split in a decision tree's debug string, capturing its indentation, feature, operator and threshold.
_SPLIT_CONDITION_REGEX = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_ROOT_INDENT = 2


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions ``(statistic, "<=" or ">", threshold)``."""

    conditions: tuple[tuple[str, str, float], ...]

    def sql(self) -> str:
        """Return the rule as a SQL predicate on the ``statistics`` struct column."""
        return " AND ".join(
            f"statistics.{name} {operator} {threshold!r}D"
            for name, operator, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Compile the ensemble into a probability expression on the ``statistics`` struct column."""
        terms = [
            f"if({rule.sql()}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Add ``statistics`` and a ``score`` from 0 to 1 for each row's full ``text``, without a shuffle.

        Null text is treated as empty, and identical texts get the same score. Existing ``statistics`` and
        ``score`` columns are overwritten.
        """
        return documents_df.withColumn("statistics", text_statistics()).withColumn(
            "score", self.probability()
        )


def fit_rule_ensemble(
    documents_df: DataFrame,
    labels_df: DataFrame,
    *,
    per_class: int = 10_000,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble on ``labels_df`` (``doc_id``, ``label``), sampling at most ``per_class`` documents per class.

    The sample is reweighted to the original class distribution. A higher ``penalty`` selects fewer rules. Null
    labels are ignored. If either class has no examples, the model always predicts the smoothed positive rate.
    """
    sample_df, class_totals = sample_by_label(documents_df, labels_df, per_class)
    statistics_df = sample_df.select(
        "doc_id", "label", text_statistics().alias("statistics")
    )
    # Use one sorted partition so the forest's random sampling does not depend on input partitioning.
    train_df = materialize(statistics_df.repartition(1).sortWithinPartitions("doc_id"))
    sample_counts = dict(train_df.groupBy("label").count().collect())
    baseline_model = RuleEnsemble(
        math.log((sample_counts.get(1, 0) + 1) / (sample_counts.get(0, 0) + 1)), {}
    )
    if len(sample_counts) < 2:
        return baseline_model
    class_weights = [max(total / per_class, 1.0) for total in class_totals]
    train_df = train_df.withColumn("weight", F.lit(class_weights)[F.col("label")])

    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=256, seed=seed
    )
    forest_model = forest.fit(
        _with_features(train_df, [f"statistics.{name}" for name in STATISTICS])
    )
    rules = sorted(
        {
            rule
            for tree in forest_model.trees
            for rule in extract_path_rules(tree.toDebugString)
        }
    )
    if not rules:
        return baseline_model

    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        weightCol="weight",
        maxIter=80,
    )
    lasso_model = lasso.fit(
        _with_features(train_df, [f"double({rule.sql()})" for rule in rules])
    )
    rule_weights = {
        rule: float(weight)
        for rule, weight in zip(rules, lasso_model.coefficients.toArray(), strict=True)
        if weight
    }
    return RuleEnsemble(lasso_model.intercept, rule_weights)


def extract_path_rules(tree_debug_string: str) -> Iterator[Rule]:
    """Yield a rule for each path from the tree's root.

    If a path repeats a statistic and operator, only the later condition is kept, as it is the tighter bound.
    """
    path: list[tuple[tuple[str, str], float]] = []
    for indent, feature_index, operator, threshold in _SPLIT_CONDITION_REGEX.findall(
        tree_debug_string
    ):
        path[len(indent) - _ROOT_INDENT :] = [
            ((STATISTICS[int(feature_index)], operator), float(threshold))
        ]
        yield Rule(
            tuple(sorted((*bound, value) for bound, value in dict(path).items()))
        )


def _with_features(train_df: DataFrame, feature_exprs: list[str]) -> DataFrame:
    features = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    return train_df.select("label", "weight", features.alias("features"))
