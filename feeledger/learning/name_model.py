"""Learn from manual reviews the probability that two names refer to the same payee or facility."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, exp, isnull, lit, when

from feeledger.learning.name_features import FEATURE_COLUMNS, add_name_features
from feeledger.sources.scratch import materialize
from feeledger.sources.tables import Workspace

log = logging.getLogger(__name__)

MODEL_TABLE = "name_model"
METRICS_TABLE = "name_model_quality"

# Minimum score for two names to count as a match.
MATCH_THRESHOLD = 0.5


@dataclass(frozen=True)
class NameModel:
    """A logistic regression over the name features, stored as one weight per feature."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, reviews: DataFrame) -> NameModel:
        """Fit the model on labelled reviews. If either class is missing, every score is 0.5."""
        examples = materialize(
            add_name_features(reviews).select(_build_label_column(), *FEATURE_COLUMNS)
        )
        if examples.select("label").distinct().count() < 2:
            return cls(dict.fromkeys(FEATURE_COLUMNS, 0.0))
        assembler = VectorAssembler(
            inputCols=list(FEATURE_COLUMNS), outputCol="features"
        )
        estimator = LogisticRegression(
            regParam=0.001, fitIntercept=False, maxIter=50, tol=1e-4
        )
        model = estimator.fit(assembler.transform(examples))
        return cls(dict(zip(FEATURE_COLUMNS, model.coefficients.toArray().tolist())))

    @classmethod
    def load(cls, workspace: Workspace) -> NameModel:
        """Load the latest model from the workspace."""
        return cls(workspace.table(MODEL_TABLE).read().first().asDict())

    def store(self, workspace: Workspace) -> None:
        """Save the weights to the workspace as a single-row table."""
        weights = [lit(weight).alias(name) for name, weight in self.weights.items()]
        workspace.table(MODEL_TABLE).replace(
            workspace.spark.range(1, numPartitions=1).select(weights)
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each ``entity``, ``typed_name`` and ``master_name``."""
        log_odds = sum(col(name) * weight for name, weight in self.weights.items())
        score = 1 / (1 + exp(-log_odds))
        return add_name_features(pairs).select(*pairs.columns, score.alias("score"))


def train_name_model(
    workspace: Workspace, reviews: DataFrame, test_from: datetime
) -> DataFrame:
    """Fit and store a model on reviews raised before ``test_from``; evaluate it on the rest.

    Returns the deduplicated reviews with their dataset split (``role``), ``score`` and
    ``predicted`` label.
    """
    split = (
        when(isnull("is_match"), "undecided")
        .when(col("raised_at") < test_from, "train")
        .otherwise("test")
    )
    reviews = reviews.distinct().withColumn("role", split)
    model = NameModel.fit(reviews.filter(col("role") == "train"))
    model.store(workspace)
    predicted = col("score") >= MATCH_THRESHOLD
    scored = materialize(model.score(reviews)).withColumn("predicted", predicted)
    metrics = workspace.store(
        METRICS_TABLE, _compute_metrics(scored.filter(col("role") == "test"))
    )
    log.info("Name model on held-out reviews: %s", metrics.first())
    return scored


def _build_label_column() -> Column:
    return col("is_match").cast("double").alias("label")


def _compute_metrics(predictions: DataFrame) -> DataFrame:
    labelled = predictions.select("score", _build_label_column())
    roc_auc = None
    if labelled.select("label").distinct().count() == 2:
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            labelled
        )
    return predictions.agg(
        count("*").alias("n_test"),
        avg((col("predicted") == col("is_match")).cast("int")).alias("accuracy"),
        lit(roc_auc).cast("double").alias("area_under_roc"),
    )
