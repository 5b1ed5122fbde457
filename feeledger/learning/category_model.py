"""Predict a category for uncategorised payments, which would otherwise appear in no report.

The model is naive Bayes over two features: the payee, and the fee band (the bucketed fee per
occasion combined with the payee's title). It has one row per payee and category, so it is stored
as a table and applied through joins rather than broadcast.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from feeledger.functions.text import remove_spaces
from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize
from feeledger.sources.tables import Workspace

log = logging.getLogger(__name__)

MODEL_TABLE = "category_model"
METRICS_TABLE = "category_model_quality"

_FEATURE_COLUMNS = ("payee", "fee_band")

# Smoothing pseudo-count per feature value, distributed according to the category priors.
_PRIOR_PAYMENTS = 4
_BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes ``weights``: one row per observed feature (``clue``), ``value`` and ``category``.

    A category's score is its ``prior`` times the ``lift`` of each feature value. Unseen
    combinations have lift 1, so only observed combinations are stored or joined.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, payments: DataFrame) -> CategoryModel:
        """Fit the model on typed payments that have a category."""
        counts = materialize(
            _add_features(payments)
            .unpivot("category", _FEATURE_COLUMNS, "clue", "value")
            .groupBy("clue", "value", "category")
            .count()
        )
        band_counts = counts.filter(col("clue") == "fee_band")
        n_payments = band_counts.agg(F.sum("count")).first()[0]
        priors = band_counts.groupBy("category").agg(
            (F.sum("count") / (n_payments or 1)).alias("prior")
        )
        lift = 1 + col("count") / (col("prior") * _PRIOR_PAYMENTS)
        weights = lookup(counts.dropna(), priors, ["category"], "inner")
        return cls(
            weights.select("clue", "value", "category", "prior", lift.alias("lift"))
        )

    @classmethod
    def load(cls, workspace: Workspace) -> CategoryModel:
        """Load the latest model from the workspace."""
        return cls(workspace.table(MODEL_TABLE).read())

    def store(self, workspace: Workspace) -> None:
        """Save the weights to the workspace."""
        workspace.table(MODEL_TABLE).replace(self.weights)

    def predict(self, payments: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and ``confidence``; both are null if the model is empty.

        Only three candidates are compared, since no other category can score higher: the payee's
        top category, the fee band's top category, and the most frequent category overall.
        """
        payee_weights, band_weights = (
            self.weights.filter(col("clue") == feature).select(
                col("value").alias(feature),
                "category",
                "prior",
                col("lift").alias(f"{feature}_lift"),
            )
            for feature in _FEATURE_COLUMNS
        )
        prior = col("prior")
        band_score = prior * coalesce("fee_band_lift", lit(1.0))
        full_score = band_score * col("payee_lift")
        top_prior = band_weights.agg(
            F.max(_build_scored_category(prior, col("category")))
        ).first()[0] or (None, None)

        features = _add_features(payments)
        candidates = lookup(
            features.select(*_FEATURE_COLUMNS).distinct(),
            payee_weights,
            ["payee"],
            "inner",
        )
        payee_scores = (
            lookup(candidates, band_weights.drop("prior"), ["fee_band", "category"])
            .groupBy(*_FEATURE_COLUMNS)
            .agg(*_build_best_and_gain_aggs("payee", full_score, band_score))
        )
        band_scores = band_weights.groupBy("fee_band").agg(
            *_build_best_and_gain_aggs("band", band_score, prior)
        )
        scored = lookup(
            lookup(features, payee_scores, _FEATURE_COLUMNS),
            band_scores,
            ["fee_band"],
            keys_from=features,
        )

        best = greatest(
            "payee_best", "band_best", _build_scored_category(*map(lit, top_prior))
        )
        total_score = 1 + zeroifnull("payee_gain") + zeroifnull("band_gain")
        return scored.select(
            *payments.columns,
            best["category"].alias("predicted_category"),
            (best["score"] / greatest(total_score, best["score"])).alias("confidence"),
        )


def train_category_model(
    workspace: Workspace, payments: DataFrame, test_from: datetime
) -> DataFrame:
    """Fit and store a model on payments received before ``test_from``; evaluate it on the rest.

    Returns each payment's dataset split (``role``), actual category and prediction.
    """
    split = (
        when(isnull("category"), "missing")
        .when(col("received_at") < test_from, "train")
        .otherwise("test")
    )
    payments = payments.withColumn("role", split)
    CategoryModel.fit(payments.filter(col("role") == "train")).store(workspace)
    predictions = materialize(
        CategoryModel.load(workspace)
        .predict(payments)
        .select("row_id", "role", "category", "predicted_category", "confidence")
    )
    is_correct = col("predicted_category") == col("category")
    metrics = predictions.filter(col("role") == "test").agg(
        count("*").alias("n_test"),
        avg(is_correct.cast("int")).alias("accuracy"),
        avg("confidence").alias("mean_confidence"),
    )
    log.info(
        "Category model on held-out payments: %s",
        workspace.store(METRICS_TABLE, metrics).first(),
    )
    return predictions


def _add_features(payments: DataFrame) -> DataFrame:
    unit_fee = F.abs(col("amount") / greatest("reported_count", lit(1)))
    band = floor(log2(unit_fee + 1) * _BANDS_PER_DOUBLING).cast("string")
    return payments.withColumns(
        {
            "payee": coalesce(remove_spaces("payee_name"), "payee_code"),
            "fee_band": concat_ws(" ", band, "title"),
        }
    )


def _build_scored_category(score: Column, category: Column) -> Column:
    return struct(
        score.cast("double").alias("score"), category.cast("string").alias("category")
    )


def _build_best_and_gain_aggs(
    prefix: str, score: Column, baseline_score: Column
) -> list[Column]:
    """Build aggregates for a feature's top category and its contribution to the total score."""
    return [
        F.max(_build_scored_category(score, col("category"))).alias(f"{prefix}_best"),
        F.sum(score - baseline_score).alias(f"{prefix}_gain"),
    ]
