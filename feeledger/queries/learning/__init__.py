"""Queries that train models on past decisions to predict what the exact rules cannot resolve."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feeledger.learning.category_model import train_category_model
from feeledger.learning.name_model import NameModel, train_name_model
from feeledger.learning.proposals import PROPOSAL_INPUT_COLUMNS, propose_links
from feeledger.queries.context import QueryContext

# Time-based split: models train on data before this cutoff and are tested on later data.
TEST_SPLIT_START = datetime(2013, 4, 1, tzinfo=UTC)


def learn_name_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a name-matching model on manual review decisions and score every review."""
    ctx = QueryContext(spark, sf_dir)
    scored = train_name_model(
        ctx.workspace, ctx.table("match_reviews"), TEST_SPLIT_START
    )
    return scored.select(
        "review_id", "entity", "role", "is_match", "score", "predicted"
    )


def learn_missing_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a category classifier on the other columns and predict a category for every payment."""
    ctx = QueryContext(spark, sf_dir)
    return train_category_model(ctx.workspace, ctx.payments, TEST_SPLIT_START)


def link_unresolved_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propose the most likely master record for each payee and facility the rules cannot resolve."""
    ctx = QueryContext(spark, sf_dir)
    model = NameModel.fit(
        ctx.table("match_reviews").dropna(subset="is_match").distinct()
    )
    return propose_links(
        ctx.settled(columns=PROPOSAL_INPUT_COLUMNS), ctx.masters, model
    )
