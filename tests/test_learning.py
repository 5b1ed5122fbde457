"""Tests that evaluate the models on held-out data. All names are fictional."""

from collections import Counter, defaultdict
from math import floor, log2, prod

import pytest
from pyspark.sql.functions import col, when

from feeledger.learning import category_model, name_model
from feeledger.learning.category_model import CategoryModel
from feeledger.learning.name_model import NameModel
from feeledger.learning.proposals import propose_links
from feeledger.plans import linking
from feeledger.plans.cleaning import clean
from feeledger.plans.masters import ENTITIES
from feeledger.queries import learning
from feeledger.queries.context import QueryContext
from tests.support.tables import row_multiset, run_reference_query, make_df, records
from tests.support.worked_example import RECEIVED_AT


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    ctx = QueryContext(spark, medium_dir)
    reviews_df = ctx.table("match_reviews")
    return ctx, records(
        name_model.train_name_model(
            ctx.workspace, reviews_df, learning.TEST_SPLIT_START
        )
    )


def payments(spark, lines):
    rows = [
        (n, "new.xlsx", n, RECEIVED_AT, RECEIVED_AT, *line)
        for n, line in enumerate(lines, 100)
    ]
    return clean(make_df(spark, "raw_payments", rows))


def test_name_model_meets_auc_threshold_on_test_split(trained):
    ctx, scored_rows = trained
    positive_scores, negative_scores = (
        [
            row["score"]
            for row in scored_rows
            if row["role"] == "test" and row["is_match"] is label
        ]
        for label in (True, False)
    )
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    auc = u_statistic / (len(positive_scores) * len(negative_scores))
    assert auc >= 0.9
    metrics = ctx.workspace.table(name_model.METRICS_TABLE).read().first()
    assert metrics.area_under_roc == pytest.approx(auc)


def test_every_review_is_scored_using_only_name_features(spark, odd, odd_dir):
    scored_rows = records(learning.learn_name_match(spark, odd_dir))
    inputs = {row[0]: row[2:5] for row in row_multiset(odd.table("match_reviews"))}
    assert sorted(row["review_id"] for row in scored_rows) == sorted(inputs)
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
        for r in scored_rows
    )
    assert len({(inputs[r["review_id"]], r["score"]) for r in scored_rows}) == len(
        set(inputs.values())
    )


def test_single_class_training_data_yields_neutral_scores(odd):
    reviews_df = odd.table("match_reviews")
    assert set(
        row_multiset(
            NameModel.fit(reviews_df.filter("is_match")).score(reviews_df), "score"
        )
    ) == {(0.5,)}


def test_category_model_beats_majority_class_baseline(spark, medium_dir):
    rows = records(learning.learn_missing_category(spark, medium_dir))
    train_counts = Counter(row["category"] for row in rows if row["role"] == "train")
    test_rows = [row for row in rows if row["role"] == "test"]
    n_correct = sum(row["category"] == row["predicted_category"] for row in test_rows)
    n_baseline_correct = sum(
        row["category"] == train_counts.most_common(1)[0][0] for row in test_rows
    )
    assert (n_correct - n_baseline_correct) / len(test_rows) >= 0.25
    assert all(
        row["predicted_category"] in train_counts and 0 < row["confidence"] <= 1
        for row in rows
    )


def test_category_model_matches_brute_force_naive_bayes(spark, odd_dir):
    def extract_features(row):
        name = (row["payee_name"] or "").translate({0x20: None, 0x3000: None})
        amount_bucket = floor(
            log2(abs(row["amount"]) / max(row["reported_count"], 1) + 1) * 4
        )
        return [
            feature
            for feature in (name or row["payee_code"], (amount_bucket, row["title"]))
            if feature
        ]

    payments_by_id = {
        row["row_id"]: row
        for row in records(run_reference_query(odd_dir, "clean_payments"))
    }
    category_counts = Counter()
    counts_by_feature = defaultdict(Counter)
    for row in payments_by_id.values():
        if row["category"] and row["received_at"] < learning.TEST_SPLIT_START:
            for counts in (
                category_counts,
                *(counts_by_feature[feature] for feature in extract_features(row)),
            ):
                counts[row["category"]] += 1
    priors = {
        category: n / category_counts.total() for category, n in category_counts.items()
    }

    predictions = records(learning.learn_missing_category(spark, odd_dir))
    assert sorted(row["row_id"] for row in predictions) == sorted(payments_by_id)
    for row in predictions:
        feature_counts = [
            counts_by_feature[feature]
            for feature in extract_features(payments_by_id[row["row_id"]])
        ]
        scores = {
            category: prior
            * prod((counts[category] + 4 * prior) / prior for counts in feature_counts)
            for category, prior in priors.items()
        }
        assert scores[row["predicted_category"]] == pytest.approx(max(scores.values()))
        assert row["confidence"] == pytest.approx(
            max(scores.values()) / sum(scores.values())
        )


def test_empty_training_set_yields_null_predictions(odd):
    CategoryModel.fit(odd.payments.limit(0)).store(odd.workspace)
    assert odd.workspace.table(category_model.MODEL_TABLE).exists()
    predictions_df = CategoryModel.load(odd.workspace).predict(odd.payments)
    assert set(row_multiset(predictions_df, "predicted_category", "confidence")) == {
        (None, None)
    }


def test_proposes_links_for_common_data_entry_errors(spark, example, trained):
    lines = [
        (None, "山田太朗", "01001", "x"),
        (None, "花子 佐藤", "01001", "x"),
        (None, "山田太郎 先生", "01001", "x"),
        (None, "サトウ", "01001", "x"),
        (None, "鈴木一郎", "01001", "x"),
        (None, "鈴木一郎", "02001", "x"),
        ("1", "x", None, "大坂中央クリニック"),
        ("1", "x", None, "どこにもない"),
        (None, "山田太郎", "01002", "中央病院"),
        (None, "田中次郎", "01001", "x"),
        ("1", "x", "02002", None),
    ]
    linked_df = linking.settle(
        example.payments.union(payments(spark, lines)), example.masters
    )
    model = NameModel.load(trained[0].workspace)
    proposals_df = propose_links(linked_df, example.masters, model).filter(
        "row_id >= 100"
    )
    assert sorted(
        row_multiset(proposals_df, "row_id", "proposed_code", "is_clear").elements()
    ) == [
        (100, "000001", True),
        (101, "000002", True),
        (102, "000001", True),
        (103, "000002", True),
        (104, "000003", True),
        (105, "000004", False),
        (106, "01002", True),
        (107, None, False),
        (108, "01002", True),
        (109, "000005", False),
        (110, "02002", False),
    ]


def test_proposals_recover_masked_payee_codes(spark, medium_dir, trained):
    ctx, _ = trained
    # Exclude master records with a null name, since the model cannot match them by name.
    named_df = ctx.resolved.filter("payee_status = 'code' AND pm_name IS NOT NULL")
    ground_truth_df = named_df.selectExpr("row_id", "pm_code AS truth").distinct()
    masked_df = ctx.payments.withColumn(
        "payee_code", ctx.payments.payee_code.substr(0, 0)
    )
    proposals_df = propose_links(
        linking.settle(masked_df, ctx.masters),
        ctx.masters,
        NameModel.load(ctx.workspace),
    )
    eval_df = proposals_df.filter("entity = 'payee' AND status = 'not_found'").join(
        ground_truth_df, "row_id"
    )
    outcomes = row_multiset(eval_df.selectExpr("proposed_code <=> truth"))
    assert outcomes.total() > 50 and outcomes[(True,)] / outcomes.total() >= 0.85


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.label)
def test_proposals_meet_recall_and_precision_thresholds_on_masked_codes(
    trained, entity
):
    ctx, _ = trained
    code_column = entity.own("code")
    is_code_match = col(entity.own("status")) == "code"
    ground_truth_df = (
        ctx.settled().filter(is_code_match).select("row_id", entity.master("code"))
    )
    masked_df = ctx.payments.withColumn(
        code_column, when(col("row_id") % 2 == 1, col(code_column))
    )
    proposals_df = propose_links(
        linking.settle(masked_df, ctx.masters),
        ctx.masters,
        NameModel.load(ctx.workspace),
    )
    eval_rows = records(
        proposals_df.filter(col("entity") == entity.label).join(
            ground_truth_df, "row_id"
        )
    )
    for status, min_recall in (("not_found", 0.75), ("ambiguous", 0.8)):
        cases = [row for row in eval_rows if row["status"] == status]
        correct = [
            row for row in cases if row["proposed_code"] == row[entity.master("code")]
        ]
        n_confident, n_confident_correct = (
            sum(row["is_clear"] for row in rows) for rows in (cases, correct)
        )
        assert len(cases) > 50 and len(correct) >= min_recall * len(cases)
        assert n_confident_correct >= 0.95 * n_confident > 0


def test_returns_one_row_per_unresolved_entity(spark, odd_dir):
    columns = ("row_id", "entity", "status", "input_name")
    expected = row_multiset(run_reference_query(odd_dir, "match_exceptions"), *columns)
    assert (
        row_multiset(learning.link_unresolved_names(spark, odd_dir), *columns)
        == expected
    )
