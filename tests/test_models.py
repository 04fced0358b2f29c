"""Tests for model performance on holdout data and fallback behavior on empty or single-class training sets."""

from datetime import date

import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier

from tests.support import (
    assert_columns,
    assert_rows,
    assert_tables_equal,
    to_multiset,
    create_df,
    roc_auc,
    settings,
)
from tierhouse.ml.classifier import (
    Classifier,
    TrainingSet,
    evaluate,
    with_stratified_holdout,
)
from tierhouse.operators.extracts import concat_top_sentences
from tierhouse.plans.app.queries import app_churn_model
from tierhouse.plans.cards.queries import (
    card_fraud_feature_importance,
    card_fraud_model,
)
from tierhouse.plans.customer360 import notes
from tierhouse.plans.customer360.queries import (
    bank_churn_model,
    bank_churn_risk,
    bank_retention_queue,
    crm_note_classify,
)
from tierhouse.plans.retail.queries import retail_orders_job
from tierhouse.sources.tables import load


def test_bank_churn_model_meets_holdout_auc_threshold(spark, medium_data):
    customers = bank_churn_model(spark, medium_data).collect()
    holdout_rows = [row for row in customers if row.is_test]
    assert 0.15 < len(holdout_rows) / len(customers) < 0.25
    assert roc_auc(holdout_rows, "churn_probability") >= 0.9


def test_model_scores_after_orders_job_runs_in_same_session(spark, small_data):
    retail_orders_job(spark, small_data)
    assert not bank_churn_model(spark, small_data).isEmpty()


def test_app_churn_model_meets_training_auc_threshold(spark, medium_data):
    predictions = app_churn_model(spark, medium_data).collect()
    assert (
        roc_auc([row for row in predictions if row.in_training], "ml_churn_probability")
        >= 0.85
    )
    assert all(
        row.ml_churn_class == (row.ml_churn_probability > 50) for row in predictions
    )


def test_fraud_model_meets_accuracy_threshold(spark, medium_data):
    scored_df = card_fraud_model(spark, medium_data)
    assert_columns(scored_df, "card_fraud_model", __file__)
    cardholders = scored_df.collect()
    for rows in (cardholders, [row for row in cardholders if row.is_test]):
        assert (
            sum(row.fraud_prediction == row.label for row in rows)
            >= 0.95 * len(rows)
            > 0
        )
    assert len({row.model_name for row in cardholders}) == 1


def test_features_defining_fraud_label_dominate_importances(spark, medium_data):
    importances_df = card_fraud_feature_importance(spark, medium_data)
    assert_columns(importances_df, "card_fraud_feature_importance", __file__)
    importances = dict(importances_df.select("feature", "importance").collect())
    assert len(importances) == 22 and sum(importances.values()) == pytest.approx(1)
    assert (
        importances["amount_anomalies"]
        + importances["velocity_alerts"]
        + importances["avg_risk_score"]
        > 0.5
    )


def test_note_classifier_meets_holdout_accuracy_threshold(spark, medium_data):
    classified_df = crm_note_classify(spark, medium_data).join(
        load(spark, medium_data, "crm_notes"), "interaction_id"
    )
    holdout_size, intent_accuracy, sentiment_accuracy = notes.compute_holdout_accuracy(
        classified_df
    ).first()
    assert holdout_size > 100 and min(intent_accuracy, sentiment_accuracy) >= 0.8


def test_note_classifier_falls_back_to_defaults_without_labelled_notes(spark):
    unlabelled_df = create_df(
        spark,
        "crm_notes",
        [{"interaction_id": "1", "note_text": "", "intent_label": "praise"}],
    )
    assert_rows(
        notes.classify(unlabelled_df).select("intent", "sentiment", "is_test"),
        [("inquiry", "neutral", False)],
    )


@pytest.mark.parametrize("label", ["0", "1", "int(id > 9)"])
def test_model_save_and_load_preserves_predictions(spark, lake, label):
    df = spark.range(20).selectExpr(
        "id", "double(nullif(id, 0)) AS x", f"{label} AS label"
    )
    training_set = TrainingSet.of(df, ["x"], ["id"])
    model = training_set.fit(LogisticRegression(maxIter=5))
    model.save(lake, "demo")
    scored_df = Classifier.load(lake, "demo").score(df)
    assert_tables_equal(scored_df, model.score(df))
    assert evaluate(scored_df)["accuracy"] == 1


def test_model_predicts_zero_when_training_set_is_empty(spark):
    df = spark.range(2).selectExpr("id", "double(id) AS x", "1 AS label")
    training_set = TrainingSet.of(df.filter("id < 0"), ["x"], ["id"])
    assert_rows(
        training_set.fit(LogisticRegression()).score(df).select("probability"),
        [(0,), (0,)],
    )


def test_stratified_holdout_includes_minority_class_in_both_splits(spark):
    split_df = with_stratified_holdout(
        spark.range(105).selectExpr("id", "int(id < 5) AS label"), "id", ["label"]
    )
    assert to_multiset(split_df, "label", "is_test") == {
        (0, False): 80,
        (0, True): 20,
        (1, False): 4,
        (1, True): 1,
    }


def test_summary_lists_most_urgent_note_first_and_respects_word_limit(spark):
    # The notes are synthetic test data.
    inquiries = [
        (f"Asked about limit number {number}. Nothing else.", "inquiry")
        for number in range(40)
    ]
    rows = [
        {
            "customer_id": "busy",
            "note_text": text,
            "intent_label": intent,
            "interaction_date": date(2025, 1, 2),
        }
        for text, intent in [
            *inquiries,
            ("Demands to see a manager. Was loud.", "escalation"),
        ]
    ]
    summaries_df = notes.summarize_notes(
        create_df(
            spark, "crm_notes", [*rows, {"customer_id": "silent", "note_text": " "}]
        )
    )
    many_notes_summary, blank_note_summary = (
        row.summary for row in summaries_df.orderBy("customer_id").collect()
    )
    assert many_notes_summary.startswith(
        "Contacts: 41, complaints: 0, escalations: 1. Last contact on 2025-01-02. Demands to see"
    )
    assert 40 <= len(many_notes_summary.split()) <= 55
    assert blank_note_summary == "Contacts: 1, complaints: 0, escalations: 0."


def test_summary_includes_note_without_spaces(spark):
    # The notes are synthetic test data.
    rows = [
        {"customer_id": text, "note_text": text} for text in ("Fraud!", "我的卡被盗了")
    ]
    assert all(
        row.summary.endswith(row.customer_id)
        for row in notes.summarize_notes(create_df(spark, "crm_notes", rows)).collect()
    )


def test_concat_top_sentences_skips_oversized_sentences_and_continues(spark):
    sentences = [
        "a b c",
        *(f"far too long {number}" for number in range(20)),
        "d e",
        "f g",
        "h",
        "i",
    ]
    candidates_df = create_df(
        spark,
        "key int, place int, sentence string",
        [(1, *entry) for entry in enumerate(sentences)],
    )
    assert_rows(
        concat_top_sentences(candidates_df, ["key"], [candidates_df.place], 6, "text"),
        [(1, "a b c d e h")],
    )


def test_seeded_random_forest_is_deterministic_across_partition_counts(spark):
    def compute_importances(num_partitions):
        df = spark.range(0, 60_000, numPartitions=num_partitions).selectExpr(
            "id", "id % 7 AS x", "id % 11 AS y"
        )
        with settings(
            spark,
            {
                "spark.sql.files.minPartitionNum": num_partitions,
                "spark.sql.shuffle.partitions": num_partitions,
            },
        ):
            training_set = TrainingSet.of(
                df.selectExpr("*", "int(x + y + id % 3 > 9) AS label"),
                ["x", "y"],
                ["id"],
            )
            return training_set.fit(
                RandomForestClassifier(numTrees=3, seed=1)
            ).importances()

    assert compute_importances(1) == compute_importances(6)


def test_retention_queue_includes_every_high_risk_customer_with_summary(
    spark, medium_data
):
    high_risk_df = bank_churn_risk(spark, medium_data).filter(
        "churn_risk_tier = 'HIGH'"
    )
    assert_tables_equal(
        bank_retention_queue(spark, medium_data)
        .filter("summary != ''")
        .select(high_risk_df.columns),
        high_risk_df,
    )
