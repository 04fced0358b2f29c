"""Classify service notes by intent and sentiment, and summarize them per customer. Expects `clean_notes` output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import is_true
from tierhouse.functions.text import split_sentences
from tierhouse.ml.classifier import in_holdout
from tierhouse.ml.text_labels import (
    VECTOR_COLUMN,
    fit_text_classifier,
    with_text_vector,
)
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.extracts import concat_top_sentences
from tierhouse.operators.windows import GroupWindows, Rollup
from tierhouse.session import run_in_parallel

# The first label in each tuple is the fallback when there is no training data.
INTENTS = ("inquiry", "complaint", "escalation", "praise")
SENTIMENTS = ("neutral", "positive", "negative", "mixed")

# Intent-based weight of a note when ranking sentences for the summary.
URGENCY = (
    "CASE intent_label WHEN 'escalation' THEN 3 WHEN 'complaint' THEN 2 ELSE 1 END"
)

# Word limit for the extracted sentences in a summary, excluding a prefix of up to ten words.
MAX_QUOTED_WORDS = 42


def classify(notes: DataFrame) -> DataFrame:
    """Predict `intent` and `sentiment` from the note text alone, and flag labelled holdout notes with `is_test`."""
    is_labelled = is_true(
        F.col("intent_label").isin(*INTENTS)
        & F.col("sentiment_label").isin(*SENTIMENTS)
    )
    notes = with_text_vector(
        notes.withColumn("is_test", is_labelled & in_holdout("interaction_id")),
        "note_text",
    )
    training_notes = notes.filter(is_labelled & ~F.col("is_test"))
    intents, sentiments = training_notes.agg(
        F.collect_set("intent_label"), F.collect_set("sentiment_label")
    ).first()
    add_intent, add_sentiment = run_in_parallel(
        notes.sparkSession,
        lambda: fit_text_classifier(
            training_notes, "intent_label", "intent", sorted(intents) or INTENTS[:1]
        ),
        lambda: fit_text_classifier(
            training_notes,
            "sentiment_label",
            "sentiment",
            sorted(sentiments) or SENTIMENTS[:1],
        ),
    )
    return add_sentiment(add_intent(notes)).drop(VECTOR_COLUMN)


def compute_holdout_accuracy(classified: DataFrame) -> DataFrame:
    """Compute intent and sentiment accuracy against the manual labels in the holdout set."""
    return summarize(
        classified.filter("is_test"),
        test_notes="count(*)",
        intent_accuracy="avg(int(intent = intent_label))",
        sentiment_accuracy="avg(int(sentiment = sentiment_label))",
    )


def _contact_measures() -> dict[str, Rollup]:
    def count_intent(intent: str) -> Rollup:
        return F.sum, is_true(F.col("intent_label") == intent).cast("int")

    return {
        "total_interactions": (F.sum, F.lit(1)),
        "complaint_count": count_intent("complaint"),
        "escalation_count": count_intent("escalation"),
        "last_interaction_date": (F.max, F.col("interaction_date")),
    }


def count_contacts(notes: DataFrame) -> DataFrame:
    """Return interaction, complaint and escalation counts and the last interaction date per customer."""
    measures = {
        name: agg_func(column)
        for name, (agg_func, column) in _contact_measures().items()
    }
    return summarize(notes, ["customer_id"], **measures)


def build_digests(notes: DataFrame) -> DataFrame:
    """Concatenate each customer's notes in chronological order (null dates last) and add interaction counts."""
    return (
        GroupWindows.over(notes, ["customer_id"])
        .ordered_by("interaction_date IS NULL", "interaction_date", "interaction_id")
        .concatenate("notes", "note_text", ". ", **_contact_measures())
    )


def summarize_notes(notes: DataFrame) -> DataFrame:
    """Return interaction counts and an extractive `summary` of about 50 words per customer.

    All sentences are candidates, weighted by position, urgency and frequency. A note's first sentence gets the most
    weight because it states the topic. Ties are broken by recency.
    """
    sentences = notes.select(
        "customer_id",
        "interaction_date",
        F.expr(URGENCY).alias("urgency"),
        F.posexplode(split_sentences("note_text")).alias("position", "sentence"),
    )
    candidates = summarize(
        sentences,
        ["customer_id", "sentence"],
        weight="max(urgency / pow(position + 1, 2)) * (2 - 1 / count(*))",
        last_said="max(interaction_date)",
    )
    sort_order = [F.desc("weight"), F.desc_nulls_last("last_said")]
    top_sentences = concat_top_sentences(
        candidates, ["customer_id"], sort_order, MAX_QUOTED_WORDS, "quotes"
    )
    count_columns = ["total_interactions", "complaint_count", "escalation_count"]
    summary = F.concat_ws(
        " ",
        F.format_string(
            "Contacts: %d, complaints: %d, escalations: %d.", *count_columns
        ),
        F.expr("'Last contact on ' || last_interaction_date || '.'"),
        "quotes",
    )
    return (
        count_contacts(notes)
        .join(top_sentences, "customer_id", "left")
        .withColumn("summary", summary)
        .drop("quotes")
    )
