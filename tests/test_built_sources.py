"""Test queries with no SQL equivalent on small tables with edge cases. All names, cards and notes are synthetic."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_rows, create_df, roc_auc
from tierhouse import catalog

NOON = datetime(2025, 6, 2, 12)


@pytest.fixture
def query(spark, tmp_path_factory):
    """Return a function that runs a named query on source tables given as lists of dicts."""

    def run_query(name, **tables):
        data_dir = tmp_path_factory.mktemp("sources")
        for table, rows in tables.items():
            create_df(spark, table, rows).write.parquet(f"{data_dir}/{table}.parquet")
        return catalog.queries()[name](spark, str(data_dir))

    return run_query


@pytest.fixture
def draw():
    return random.Random(7)


def make_transaction(customer_id, seq=0, when=NOON):
    return {
        "transaction_id": f"{customer_id}/{seq}",
        "customer_id": customer_id,
        "amount": 5,
        "transaction_ts": when,
    }


def test_bank_churn_model_ranks_held_out_customers_with_repeat_complaints_highest(
    query, draw
):
    complaints = {f"c{i}": draw.randrange(4) for i in range(200)}
    transactions = [
        make_transaction(key, i, draw.choice([None, NOON]))
        for key in complaints
        for i in range(2)
    ]
    note = {"note_text": "", "intent_label": "complaint"}
    notes = [
        {"customer_id": key, **note}
        for key, count in complaints.items()
        for _ in range(count)
    ]
    scored = query(
        "bank_churn_model",
        core_txns=[*transactions, make_transaction(None), {}],
        crm_notes=[*notes, note],
    ).collect()
    assert {row.customer_id: row.label for row in scored} == {
        key: int(count >= 2) for key, count in complaints.items()
    }
    assert roc_auc([row for row in scored if row.is_test], "churn_probability") == 1


def test_app_churn_model_scores_recent_weeks_and_trains_on_active_weeks(query, draw):
    def make_event(user_id, event_id, event_type, event_time="2025-06-03T10:00:00Z"):
        signal = {"is_risk_signal": event_type == "app_crash" or None}
        return {
            "event_id": str(event_id),
            "user_id": user_id,
            "event_type": event_type,
            "event_time": event_time,
            **signal,
        }

    users = {
        f"u{i}": ["app_open"] + ["app_crash"] * draw.randrange(4) for i in range(100)
    }
    events = [
        make_event(user, i, event_type)
        for user, types in users.items()
        for i, event_type in enumerate(types)
    ]
    edge_cases = [
        make_event("idle", 0, None),
        make_event("old", 0, "app_open", "2025-05-06T10:00:00Z"),
        make_event("bad", 0, None, "?"),
        {},
    ]
    rows_by_user = {
        row.user_id: row
        for row in query(
            "app_churn_model", app_events=events * 2 + edge_cases
        ).collect()
    }
    idle_row = rows_by_user.pop("idle")
    assert (idle_row.label, idle_row.in_training) == (1, False) and set(
        rows_by_user
    ) == set(users)
    assert roc_auc(rows_by_user.values(), "ml_churn_probability") == 1


def test_note_classifier_uses_full_text_and_ignores_case(query, draw):
    intents = {
        "complaint": "objects to the fee",
        "praise": "thanks the großartige staff",
    }
    sentiments = {"negative": "sounded upset", "positive": "left happy"}
    labels = [
        (draw.choice(list(intents)), draw.choice(list(sentiments))) for _ in range(120)
    ]
    notes = [
        {
            "note_text": f"Client {intents[intent]}, {sentiments[sentiment]}.",
            "intent_label": intent,
            "sentiment_label": sentiment,
        }
        for intent, sentiment in labels
    ]
    praise = "Client thanks the großartige staff, left happy."
    notes += [
        {"note_text": text}
        for text in (praise.upper(), "Client. " * 5_000 + praise, " ", None)
    ]
    rows = [
        {"interaction_id": f"{i:03}", "customer_id": "c", **note}
        for i, note in enumerate(notes)
    ]
    *labelled, uppercase, long, blank = (
        query("crm_note_classify", crm_notes=rows).orderBy("interaction_id").collect()
    )
    assert [(row.intent, row.sentiment) for row in labelled] == labels and any(
        row.is_test for row in labelled
    )
    assert uppercase[2:] == long[2:] == ("praise", "positive", False)
    assert blank.intent in intents and blank.sentiment in sentiments


@pytest.fixture
def blameless_cards():
    """Return card authorizations with no suspicious cardholders.

    Every third cardholder shops online, one has a null name, and one has a single purchase.
    """
    names = [*(f"Holder {i}" for i in range(44)), None]
    purchases = [(name, i % 3 == 0, 5.0) for i, name in enumerate(names)]
    purchases += [(name, i % 6 == 0, 9.0) for i, name in enumerate(names)]
    defaults = {
        "card_number": "0" * 16,
        "mcc_code": "5411",
        "merchant_name": "Shop",
        "ingestion_timestamp": NOON,
    }
    return [
        {
            "transaction_id": str(i),
            "cardholder_name": name,
            "is_online": is_online,
            "amount": amount,
            **defaults,
        }
        for i, (name, is_online, amount) in enumerate(
            [*purchases, ("Single", True, 5.0), ("Refused", True, -1.0)]
        )
    ]


def test_fraud_model_falls_back_to_above_median_risk_labels_for_single_class(
    query, blameless_cards
):
    holders = query("card_fraud_model", card_auths=blameless_cards).collect()
    assert Counter(row.label for row in holders) == {0: 30, 1: 16}
    assert Counter(row.label for row in holders if row.is_test) == {0: 6, 1: 3}
    assert all(
        row.fraud_prediction == row.label and row.model_name == "GradientBoosting"
        for row in holders
    )


def test_feature_importances_are_zero_for_single_class(query, blameless_cards):
    ranking = (
        query("card_fraud_feature_importance", card_auths=blameless_cards)
        .orderBy("feature")
        .collect()
    )
    assert [row[1:] for row in ranking] == [(0, rank) for rank in range(1, 23)]


def test_retention_queue_lists_high_risk_customers_with_summaries(query):
    escalation = {
        "customer_id": "leaving",
        "note_text": "Wants a manager.",
        "intent_label": "escalation",
    }
    notes = [{**escalation, "sentiment_label": "negative"}] * 2 + [
        {"customer_id": "staying", "note_text": None},
        {},
    ]
    summary = "Contacts: 2, complaints: 0, escalations: 2. Wants a manager."
    assert_rows(
        query("crm_customer_summary", crm_notes=notes).select("customer_id", "summary"),
        [("leaving", summary)],
    )
    queue_df = query(
        "bank_retention_queue",
        core_txns=[
            make_transaction("leaving", when=NOON - timedelta(days=200)),
            make_transaction("staying"),
            make_transaction("unknown"),
        ],
        crm_notes=notes,
        bank_customers=[{"customer_id": key} for key in ("leaving", "staying")],
    )
    assert_rows(
        queue_df.select("customer_id", "churn_score", "summary"),
        [("leaving", 30 + 20 + 15 + 10, summary)],
    )


def test_grounded_answer_quotes_only_retrieved_chunk(query):
    documents = [
        {
            "doc_id": 1,
            "text": "\n \nOpen at nine. Fees are refunded.\nCards are replaced.",
        },
        {"doc_id": 2},
    ]
    answers_df = query(
        "policy_grounded_answer",
        documents=documents,
        benchmark=[{"item_id": 1, "text": "FEES?"}],
    )
    assert_rows(answers_df, [(1, "FEES?", "Fees are refunded.", "1:1")])


def test_reinserted_customer_resets_attributes_and_keeps_surrogate_key(query):
    insert = {
        "customer_id": "c",
        "last_updated_ts": NOON,
        "first_name": "Al",
        "last_name": "Bo",
        "credit_score": 999,
    }
    delete = {
        "customer_id": "c",
        "last_updated_ts": NOON + timedelta(days=1),
        "operation_type": "D",
    }
    reinsert = {
        "customer_id": "c",
        "last_updated_ts": NOON + timedelta(days=2),
        "phone_number": "+1 (555) 0100",
    }
    (before,), (after,) = (
        query("customer_dim_current", customer_feed=feed).collect()
        for feed in ([insert], [reinsert, insert, delete, reinsert])
    )
    assert (before.full_name, before.credit_score, before.credit_band) == (
        "Al Bo",
        850,
        "EXCELLENT",
    )
    assert (after.full_name, after.phone_digits, after.credit_band) == (
        None,
        "15550100",
        "POOR",
    )
    assert before.customer_sk == after.customer_sk


@pytest.fixture
def transactions(draw):
    return [
        {
            "customer_id": draw.choice(["hot", "hot", "a", "b", "", None]),
            "merchant_category_code": draw.choice(["5411", None]),
            "transaction_ts": draw.choice([NOON, datetime(2025, 5, 31, 23, 59), None]),
            "amount": draw.choice(
                [
                    None,
                    *(
                        Decimal(draw.randrange(-(10**6), 10**7)).scaleb(-4)
                        for _ in range(3)
                    ),
                ]
            ),
        }
        for _ in range(300)
    ]


def test_approx_monthly_median_matches_exact_lower_median(query, transactions):
    groups = defaultdict(list)
    for row in transactions:
        if row["transaction_ts"] and row["amount"] is not None:
            groups[
                row["merchant_category_code"],
                date(2025, row["transaction_ts"].month, 1),
            ].append(row["amount"])
    expected = [
        (*key, len(amounts), statistics.median_low(amounts))
        for key, amounts in groups.items()
    ]
    assert_rows(query("approx_median_amount", core_txns=transactions), expected)


def test_table_profile_matches_reference_statistics(query, transactions):
    profile = {
        row.column_name: row
        for row in query("table_profile_job", core_txns=transactions).collect()
    }
    for column, stats in profile.items():
        assert stats.null_count == sum(row.get(column) is None for row in transactions)
    amounts = [
        float(row["amount"]) for row in transactions if row["amount"] is not None
    ]
    expected = [
        agg_func(amounts) for agg_func in (min, max, statistics.mean, statistics.stdev)
    ]
    assert profile["amount"][-4:] == pytest.approx(expected)


def test_skew_report_largest_partition_reflects_hot_key(query, transactions):
    sizes = [
        row.row_count
        for row in query("partition_skew_report", core_txns=transactions).collect()
    ]
    assert (len(sizes), sum(sizes)) == (16, len(transactions))
    assert max(sizes) >= sum(row["customer_id"] == "hot" for row in transactions)


def test_sample_is_independent_of_row_order_and_table_size(query):
    orders = [{"o_orderkey": key} for key in range(-2_000, 2_000)]
    sample = query("repeatable_sample", orders=orders).collect()
    assert 10 < len(sample) < 70
    assert_rows(
        query("repeatable_sample", orders=orders[:1_999:-1]),
        [row for row in sample if row.o_orderkey >= 0],
    )


def test_generators_require_only_keys_and_one_template_transaction(query):
    assert query("synthetic_payments_job", core_txns=[{}] * 3).dropna().count() == 3
    customers = [{"customer_id": key} for key in ("", "ü")]
    template = {
        "transaction_type": "FEE",
        "channel": "atm",
        "status": "FAILED",
        "currency_code": "EUR",
        "amount": 3,
    }
    generated_df = query(
        "synthetic_bank_transactions", bank_customers=customers, core_txns=[template]
    )
    assert_rows(
        generated_df.filter("amount > 0").select("customer_id").distinct(),
        [("",), ("ü",)],
    )
    changes_df = query("synthetic_order_changes", orders=[{"o_orderkey": -1}])
    assert_rows(
        changes_df.filter("change_no = 0").select("o_orderkey", "change_type"),
        [(-1, "INSERT")],
    )
