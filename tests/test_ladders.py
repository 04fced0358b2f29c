"""Boundary-value tests for scores, weights and rankings, with hand-computed expected results."""

import zlib
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import assert_rows, create_df
from tierhouse.plans.app import marts as app
from tierhouse.plans.customers.history import full_history
from tierhouse.plans.media import marts as media
from tierhouse.plans.payments import marts as payments
from tierhouse.plans.payments.milestones import upsert_milestones
from tierhouse.plans.regulatory import marts as regulatory
from tierhouse.plans.regulatory.transactions import clean_transactions
from tierhouse.plans.risk import scoring
from tierhouse.plans.stores import marts as stores
from tierhouse.plans.subscriptions import marts as subscriptions

TODAY = date(2025, 7, 1)
NOON = datetime(2025, 6, 1, 12)
TICK = timedelta(microseconds=1)


def test_transaction_risk_score_thresholds(spark):
    baseline_score = 5 + zlib.crc32(b"t") % 16
    cases = [
        ("HIGH", True, "1000.0001", 92, "HIGH"),
        ("HIGH", True, "1000", 78, "HIGH"),
        ("HIGH", False, "5000.0001", 72, "HIGH"),
        ("HIGH", None, "5000", 58, "MEDIUM"),
        ("HIGH", False, "1000", 45, "MEDIUM"),
        ("MEDIUM", True, "9000", 65, "MEDIUM"),
        ("MEDIUM", True, "500.0001", 65, "MEDIUM"),
        ("MEDIUM", True, "500", 38, "LOW"),
        ("MEDIUM", False, "8000.0001", 55, "MEDIUM"),
        ("MEDIUM", False, "2000.0001", 30, "LOW"),
        ("MEDIUM", False, "2000", 22, "LOW"),
        (None, True, "8000", 38, "LOW"),
        (None, None, "8000", baseline_score, "LOW"),
        ("high", False, "0.0001", baseline_score, "LOW"),
    ]
    expected = [
        (tier, is_high_risk, Decimal(amount), *outputs)
        for tier, is_high_risk, amount, *outputs in cases
    ]
    schema = "risk_tier string, is_high_risk boolean, amount decimal(18,4)"
    df = create_df(spark, schema, [case[:3] for case in expected] + [("HIGH", True, 0)])
    scored_df = scoring.score_transactions(
        df.selectExpr(
            "*", "'t' AS transaction_id", "localtimestamp() AS transaction_ts"
        )
    )
    assert_rows(scored_df.select(*df.columns, "risk_score", "risk_bucket"), expected)


def test_app_churn_score_thresholds(spark):
    # Each key holds: days inactive, app opens, transactions, failed logins, crashes, support calls, risk signals.
    cases = {
        (31, 0, 0, 9, 9, 9, 9): (70, "CRITICAL", "WIN_BACK_CAMPAIGN"),
        (30, 1, 1, 1, 1, 0, 2): (0, "LOW", "MONITOR"),
        (30, 1, 1, 0, 0, 0, 3): (25, "HIGH", "MONITOR"),
        (0, 1, 0, 2, 0, 0, 3): (45, "HIGH", "TECH_SUPPORT"),
        (0, 1, 1, 2, 2, 1, 2): (15, "MEDIUM", "TECH_SUPPORT"),
        (0, 0, 1, 1, 2, 1, 0): (40, "MEDIUM", "UPGRADE_REMINDER"),
        (0, 1, 1, 1, 1, 1, 0): (10, "LOW", "VIP_SUPPORT"),
        (0, 1, 0, 0, 0, 0, 0): (20, "MEDIUM", "INCENTIVE_OFFER"),
        (0, 0, 0, 0, 0, 0, 0): (30, "LOW", "MONITOR"),
    }
    schema = """user_id int, metric_week date, days_since_last_event int, weekly_app_opens int, weekly_transactions int,
        weekly_failed_logins int, weekly_crashes int, weekly_support_calls int, weekly_risk_signals int"""
    risk_df = app.score_churn_risk(
        create_df(
            spark,
            schema,
            [(user_id, TODAY, *metrics) for user_id, metrics in enumerate(cases)],
        )
    )
    expected = [(user_id, *outputs) for user_id, outputs in enumerate(cases.values())]
    assert_rows(
        risk_df.select(
            "user_id", "rule_based_score", "risk_tier", "recommended_action"
        ),
        expected,
    )


def test_regulatory_risk_weights_and_point_in_time_join_boundaries(spark):
    weights = dict.fromkeys(["5411", "5912", "5661", "5812", "5813"], 75) | {
        "4511": 100,
        "7011": 100,
    }
    weights |= {"5999": 150, "6011": 150, "5412": 85, None: 85}
    base_txn = {
        "transaction_id": "t",
        "account_id": "a",
        "amount": Decimal("0.0001"),
        "currency_code": "eur",
    }
    rows = [
        {**base_txn, "channel": code, "merchant_category_code": code}
        for code in weights
    ]
    rows += [
        {**base_txn, "customer_id": "c", "transaction_ts": NOON + offset * TICK}
        for offset in (-1, 0, 1, 2)
    ]
    changes = [
        {
            "customer_id": "c",
            "last_updated_ts": NOON + offset * TICK,
            "operation_type": op,
            "customer_segment": segment,
        }
        for offset, (op, segment) in enumerate(
            [("I", "old"), ("U", "new"), ("D", None)]
        )
    ]
    history_df = full_history(create_df(spark, "customer_feed", changes))
    facts_df = regulatory.build_transaction_fact(
        clean_transactions(create_df(spark, "core_txns", rows), TODAY), history_df
    )
    weights_df = facts_df.filter("customer_id IS NULL").select(
        "channel", "rwa_weight", "risk_weighted_amount"
    )
    assert_rows(
        weights_df,
        [
            (code, Decimal(weight) / 100, Decimal(weight) / 10**6)
            for code, weight in weights.items()
        ],
    )
    exposure_df = regulatory.compute_daily_exposure(
        facts_df.filter("customer_id = 'c'")
    )
    expected_capital = [
        (None, Decimal("0.0000136")),
        ("old", Decimal("0.0000068")),
        ("new", Decimal("0.0000068")),
    ]
    assert_rows(
        exposure_df.select("customer_segment", "min_capital_requirement"),
        expected_capital,
    )


def test_upsert_milestones_handles_out_of_order_batches(spark, lake):
    def upsert_batch(*events):
        rows = [
            dict(txn_id=key, status=status, ingest_ts=NOON + timedelta(seconds=offset))
            for key, status, offset in events
        ]
        upsert_milestones(
            lake.table("milestones"), create_df(spark, "payment_events", rows)
        )

    upsert_batch(
        ("slow", "APPROVED", 90),
        ("slow", "DECLINED", 59.999999),
        ("early", "REVIEW", 5),
        ("open", "REVIEW", 0),
    )
    upsert_batch(
        ("slow", "REVIEW", 0),
        ("slow", "REVIEW", 30),
        ("early", "APPROVED", 0),
        ("open", None, 1),
    )
    milestones_df = lake.read("milestones").select(
        "txn_id", "first_seen_at", "current_status", "review_seconds"
    )
    assert_rows(
        milestones_df,
        [
            ("slow", NOON, "APPROVED", 59),
            ("early", NOON, "REVIEW", None),
            ("open", NOON, None, None),
        ],
    )


def test_payment_top_n_rankings(spark):
    schema = "txn_id string, account_id string, merchant_id string, event_ts int, amount decimal(18,2), status string"
    rows = [
        ("t1", "three", "b", 5, Decimal("1000.01"), "DECLINED"),
        ("t2", "three", "a", 5, Decimal("1000.01"), "REVIEW"),
        ("t3", "three", None, None, Decimal(5000), "APPROVED"),
        ("t4", "two", "c", 6, Decimal(1000), "DECLINED"),
        ("t5", "two", "d", 7, None, "DECLINED"),
    ]
    rankings = {
        "top_merchants": [("a", 1000.01), ("b", 1000.01), ("c", 1000)],
        "declined_accounts": [("three", 1 / 3)],
        "latest_payments": [
            ("t4", 1000),
            ("t1", 1000.01),
            ("t2", 1000.01),
            ("t3", 5000),
        ],
        "anomalies": [("t1", 1000.01), ("t2", 1000.01)],
    }
    expected = [
        (name, rank, *entry)
        for name in rankings
        for rank, entry in enumerate(rankings[name], start=1)
    ]
    assert_rows(payments.build_top_lists(create_df(spark, schema, rows)), expected)


def test_currency_totals_do_not_mix_currencies(spark):
    daily_rows = [
        ("USD", 2, Decimal("0.10")),
        ("USD", 1, Decimal("0.20")),
        ("EUR", 4, Decimal(7)),
    ]
    totals_df = payments.compute_currency_totals(
        create_df(
            spark,
            "currency string, txn_count long, total_amount decimal(38,2)",
            daily_rows,
        )
    )
    assert_rows(totals_df, [("USD", 3, Decimal("0.30")), ("EUR", 4, 7)])


def test_intervention_success_rate_uses_30_day_lookback(spark):
    window_start = datetime(2025, 6, 1)
    schema = """recommended_action string, outcome_id long, intervention_ts timestamp_ntz,
        retained_after_intervention boolean"""
    calls = [
        (1, window_start, True),
        (2, NOON, False),
        (3, window_start - TICK, True),
        (4, NOON, None),
        (5, None, True),
    ]
    queue_df = create_df(
        spark,
        schema,
        [("CALL", *call) for call in calls] + [("MONITOR", None, None, False)],
    )
    assert_rows(
        app.compute_intervention_success(queue_df, TODAY),
        [("CALL", 5, 5, 2, 1, 50), ("MONITOR", 1, 0, 0, 0, None)],
    )


def test_title_counts_as_completed_at_exactly_90_percent(spark):
    titles = [
        dict(content_id=key, content_type=key, duration_min=minutes)
        for key, minutes in [("film", 10), ("odd", 0)]
    ]
    watch_times = [
        ("film", 540),
        ("film", 539),
        ("film", 9_000),
        ("film", 121),
        ("odd", 60),
        ("unknown", 60),
    ]
    sessions = [
        dict(content_id=key, stream_duration_sec=seconds, subscriber_id="s")
        for key, seconds in watch_times
    ]
    sessions.append({"content_id": "film", "stream_duration_sec": 5})
    engagement_df = media.build_daily_engagement(
        create_df(spark, "watch_events", sessions),
        create_df(spark, "media_titles", titles),
    )
    metrics_df = engagement_df.selectExpr(
        "stream_count",
        "total_watch_min",
        "round(avg_engagement, 12)",
        "completion_rate",
    )
    assert_rows(metrics_df, [(4, 170, 0.75, 0.5), (1, 1, None, None)])


def test_payment_mix_uses_latest_valid_record_per_sale(spark):
    sales = [
        (1, "Cash", 9),
        (1, "cash", 1),
        (2, "Cash", 3),
        (2, "Card", 0),
        (3, None, 4),
    ]
    rows = [
        dict(
            sale_id=key,
            payment_method=method,
            total_amount=amount,
            store_id="s",
            sku="k",
            ingest_ts=NOON + offset * TICK,
        )
        for offset, (key, method, amount) in enumerate(sales)
    ]
    mix_df = stores.compute_payment_mix(
        create_df(
            spark,
            "store_sales",
            [*rows, rows[-1], {**rows[0], "sale_id": 4, "sale_ts": NOON}],
        )
    )
    null_date_rows = [
        ("s", None, None, *row)
        for row in [("cash", 1, 1, 0.125), ("Cash", 1, 3, 0.375), (None, 1, 4, 0.5)]
    ]
    assert_rows(mix_df, [*null_date_rows, ("s", 2025, 6, "Cash", 1, 9, 1)])


def test_recurring_revenue_at_month_boundaries(spark):
    periods = [
        (date(2025, 4, 30), date(2025, 5, 31), 10),
        (date(2025, 5, 1), date(2025, 5, 1), None),
        (date(2025, 5, 31), TODAY, -3),
        (date(2025, 6, 30), None, 5),
        (TODAY, None, 100),
        (date(2025, 5, 2), date(2025, 5, 1), 100),
        (None, None, 100),
    ]
    df = create_df(
        spark,
        "subscriptions",
        [dict(zip(["start_date", "end_date", "monthly_fee"], row)) for row in periods],
    )
    metrics_by_month = {4: (1, 1, 0, 10, 0), 5: (1, 2, 2, -3, 10), 6: (2, 1, 0, 2, 0)}
    expected = [
        (date(2025, month, 1), None, *metrics)
        for month, metrics in metrics_by_month.items()
    ]
    assert_rows(subscriptions.compute_recurring_revenue(df, TODAY), expected)
