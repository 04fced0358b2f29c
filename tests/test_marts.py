"""Tests for data marts, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import assert_rows, create_df
from tierhouse.plans.claims import job as claims_job
from tierhouse.plans.claims import marts as claims
from tierhouse.plans.customer360 import marts as customer360
from tierhouse.plans.products import job as products
from tierhouse.plans.products.journal import get_current_listings
from tierhouse.plans.retail import cleansing, supply
from tierhouse.plans.statements import ledger
from tierhouse.plans.statements.marts import compute_velocity_flags
from tierhouse.plans.trading import desks
from tierhouse.plans.trading import marts as trading
from tierhouse.sources.files import Feed

DAY = date(2024, 3, 10)
MIDNIGHT = datetime(2024, 3, 10)


def test_claim_metrics_and_anomaly_flags(spark, lake):
    def make_claim(
        claim_id, member_id, provider_id="p1", amount=10, days_to_file=90, denied=None
    ):
        return (
            claim_id,
            member_id,
            provider_id,
            None,
            DAY,
            DAY + timedelta(days_to_file),
            Decimal(amount),
            denied,
        )

    normal = [make_claim(f"usual{number}", f"m{number}") for number in range(17)]
    anomalous = [
        make_claim("twin1", "t", denied=True),
        make_claim("twin2", "t"),
        make_claim("late", "l", days_to_file=91),
    ]
    other_claims = [
        make_claim("huge", "h", "p2", 1_000),
        make_claim("alone", "a", "p3"),
        make_claim("stray", "s", "unknown"),
    ]
    providers_df = create_df(
        spark, claims.PROVIDER_SCHEMA, [("p1", None), ("p2", None), ("p3", "Dental")]
    )
    metrics_df = claims_job.run(
        lake,
        create_df(spark, claims.CLAIM_SCHEMA, normal + anomalous + other_claims),
        providers_df,
    )
    assert_rows(
        metrics_df.select(
            "provider_id",
            "denial_rate",
            "duplicate_claim_count",
            "claims_per_member",
            "anomaly_flag",
        ),
        [
            ("p1", 0.05, 2, 20 / 19, False),
            ("p2", 0, 0, 1, True),
            ("p3", 0, 0, 1, False),
        ],
    )
    flags_df = claims.anomalies(lake.read("silver_claims")).select(
        "claim_id", "is_outlier", "is_duplicate", "is_late"
    )
    duplicates = [("twin1", False, True, False), ("twin2", False, True, False)]
    assert_rows(
        flags_df,
        [*duplicates, ("huge", True, False, False), ("late", False, False, True)],
    )
    assert_rows(
        lake.read("gold_monthly_claims").select("specialty", "total_claims"),
        [(None, 21), ("Dental", 1)],
    )


def test_desk_volume_across_dst_transition(spark, lake):
    local_hours = [
        ("America/New_York", 1.5),
        ("America/New_York", 2.5),
        ("America/New_York", 3.5),
        ("Asia/Tokyo", 1),
    ]
    trades = [
        (None, zone, MIDNIGHT + timedelta(hours=hour), Decimal(2))
        for zone, hour in local_hours
    ]
    trades_df = create_df(
        spark, desks.TRADE_SCHEMA, [*trades, (None, "UTC", None, Decimal(1))]
    )
    volume_df = desks.run(
        lake,
        Feed(spark, lake.path("landing"), desks.TRADE_SCHEMA, "json").land(trades_df),
    )
    new_york_row = (
        "America/New_York",
        DAY,
        3,
        6,
        datetime(2024, 3, 10, 6, 30),
        datetime(2024, 3, 10, 7, 30),
        2,
    )
    assert_rows(
        volume_df,
        [
            new_york_row,
            (
                "Asia/Tokyo",
                DAY,
                1,
                2,
                datetime(2024, 3, 9, 16),
                datetime(2024, 3, 9, 16),
                1,
            ),
        ],
    )


def test_trading_summary_uses_segment_as_of_trade_time(spark):
    noon = MIDNIGHT + timedelta(hours=12)
    versions = [("c", MIDNIGHT, noon, None), ("c", noon, None, "Private")]
    schema = "customer_id string, start_at timestamp_ntz, end_at timestamp_ntz, customer_segment string"
    trades = [
        ("c", "s", MIDNIGHT),
        ("c", "s", noon),
        ("c", "s", datetime(2020, 1, 1)),
        ("c", "unknown", noon),
    ]
    trades_df = create_df(
        spark, "customer_id string, security_id string, trade_ts timestamp_ntz", trades
    )
    securities_df = create_df(
        spark, "security_id string, asset_class string", [("s", "Bond")]
    )
    history_df = create_df(spark, schema, versions)
    summary_df = trading.build_trading_summary(
        trades_df.selectExpr("*", "1.5 AS amount"), securities_df, history_df
    )
    assert_rows(
        summary_df,
        [(DAY, segment, "Bond", 1, 1, Decimal("1.5")) for segment in (None, "Private")],
    )


def test_portfolio_sums_preserve_decimal_precision(spark):
    large = Decimal("123456789012345678.0000000001")
    tiny = Decimal("0.0000000001")
    holdings = [
        (1, DAY, large, tiny),
        (1, DAY, tiny, -tiny),
        (1, DAY, None, tiny),
        (2, DAY, tiny, tiny),
    ]
    schema = "account_key int, as_of_date date, market_value decimal(38,10), cost_basis decimal(38,10)"
    accounts_df = create_df(
        spark, "account_key int, account_name string", [(1, "first")]
    )
    summary_df = trading.build_portfolio_summary(
        create_df(spark, schema, holdings), accounts_df
    )
    assert_rows(
        summary_df,
        [(1, date(2024, 3, 1), "first", 2, large + tiny, 0, large + tiny, None)],
    )


def make_line_item(days, **overrides):
    return {
        "l_orderkey": 1,
        "l_shipdate": None if days is None else MIDNIGHT + timedelta(days),
        **overrides,
    }


def test_invalid_correction_drops_order_line_but_keeps_sale(spark):
    base_fields = {"l_linenumber": 1, "l_partkey": 7, "l_quantity": 2.9}
    lines_df = create_df(
        spark,
        "lineitem",
        [
            make_line_item(None, l_extendedprice=1.005, **base_fields),
            make_line_item(1, l_extendedprice=-1.0, **base_fields),
        ],
    )
    assert_rows(
        cleansing.sales(lines_df).select("txn_date", "amount"),
        [(None, Decimal("1.01"))],
    )
    assert_rows(cleansing.clean_order_lines(cleansing.get_latest_lines(lines_df)), [])


def test_warehouse_performance_uses_exact_medians_and_ranks_ties_equally(spark):
    days_to_ship = {1: [1, 1, 4, 10, -1, None], 2: [4], 3: [9]}
    lines_df = create_df(
        spark,
        "lineitem",
        [
            make_line_item(days, l_suppkey=key)
            for key in days_to_ship
            for days in days_to_ship[key]
        ],
    )
    orders_df = create_df(
        spark,
        "orders",
        [{"o_orderkey": 1, "o_orderdate": MIDNIGHT + timedelta(hours=23)}],
    )
    performance_df = supply.compute_warehouse_performance(
        lines_df,
        orders_df,
        create_df(spark, "supplier", [{"s_suppkey": key} for key in days_to_ship]),
    )
    metrics_df = performance_df.select(
        "warehouse_id",
        "median_fulfillment_days",
        "sla_breach_count",
        "performance_rank",
    )
    assert_rows(metrics_df, [(1, 2.5, 1, 1), (2, 4, 0, 1), (3, 9, 1, 3)])


def test_stockout_risk_uses_average_daily_demand(spark):
    stock = [(1, 6, 10), (2, 3, 10), (3, 10, 10), (4, None, 10)]
    inventory_df = create_df(
        spark, "product_id bigint, quantity_on_hand int, reorder_point int", stock
    )
    demand = [
        make_line_item(0, l_partkey=1, l_quantity=20.0),
        make_line_item(9, l_quantity=1.0),
        make_line_item(50, l_quantity=float("nan")),
    ]
    assert_rows(
        supply.compute_stockout_risk(
            inventory_df, create_df(spark, "lineitem", demand)
        ),
        [(1, 6, 2, 3), (2, 3, 0, None)],
    )


def test_mean_sentiment_at_threshold_is_not_scored_as_below_it(spark):
    txn = {
        "transaction_id": "t",
        "customer_id": "c",
        "amount": Decimal("0.005"),
        "transaction_ts": MIDNIGHT,
    }
    note = {
        "customer_id": "c",
        "note_text": "",
        "intent_label": "complaint",
        "sentiment_label": "mixed",
    }
    txns_df = customer360.clean_transactions(create_df(spark, "core_txns", [txn] * 2))
    features_df = customer360.build_customer_features(
        txns_df, create_df(spark, "crm_notes", [note] * 7), DAY + timedelta(120)
    )
    risk_df = customer360.score_churn_risk(
        features_df, create_df(spark, "bank_customers", [{"customer_id": "c"}])
    )
    metrics_df = risk_df.select(
        "txn_count", "total_amount", "churn_score", "churn_risk_tier"
    )
    assert_rows(metrics_df, [(1, Decimal("0.02"), 22 + 25 + 5 + 10, "MEDIUM")])


def test_velocity_flag_thresholds_are_exclusive(spark):
    debits = {
        "wires": [8500, 8500, 55, 65, 70, 80, 90],
        "gifts": [3200, 2400, 120, 85],
        "exact": [3, 0, 0],
    }
    lines = [
        {
            "transaction_id": f"{customer_id}{number}",
            "customer_id": customer_id,
            "amount": f"-{amount}",
        }
        for customer_id, amounts in debits.items()
        for number, amount in enumerate(amounts)
    ]
    parsed_df = ledger.parse_lines(
        create_df(spark, "ledger_rows", lines).fillna(
            {"account_id": "a", "txn_type": "DEBIT"}
        )
    )
    flagged_df = compute_velocity_flags(ledger.transactions(parsed_df)).filter(
        "velocity_flag != 'NORMAL'"
    )
    assert_rows(
        flagged_df.select("abs_amount", "velocity_flag"),
        [(8500, "HIGH")] * 2 + [(3200, "MEDIUM"), (3, "MEDIUM")],
    )


def create_journal_df(spark, *changes):
    columns = ["change_seq", "op", "product_id", "category"]
    backdated_rows = [
        dict(zip(columns, change), change_ts=MIDNIGHT - timedelta(change[0]))
        for change in changes
    ]
    return create_df(spark, "product_journal", backdated_rows)


def test_product_changes_are_applied_in_sequence_order(spark, lake):
    first_batch = [
        (1, "I", "kept", "old"),
        (2, "I", "gone", "old"),
        (3, "U", "kept", "new"),
        (4, "D", "gone", "old"),
    ]
    products.capture_changes(lake, create_journal_df(spark, *first_batch))
    second_batch_df = create_journal_df(
        spark,
        first_batch[1],
        (5, "D", "unknown", None),
        (6, "U", "added", None),
        (7, "?", "kept", "junk"),
    )
    current_df = products.capture_changes(lake, second_batch_df)
    assert_rows(
        current_df.select("product_id", "category"), [("kept", "new"), ("added", None)]
    )


def test_product_is_listed_under_each_category_since_last_truncate(spark):
    changes = [
        (1, "I", "p", "old"),
        (2, "T", None, None),
        (3, "U", "p", "a"),
        (4, "U", "p", "b"),
        (5, "I", "q", None),
    ]
    assert_rows(
        get_current_listings(create_journal_df(spark, *changes)).select(
            "category", "product_id"
        ),
        [("a", "p"), ("b", "p")],
    )
