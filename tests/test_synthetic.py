"""Test that synthetic data follows the expected distributions and is deterministic per row key."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, to_multiset, create_df, settings, watched
from tierhouse.operators.cdc import ChangeFeed
from tierhouse.operators.joins import find_orphan_keys
from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.regulatory.transactions import clean_transactions
from tierhouse.plans.synthetic import bank, orders, payments, queries
from tierhouse.sources.tables import load


def assert_shares(values, percentages):
    counts = Counter(values)
    assert set(counts) == set(percentages)
    for value, percentage in percentages.items():
        expected = counts.total() * percentage / 100
        assert abs(counts[value] - expected) <= 4 * math.sqrt(expected), value


def test_payments_match_expected_distributions(spark, medium_data):
    rows = queries.synthetic_payments_job(spark, medium_data).collect()
    row_count = load(spark, medium_data, "core_txns").count()
    assert sorted(row.transaction_id for row in rows) == [
        f"TXN-{number:010d}" for number in range(row_count)
    ]
    assert_shares(
        (row.currency for row in rows), {"USD": 70, "EUR": 15, "GBP": 10, "JPY": 5}
    )
    statuses = {"COMPLETED": 70, "PENDING": 15, "FAILED": 10, "REVERSED": 5}
    assert_shares((row.status for row in rows if row.currency == "EUR"), statuses)
    assert_shares(
        (math.ceil(row.payment_type_id / 5000) for row in rows), {0: 40, 1: 30, 2: 30}
    )
    assert_shares((row.amount // 5000 for row in rows), {0: 50, 1: 50})
    assert_shares(
        (row.transaction_ts < datetime(2025, 7, 2, 12) for row in rows),
        {True: 50, False: 50},
    )


def test_payment_values_are_independent_of_row_count(spark):
    subset_df = payments.payments(spark, 100_000).filter(
        "transaction_id < 'TXN-0000000050'"
    )
    assert_tables_equal(subset_df, payments.payments(spark, 50))


def test_scale_out_preserves_join_cardinality(spark, lake):
    orders_df = create_df(spark, "orders", [{"o_orderkey": key} for key in (1, 11, -1)])
    lines_df = create_df(
        spark, "lineitem", [{"l_orderkey": key} for key in (1, 1, 11, 99)]
    )
    result_df = orders.scale_out(lake, orders_df, lines_df, factor=12).select(
        "order_id", "line_count"
    )
    joined_df = lake.read("scaled_orders").join(
        lake.read("scaled_order_lines"), F.expr("o_orderkey = l_orderkey"), "left"
    )
    expected_df = joined_df.groupBy("o_orderkey").agg(F.count("l_orderkey"))
    assert to_multiset(result_df) == to_multiset(expected_df)
    assert to_multiset(result_df, "line_count") == {(2,): 12, (1,): 12, (0,): 12}


def test_scale_out_shuffles_one_line_count_row_per_ten_copies(spark, lake):
    orders_df = create_df(
        spark, "orders", [{"o_orderkey": key} for key in [*range(199), None]]
    )
    lines_df = create_df(
        spark, "lineitem", [{"l_orderkey": key} for key in [*range(199), None]]
    )
    result_df = orders.scale_out(lake, orders_df, lines_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), watched(
        spark
    ) as metrics:
        assert to_multiset(result_df, "line_count") == {(1,): 1_990, (0,): 10}
    assert metrics.rows_shuffled <= 2_000 + 2 * 200


def test_dirty_lines_contain_only_the_labeled_defect(spark, medium_data):
    orders_df = load(spark, medium_data, "orders")
    lines_df = queries.synthetic_dirty_lines(spark, medium_data)
    assert_tables_equal(lines_df, orders.generate_dirty_lines(orders_df.repartition(5)))
    rows = lines_df.join(orders_df, lines_df.order_id == orders_df.o_orderkey).collect()
    originals = [row for row in rows if row.copy_no == 1]
    defects = {"outlier": 1, "negative": 1, "null_customer": 2, "late": 2, "none": 94}
    assert_shares((row.defect for row in originals), defects)
    assert_shares(
        Counter(row.order_id for row in originals).values(),
        dict.fromkeys(range(1, 6), 20),
    )
    assert_shares((row.copy_no for row in rows), {1: 99, 2: 1})
    for row in rows:
        days_before_order = (row.o_orderdate - row.event_ts).days
        base_total = row.line_total
        if row.defect == "outlier":
            base_total /= 50
        assert (row.customer_id is None) == (row.defect == "null_customer")
        assert (
            30 <= days_before_order <= 90
            if row.defect == "late"
            else days_before_order == 0
        )
        assert (
            base_total == Decimal("-99.99")
            if row.defect == "negative"
            else 1 <= base_total < 1000
        )


def test_null_order_date_yields_null_event_timestamp(spark):
    lines = orders.generate_dirty_lines(
        create_df(spark, "orders", [{"o_orderkey": key} for key in range(200)])
    ).collect()
    assert "late" in {row.defect for row in lines} and {
        row.event_ts for row in lines
    } == {None}


def test_applying_cdc_feed_retains_non_deleted_orders(spark, medium_data):
    changes_df = queries.synthetic_order_changes(spark, medium_data)
    change_counts = Counter(row.change_type for row in changes_df.collect())
    assert_shares(
        change_counts.elements(),
        {"INSERT": 100 / 1.05, "UPDATE": 4 / 1.05, "DELETE": 1 / 1.05},
    )
    feed = ChangeFeed(
        ["o_orderkey"],
        "change_no",
        ["o_totalprice"],
        delete_when="change_type = 'DELETE'",
    )
    assert (
        feed.current(changes_df).count()
        == load(spark, medium_data, "orders").count() - change_counts["DELETE"]
    )


def test_generated_transactions_pass_validation(spark, medium_data):
    generated_df = queries.synthetic_bank_transactions(spark, medium_data)
    assert (
        clean_transactions(generated_df, REPORTING_DATE)
        .select("transaction_id")
        .distinct()
        .count()
        == generated_df.count()
        > 0
    )
    assert find_orphan_keys(
        generated_df, load(spark, medium_data, "bank_customers"), "customer_id"
    ).isEmpty()


def test_generated_transactions_match_ledger_distribution(spark):
    def make_rows(transaction_type, amount, count):
        return [
            dict(
                transaction_type=transaction_type,
                amount=amount,
                channel="c",
                status="s",
                currency_code="EUR",
            )
        ] * count

    ledger_df = create_df(
        spark,
        "core_txns",
        make_rows("small", 4, 3) + make_rows("large", 900, 1) + make_rows("void", 0, 9),
    )
    profiles = bank.get_top_profiles(ledger_df)
    accounts_df = spark.range(1_000).selectExpr("string(id) AS account_id")
    generated_df = bank.transactions(accounts_df, profiles, REPORTING_DATE)
    assert_shares(
        (row.transaction_type for row in generated_df.collect()),
        {"small": 75, "large": 25},
    )
    means_df = generated_df.groupBy("transaction_type").agg(
        F.avg("amount").cast("double")
    )
    assert dict(means_df.collect()) == pytest.approx(
        {"small": 4, "large": 900}, rel=0.08
    )
    assert bank.transactions(accounts_df, [], REPORTING_DATE).isEmpty()


def test_skewed_keys_follow_power_law_with_non_contiguous_parent_keys(spark, lake):
    def generate_lines(num_partitions, num_products=2):
        key_ranges = (
            spark.range(0, 4_000, numPartitions=num_partitions),
            spark.range(-10, 21, 10),
            spark.range(num_products),
        )
        parent_dfs = [
            df.toDF(key)
            for df, key in zip(key_ranges, ["o_orderkey", "c_custkey", "p_partkey"])
        ]
        return sorted(
            orders.publish_skewed_orders(lake, *parent_dfs, REPORTING_DATE).collect()
        )

    rows = generate_lines(1)
    assert_shares(
        (row.customer_id for row in rows if row.line_no == 1),
        {-10: 6.25, 0: 18.75, 10: 31.25, 20: 43.75},
    )
    assert_shares((row.product_id for row in rows), {0: 25, 1: 75})
    assert_shares(
        (row.quantity for row in rows if row.product_id == 0),
        dict.fromkeys(range(1, 5), 25),
    )
    assert_shares(
        Counter((row.order_id, row.customer_id) for row in rows).values(),
        dict.fromkeys(range(1, 6), 20),
    )
    assert (
        lake.read("bronze_skewed_orders").filter("_batch_id IS NOT NULL").count()
        == 4_000
    )
    assert generate_lines(7) == rows and generate_lines(1, num_products=0) == []


def test_sample_is_uniform_and_deterministic(spark, medium_data):
    sample_df = queries.repeatable_sample(spark, medium_data)
    orders_df = load(spark, medium_data, "orders")
    assert_tables_equal(
        sample_df, queries.repeatable_sample(spark, medium_data).intersect(orders_df)
    )
    sample_counts = dict(sample_df.groupBy("o_orderstatus").count().collect())
    for status, row_count in orders_df.groupBy("o_orderstatus").count().collect():
        assert (
            abs(sample_counts[status] - row_count / 100)
            <= 0.5 * math.sqrt(row_count) + 1
        )
