"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tests.support import settings, watched
from tierhouse.operators.history import join_as_of
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.reconcile import reconcile
from tierhouse.plans.payments.marts import current_payments
from tierhouse.plans.regulatory import job as regulatory
from tierhouse.plans.regulatory.queries import regulatory_fact
from tierhouse.plans.retail.queries import retail_daily_revenue
from tierhouse.plans.risk.queries import risk_by_merchant
from tierhouse.sources.tables import load
from tierhouse.storage.layout import (
    get_partition_filters,
    get_query_plan,
    get_pushed_filters,
)

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_deduplication_filters_prunes_and_limits_before_shuffle(spark, small_data):
    revenue_df = retail_daily_revenue(spark, small_data)
    assert (
        "GreaterThanOrEqual(l_extendedprice,0.005)" in get_pushed_filters(revenue_df)[0]
    )
    assert "l_returnflag" not in get_query_plan(revenue_df)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_query_plan(revenue_df, "simple"),
    )


def test_join_reuses_deduplication_shuffle(spark, small_data):
    events_df = load(spark, small_data, "payment_events")
    payment_dfs = (
        current_payments(events_df.filter(f"currency = '{code}'"))
        for code in ("USD", "EUR")
    )
    assert (
        get_query_plan(reconcile(*payment_dfs, ["txn_id"], ["amount"]), "simple").count(
            "Exchange"
        )
        == 2
    )


def test_fact_table_is_written_in_one_scan_and_pruned_by_month(spark, lake, small_data):
    with watched(spark) as activity:
        facts_df = regulatory_fact(spark, small_data)
    [write_plan] = [plan for plan in activity.plans if "core_txns" in plan]
    assert (
        write_plan.count("core_txns.parquet") == 1
        and "rangepartitioning" not in write_plan
    )
    with watched(spark) as activity:
        regulatory.publish_facts(lake, facts_df)
    assert activity.rows_read == activity.rows_written == facts_df.count()
    march_df = lake.read(regulatory.FACT_TABLE).filter(
        "posting_month_start = '2025-03-01' AND account_id = 'a'"
    )
    assert (
        "2025-03-01" in get_partition_filters(march_df)[0]
        and "EqualTo(account_id,a)" in get_pushed_filters(march_df)[0]
    )


def test_dimensions_are_broadcast_only_below_threshold(spark, small_data):
    assert "BroadcastHashJoin" in get_query_plan(risk_by_merchant(spark, small_data))
    with settings(spark, NO_AUTO_BROADCAST):
        assert "Broadcast" not in get_query_plan(risk_by_merchant(spark, small_data))


@pytest.mark.parametrize("at_time", [False, True], ids=["lookup", "point in time"])
def test_skew_join_is_optimized_when_followed_by_group_by_on_join_key(spark, at_time):
    facts_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS owner", "xxhash64(id) AS x"
    )
    owners_df = spark.range(200_000).selectExpr(
        "id AS owner", "id % 3 AS tier", "-id AS start_at", "id AS end_at"
    )
    joined_df = (
        join_as_of(facts_df, owners_df, "owner", "x", ["tier"])
        if at_time
        else join_dimension(facts_df, owners_df, "owner", "tier")
    )
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_AUTO_BROADCAST | skew_conf):
        aggregated_df = joined_df.groupBy("owner", "tier").max("x")
        assert len(aggregated_df.collect()) == 50_000
        assert "skew=true" in get_query_plan(aggregated_df, "simple")
