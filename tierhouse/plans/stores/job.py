"""Incremental batch job for store sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import truncate_to_day
from tierhouse.operators.joins import semi_join
from tierhouse.operators.quality import get_accepted_rows, compute_rule_metrics
from tierhouse.operators.reconcile import Layer, assert_expectations, validate_layers
from tierhouse.plans.stores import marts
from tierhouse.session import run_in_parallel
from tierhouse.storage.lake import Lake
from tierhouse.storage.layout import build_isin_filter, build_range_filter
from tierhouse.streaming.sinks import upsert_latest

RAW_TABLE = "bronze_store_sales"
CURRENT_TABLE = "silver_store_sales"
DAILY_TABLE = "gold_daily_loyalty_revenue"
METRICS_TABLE = "store_sale_rule_metrics"


def run(lake: Lake, sales: DataFrame) -> DataFrame:
    """Ingest a batch of `sales`, overwrite the affected days, and return the full daily revenue table.

    Each stage is idempotent, so rerunning a batch either changes nothing or completes an interrupted run.
    """
    raw_table, current_table, daily_table = map(
        lake.table, (RAW_TABLE, CURRENT_TABLE, DAILY_TABLE)
    )
    batch_df = marts.with_order_date(sales).withColumn(
        "ingest_date", truncate_to_day("ingest_ts")
    )
    new_df = (
        batch_df.exceptAll(
            raw_table.read().filter(build_isin_filter(batch_df, "ingest_date"))
        )
        if raw_table.exists()
        else batch_df
    )
    valid_df = get_accepted_rows(batch_df, marts.SALE_RULES).drop("ingest_date")
    run_in_parallel(
        lake.spark,
        lambda: raw_table.append(new_df),
        lambda: upsert_latest(current_table, valid_df, ["sale_id"], ["ingest_ts"]),
        lambda: lake.publish(
            METRICS_TABLE, compute_rule_metrics(batch_df, marts.SALE_RULES)
        ),
    )
    date_filter = (
        _affected_days_filter(raw_table.read(), valid_df)
        if daily_table.exists()
        else F.lit(True)
    )
    daily_table.replace_days(
        "order_date",
        date_filter,
        marts.compute_daily_loyalty_revenue(current_table.read()),
    )
    _validate(
        lake,
        *(
            table.read().filter(date_filter)
            for table in (raw_table, current_table, daily_table)
        )
    )
    return daily_table.read()


def _affected_days_filter(raw_df: DataFrame, batch_df: DataFrame) -> Column:
    """Build a filter on the order dates of all versions of the batch's sales, as a correction can change the date."""
    return build_isin_filter(
        semi_join(
            raw_df.filter(build_range_filter(batch_df, "sale_id")),
            batch_df,
            ["sale_id"],
        ),
        "order_date",
    )


def _validate(
    lake: Lake, raw_df: DataFrame, current_df: DataFrame, daily_df: DataFrame
) -> None:
    layers = {
        "bronze": Layer(raw_df, amount="total_amount"),
        "silver": Layer(current_df, ["sale_id"], "total_amount"),
        "gold": Layer(daily_df, marts.LOYALTY_KEYS, "total_revenue"),
    }
    (bronze, silver, gold), rule_metrics = run_in_parallel(
        lake.spark,
        lambda: validate_layers(lake, "store_sales", **layers),
        lambda: compute_rule_metrics(current_df, marts.SALE_RULES).collect(),
    )
    assert_expectations(
        each_sale_is_stored_once=silver.duplicate_keys == 0
        and silver.row_count <= bronze.row_count,
        no_current_sale_breaks_a_rule=not any(
            metric.failed_rows for metric in rule_metrics
        ),
        each_day_store_and_tier_has_one_row=gold.duplicate_keys == 0,
        daily_revenue_adds_up_to_the_sales=gold.amount_delta == 0,
    )
