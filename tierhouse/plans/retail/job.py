"""Batch jobs for store sales and orders."""

from datetime import date

from pyspark.sql import DataFrame

from tierhouse.operators.joins import join_dimension
from tierhouse.operators.quality import compute_rule_metrics
from tierhouse.operators.reconcile import Layer, assert_expectations, validate_layers
from tierhouse.operators.schema import union_all, with_lineage
from tierhouse.plans.retail import cleansing, orders, sales
from tierhouse.session import run_in_parallel, materialize
from tierhouse.sources.files import Feed, with_file_lineage
from tierhouse.storage.lake import Lake

DAILY_SALES_TABLE = "gold_daily_sales"


def run_sales(lake: Lake, lines: DataFrame, parts: DataFrame, as_of: date) -> DataFrame:
    """Rebuild and reconcile the bronze, silver and gold sales tables, and return monthly revenue per category."""
    products = cleansing.clean_products(parts)
    enriched = join_dimension(
        lines,
        products.withColumnRenamed("product_id", "l_partkey"),
        "l_partkey",
        "category",
    )
    raw_sales = lake.publish(
        "bronze_sales", with_lineage(enriched, "point_of_sale", as_of)
    )
    cleaned_sales = lake.publish("silver_sales", cleansing.sales(raw_sales, "category"))
    category_sales, store_sales, daily_revenue = lake.publish_all(
        gold_category_sales=sales.summarize_by_category(cleaned_sales),
        gold_store_sales=sales.summarize_by_store(cleaned_sales),
        gold_daily_revenue=sales.summarize_by_day(cleaned_sales),
    )
    bronze_metrics, silver_metrics, *gold_metrics = validate_layers(
        lake,
        "sales",
        bronze=Layer(raw_sales),
        silver=Layer(cleaned_sales, ["order_id", "line_no"], "amount"),
        categories=Layer(category_sales, amount="total_revenue"),
        stores=Layer(store_sales, amount="total_revenue"),
        days=Layer(daily_revenue, amount="daily_revenue"),
    )
    assert_expectations(
        cleaning_adds_no_rows=silver_metrics.row_count <= bronze_metrics.row_count,
        each_sale_is_stored_once=silver_metrics.duplicate_keys
        == silver_metrics.null_keys
        == 0,
        every_report_adds_up_to_the_sales=all(
            metrics.amount_delta == 0 for metrics in gold_metrics
        ),
    )
    return category_sales


def run_orders(lake: Lake, order_files: Feed, line_files: Feed) -> DataFrame:
    """Rebuild the bronze and silver tables from the landing directories, and return daily sales per channel."""
    raw_orders, raw_lines = lake.publish_all(
        bronze_orders=with_file_lineage(order_files.read()),
        bronze_order_lines=with_file_lineage(line_files.read()),
    )
    # An `Observation` would collect counts without materializing, but in Spark 4.1 it breaks later model scoring in the session.
    latest_lines = materialize(cleansing.get_latest_lines(raw_lines))
    rule_metrics = [
        compute_rule_metrics(raw_orders, cleansing.ORDER_RULES),
        compute_rule_metrics(latest_lines, cleansing.LINE_RULES),
    ]

    def publish_sales() -> DataFrame:
        silver_dfs = lake.publish_all(
            silver_orders=cleansing.orders(raw_orders),
            silver_order_lines=cleansing.clean_order_lines(latest_lines),
        )
        return lake.publish(
            DAILY_SALES_TABLE,
            orders.compute_daily_sales(*silver_dfs),
            cluster_by=["order_date", "channel"],
        )

    daily_sales, _ = run_in_parallel(
        lake.spark,
        publish_sales,
        lambda: lake.publish("order_rule_metrics", union_all(rule_metrics)),
    )
    return daily_sales
