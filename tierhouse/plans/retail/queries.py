"""Retail queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.retail import cleansing, job, orders, sales, supply
from tierhouse.sources.tables import feed, load, load_all
from tierhouse.storage.lake import Lake, published


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.sales(load(spark, data_dir, "lineitem"))


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.orders(load(spark, data_dir, "orders"))


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.clean_order_lines(
        cleansing.get_latest_lines(load(spark, data_dir, "lineitem"))
    )


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.clean_products(load(spark, data_dir, "part"))


def retail_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store sales job and return revenue per product category and month."""
    return job.run_sales(
        Lake.scratch(spark),
        *load_all(spark, data_dir, "lineitem", "part"),
        REPORTING_DATE
    )


def retail_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders job and return order count, customer count and revenue per day and channel."""
    return job.run_orders(
        Lake.scratch(spark),
        feed(spark, data_dir, "orders"),
        feed(spark, data_dir, "lineitem"),
    )


def retail_store_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and distinct products sold per store, with the store's region."""
    suppliers, *geography = load_all(spark, data_dir, "supplier", "nation", "region")
    stores = cleansing.with_region(cleansing.clean_stores(suppliers), *geography)
    return sales.with_store_region(
        sales.summarize_by_store(_load_sales(spark, data_dir)), stores
    )


def retail_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with basket size, active stores and products sold."""
    return sales.summarize_by_day(_load_sales(spark, data_dir))


def retail_product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold and gross margin per product."""
    return orders.compute_product_margins(
        _load_lines(spark, data_dir), _load_products(spark, data_dir)
    )


def retail_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value and recency for every customer."""
    customers = cleansing.customers(load(spark, data_dir, "customer"))
    return orders.compute_lifetime_values(
        _load_orders(spark, data_dir),
        _load_lines(spark, data_dir),
        customers,
        REPORTING_DATE,
    )


def retail_regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, active customers and revenue per customer region."""
    raw_customers, *geography = load_all(
        spark, data_dir, "customer", "nation", "region"
    )
    customers = cleansing.with_region(cleansing.customers(raw_customers), *geography)
    return orders.build_regional_summary(
        _load_orders(spark, data_dir), _load_lines(spark, data_dir), customers
    )


def retail_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals per channel and overall, computed from the stored daily sales table."""
    daily_sales = published(
        job.DAILY_SALES_TABLE,
        orders.compute_daily_sales(
            _load_orders(spark, data_dir), _load_lines(spark, data_dir)
        ),
    )
    return orders.build_dashboard_rollup(daily_sales)


def retail_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and value of returned lines per product category and month."""
    return supply.compute_return_rates(
        load(spark, data_dir, "lineitem"), _load_products(spark, data_dir)
    )


def warehouse_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fulfilment speed, late shipments, returns and rank per warehouse."""
    return supply.compute_warehouse_performance(
        *load_all(spark, data_dir, "lineitem", "orders", "supplier")
    )


def product_demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand and month-over-month growth per product."""
    return supply.compute_demand_growth(
        load(spark, data_dir, "lineitem"), _load_products(spark, data_dir)
    )
