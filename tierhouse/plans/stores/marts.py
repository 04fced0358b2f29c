"""Data quality rules and revenue marts for the latest version of each store sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import truncate_to_day
from tierhouse.functions.measures import mean, safe_divide, total
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.quality import Rule

SALE_RULES = [
    Rule("amount_not_negative", "total_amount IS NULL OR total_amount >= 0"),
    Rule("price_not_negative", "unit_price IS NULL OR unit_price >= 0"),
    Rule("known_status", "status IN ('COMPLETED', 'PENDING', 'RETURNED')"),
]
LOYALTY_KEYS = ["order_date", "store_id", "loyalty_tier"]


def with_order_date(sales: DataFrame) -> DataFrame:
    return sales.withColumn("order_date", truncate_to_day("sale_ts"))


def compute_daily_loyalty_revenue(current_sales: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, average basket value and units by `order_date`, store and loyalty tier."""
    return summarize(
        current_sales,
        LOYALTY_KEYS,
        order_count="count(*)",
        total_revenue=total("total_amount"),
        avg_basket=mean("total_amount"),
        total_units="sum(quantity)",
    )


def compute_payment_mix(sales: DataFrame) -> DataFrame:
    """Compute revenue by store, month and payment method, with each method's share of monthly store revenue.

    Sales are deduplicated to the latest version that has a store, a SKU and a positive amount.
    """
    valid_sales = sales.filter(present("store_id", "sku") & (F.col("total_amount") > 0))
    revenue_by_method = summarize(
        keep_latest(valid_sales, ["sale_id"], ["ingest_ts"]),
        [
            "store_id",
            *alias_columns(txn_year="year(sale_ts)", txn_month="month(sale_ts)"),
            "payment_method",
        ],
        txn_count="count(*)",
        total_revenue=total("total_amount"),
    )
    monthly_revenue = F.sum("total_revenue").over(
        Window.partitionBy("store_id", "txn_year", "txn_month")
    )
    return revenue_by_method.withColumn(
        "revenue_share", safe_divide("total_revenue", monthly_revenue)
    )
