"""Reports built from cleaned orders and order lines.

Lines are pre-aggregated by order or product before joining. This avoids a distinct count of orders after the join
and prevents join skew from orders with many lines.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import days_since
from tierhouse.functions.measures import (
    null_to_zero,
    percent,
    safe_divide,
    total,
    widen_decimal,
)
from tierhouse.operators.aggregates import global_aggregate, summarize
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.schema import with_literal_columns, union_all


def _aggregate_order_totals(lines: DataFrame) -> DataFrame:
    return summarize(
        lines,
        ["order_id"],
        _lines="count(*)",
        _units="sum(units)",
        _revenue="sum(line_total)",
    )


def compute_daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate orders, customers, revenue and units by day and channel, excluding orders without lines."""
    return summarize(
        orders.join(_aggregate_order_totals(lines), "order_id"),
        ["order_date", "channel"],
        order_count="count(*)",
        unique_customers="count(DISTINCT customer_id)",
        total_revenue=total("_revenue"),
        total_units_sold="sum(_units)",
        avg_order_value=safe_divide("sum(_revenue)", "count(*)"),
    )


def build_regional_summary(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate daily orders and revenue by customer `region`, excluding orders with no matching customer."""
    return summarize(
        join_dimension(
            orders.join(_aggregate_order_totals(lines), "order_id"),
            customers,
            "customer_id",
            "region",
            how="inner",
        ),
        ["region", "order_date"],
        order_count="count(*)",
        active_customers="count(DISTINCT customer_id)",
        total_revenue=total("_revenue"),
        avg_item_value=safe_divide("sum(_revenue)", "sum(_lines)"),
    )


def compute_product_margins(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units sold, revenue and gross margin for each product with order lines and a cost price."""
    product_sales = summarize(
        lines,
        ["product_id"],
        order_count="count(DISTINCT order_id)",
        total_units_sold="sum(units)",
        total_revenue=total("line_total"),
    )
    margin = widen_decimal("total_revenue - total_units_sold * cost_price")
    sales_with_cost = products.filter(present("cost_price")).join(
        product_sales, "product_id"
    )
    return sales_with_cost.select(
        "*",
        *alias_columns(gross_margin=margin, margin_pct=percent(margin, "total_revenue"))
    )


def compute_lifetime_values(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute order count, spend and recency for every customer, including those with no orders."""
    customer_metrics = summarize(
        orders.join(_aggregate_order_totals(lines), "order_id", "left"),
        ["customer_id"],
        total_orders="count(*)",
        total_spend=total("_revenue"),
        avg_order_value=safe_divide("sum(_revenue)", "count(*)"),
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
        days_since_last_order=days_since("max(order_date)", as_of),
    )
    all_customers = customers.select("customer_id", "loyalty_tier").join(
        customer_metrics, "customer_id", "left"
    )
    return all_customers.fillna(0, ["total_orders"])


def build_dashboard_rollup(daily_sales: DataFrame) -> DataFrame:
    """Roll up the stored output of `compute_daily_sales` into channel totals and a grand total.

    Average order value is computed from sums rather than by averaging daily averages. Distinct customer counts are
    not additive across days, so their sum is reported as `customer_days`.
    """
    aggregations = {
        "total_revenue": null_to_zero(total("total_revenue")),
        "total_orders": null_to_zero("sum(order_count)"),
        "customer_days": null_to_zero("sum(unique_customers)"),
    }
    rollup = union_all(
        [
            with_literal_columns(
                summarize(daily_sales, ["channel"], **aggregations),
                rollup_level="channel",
            ),
            with_literal_columns(
                summarize(daily_sales, **aggregations), rollup_level="total"
            ),
        ]
    )
    derived_columns = alias_columns(
        avg_order_value=safe_divide("total_revenue", "total_orders"),
        revenue_share_pct=percent(
            "total_revenue", global_aggregate(daily_sales, F.sum("total_revenue"))
        ),
    )
    return rollup.select("*", *derived_columns)
