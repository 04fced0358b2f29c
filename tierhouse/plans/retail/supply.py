"""Fulfillment, demand and inventory metrics. Each raw order line counts as a shipment, so duplicates are kept."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import truncate_to_day, truncate_to_month
from tierhouse.functions.measures import (
    round_to_cents,
    is_finite,
    null_to_zero,
    safe_divide,
    share,
    total,
    sum_if,
)
from tierhouse.operators.aggregates import global_aggregate, summarize
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.windows import GroupWindows
from tierhouse.session import materialize

PROMISED_DAYS = 5
IS_RETURNED = "l_returnflag = 'R'"
IS_VALID_DEMAND = "l_quantity > 0 AND l_quantity < 1e9 AND l_extendedprice > 0 AND l_extendedprice < 1e9"


def compute_warehouse_performance(
    order_lines: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute fulfillment time, SLA breaches and return rate per warehouse, ranked by fastest average fulfillment.

    Shipments are pre-aggregated by warehouse and fulfillment days, so the exact median needs only the counts.
    """
    order_dates = orders.select(
        alias_columns(
            l_orderkey="o_orderkey", ordered_on=truncate_to_day("o_orderdate")
        )
    )
    shipments = join_dimension(
        order_lines, order_dates, "l_orderkey", "ordered_on", how="inner"
    ).select(
        alias_columns(
            warehouse_id="l_suppkey",
            days=F.datediff(truncate_to_day("l_shipdate"), "ordered_on"),
            returned=IS_RETURNED,
        )
    )
    histogram = summarize(
        shipments.filter("days >= 0"),
        ["warehouse_id", "days"],
        _shipments="count(*)",
        _returns="count_if(returned)",
    )
    breach_count = f"sum(if(days > {PROMISED_DAYS}, _shipments, 0))"
    metrics = summarize(
        histogram,
        ["warehouse_id"],
        shipments="sum(_shipments)",
        avg_fulfillment_days=safe_divide("sum(days * _shipments)", "sum(_shipments)"),
        median_fulfillment_days="percentile(days, 0.5, _shipments)",
        sla_breach_count=breach_count,
        sla_breach_rate=safe_divide(breach_count, "sum(_shipments)"),
        return_rate=safe_divide("sum(_returns)", "sum(_shipments)"),
    )
    warehouses = suppliers.select(
        alias_columns(warehouse_id="s_suppkey", warehouse_name="s_name")
    )
    global_window = GroupWindows.over(
        materialize(warehouses.join(metrics, "warehouse_id")), []
    )
    ranked = (
        global_window.ordered_by("avg_fulfillment_days").rank("performance_rank").rows()
    )
    return ranked.withColumn("performance_rank", F.col("performance_rank").cast("int"))


def compute_demand_growth(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly demand per product and revenue growth over the previous calendar month.

    Each window partition holds only one row per month.
    """
    monthly_demand = summarize(
        order_lines.filter(IS_VALID_DEMAND).filter(present("l_shipdate")),
        alias_columns(
            product_id="l_partkey", demand_month=truncate_to_month("l_shipdate")
        ),
        total_orders="count(DISTINCT l_orderkey)",
        total_quantity=total(round_to_cents("l_quantity", 12)),
        total_revenue=total(round_to_cents("l_extendedprice", 12)),
    )
    product_window = Window.partitionBy("product_id").orderBy("demand_month")
    is_consecutive_month = F.lag("demand_month").over(product_window) == F.add_months(
        "demand_month", -1
    )
    prior_revenue = F.when(
        is_consecutive_month, F.lag("total_revenue").over(product_window)
    )
    with_growth = monthly_demand.withColumn(
        "mom_growth", safe_divide(F.col("total_revenue") - prior_revenue, prior_revenue)
    )
    grain = ["product_id", "demand_month"]
    return with_growth.join(products, "product_id").select(
        *grain, "category", *with_growth.drop(*grain).columns
    )


def compute_return_rates(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute shipped and returned line counts, return rate and returned value per category and month."""
    shipments = (
        order_lines.filter(IS_VALID_DEMAND)
        .filter(present("l_shipdate"))
        .withColumnRenamed("l_partkey", "product_id")
    )
    return summarize(
        join_dimension(shipments, products, "product_id", "category", how="inner"),
        ["category", truncate_to_month("l_shipdate").alias("ship_month")],
        shipped_lines="count(*)",
        returned_lines=f"count_if({IS_RETURNED})",
        return_rate=share(IS_RETURNED),
        returned_value=null_to_zero(
            sum_if(IS_RETURNED, round_to_cents("l_extendedprice", 12))
        ),
    )


def compute_stockout_risk(inventory: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Estimate days of inventory remaining for products whose `quantity_on_hand` is below their `reorder_point`.

    Daily demand is averaged over the date range from the first to the last shipment across all products.
    """
    shipments = order_lines.filter(
        present("l_shipdate") & (F.col("l_quantity") > 0) & is_finite("l_quantity")
    )
    period_days = global_aggregate(
        shipments,
        F.datediff(
            truncate_to_day("max(l_shipdate)"), truncate_to_day("min(l_shipdate)")
        )
        + 1,
    )
    demand = summarize(
        shipments, alias_columns(product_id="l_partkey"), _units="sum(l_quantity)"
    )
    low_stock = inventory.filter("quantity_on_hand < reorder_point").join(
        demand, "product_id", "left"
    )
    daily_demand = low_stock.select(
        "product_id",
        "quantity_on_hand",
        null_to_zero(F.col("_units") / period_days).alias("avg_daily_demand"),
    )
    return daily_demand.withColumn(
        "days_of_inventory_remaining",
        safe_divide("quantity_on_hand", "avg_daily_demand"),
    )
