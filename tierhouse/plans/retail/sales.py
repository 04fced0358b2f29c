"""Retail sales aggregations by category, store and day."""

from pyspark.sql import Column, DataFrame

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.measures import mean, null_to_zero, total, sum_if
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import join_dimension
from tierhouse.plans.retail.cleansing import UNKNOWN

IS_HIGH_VALUE = "amount >= 500"


def _month_columns() -> list[Column]:
    return alias_columns(txn_year="year(txn_date)", txn_month="month(txn_date)")


def _volume_aggregates() -> dict[str, Column | str]:
    return {
        "txn_count": "count(*)",
        "total_units": "sum(units)",
        "total_revenue": total("amount"),
        "avg_order_value": mean("amount"),
    }


def summarize_by_category(sales: DataFrame) -> DataFrame:
    """Aggregate monthly revenue, units and discount by `category`. Null categories are grouped under `UNKNOWN`."""
    categorized = sales.fillna(UNKNOWN, ["category"])
    return summarize(
        categorized,
        ["category", *_month_columns()],
        **_volume_aggregates(),
        avg_discount_pct="100 * avg(discount)",
    )


def summarize_by_store(sales: DataFrame) -> DataFrame:
    """Aggregate monthly revenue, distinct products sold and high-value revenue per store."""
    return summarize(
        sales,
        ["store_id", *_month_columns()],
        **_volume_aggregates(),
        products_sold="count(DISTINCT product_id)",
        high_value_revenue=null_to_zero(sum_if(IS_HIGH_VALUE, "amount")),
    )


def with_store_region(store_summary: DataFrame, stores: DataFrame) -> DataFrame:
    """Join the region onto the output of `summarize_by_store`, which is much smaller than the sales table."""
    grain = ["store_id", "txn_year", "txn_month"]
    with_region = join_dimension(store_summary, stores, "store_id", "region").fillna(
        UNKNOWN, ["region"]
    )
    return with_region.select(*grain, "region", *store_summary.drop(*grain).columns)


def summarize_by_day(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, basket size, active stores and products sold per day."""
    return summarize(
        sales,
        ["txn_date"],
        txn_dow="dayofweek(txn_date)",
        txn_count="count(*)",
        total_units="sum(units)",
        daily_revenue=total("amount"),
        avg_basket_size=mean("amount"),
        active_stores="count(DISTINCT store_id)",
        products_sold="count(DISTINCT product_id)",
    )
