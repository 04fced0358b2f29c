"""Clean raw retail data, which may contain duplicate order lines, into typed sales, lines, orders and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import truncate_to_day
from tierhouse.functions.measures import round_to_cents, rounded_range_predicate
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.quality import Rule, get_accepted_rows

RAW_LINE_KEYS = ["l_orderkey", "l_linenumber"]
UNKNOWN = "Unknown"

LINE_RULES = [
    Rule("has_product", "l_partkey IS NOT NULL"),
    Rule("at_least_one_unit", "l_quantity >= 1 AND l_quantity < double('inf')"),
    Rule("plausible_line_total", rounded_range_predicate("l_extendedprice", 0, 50_000)),
]
ORDER_RULES = [
    Rule("has_customer", "o_custkey IS NOT NULL"),
    Rule("has_order_date", "o_orderdate IS NOT NULL"),
]


def _deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    numbered_lines = lines.filter(present("l_linenumber"))
    output_columns = [*RAW_LINE_KEYS, *columns]
    return keep_latest(
        numbered_lines,
        RAW_LINE_KEYS,
        ["l_shipdate"],
        break_ties=True,
        columns=output_columns,
    )


def sales(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build store sales from each line's latest record with a valid amount, keeping `passthrough_columns` unchanged."""
    valid_lines = lines.filter(rounded_range_predicate("l_extendedprice", 0, 10**10))
    value_columns = [
        "l_partkey",
        "l_suppkey",
        "l_quantity",
        "l_extendedprice",
        "l_discount",
        "l_shipdate",
    ]
    return _deduplicate_lines(valid_lines, *value_columns, *passthrough_columns).select(
        *alias_columns(
            order_id="l_orderkey",
            line_no="l_linenumber",
            product_id="l_partkey",
            store_id="l_suppkey",
            txn_date=truncate_to_day("l_shipdate"),
            units="l_quantity",
            amount=round_to_cents("l_extendedprice", 12),
            discount="l_discount",
        ),
        *passthrough_columns,
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return each line's latest record, valid or not. Unlike in `sales`, an invalid update supersedes a valid record."""
    return _deduplicate_lines(lines, "l_partkey", "l_quantity", "l_extendedprice")


def clean_order_lines(latest_lines: DataFrame) -> DataFrame:
    """Return the valid rows from `get_latest_lines`, with quantities floored and totals rounded to cents."""
    return get_accepted_rows(latest_lines, LINE_RULES).select(
        alias_columns(
            order_id="l_orderkey",
            line_no="l_linenumber",
            product_id="l_partkey",
            units="floor(l_quantity)",
            line_total=round_to_cents("l_extendedprice", 7),
        )
    )


def orders(raw_orders: DataFrame) -> DataFrame:
    """Return orders with a non-null customer and order date."""
    return get_accepted_rows(raw_orders, ORDER_RULES).select(
        alias_columns(
            order_id="o_orderkey",
            customer_id="o_custkey",
            order_date=truncate_to_day("o_orderdate"),
            channel="o_orderpriority",
        )
    )


def clean_products(parts: DataFrame) -> DataFrame:
    """Return all products, setting `cost_price` to null when it is out of range."""
    cost = F.when(
        F.expr(rounded_range_predicate("p_retailprice", 0, 10**8)),
        round_to_cents("p_retailprice", 10),
    )
    return parts.select(
        alias_columns(
            product_id="p_partkey",
            product_name="p_name",
            category="p_type",
            cost_price=cost,
        )
    )


def customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(
        alias_columns(
            customer_id="c_custkey",
            loyalty_tier="c_mktsegment",
            nation_id="c_nationkey",
        )
    )


def clean_stores(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        alias_columns(
            store_id="s_suppkey", store_name="s_name", nation_id="s_nationkey"
        )
    )


def with_region(df: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the `region` name for each row's `nation_id`, or null if there is no match."""
    region_lookup = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    return join_dimension(
        df,
        region_lookup.select(alias_columns(nation_id="n_nationkey", region="r_name")),
        "nation_id",
        "region",
    )
