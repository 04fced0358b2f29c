"""Test data derived from real orders: scaled tables, skewed keys, lines with injected defects, and a CDC feed."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.draws import RandomDraws
from tierhouse.functions.scoring import translate
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import join_dimension, find_orphan_keys
from tierhouse.operators.reconcile import assert_expectations
from tierhouse.operators.schema import with_lineage
from tierhouse.operators.windows import with_global_row_number
from tierhouse.session import (
    run_in_parallel,
    materialize,
    estimate_partition_count,
    repartition_if_few_files,
)
from tierhouse.storage.lake import Lake

MOST_LINES, MOST_UNITS = 5, 4
# Defect types injected into generated lines, with weights in percent.
DEFECT_WEIGHTS = {
    "outlier": 1,
    "negative": 1,
    "null_customer": 2,
    "late": 2,
    "none": 94,
}
OUTLIER_FACTOR = 50
NEGATIVE_TOTAL = Decimal("-99.99")
DAYS_LATE = (30, 90)
DUPLICATE_FRACTION = 0.01

UPDATED_SHARE, DELETED_SHARE = 0.04, 0.01


def _explode_range(first: int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last).cast("int")))


def copies(df: DataFrame, key: str, factor: int) -> DataFrame:
    """Replicate each row `factor` times, appending `-<copy_no>` to `key` so tables sharing the key still join."""
    return df.withColumn("copy_no", _explode_range(0, factor - 1)).withColumn(
        key, F.expr(f"{key} || '-' || copy_no")
    )


def scale_out(
    lake: Lake, orders: DataFrame, lines: DataFrame, factor: int = 10
) -> DataFrame:
    """Publish both tables scaled by `factor`, with order copies an hour apart; return the orders with line counts."""
    shifted_ts = F.col("o_orderdate") + F.make_dt_interval(hours="copy_no")
    scaled_orders, scaled_lines = lake.publish_all(
        scaled_orders=copies(
            repartition_if_few_files(orders), "o_orderkey", factor
        ).withColumn("o_orderdate", shifted_ts),
        scaled_order_lines=copies(
            repartition_if_few_files(lines), "l_orderkey", factor
        ),
    )
    renamed_orders = scaled_orders.select(
        alias_columns(
            order_id="o_orderkey",
            copy_no="copy_no",
            customer_id="o_custkey",
            order_timestamp="o_orderdate",
        )
    )
    return _with_line_counts(
        renamed_orders, scaled_lines.select(alias_columns(order_id="l_orderkey"))
    )


def _with_line_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `line_count`, the number of replicated lines per `order_id`, to the materialized replicated orders.

    Replicated keys end in a digit, so keys with the same prefix are shuffled as a single row of ten counts. The join's
    partition count grows with the number of orders so that each task can sort its partition in memory.
    """
    key_prefix = alias_columns(_stem="left(order_id, length(order_id) - 1)")
    counts_by_digit = F.array(
        *(F.count_if(F.col("_digit") == digit) for digit in range(10))
    )
    line_counts = summarize(
        lines.select(*key_prefix, *alias_columns(_digit="int(right(order_id, 1))")),
        ["_stem"],
        _counts=counts_by_digit,
    )
    num_partitions = estimate_partition_count(orders.sparkSession, orders.count())
    partitioned_orders = (
        orders.select("*", *key_prefix)
        .drop("order_id")
        .repartition(num_partitions, "_stem")
    )
    joined_df = partitioned_orders.join(
        line_counts.repartition(num_partitions, "_stem"), "_stem", "left"
    )
    keyed_df = joined_df.withColumn("order_id", F.expr("_stem || (copy_no % 10)"))
    return keyed_df.select(
        *orders.columns, *alias_columns(line_count="coalesce(_counts[copy_no % 10], 0)")
    )


def with_skewed_key(
    df: DataFrame, draws: RandomDraws, parent_df: DataFrame, exponent: float
) -> DataFrame:
    """Add a foreign key sampled from the materialized, single-column `parent_df` by a power law over ascending rank.

    Sampling a rank and looking up its key preserves referential integrity even when the keys have gaps. Returns no
    rows if `parent_df` is empty.
    """
    [key] = parent_df.columns
    ranked_df = df.withColumn(
        "_rank", draws.power_law_rank(key, parent_df.count(), exponent)
    )
    return join_dimension(
        ranked_df,
        with_global_row_number(parent_df, [key], "_rank"),
        "_rank",
        key,
        how="inner",
    ).drop("_rank")


def publish_skewed_orders(
    lake: Lake,
    orders: DataFrame,
    customers: DataFrame,
    parts: DataFrame,
    as_of: date,
    exponent: float = 2,
) -> DataFrame:
    """Publish load test orders and lines with power-law customer and product keys, and return the lines.

    Nothing is published if a referential integrity check fails.
    """
    order_ids, customer_ids, product_ids = parent_dfs = [
        orders.select(alias_columns(order_id="o_orderkey")),
        customers.select(alias_columns(customer_id="c_custkey")),
        parts.select(alias_columns(product_id="p_partkey")),
    ]
    order_draws = RandomDraws("order_id")
    line_draws = RandomDraws("order_id", "line_no")
    skewed_orders = with_skewed_key(
        repartition_if_few_files(order_ids), order_draws, customer_ids, exponent
    )
    exploded_df = skewed_orders.withColumn(
        "line_no", _explode_range(1, order_draws.integer("lines", 1, MOST_LINES))
    )
    quantity = (
        line_draws.integer("quantity", 1, MOST_UNITS).cast("int").alias("quantity")
    )
    lines = with_skewed_key(exploded_df, line_draws, product_ids, exponent)
    lines = materialize(
        lines.select("order_id", "line_no", "customer_id", "product_id", quantity),
        "lines",
    )

    checks = [
        find_orphan_keys(lines, parent_df, *parent_df.columns).isEmpty
        for parent_df in parent_dfs
    ]
    assert_expectations(
        every_key_has_its_parent=all(run_in_parallel(lake.spark, *checks))
    )
    published_lines, _ = lake.publish_all(
        bronze_skewed_order_lines=with_lineage(lines, "order_generator", as_of),
        bronze_skewed_orders=with_lineage(
            lines.filter("line_no = 1").select(skewed_orders.columns),
            "order_generator",
            as_of,
        ),
    )
    return published_lines.select(lines.columns)


def generate_dirty_lines(orders: DataFrame) -> DataFrame:
    """Generate one to five lines per order. `defect` and `copy_no` label the injected defects and duplicates."""
    lines = orders.withColumn(
        "line_no",
        _explode_range(1, RandomDraws("o_orderkey").integer("lines", 1, MOST_LINES)),
    )
    draws = RandomDraws("o_orderkey", "line_no")
    valid_total = draws.amount("total", Decimal("1.00"), Decimal("999.99"))
    line_total = translate(
        "defect",
        {"outlier": valid_total * OUTLIER_FACTOR, "negative": NEGATIVE_TOTAL},
        valid_total,
    )
    days_late = translate(
        "defect", {"late": draws.integer("delay", *DAYS_LATE).cast("int")}, 0
    )
    return lines.withColumn("defect", draws.weighted("defect", DEFECT_WEIGHTS)).select(
        alias_columns(
            order_id="o_orderkey",
            line_no="line_no",
            copy_no=_explode_range(
                1, 1 + draws.chance("repeated", DUPLICATE_FRACTION).cast("int")
            ),
            customer_id="if(defect = 'null_customer', NULL, o_custkey)",
            event_ts=F.col("o_orderdate") - F.make_dt_interval(days=days_late),
            line_total=line_total.cast("decimal(12,2)"),
            defect="defect",
        )
    )


def publish_dirty_lines(lake: Lake, orders: DataFrame) -> DataFrame:
    """Publish the output of `generate_dirty_lines` after verifying that the written files have no orphan lines."""
    order_ids = orders.select(alias_columns(order_id="o_orderkey"))

    def assert_no_orphans(lines: DataFrame) -> None:
        assert_expectations(
            every_line_has_its_order=find_orphan_keys(
                lines, order_ids, "order_id"
            ).isEmpty()
        )

    return lake.table("bronze_dirty_lines").overwrite(
        generate_dirty_lines(repartition_if_few_files(orders)), check=assert_no_orphans
    )


def generate_order_changes(orders: DataFrame) -> DataFrame:
    """Generate a CDC feed, sequenced by `change_no`, that inserts every order, then reprices 4% and deletes 1%."""
    draws = RandomDraws("o_orderkey")
    change_types = [
        F.lit("INSERT"),
        F.when(draws.chance("updated", UPDATED_SHARE), "UPDATE"),
        F.when(draws.chance("deleted", DELETED_SHARE), "DELETE"),
    ]
    changes = orders.select(
        "*",
        F.posexplode(F.array_compact(F.array(*change_types))).alias(
            "change_no", "change_type"
        ),
    )
    updated_price = F.round(F.col("o_totalprice") * (0.5 + draws.fraction("price")), 2)
    return changes.withColumn(
        "o_totalprice",
        translate("change_type", {"UPDATE": updated_price}, F.col("o_totalprice")),
    )
