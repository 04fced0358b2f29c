"""DuckDB SQL equivalents of the retail queries."""

# Cast via VARCHAR to match Spark's rounding; otherwise 1.005 would be treated as 1.00499...
_PRICED = "SELECT *, try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS amount FROM lineitem"

_IS_LATEST = """
l_linenumber IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate DESC, l_partkey DESC, l_suppkey DESC, l_quantity DESC, l_extendedprice DESC, l_discount DESC)
"""

_SALES = f"""
SELECT *, year(l_shipdate) AS txn_year, month(l_shipdate) AS txn_month
FROM ({_PRICED}) WHERE amount > 0 AND amount < 10000000000 QUALIFY {_IS_LATEST}
"""

_LINES = f"""
SELECT l_orderkey AS o_orderkey, l_partkey AS p_partkey, floor(l_quantity)::BIGINT AS units, amount
FROM (FROM ({_PRICED}) QUALIFY {_IS_LATEST})
WHERE l_partkey IS NOT NULL AND isfinite(l_quantity) AND l_quantity >= 1 AND amount > 0 AND amount < 50000
"""

_ORDERS = "SELECT *, o_orderdate::DATE AS order_date FROM orders WHERE o_custkey IS NOT NULL AND order_date IS NOT NULL"
_REGIONS = "(nation JOIN region ON r_regionkey = n_regionkey)"

_VOLUME_AGGREGATES = """
count(*) AS txn_count, sum(l_quantity) AS total_units, sum(amount) AS total_revenue, avg(amount) AS avg_order_value
"""

RETAIL_SALES_JOB = f"""
SELECT coalesce(p_type, 'Unknown') AS category, txn_year, txn_month, {_VOLUME_AGGREGATES},
       100 * avg(l_discount) AS avg_discount_pct
FROM ({_SALES}) LEFT JOIN part ON p_partkey = l_partkey GROUP BY ALL
"""

RETAIL_STORE_MONTHS = f"""
SELECT l_suppkey AS store_id, txn_year, txn_month, coalesce(r_name, 'Unknown') AS region, {_VOLUME_AGGREGATES},
       count(DISTINCT l_partkey) AS products_sold, sum(if(amount >= 500, amount, 0)) AS high_value_revenue
FROM ({_SALES}) LEFT JOIN supplier ON s_suppkey = l_suppkey LEFT JOIN {_REGIONS} ON n_nationkey = s_nationkey
GROUP BY ALL
"""

RETAIL_DAILY_REVENUE = f"""
SELECT l_shipdate::DATE AS txn_date, dayofweek(l_shipdate) + 1 AS txn_dow, count(*) AS txn_count,
       sum(l_quantity) AS total_units, sum(amount) AS daily_revenue, avg(amount) AS avg_basket_size,
       count(DISTINCT l_suppkey) AS active_stores, count(DISTINCT l_partkey) AS products_sold
FROM ({_SALES}) GROUP BY ALL
"""

RETAIL_ORDERS_JOB = f"""
SELECT order_date, o_orderpriority AS channel, count(DISTINCT o_orderkey) AS order_count,
       count(DISTINCT o_custkey) AS unique_customers, sum(amount) AS total_revenue,
       sum(units)::BIGINT AS total_units_sold, total_revenue / order_count AS avg_order_value
FROM ({_ORDERS}) JOIN ({_LINES}) USING (o_orderkey) GROUP BY 1, 2
"""

RETAIL_PRODUCT_MARGIN = f"""
WITH products AS (SELECT *, try_cast(p_retailprice::VARCHAR AS DECIMAL(10, 2)) AS cost_price FROM part)
SELECT p_partkey AS product_id, p_name AS product_name, p_type AS category, cost_price,
       count(DISTINCT o_orderkey) AS order_count, sum(units)::BIGINT AS total_units_sold, sum(amount) AS total_revenue,
       sum(amount - units * cost_price) AS gross_margin, 100 * gross_margin / total_revenue AS margin_pct
FROM products JOIN ({_LINES}) USING (p_partkey) WHERE cost_price > 0 GROUP BY 1, 2, 3, 4
"""

RETAIL_CUSTOMER_LTV = f"""
SELECT c_custkey AS customer_id, c_mktsegment AS loyalty_tier, count(DISTINCT o_orderkey) AS total_orders,
       sum(amount) AS total_spend, total_spend / total_orders AS avg_order_value, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, DATE '2025-07-01' - last_order_date AS days_since_last_order
FROM customer LEFT JOIN ({_ORDERS}) ON o_custkey = c_custkey LEFT JOIN ({_LINES}) USING (o_orderkey) GROUP BY 1, 2
"""

RETAIL_REGIONAL_SUMMARY = f"""
SELECT r_name AS region, order_date, count(DISTINCT o_orderkey) AS order_count,
       count(DISTINCT c_custkey) AS active_customers, sum(amount) AS total_revenue, avg(amount) AS avg_item_value
FROM ({_ORDERS}) JOIN ({_LINES}) USING (o_orderkey) JOIN customer ON c_custkey = o_custkey
LEFT JOIN {_REGIONS} ON n_nationkey = c_nationkey GROUP BY 1, 2
"""

RETAIL_DASHBOARD_ROLLUP = f"""
WITH levels AS (
    SELECT if(grouping(channel) = 1, 'total', 'channel') AS rollup_level, channel,
           coalesce(sum(total_revenue), 0) AS total_revenue, coalesce(sum(order_count), 0)::BIGINT AS total_orders,
           coalesce(sum(unique_customers), 0)::BIGINT AS customer_days
    FROM ({RETAIL_ORDERS_JOB}) GROUP BY ROLLUP (channel)
)
SELECT *, total_revenue / nullif(total_orders, 0) AS avg_order_value,
       100 * total_revenue / nullif(max(total_revenue) OVER (), 0) AS revenue_share_pct
FROM levels
"""

WAREHOUSE_PERFORMANCE = """
WITH shipments AS (
    SELECT *, l_shipdate::DATE - o_orderdate::DATE AS took
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN supplier ON s_suppkey = l_suppkey WHERE took >= 0
)
SELECT s_suppkey AS warehouse_id, s_name AS warehouse_name, count(*) AS shipments,
       sum(took) / count(*) AS avg_fulfillment_days, median(took) AS median_fulfillment_days,
       count(*) FILTER (took > 5) AS sla_breach_count, sla_breach_count / count(*) AS sla_breach_rate,
       count(*) FILTER (l_returnflag = 'R') / count(*) AS return_rate,
       rank() OVER (ORDER BY sum(took) / count(*)) AS performance_rank
FROM shipments GROUP BY 1, 2
"""

_DEMAND = f"""
SELECT *, date_trunc('month', l_shipdate)::DATE AS ship_month FROM ({_PRICED}) JOIN part ON p_partkey = l_partkey
WHERE l_shipdate IS NOT NULL AND l_quantity > 0 AND l_quantity < 1e9 AND l_extendedprice > 0 AND l_extendedprice < 1e9
"""

PRODUCT_DEMAND_GROWTH = f"""
WITH months AS (
    SELECT p_partkey AS product_id, ship_month AS demand_month, p_type AS category,
           count(DISTINCT l_orderkey) AS total_orders, sum(l_quantity::VARCHAR::DECIMAL(18, 2)) AS total_quantity,
           sum(amount) AS total_revenue
    FROM ({_DEMAND}) GROUP BY ALL
)
SELECT this.*, (this.total_revenue - prior.total_revenue) / nullif(prior.total_revenue, 0) AS mom_growth
FROM months this LEFT JOIN months prior
  ON prior.product_id = this.product_id AND prior.demand_month + INTERVAL 1 MONTH = this.demand_month
"""

RETAIL_RETURN_RATES = f"""
SELECT p_type AS category, ship_month, count(*) AS shipped_lines,
       count(*) FILTER (l_returnflag = 'R') AS returned_lines, returned_lines / shipped_lines AS return_rate,
       sum(if(l_returnflag = 'R', amount, 0)) AS returned_value
FROM ({_DEMAND}) GROUP BY 1, 2
"""
