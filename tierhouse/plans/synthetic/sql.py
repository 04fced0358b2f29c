"""DuckDB SQL equivalents of the synthetic data queries that use no random sampling."""

ORDERS_SCALE_OUT = """
SELECT o_orderkey || '-' || copy_no AS order_id, copy_no, o_custkey AS customer_id,
       o_orderdate + to_hours(copy_no) AS order_timestamp, line_count
FROM (SELECT *, (SELECT count(*) FROM lineitem WHERE l_orderkey = o_orderkey) AS line_count,
             unnest(range(10)) AS copy_no FROM orders)
"""
