"""DuckDB SQL equivalents of the store sales queries."""

_QUALIFY_LATEST = (
    "QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingest_ts DESC) = 1"
)

STORE_LOYALTY_JOB = f"""
SELECT sale_ts::DATE AS order_date, store_id, loyalty_tier, count(*) AS order_count, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_basket, sum(quantity) AS total_units
FROM (SELECT * FROM store_sales
      WHERE coalesce(total_amount, 0) >= 0 AND coalesce(unit_price, 0) >= 0
        AND status IN ('COMPLETED', 'PENDING', 'RETURNED') {_QUALIFY_LATEST})
GROUP BY ALL
"""

RETAIL_PAYMENT_MIX = f"""
SELECT *, total_revenue / sum(total_revenue) OVER (PARTITION BY store_id, txn_year, txn_month) AS revenue_share
FROM (SELECT store_id, year(sale_ts) AS txn_year, month(sale_ts) AS txn_month, payment_method, count(*) AS txn_count,
             sum(total_amount) AS total_revenue
      FROM (SELECT * FROM store_sales
            WHERE store_id IS NOT NULL AND sku IS NOT NULL AND total_amount > 0 {_QUALIFY_LATEST})
      GROUP BY ALL)
"""
