"""DuckDB reference SQL for the erasure report."""

from tierhouse.plans.customers.sql import CUSTOMER_HISTORY_STREAM
from tierhouse.plans.regulatory.sql import REGULATORY_FACT

CUSTOMER_ERASURE_JOB = f"""
WITH versions AS ({CUSTOMER_HISTORY_STREAM}),
stored AS (
    SELECT 'changes' AS table_name, customer_id, true AS detailed FROM customer_feed
    UNION ALL SELECT 'notes', customer_id, true FROM crm_notes
    UNION ALL SELECT 'history', customer_id, true FROM versions
    UNION ALL SELECT 'facts', customer_id,
                     coalesce(customer_segment, country_code, kyc_status, aml_risk_score::TEXT) IS NOT NULL
              FROM ({REGULATORY_FACT})
), erased AS (SELECT customer_id FROM customer_feed EXCEPT SELECT customer_id FROM versions WHERE end_at IS NULL)
SELECT table_name, customer_id, is_erased, count(*) AS rows_before,
       count_if(table_name = 'facts' OR NOT is_erased) AS rows_after,
       count_if(detailed AND NOT is_erased) AS detail_rows_after
FROM (SELECT *, coalesce(customer_id IN (FROM erased), false) AS is_erased FROM stored) GROUP BY ALL
"""
