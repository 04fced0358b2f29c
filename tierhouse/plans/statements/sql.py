"""DuckDB SQL equivalents of the bank statement queries."""

from tierhouse.plans.customers.sql import CURRENT_CUSTOMER_ATTRIBUTES

# Maps merchant category codes (MCC) to the category names used on statements.
_CATEGORIES = """{
    '0000': 'Payroll / Internal', '4511': 'Airlines', '5200': 'Home Improvement', '5411': 'Grocery Stores',
    '5541': 'Service Stations / Fuel', '5732': 'Electronics Stores', '5734': 'Electronics / Software',
    '5912': 'Drug Stores / Pharmacies', '5944': 'Jewelry Stores', '5999': 'Online Retail / Misc',
    '6012': 'Financial Institutions / Transfers', '6552': 'Real Estate / Mortgage'}"""

PARSED_LINES = r"""
SELECT *, if(regexp_full_match(txn_date, '\d{4}-\d\d-\d\d'), try_cast(txn_date AS DATE), NULL) AS parsed_date,
       if(regexp_full_match(txn_ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'), try_cast(txn_ts AS TIMESTAMP), NULL)
           AS parsed_ts,
       if(regexp_full_match(amount, '-?\d{1,13}(\.\d\d?)?'), try_cast(amount AS DECIMAL(15, 2)), NULL) AS parsed_amount
FROM ledger_rows
"""

LEDGER_CLEAN = f"""
SELECT transaction_id, account_id, nullif(customer_id, '') AS customer_id, parsed_date AS txn_date, parsed_ts AS txn_ts,
       parsed_amount AS amount, txn_type = 'DEBIT' AS is_debit, nullif(merchant_name, '') AS merchant_name,
       nullif(mcc_code, '') AS mcc_code,
       coalesce(MAP {_CATEGORIES}[mcc_code], 'Other (' || nullif(mcc_code, '') || ')') AS mcc_category, source_file
FROM ({PARSED_LINES})
WHERE transaction_id != '' AND account_id != '' AND txn_type IN ('DEBIT', 'CREDIT') AND parsed_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file DESC, line_no DESC) = 1
"""

_LEDGER_WITH_ABS_AMOUNT = f"SELECT *, abs(amount) AS size, strftime(txn_date, '%Y-%m') AS txn_month FROM ({LEDGER_CLEAN})"

CASH_FLOW_JOB = f"""
SELECT customer_id, account_id, txn_month, count(*) AS txn_count, sum(size) FILTER (is_debit) AS total_debits,
       sum(size) FILTER (NOT is_debit) AS total_credits,
       coalesce(total_credits, 0) - coalesce(total_debits, 0) AS net_flow, avg(size) AS avg_txn_amount,
       max(size) AS largest_txn, count(DISTINCT mcc_code) AS unique_categories
FROM ({_LEDGER_WITH_ABS_AMOUNT}) GROUP BY 1, 2, 3
"""

WAREHOUSE_STAR_JOB = f"""
SELECT customer_id, mcc_code, txn_month, full_name, credit_band, state_province, count(*) AS txn_count,
       sum(size) AS total_spend, avg(size) AS avg_spend, max(size) AS max_single_txn
FROM ({_LEDGER_WITH_ABS_AMOUNT}) JOIN ({CURRENT_CUSTOMER_ATTRIBUTES}) USING (customer_id) WHERE is_debit GROUP BY ALL
"""

SPEND_VELOCITY_FLAGS = f"""
SELECT transaction_id, customer_id, mcc_code, size AS abs_amount, avg(size) OVER w AS avg_spend_this_mcc,
       size / nullif(avg_spend_this_mcc, 0) AS spend_ratio,
       CASE WHEN size * count(*) OVER w > 3 * sum(size) OVER w THEN 'HIGH'
            WHEN size * count(*) OVER w > 2 * sum(size) OVER w THEN 'MEDIUM' ELSE 'NORMAL' END AS velocity_flag
FROM ({_LEDGER_WITH_ABS_AMOUNT}) WHERE is_debit WINDOW w AS (PARTITION BY customer_id, mcc_code)
"""

LEDGER_RESCUE_QUARANTINE = f"""
WITH rescued AS (
    SELECT *, if(parsed_date IS NULL, nullif(txn_date, ''), NULL) AS rescued_txn_date,
           if(parsed_ts IS NULL, nullif(txn_ts, ''), NULL) AS rescued_txn_ts,
           if(parsed_amount IS NULL, nullif(amount, ''), NULL) AS rescued_amount
    FROM ({PARSED_LINES})
)
SELECT source_file, line_no, transaction_id,
       concat_ws(',', if(rescued_txn_date IS NULL, NULL, 'txn_date'), if(rescued_txn_ts IS NULL, NULL, 'txn_ts'),
                      if(rescued_amount IS NULL, NULL, 'amount')) AS bad_fields,
       rescued_txn_date, rescued_txn_ts, rescued_amount
FROM rescued WHERE bad_fields != ''
"""

LEDGER_RUNNING_BALANCE = f"""
SELECT transaction_id, account_id, txn_ts, txn_month, amount,
       sum(amount) OVER (PARTITION BY account_id ORDER BY txn_ts NULLS LAST, transaction_id) AS running_balance,
       rank() OVER (PARTITION BY account_id, txn_month ORDER BY size DESC) AS rank_by_size_in_month
FROM ({_LEDGER_WITH_ABS_AMOUNT})
"""

CUSTOMER_TOP_MERCHANTS = f"""
SELECT customer_id, merchant_name, mcc_code, sum(size) AS total_spend,
       rank() OVER (PARTITION BY customer_id ORDER BY sum(size) DESC) AS spend_rank
FROM ({_LEDGER_WITH_ABS_AMOUNT}) WHERE is_debit AND customer_id IS NOT NULL GROUP BY 1, 2, 3 QUALIFY spend_rank <= 3
"""

CASH_FLOW_MONTH_CHANGE = f"""
SELECT *, lag(net_flow) OVER (PARTITION BY account_id ORDER BY txn_month) AS prior_month_net,
       net_flow - prior_month_net AS mom_change
FROM (SELECT account_id, txn_month, sum(if(is_debit, -size, size)) AS net_flow
      FROM ({_LEDGER_WITH_ABS_AMOUNT}) WHERE txn_month IS NOT NULL GROUP BY ALL)
"""
