"""DuckDB SQL equivalents of the regulatory queries."""

from tierhouse.plans.customers.sql import CUSTOMER_HISTORY_STREAM, IN_EU

_RULE_RESULTS = r"""
SELECT *, if(regexp_full_match(posting_date, '\d{4}-\d\d-\d\d'), try_cast(posting_date AS DATE), NULL) AS posted_on,
       posting_date IS NULL OR posted_on IS NOT NULL AS readable
FROM core_txns
"""

CORE_TXN_RULE_METRICS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, '{action}' AS rule_action, count(*) FILTER ({condition}) AS passed_rows,
           count(*) - passed_rows AS failed_rows
    FROM ({_RULE_RESULTS}) WHERE readable OR '{action}' IN ('quarantine', 'fail')
    """
    for name, action, condition in [
        ("readable_posting_date", "quarantine", "readable"),
        ("has_ingest_ts", "fail", "ingest_ts IS NOT NULL"),
        ("valid_transaction_id", "drop", "transaction_id IS NOT NULL"),
        ("valid_account_id", "drop", "account_id IS NOT NULL"),
        ("positive_amount", "drop", "amount > 0"),
        ("valid_currency", "drop", "length(currency_code) = 3"),
        ("valid_mcc", "warn", "regexp_full_match(merchant_category_code, '[0-9]{4}')"),
        ("no_future_transactions", "warn", "transaction_ts <= '2025-07-01'"),
    ]
)

CORE_TXN_SILVER_STREAM = f"""
SELECT transaction_id, account_id, customer_id, amount, upper(currency_code) AS currency_code, merchant_category_code,
       CASE WHEN merchant_category_code IN ('5411', '5912', '5661') THEN 'retail'
            WHEN merchant_category_code IN ('5812', '5813') THEN 'hospitality'
            WHEN merchant_category_code IN ('4511', '7011') THEN 'travel'
            WHEN merchant_category_code IN ('5999', '6011') THEN 'high_risk' ELSE 'general' END AS mcc_category,
       transaction_ts, posted_on AS posting_date, channel, upper(status) AS status
FROM ({_RULE_RESULTS})
WHERE readable AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount > 0 AND length(currency_code) = 3
"""

REGULATORY_FACT = f"""
SELECT transaction_id, account_id, t.customer_id, transaction_ts, posting_date, amount, currency_code, mcc_category,
       channel,
       CASE mcc_category WHEN 'high_risk' THEN 1.50 WHEN 'travel' THEN 1.00 WHEN 'general' THEN 0.85 ELSE 0.75 END
           AS rwa_weight,
       amount::DECIMAL(22, 4) * rwa_weight AS risk_weighted_amount,
       customer_segment, country_code, kyc_status, aml_risk_score
FROM ({CORE_TXN_SILVER_STREAM}) t LEFT JOIN ({CUSTOMER_HISTORY_STREAM}) h
  ON h.customer_id = t.customer_id AND start_at <= transaction_ts AND transaction_ts < coalesce(end_at, 'infinity')
"""

REGULATORY_EXPOSURE_JOB = f"""
SELECT posting_date, account_id, customer_segment, country_code, count(*) AS transaction_count,
       sum(amount) AS gross_exposure, sum(risk_weighted_amount) AS risk_weighted_exposure,
       sum(risk_weighted_amount) * 0.08 AS min_capital_requirement, avg(aml_risk_score) AS avg_aml_risk_score,
       max(aml_risk_score) AS max_aml_risk_score
FROM ({REGULATORY_FACT}) GROUP BY ALL
"""

REGULATORY_MONTHLY_SUMMARY = f"""
SELECT year(posting_date) AS posting_year, month(posting_date) AS posting_month, customer_segment, mcc_category,
       country_code, currency_code, count(DISTINCT account_id) AS active_accounts, count(*) AS total_transactions,
       sum(amount) AS total_volume, sum(risk_weighted_amount) AS total_rwa,
       sum(risk_weighted_amount) * 0.08 AS regulatory_capital_required, avg(aml_risk_score) AS avg_aml_score,
       count(*) FILTER (channel = 'online') AS online_count, count(*) FILTER (channel = 'branch') AS branch_count,
       count(*) FILTER (channel = 'mobile') AS mobile_count
FROM ({REGULATORY_FACT}) GROUP BY ALL
"""

REGULATORY_EXECUTIVE_KPIS = f"""
SELECT customer_segment, DATE '2025-07-01' AS snapshot_date, count(DISTINCT account_id) AS active_accounts,
       count(*) AS total_transactions_30d, sum(amount) AS total_volume_30d, sum(risk_weighted_amount) AS total_rwa_30d,
       total_volume_30d / active_accounts AS avg_revenue_per_account,
       count(DISTINCT account_id) FILTER (aml_risk_score > 7.5) AS high_risk_accounts
FROM ({REGULATORY_FACT}) WHERE posting_date >= '2025-06-01' GROUP BY customer_segment
"""

CUSTOMER_RETENTION_STATUS = f"""
SELECT customer_id, country_code, min(posting_date) AS earliest_transaction_date,
       max(posting_date) AS latest_transaction_date, count(*) AS total_transactions,
       if(min(posting_date) < '2018-07-03', 'eligible_for_review', 'within_retention') AS retention_status,
       coalesce({IN_EU}, false) AS is_eu_subject
FROM ({REGULATORY_FACT}) GROUP BY customer_id, country_code
"""
