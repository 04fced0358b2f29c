"""DuckDB reference SQL for the customer 360 queries."""

BANK_LEDGER_CLEAN = """
SELECT transaction_id, account_id, t.customer_id, transaction_ts::DATE AS txn_date,
       date_trunc('month', transaction_ts)::DATE AS txn_month, round(amount, 2) AS amount, status, channel,
       segment, region, risk_tier, ingest_ts
FROM core_txns t LEFT JOIN bank_customers c ON c.customer_id = t.customer_id
WHERE transaction_id IS NOT NULL AND t.amount > 0
"""

BANK_RFM_FEATURES = f"""
WITH spending AS (
    SELECT customer_id, max(txn_date) AS last_txn_date, DATE '2025-07-01' - max(txn_date) AS days_since_last_txn,
           count(DISTINCT transaction_id) AS txn_count, count(DISTINCT txn_month) AS active_months,
           count(DISTINCT account_id) AS account_count, count(DISTINCT channel) AS channel_diversity,
           sum(amount) AS total_amount, avg(amount) AS avg_txn_amount, max(amount) AS max_txn_amount,
           count(*) FILTER (status = 'FAILED') AS failed_txn_count
    FROM ({BANK_LEDGER_CLEAN}) WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT s.*, count(note_text) AS interaction_count,
       count(*) FILTER (intent_label = 'complaint') AS complaint_count,
       count(*) FILTER (intent_label = 'escalation') AS escalation_count,
       count(*) FILTER (intent_label = 'praise') AS praise_count,
       sum(CASE sentiment_label WHEN 'positive' THEN 10 WHEN 'negative' THEN -10 WHEN 'mixed' THEN -3 ELSE 0 END)
           / (10 * count(*)) AS avg_sentiment_score
FROM spending s LEFT JOIN crm_notes n ON n.customer_id = s.customer_id AND note_text IS NOT NULL
GROUP BY ALL
"""

BANK_CHURN_RISK = f"""
SELECT customer_id, segment, region, days_since_last_txn, complaint_count, escalation_count, txn_count,
       CASE WHEN days_since_last_txn > 120 THEN 30 WHEN days_since_last_txn > 90 THEN 22
            WHEN days_since_last_txn > 60 THEN 14 WHEN days_since_last_txn > 30 THEN 6 ELSE 0 END
       + [0, 10, 18, 25][least(complaint_count, 3) + 1]
       + [0, 12, 20][least(escalation_count, 2) + 1]
       + 5 * len(list_filter([-0.6, -0.3, 0], lambda bound: avg_sentiment_score < bound))
       + 5 * len(list_filter([5, 15], lambda bound: txn_count < bound)) AS churn_score,
       CASE WHEN churn_score >= 65 THEN 'HIGH' WHEN churn_score >= 35 THEN 'MEDIUM' ELSE 'LOW' END AS churn_risk_tier
FROM ({BANK_RFM_FEATURES}) JOIN bank_customers USING (customer_id)
"""

_RISK_WITH_REVENUE = f"""
SELECT r.*, total_amount FROM ({BANK_CHURN_RISK}) r JOIN ({BANK_RFM_FEATURES}) USING (customer_id)
"""

CUSTOMER360_JOB = f"""
SELECT segment, region, count(*) AS customer_count, sum(total_amount) AS total_revenue,
       avg(days_since_last_txn) AS avg_days_inactive, avg(churn_score) AS avg_churn_score,
       count(*) FILTER (churn_risk_tier = 'HIGH') AS high_risk_count,
       count(*) FILTER (churn_risk_tier = 'MEDIUM') AS medium_risk_count,
       count(*) FILTER (churn_risk_tier = 'LOW') AS low_risk_count,
       100 * high_risk_count / customer_count AS high_risk_pct
FROM ({_RISK_WITH_REVENUE}) GROUP BY segment, region
"""

BANK_PORTFOLIO_KPIS = f"""
SELECT count(*) AS customers, count(*) FILTER (churn_risk_tier = 'HIGH') AS at_risk_customers,
       count(*) FILTER (churn_risk_tier = 'HIGH' AND segment = 'Premium') AS premium_high_risk,
       coalesce(sum(total_amount) FILTER (churn_risk_tier = 'HIGH'), 0) AS revenue_at_risk,
       avg(churn_score) AS avg_portfolio_score
FROM ({_RISK_WITH_REVENUE})
"""

BANK_LAYER_VALIDATION = f"""
WITH layer_rows (position, id, amount) AS (
    SELECT 1, transaction_id, round(amount, 2) FROM core_txns
    UNION ALL SELECT 2, transaction_id, amount FROM ({BANK_LEDGER_CLEAN})
    UNION ALL SELECT 3, customer_id, total_amount FROM ({BANK_RFM_FEATURES})
), counted AS (SELECT *, count(*) OVER (PARTITION BY position, id) AS copies FROM layer_rows)
SELECT layer, count(copies) AS row_count, count(DISTINCT id) FILTER (copies > 1) AS duplicate_keys,
       count(copies) - count(id) AS null_keys, count(copies) - count(amount) AS null_amounts,
       coalesce(sum(amount), 0) AS total_amount,
       total_amount - lag(total_amount) OVER (ORDER BY position) AS amount_delta
FROM (VALUES (1, 'bronze'), (2, 'silver'), (3, 'gold')) layers (position, layer) LEFT JOIN counted USING (position)
GROUP BY position, layer
"""

CRM_CUSTOMER_DIGEST = """
SELECT customer_id, count(*) AS total_interactions, count(*) FILTER (intent_label = 'complaint') AS complaint_count,
       count(*) FILTER (intent_label = 'escalation') AS escalation_count,
       max(interaction_date) AS last_interaction_date,
       string_agg(note_text, '. ' ORDER BY interaction_date NULLS LAST, interaction_id) AS notes
FROM crm_notes WHERE customer_id IS NOT NULL AND note_text IS NOT NULL GROUP BY customer_id
"""
