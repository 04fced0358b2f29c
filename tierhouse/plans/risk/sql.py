"""DuckDB SQL equivalents of the risk queries."""

_PROFILE_CATEGORIES = (
    "Grocery",
    "Gas",
    "Restaurant",
    "Online",
    "Travel",
    "Healthcare",
    "Entertainment",
)

# DuckDB has no CRC-32 function, so compute it bitwise over the ID's UTF-8 bytes, least significant bit first.
_CRC32_OF_ID = """
xor(4294967295, list_reduce(
    list_transform(range(bit_length(transaction_id)),
                   lambda i: get_bit(encode(transaction_id)::BIT, (i - i % 8 + 7 - i % 8)::INT)::BIGINT),
    lambda crc, bit: xor(crc >> 1, 3988292384 * xor(crc & 1, bit)), 4294967295))
"""

_SCORED = f"""
SELECT *, transaction_ts::DATE AS txn_date,
       greatest(
           5 + {_CRC32_OF_ID} % 16, if(amount > 8000, 55, 0), if(is_high_risk, 38, 0),
           CASE risk_tier
               WHEN 'HIGH' THEN if(is_high_risk, if(amount > 1000, 92, 78),
                                   if(amount > 5000, 72, if(amount > 1000, 58, 45)))
               WHEN 'MEDIUM' THEN if(is_high_risk AND amount > 500, 65, if(amount > 2000, 30, 22))
           END) AS risk_score,
       risk_score >= 70 AS high, risk_score BETWEEN 40 AND 69 AS medium,
       if(high, 'HIGH', if(medium, 'MEDIUM', 'LOW')) AS risk_bucket
FROM core_txns LEFT JOIN bank_customers USING (customer_id) LEFT JOIN merchants USING (merchant_id)
WHERE transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND amount > 0
"""

RISK_SCORED_TXNS = f"SELECT transaction_id, customer_id, merchant_id, amount, risk_score, risk_bucket FROM ({_SCORED})"

RISK_SCORING_JOB = f"""
SELECT txn_date, channel, count(*) AS total_transactions, sum(amount) AS total_amount,
       count(*) FILTER (high) AS high_risk_count, count(*) FILTER (medium) AS medium_risk_count,
       sum(if(high, amount, 0)) AS high_risk_amount, 100 * avg(high::INT) AS fraud_rate_pct,
       avg(risk_score) AS avg_risk_score, count(*) FILTER (is_flagged) AS rules_flagged_count
FROM ({_SCORED}) GROUP BY ALL
"""

RISK_BY_SEGMENT = f"""
SELECT segment, risk_tier, country, count(*) AS transaction_count, count(DISTINCT customer_id) AS unique_customers,
       sum(amount) AS total_amount, avg(risk_score) AS avg_risk_score, count(*) FILTER (high) AS high_risk_txns,
       count(*) FILTER (medium) AS medium_risk_txns, 100 * avg(high::INT) AS high_risk_rate_pct
FROM ({_SCORED}) GROUP BY ALL
"""

RISK_BY_MERCHANT = f"""
SELECT merchant_id, category, is_high_risk, count(*) AS transaction_count, sum(amount) AS total_exposure,
       avg(risk_score) AS avg_risk_score, count(*) FILTER (high) AS high_risk_txns,
       100 * avg(high::INT) AS fraud_rate_pct, max(txn_date) AS last_transaction_date
FROM ({_SCORED}) GROUP BY ALL
"""

RISK_BUCKET_DISTRIBUTION = f"""
SELECT risk_bucket, count(*) AS transactions, sum(amount) AS total_amount,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_all
FROM ({_SCORED}) GROUP BY risk_bucket
"""

DEDUPLICATED_TRANSACTIONS = """
SELECT * FROM core_txns
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_ts IS NOT NULL AND amount > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingest_ts DESC, account_id DESC, customer_id DESC, transaction_type DESC, amount DESC, currency_code DESC,
             merchant_id DESC, merchant_category_code DESC, card_last4 DESC, transaction_ts DESC, posting_date DESC,
             channel DESC, status DESC, reference_number DESC, is_flagged DESC)
"""

TXN_WINDOW_FEATURES = f"""
SELECT transaction_id, customer_id, amount,
       avg(amount) OVER (own ORDER BY transaction_ts, transaction_id ROWS 4 PRECEDING) AS rolling_avg_5_txn,
       count(*) OVER (own ORDER BY date_trunc('second', transaction_ts) RANGE INTERVAL 24 HOURS PRECEDING)
           AS txn_count_24h,
       rank() OVER (own ORDER BY amount DESC) AS spend_rank,
       (amount::DECIMAL(28, 4) * count(*) OVER own - sum(amount) OVER own) / count(*) OVER own AS deviation_from_avg,
       hour(transaction_ts) AS hour_of_day, isodow(transaction_ts) > 5 AS is_weekend
FROM ({DEDUPLICATED_TRANSACTIONS}) WINDOW own AS (PARTITION BY customer_id)
"""

_CATEGORY_COLUMNS = ", ".join(
    f"sum(amount) FILTER (category = '{category}') AS spend_{category.lower()}"
    for category in _PROFILE_CATEGORIES
)

CUSTOMER_SPEND_PROFILE = f"""
SELECT customer_id, segment, count(amount) AS total_transactions, count(*) FILTER (is_flagged) AS fraud_count,
       sum(amount) AS total_spend, DATE '2025-07-01' - max(transaction_ts)::DATE AS days_since_last_txn,
       100 * fraud_count / nullif(total_transactions, 0) AS fraud_rate_pct, {_CATEGORY_COLUMNS}
FROM bank_customers LEFT JOIN ({DEDUPLICATED_TRANSACTIONS}) USING (customer_id) LEFT JOIN merchants USING (merchant_id)
GROUP BY customer_id, segment
"""

DAILY_FRAUD_SUMMARY = f"""
WITH counted AS (
    SELECT *, transaction_ts::DATE AS txn_date,
           count(*) FILTER (is_flagged) OVER (PARTITION BY txn_date, category) AS flagged_in_category
    FROM ({DEDUPLICATED_TRANSACTIONS}) LEFT JOIN merchants USING (merchant_id)
)
SELECT txn_date, count(*) AS total_transactions, sum(amount) AS total_amount,
       count(*) FILTER (is_flagged) AS fraud_transactions, sum(if(is_flagged, amount, 0)) AS fraud_amount,
       fraud_transactions / total_transactions AS fraud_rate,
       first(category ORDER BY flagged_in_category DESC, category) FILTER (is_flagged AND category IS NOT NULL)
           AS top_fraud_category
FROM counted GROUP BY txn_date
"""
