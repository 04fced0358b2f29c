"""DuckDB SQL equivalents of the card queries."""

# Merchant category codes (MCCs) accepted by the issuer, mapped to category names.
_CATEGORIES = """{
    '5411': 'Grocery', '5541': 'Gas', '5812': 'Restaurant', '5912': 'Pharmacy', '5999': 'Retail', '6011': 'ATM',
    '4829': 'Wire Transfer', '7011': 'Hotel', '5732': 'Electronics', '3000': 'Airlines'}"""

CARD_BRONZE_STREAM = (
    "SELECT *, ingestion_timestamp::DATE AS ingestion_date FROM card_auths"
)

_VALIDATED_AUTHORISATIONS = f"""
SELECT *, MAP {_CATEGORIES}[mcc_code] AS mcc_category,
       concat_ws(',', if(transaction_id IS NOT NULL, NULL, 'transaction_id'),
                      if(isfinite(amount) AND amount > 0, NULL, 'amount'),
                      if(length(card_number) = 16, NULL, 'card_number'),
                      if(mcc_category IS NOT NULL, NULL, 'mcc_code')) AS failed_rules
FROM card_auths
"""

CARD_QUARANTINE_STREAM = f"""
SELECT transaction_id, amount, mcc_code, ingestion_timestamp, failed_rules, 'DQ_VALIDATION_FAILED' AS quarantine_reason
FROM ({_VALIDATED_AUTHORISATIONS}) WHERE failed_rules != ''
"""

CARD_SILVER_STREAM = f"""
SELECT transaction_id, '****-****-****-' || right(card_number, 4) AS card_number_masked,
       sha256(lower(trim(cardholder_name, ' '))) AS cardholder_token, amount, currency, mcc_code, mcc_category,
       merchant_name, merchant_state, card_network, card_type, is_online, is_international, velocity_flag,
       amount_anomaly_flag, event_timestamp,
       ['micro', 'small', 'medium', 'large'][1 + (amount >= 25)::INT + (amount >= 100)::INT + (amount >= 500)::INT]
           AS amount_bucket,
       mcc_code IN ('6011', '4829') AS is_high_risk_mcc,
       if(velocity_flag, 30, 0) + if(amount_anomaly_flag, 25, 0) + if(is_high_risk_mcc, 20, 0)
           + if(is_international, 15, 0) + if(is_online, 10, 0) AS risk_score_raw
FROM ({_VALIDATED_AUTHORISATIONS}) WHERE failed_rules = ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_timestamp DESC, card_number DESC, cardholder_name DESC, amount DESC, currency DESC,
             mcc_code DESC, merchant_name DESC, merchant_state DESC, merchant_country DESC, card_network DESC,
             card_type DESC, auth_code DESC, is_online DESC, is_international DESC, velocity_flag DESC,
             amount_anomaly_flag DESC, event_timestamp DESC)
"""

CARD_RISK_JOB = f"""
SELECT merchant_name, mcc_category, merchant_state, is_high_risk_mcc, count(*) AS total_transactions,
       sum(amount) AS total_volume, avg(amount) AS avg_ticket_size, max(amount) AS max_transaction,
       count(DISTINCT cardholder_token) AS unique_cardholders, avg(risk_score_raw) AS avg_risk_score,
       count(*) FILTER (risk_score_raw >= 50) AS high_risk_txns, count(*) FILTER (is_online) AS online_txns,
       count(*) FILTER (is_international) AS intl_txns, count(*) FILTER (velocity_flag) AS velocity_alerts,
       100 * high_risk_txns / count(*) AS high_risk_pct, 100 * online_txns / count(*) AS online_pct
FROM ({CARD_SILVER_STREAM}) GROUP BY 1, 2, 3, 4
"""

CARDHOLDER_FEATURES = f"""
SELECT cardholder_token, count(*) AS total_txns, sum(amount) AS total_spend, avg(amount) AS avg_amount,
       stddev_samp(amount) AS std_amount, max(amount) AS max_amount, min(amount) AS min_amount,
       count(DISTINCT mcc_category) AS mcc_diversity, count(DISTINCT merchant_name) AS merchant_diversity,
       count(DISTINCT merchant_state) AS geo_spread, count(DISTINCT card_type) AS card_type_count,
       count(DISTINCT card_network) AS network_count, count(*) FILTER (is_online) AS online_txns,
       count(*) FILTER (NOT is_online) AS instore_txns, count(*) FILTER (is_international) AS intl_txns,
       count(*) FILTER (velocity_flag) AS velocity_alerts, count(*) FILTER (amount_anomaly_flag) AS amount_anomalies,
       avg(risk_score_raw) AS avg_risk_score, max(risk_score_raw) AS max_risk_score,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       online_txns / total_txns AS online_ratio, intl_txns / total_txns AS intl_ratio,
       total_spend / nullif(merchant_diversity, 0) AS avg_amount_per_merchant,
       std_amount / avg_amount AS coefficient_of_variation,
       (avg_risk_score >= 40 OR velocity_alerts >= 2 OR amount_anomalies >= 3)::INT AS is_suspicious
FROM ({CARD_SILVER_STREAM}) GROUP BY cardholder_token
"""

CARD_HOURLY_VOLUME_STREAM = f"""
SELECT date_trunc('hour', event_timestamp) AS hour_start, card_network, mcc_category, count(*) AS txn_count,
       sum(amount) AS total_volume, avg(amount) AS avg_amount,
       count(DISTINCT cardholder_token) AS unique_cardholders, avg(risk_score_raw) AS avg_risk
FROM ({CARD_SILVER_STREAM}) WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""
