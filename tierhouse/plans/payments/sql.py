"""DuckDB SQL equivalents of the payment queries."""

PAYMENT_BATCH_GATE = """
SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (account_id || merchant_id || amount || currency || status IS NULL) AS null_rows,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) FILTER (currency NOT IN ('USD', 'EUR', 'GBP')) AS bad_currencies,
       count(*) FILTER (status NOT IN ('APPROVED', 'DECLINED', 'REVIEW')) AS bad_statuses,
       null_rows + negative_amounts + bad_currencies + bad_statuses = 0 AS published,
       if(published, row_count, 0) AS published_rows
FROM payment_events GROUP BY batch_id
"""

_VALID_BATCH_FILTER = (
    f"batch_id IN (SELECT batch_id FROM ({PAYMENT_BATCH_GATE}) WHERE published)"
)


def _current_payments_sql(condition: str) -> str:
    return f"""
    SELECT *, event_ts::DATE AS event_date FROM payment_events WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) = 1
    """


PAYMENT_UPSERT_STREAM = PAYMENT_CHANGE_COMPACTION = _current_payments_sql("true")

PAYMENTS_DAILY_JOB = f"""
SELECT event_date, merchant_id, currency, count(*) AS txn_count, sum(amount) AS total_amount,
       count(*) FILTER (status = 'APPROVED') AS approved_count, count(*) FILTER (status = 'DECLINED') AS declined_count,
       count(*) FILTER (status = 'REVIEW') AS review_count, declined_count / txn_count AS decline_rate
FROM ({_current_payments_sql(_VALID_BATCH_FILTER)}) GROUP BY 1, 2, 3
"""

PAYMENT_STATUS_TREND = f"""
SELECT event_date, currency, sum(amount) AS total_amount, count(*) AS txn_count,
       count(*) FILTER (status = 'APPROVED') AS approved_count, count(*) FILTER (status = 'DECLINED') AS declined_count,
       count(*) FILTER (status = 'REVIEW') AS review_count, declined_count / txn_count AS decline_rate
FROM ({_current_payments_sql(_VALID_BATCH_FILTER)}) GROUP BY 1, 2
"""

PAYMENT_CURRENCY_TOTALS = f"""
SELECT currency, count(*) AS txn_count, sum(amount) AS total_volume FROM ({_current_payments_sql(_VALID_BATCH_FILTER)}) GROUP BY currency
"""

PAYMENT_DEDUP_LATE_STREAM = """
SELECT DISTINCT txn_id, event_ts, account_id, amount, status FROM payment_events
WHERE ingest_ts <= event_ts + INTERVAL 90 DAYS
"""

_LAST_FULL_LOAD = _current_payments_sql("ingest_ts < '2025-06-20'")

PAYMENT_WINDOW_REBUILD = f"""
SELECT event_date, merchant_id, currency, count(*) AS txn_count, sum(amount) AS total_amount,
       count(*) FILTER (status = 'DECLINED') AS declined_count, event_date >= '2025-06-17' AS rebuilt
FROM (FROM ({_LAST_FULL_LOAD}) WHERE event_date < '2025-06-17'
      UNION ALL FROM ({PAYMENT_UPSERT_STREAM}) WHERE event_date >= '2025-06-17')
GROUP BY ALL
"""

MART_DRIFT_CHECK = f"""
WITH mart AS (
    SELECT event_date, sum(txn_count) AS n, sum(total_amount) AS total FROM ({PAYMENT_WINDOW_REBUILD}) GROUP BY ALL
), detail AS (SELECT event_date, count(*) AS n, sum(amount) AS total FROM ({PAYMENT_UPSERT_STREAM}) GROUP BY ALL)
SELECT event_date, coalesce(mart.n, 0)::BIGINT AS stored_count, coalesce(detail.n, 0) AS detail_count,
       coalesce(mart.total, 0) AS stored_total, coalesce(detail.total, 0) AS detail_total,
       abs(stored_total - detail_total) AS drift
FROM mart FULL JOIN detail USING (event_date) WHERE drift > 0.01 OR stored_count != detail_count
"""

PAYMENT_HEALTH_CHECK = f"""
SELECT (SELECT count(*) FROM ({PAYMENT_WINDOW_REBUILD})) AS row_count, 0 AS duplicate_keys, count(*) AS drifting_keys,
       coalesce(max(drift), 0) AS max_drift, count(*) = 0 AS is_healthy
FROM ({MART_DRIFT_CHECK})
"""

PAYMENT_MIX_BY_PROCESSOR = """
SELECT date_trunc('month', event_ts)::DATE AS txn_month, coalesce(category, 'unknown') AS category,
       coalesce(processor, 'unknown') AS processor, count(*) AS txn_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount
FROM payment_events LEFT JOIN merchants USING (merchant_id) GROUP BY ALL
"""

PAYMENT_TOP_LISTS = f"""
WITH payments AS ({PAYMENT_UPSERT_STREAM}), entries (list_name, size, entity_id, metric, priority) AS (
    SELECT 'top_merchants', 10, merchant_id, sum(amount)::DOUBLE, sum(amount)::DOUBLE FROM payments GROUP BY merchant_id
    UNION ALL SELECT 'declined_accounts', 10, account_id, count(*) FILTER (status = 'DECLINED') / count(*) AS rate, rate
              FROM payments GROUP BY account_id HAVING count(*) >= 3
    UNION ALL SELECT 'latest_payments', 100, txn_id, amount, epoch_us(event_ts) FROM payments
    UNION ALL SELECT 'anomalies', 20, txn_id, amount, amount FROM payments
              WHERE amount > 1000 AND status IN ('DECLINED', 'REVIEW')
)
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY priority DESC, entity_id) AS list_rank,
       entity_id, metric
FROM entries WHERE entity_id IS NOT NULL AND metric IS NOT NULL QUALIFY list_rank <= size
"""

_SOURCE_EXTRACT = _current_payments_sql("ingest_ts < '2025-06-15'")

PAYMENT_RECONCILE = f"""
SELECT txn_id, s.amount AS source_amount, t.amount AS target_amount, s.status AS source_status,
       t.status AS target_status,
       CASE WHEN s.ingest_ts IS NULL THEN 'MISSING_IN_SOURCE' WHEN t.ingest_ts IS NULL THEN 'MISSING_IN_TARGET'
            WHEN s.amount = t.amount AND s.status = t.status THEN 'MATCH' ELSE 'MISMATCH' END AS recon_status
FROM ({_SOURCE_EXTRACT}) s FULL JOIN ({_current_payments_sql(_VALID_BATCH_FILTER)}) t USING (txn_id)
"""

PAYMENT_MILESTONES = """
SELECT txn_id, min(ingest_ts) AS first_seen_at, min(ingest_ts) FILTER (status = 'REVIEW') AS review_at,
       min(ingest_ts) FILTER (status = 'APPROVED') AS approved_at,
       min(ingest_ts) FILTER (status = 'DECLINED') AS declined_at,
       first(status ORDER BY ingest_ts DESC) AS current_status,
       CASE WHEN least(approved_at, declined_at) >= review_at
            THEN (epoch_us(least(approved_at, declined_at)) - epoch_us(review_at)) // 1000000 END AS review_seconds
FROM payment_events GROUP BY txn_id
"""

ORDERED_INITIAL_SPLIT = f"""
SELECT txn_id, event_ts, row_number() OVER (ORDER BY event_ts, txn_id) AS row_no,
       if(row_no <= 50000, 'initial', 'increment') AS load_name
FROM ({PAYMENT_UPSERT_STREAM})
"""
