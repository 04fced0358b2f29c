"""DuckDB reference SQL for the app queries."""

_TIMESTAMPED_EVENTS = r"""
SELECT *, try_cast(rtrim(event_time, 'Z') AS TIMESTAMP) AS event_timestamp
FROM (SELECT DISTINCT * FROM app_events)
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z')
"""

_TYPED_EVENTS = f"""
SELECT DISTINCT event_id, user_id, event_type, event_timestamp, is_risk_signal, metadata_json, ingest_ts
FROM ({_TIMESTAMPED_EVENTS})
"""

APP_EVENTS_CLEAN = (
    f"SELECT * FROM ({_TYPED_EVENTS}) WHERE event_timestamp >= '2025-06-24'"
)

APP_ENGAGEMENT_TREND = f"""
SELECT event_timestamp::DATE AS event_date, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (event_type = 'app_open') AS app_opens,
       count(*) FILTER (event_type = 'transaction') AS transactions,
       count(*) FILTER (event_type = 'failed_login') AS failed_logins,
       count(*) FILTER (event_type = 'app_crash') AS crashes,
       count(*) FILTER (event_type = 'support_call') AS support_calls,
       count(*) FILTER (is_risk_signal) AS risk_signals
FROM ({_TYPED_EVENTS}) WHERE event_timestamp >= '2025-06-01' GROUP BY ALL
"""

APP_WEEKLY_ENGAGEMENT = f"""
SELECT user_id, date_trunc('week', event_timestamp)::DATE AS metric_week,
       DATE '2025-07-01' - max(event_timestamp)::DATE AS days_since_last_event,
       count(*) FILTER (event_type = 'app_open') AS weekly_app_opens,
       count(*) FILTER (event_type = 'transaction') AS weekly_transactions,
       count(*) FILTER (event_type = 'failed_login') AS weekly_failed_logins,
       count(*) FILTER (event_type = 'app_crash') AS weekly_crashes,
       count(*) FILTER (event_type = 'support_call') AS weekly_support_calls,
       count(*) FILTER (is_risk_signal) AS weekly_risk_signals,
       CASE WHEN weekly_app_opens = 0 THEN 'DORMANT' WHEN weekly_risk_signals > 3 THEN 'AT_RISK'
            WHEN weekly_transactions > 0 THEN 'ACTIVE' ELSE 'LOW_ACTIVITY' END AS engagement_health
FROM ({_TIMESTAMPED_EVENTS}) GROUP BY user_id, metric_week
"""

APP_CHURN_JOB = f"""
WITH symptoms AS (
    SELECT *, days_since_last_event > 30 AS idle, weekly_risk_signals >= 3 AS troubled,
           weekly_failed_logins >= 2 AS locked_out, weekly_crashes >= 2 AS crashing,
           weekly_support_calls >= 1 AS phoned, weekly_app_opens > 0 AND weekly_transactions = 0 AS browsing
    FROM ({APP_WEEKLY_ENGAGEMENT}) QUALIFY metric_week = max(metric_week) OVER (PARTITION BY user_id)
)
SELECT user_id, metric_week, days_since_last_event,
       greatest(40 * idle::INT, 25 * troubled::INT, 15 * locked_out::INT, 10 * (crashing OR phoned)::INT)
           + 30 * (weekly_app_opens = 0)::INT + 20 * browsing::INT AS rule_based_score,
       CASE WHEN idle THEN 'CRITICAL' WHEN troubled THEN 'HIGH'
            WHEN locked_out OR crashing OR browsing THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       CASE WHEN idle THEN 'WIN_BACK_CAMPAIGN' WHEN locked_out THEN 'TECH_SUPPORT' WHEN crashing THEN 'UPGRADE_REMINDER'
            WHEN phoned THEN 'VIP_SUPPORT' WHEN browsing THEN 'INCENTIVE_OFFER' ELSE 'MONITOR' END AS recommended_action
FROM symptoms
"""

_AT_RISK = f"SELECT * FROM ({APP_CHURN_JOB}) WHERE risk_tier IN ('HIGH', 'CRITICAL')"

APP_INTERVENTION_QUEUE = f"""
SELECT 'INT-20250701000000-' || row_number() OVER (ORDER BY user_id) AS intervention_id, user_id, metric_week,
       risk_tier, recommended_action, NULL::VARCHAR AS intervention_type, NULL::VARCHAR AS intervention_result,
       NULL::TIMESTAMP AS outcome_ts, false AS retained_after_intervention
FROM ({_AT_RISK})
"""

APP_INTERVENTION_OUTCOMES = f"""
WITH outcomes AS (
    SELECT user_id, outcome_id, if(intervention_ts >= '2025-06-01', retained_after_intervention, NULL) AS stayed
    FROM outreach_outcomes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY outcome_ts DESC NULLS LAST, outcome_id DESC) = 1
)
SELECT recommended_action, count(*) AS queued_count, count(outcome_id) AS contacted_count, count(stayed) AS rated_count,
       count(*) FILTER (stayed) AS retained_count, 100 * avg(stayed::INT) AS success_pct
FROM ({_AT_RISK}) LEFT JOIN outcomes USING (user_id) GROUP BY ALL
"""

APP_RISK_DISTRIBUTION = f"""
SELECT risk_tier, (rule_based_score + 5) // 10 * 10 AS score_bucket, count(*) AS users,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_all
FROM ({APP_CHURN_JOB}) GROUP BY risk_tier, score_bucket
"""

APP_RISK_ALERTS = f"""
WITH at_risk AS ({_AT_RISK})
SELECT 'high_risk_users' AS alert_name, count(*) AS at_risk_count, 0 AS threshold,
       max(rule_based_score)::DOUBLE AS score_value, count(*) > 0 AS triggered FROM at_risk
UNION ALL SELECT 'churn_spike', count(*), 2, avg(rule_based_score), count(*) > 2 FROM at_risk
"""

MESSAGE_BODY_STREAM = """
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(metadata_json) AND ltrim(metadata_json) LIKE '{%' THEN metadata_json END AS body
    FROM app_events
)
SELECT event_id, ingest_ts,
       CASE json_type(body, '$.app_version') WHEN 'VARCHAR' THEN body ->> 'app_version' END AS app_version,
       CASE json_type(body, '$.os') WHEN 'VARCHAR' THEN body ->> 'os' END AS os,
       CASE json_type(body, '$.error_code') WHEN 'VARCHAR' THEN body ->> 'error_code' END AS error_code,
       CASE WHEN json_type(body, '$.session_duration_sec') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'session_duration_sec' AS INT) END AS session_duration_sec,
       CASE WHEN json_type(body, '$.transaction_amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'transaction_amount_usd' AS DECIMAL(18, 2)) END AS transaction_amount_usd,
       metadata_json IS NOT NULL AND body IS NULL AS is_malformed
FROM bodies
"""

APP_EVENTS_ARCHIVE = "SELECT * FROM app_events WHERE ingest_ts < '2025-04-02'"
