"""DuckDB SQL equivalents of the subscription queries."""

SUBSCRIPTION_LIVE_STREAM = """
SELECT *, if(end_date < '2025-07-01', 1, 0) AS churn_flag FROM subscriptions
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY updated_ts DESC) = 1
"""

SUBSCRIPTION_REVENUE = f"""
WITH covered AS (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), least(end_date, DATE '2025-06-30'),
                                     INTERVAL 1 MONTH))::DATE AS revenue_month
    FROM ({SUBSCRIPTION_LIVE_STREAM}) WHERE coalesce(end_date, start_date) >= start_date
), marked AS (SELECT *, coalesce(end_date <= last_day(revenue_month), false) AS ends FROM covered)
SELECT revenue_month, plan_type, count_if(NOT ends) AS active_subscriptions,
       count_if(start_date >= revenue_month) AS new_subscriptions, count_if(ends) AS churned_subscriptions,
       coalesce(sum(monthly_fee) FILTER (NOT ends), 0) AS mrr,
       coalesce(sum(monthly_fee) FILTER (ends), 0) AS churned_mrr
FROM marked GROUP BY ALL
"""
