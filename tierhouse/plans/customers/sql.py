"""DuckDB reference SQL for the customer master queries."""

# ISO codes of the member states of the European Union.
IN_EU = """country_code IN (
    'AT', 'BE', 'BG', 'CY', 'CZ', 'DE', 'DK', 'EE', 'ES', 'FI', 'FR', 'GR', 'HR', 'HU', 'IE', 'IT', 'LT', 'LU', 'LV',
    'MT', 'NL', 'PL', 'PT', 'RO', 'SE', 'SI', 'SK')"""

_ATTRIBUTES = """
    first_name, last_name, email, phone_number, date_of_birth, national_id, address_line1, address_line2, city,
    state_province, postal_code, country_code, customer_segment, relationship_manager_id, kyc_status, aml_risk_score,
    credit_score, annual_income, onboarded_date"""
_FORWARD_FILLED_ATTRIBUTES = ", ".join(
    f"last({name} IGNORE NULLS) OVER so_far AS {name}"
    for name in _ATTRIBUTES.split(",")
)

# Customer state after each upsert. A "life" in the SQL is one customer lifecycle: the interval between two deletes.
_STATES = f"""
WITH changes AS (
    SELECT *, coalesce(operation_type IN ('DELETE', 'D'), false) AS deletes FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id, last_updated_ts ORDER BY ingest_ts DESC) = 1
), lives AS (
    SELECT *, min(last_updated_ts) FILTER (deletes)
                  OVER (PARTITION BY customer_id ORDER BY last_updated_ts DESC) AS life_end
    FROM changes
)
SELECT customer_id, last_updated_ts AS changed_at, life_end, {_FORWARD_FILLED_ATTRIBUTES}
FROM lives WHERE NOT deletes
WINDOW so_far AS (PARTITION BY customer_id, life_end ORDER BY last_updated_ts)
"""

_LIFECYCLE_WINDOW = "(PARTITION BY customer_id, life_end ORDER BY changed_at)"

CUSTOMER_HISTORY_STREAM = f"""
SELECT customer_id, changed_at AS start_at, coalesce(lead(changed_at) OVER {_LIFECYCLE_WINDOW}, life_end) AS end_at, {_ATTRIBUTES}
FROM (SELECT * FROM ({_STATES}) QUALIFY lag(row({_ATTRIBUTES})) OVER {_LIFECYCLE_WINDOW} IS DISTINCT FROM row({_ATTRIBUTES}))
"""

CUSTOMER_HISTORY_SELECTIVE = f"""
WITH marked AS (
    SELECT *, lag(row(customer_segment, kyc_status, aml_risk_score)) OVER {_LIFECYCLE_WINDOW}
                  IS DISTINCT FROM row(customer_segment, kyc_status, aml_risk_score) AS starts
    FROM ({_STATES})
), grouped AS (SELECT *, max(changed_at) FILTER (starts) OVER {_LIFECYCLE_WINDOW} AS start_at FROM marked),
last_states AS (SELECT * FROM grouped QUALIFY changed_at = max(changed_at) OVER (PARTITION BY customer_id, start_at))
SELECT customer_id, start_at, coalesce(lead(start_at) OVER {_LIFECYCLE_WINDOW}, life_end) AS end_at, customer_segment, kyc_status,
       aml_risk_score, last_name, email, phone_number, city
FROM last_states
"""

# Excludes the surrogate key because its hash function is only available in Spark.
CURRENT_CUSTOMER_ATTRIBUTES = f"""
SELECT customer_id, start_at AS effective_from, first_name || ' ' || last_name AS full_name,
       regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits, state_province, country_code,
       customer_segment, kyc_status,
       if(h.credit_score IS NULL, NULL, least(greatest(h.credit_score, 300), 850)) AS credit_score,
       CASE WHEN h.credit_score >= 750 THEN 'EXCELLENT' WHEN h.credit_score >= 700 THEN 'GOOD'
            WHEN h.credit_score >= 650 THEN 'FAIR' ELSE 'POOR' END AS credit_band,
       if(annual_income >= 150000, 'HIGH', if(annual_income >= 75000, 'MID', 'LOW')) AS income_band
FROM ({CUSTOMER_HISTORY_STREAM}) h WHERE end_at IS NULL
"""

CUSTOMER_MASKED_VIEWS = f"""
WITH current AS (SELECT * FROM ({CUSTOMER_HISTORY_STREAM}) WHERE end_at IS NULL)
SELECT 'compliance' AS viewer, customer_id, country_code, national_id, email, annual_income FROM current
UNION ALL SELECT 'bi_developer', customer_id, country_code, sha256(national_id),
                 left(email, 2) || '***@' || split_part(email, '@', 2), NULL FROM current
UNION ALL SELECT 'global_analyst', customer_id, country_code, '***MASKED***', '***@***.***', NULL FROM current
UNION ALL SELECT 'eu_analyst', customer_id, country_code, '***MASKED***', '***@***.***', NULL FROM current
          WHERE {IN_EU}
"""

CUSTOMER_VERSION_AUDIT = f"""
SELECT customer_id, row_number() OVER w AS version_num, start_at, end_at,
       if(end_at IS NULL, 'CURRENT', 'expired') AS status,
       (epoch_us(coalesce(end_at, '2025-07-01')) - epoch_us(start_at)) // 86400000000 AS days_in_version,
       nullif(lag(last_name) OVER w, last_name) || ' -> ' || last_name AS name_changed,
       nullif(lag(customer_segment) OVER w, customer_segment) || ' -> ' || customer_segment AS segment_changed,
       nullif(lag(kyc_status) OVER w, kyc_status) || ' -> ' || kyc_status AS kyc_changed
FROM ({CUSTOMER_HISTORY_STREAM}) WINDOW w AS (PARTITION BY customer_id ORDER BY start_at)
"""

CUSTOMER_SCORE_CHANGE = f"""
WITH history AS ({CUSTOMER_HISTORY_STREAM})
SELECT customer_id, past.start_at AS old_version_from, present.start_at AS new_version_from,
       past.credit_score AS old_score, present.credit_score AS new_score, new_score::BIGINT - old_score AS score_delta
FROM history past JOIN history present USING (customer_id)
WHERE present.end_at IS NULL AND past.credit_score != present.credit_score
"""

CUSTOMER_QUARTER_SNAPSHOTS = f"""
SELECT reporting_date, customer_id, last_name, customer_segment, kyc_status, aml_risk_score,
       start_at AS version_effective
FROM (SELECT unnest(['2024-03-31', '2024-06-30', '2024-09-30', '2024-12-31'])::DATE AS reporting_date)
JOIN ({CUSTOMER_HISTORY_STREAM}) ON start_at <= reporting_date AND coalesce(end_at > reporting_date, true)
"""

CUSTOMER_DELETED_HISTORY = f"""
SELECT customer_id, start_at, end_at, last_name, max(end_at) OVER (PARTITION BY customer_id) AS deleted_at
FROM ({CUSTOMER_HISTORY_STREAM}) QUALIFY bool_and(end_at IS NOT NULL) OVER (PARTITION BY customer_id)
"""

_MERGE_STEPS = "".join(f""",
judged{batch} AS (
    SELECT s.*, CASE WHEN t.customer_id IS NULL THEN if(s.deletes, 'ignored', 'inserted')
                     WHEN s.deletes AND s.updated_at >= t.updated_at THEN 'deleted'
                     WHEN s.writes AND s.updated_at > t.updated_at THEN 'updated' ELSE 'ignored' END AS outcome
    FROM acting s LEFT JOIN state{batch - 1} t ON t.customer_id = s.customer_id WHERE s.batch_no = {batch}
), state{batch} AS (
    SELECT * EXCLUDE (outcome) FROM judged{batch} WHERE outcome IN ('inserted', 'updated')
    UNION ALL SELECT * FROM state{batch - 1}
    WHERE customer_id NOT IN (SELECT customer_id FROM judged{batch} WHERE outcome != 'ignored')
), figures{batch} AS (
    SELECT {batch} AS batch_no, count(*) AS source_rows, count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'updated') AS updated, count(*) FILTER (outcome = 'deleted') AS deleted,
           count(*) FILTER (outcome = 'ignored') AS ignored, (SELECT count(*) FROM state{batch}) AS target_rows
    FROM judged{batch}
)""" for batch in (1, 2, 3))

_MERGES = f"""
WITH acting AS (
    SELECT customer_id, first_name, last_name, email, customer_segment, kyc_status, annual_income,
           last_updated_ts AS updated_at,
           1 + (ingest_ts >= '2024-07-01')::INT + (ingest_ts >= '2025-01-01')::INT AS batch_no,
           operation_type IN ('DELETE', 'D') AS deletes,
           operation_type IN ('INSERT', 'I', 'UPDATE', 'U', 'UPSERT') AS writes
    FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id, batch_no ORDER BY last_updated_ts DESC, ingest_ts DESC) = 1
), state0 AS (SELECT * FROM acting WHERE false){_MERGE_STEPS}
"""

CUSTOMER_GUARDED_MERGE = f"{_MERGES} SELECT * EXCLUDE (deletes, writes) FROM state3"

CUSTOMER_MERGE_METRICS = (
    f"{_MERGES} FROM figures1 UNION ALL FROM figures2 UNION ALL FROM figures3"
)

CUSTOMER_PREVIOUS_CITY = """
WITH loaded AS (
    SELECT customer_id, load_day, first(city ORDER BY last_updated_ts DESC, ingest_ts DESC) AS city
    FROM (SELECT unnest(['2024-07-01', '2025-01-01', '2025-07-01'])::DATE AS load_day)
    JOIN customer_feed ON ingest_ts < load_day
    WHERE city IS NOT NULL AND coalesce(operation_type, '') NOT IN ('DELETE', 'D') GROUP BY ALL
), compared AS (SELECT *, lag(city) OVER (PARTITION BY customer_id ORDER BY load_day) AS previous_city FROM loaded)
SELECT customer_id, city, previous_city, if(previous_city IS NULL, NULL, load_day) AS city_changed_date
FROM compared WHERE previous_city IS DISTINCT FROM city
QUALIFY load_day = max(load_day) OVER (PARTITION BY customer_id)
"""
