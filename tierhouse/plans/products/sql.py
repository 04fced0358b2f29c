"""DuckDB SQL equivalents of the product queries."""

_ATTRIBUTE_COLUMNS = "product_name, category, price, is_active"
_CHANGES = "SELECT * FROM product_journal WHERE op IN ('I', 'U', 'D')"
_LOADS = "(VALUES (1, DATE '2024-07-01'), (2, DATE '2025-01-01'), (3, DATE '2025-07-01')) loads (version, load_day)"

PRODUCT_CDC_JOB = f"""
WITH arrived AS (
    SELECT *, (ingest_ts >= '2024-07-01')::INT + (ingest_ts >= '2025-01-01')::INT AS run FROM ({_CHANGES})
), taken AS (
    FROM arrived
    QUALIFY coalesce(change_seq > max(change_seq) OVER (ORDER BY run RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING), true)
)
SELECT product_id, {_ATTRIBUTE_COLUMNS}, change_ts AS last_updated_ts, op AS last_op, change_seq FROM taken
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_seq DESC, ingest_ts DESC) = 1 AND op != 'D'
"""

# One row per load and product ingested before it. `item` is null if deleted; `earlier` is the previous load's `item`.
_SNAPSHOTS = f"""
WITH states AS (
    SELECT version, load_day, product_id, if(op = 'D', NULL, struct_pack({_ATTRIBUTE_COLUMNS})) AS item
    FROM {_LOADS} JOIN ({_CHANGES}) ON ingest_ts < load_day
    QUALIFY row_number() OVER (PARTITION BY version, product_id ORDER BY change_seq DESC, ingest_ts DESC) = 1
)
SELECT *, lag(item) OVER (PARTITION BY product_id ORDER BY version) AS earlier FROM states
"""

_TRANSITIONS = f"FROM ({_SNAPSHOTS}) WHERE item IS DISTINCT FROM earlier"

PRODUCT_HISTORY_DATED = f"""
SELECT product_id, load_day AS eff_start_dt,
       coalesce(lead(load_day) OVER (PARTITION BY product_id ORDER BY version) - 1, DATE '9999-12-31') AS eff_end_dt,
       year(eff_end_dt) = 9999 AS is_current, md5(product_id || '|' || load_day) AS product_sk, item.*
FROM ({_TRANSITIONS}) QUALIFY item IS NOT NULL
"""

PRODUCT_CHANGE_FEED = f"""
WITH transitions AS ({_TRANSITIONS})
SELECT version AS commit_version, product_id, if(earlier IS NULL, 'insert', 'update_postimage') AS change_type, item.*
FROM transitions WHERE item IS NOT NULL
UNION ALL SELECT version, product_id, if(item IS NULL, 'delete', 'update_preimage'), earlier.*
FROM transitions WHERE earlier IS NOT NULL
"""

PRODUCT_TIME_TRAVEL = f"""
SELECT read_as, product_id, version AS version_no, item.*
FROM (VALUES ('version_1', 1), ('as_of', 2), ('clone', 2), ('latest', 3)) reads (read_as, version)
JOIN ({_SNAPSHOTS}) USING (version) WHERE item IS NOT NULL
"""

PRODUCT_SNAPSHOT_SYNC = f"""
SELECT product_id,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN item IS NULL THEN 'deleted'
            WHEN item.price IS DISTINCT FROM earlier.price OR item.is_active IS DISTINCT FROM earlier.is_active
            THEN 'updated' ELSE 'unchanged' END AS sync_action,
       coalesce(earlier, item).product_name AS product_name, coalesce(earlier, item).category AS category,
       coalesce(item, earlier).price AS price, coalesce(item, earlier).is_active AS is_active
FROM ({_SNAPSHOTS}) WHERE version = 3 AND coalesce(item, earlier) IS NOT NULL
"""

PRODUCT_RUNNING_TOTAL = """
SELECT change_seq, product_id, change_ts::DATE AS snapshot_date, price AS daily_change,
       sum(price) OVER (PARTITION BY product_id ORDER BY change_seq) AS running_total
FROM (FROM product_journal QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY ingest_ts DESC) = 1)
"""
