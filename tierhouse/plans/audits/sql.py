"""DuckDB reference SQL for the audit queries."""

_BUSINESS_KEYS = {
    "core_txns": "transaction_id",
    "card_auths": "transaction_id",
    "payment_events": "txn_id",
    "bank_customers": "customer_id",
}
_FOREIGN_KEYS = [
    ("core_txns", "bank_customers", "customer_id"),
    ("core_txns", "merchants", "merchant_id"),
    ("payment_events", "merchants", "merchant_id"),
    ("watch_events", "media_titles", "content_id"),
]

KEY_SKEW_REPORT = """
WITH counts AS (
    SELECT key_column, key_value, count(*) AS row_count
    FROM core_txns UNPIVOT INCLUDE NULLS (key_value FOR key_column IN (customer_id, merchant_id, channel)) GROUP BY ALL
)
SELECT key_column, row_number() OVER (own ORDER BY row_count DESC, key_value NULLS LAST) AS key_rank, key_value,
       row_count, count(*) OVER own AS distinct_keys, min(row_count) OVER own AS min_key_count,
       avg(row_count) OVER own AS avg_key_count, stddev_samp(row_count) OVER own AS stddev_key_count,
       max(row_count) OVER own / avg_key_count AS max_to_avg_ratio
FROM counts WINDOW own AS (PARTITION BY key_column) QUALIFY key_rank <= 20
"""

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {key} AS business_key, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """ for table, key in _BUSINESS_KEYS.items())

ORPHAN_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{child}.{key}' AS link, {key} AS orphan_key, count(*) AS child_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
    """ for child, parent, key in _FOREIGN_KEYS)

CASE_VARIANT_REPORT = """
SELECT lower(merchant_name) AS folded_name, count(*) AS spellings, sum(times)::BIGINT AS appearances,
       first(merchant_name ORDER BY times DESC, merchant_name) AS common_spelling
FROM (SELECT merchant_name, count(*) AS times FROM ledger_rows GROUP BY ALL) GROUP BY 1 HAVING spellings > 1
"""

CASE_INSENSITIVE_MATCH = """
SELECT source_file, line_no, merchant_id, l.merchant_name,
       if(merchant_id IS NULL, 'NO_MATCH', if(l.merchant_name = m.merchant_name, 'EXACT', 'CASE_ONLY')) AS comparison
FROM ledger_rows l LEFT JOIN merchants m ON lower(l.merchant_name) = lower(m.merchant_name)
"""
