"""DuckDB SQL for the corpus reports expressible in SQL. The others are tested against brute-force implementations."""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents),
worded AS (SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0),
shingles AS (
    SELECT DISTINCT is_item, id, unnest([
        array_to_string(words[start:start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)]) AS shingle
    FROM worded, widths WHERE len(words) >= width AND (NOT is_item OR width = least(len(words), 5))),
items AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
leaks AS (
    SELECT shingles.id AS doc_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY shingles.id, items.id, size HAVING 5 * count(*) >= 4 * size)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""
