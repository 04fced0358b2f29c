"""DuckDB SQL equivalents of the retrieval queries."""

POLICY_CHUNK_LOAD = """
SELECT doc_id, generate_subscripts(pieces, 1) AS chunk_id, source AS doc_category, unnest(pieces) AS chunk_text
FROM (SELECT *, [piece FOR piece IN string_split(text, chr(10)) IF trim(piece, ' ') != ''] AS pieces FROM documents)
"""

_WORD = r"lower(unnest(regexp_extract_all(text, '[\pL\pN]+')))"

# Computes TF-IDF cosine similarity for every question-chunk pair that shares a term.
POLICY_TEXT_RETRIEVAL = f"""
WITH chunks AS (SELECT doc_id, chunk_id, chunk_text AS text FROM ({POLICY_CHUNK_LOAD})),
chunk_words AS (SELECT *, count(*) AS times FROM (SELECT doc_id, chunk_id, {_WORD} AS word FROM chunks) GROUP BY ALL),
asked_words AS (SELECT *, count(*) AS times FROM (SELECT item_id, {_WORD} AS word FROM benchmark) GROUP BY ALL),
rarity AS (SELECT word, ln((SELECT count(*) FROM chunks) / count(*)) AS idf FROM chunk_words GROUP BY word),
offered AS (
    SELECT *, times * idf / sqrt(sum((times * idf) ** 2) OVER (PARTITION BY doc_id, chunk_id)) AS weight
    FROM chunk_words JOIN rarity USING (word) WHERE idf > 0
), asked AS (
    SELECT *, times * idf / sqrt(sum((times * idf) ** 2) OVER (PARTITION BY item_id)) AS weight
    FROM asked_words JOIN rarity USING (word) WHERE idf > 0
), scores AS (
    SELECT item_id, doc_id, chunk_id, sum(asked.weight * offered.weight) AS score
    FROM asked JOIN offered USING (word) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id, chunk_id) AS match_rank,
       doc_id, chunk_id, score
FROM scores QUALIFY match_rank <= 3
"""
