"""Simple DuckDB SQL reference implementations of some of the corpus queries."""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT row_id, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT row_id, doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeated AS (SELECT row_id, place AS first FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT DISTINCT row_id, unnest(range(first, first + 13)) AS place FROM repeated),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (row_id, place) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_id)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) > 0),
placed AS (
    SELECT row_id, is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
windows AS (
    SELECT row_id, is_item, id, n_words, list(word) OVER ahead AS run
    FROM placed WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_id, is_item, id, array_to_string(run[:width], ' ') AS shingle
    FROM windows, widths WHERE len(run) >= width AND (NOT is_item OR width = least(n_words, 5))
),
sought AS (
    SELECT row_id AS item, id AS item_id, shingle, count(*) OVER (PARTITION BY row_id) AS size
    FROM shingles WHERE is_item
),
shares AS (
    SELECT row_id, item_id, count(*) / size AS share
    FROM shingles JOIN sought USING (shingle) GROUP BY row_id, item, item_id, size
),
found AS (
    SELECT row_id, count(DISTINCT [item_id]) AS n_items, max(share) AS best
    FROM shares WHERE share >= 0.8 GROUP BY row_id
)
SELECT id AS doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items,
       coalesce(best, 0) AS containment
FROM texts LEFT JOIN found USING (row_id) WHERE NOT is_item
"""
