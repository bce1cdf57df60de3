, moments AS (
    SELECT DISTINCT * FROM stg_warehouse_events WHERE sales_document_id IS NOT NULL AND confirmed_at IS NOT NULL
),
paths AS (
    SELECT sales_document_id, string_agg(process_type, ' > ' ORDER BY first_at, process_type) AS path
    FROM (SELECT sales_document_id, process_type, min(confirmed_at) AS first_at FROM moments GROUP BY ALL)
    GROUP BY sales_document_id
),
steps AS (
    SELECT process_type AS a, lead(process_type) OVER (PARTITION BY sales_document_id ORDER BY confirmed_at, process_type) AS b
    FROM moments
)
SELECT 'variant' AS kind, path, CAST(count(*) AS BIGINT) AS n FROM paths GROUP BY path
UNION ALL
SELECT 'succession', a || ' > ' || b, CAST(count(*) AS BIGINT) FROM steps WHERE b IS NOT NULL GROUP BY a, b
