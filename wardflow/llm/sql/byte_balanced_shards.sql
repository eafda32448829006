WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents
), placed AS (
    SELECT
        doc_id,
        size,
        (2 * sum(size) OVER so_far - size) * 24 // (2 * sum(size) OVER ()) AS shard
    FROM sized
    WINDOW so_far AS (ORDER BY doc_id NULLS LAST ROWS UNBOUNDED PRECEDING)
)
SELECT
    doc_id,
    size,
    shard::INTEGER AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id NULLS LAST) - 1 AS slot
FROM placed
