-- The ROC area, from the positives' mid-ranks, and the average precision at five horizons.
WITH horizons (horizon) AS (VALUES (1), (3), (6), (12), (24)),
ranked AS (
    SELECT
        horizon,
        coalesce(hours_ahead BETWEEN 1 AND horizon, false) AS hit,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(hit::INTEGER) OVER (PARTITION BY horizon ORDER BY score DESC) AS precision_here
    FROM ${scored_rows} AS scored, horizons
    WINDOW rising AS (PARTITION BY horizon ORDER BY score)
)
SELECT
    horizon,
    count(*) FILTER (hit) AS positive_rows,
    count(*) FILTER (NOT hit) AS negative_rows,
    (avg(mid_rank) FILTER (hit) - (positive_rows + 1) / 2) / nullif(negative_rows, 0) AS roc_area,
    avg(precision_here) FILTER (hit) AS average_precision
FROM horizons LEFT JOIN ranked USING (horizon)
GROUP BY horizon
