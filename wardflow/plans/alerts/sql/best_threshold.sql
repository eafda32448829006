-- The cheapest of all distinct scores as a threshold, for six costs of a miss.
WITH candidates AS (
    SELECT DISTINCT
        score AS threshold,
        count(*) FILTER (positive) OVER () - count(*) FILTER (positive) OVER falling AS missed,
        count(*) FILTER (NOT positive) OVER falling AS false_alerts
    FROM ${scored_rows}
    WINDOW falling AS (ORDER BY score DESC)
)
SELECT *, miss_cost * missed + false_alerts AS total_cost
FROM (SELECT unnest([1, 2, 5, 10, 20, 50]) AS miss_cost, * FROM candidates)
QUALIFY row_number() OVER (PARTITION BY miss_cost ORDER BY total_cost, threshold DESC) = 1
