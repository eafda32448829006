-- The mean gain per hour of alerting at a threshold, and of always alerting.
WITH gains AS (
    SELECT pct, score, CASE positive WHEN true THEN 100 - pct WHEN false THEN -pct END AS gain
    FROM range(5, 100, 5) AS thresholds (pct) LEFT JOIN ${scored_rows} AS scored ON true
)
SELECT
    pct::INTEGER AS threshold_pct,
    avg(gain * (score >= pct / 100)::INTEGER) / (100 - pct) AS net_benefit,
    avg(gain) / (100 - pct) AS always_benefit,
    net_benefit > greatest(always_benefit, 0) AS worthwhile
FROM gains
GROUP BY pct
