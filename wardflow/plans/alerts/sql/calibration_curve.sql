-- Predicted and observed risk in ten equal-width bins.
SELECT
    k::INTEGER AS bin_no,
    count(score) AS row_count,
    count(*) FILTER (positive) AS positive_rows,
    avg(score) AS mean_score,
    avg(positive::INTEGER) AS observed_rate,
    avg(pow(score - positive::INTEGER, 2)) AS brier_score
FROM range(10) AS bins (k)
LEFT JOIN ${scored_rows} AS scored ON score >= k / 10 AND (score < (k + 1) / 10 OR k = 9)
GROUP BY k
