-- The size of the model-ready view and its share of positive labels.
SELECT
    count(*) AS row_count,
    21 AS feature_count,
    count(*) FILTER (deterioration_next_12h = 1) AS positive_rows,
    avg(deterioration_next_12h) AS positive_rate
FROM ${hourly_panel}
