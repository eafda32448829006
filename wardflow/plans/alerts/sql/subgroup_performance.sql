-- Recall, false alert rate and ROC area by gender, admission route and age group.
WITH pairs AS (
    SELECT
        unnest(['gender', 'admission_type', 'age_group']) AS attribute,
        unnest([
            gender,
            admission_type,
            CASE WHEN age < 65 THEN 'under_65' WHEN age >= 65 THEN '65_plus' END
        ]) AS subgroup,
        sepsis_risk_score AS score,
        coalesce(
            deterioration_hour >= 0
            AND deterioration_hour::BIGINT - hour_from_admission BETWEEN 1 AND 12,
            false
        ) AS positive
    FROM ${labs_without_nan} AS l JOIN patients USING (patient_id)
    WHERE hour_from_admission IS NOT NULL AND sepsis_risk_score BETWEEN 0 AND 1
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM pairs
    WINDOW rising AS (PARTITION BY attribute, subgroup ORDER BY score)
)
SELECT
    attribute,
    subgroup,
    count(*) AS row_count,
    count(*) FILTER (positive) AS positive_rows,
    avg((score >= 0.5)::INTEGER) FILTER (positive) AS recall,
    avg((score >= 0.5)::INTEGER) FILTER (NOT positive) AS false_alert_rate,
    (avg(mid_rank) FILTER (positive) - (positive_rows + 1) / 2)
    / nullif(row_count - positive_rows, 0) AS roc_area
FROM ranked
GROUP BY attribute, subgroup
