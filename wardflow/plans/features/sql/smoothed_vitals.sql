-- Weighted means of all readings so far, with a half-life of three hours.
WITH hours AS (
    SELECT DISTINCT patient_id, hour_from_admission
    FROM vitals
    WHERE patient_id IS NOT NULL AND hour_from_admission BETWEEN 0 AND 71
),
weighted AS (
    SELECT
        hours.*,
        measure,
        value,
        pow(0.5, (hours.hour_from_admission - past.hour_from_admission) / 3) AS weight
    FROM hours LEFT JOIN ${finite_readings} AS past
        ON past.patient_id = hours.patient_id
        AND past.hour_from_admission BETWEEN 0 AND hours.hour_from_admission
        AND measure IN ('heart_rate', 'respiratory_rate', 'spo2_pct')
),
means AS (
    SELECT patient_id, hour_from_admission, measure, sum(value * weight) / sum(weight) AS mean
    FROM weighted
    GROUP BY ALL
)
SELECT
    patient_id,
    hour_from_admission,
    max(mean) FILTER (measure = 'heart_rate') AS heart_rate_smoothed,
    max(mean) FILTER (measure = 'respiratory_rate') AS respiratory_rate_smoothed,
    max(mean) FILTER (measure = 'spo2_pct') AS spo2_pct_smoothed
FROM means
GROUP BY patient_id, hour_from_admission
