-- On-time score alerts, grouped wherever they are at most two hours apart.
WITH alerts AS (
    SELECT
        patient_id,
        observed_at,
        lab_values.sepsis_risk_score AS score,
        epoch_us(observed_at)
        - lag(epoch_us(observed_at)) OVER (PARTITION BY patient_id ORDER BY observed_at) AS gap
    FROM ${on_time_messages}
    WHERE kind = 'labs' AND patient_id IS NOT NULL AND score BETWEEN 0.5 AND 1
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 2 * 3600 * 1e6) OVER (PARTITION BY patient_id ORDER BY observed_at)
            AS episode
    FROM alerts
)
SELECT
    patient_id,
    min(observed_at) AS started_at,
    max(observed_at) AS ended_at,
    count(*) AS alert_count,
    max(score) AS peak_score
FROM numbered
GROUP BY patient_id, episode
