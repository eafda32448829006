-- Runs of consecutive hours with a score from 0.5 to 1.
WITH hours AS (
    SELECT
        patient_id,
        hour_from_admission AS t,
        max(sepsis_risk_score) AS score,
        t - row_number() OVER (PARTITION BY patient_id ORDER BY t) AS run
    FROM ${labs_without_nan}
    WHERE patient_id IS NOT NULL AND t IS NOT NULL AND sepsis_risk_score BETWEEN 0.5 AND 1
    GROUP BY patient_id, t
)
SELECT
    patient_id,
    min(t) AS start_hour,
    max(t) AS end_hour,
    count(*)::INTEGER AS hour_count,
    max(score) AS peak_score,
    first(t ORDER BY score DESC, t) AS peak_hour,
    coalesce(bool_or(event_hour - t BETWEEN 1 AND 12), false) AS warned
FROM hours LEFT JOIN ${patient_outcomes} AS outcomes USING (patient_id)
GROUP BY patient_id, run
