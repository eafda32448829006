-- Known patients' hours by whether a nurse and the score alerted.
WITH hours AS (
    SELECT
        patient_id,
        hour_from_admission,
        coalesce(bool_or(nurse_alert = 1), false) AS nurse_alerted,
        coalesce(bool_or(sepsis_risk_score BETWEEN 0.5 AND 1), false) AS score_alerted
    FROM vitals JOIN ${labs_without_nan} AS l USING (patient_id, hour_from_admission)
    GROUP BY ALL
)
SELECT
    nurse_alerted,
    score_alerted,
    count(*) AS hour_count,
    count(DISTINCT patient_id) AS patient_count,
    count(*) FILTER (event_hour - hour_from_admission BETWEEN 1 AND 12) AS positive_hours,
    positive_hours / hour_count AS positive_rate
FROM hours JOIN ${patient_outcomes} AS outcomes USING (patient_id)
GROUP BY nurse_alerted, score_alerted
