-- The valid hourly scores of known patients, with the hours left until the event.
SELECT
    patient_id,
    hour_from_admission,
    sepsis_risk_score AS score,
    event_hour - hour_from_admission AS hours_ahead,
    coalesce(hours_ahead BETWEEN 1 AND 12, false) AS positive
FROM ${labs_without_nan} AS l JOIN ${patient_outcomes} AS outcomes USING (patient_id)
WHERE hour_from_admission IS NOT NULL AND sepsis_risk_score BETWEEN 0 AND 1
