-- For every event, the scored hours before it and the earliest alert among them.
SELECT
    patient_id,
    event_hour::INTEGER AS event_hour,
    count(DISTINCT hour_from_admission)::INTEGER AS scored_hours,
    coalesce(bool_or(score >= 0.5), false) AS detected,
    max(hours_ahead) FILTER (score >= 0.5)::INTEGER AS lead_hours
FROM ${patient_outcomes} AS outcomes
LEFT JOIN (FROM ${scored_rows} WHERE positive AND hour_from_admission >= 0) AS s USING (patient_id)
WHERE event_hour IS NOT NULL
GROUP BY patient_id, event_hour
