-- One row per known id, with its earliest event hour.
SELECT
    patient_id,
    min(deterioration_hour) FILTER (deterioration_hour >= 0)::BIGINT AS event_hour,
    coalesce(bool_or(deterioration_event = 1), false) AS deteriorated
FROM patients
WHERE patient_id IS NOT NULL
GROUP BY patient_id
