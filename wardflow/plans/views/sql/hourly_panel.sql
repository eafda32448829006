-- Vitals and labs of the same patient-hour, with the patient's record and the label.
SELECT
    *,
    coalesce(
        deterioration_hour >= 0
        AND deterioration_hour::BIGINT - hour_from_admission BETWEEN 1 AND 12,
        false
    )::INTEGER AS deterioration_next_12h
FROM ${vitals_without_nan} AS v
JOIN ${labs_without_nan} AS l USING (patient_id, hour_from_admission)
LEFT JOIN ${patients_without_nan} AS p USING (patient_id)
