-- Each on-time vitals message with the labs messages of its patient-hour that are close in time.
WITH messages AS (
    FROM ${on_time_messages} WHERE patient_id IS NOT NULL AND hour_from_admission IS NOT NULL
)
SELECT
    v.message_id AS vitals_message_id,
    l.message_id AS labs_message_id,
    v.patient_id,
    v.hour_from_admission,
    v.vital_values.heart_rate,
    v.vital_values.systolic_bp,
    l.lab_values.lactate,
    l.lab_values.sepsis_risk_score
FROM messages AS v
LEFT JOIN messages AS l
    ON l.kind = 'labs'
    AND l.patient_id = v.patient_id
    AND l.hour_from_admission = v.hour_from_admission
    AND abs(epoch_us(l.observed_at) - epoch_us(v.observed_at)) <= 3600 * 1e6
WHERE v.kind = 'vitals'
