-- Each live patient's latest vitals and labs, first event and discharge.
WITH messages AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY patient_id, kind
            ORDER BY hour_from_admission DESC, received_at DESC, message_id DESC
        ) = 1 AS is_latest
    FROM bedside_feed
    WHERE kind IN ('vitals', 'labs', 'deterioration', 'discharge')
        AND patient_id IS NOT NULL
        AND hour_from_admission IS NOT NULL
)
SELECT
    patient_id,
    max(hour_from_admission) FILTER (kind = 'vitals') AS vitals_hour,
    max(vital_values.heart_rate) FILTER (kind = 'vitals' AND is_latest) AS heart_rate,
    max(vital_values.oxygen_device) FILTER (kind = 'vitals' AND is_latest) AS oxygen_device,
    max(hour_from_admission) FILTER (kind = 'labs') AS labs_hour,
    max(lab_values.sepsis_risk_score) FILTER (kind = 'labs' AND is_latest) AS sepsis_risk_score,
    min(hour_from_admission) FILTER (kind = 'deterioration') AS first_event_hour,
    bool_or(kind = 'discharge') AS discharged
FROM messages
GROUP BY patient_id
