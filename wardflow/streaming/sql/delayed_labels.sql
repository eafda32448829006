-- The label of every measured live hour, or null while its outcome is open.
WITH messages AS (
    FROM bedside_feed
    WHERE kind IN ('vitals', 'labs', 'deterioration', 'discharge')
        AND hour_from_admission IS NOT NULL
),
stays AS (
    SELECT
        patient_id,
        min(hour_from_admission) FILTER (kind = 'deterioration')::BIGINT AS event_hour,
        bool_or(kind = 'discharge') AS discharged,
        max(hour_from_admission)::BIGINT AS latest_hour
    FROM messages
    GROUP BY patient_id
)
SELECT DISTINCT
    patient_id,
    hour_from_admission,
    CASE
        WHEN event_hour IS NOT NULL THEN if(event_hour - hour_from_admission BETWEEN 1 AND 12, 1, 0)
        WHEN discharged OR latest_hour - hour_from_admission > 12 THEN 0
    END AS deterioration_next_12h
FROM messages JOIN stays USING (patient_id)
WHERE kind IN ('vitals', 'labs')
