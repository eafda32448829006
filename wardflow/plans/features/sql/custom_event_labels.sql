-- Labels for an event defined as low blood pressure with raised lactate, two hours running.
WITH hours AS (
    SELECT
        patient_id,
        hour_from_admission,
        coalesce(bool_or(systolic_bp < 100 AND lactate > 2), false) AS condition_met
    FROM ${vitals_without_nan} AS v
    JOIN ${labs_without_nan} AS l USING (patient_id, hour_from_admission)
    GROUP BY ALL
),
events AS (
    SELECT patient_id, min(later.hour_from_admission) AS event_hour
    FROM hours AS earlier JOIN hours AS later USING (patient_id)
    WHERE later.hour_from_admission = earlier.hour_from_admission::BIGINT + 1
        AND earlier.condition_met
        AND later.condition_met
    GROUP BY patient_id
)
SELECT *, if(event_hour::BIGINT - hour_from_admission BETWEEN 1 AND 12, 1, 0) AS event_next_12h
FROM hours LEFT JOIN events USING (patient_id)
