-- The hours in which a vital sign meets a call criterion.
WITH triggers AS (
    SELECT
        patient_id,
        hour_from_admission,
        if(bool_or(heart_rate < 40 OR heart_rate > 130), ['heart_rate'], [])
        || if(bool_or(respiratory_rate < 8 OR respiratory_rate > 28), ['respiratory_rate'], [])
        || if(bool_or(spo2_pct < 90), ['spo2_pct'], [])
        || if(bool_or(systolic_bp < 90), ['systolic_bp'], []) AS criteria
    FROM ${vitals_without_nan}
    WHERE patient_id IS NOT NULL AND hour_from_admission IS NOT NULL
    GROUP BY patient_id, hour_from_admission
    HAVING len(criteria) > 0
)
SELECT
    triggers.*,
    NOT EXISTS (
        FROM triggers AS earlier
        WHERE earlier.patient_id = triggers.patient_id
            AND earlier.hour_from_admission = triggers.hour_from_admission::BIGINT - 1
    ) AS is_new,
    if(event_hour - hour_from_admission BETWEEN 1 AND 12, 1, 0) AS deterioration_next_12h
FROM triggers LEFT JOIN ${patient_outcomes} AS outcomes USING (patient_id)
