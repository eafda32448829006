-- Windows of six complete hours, with the label of the last.
WITH complete AS (
    SELECT
        patient_id,
        hour_from_admission,
        max(value) FILTER (measure = 'heart_rate') AS heart_rate,
        max(value) FILTER (measure = 'respiratory_rate') AS respiratory_rate,
        max(value) FILTER (measure = 'systolic_bp') AS systolic_bp,
        max(value) FILTER (measure = 'lactate') AS lactate
    FROM ${hourly_values}
    WHERE measure IN ('heart_rate', 'respiratory_rate', 'systolic_bp', 'lactate')
    GROUP BY patient_id, hour_from_admission
    HAVING count(*) = 4
)
SELECT
    patient_id,
    ending.hour_from_admission,
    list(step.heart_rate ORDER BY step.hour_from_admission) AS heart_rate_sequence,
    list(step.respiratory_rate ORDER BY step.hour_from_admission) AS respiratory_rate_sequence,
    list(step.systolic_bp ORDER BY step.hour_from_admission) AS systolic_bp_sequence,
    list(step.lactate ORDER BY step.hour_from_admission) AS lactate_sequence,
    if(event_hour - ending.hour_from_admission BETWEEN 1 AND 12, 1, 0) AS deterioration_next_12h
FROM complete AS ending
JOIN complete AS step USING (patient_id)
LEFT JOIN ${patient_outcomes} AS outcomes USING (patient_id)
WHERE ending.hour_from_admission::BIGINT - step.hour_from_admission BETWEEN 0 AND 5
GROUP BY patient_id, ending.hour_from_admission, event_hour
HAVING count(*) = 6
