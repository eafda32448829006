-- The train and test hours of three cutoffs.
SELECT
    cutoff,
    patient_id,
    hour_from_admission,
    if(hour_from_admission > cutoff, 'test', 'train') AS fold_role,
    if(event_hour - hour_from_admission BETWEEN 1 AND 12, 1, 0) AS deterioration_next_12h
FROM (SELECT *, unnest([24, 36, 48]) AS cutoff FROM ${shared_hours}) AS hours
LEFT JOIN ${patient_outcomes} AS outcomes USING (patient_id)
WHERE hour_from_admission::BIGINT + 12 <= cutoff
    OR hour_from_admission BETWEEN cutoff + 1 AND cutoff + 12
