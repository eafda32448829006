-- One row per stay of arrays indexed by hour.
WITH steps AS (
    SELECT patient_id, unnest(range(max(hour_from_admission) + 1)) AS t
    FROM ${series_keys}
    WHERE patient_id IS NOT NULL AND hour_from_admission BETWEEN 0 AND 71
    GROUP BY patient_id
),
readings AS (
    SELECT
        patient_id,
        hour_from_admission AS t,
        max(value) FILTER (measure = 'heart_rate') AS heart_rate,
        max(value) FILTER (measure = 'spo2_pct') AS spo2_pct,
        max(value) FILTER (measure = 'lactate') AS lactate
    FROM ${hourly_values}
    GROUP BY patient_id, hour_from_admission
),
seen AS (SELECT patient_id, hour_from_admission AS t, true AS in_both FROM ${shared_hours})
SELECT
    patient_id,
    count(*)::INTEGER AS sequence_length,
    list(heart_rate ORDER BY t) AS heart_rate_sequence,
    list(spo2_pct ORDER BY t) AS spo2_pct_sequence,
    list(lactate ORDER BY t) AS lactate_sequence,
    list(in_both IS NOT NULL ORDER BY t) AS observed,
    list(if(event_hour - t BETWEEN 1 AND 12, 1, 0) ORDER BY t) AS label_sequence
FROM steps
LEFT JOIN readings USING (patient_id, t)
LEFT JOIN seen USING (patient_id, t)
LEFT JOIN ${patient_outcomes} AS outcomes USING (patient_id)
GROUP BY patient_id
