-- Messages, alerts and alerted patients in four-hour windows that start at every full hour.
WITH messages AS (
    SELECT
        to_timestamp((floor(epoch(observed_at) / 3600) - unnest(range(4))) * 3600) AS window_start,
        patient_id,
        kind = 'vitals' AND vital_values.nurse_alert = 1 AS by_nurse,
        kind = 'labs' AND lab_values.sepsis_risk_score BETWEEN 0.5 AND 1 AS by_score
    FROM ${on_time_messages}
    WHERE kind IN ('vitals', 'labs')
)
SELECT
    window_start,
    count(*) AS message_count,
    count(*) FILTER (by_nurse) AS nurse_alerts,
    count(*) FILTER (by_score) AS score_alerts,
    count(DISTINCT patient_id) FILTER (by_nurse OR by_score) AS alerted_patients
FROM messages
GROUP BY window_start
