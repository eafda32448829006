-- Where each distinct message belongs, and how long it took to arrive.
SELECT DISTINCT
    message_id,
    patient_id,
    kind,
    CASE
        WHEN kind NOT IN ('vitals', 'labs', 'deterioration', 'discharge') THEN 'unknown_kind'
        WHEN patient_id IS NULL OR hour_from_admission IS NULL OR observed_at IS NULL
            OR (kind = 'vitals' AND vital_values IS NULL)
            OR (kind = 'labs' AND lab_values IS NULL)
            THEN 'incomplete'
        WHEN delay < 0 THEN 'clock_error'
        WHEN delay > 6 * 3600 THEN 'late'
        ELSE 'accepted'
    END AS route,
    floor(delay)::BIGINT AS delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(observed_at)) / 1e6 AS delay FROM bedside_feed)
