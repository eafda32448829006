-- Each day's live values of a measure against all stored ones.
WITH stored AS (
    UNPIVOT (
        SELECT * EXCLUDE (
            patient_id, hour_from_admission, oxygen_device, mobility_score, nurse_alert
        )
        FROM (FROM vitals UNION ALL BY NAME FROM labs)
    ) ON COLUMNS(*) INTO NAME measure VALUE reading
),
messages AS (
    SELECT DISTINCT ON (message_id) *, received_at::DATE AS received_on FROM bedside_feed
),
live AS (
    UNPIVOT (
        SELECT * EXCLUDE (oxygen_device, mobility_score, nurse_alert)
        FROM (
            SELECT received_on, vital_values.* FROM messages WHERE kind = 'vitals'
            UNION ALL BY NAME
            SELECT received_on, lab_values.* FROM messages WHERE kind = 'labs'
        )
    ) ON COLUMNS(* EXCLUDE received_on) INTO NAME measure VALUE reading
),
sides AS (
    SELECT measure, received_on, reading, true AS is_live FROM live WHERE isfinite(reading)
    UNION ALL
    SELECT measure, received_on, reading, false
    FROM stored
    JOIN (SELECT DISTINCT measure, received_on FROM live WHERE isfinite(reading)) USING (measure)
    WHERE isfinite(reading)
),
gaps AS (
    SELECT
        *,
        sum(is_live::INTEGER) OVER up_to / sum(is_live::INTEGER) OVER whole
        - sum(1 - is_live::INTEGER) OVER up_to / nullif(sum(1 - is_live::INTEGER) OVER whole, 0)
        AS gap
    FROM sides
    WINDOW
        whole AS (PARTITION BY measure, received_on),
        up_to AS (PARTITION BY measure, received_on ORDER BY reading)
)
SELECT
    measure,
    received_on,
    count(*) FILTER (NOT is_live) AS cohort_count,
    count(*) FILTER (is_live) AS feed_count,
    avg(reading) FILTER (is_live) - avg(reading) FILTER (NOT is_live) AS mean_shift,
    max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY measure, received_on
