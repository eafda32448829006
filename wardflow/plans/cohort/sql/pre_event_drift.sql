-- Each measure, and its change since admission, by hours before the event.
WITH hours AS ${hourly_values}
SELECT
    later.measure,
    (event_hour - later.hour_from_admission)::INTEGER AS hours_before,
    count(*) AS patient_count,
    avg(later.value) AS mean_value,
    avg(later.value - admitted.value) AS mean_change
FROM hours AS later
JOIN hours AS admitted USING (measure, patient_id)
JOIN ${patient_outcomes} AS outcomes USING (patient_id)
WHERE admitted.hour_from_admission = 0
    AND later.hour_from_admission >= 0
    AND event_hour - later.hour_from_admission BETWEEN 0 AND 24
GROUP BY ALL
