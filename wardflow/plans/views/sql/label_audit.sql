-- Each known stay's panel rows and positive labels, against those that its record implies.
WITH expected AS (
    SELECT
        patient_id,
        max(los_hours) AS expected_rows,
        least(coalesce(min(deterioration_hour) FILTER (deterioration_hour >= 0), 0), 12)
            AS expected_positives
    FROM patients
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
SELECT
    patient_id,
    count(hour_from_admission) AS panel_rows,
    count(*) FILTER (deterioration_next_12h = 1) AS positive_rows,
    expected_rows,
    expected_positives,
    coalesce(panel_rows = expected_rows AND positive_rows = expected_positives, false) AS consistent
FROM expected LEFT JOIN ${hourly_panel} AS panel USING (patient_id)
GROUP BY patient_id, expected_rows, expected_positives
