-- The mean of each patient-hour's finite readings of each measure.
SELECT measure, patient_id, hour_from_admission, avg(value) AS value
FROM ${finite_readings}
WHERE patient_id IS NOT NULL AND hour_from_admission IS NOT NULL
GROUP BY ALL
