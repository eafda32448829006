-- The panel of the ids in the first 50 patients rows.
SELECT *
FROM ${hourly_panel}
WHERE patient_id IN (SELECT patient_id FROM patients ORDER BY patient_id NULLS LAST LIMIT 50)
