-- The key of every row of both series.
SELECT 'vitals' AS table_name, patient_id, hour_from_admission FROM vitals
UNION ALL
SELECT 'labs', patient_id, hour_from_admission FROM labs
