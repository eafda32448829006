-- The ids that only one of a series and the patients table has.
WITH series AS ${series_keys}
SELECT table_name, patient_id, 'orphan' AS problem, count(*) AS series_rows
FROM series ANTI JOIN patients USING (patient_id)
WHERE patient_id IS NOT NULL
GROUP BY table_name, patient_id
UNION ALL
SELECT DISTINCT table_name, patient_id, 'no_rows', 0
FROM (SELECT unnest(['vitals', 'labs']) AS table_name, patient_id FROM patients) AS expected
ANTI JOIN series USING (table_name, patient_id)
WHERE patient_id IS NOT NULL
