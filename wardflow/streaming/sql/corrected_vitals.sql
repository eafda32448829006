-- Vitals after every correction.
WITH winners AS ${winning_corrections}
SELECT * FROM vitals ANTI JOIN winners USING (patient_id, hour_from_admission)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, change_type, reason) FROM winners WHERE change_type = 'upsert'
