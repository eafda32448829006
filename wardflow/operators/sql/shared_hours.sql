-- The patient-hours that both series have.
SELECT DISTINCT patient_id, hour_from_admission
FROM vitals JOIN labs USING (patient_id, hour_from_admission)
