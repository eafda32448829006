-- One row per patients row and rule that it breaks.
WITH p AS (
    SELECT
        *,
        deterioration_event AS e,
        deterioration_within_12h_from_admission AS w,
        deterioration_hour AS h
    FROM ${patients_without_nan}
)
SELECT 'R03' AS rule_id, patient_id, age::DOUBLE AS number_value, NULL::VARCHAR AS text_value
FROM p WHERE age < 18 OR age > 90
UNION ALL SELECT 'R04', patient_id, NULL, gender
FROM p WHERE gender IS NULL OR gender NOT IN ('M', 'F')
UNION ALL SELECT 'R05', patient_id, comorbidity_index, NULL
FROM p WHERE comorbidity_index < 0 OR comorbidity_index > 8
UNION ALL SELECT 'R06', patient_id, NULL, admission_type
FROM p WHERE admission_type IS NULL OR admission_type NOT IN ('ED', 'Elective', 'Transfer')
UNION ALL SELECT 'R07', patient_id, baseline_risk_score, NULL
FROM p WHERE baseline_risk_score < 0 OR baseline_risk_score > 1
UNION ALL SELECT 'R08', patient_id, los_hours, NULL
FROM p WHERE los_hours < 12 OR los_hours > 72
UNION ALL SELECT 'R09', patient_id, e, NULL
FROM p WHERE e IS NULL OR e NOT IN (0, 1)
UNION ALL SELECT 'R10', patient_id, w, NULL
FROM p WHERE w IS NULL OR w NOT IN (0, 1)
UNION ALL SELECT 'R11', patient_id, h, NULL
FROM p WHERE (e IS NULL OR e != 1) AND (h IS NULL OR h != -1)
UNION ALL SELECT 'R12', patient_id, h, NULL
FROM p WHERE e = 1 AND (h IS NULL OR h < 0)
UNION ALL SELECT 'R13', patient_id, h, NULL
FROM p WHERE e = 1 AND (h IS NULL OR los_hours IS NULL OR h >= los_hours)
UNION ALL SELECT 'R14', patient_id, e, NULL
FROM p WHERE w = 1 AND (e IS NULL OR e != 1)
UNION ALL SELECT 'R15', patient_id, h, NULL
FROM p WHERE w = 1 AND (h IS NULL OR h < 0 OR h > 12)
UNION ALL SELECT 'R16', patient_id, w, NULL
FROM p WHERE e = 1 AND h BETWEEN 0 AND 12 AND (w IS NULL OR w != 1)
