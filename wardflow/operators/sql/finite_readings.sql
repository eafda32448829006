-- One row per finite measurement in either series.
SELECT *
FROM (
    SELECT 'vitals' AS table_name, measure, patient_id, hour_from_admission, value
    FROM vitals UNPIVOT (value FOR measure IN (
        heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp, diastolic_bp,
        oxygen_flow
    ))
    UNION ALL
    SELECT 'labs', measure, patient_id, hour_from_admission, value
    FROM labs UNPIVOT (value FOR measure IN (
        wbc_count, lactate, creatinine, crp_level, hemoglobin, sepsis_risk_score
    ))
)
WHERE isfinite(value)
