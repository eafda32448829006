-- The features and the target, as they come back from CSV, which cannot hold empty text.
SELECT
    hour_from_admission, heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp,
    diastolic_bp, nullif(oxygen_device, '') AS oxygen_device, oxygen_flow, mobility_score,
    nurse_alert, wbc_count, lactate, creatinine, crp_level, hemoglobin, sepsis_risk_score, age,
    nullif(gender, '') AS gender, comorbidity_index, nullif(admission_type, '') AS admission_type,
    deterioration_next_12h
FROM ${hourly_panel}
